"""Command-line interface: ``python -m landloom <command> ...``."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from landloom.jobs.extract import extract, extract_runs
from landloom.jobs.intake import (
    FILE_KINDS,
    ingest_folder,
    load_ingested,
    report_ingested,
    split_ingested,
)
from landloom.jobs.publish import publish_runs
from landloom.jobs.split import extract_then_split, fractions, split
from landloom.plans.catalogue import all_queries
from landloom.schema import MODEL_YEARS
from landloom.session import build_session
from landloom.sources.readers import LookupFields, MultilineCsv


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on the tables in a data directory."""
    query = all_queries()[name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, data, output)
    if output:
        raise ValueError(
            f"{name} writes no files of its own; use --save to keep its result"
        )
    return query(spark, data)


def _get_docstring_summary(func: object) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _build_extraction_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--allocations", required=True, help="model export, Parquet or CSV"
    )
    parser.add_argument("--region-lookup", required=True)
    parser.add_argument("--basin-lookup", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--years", type=int, nargs="+", default=MODEL_YEARS)
    for field in fields(LookupFields):
        flag = f"--{field.name.replace('_', '-')}-field"
        parser.add_argument(flag, dest=field.name, default=field.default)
    return parser


def _build_share_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--classes", nargs="+", required=True)
    parser.add_argument("--metric", default="basin_id")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )

    def add_command(name: str, job: object, *parents: argparse.ArgumentParser):
        cmd = subparsers.add_parser(
            name, help=_get_docstring_summary(job), parents=parents
        )
        cmd.add_argument(
            "--save", help="also store the result in this new folder, as Parquet"
        )
        cmd.set_defaults(job=job)
        return cmd

    extract_cmd = add_command("extract", extract, _build_extraction_parser())
    extract_runs_cmd = add_command(
        "extract-runs", extract_runs, _build_extraction_parser()
    )
    fractions_cmd = add_command("fractions", fractions, _build_share_parser())

    split_cmd = add_command("split", split, _build_share_parser())
    split_cmd.add_argument(
        "--projected", required=True, help="projected table, Parquet or CSV"
    )
    split_cmd.add_argument("--target", required=True)
    split_cmd.add_argument(
        "--years", type=int, nargs="+", help="default: every year column"
    )
    split_cmd.add_argument("--output", required=True)

    prepare_cmd = add_command(
        "prepare", extract_then_split, _build_extraction_parser(), _build_share_parser()
    )
    publish_cmd = add_command(
        "publish", publish_runs, _build_extraction_parser(), _build_share_parser()
    )
    for cmd in (prepare_cmd, publish_cmd):
        cmd.add_argument("--target", required=True)
    for cmd in (extract_cmd, prepare_cmd):
        cmd.add_argument(
            "--keep-empty-years",
            action="store_true",
            help="give years without rows a column of 0",
        )
    for cmd in (extract_cmd, extract_runs_cmd, prepare_cmd):
        cmd.add_argument(
            "--strict", action="store_true", help="stop at an undecodable label"
        )
    for cmd in (fractions_cmd, split_cmd, prepare_cmd, publish_cmd):
        cmd.add_argument(
            "--observed", required=True, help="observed cover, Parquet or CSV"
        )
    for cmd in (
        extract_cmd,
        extract_runs_cmd,
        fractions_cmd,
        split_cmd,
        prepare_cmd,
        publish_cmd,
    ):
        cmd.add_argument(
            "--line-breaks",
            action="store_true",
            help="quoted CSV fields may span lines",
        )

    ingest_cmd = add_command("ingest", ingest_folder)
    ingest_cmd.add_argument("--folder", required=True, help="the delivered CSV files")
    report_cmd = add_command("report-files", report_ingested)
    load_cmd = add_command("load-files", load_ingested)
    load_cmd.add_argument("--kind", required=True, choices=FILE_KINDS)
    split_files_cmd = add_command("split-files", split_ingested, _build_share_parser())
    split_files_cmd.add_argument("--target", required=True)
    for cmd in (report_cmd, load_cmd, split_files_cmd):
        cmd.add_argument("--ingested", required=True, help="the output of ingest")
    for cmd in (ingest_cmd, load_cmd, split_files_cmd):
        cmd.add_argument("--output", required=True)

    query_cmd = add_command("query", run_query)
    query_cmd.add_argument("name", choices=all_queries(), metavar="name")
    query_cmd.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_cmd.add_argument("--output", help="where a query that writes files puts them")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    if job is None:
        for name, query in all_queries().items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return

    save_path = options.pop("save")
    if options.pop("line_breaks", False):
        for name in options.keys() & {"allocations", "observed", "projected"}:
            options[name] = MultilineCsv(options[name])
    if "region_lookup" in options:
        options["fields"] = LookupFields(
            *(options.pop(f.name) for f in fields(LookupFields))
        )
    try:
        result_df = job(build_session(), **options)
        if save_path:
            result_df.write.parquet(save_path)
            result_df = result_df.sparkSession.read.parquet(save_path)
        result_df.show()
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"landloom: {error}\n")
