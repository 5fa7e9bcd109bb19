"""Queries on the CSV files that other teams deliver."""

from pyspark.sql import DataFrame, SparkSession

from landloom.distributed.staging import make_staging_path
from landloom.jobs.deliveries import DeliveryTable, report_deliveries, split_deliveries
from landloom.jobs.extract import extract
from landloom.operators.deliveries import (
    ALLOCATION_LAYOUT,
    OBSERVED_LAYOUT,
    PROJECTED_LAYOUT,
    FileLayout,
)
from landloom.plans.inputs import BARREN, BARREN_CLASSES, load_lookups
from landloom.sources.tables import load_table


def load_allocation_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered model exports into one typed table, quarantining invalid lines."""
    return _load_delivered_files(spark, data_dir, output, ALLOCATION_LAYOUT)


def load_observed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the subregion ids and the snow and sparse areas from delivered observed cover files."""
    return _load_delivered_files(spark, data_dir, output, OBSERVED_LAYOUT)


def load_projected_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load wide projected files with differing year columns into one long table."""
    return _load_delivered_files(spark, data_dir, output, PROJECTED_LAYOUT)


def delivered_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's missing required columns and rejected line counts by reason."""
    return report_deliveries(load_table(spark, data_dir, "inbox_lines"))


def extract_delivered_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the extraction from raw CSV text to CSV output, over all delivered model exports."""
    output = output or make_staging_path(spark, "extract_delivered_files")
    allocations = load_allocation_files(spark, data_dir, output)
    lookups = load_lookups(spark, data_dir)
    return extract(spark, allocations, *lookups, output, keep_empty_years=True)


def split_delivered_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split barren land from raw CSV text to CSV output, preserving each file's columns."""
    output = output or make_staging_path(spark, "split_delivered_files")
    lines = load_table(spark, data_dir, "inbox_lines")
    return split_deliveries(lines, BARREN, BARREN_CLASSES, output)


def _load_delivered_files(
    spark: SparkSession, data_dir: str, output: str | None, layout: FileLayout
) -> DataFrame:
    output = output or make_staging_path(spark, f"load_{layout.kind}_files")
    table = DeliveryTable(spark, f"{output}/{layout.kind}", layout)
    table.load(load_table(spark, data_dir, "inbox_lines"))
    return table.accepted()
