"""Streaming sources for feeds delivered as Parquet files in a directory."""

import json
import math
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from landloom.sources.folders import Location, TempFolder
from landloom.sources.outputs import overwrite_writer
from landloom.sources.tables import load_table, table_path, table_schema

_UNLIMITED_FILES_PER_TRIGGER = 2**31 - 1


def read_arrivals(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files arriving in ``input_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(table_schema(table))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_path: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table's rows unchanged, in micro-batches, to backfill a streaming job.

    A directory is read in place regardless of its file count, so subsequent calls pick up new
    files. A single-file table is copied to ``staging_path`` in chunks, because the file source
    reads whole files from a directory. A checkpoint is permanently pinned to one source: using a
    different directory or modifying the single file raises ``ValueError``.
    """
    df = load_table(spark, data_dir, table)
    source = Location(spark, table_path(data_dir, table))
    staging = Location(spark, staging_path)
    _pin_replay_source(staging, source)
    if not source.is_file():
        num_files = len(df.inputFiles())
        return read_arrivals(
            spark, source.path, table, math.ceil(num_files / num_batches)
        )

    if not staging.is_complete():
        max_rows = math.ceil(df.count() / num_batches)
        overwrite_writer(df, staging_path).option(
            "maxRecordsPerFile", max_rows
        ).parquet(staging_path)
        staging.mark_complete()
    num_staged_files = sum(name.endswith(".parquet") for name in staging.names())
    return read_arrivals(
        spark, staging_path, table, math.ceil(num_staged_files / num_batches)
    )


def replay_in_arrival_order(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_path: str,
    num_batches: int = 3,
) -> Iterator[DataFrame]:
    """Replay a stored feed into ``staging_path`` in ``received_at`` order for a backfill.

    Yields the stream after staging each batch; the job must catch up before requesting the next.
    Subsequent calls resume from the first incomplete batch, then process any files added to the
    table directory. As in ``replay_table``, modifying a single-file table raises ``ValueError``.
    """
    source = Location(spark, table_path(data_dir, table))
    staging = Location(spark, staging_path)
    _pin_replay_source(staging, source)
    df = load_table(spark, data_dir, table)
    received_us = unix_micros("received_at")

    def read_files(files: list[str]) -> DataFrame:
        return spark.read.parquet(*map(unquote, files)).to(df.schema)

    plan_dir = staging / "_plans"
    plans = [
        json.loads((plan_dir / n).read_text())
        for n in plan_dir.names()
        if n.endswith(".json")
    ]
    if new_files := sorted(
        set(df.inputFiles()).difference(*(files for files, _ in plans))
    ):
        quantiles = percentile_approx(
            received_us, [n / num_batches for n in range(num_batches)]
        )
        plans.append(
            [new_files, (read_files(new_files).agg(quantiles).first()[0] or [])[1:]]
        )
        (plan_dir / f"{len(plans):06d}.json").create_text(json.dumps(plans[-1]))

    pending = []
    for plan_id, (files, cutoffs) in enumerate(plans):
        batch_id_col = sum(
            ((received_us > cutoff).cast("int") for cutoff in cutoffs), lit(0)
        )
        for batch_id in range(len(cutoffs) + 1):
            if not (
                batch_dir := staging / f"instalment-{plan_id}-{batch_id}"
            ).is_complete():
                pending.append(
                    (batch_dir, read_files(files).filter(batch_id_col == batch_id))
                )
    # A restarted stream applies its watermark only when a new file arrives; an empty file suffices.
    for batch_dir, batch_df in pending or [
        (TempFolder(staging, "instalment"), df.filter(lit(False)))
    ]:
        overwrite_writer(batch_df, batch_dir.path).parquet(batch_dir.path)
        batch_dir.mark_complete()
        yield read_arrivals(
            spark, f"{staging_path}/instalment-*", table, _UNLIMITED_FILES_PER_TRIGGER
        )


def _pin_replay_source(staging: Location, source: Location) -> None:
    fingerprint = json.dumps(source.signature() if source.is_file() else source.uri())
    if not (staging.parent() / f"_{staging.name}.source").keeps_text(fingerprint):
        raise ValueError(
            f"{source.path} is not the table with which {staging.parent().path} was begun; "
            "use a new output, or keep the table as a folder to which files are only added"
        )
