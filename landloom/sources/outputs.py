"""Shared naming, partitioning and overwrite rules for job output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    lit,
    regexp_replace,
    sha2,
)

from landloom.distributed.joins import join_dimension
from landloom.distributed.staging import get_shuffle_partitions
from landloom.sources.folders import Location
from landloom.sources.task_files import FILE_PATH, write_single_parquet_files

RUN_FOLDER = "run_folder"
FILE_FOLDER = "file_folder"

# Maximum row count for a run to be written as a single Parquet file.
_FILE_ROWS = 500_000
_SOLE_PART = "/part-00000.parquet"


def safe_folder_name(name: Column) -> Column:
    """Build a short, portable and unique directory name from an arbitrary ``name``.

    The result is a human-readable slug plus a hash of the full name. The hash prevents collisions
    between names that differ only in case, punctuation or a truncated suffix.
    """
    text = name.cast("string")
    slug = left(regexp_replace(text, "[^A-Za-z0-9_.-]+", "_"), lit(80))
    return concat_ws("-", slug, left(sha2(text, 256), lit(24)))


def claim_output(spark: SparkSession, path: str) -> None:
    """Reserve ``path`` for output that later calls may overwrite.

    The ownership marker is stored next to the directory, so it survives an interrupted write. An
    existing path without a marker contains unrelated data and is rejected.
    """
    if not path:
        raise ValueError("an output path is needed to write a result")
    output_dir = Location(spark, path)
    marker = output_dir.parent() / f"_{output_dir.name}.output"
    if marker.exists():
        return
    if output_dir.exists():
        raise FileExistsError(f"{path} exists and is not earlier output of these jobs")
    marker.create_text("")


def overwrite_writer(
    rows: DataFrame, path: str, dynamic_overwrite: bool = False
) -> DataFrameWriter:
    """Return a writer that overwrites previous output at ``path``. Raise if it holds unrelated data.

    With ``dynamic_overwrite``, a partitioned write overwrites only the partitions present in ``rows``.
    """
    claim_output(rows.sparkSession, path)
    mode = "dynamic" if dynamic_overwrite else "static"
    return rows.write.mode("overwrite").option("partitionOverwriteMode", mode)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting previous output, and return the written table."""
    overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def range_partition_by_run(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``RUN_FOLDER``, then range-partition and sort for a write with one directory per ``scenario``.

    A large run is split across tasks into consecutive part files. The partition count is fixed,
    because creating many small files needs many tasks even when the data is small.
    """
    return (
        rows.withColumn(RUN_FOLDER, safe_folder_name(col("scenario")))
        .repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), RUN_FOLDER, *order_by
        )
        .sortWithinPartitions(RUN_FOLDER, *order_by)
    )


def write_table_by_run(
    rows: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    keep_other_runs: bool = False,
) -> None:
    """Write one Parquet directory per ``scenario``, overwriting previous output.

    With ``keep_other_runs``, only the partitions for the runs in ``rows`` are overwritten.

    On a mounted file system, tasks write small runs directly. Spark's writer handles large runs
    and any that it wrote previously. ``rows`` is evaluated several times.
    """

    def write_partitions(partitioned_df: DataFrame, dynamic_overwrite: bool) -> None:
        overwrite_writer(partitioned_df, path, dynamic_overwrite).partitionBy(
            RUN_FOLDER
        ).parquet(path)

    mounted_dir = Location(rows.sparkSession, path).mounted_path()
    if not mounted_dir:
        write_partitions(range_partition_by_run(rows, order_by), keep_other_runs)
        return
    partition_value = safe_folder_name(col("scenario"))
    # An empty write claims and creates the directory, and clears it unless keep_other_runs is set.
    write_partitions(
        rows.withColumn(RUN_FOLDER, partition_value).filter(lit(False)), keep_other_runs
    )
    with_path_df = rows.withColumn(
        FILE_PATH, concat(lit(f"{RUN_FOLDER}="), partition_value, lit(_SOLE_PART))
    )
    large_runs_df = rows.groupBy("scenario").count().filter(col("count") > _FILE_ROWS)
    small_runs_df = join_dimension(with_path_df, large_runs_df, ["scenario"], "anti")
    written_paths_df = write_single_parquet_files(small_runs_df, mounted_dir, order_by)
    remaining_df = join_dimension(
        with_path_df, written_paths_df, [FILE_PATH], "anti"
    ).drop(FILE_PATH)
    if remaining_df.count():
        write_partitions(
            range_partition_by_run(remaining_df, order_by), dynamic_overwrite=True
        )
