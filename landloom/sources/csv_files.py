"""Read and write CSV directories in the dialect expected by the downscaling model.

Output is a directory of part files, each with a header. Reading the files in name order yields the
rows in the requested sort order. Nulls are written as empty fields, and whitespace is never trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    format_string,
    lit,
    nullif,
    spark_partition_id,
    split,
    struct,
    to_csv,
)
from pyspark.sql.types import StructType

from landloom.schema import quoted
from landloom.sources.folders import Location
from landloom.sources.outputs import (
    RUN_FOLDER,
    range_partition_by_run,
    overwrite_writer,
)
from landloom.sources.task_files import (
    FILE_PATH,
    write_presorted_text_files,
    write_text_files,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null token that never occurs, empty fields read as null but quoted empty strings are preserved.
_UNUSED_NULL_TOKEN = "\0"

# These options make the CSV writer emit text verbatim, unless it contains a special character.
_RAW_LINE_OPTIONS = {
    **_CSV_OPTIONS,
    "header": False,
    "quote": "",
    "escape": "",
    "sep": "\1",
    "comment": "\1",
}
_SPECIAL_CHARS_PATTERN = r"[\x00\x01\r\n]"

# Spark's directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or directory. All columns are strings unless a ``schema`` is given.

    Files with mismatched headers are rejected rather than mapped by position, and a record with the
    wrong number of fields fails the job and is reported in the error. Disable ``line_breaks`` if no
    quoted field spans multiple lines, so that Spark can split a large file across tasks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=line_breaks,
        enforceSchema=False,
        mode="FAILFAST",
        # Spark only validates a record's field count when it parses every field.
        columnPruning=False,
        unescapedQuoteHandling="RAISE_ERROR",
        nullValue=_UNUSED_NULL_TOKEN,
        recursiveFileLookup=True,
    )
    return reader.csv(path, schema)


def write_csv(
    rows: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    without: Sequence[str] = (),
) -> None:
    """Write ``rows`` to a single CSV directory, overwriting previous output.

    The columns in ``without`` are used only for sorting and are dropped before the write.
    """
    sorted_df = rows.orderBy(*order_by) if order_by else rows
    _csv_writer(sorted_df.drop(*without), path).csv(path)


def write_csv_by_run(
    rows: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    without: Sequence[str] = (),
    keep_other_runs: bool = False,
) -> None:
    """Write one CSV directory per ``scenario``, overwriting previous output.

    With ``keep_other_runs``, only the partitions for the runs in ``rows`` are overwritten.
    """
    write_arranged_csv(
        range_partition_by_run(rows, order_by).drop(*without), path, keep_other_runs
    )


def write_arranged_csv(
    rows: DataFrame, path: str, keep_other_runs: bool = False, all_new: bool = False
) -> None:
    """Like ``write_csv_by_run``, for rows already range-partitioned and sorted by ``RUN_FOLDER`` first.

    Spark's writer collects metadata for every partition in order to overwrite each individually.
    With ``all_new`` there is nothing to overwrite, so on a mounted file system the tasks write their
    files directly. A failure can then leave a run with only some of its part files.
    """
    mounted_dir = Location(rows.sparkSession, path).mounted_path() if all_new else None
    # An empty write still claims and creates the output directory.
    writer = _csv_writer(
        rows.filter(lit(False)) if mounted_dir else rows, path, keep_other_runs
    )
    writer.partitionBy(RUN_FOLDER).csv(path)
    if mounted_dir:
        partition_value = coalesce(
            nullif(RUN_FOLDER, lit("")), lit(_HIVE_DEFAULT_PARTITION)
        )
        file_path = format_string(
            f"{RUN_FOLDER}=%s/part-%05d.csv", partition_value, spark_partition_id()
        )
        header, line = _csv_text(rows.sparkSession, rows.drop(RUN_FOLDER).columns)
        write_presorted_text_files(
            rows.withColumn(FILE_PATH, file_path), mounted_dir, header, line
        )


def write_numbered_csv(rows: DataFrame, path: str, wave: int) -> None:
    """Write one file per partition, named by ``wave`` and partition number.

    Wave 0 overwrites previous output, and later waves append to it.
    """
    writer = (
        rows.write.mode("append").options(**_CSV_OPTIONS)
        if wave
        else _csv_writer(rows, path)
    )
    prefixed_writer = writer.option("mapreduce.output.basename", f"run-{wave}")
    prefixed_writer.option("maxRecordsPerFile", 0).csv(path, compression="none")


def write_mounted_csv(
    rows: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[Column | str]
) -> None:
    """Like ``write_numbered_csv``, but write every ``wave`` and ``file`` in one pass, many per task.

    ``path`` must be on a mounted file system (see ``mounted_path``). Overwrites previous output.
    """
    spark = rows.sparkSession
    write_empty_folder(spark, path)
    header, line = _csv_text(spark, columns)
    with_path_df = rows.withColumn(
        FILE_PATH, format_string("run-%d-%05d.csv", "wave", "file")
    )
    write_text_files(
        with_path_df, Location(spark, path).mounted_path(), order_by, header, line
    )


def write_empty_folder(spark: SparkSession, path: str) -> None:
    """Overwrite previous output with an empty directory. Partitioning avoids an empty part file."""
    _csv_writer(spark.range(0).withColumn("part", lit(0)), path).partitionBy(
        "part"
    ).csv(path)


def numbered_csv_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return ``file_name``, ``wave``, ``file`` and ``records`` for each ``write_numbered_csv`` file."""
    by_file = (
        read_csv(spark, path, schema).select("_metadata.file_name").groupBy("file_name")
    )
    name_parts = split("file_name", "[-.]")
    return by_file.agg(count("*").alias("records")).withColumns(
        {"wave": name_parts[1].cast("int"), "file": name_parts[2].cast("int")}
    )


def is_plain_line(text: Column) -> Column:
    """Check whether preformatted CSV text is a single line that the CSV writer would emit verbatim."""
    return ~text.rlike(_SPECIAL_CHARS_PATTERN)


def write_csv_lines(
    lines_df: DataFrame, path: str, partition_column: str, all_plain: bool
) -> None:
    """Write a column of preformatted CSV text verbatim, partitioned by ``partition_column``.

    Unless ``all_plain`` is set, this falls back to Spark's text writer and renames its part files.
    """
    writer = overwrite_writer(lines_df, path).partitionBy(partition_column)
    if all_plain:
        writer.options(**_RAW_LINE_OPTIONS).csv(path)
    else:
        writer.text(path)
        Location(lines_df.sparkSession, path).change_suffixes(".txt", ".csv")


def _csv_text(spark: SparkSession, columns: Sequence[str]) -> tuple[str, Column]:
    """Return the CSV header for ``columns`` and an expression that serialises each row."""
    header = (
        spark.range(1)
        .select(to_csv(struct(*map(lit, columns)), _CSV_OPTIONS))
        .first()[0]
    )
    return header, to_csv(struct(*map(quoted, columns)), _CSV_OPTIONS)


def _csv_writer(
    rows: DataFrame, path: str, dynamic_overwrite: bool = False
) -> DataFrameWriter:
    return overwrite_writer(rows, path, dynamic_overwrite).options(**_CSV_OPTIONS)
