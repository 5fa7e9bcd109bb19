"""Jobs that load, report on or split delivered CSV files."""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    monotonically_increasing_id,
    posexplode,
    when,
)

from landloom.distributed.joins import Dimension
from landloom.distributed.staging import (
    checkpoint_dataframe,
    run_concurrently,
    get_shuffle_partitions,
)
from landloom.functions.csv_text import strip_carriage_return
from landloom.operators.deliveries import (
    LAYOUTS,
    LINE_KEY,
    PROJECTED_LAYOUT,
    FileLayout,
    get_accepted_rows,
    validate_lines,
    parse_file_headers,
    build_file_report,
    build_observed_layout,
    get_rejected_lines,
    split_projected_lines,
)
from landloom.operators.shares import validate_classes
from landloom.operators.split import BLOCK_COLUMN, block_order
from landloom.schema import SUBREGION
from landloom.sources.csv_files import is_plain_line, write_csv_lines
from landloom.sources.outputs import FILE_FOLDER, safe_folder_name, write_table
from landloom.sources.stored import StoredTable

_ACCEPTED, _REJECTED = "accepted", "rejected"

# Pickle this module by value so executors can run the batch function without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DeliveryTable:
    """Table at ``path`` holding all lines loaded so far for one file layout.

    Accepted and rejected lines are appended atomically, so a failure never partially loads a file.
    """

    def __init__(self, spark: SparkSession, path: str, layout: FileLayout):
        self._table = StoredTable(spark, path)
        self._layout = layout

    def load(self, lines: DataFrame) -> None:
        """Append the files in ``lines``, skipping file names that are already loaded."""
        is_rejected = col("reason").isNotNull()
        validated = validate_lines(
            self._table.unseen(lines, "file_name"), self._layout
        ).select(
            *LINE_KEY,
            *self._layout.names,
            *(["years", "areas"] if self._layout.has_years else []),
            when(is_rejected, col("line_text")).alias("line_text"),
            "reason",
        )
        self._table.append(validated, when(is_rejected, _REJECTED).otherwise(_ACCEPTED))

    def accepted(self) -> DataFrame:
        """Return the accepted lines as typed rows, with their file name and line number."""
        return get_accepted_rows(self._table.read([_ACCEPTED]), self._layout)

    def rejected(self) -> DataFrame:
        """Return the file name, line number, text and reason for each rejected line."""
        return get_rejected_lines(self._table.read([_REJECTED]))


def report_deliveries(
    lines: DataFrame, layouts: Sequence[FileLayout] = LAYOUTS
) -> DataFrame:
    """Report missing columns, rejected line counts and rejection reasons for each file."""
    return build_file_report(lines, layouts)


def split_deliveries(
    lines: DataFrame,
    target: str,
    classes: Sequence[str],
    output: str,
    metric: str = "basin_id",
) -> DataFrame:
    """Split every delivered projected file by the shares of all delivered observed files.

    Each file with a valid header becomes one CSV folder under ``<output>/split``, with its own
    columns. In name order, its part files list the new classes in reverse order and then the
    passthrough lines, regardless of file size. Rejected observed and projected lines are written to
    ``<output>/rejected``. Returns one row per written line and year.
    """
    validate_classes(classes)
    spark = lines.sparkSession
    observed_layout = build_observed_layout(classes, metric)
    observed, projected = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(validate_lines(lines, observed_layout)),
        lambda: checkpoint_dataframe(validate_lines(lines, PROJECTED_LAYOUT)),
    )
    rows = split_projected_lines(
        projected, get_accepted_rows(observed, observed_layout), target, classes, metric
    )
    rejected = get_rejected_lines(observed).unionByName(get_rejected_lines(projected))
    headers = parse_file_headers(lines, PROJECTED_LAYOUT).filter("missing_columns = ''")
    run_concurrently(
        spark,
        lambda: _write_files(rows, headers, f"{output}/split"),
        lambda: write_table(rejected, f"{output}/rejected"),
    )
    return get_accepted_rows(rows, PROJECTED_LAYOUT).select(
        *LINE_KEY, *SUBREGION, "landclass", "year", "area"
    )


def _write_files(rows: DataFrame, headers: DataFrame, path: str) -> None:
    """Write all files in one pass as preformatted CSV lines, since their schemas can differ."""
    header = strip_carriage_return(col("line_text")).alias("header")
    header_dim = Dimension.measure(headers.select("file_name", header))
    body = header_dim.join_onto(
        rows.select("file_name", BLOCK_COLUMN, "line_no", "line_text"), ["file_name"]
    )
    all_lines = rows.select("line_text").union(header_dim.rows.select("header"))
    all_plain = all_lines.filter(~is_plain_line(col("line_text"))).isEmpty()
    sort_keys = [FILE_FOLDER, isnotnull("line_no"), block_order(), "line_no"]
    batch_schema = f"{FILE_FOLDER} string, header string, text string, place bigint"
    output_lines = (
        body.unionByName(header_dim.rows, allowMissingColumns=True)
        .withColumn(FILE_FOLDER, safe_folder_name(col("file_name")))
        .repartitionByRange(get_shuffle_partitions(rows.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            FILE_FOLDER,
            "header",
            "line_text",
            monotonically_increasing_id().alias("place"),
        )
        .mapInArrow(_deduplicate_headers, batch_schema)
        .select(
            FILE_FOLDER, "place", posexplode(array_compact(array("header", "text")))
        )
        .sortWithinPartitions(FILE_FOLDER, "place", "pos")
        .drop("place", "pos")
    )
    write_csv_lines(output_lines, path, FILE_FOLDER, all_plain)


def _deduplicate_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the header only on each file's first row within the partition."""
    previous_folder = pa.nulls(1, pa.string())
    for batch in batches:
        folders = batch[FILE_FOLDER]
        is_first = pc.not_equal(
            folders, pa.concat_arrays([previous_folder, folders[:-1]])
        ).fill_null(True)
        header = pc.if_else(is_first, batch["header"], None)
        columns = [folders, header, batch["line_text"], batch["place"]]
        yield pa.record_batch(columns, names=[FILE_FOLDER, "header", "text", "place"])
        previous_folder = folders[-1:]
