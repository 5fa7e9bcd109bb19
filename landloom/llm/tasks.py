"""Utilities for operators that run Python inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import landloom
from landloom.distributed.staging import get_checkpoint_dir
from landloom.sources.folders import Location, TempFolder

_ARCHIVE_NAME = "landloom-for-tasks.zip"
_SHIP_LIBRARY_LOCK = Lock()
_ROWS_PER_BATCH = 256
_BYTES_PER_BATCH = 1 << 23


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        if not any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            sc.addPyFile(_write_archive(spark).uri())


def _write_archive(spark: SparkSession) -> Location:
    package_dir = Path(landloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    temp_dir = TempFolder(Location(spark, get_checkpoint_dir(spark)), "library")
    (temp_dir / _ARCHIVE_NAME).create_bytes(buffer.getvalue())
    temp_dir.discard_at_exit()
    return temp_dir / _ARCHIVE_NAME


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, but always sort-based, which is several times faster for integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the 64-bit integers."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> np.uint64(31)


def to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a matrix, one row per value."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order, using Arrow batches.

    Only a small batch of rows is materialised as Python objects at a time. Columns missing from
    an output row are null.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(_iter_rows(batches)):
            buffer.append(row)
            buffer_size += _estimate_size(row.values())
            if len(buffer) == _ROWS_PER_BATCH or buffer_size > _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _estimate_size(values: Iterable) -> int:
    """Estimate the total size of the strings, bytes and arrays in ``values``, recursively."""
    size = 0
    for value in values:
        if isinstance(value, (str, bytes, np.ndarray)):
            size += len(value)
        elif isinstance(value, (list, tuple)):
            size += _estimate_size(value)
    return size
