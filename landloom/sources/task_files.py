"""Write many small files directly from tasks to a directory mounted on all executors.

For small files, the overhead of Hadoop's writers and committers far exceeds the write time. Instead,
Spark shuffles and sorts the rows by file path, and each task streams them to its files in sequence.
Each file is written atomically, so task retries are safe.

Functions that run in tasks are nested so that executors do not need this package installed.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

FILE_PATH = "_file_path"

_Batches = Iterator[pa.RecordBatch]


def write_text_files(
    df: DataFrame,
    output_dir: str,
    order_by: Sequence[Column | str],
    header: str,
    line: Column,
) -> None:
    """Write one text file per ``FILE_PATH``, containing the ``header`` and each row's ``line``."""
    write_presorted_text_files(
        _partition_by_file(df, order_by), output_dir, header, line
    )


def write_presorted_text_files(
    df: DataFrame, output_dir: str, header: str, line: Column
) -> None:
    """Like ``write_text_files``, but each file's rows must already be contiguous in one partition."""

    def write_text(file_path: Path, batches: _Batches) -> None:
        with file_path.open("wb") as stream:
            stream.write(header.encode() + b"\n")
            for batch in batches:
                stream.write(b"\n".join(batch.column(0).to_pylist()) + b"\n")

    lines_df = df.select(FILE_PATH, line.cast("binary").alias("line"))
    _write_files_in_tasks(lines_df, output_dir, write_text, alone=False).count()


def write_single_parquet_files(
    df: DataFrame, output_dir: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Lazily write each ``FILE_PATH`` as the only file in its subdirectory, returning the written paths.

    Subdirectories that contain other data files are skipped and omitted from the result.
    """

    def write_parquet(file_path: Path, batches: _Batches) -> None:
        first_batch = next(batches)
        with pq.ParquetWriter(
            file_path, first_batch.schema, store_schema=False
        ) as writer:
            writer.write_batch(first_batch)
            for batch in batches:
                writer.write_batch(batch)

    return _write_files_in_tasks(
        _partition_by_file(df, order_by), output_dir, write_parquet, alone=True
    )


def _partition_by_file(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return df.repartition(FILE_PATH).sortWithinPartitions(FILE_PATH, *order_by)


def _write_files_in_tasks(
    df: DataFrame,
    output_dir: str,
    write_file: Callable[[Path, _Batches], None],
    alone: bool,
) -> DataFrame:
    def split_by_path(batches: _Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            data = batch.select(
                [name for name in batch.schema.names if name != FILE_PATH]
            )
            encoded_paths = pc.run_end_encode(batch.column(FILE_PATH))
            run_ends = encoded_paths.run_ends.to_pylist()
            for path, start, end in zip(
                encoded_paths.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield path, data.slice(start, end - start)

    def write_partition(batches: _Batches) -> _Batches:
        written_paths = []
        for path, chunks in groupby(split_by_path(batches), lambda chunk: chunk[0]):
            target_path = Path(output_dir, path)
            if "/" in path:
                target_path.parent.mkdir(exist_ok=True)
            if alone and any(
                existing != target_path
                for existing in target_path.parent.glob("[!._]*")
            ):
                continue
            temp_path = target_path.with_name(f".{uuid.uuid4().hex}.draft")
            write_file(temp_path, (batch for _, batch in chunks))
            temp_path.replace(target_path)
            written_paths.append(path)
        yield pa.record_batch([pa.array(written_paths, pa.string())], [FILE_PATH])

    return df.mapInArrow(write_partition, f"{FILE_PATH} string")
