"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from landloom.sources.folders import Location, TempFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="landloom-")


def make_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def staged(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``checkpoint_dataframe``, but write a Parquet table, for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which a self-join squares in every iteration
    until planning stalls. A Parquet table reports its actual size. It is deleted at process exit.
    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    temp_dir, staged_df = _write_staged(rows, *partition_by)
    temp_dir.discard_at_exit()
    return staged_df


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``staged``, for a large table that is deleted when the context exits."""
    temp_dir, staged_df = _write_staged(rows)
    try:
        yield staged_df
    finally:
        temp_dir.discard()


class LayeredStagingTable:
    """An append-only staging table for loops where each iteration changes only some rows."""

    def __init__(self, initial_df: DataFrame):
        self._paths: list[str] = []
        self.add(initial_df)

    def add(self, rows: DataFrame) -> None:
        """Append ``rows`` as the ``newest`` layer. The schema must match the first layer's."""
        temp_dir, self.newest = _write_staged(rows)
        temp_dir.discard_at_exit()
        self._paths.append(temp_dir.path)

    def read(self) -> DataFrame:
        """Read all layers in a single scan."""
        return self.newest.sparkSession.read.schema(self.newest.schema).parquet(
            *self._paths
        )


def _write_staged(rows: DataFrame, *partition_by: str) -> tuple[TempFolder, DataFrame]:
    spark = rows.sparkSession
    temp_dir = TempFolder(Location(spark, get_checkpoint_dir(spark)), "staged")
    rows.write.parquet(temp_dir.path, partitionBy=partition_by or None)
    return temp_dir, spark.read.schema(rows.schema).parquet(temp_dir.path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
