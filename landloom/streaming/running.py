"""Helpers for running streaming queries, and shared stream transformations."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landloom.sources.folders import Location
from landloom.sources.stored import StoredTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions before the shuffle, so a hot key sends only a few rows to its task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's output and checkpoint location, and its execution settings.

    Without a trigger ``interval`` such as ``"1 minute"``, the job processes the available data and
    stops. ``partitions`` is the number of state partitions. It defaults to the session's
    parallelism and cannot be changed after the first start.
    """

    spark: SparkSession
    output: str
    interval: str | None = None
    partitions: int | None = None

    def table(self, name: str) -> StoredTable:
        """Return the stored table ``name`` under the job's output path."""
        return StoredTable(self.spark, f"{self.output}/{name}")

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its id."""
        return self._start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch), name
        )

    def keep_current(
        self,
        aggregate_df: DataFrame,
        name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Start a complete-mode query that rewrites a small aggregate table after each batch."""
        table = self.table(name)

        def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
            table.replace(transform(batch_df), batch_id=batch_id)

        return self.each_batch(aggregate_df, name, overwrite_table, "complete")

    def append_to_folder(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Start a query that appends each row exactly once to the Parquet folder ``name``."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.output}/{name}"
        )
        return self._start(writer, name)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger)
        settings = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": self._fixed_partitions(),
        }
        with _QUERY_START_LOCK, _override_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.output}/checkpoints/{name}")

    def _fixed_partitions(self) -> int:
        partitions_file = Location(self.spark, f"{self.output}/checkpoints/_partitions")
        if not partitions_file.exists():
            partitions_file.create_text(
                str(self.partitions or self.spark.sparkContext.defaultParallelism)
            )
        return int(partitions_file.read_text())


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings.

    A query copies the session's settings when it starts, so it is safe to restore them afterwards.
    """
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, no matter how often or how late duplicates arrive.

    Rows with equal keys are assumed to be identical. Streaming deduplication shuffles every row by
    key, so duplicates are first dropped map-side, within each Arrow batch, to keep a heavily
    repeated message from overloading one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
