"""A merge-on-read table that supports frequent small upserts without full rewrites."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landloom.sources.stored import StoredTable

# Layers are compacted once their total size reaches this multiple of the oldest one's size.
_COMPACTION_FACTOR = 4


class LayeredTable:
    """A table that stores each batch as a separate layer and merges layers on read with ``merge_fn``.

    ``merge_fn`` must return the same result whether or not some of its input was already merged, as
    keeping the latest record per key does. Compaction is size-tiered, so both the layer count and
    write amplification grow only logarithmically with the size of the feed.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        self._layers = StoredTable(spark, path)
        self._resolve = merge_fn

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the merged rows. ``key_filter`` runs first and must keep all or none of a key's rows."""
        return self._resolve(key_filter(self._layers.read()))

    def exists(self) -> bool:
        return self._layers.exists()

    def has_batch(self, batch_id: int) -> bool:
        return self._layers.has_batch(batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, skipping it if it was already committed before a restart."""
        if self.has_batch(batch_id):
            return
        layers_to_compact = self._ripe_layers()
        if layers_to_compact:
            df = df.unionByName(self._layers.read(layers_to_compact))
        self._layers.add_part(batch_id, self._resolve(df), layers_to_compact, batch_id)

    def _ripe_layers(self) -> list[str]:
        sizes = self._layers.part_sizes()
        newest_first = sorted(sizes, key=int, reverse=True)
        num_to_compact = total_size = 0
        for count, name in enumerate(newest_first, start=1):
            total_size += sizes[name]
            if total_size >= _COMPACTION_FACTOR * sizes[name]:
                num_to_compact = count
        return newest_first[:num_to_compact]
