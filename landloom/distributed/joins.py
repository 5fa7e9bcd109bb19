"""Joins between a large, possibly skewed fact table and a dimension with few rows per key.

The dimension is broadcast only after a size check. Above the broadcast threshold, both sides
are shuffled and hot keys are salted to distribute their rows across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from landloom.distributed.screens import sift
from landloom.distributed.staging import checkpoint_dataframe, get_shuffle_partitions
from landloom.functions.columns import as_column

BROADCAST_SETTING = "spark.landloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Assumed maximum ratio of a lookup table's in-memory size to its compressed file size.
_FILE_EXPANSION_FACTOR = 64
_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32

# A Bloom filter uses a few bytes per key versus hundreds for a broadcast table, but needs extra
# scans. It is used for tables larger than this fraction of the broadcast threshold.
_BLOOM_FILTER_THRESHOLD_RATIO = 1 / 16

# Any key outside the 200 most frequent accounts for less than 0.5% of the rows.
_MAX_HOT_KEYS = 200
_SAMPLE_FRACTION = 0.01
_SALT_COLUMN = "_salt"

# Streaming joins replicate the entire dimension, so they use fewer salt buckets.
_STREAM_SALT_BUCKETS = 16


@dataclass(frozen=True)
class Dimension:
    """A materialized table with few rows per key, and whether it is small enough to broadcast."""

    rows: DataFrame
    fits: bool
    measured_bytes: int = 0

    @classmethod
    def measure(cls, df: DataFrame) -> "Dimension":
        """Checkpoint ``df`` and compare its measured size with the broadcast threshold."""
        return cls.of_stored(checkpoint_dataframe(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> "Dimension":
        """Like ``measure``, for a DataFrame read directly from a table or checkpoint."""
        size_bytes = df.agg(F.sum(_estimate_row_bytes(df.schema))).first()[0] or 0
        return cls(
            df, size_bytes <= get_broadcast_threshold(df.sparkSession), size_bytes
        )

    def join_onto(
        self, fact_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``fact_df`` to this dimension; ``how`` is inner, left, semi or anti."""
        # Re-alias the join keys: Spark can confuse a checkpoint's columns with its source's.
        dim_df = self.rows.withColumns({name: as_column(name) for name in on})
        if self.fits:
            return fact_df.join(broadcast(dim_df), list(on), how)
        return _salted_join(fact_df, dim_df, on, how)

    def join_sparsely(
        self, fact_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like ``join_onto``, for joins where few fact rows match. The rest skip the shuffle.

        Unless the dimension is very small, only a Bloom filter of its keys is collected and
        broadcast.
        """
        threshold = get_broadcast_threshold(fact_df.sparkSession)
        # Equal values are only guaranteed the same hash if their data types match.
        same_type_keys = [
            n for n in on if fact_df.schema[n].dataType == self.rows.schema[n].dataType
        ]
        if not same_type_keys or (
            self.fits
            and self.measured_bytes <= threshold * _BLOOM_FILTER_THRESHOLD_RATIO
        ):
            return self.join_onto(fact_df, on, how)
        candidates_df, unmatched_df = sift(
            fact_df, self.rows, same_type_keys, threshold
        )
        joined_df = Dimension(self.rows, fits=False).join_onto(candidates_df, on, how)
        if how in ("left", "anti"):
            return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        return joined_df


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``fact_df`` to a dimension that grows with the data. Evaluates ``dim_df`` eagerly."""
    return Dimension.measure(dim_df).join_onto(fact_df, on, how)


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a manually maintained lookup table, skipping the size scan if its files are small."""
    file_bytes = int(
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if file_bytes * _FILE_EXPANSION_FACTOR <= get_broadcast_threshold(
        lookup_df.sparkSession
    ):
        return Dimension(lookup_df, fits=True).join_onto(fact_df, on, how)
    return join_dimension(fact_df, lookup_df, on, how)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_row_bytes(schema: StructType) -> Column:
    row_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType, ArrayType, StructType)):
            row_bytes += zeroifnull(octet_length(as_column(field.name).cast("string")))
        if isinstance(field.dataType, ArrayType):
            row_bytes += zeroifnull(array_size(as_column(field.name))) * _FIELD_BYTES
    return row_bytes


def _salted_join(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts only hot keys and replicates only their dimension rows.

    Hot key sampling affects partitioning but never the result. The salt comes from the input
    partition ID, so it distributes even identical rows and, unlike a random salt, is stable across
    task retries. Streams cannot be sampled, so all of their keys are salted.
    """
    num_salts = get_shuffle_partitions(fact_df.sparkSession)
    if fact_df.isStreaming:
        num_salts = min(num_salts, _STREAM_SALT_BUCKETS)
        is_hot = lit(True)
    else:
        is_hot = _is_hot_key(fact_df, on)
    salted_df = fact_df.withColumn(
        _SALT_COLUMN, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = dim_df.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df.hint("merge"), [*on, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _is_hot_key(fact_df: DataFrame, on: Sequence[str]) -> Column:
    key_hash = xxhash64(
        *(as_column(name).cast(fact_df.schema[name].dataType) for name in on)
    )
    sample_df = fact_df.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    key_counts_df = (
        sample_df.groupBy("key").count().filter("count > 1").orderBy(desc("count"))
    )
    return key_hash.isin([row.key for row in key_counts_df.take(_MAX_HOT_KEYS)])
