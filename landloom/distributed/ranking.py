"""Distributed row numbering that avoids windows, which process each group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from landloom.distributed.joins import join_dimension
from landloom.distributed.staging import checkpoint_dataframe

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_POSITION_BITS = 33


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add consecutive, 1-based row numbers ordered by ``order_by``.

    The rows are range-partitioned, sorted and checkpointed, so executor loss cannot renumber them.
    Only one count per partition is collected. Output partitions are in ascending order;
    ``ranges`` sets the partition count, which Spark chooses by default.
    """
    sorted_df = checkpoint_dataframe(
        rows.repartitionByRange(*([ranges] if ranges else []), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _POSITION_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        name, partition_offset + col(name).bitwiseAND(2**_POSITION_BITS - 1)
    )


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add 1-based row numbers within each group of non-null ``keys``.

    A large group can span multiple range partitions.
    """
    return renumber_within_groups(
        number_rows(rows, [*keys, *order_by], name), keys, name
    )


def renumber_within_groups(
    numbered_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Restart row numbers at 1 per group of ``keys``. Each group's numbers must be consecutive."""
    offsets_df = numbered_df.groupBy(*keys).agg(F.min(name).alias("_start"))
    return (
        join_dimension(numbered_df, offsets_df, keys)
        .withColumn(name, col(name) - col("_start") + 1)
        .drop("_start")
    )
