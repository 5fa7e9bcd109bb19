"""Running totals in a pseudo-random order, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from landloom.distributed.joins import join_dimension
from landloom.distributed.staging import get_shuffle_partitions


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    weight: Column,
    output_col: str,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` within each group, ordered by ``hash_col``.

    ``hash_col`` is a uniform 64-bit hash, so its leading bits partition every group into even
    ranges without sampling. Each task sums one range, starting from the total of the preceding
    ranges. Range totals come from ``outline`` if given: the same rows in a cheaper table to scan.
    """
    bits = get_shuffle_partitions(df.sparkSession).bit_length()
    hash_range = shiftright(hash_col, 64 - bits).alias("_range")
    keys = [*group_cols, "_range"]

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    grouped = (df if outline is None else outline).groupBy(*group_cols, hash_range)
    range_offsets = grouped.agg(F.sum(weight).alias("_total")).select(
        *keys, sum_preceding(col("_total"), group_cols, "_range").alias("_start")
    )
    return (
        join_dimension(df.select("*", hash_range), range_offsets, keys)
        .withColumn(output_col, col("_start") + sum_preceding(weight, keys, hash_col))
        .drop("_range", "_start")
    )
