"""Running sums and maxima over groups that may be too large for a single task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, shiftright, struct, zeroifnull

from landloom.distributed.joins import join_dimension

_BLOCK_BITS = 16


def with_running_sums(
    df: DataFrame, group_col: str, position: str, **sums: Column
) -> DataFrame:
    """Add running sums per group, ordered by ``position`` and including the current row.

    ``position`` must be an integer column that is unique within each group. ``df`` is read twice.
    """
    return _with_running_aggregates(
        df, group_col, position, sums, F.sum, lambda acc, x: zeroifnull(acc) + x
    )


def with_running_maxima(
    df: DataFrame, group_col: str, position: str, **maxima: Column
) -> DataFrame:
    """Like ``with_running_sums``, for running maxima; null until the first non-null value."""
    return _with_running_aggregates(df, group_col, position, maxima, F.max, greatest)


def _with_running_aggregates(
    df: DataFrame,
    group_col: str,
    position: str,
    values: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates per block, then merge in the aggregate of preceding blocks."""
    df = df.withColumn("_block", shiftright(position, _BLOCK_BITS))
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        df.groupBy(group_col, "_block")
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .withColumn(
            "_carry",
            struct(*(agg_func(n).over(preceding_window).alias(n) for n in values)),
        )
        .drop(*values)
    )
    block_window = Window.partitionBy(group_col, "_block").orderBy(position)
    running_cols = {
        name: merge_func(col("_carry")[name], agg_func(value).over(block_window))
        for name, value in values.items()
    }
    joined_df = join_dimension(df, carry_df, [group_col, "_block"])
    return joined_df.withColumns(running_cols).drop("_block", "_carry")
