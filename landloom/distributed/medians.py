"""Exact medians for groups of any size.

Spark's built-in exact median holds a whole group in one task's memory. Here, only groups within
a row limit are sorted in memory. Larger groups use a selection algorithm: estimate bounds on the
median from a sample, count the values below the lower bound in one pass, then rank only the
values within the bounds using a distributed sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, pmod, xxhash64

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.ranking import with_group_row_number
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.years import build_year_columns, stack_years, get_years

GROUP_ROWS_SETTING = "spark.landloom.inMemoryGroupRows"
DEFAULT_GROUP_ROWS = 5_000

# The bounds extend this many standard errors on each side of the sample median.
_BOUND_ERROR_MULTIPLIER = 4


def compute_yearly_medians(
    wide_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Compute the median of each year column per group of non-null ``keys``, ignoring nulls.

    ``id_col`` uniquely identifies a row within its group. ``wide_df`` is scanned several times, so
    it should be cheap to compute. An even count gives the mean of the two middle values.
    """
    small_df, large_df = _split_by_group_size(wide_df, keys)
    medians_df = _compute_medians_in_memory(small_df, keys)
    return (
        medians_df
        if large_df is None
        else medians_df.unionByName(
            _compute_medians_by_selection(large_df, keys, id_col)
        )
    )


def with_medians(
    wide_df: DataFrame, keys: Sequence[str], id_col: str, **templates: str
) -> DataFrame:
    """Add a ``<name>_<year>`` column with the group median for each SQL template and year.

    A template may reference the medians of earlier templates. Small groups are shuffled only once
    for all templates. Also adds ``count_<year>``, the number of non-null areas in the group.
    """
    years = get_years(wide_df)
    small_df, large_df = _split_by_group_size(wide_df, keys)
    window_sql = f"OVER (PARTITION BY {', '.join(keys)})"
    small_df = small_df.select(
        "*", *build_year_columns(f"count({{area}}) {window_sql}", years, "count_")
    )
    for name, template in templates.items():
        small_df = small_df.select(
            "*",
            *build_year_columns(f"median({template}) {window_sql}", years, f"{name}_"),
        )
    if large_df is None:
        return small_df

    counts_df = large_df.groupBy(*keys).agg(
        *build_year_columns("count({area})", years, "count_")
    )
    for name, template in templates.items():
        values_df = large_df.select(
            *keys, id_col, "group_rows", *build_year_columns(template, years)
        )
        medians_df = _compute_medians_by_selection(values_df, keys, id_col)
        large_df = join_dimension(
            large_df,
            medians_df.select(*keys, *build_year_columns("{area}", years, f"{name}_")),
            keys,
        )
    return small_df.unionByName(
        join_dimension(large_df, counts_df, keys).drop("group_rows")
    )


def _get_group_row_limit(wide_df: DataFrame) -> int:
    return int(
        wide_df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
    )


def _split_by_group_size(
    wide_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in memory and larger groups (if any) with ``group_rows``."""
    sizes_df = wide_df.groupBy(*keys).agg(count("*").alias("group_rows"))
    large_groups_df = checkpoint_dataframe(
        sizes_df.filter(col("group_rows") > _get_group_row_limit(wide_df))
    )
    if large_groups_df.isEmpty():
        return wide_df, None
    joined_df = Dimension.of_stored(large_groups_df).join_onto(wide_df, keys, "left")
    return joined_df.filter("group_rows IS NULL").drop("group_rows"), joined_df.filter(
        "group_rows IS NOT NULL"
    )


def _collect_sorted_values(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return wide_df.groupBy(*keys).agg(
        *build_year_columns("sort_array(collect_list({area}))", get_years(wide_df))
    )


def _compute_medians_in_memory(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    median_sql = "(get({area}, int((size({area}) - 1) DIV 2)) + get({area}, int(size({area}) DIV 2))) / 2"
    return _collect_sorted_values(wide_df, keys).select(
        *keys, *build_year_columns(median_sql, get_years(wide_df))
    )


def _compute_medians_by_selection(
    wide_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    years = get_years(wide_df)
    year_keys = [*keys, "year"]
    long_df = wide_df.select(*keys, id_col, stack_years(years, area="{area}")).filter(
        "area IS NOT NULL"
    )
    bounds_df = _estimate_median_bounds(wide_df, keys, id_col)
    bounds_dim = Dimension.measure(
        _validate_median_bounds(long_df, bounds_df, year_keys)
    )
    candidates_df = bounds_dim.join_onto(long_df, year_keys).filter(
        "NOT holds OR area BETWEEN low AND high"
    )
    candidates_df = checkpoint_dataframe(
        candidates_df.select(*year_keys, id_col, "area", "lower_rank", "upper_rank")
    )
    return (
        with_group_row_number(candidates_df, year_keys, ["area", id_col], "rank")
        .filter("rank IN (lower_rank, upper_rank)")
        .groupBy(*keys)
        .agg(*build_year_columns("avg(area) FILTER (WHERE year = {year})", years))
    )


def _estimate_median_bounds(
    wide_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Estimate high-confidence ``low`` and ``high`` bounds on the median per group and year."""
    sample_df = wide_df.filter(
        pmod(xxhash64(id_col), "group_rows") < _get_group_row_limit(wide_df) // 2
    )
    margin_sql = f"{_BOUND_ERROR_MULTIPLIER / 2}D * sqrt(size(areas))"
    return (
        _collect_sorted_values(sample_df, keys)
        .select(*keys, stack_years(get_years(wide_df), areas="{area}"))
        .selectExpr(
            *keys,
            "year",
            f"get(areas, greatest(int(size(areas) / 2 - {margin_sql}), 0)) AS low",
            f"get(areas, least(int(size(areas) / 2 + {margin_sql}), size(areas) - 1)) AS high",
        )
    )


def _validate_median_bounds(
    long_df: DataFrame, bounds_df: DataFrame, year_keys: Sequence[str]
) -> DataFrame:
    """Check whether the bounds contain the median (``holds``) and compute the median's ranks.

    Ranks are relative to the bounded range if it contains the median, otherwise to the whole
    group, so an unrepresentative sample affects performance but never the result.
    """
    counts_df = (
        join_dimension(long_df, bounds_df, year_keys, "left")
        .groupBy(*year_keys, "low", "high")
        .agg(
            expr("(count(1) + 1) DIV 2 AS lower_rank"),
            expr("count(1) DIV 2 + 1 AS upper_rank"),
            expr("count_if(area < low) AS below"),
            expr("count_if(area <= high) AS reached"),
        )
        .withColumn("holds", expr("below < lower_rank AND upper_rank <= reached"))
    )
    return counts_df.withColumns(
        {
            rank: expr(f"{rank} - if(holds, below, 0)")
            for rank in ("lower_rank", "upper_rank")
        }
    ).drop("below", "reached")
