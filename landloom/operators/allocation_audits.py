"""Data quality checks on the model export for issues that extraction would drop, double-count or mask."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from landloom.distributed.joins import get_broadcast_threshold
from landloom.distributed.screens import build_bloom_predicate, sift
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.areas import area_sum, nan_to_null
from landloom.functions.years import (
    normalise_years,
    stack_years,
    get_year_column_names,
    get_years,
)
from landloom.operators.extraction import RAW_SERIES_KEY, resolve_subregion_ids
from landloom.operators.lookups import Lookups, resolve_names
from landloom.operators.series import sum_series
from landloom.operators.spelling import find_closest_names
from landloom.schema import ALLOCATION_KEY, MODEL_YEARS, SUBREGION

_YEARS_PER_MASK = 63

# Target number of rows per task when grouping by the full key.
_TASK_ROWS = 500_000


def extract_area_balance(
    allocations: DataFrame, lookups: Lookups, years: Sequence[int] = MODEL_YEARS
) -> DataFrame:
    """Reconcile each run's row counts and area by outcome: ``kept``, or the first drop reason."""
    label_totals = allocations.groupBy(
        "scenario",
        *RAW_SERIES_KEY,
        coalesce(col("year").isin(*years), lit(False)).alias("in_listed_year"),
    ).agg(
        count("*").alias("row_count"),
        count_if(nan_to_null("value").isNull()).alias("missing_values"),
        area_sum("value").alias("area"),
    )
    outcome = (
        when(~col("in_listed_year"), "other_year")
        .when(col("glu_name").isNull(), "bad_label")
        .when(col("region_id").isNull(), "unknown_region")
        .when(col("metric_id").isNull(), "unknown_basin")
        .otherwise("kept")
    )
    return (
        resolve_subregion_ids(label_totals, lookups)
        .groupBy("scenario", outcome.alias("fate"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "missing_values", "area")
            )
        )
    )


def unmapped_names(
    allocations: DataFrame, lookups: Lookups, max_edits: int = 2
) -> DataFrame:
    """Return region and basin names that have no id, with the affected area and closest known name."""
    label_totals = allocations.groupBy("scenario", *RAW_SERIES_KEY).agg(
        count("*").alias("row_count"), area_sum("value").alias("area")
    )
    stacked_names = expr(
        "stack(2, 'region', region, region_id, 'basin', glu_name, metric_id) AS (lookup, name, id)"
    )
    unmapped = checkpoint_dataframe(
        resolve_subregion_ids(label_totals, lookups)
        .select("scenario", "row_count", "area", stacked_names)
        .filter("name IS NOT NULL AND id IS NULL")
        .groupBy("lookup", "name")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("scenario").alias("scenario_count"),
            F.sum("area").alias("area"),
        )
    )
    mapped = resolve_names(lookups).dropna(subset=["resolved_id"])
    return unmapped.join(
        find_closest_names(unmapped, mapped, max_edits), ["lookup", "name"], "left"
    )


def find_duplicate_keys(allocations: DataFrame) -> DataFrame:
    """Find duplicate keys using null-safe equality, and flag those with conflicting values.

    Only series that may contain a duplicate year are grouped by key, in tasks of bounded size.
    A fixed-size aggregate resolves most keys: the min and max show whether a key has more than one
    distinct value. An exact distinct count is needed only for the few conflicting keys with three
    or more non-missing values, which a Bloom filter selects without another full shuffle.
    """
    key = struct(*ALLOCATION_KEY).alias("key")
    value = nan_to_null("value") + 0.0
    duplicates = checkpoint_dataframe(
        _find_duplicate_candidates(allocations)
        .groupBy(*ALLOCATION_KEY, "_piece")
        .agg(
            count("*").alias("row_count"),
            count(value).alias("known_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .filter("row_count > 1 OR _piece IS NOT NULL")
        .groupBy(*ALLOCATION_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("known_count").alias("known_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .filter("row_count > 1")
        .withColumn("is_conflict", expr("NOT min_value <=> max_value"))
    )
    unresolved = duplicates.filter("is_conflict AND known_count > 2")
    distinct_counts = (
        allocations.filter(build_bloom_predicate(unresolved, ["scenario"]))
        .filter(build_bloom_predicate(unresolved, ALLOCATION_KEY))
        .groupBy(key)
        .agg(count_distinct(value).alias("counted"))
        .filter("counted > 2")
    )
    inferred_count = when(col("is_conflict"), 2).otherwise(least("known_count", lit(1)))
    return (
        duplicates.select("*", key)
        .join(distinct_counts, "key", "left")
        .withColumn("known_count", coalesce("counted", inferred_count))
        .withColumnRenamed("known_count", "value_count")
        .drop("key", "counted")
    )


def _find_duplicate_candidates(allocations: DataFrame) -> DataFrame:
    """Return rows of series that may contain a duplicate year, partitioned by key and ``_piece``.

    Each row sets its year's bit in its series' bitmasks, so a series with as many set bits as rows
    has no duplicates. Bit collisions between years and hash collisions between series only add
    false positives. ``_piece`` salts the keys of series too large for one task and is otherwise null.
    """
    spark = allocations.sparkSession
    hashed_rows = allocations.select(
        *ALLOCATION_KEY, "value", xxhash64("scenario", *RAW_SERIES_KEY).alias("_series")
    )
    # With a prime modulus, evenly spaced years use every bit before any two collide.
    bit_index_sql = "pmod(nvl(year, 0), 127)"
    bit_count_sql = " + ".join(
        f"bit_count(bit_or(if({bit_index_sql} div 64 = {mask_index}, shiftleft(1L, int({bit_index_sql} % 64)), 0L)))"
        for mask_index in range(2)
    )
    candidate_series = checkpoint_dataframe(
        hashed_rows.groupBy("_series")
        .agg(count("*").alias("_rows"), expr(bit_count_sql).alias("_bits"))
        .filter("_rows > _bits")
        .drop("_bits")
    )
    total_rows = candidate_series.agg(F.sum("_rows")).first()[0] or 0
    num_partitions = max(
        total_rows // _TASK_ROWS + 1, spark.sparkContext.defaultParallelism
    )
    is_skewed = build_bloom_predicate(
        candidate_series.filter(col("_rows") > _TASK_ROWS), ["_series"]
    )
    candidate_rows, _ = sift(
        hashed_rows, candidate_series, ["_series"], get_broadcast_threshold(spark)
    )
    return (
        candidate_rows.withColumn("_piece", when(is_skewed, spark_partition_id()))
        .select(*ALLOCATION_KEY, "_piece", "value")
        .repartition(num_partitions, *ALLOCATION_KEY, "_piece")
    )


def run_completeness(
    allocations: DataFrame, runs: DataFrame, years: Sequence[int] = MODEL_YEARS
) -> DataFrame:
    """Report each run's registration status, row and unit counts, missing years and series with gaps.

    A series counts towards ``gappy_series`` if it has valid values in fewer years than its run as a
    whole. Sets of years are stored as bitmasks, which can be aggregated without a distinct count.
    """
    year_bits = {
        year: (f"mask_{index // _YEARS_PER_MASK}", 1 << index % _YEARS_PER_MASK)
        for index, year in enumerate(normalise_years(years))
    }
    masks = list(dict.fromkeys(mask for mask, _ in year_bits.values()))

    def build_year_mask(mask: str) -> Column:
        cases = (
            f"WHEN {year} THEN {bit}L"
            for year, (year_mask, bit) in year_bits.items()
            if year_mask == mask
        )
        return expr(f"bit_or(CASE year {' '.join(cases)} ELSE 0L END) AS {mask}")

    year_count_sql = " + ".join(f"bit_count({mask})" for mask in masks)
    counts_by_length = (
        allocations.filter(col("year").isin(*years) & nan_to_null("value").isNotNull())
        .groupBy("scenario", *RAW_SERIES_KEY)
        .agg(*map(build_year_mask, masks))
        .groupBy("scenario", expr(f"{year_count_sql} AS length"))
        .agg(count("*").alias("series"), *(bit_or(mask).alias(mask) for mask in masks))
        .withColumns(
            {mask: bit_or(mask).over(Window.partitionBy("scenario")) for mask in masks}
        )
    )
    coverage = counts_by_length.groupBy("scenario", *masks).agg(
        F.sum("series").alias("series_count"),
        expr(f"sum(series) FILTER (WHERE length < {year_count_sql}) AS gappy_series"),
    )
    counts_by_run = (
        allocations.groupBy("scenario", "units")
        .count()
        .groupBy("scenario")
        .agg(F.sum("count").alias("row_count"), count("units").alias("unit_count"))
    )
    registered_runs = runs.select("scenario", lit(True).alias("is_registered"))
    missing_years = (
        expr(f"if(({mask} & {bit}L) = 0, '{y}', NULL)")
        for y, (mask, bit) in year_bits.items()
    )
    return (
        counts_by_run.join(coverage, "scenario", "left")
        .join(registered_runs, "scenario", "full")
        .fillna(0)
        .fillna(False)
        .select(
            "scenario",
            "is_registered",
            "row_count",
            "unit_count",
            concat_ws(",", *missing_years).alias("missing_years"),
            "series_count",
            "gappy_series",
        )
    )


def land_total_drift(series: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return the years in which a subregion's total area drifts from its total in the run's first year."""
    years = get_years(series)
    return (
        sum_series(series, "scenario", *SUBREGION)
        .withColumn("base_area", coalesce(*get_year_column_names(years)))
        .select(
            "scenario", *SUBREGION, stack_years(years, total_area="{area}"), "base_area"
        )
        .withColumn("drift", col("total_area") - col("base_area"))
        .filter(F.abs("drift") > tolerance * F.abs("base_area"))
    )
