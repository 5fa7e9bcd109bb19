"""Cross-run statistics: spread, outliers, deltas from parent runs and parameter sensitivity.

Inputs are series tables (see ``series``). The number of runs is unbounded, so a group's runs are
never collected into a single task without checking the group size first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from landloom.distributed.joins import Dimension
from landloom.distributed.medians import with_medians, compute_yearly_medians
from landloom.distributed.staging import (
    checkpoint_dataframe,
    get_shuffle_partitions,
    staged,
)
from landloom.functions.areas import area_sum
from landloom.functions.years import build_year_columns, stack_years, get_years
from landloom.operators.series import sum_series
from landloom.schema import BASE_YEAR, MID_YEAR, RUN_PARAMETERS, SERIES_KEY, SUBREGION

SUBREGION_CLASS_KEY = (*SUBREGION, "landclass")

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000
# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def with_study(series_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Aggregate series by class and add each run's ``study``, dropping unregistered runs."""
    return sum_series(series_df, *SERIES_KEY).join(
        runs_df.select("scenario", "study"), "scenario"
    )


def ensemble_spread(series_df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact median of area across runs.

    Returns one row per subregion, class and year. Missing values are excluded, not treated as 0.
    """
    years = get_years(series_df)
    series_df = checkpoint_dataframe(sum_series(series_df, *SERIES_KEY))
    areas_df = series_df.select(*SUBREGION_CLASS_KEY, stack_years(years, area="{area}"))
    stats_df = (
        areas_df.filter("area IS NOT NULL")
        .groupBy(*SUBREGION_CLASS_KEY, "year")
        .agg(
            count("*").alias("run_count"),
            avg("area").alias("mean_area"),
            stddev_samp("area").alias("stddev_area"),
            F.min("area").alias("min_area"),
            F.max("area").alias("max_area"),
        )
    )
    medians_df = compute_yearly_medians(
        series_df, SUBREGION_CLASS_KEY, "scenario"
    ).select(*SUBREGION_CLASS_KEY, stack_years(years, median_area="{area}"))
    return stats_df.join(medians_df, [*SUBREGION_CLASS_KEY, "year"]).selectExpr(
        *SUBREGION_CLASS_KEY,
        "year",
        "run_count",
        "mean_area",
        "if(run_count > 1 AND min_area = max_area, 0D, stddev_area) AS stddev_area",
        "min_area",
        "median_area",
        "max_area",
    )


def outlier_areas(
    series_df: DataFrame,
    runs_df: DataFrame,
    mad_threshold: float = 10.0,
    min_deviation: float = 0.001,
    min_runs: int = 4,
) -> DataFrame:
    """Find areas more than ``mad_threshold`` median absolute deviations from their study's median.

    Medians are used because the outliers themselves would inflate a standard deviation.
    """
    years = get_years(series_df)
    group_keys = ["study", *SUBREGION_CLASS_KEY]
    with_medians_df = with_medians(
        checkpoint_dataframe(with_study(series_df, runs_df)),
        group_keys,
        "scenario",
        median="{area}",
        deviation="abs({area} - median_{year})",
    )
    stacked_years = stack_years(
        years,
        area="{area}",
        median_area="median_{year}",
        median_deviation="deviation_{year}",
        run_count="count_{year}",
    )
    abs_deviation = F.abs(col("area") - col("median_area"))
    return (
        with_medians_df.select("scenario", *group_keys, stacked_years)
        .filter(col("run_count") >= min_runs)
        .filter(
            (abs_deviation > mad_threshold * col("median_deviation"))
            & (abs_deviation > min_deviation)
        )
        .drop("run_count")
    )


def compute_delta_from_parent(series_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute the area difference between each run and its parent, by region, class and year.

    Only years present in both runs are compared. A class missing from one run is treated as 0.
    """
    years = get_years(series_df)
    regional_df = checkpoint_dataframe(
        sum_series(series_df, "scenario", "region_id", "landclass")
    )
    run_pairs_df = runs_df.filter("parent_scenario != scenario").select(
        "scenario", "parent_scenario"
    )
    run_pairs_df = staged(_with_shared_years(run_pairs_df, regional_df))

    join_keys = ["scenario", "parent_scenario", "region_id", "landclass"]
    shared_year_area_sql = "if(both_{year}, {area}, NULL)"
    child_df = regional_df.join(run_pairs_df, "scenario").select(
        *join_keys, *build_year_columns(shared_year_area_sql, years)
    )
    # Many runs can share one parent, so the child side of the join may be skewed.
    parent_dim = Dimension.of_stored(
        regional_df.withColumnRenamed("scenario", "parent_scenario")
    )
    parent_df = parent_dim.join_onto(run_pairs_df, ["parent_scenario"]).select(
        *join_keys, *build_year_columns(shared_year_area_sql, years, "parent_")
    )

    stacked_years = stack_years(
        years,
        area="coalesce({area}, 0D)",
        parent_area="coalesce(parent_{year}, 0D)",
        is_compared="coalesce({area}, parent_{year}) IS NOT NULL",
    )
    return (
        child_df.join(parent_df, join_keys, "full")
        .select(*join_keys, stacked_years)
        .filter("is_compared")
        .drop("is_compared")
        .withColumn("delta", col("area") - col("parent_area"))
        .withColumn("relative_delta", try_divide("delta", "parent_area"))
    )


def _with_shared_years(run_pairs_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Add ``both_<year>`` flags, true when a run and its parent both have data for that year."""
    years = get_years(series_df)
    year_coverage_df = series_df.groupBy(col("scenario").alias("member")).agg(
        *build_year_columns("any({area} IS NOT NULL)", years, "has_")
    )
    in_both_sql = "any(has_{year} AND member = scenario) AND any(has_{year} AND member != scenario)"
    shared_years_df = (
        run_pairs_df.withColumn("member", explode(array("scenario", "parent_scenario")))
        .join(year_coverage_df, "member")
        .groupBy("scenario")
        .agg(*build_year_columns(in_both_sql, years, "both_"))
    )
    # Repartition for parallelism: each of these few rows later fans out to all its parent's rows.
    num_partitions = get_shuffle_partitions(series_df.sparkSession)
    return run_pairs_df.join(shared_years_df, "scenario").repartition(
        num_partitions, "scenario"
    )


def parameter_sensitivity(
    series_df: DataFrame,
    runs_df: DataFrame,
    start_year: int = BASE_YEAR,
    end_year: int = MID_YEAR,
) -> DataFrame:
    """Compute the slope and correlation of each class's land share change against each parameter.

    Both are null with fewer than three runs, or if the parameter or the change is constant.
    """
    run_window = Window.partitionBy("scenario")
    responses_df = (
        series_df.dropna("all", subset=[str(start_year), str(end_year)])
        .groupBy("scenario", "landclass")
        .agg(
            area_sum(str(start_year)).alias("before"),
            area_sum(str(end_year)).alias("after"),
        )
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(run_window)
                for name in ("before", "after")
            }
        )
        .filter("all_before > 0 AND all_after > 0")
        .selectExpr(
            "scenario",
            "landclass",
            "after / all_after - before / all_before AS response",
        )
    )
    settings_df = (
        responses_df.join(runs_df, "scenario")
        .unpivot(
            ["landclass", "response"], list(RUN_PARAMETERS), "parameter", "setting"
        )
        .dropna(subset=["setting"])
    )
    is_valid_sample = expr(
        "count(1) >= 3 AND min(setting) < max(setting) AND min(response) < max(response)"
    )
    covariance = covar_pop("setting", "response")
    stddev_product = stddev_pop("setting") * stddev_pop("response")
    return settings_df.groupBy("landclass", "parameter").agg(
        count("*").alias("run_count"),
        when(is_valid_sample, try_divide(covariance, var_pop("setting"))).alias(
            "slope"
        ),
        when(is_valid_sample, try_divide(covariance, stddev_product)).alias(
            "correlation"
        ),
    )


def estimate_growth_quantiles(series_df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of growth since the first year, per class."""
    base_year, *later_years = get_years(series_df)
    ratios_df = (
        sum_series(series_df, *SERIES_KEY)
        .filter(col(str(base_year)) > 0)
        .select(
            "landclass", stack_years(later_years, ratio=f"{{area}} / `{base_year}`")
        )
        .filter("ratio IS NOT NULL")
    )
    quantiles_df = ratios_df.groupBy("landclass", "year").agg(
        count("*").alias("series_count"),
        percentile_approx("ratio", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY).alias("band"),
    )
    return quantiles_df.selectExpr(
        "landclass",
        "year",
        "series_count",
        "band[0] AS p05",
        "band[1] AS p50",
        "band[2] AS p95",
    )


def estimate_distinct_counts(allocations_df: DataFrame) -> DataFrame:
    """Estimate distinct run, label and series counts, per region and overall.

    One scan builds fixed-size HyperLogLog sketches per region, and their union gives the total.
    """
    distinct_keys = {
        "scenario_count": ["scenario"],
        "label_count": ["land_allocation"],
        "series_count": ["scenario", "region", "land_allocation"],
    }
    sketches_df = checkpoint_dataframe(
        allocations_df.filter("region IS NOT NULL AND land_allocation IS NOT NULL")
        .groupBy("region")
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
                for name, columns in distinct_keys.items()
            ),
        )
    )
    overall_df = sketches_df.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in distinct_keys),
    )
    return sketches_df.unionByName(overall_df, allowMissingColumns=True).select(
        expr("if(region IS NULL, 'all', 'region') AS scope"),
        "region",
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in distinct_keys),
    )
