"""Per-run metrics: area totals, management shares, change over time and class transitions.

Inputs are series tables (see ``series``). Window partitions span the classes or basins of one run,
so their size is bounded by the model and does not grow with the ensemble.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    element_at,
    expr,
    get,
    inline,
    row_number,
    struct,
    try_divide,
)

from landloom.distributed.staging import checkpoint_dataframe, get_shuffle_partitions
from landloom.functions.labels import HIGH_MANAGEMENT, IRRIGATED, STANDARD_GRAMMAR
from landloom.functions.years import (
    consecutive_pairs,
    build_year_columns,
    non_null_points,
    stack_years,
    get_year_column_names,
    get_years,
)
from landloom.operators.series import compute_forest_areas, sum_series
from landloom.schema import BASE_YEAR, END_YEAR, SERIES_KEY, SUBREGION


def compute_management_shares(label_series_df: DataFrame) -> DataFrame:
    """Compute crop area and its irrigated and high-management shares per run, region and year.

    Expects the output of ``build_label_series``, which keeps management levels separate.
    """
    years = get_years(label_series_df)
    last_token = element_at(STANDARD_GRAMMAR.tokens(col("land_allocation")), -1)
    crops_df = label_series_df.filter(col("water_use") != "").withColumns(
        {
            "crop": col("base_class"),
            "is_irrigated": col("water_use").endswith(IRRIGATED),
            "is_high": last_token == HIGH_MANAGEMENT,
        }
    )
    totals_df = crops_df.groupBy("scenario", "region_id", "crop").agg(
        *build_year_columns("sum({area})", years),
        *build_year_columns(
            "sum({area}) FILTER (WHERE is_irrigated)", years, "irrigated_"
        ),
        *build_year_columns("sum({area}) FILTER (WHERE is_high)", years, "high_"),
    )
    stacked_years = stack_years(
        years,
        total_area="{area}",
        irrigated_share="try_divide(coalesce(irrigated_{year}, 0D), {area})",
        high_share="try_divide(coalesce(high_{year}, 0D), {area})",
    )
    return totals_df.select("scenario", "region_id", "crop", stacked_years).filter(
        "total_area IS NOT NULL"
    )


def land_rollup(series_df: DataFrame) -> DataFrame:
    """Roll up each class's area and land share to region, basin and world levels."""
    years = get_years(series_df)
    levels_sql = "stack(3, 'region', region_id, 'basin', metric_id, 'world', 0L) AS (level, place_id)"
    group_keys = ["scenario", "level", "place_id"]
    class_areas_df = sum_series(
        series_df.selectExpr("*", levels_sql), *group_keys, "landclass"
    )
    totals = build_year_columns(
        f"sum({{area}}) OVER (PARTITION BY {', '.join(group_keys)})", years, "total_"
    )
    return (
        class_areas_df.select("*", *totals)
        .select(
            *group_keys,
            "landclass",
            stack_years(years, area="{area}", total="total_{year}"),
        )
        .filter("area IS NOT NULL")
        .withColumn("share", try_divide("area", "total"))
        .select("scenario", "year", "level", "place_id", "landclass", "area", "share")
    )


def compute_change_by_step(series_df: DataFrame) -> DataFrame:
    """Compute each series' area change since its previous and first non-null years."""
    steps_df = (
        sum_series(series_df, *SERIES_KEY)
        .withColumn("points", non_null_points(get_years(series_df)))
        .withColumn("first_area", get("points", 0)["area"])
        .select(*SERIES_KEY, "first_area", inline(consecutive_pairs(col("points"))))
    )
    return steps_df.selectExpr(
        *SERIES_KEY,
        "later.year AS year",
        "earlier.year AS previous_year",
        "later.area AS area",
        "later.area - earlier.area AS area_change",
        "(later.area - earlier.area) / (later.year - earlier.year) AS annual_change",
        "later.area - first_area AS total_change",
    )


def land_transitions(series_df: DataFrame) -> DataFrame:
    """Estimate the area converted from each land class to each other class, per run.

    For each subregion and step between consecutive year columns, a shrinking class's loss is
    allocated to the growing classes in proportion to their gains. Dividing by the larger of total
    loss and total gain ensures that no class's flows exceed its net change. All steps are stored in
    one row, so classes are paired once per subregion instead of once per step.
    """
    years = get_years(series_df)
    steps = [(f"`{before}`", f"`{after}`") for before, after in pairwise(years)]
    group_keys = ["scenario", *SUBREGION]

    def build_step_exprs(template: str) -> list[str]:
        return [
            template.format(i=i, before=before, after=after)
            for i, (before, after) in enumerate(steps)
        ]

    def build_step_array(template: str, name: str) -> Column:
        return expr(f"array({', '.join(build_step_exprs(template))}) AS {name}")

    # Range partitioning co-locates a run's subregions, so flows are summed before the shuffle, but
    # still splits very large runs across tasks. Sampling the range bounds costs an extra scan.
    checkpointed_df = checkpoint_dataframe(
        series_df.select(*SERIES_KEY, *get_year_column_names(years)).dropna(
            subset=group_keys
        )
    )
    partitioned_df = checkpointed_df.repartitionByRange(
        get_shuffle_partitions(series_df.sparkSession), *group_keys
    )
    change = build_step_array(
        "coalesce({after}, 0D) - coalesce({before}, 0D)", "change"
    )
    changes_df = sum_series(partitioned_df, *SERIES_KEY).select("*", change)

    # A step's turnover is null, and its flows are skipped, unless both of its years have rows.
    turnover = build_step_array(
        "if(count({before}) > 0 AND count({after}) > 0,"
        " greatest(sum(greatest(change[{i}], 0D)), sum(greatest(-change[{i}], 0D))), NULL)",
        "turnover",
    )
    class_changes = collect_list(struct("landclass", "change")).alias("classes")
    loss_share = build_step_array(
        "coalesce(try_divide(greatest(-change[{i}], 0D), turnover[{i}]), 0D)", "part"
    )
    shrinking_df = (
        changes_df.groupBy(*group_keys)
        .agg(turnover, class_changes)
        .select("*", inline("classes"))
        .filter("array_min(change) < 0")
        .select("scenario", col("landclass").alias("from_class"), loss_share, "classes")
    )
    flow = expr(" + ".join(build_step_exprs("part[{i}] * greatest(change[{i}], 0D)")))
    return (
        shrinking_df.select("*", inline("classes"))
        .filter("array_max(change) > 0")
        .filter(flow > 0)
        .groupBy("scenario", "from_class", col("landclass").alias("to_class"))
        .agg(F.sum(flow).alias("area"))
    )


def top_forest_loss(
    series_df: DataFrame,
    class_map_df: DataFrame,
    top_n: int = 3,
    start_year: int = BASE_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Return each run's ``top_n`` basins by forest loss, breaking ties by lowest basin ID."""
    losses_df = (
        compute_forest_areas(
            series_df, class_map_df, ["scenario", "metric_id"], start_year, end_year
        )
        .withColumn("loss", col("start_area") - col("end_area"))
        .filter("loss > 0")
    )
    rank_window = Window.partitionBy("scenario").orderBy(desc("loss"), "metric_id")
    return (
        losses_df.withColumn("loss_rank", row_number().over(rank_window))
        .filter(col("loss_rank") <= top_n)
        .select("scenario", "loss_rank", "metric_id", "start_area", "end_area", "loss")
    )
