"""Data quality checks on observed cover, and on how splitting by it affects projected land."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    least,
    when,
)

from landloom.distributed.joins import join_dimension
from landloom.functions.areas import (
    class_share,
    nan_to_null,
    or_zero,
    row_total,
    stack_classes,
)
from landloom.functions.years import (
    AREA_SUM,
    build_year_columns,
    stack_years,
    get_year_column_names,
    get_years,
)
from landloom.operators.extraction import drop_unmapped
from landloom.operators.series import compute_cover_totals
from landloom.operators.shares import (
    METRIC_SUBREGION_KEY,
    sum_observed,
    sum_observed_by_metric,
)
from landloom.operators.split import filter_target_class
from landloom.schema import COVER_CLASSES, METRICS, SUBREGION

OVERFULL_FACTOR = 1.01


def find_cover_faults(observed: DataFrame) -> DataFrame:
    """Return one row per cell and ``fault`` that would bias the shares. Valid cells are omitted."""
    position_key = ["latitude", "longitude"]
    duplicate_positions = (
        observed.groupBy(*position_key)
        .agg(F.min("cell_id").alias("first_cell"), count("*").alias("cells"))
        .filter("cells > 1")
        .drop("cells")
    )
    areas = [nan_to_null(name) for name in COVER_CLASSES]
    covered_area = row_total(map(or_zero, COVER_CLASSES))
    fault_conditions = {
        "missing_id": expr("region_id IS NULL OR basin_id IS NULL OR aez_id IS NULL"),
        "missing_area": row_total(areas).isNull(),
        "negative_area": least(*areas) < 0,
        "overfull": covered_area > OVERFULL_FACTOR * nan_to_null("cell_km2"),
        "repeated_position": col("cell_id") > col("first_cell"),
    }
    faults = array(
        *(when(condition, name) for name, condition in fault_conditions.items())
    )
    return (
        join_dimension(observed, duplicate_positions, position_key, "left")
        .select("cell_id", explode(faults).alias("fault"), "region_id")
        .dropna(subset=["fault"])
    )


def _compute_observed_totals(observed: DataFrame, classes: Sequence[str]) -> DataFrame:
    return sum_observed_by_metric(observed, classes).select(
        *METRIC_SUBREGION_KEY, "cell_count", row_total(classes).alias("observed_total")
    )


def subregion_coverage(
    projected: DataFrame, observed: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return every subregion in either table, with a ``status`` showing whether it can be split."""
    projected_counts = (
        drop_unmapped(projected.filter(col("metric").isin(*METRICS)))
        .groupBy(*METRIC_SUBREGION_KEY)
        .agg(
            count("*").alias("projected_rows"),
            count_distinct("scenario").alias("scenario_count"),
        )
    )
    status = (
        when(col("projected_rows") == 0, "not_projected")
        .when(col("cell_count") == 0, "not_observed")
        .when(col("observed_total") == 0, "zero_total")
        .otherwise("splittable")
    )
    return (
        projected_counts.join(
            _compute_observed_totals(observed, classes),
            list(METRIC_SUBREGION_KEY),
            "full",
        )
        .fillna(0, ["projected_rows", "scenario_count", "cell_count"])
        .withColumn("status", status)
        .drop("observed_total")
    )


def split_area_balance(
    projected: DataFrame, observed: DataFrame, target: str, classes: Sequence[str]
) -> DataFrame:
    """Reconcile the target's area per run and year: how much a split keeps, and drops by reason."""
    years = get_years(projected)
    totals = _compute_observed_totals(observed, classes).drop("cell_count")
    target_rows = join_dimension(
        filter_target_class(projected, target), totals, METRIC_SUBREGION_KEY, "left"
    )
    total = col("observed_total")
    outcome = (
        when(total.isNull(), "unobserved")
        .when(total == 0, "zero_total")
        .otherwise("split")
    )
    area_by_outcome = [
        expr(f"sum(if(fate = '{name}', area, 0D)) AS {name}_area")
        for name in ("split", "zero_total", "unobserved")
    ]
    return (
        target_rows.groupBy("scenario", outcome.alias("fate"))
        .agg(*build_year_columns(AREA_SUM, years))
        .select("scenario", "fate", stack_years(years, area="{area}"))
        .groupBy("scenario", "year")
        .agg(F.sum("area").alias("target_area"), *area_by_outcome)
    )


def split_versus_even(
    projected: DataFrame,
    observed: DataFrame,
    target: str,
    classes: Sequence[str],
    metric: str = "basin_id",
) -> DataFrame:
    """Compute how much of the first class an even split would misallocate, per run, region and year.

    Only subregions with a non-zero observed total are included. Absolute errors are summed row by
    row, so opposite errors do not cancel out.
    """
    years = get_years(projected)
    first_class = classes[0]
    even_share = f"{1 / len(classes)}D"
    shares = (
        sum_observed(observed, classes, metric)
        .select(*SUBREGION, class_share(first_class, row_total(classes)).alias("share"))
        .filter("share IS NOT NULL")
    )
    return (
        join_dimension(filter_target_class(projected, target), shares, SUBREGION)
        .fillna(0.0, get_year_column_names(years))
        .groupBy("scenario", "region_id")
        .agg(
            *build_year_columns("sum({area} * share)", years, "by_share_"),
            *build_year_columns(f"sum({{area}} * {even_share})", years, "even_"),
            *build_year_columns(
                f"sum(abs({{area}} * share - {{area}} * {even_share}))",
                years,
                "misplaced_",
            ),
        )
        .select(
            "scenario",
            "region_id",
            stack_years(
                years,
                by_share="by_share_{year}",
                even="even_{year}",
                misplaced_area="misplaced_{year}",
            ),
        )
        .withColumnsRenamed(
            {"by_share": f"{first_class}_by_share", "even": f"{first_class}_even"}
        )
    )


def compute_cover_gap(
    series: DataFrame, class_map: DataFrame, observed: DataFrame, year: int
) -> DataFrame:
    """Compare modelled and observed cover class shares in subregions where both totals are positive."""
    modelled_totals = (
        compute_cover_totals(series, class_map, year)
        .fillna(0.0)
        .withColumn("model_total", row_total(f"model_{name}" for name in COVER_CLASSES))
    )
    observed_totals = sum_observed(observed, COVER_CLASSES, "basin_id").withColumn(
        "observed_total", row_total(COVER_CLASSES)
    )
    shares = stack_classes(
        model_share="model_{name} / model_total",
        observed_share="{name} / observed_total",
    )
    return (
        modelled_totals.join(observed_totals, list(SUBREGION))
        .filter("model_total > 0 AND observed_total > 0")
        .select(*SUBREGION, shares)
        .withColumn("gap", col("model_share") - col("observed_share"))
    )
