"""Downscale projected land areas from subregions to observed grid cells.

Cell rows are never shuffled. Each step joins them to one row of factors per subregion and
partially aggregates before the shuffle, so skewed subregion sizes are not a problem.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, try_divide

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.areas import build_class_columns, positive, stack_classes
from landloom.operators.extraction import drop_unmapped
from landloom.operators.series import compute_cover_totals
from landloom.schema import COVER_CLASSES, SUBREGION


def _get_clamped_cells(observed_df: DataFrame) -> DataFrame:
    return drop_unmapped(
        observed_df.select(
            "cell_id",
            "region_id",
            col("basin_id").alias("metric_id"),
            *(positive(name).alias(name) for name in COVER_CLASSES),
        )
    )


def downscale_to_cells(
    series_df: DataFrame, class_map_df: DataFrame, observed_df: DataFrame, year: int
) -> DataFrame:
    """Allocate each cover class's ensemble mean area to the cells where the class is observed.

    Cells are weighted by their share of the class's observed area in the subregion, regardless of
    cell size. The mean covers all runs with data for that subregion and year, including runs
    without the class.
    """
    year_df = checkpoint_dataframe(
        series_df.filter(col(str(year)).isNotNull()).select(
            "scenario", *SUBREGION, "landclass", str(year)
        )
    )
    run_counts_df = year_df.groupBy(*SUBREGION).agg(
        count_distinct("scenario").alias("runs")
    )
    cells_df = _get_clamped_cells(observed_df)
    targets_df = (
        compute_cover_totals(year_df, class_map_df, year)
        .join(run_counts_df, list(SUBREGION))
        .join(
            cells_df.groupBy(*SUBREGION).agg(
                *build_class_columns("sum({name})", "seen_")
            ),
            list(SUBREGION),
        )
    )
    area_sql = "if({name} > 0, model_{name} / runs * {name} / seen_{name}, NULL)"
    return (
        join_dimension(cells_df, targets_df, SUBREGION)
        .select("cell_id", *SUBREGION, stack_classes(area=area_sql))
        .filter("area IS NOT NULL")
    )


def balance_cells(
    series_df: DataFrame,
    class_map_df: DataFrame,
    observed_df: DataFrame,
    year: int,
    iterations: int = 10,
) -> DataFrame:
    """Fit the observed grid to the projected class shares while preserving each cell's area.

    Uses iterative proportional fitting: each iteration scales every class in a subregion to its
    target, then every cell back to its original total. Only classes with a positive target are
    included.

    After any iteration, an area equals its observed value times a class factor and a cell factor,
    and the cell factor can be derived from the class factors. Only the class factors are therefore
    carried between iterations, and the grid is never rewritten.
    """
    target_area_exprs = [f"greatest(model_{name}, 0D)" for name in COVER_CLASSES]
    initial_factors = Dimension.measure(
        compute_cover_totals(series_df, class_map_df, year)
        .withColumn("total", expr(" + ".join(target_area_exprs)))
        .select(
            *SUBREGION,
            *build_class_columns(
                "if(model_{name} > 0, model_{name} / total, 0D)", "mix_"
            ),
            *build_class_columns("if(model_{name} > 0, 1D, 0D)", "factor_"),
        )
    )
    cells_df = _get_clamped_cells(observed_df)

    cell_total = expr(
        " + ".join(f"if(mix_{name} > 0, {name}, 0D)" for name in COVER_CLASSES)
    )
    scaled_total = expr(" + ".join(f"{name} * factor_{name}" for name in COVER_CLASSES))
    class_factor_sql = (
        "try_divide(max(mix_{name}) * sum(cell_total), sum({name} * cell_factor))"
    )
    next_factors = [
        *build_class_columns("max(mix_{name})", "mix_"),
        *build_class_columns(f"coalesce({class_factor_sql}, 0D)", "factor_"),
    ]

    def with_cell_factors(factors_df: DataFrame) -> DataFrame:
        return (
            Dimension(factors_df, initial_factors.fits)
            .join_onto(cells_df, SUBREGION)
            .withColumn("cell_total", cell_total)
            .withColumn("cell_factor", try_divide("cell_total", scaled_total))
        )

    factors_df = initial_factors.rows
    for _ in range(iterations):
        factors_df = checkpoint_dataframe(
            with_cell_factors(factors_df).groupBy(*SUBREGION).agg(*next_factors)
        )

    stacked_classes = stack_classes(
        observed_km2="if(mix_{name} > 0, {name}, 0D)",
        balanced_km2="{name} * factor_{name} * cell_factor",
    )
    return (
        with_cell_factors(factors_df)
        .select("cell_id", *SUBREGION, stacked_classes)
        .filter("observed_km2 > 0")
    )
