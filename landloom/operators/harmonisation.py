"""Harmonise runs to the observed base-year land shares while preserving projected changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from landloom.distributed.joins import join_dimension
from landloom.functions.areas import (
    build_class_columns,
    positive,
    row_total,
    share_or_zero,
    stack_classes,
)
from landloom.functions.years import get_year_column_names, get_years
from landloom.operators.series import sum_series, with_cover_class
from landloom.schema import BASE_YEAR, COVER_CLASSES, SUBREGION

_RUN_SUBREGION_KEY = ("scenario", *SUBREGION)


def harmonise(
    series_df: DataFrame,
    class_map_df: DataFrame,
    observed_df: DataFrame,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Return ``model_area`` and harmonised ``area`` per run, subregion, year and cover class.

    Each class gets a constant offset across years so that it matches its observed share in
    ``base_year``. Negative areas are clamped to 0, and classes are then rescaled to preserve the
    yearly total. A year with data for any class gets rows for all classes. If a subregion has no
    positive observed area, or the run has no land there in the base year, model areas are kept and
    ``is_harmonised`` is false.

    All classes and years for a run and subregion share one row, which avoids window functions.
    """
    years = get_years(series_df)
    if base_year not in years:
        raise ValueError(f"the series lack the base year {base_year}")
    observed_totals_df = observed_df.groupBy(
        "region_id", col("basin_id").alias("metric_id")
    ).agg(*(F.sum(positive(name)).alias(f"seen_{name}") for name in COVER_CLASSES))
    subregions_df = (
        sum_series(
            with_cover_class(series_df, class_map_df),
            *_RUN_SUBREGION_KEY,
            "cover_class",
        )
        .withColumn("areas", array(*get_year_column_names(years)))
        .groupBy(*_RUN_SUBREGION_KEY)
        .agg(*build_class_columns("first(areas) FILTER (WHERE cover_class = '{name}')"))
        .select(
            "*",
            *build_class_columns(
                f"greatest({{name}}[{years.index(base_year)}], 0D)", "base_"
            ),
        )
    )
    shifted_df = (
        _with_totals(
            join_dimension(subregions_df, observed_totals_df, SUBREGION, "left"),
            "seen",
            "base",
        )
        .withColumn("is_harmonised", expr("nvl(seen > 0 AND base > 0, false)"))
        .select(
            "*",
            *build_class_columns(
                "try_divide(seen_{name}, seen) * base - base_{name}", "offset_"
            ),
        )
        .select("*", posexplode(lit(years)).alias("step", "year"))
        .filter(" OR ".join(f"{name}[step] IS NOT NULL" for name in COVER_CLASSES))
        .select("*", *build_class_columns("greatest({name}[step], 0D)", "model_"))
        .select(
            "*",
            *build_class_columns(
                "greatest(model_{name} + offset_{name}, 0D)", "moved_"
            ),
        )
    )
    area_sql = "if(is_harmonised, moved_{name} * factor, model_{name})"
    stacked_classes = stack_classes(model_area="model_{name}", area=area_sql)
    return (
        _with_totals(shifted_df, "model", "moved")
        .withColumn("factor", share_or_zero("model", "moved"))
        .select(*_RUN_SUBREGION_KEY, "year", stacked_classes, "is_harmonised")
    )


def _with_totals(df: DataFrame, *prefixes: str) -> DataFrame:
    totals = {
        prefix: row_total(f"{prefix}_{name}" for name in COVER_CLASSES)
        for prefix in prefixes
    }
    return df.withColumns(totals)
