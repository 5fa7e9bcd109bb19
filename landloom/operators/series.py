"""Ensemble time series in a common unit, used by all comparisons between runs.

A series table has rows by run, subregion and land class, with one column per year in thousand km2.
A null value means the run has no row for that year, which is distinct from an area of 0.
Management levels, and names that share an id, remain separate rows: each analysis aggregates them
to the grain it needs, which usually saves a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from landloom.distributed.joins import join_lookup
from landloom.functions.areas import or_zero, to_thousand_km2
from landloom.functions.years import build_year_columns, stack_years, get_years
from landloom.operators.extraction import (
    RAW_SERIES_KEY,
    drop_unmapped,
    filter_years,
    resolve_subregion_ids,
    build_raw_series,
    sum_management,
)
from landloom.operators.lookups import Lookups
from landloom.schema import COVER_CLASSES, MODEL_YEARS, SERIES_KEY, SUBREGION


def build_label_series(
    allocations: DataFrame,
    lookups: Lookups,
    years: Sequence[int] = MODEL_YEARS,
    by: Sequence[str] = ("scenario",),
) -> DataFrame:
    """Build a decoded series in thousand km2 for each label that the extraction keeps."""
    converted = allocations.withColumn("value", to_thousand_km2())
    return drop_unmapped(
        resolve_subregion_ids(build_raw_series(converted, years, by), lookups)
    )


def sum_series(series: DataFrame, *keys: str) -> DataFrame:
    """Sum the series by ``keys``. A year's sum is null only if all of its inputs are null."""
    return sum_management(series, keys, get_years(series))


def with_cover_class(
    series: DataFrame,
    class_map: DataFrame,
    cover_classes: Sequence[str] = COVER_CLASSES,
) -> DataFrame:
    """Add ``cover_class``, keeping only land classes that map to one of ``cover_classes``."""
    mapping = class_map.filter(col("cover_class").isin(*cover_classes))
    return join_lookup(
        series, mapping.select("landclass", "cover_class"), ["landclass"]
    )


def compute_cover_totals(
    series: DataFrame, class_map: DataFrame, year: int
) -> DataFrame:
    """Sum the year's area over all runs per subregion as ``model_<class>``, null if absent."""
    sums = [
        expr(f"sum(`{year}`) FILTER (WHERE cover_class = '{name}') AS model_{name}")
        for name in COVER_CLASSES
    ]
    return with_cover_class(series, class_map).groupBy(*SUBREGION).agg(*sums)


def compute_forest_areas(
    series: DataFrame,
    class_map: DataFrame,
    keys: Sequence[str],
    start_year: int,
    end_year: int,
) -> DataFrame:
    """Compute forest ``start_area`` and ``end_area`` by ``keys``; null for a year without forest."""
    return (
        with_cover_class(series, class_map, ["forest"])
        .groupBy(*keys)
        .agg(
            F.sum(str(start_year)).alias("start_area"),
            F.sum(str(end_year)).alias("end_area"),
        )
    )


def class_areas_long(
    allocations: DataFrame, lookups: Lookups, years: Sequence[int] = MODEL_YEARS
) -> DataFrame:
    """Build the series table in long format: one row per year present, with its source row count."""
    converted = filter_years(allocations, years).withColumn(
        "value", or_zero(to_thousand_km2())
    )
    label_totals = converted.groupBy("scenario", *RAW_SERIES_KEY).agg(
        *build_year_columns("sum(value) FILTER (WHERE year = {year})", years),
        *build_year_columns("count(1) FILTER (WHERE year = {year})", years, "rows_"),
    )
    return (
        drop_unmapped(resolve_subregion_ids(label_totals, lookups))
        .groupBy(*SERIES_KEY)
        .agg(
            *build_year_columns("sum({area})", years),
            *build_year_columns("sum(rows_{year})", years, "rows_"),
        )
        .select(*SERIES_KEY, stack_years(years, area="{area}", row_count="rows_{year}"))
        .filter(col("row_count") > 0)
    )
