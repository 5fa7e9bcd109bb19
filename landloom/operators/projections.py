"""Convert wide projected tables to other classes, subregions or time steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, inline, lit

from landloom.distributed.joins import Dimension, join_lookup
from landloom.functions.areas import nan_to_null
from landloom.functions.years import (
    AREA_SUM,
    consecutive_pairs,
    build_year_columns,
    non_null_points,
    unpivot_years,
    get_years,
)
from landloom.operators.extraction import drop_unmapped
from landloom.schema import SUBREGION

UNMAPPED_CLASS = "unmapped"


def to_long(projected: DataFrame) -> DataFrame:
    """Unpivot to one row per projected row and year, dropping missing areas."""
    keys = ["row_id", "scenario", "metric", *SUBREGION, "landclass"]
    return unpivot_years(projected, keys).filter("area IS NOT NULL")


def reclassify(projected: DataFrame, class_map: DataFrame) -> DataFrame:
    """Aggregate land classes into cover classes, preserving each subregion's yearly totals."""
    mapping = class_map.select("landclass", "cover_class")
    return (
        join_lookup(drop_unmapped(projected), mapping, ["landclass"], "left")
        .fillna(UNMAPPED_CLASS, ["cover_class"])
        .groupBy("scenario", "metric", *SUBREGION, "cover_class")
        .agg(*build_year_columns(AREA_SUM, get_years(projected)))
    )


def compute_zone_weights(observed: DataFrame) -> DataFrame:
    """Compute each zone's ``weight`` as its share of the observed cell area per region and basin."""
    zone_areas = (
        observed.dropna(subset=["region_id", "basin_id", "aez_id"])
        .filter(nan_to_null("cell_km2") > 0)
        .groupBy("region_id", col("basin_id").alias("metric_id"), "aez_id")
        .agg(F.sum("cell_km2").alias("zone_km2"))
    )
    basin_areas = zone_areas.groupBy(*SUBREGION).agg(
        F.sum("zone_km2").alias("basin_km2")
    )
    return zone_areas.join(basin_areas, list(SUBREGION)).selectExpr(
        *SUBREGION, "aez_id", "zone_km2 / basin_km2 AS weight"
    )


def allocate_basins_to_zones(
    projected: DataFrame, observed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Allocate basin rows to the zones they overlap, weighted by area.

    Returns the table by zone, and the unallocated rows with a ``reason`` column.
    """
    weights = Dimension.measure(compute_zone_weights(observed))
    joined = weights.join_onto(projected, SUBREGION, "left")
    weighted_sum_sql = "coalesce(sum(nanvl({area}, NULL) * weight), 0D)"
    by_zone = (
        joined.filter("landclass IS NOT NULL AND weight IS NOT NULL")
        .groupBy("scenario", "region_id", "aez_id", "landclass")
        .agg(*build_year_columns(weighted_sum_sql, get_years(projected)))
    )
    missing_class = projected.filter("landclass IS NULL").withColumn(
        "reason", lit("no_landclass")
    )
    missing_weights = weights.join_onto(
        projected.filter("landclass IS NOT NULL"), SUBREGION, "anti"
    )
    return by_zone, missing_class.unionByName(
        missing_weights.withColumn("reason", lit("no_zone_weights"))
    )


def interpolate_annual(projected: DataFrame) -> DataFrame:
    """Linearly interpolate between known years, returning one row per projected row and year.

    Values are not extrapolated. Each row is exploded into segments between its known years, and
    each segment into calendar years, which avoids a window and a shuffle.
    """
    years = get_years(projected)
    keys = ["row_id", "scenario", *SUBREGION, "landclass"]
    start_sentinel, end_sentinel = (
        expr(f"array(named_struct('year', {year}, 'area', double(NULL)))")
        for year in (years[0], years[-1] + 1)
    )
    segments = (
        projected.withColumn(
            "points", concat(start_sentinel, non_null_points(years), end_sentinel)
        )
        .select(*keys, inline(consecutive_pairs(col("points"))))
        .filter("earlier.year < later.year")
    )
    interpolation_sql = (
        "earlier.area + (later.area - earlier.area) * (year - earlier.year)"
        " / (later.year - earlier.year)"
    )
    return segments.selectExpr(
        "*", "explode(sequence(earlier.year, later.year - 1)) AS year"
    ).selectExpr(
        *keys,
        "year",
        f"if(year = earlier.year, earlier.area, {interpolation_sql}) AS area",
        "year = earlier.year AND earlier.area IS NOT NULL AS is_known",
    )
