"""DuckDB reference SQL for the queries on archived projections."""

from landloom.plans.inputs_sql import (
    COVER_AREAS,
    PROJECTED_AREAS,
    area_sum_sql,
    cell_classes_sql,
    nan_to_null_sql,
    literal_list_sql,
    zero_if_missing_sql,
    year_columns_sql,
)
from landloom.schema import COVER_CLASSES

PROJECTED_TO_LONG = f"SELECT * FROM {PROJECTED_AREAS} WHERE area IS NOT NULL"

RECLASSIFY_PROJECTED = f"""
    SELECT scenario, metric, region_id, metric_id, coalesce(cover_class, 'unmapped') AS cover_class,
        {year_columns_sql(area_sum_sql("y@"))}
    FROM projected_land LEFT JOIN class_map USING (landclass)
    WHERE region_id IS NOT NULL AND metric_id IS NOT NULL GROUP BY ALL
"""

BASIN_TO_AEZ_PROJECTION = f"""
    WITH weights AS (
        SELECT region_id, basin_id AS metric_id, aez_id,
            sum(cell_km2) / sum(sum(cell_km2)) OVER (PARTITION BY region_id, basin_id) AS weight
        FROM observed_cover WHERE aez_id IS NOT NULL AND {nan_to_null_sql("cell_km2")} > 0
        GROUP BY region_id, basin_id, aez_id
    )
    SELECT scenario, region_id, aez_id, landclass, {year_columns_sql(f"sum({zero_if_missing_sql('y@')} * weight)")}
    FROM projected_land JOIN weights USING (region_id, metric_id)
    WHERE metric = 'basin_id' AND landclass IS NOT NULL GROUP BY ALL
"""

INTERPOLATE_ANNUAL = f"""
    WITH annual AS (
        SELECT row_id, scenario, region_id, metric_id, landclass,
            CAST(unnest(range(2010, 2101)) AS INTEGER) AS year
        FROM projected_land
    ), points AS (
        SELECT row_id, year, area FROM {PROJECTED_AREAS} WHERE area IS NOT NULL
    )
    SELECT y.*,
        CASE WHEN a.year = y.year THEN a.area
             ELSE a.area + (b.area - a.area) * (y.year - a.year) / (b.year - a.year) END AS area,
        a.year IS NOT DISTINCT FROM y.year AS is_known
    FROM annual y
    ASOF LEFT JOIN points a ON a.row_id = y.row_id AND y.year >= a.year
    ASOF LEFT JOIN points b ON b.row_id = y.row_id AND y.year <= b.year
"""

HARMONISE_TO_OBSERVED = f"""
    WITH sums AS (
        SELECT scenario, region_id, metric_id, year, cover_class, sum(area) AS area
        FROM {COVER_AREAS} WHERE cover_class IN ({literal_list_sql(COVER_CLASSES)}) GROUP BY ALL
    ), model AS (
        SELECT scenario, region_id, metric_id, year, cover_class,
            greatest(coalesce(area, 0), 0) AS model_area,
            sum(model_area) OVER (PARTITION BY scenario, region_id, metric_id, year) AS total
        FROM (
            SELECT DISTINCT scenario, region_id, metric_id, year,
                unnest([{literal_list_sql(COVER_CLASSES)}]) AS cover_class
            FROM sums
        ) LEFT JOIN sums USING (scenario, region_id, metric_id, year, cover_class)
    ), seen AS (
        SELECT region_id, basin_id AS metric_id, cover_class, sum(if(km2 > 0, km2, 0)) AS part,
            part / nullif(sum(part) OVER (PARTITION BY region_id, basin_id), 0) AS share
        FROM {cell_classes_sql()} GROUP BY region_id, basin_id, cover_class
    ), shifted AS (
        SELECT *, greatest(model_area + shift, 0) AS moved,
            sum(moved) OVER (PARTITION BY scenario, region_id, metric_id, year) AS moved_total
        FROM model LEFT JOIN (
            SELECT scenario, region_id, metric_id, cover_class, share * total - model_area AS shift
            FROM model JOIN seen USING (region_id, metric_id, cover_class)
            WHERE year = 2010 AND total > 0
        ) USING (scenario, region_id, metric_id, cover_class)
    )
    SELECT scenario, region_id, metric_id, year, cover_class, model_area,
        CASE WHEN shift IS NULL THEN model_area
             WHEN moved_total > 0 THEN moved * total / moved_total ELSE 0 END AS area,
        shift IS NOT NULL AS is_harmonised
    FROM shifted
"""
