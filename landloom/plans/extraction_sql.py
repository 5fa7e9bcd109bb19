"""DuckDB reference SQL for the extraction queries."""

from landloom.plans.inputs_sql import (
    CLASS_AREAS,
    DECODED_ALLOCATIONS,
    FILTERED_ALLOCATIONS,
    MAPPED_ALLOCATIONS,
    area_sum_sql,
    nan_to_null_sql,
    year_columns_sql,
)

PROJECTED_KEYS = "region_name, glu_name, region_id, metric_id, landclass"
YEAR_SUMS = year_columns_sql(
    f"coalesce(sum(CASE WHEN year = @ THEN {nan_to_null_sql('value')} END), 0)"
)

EXTRACT_LAND = (
    f"SELECT {PROJECTED_KEYS}, {YEAR_SUMS} FROM {FILTERED_ALLOCATIONS} GROUP BY ALL"
)

EXTRACT_LAND_WITH_OPTIONS = f"""
    WITH sums AS (
        SELECT {PROJECTED_KEYS}, year, {area_sum_sql("value")} AS area
        FROM {MAPPED_ALLOCATIONS} WHERE year IN (2050, 2005, 2012, 2030, 2110) GROUP BY ALL
    ), cells AS (
        SELECT *, unnest((SELECT list(DISTINCT year) FROM sums)) AS year
        FROM (SELECT DISTINCT {PROJECTED_KEYS} FROM sums)
    )
    SELECT region_name AS zone_name, glu_name AS catchment, region_id, metric_id, landclass, year,
        coalesce(area, 0) AS area
    FROM cells LEFT JOIN sums USING ({PROJECTED_KEYS}, year)
"""

EXTRACT_LAND_PER_RUN = f"""
    SELECT scenario,
        row_number() OVER (PARTITION BY scenario ORDER BY {PROJECTED_KEYS}) AS line_no,
        * EXCLUDE (scenario)
    FROM (SELECT scenario, {PROJECTED_KEYS}, {YEAR_SUMS} FROM {FILTERED_ALLOCATIONS} GROUP BY ALL)
"""

RESOLVE_LOOKUPS = """
    WITH lines AS (
        SELECT 'region' AS lookup, line_no, region_name AS name, region_id AS id FROM region_lookup
        UNION ALL SELECT 'basin', line_no, glu_name, basin_id FROM basin_lookup
    ), names AS (
        SELECT lookup, name, list(id ORDER BY line_no DESC)[1] AS resolved_id,
            count(*) AS line_count, count(DISTINCT id) AS id_count
        FROM lines WHERE name IS NOT NULL GROUP BY lookup, name
    )
    SELECT *, count(resolved_id) OVER (PARTITION BY lookup, resolved_id) > 1 AS shares_id FROM names
"""

DECODE_LABELS = f"""
    SELECT land_allocation, glu_name IS NOT NULL AS is_valid, base_class, glu_name, water_use,
        landclass, count(*) AS row_count
    FROM {DECODED_ALLOCATIONS} GROUP BY ALL
"""

CLASS_AREAS_LONG = f"SELECT * FROM {CLASS_AREAS}"
