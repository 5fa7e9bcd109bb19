"""DuckDB reference SQL for the individual extraction stages."""

from landloom.plans.extraction_sql import EXTRACT_LAND, PROJECTED_KEYS
from landloom.plans.inputs_sql import (
    BASIN_IDS,
    DECODED_ALLOCATIONS,
    ALLOCATIONS_WITH_IDS,
    FILTERED_ALLOCATIONS,
    MAPPED_ALLOCATIONS,
    YEARS,
    area_sum_sql,
    year_columns_sql,
)
from landloom.plans.updates_sql import KEY

SCAN_LAND_ALLOCATION = f"SELECT {KEY}, value, units FROM allocations"

SCAN_REGION_LOOKUP = "SELECT region_name, region_id, line_no FROM region_lookup"

SCAN_BASIN_LOOKUP = "SELECT glu_name, basin_id, line_no FROM basin_lookup"

DEDUPE_LOOKUP = f"SELECT * FROM {BASIN_IDS}"

FILTER_YEARS = f"{SCAN_LAND_ALLOCATION} WHERE year IN ({YEARS})"

DROP_COLUMNS = "SELECT region, land_allocation, year, value FROM allocations"

DECODE_LANDCLASS = f"SELECT {KEY}, base_class FROM {DECODED_ALLOCATIONS}"

DECODE_BASIN = f"SELECT {KEY}, glu_name FROM {DECODED_ALLOCATIONS}"

DECODE_WATER_USE = f"SELECT {KEY}, water_use FROM {DECODED_ALLOCATIONS}"

APPEND_WATER_USE = f"SELECT {KEY}, landclass FROM {DECODED_ALLOCATIONS}"

JOIN_REGION_ID = f"SELECT {KEY}, region_id FROM {ALLOCATIONS_WITH_IDS}"

JOIN_BASIN_ID = f"SELECT {KEY}, glu_name, metric_id FROM {ALLOCATIONS_WITH_IDS}"

DROP_UNMAPPED = f"SELECT {KEY}, region_id, metric_id, value FROM {MAPPED_ALLOCATIONS}"

SUM_MANAGEMENT = f"""
    SELECT {PROJECTED_KEYS}, year, {area_sum_sql("value")} AS area FROM {FILTERED_ALLOCATIONS} GROUP BY ALL
"""

PIVOT_YEARS = f"""
    SELECT {PROJECTED_KEYS}, {year_columns_sql("coalesce(max(area) FILTER (year = @), 0)")}
    FROM ({SUM_MANAGEMENT}) GROUP BY ALL
"""

RENAME_FIELDS = f"""
    SELECT * RENAME (region_name AS zone_name, glu_name AS catchment) FROM ({EXTRACT_LAND})
"""

ORDER_BY_KEYS = f"""
    SELECT *, row_number() OVER (ORDER BY {PROJECTED_KEYS}) AS line_no FROM ({EXTRACT_LAND})
"""

SINK_PROJECTED_CSV = EXTRACT_LAND
