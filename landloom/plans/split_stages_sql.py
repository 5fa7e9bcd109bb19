"""DuckDB SQL equivalents of the split stages."""

from landloom.plans.inputs_sql import area_sum_sql, year_columns_sql, shares
from landloom.plans.splitting_sql import (
    BARREN_ROWS,
    BLOCK_ORDER,
    OBSERVED_FRACTIONS_BASIN,
    ROW_COLUMNS,
    SPLIT_LANDCLASS_BASIN,
    split_columns_sql,
)

SCAN_OBSERVED = "SELECT region_id, basin_id, snow, sparse FROM observed_cover"

SCAN_PROJECTED = f"SELECT {ROW_COLUMNS}, landclass, {year_columns_sql('y@')}, note FROM projected_land"

SUM_OBSERVED = f"""
    SELECT region_id, basin_id AS metric_id, count(*) AS cell_count,
        {area_sum_sql("snow")} AS snow, {area_sum_sql("sparse")} AS sparse
    FROM observed_cover WHERE region_id IS NOT NULL AND basin_id IS NOT NULL GROUP BY ALL
"""

SUBREGION_KEY = (
    f"SELECT region_id, metric_id, reg_basin FROM ({OBSERVED_FRACTIONS_BASIN})"
)

ROW_TOTAL = f"SELECT *, snow + sparse AS total FROM ({SUM_OBSERVED})"

CLASS_SHARE = f"""
    SELECT region_id, metric_id,
        snow / nullif(total, 0) AS frac_snow, sparse / nullif(total, 0) AS frac_sparse
    FROM ({ROW_TOTAL})
"""

FILL_ZERO_SHARE = f"SELECT * EXCLUDE (reg_basin) FROM ({OBSERVED_FRACTIONS_BASIN})"

FILTER_TARGET_CLASS = f"{SCAN_PROJECTED} WHERE landclass = 'RockIceDesert'"

FILTER_OTHER_CLASSES = (
    f"{SCAN_PROJECTED} WHERE landclass IS DISTINCT FROM 'RockIceDesert'"
)

JOIN_FRACTIONS = f"""
    SELECT p.*, frac_snow, frac_sparse
    FROM ({SCAN_PROJECTED}) p LEFT JOIN (
        SELECT metric, region_id, metric_id, max(share) FILTER (cover_class = 'snow') AS frac_snow,
            max(share) FILTER (cover_class = 'sparse') AS frac_sparse
        FROM {shares(["snow", "sparse"])} GROUP BY ALL
    ) USING (metric, region_id, metric_id)
"""

FAN_OUT_CLASSES = f"""
    SELECT * REPLACE (unnest(['snow', 'sparse']) AS landclass) FROM ({FILTER_TARGET_CLASS})
"""

UNION_SPLIT_ROWS = f"SELECT {split_columns_sql()} FROM {BARREN_ROWS}"

SCALE_YEARS = f"{UNION_SPLIT_ROWS} WHERE cover_class IS NOT NULL"

ORDER_SPLIT_BLOCKS = f"""
    SELECT {split_columns_sql()}, row_number() OVER (ORDER BY {BLOCK_ORDER}, row_id) AS line_no
    FROM {BARREN_ROWS}
"""

SINK_SPLIT_CSV = SPLIT_LANDCLASS_BASIN
