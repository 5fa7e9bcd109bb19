"""DuckDB reference SQL for the grid queries."""

from landloom.plans.inputs_sql import (
    CLASS_AREAS,
    COVER_AREAS,
    area_sum_sql,
    cell_classes_sql,
)
from landloom.schema import COVER_CLASSES

_POSITIVE_ENTRIES = f"""(
    SELECT cell_id, region_id, basin_id AS metric_id, cover_class, km2
    FROM {cell_classes_sql()} WHERE km2 > 0
)"""

_MID_CENTURY_COVER = f"""(
    SELECT region_id, metric_id, cover_class, sum(area) AS target
    FROM {COVER_AREAS} WHERE year = 2050 GROUP BY ALL
)"""

DOWNSCALE_TO_CELLS = f"""
    SELECT cell_id, region_id, metric_id, cover_class,
        target / runs * km2 / sum(km2) OVER (PARTITION BY region_id, metric_id, cover_class) AS area
    FROM {_POSITIVE_ENTRIES}
    JOIN {_MID_CENTURY_COVER} USING (region_id, metric_id, cover_class)
    JOIN (
        SELECT region_id, metric_id, count(DISTINCT scenario) AS runs
        FROM {CLASS_AREAS} WHERE year = 2050 GROUP BY ALL
    ) USING (region_id, metric_id)
"""


def _fitting_pass_sql(number: int) -> str:
    return f"""pass_{number} AS MATERIALIZED (
        SELECT * REPLACE (fitted * sum(km2) OVER cell / sum(fitted) OVER cell AS fitted)
        FROM (
            SELECT * REPLACE (fitted * target / sum(fitted) OVER class AS fitted)
            FROM pass_{number - 1} WINDOW class AS (PARTITION BY region_id, metric_id, cover_class)
        ) WINDOW cell AS (PARTITION BY cell_id)
    )"""


BALANCE_CELLS_TO_PROJECTION = f"""
    WITH entries AS (
        SELECT * FROM {_POSITIVE_ENTRIES}
        JOIN {_MID_CENTURY_COVER} USING (region_id, metric_id, cover_class) WHERE target > 0
    ), scales AS (
        SELECT region_id, metric_id, sum(km2) / sum(target) AS scale
        FROM (
            SELECT region_id, metric_id, cover_class, target, sum(km2) AS km2
            FROM entries GROUP BY ALL
        ) GROUP BY ALL
    ), pass_0 AS (
        SELECT * REPLACE (target * scale AS target), km2 AS fitted
        FROM entries JOIN scales USING (region_id, metric_id)
    ), {", ".join(map(_fitting_pass_sql, range(1, 11)))}
    SELECT cell_id, region_id, metric_id, cover_class, km2 AS observed_km2, fitted AS balanced_km2
    FROM pass_10
"""

COARSEN_OBSERVED_GRID = f"""
    SELECT CAST(CASE WHEN abs(latitude) <= 90 THEN floor(latitude * 20) END AS INT) AS block_row,
        CAST(CASE WHEN abs(longitude) <= 180 THEN floor(longitude * 20) END AS INT) AS block_col,
        region_id, basin_id, aez_id, count(*) AS cell_count,
        {", ".join(f"{area_sum_sql(name)} AS {name}" for name in ("cell_km2", *COVER_CLASSES))}
    FROM observed_cover GROUP BY ALL
"""

# Exact reference values for the sample-based estimates.
MEAN_COVER_SHARES = f"""
    SELECT region_id, cover_class, count(*) AS cell_count, avg(area / total) AS mean_share
    FROM (
        SELECT *, greatest(km2, 0) AS area, sum(area) OVER (PARTITION BY cell_id) AS total
        FROM {cell_classes_sql()}
    ) WHERE region_id IS NOT NULL AND total > 0 GROUP BY ALL
"""
