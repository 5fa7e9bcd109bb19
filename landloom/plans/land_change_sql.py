"""DuckDB reference SQL for the land change queries."""

from landloom.plans.inputs_sql import CLASS_AREAS, COVER_AREAS, FILTERED_ALLOCATIONS

IRRIGATION_MANAGEMENT_SHARES = f"""
    SELECT scenario, region_id, base_class AS crop, year, sum(converted) AS total_area,
        coalesce(sum(converted) FILTER (list_contains(tokens, 'IRR')), 0)
            / nullif(sum(converted), 0) AS irrigated_share,
        coalesce(sum(converted) FILTER (tokens[-1] = 'hi'), 0)
            / nullif(sum(converted), 0) AS high_share
    FROM {FILTERED_ALLOCATIONS} WHERE list_has_any(tokens, ['IRR', 'RFD']) GROUP BY ALL
"""

LAND_ROLLUP = f"""
    WITH places AS (
        SELECT *, unnest(['region', 'basin', 'world']) AS level,
            unnest([region_id, metric_id, 0]) AS place_id
        FROM {CLASS_AREAS}
    )
    SELECT *,
        area / nullif(sum(area) OVER (PARTITION BY scenario, year, level, place_id), 0) AS share
    FROM (
        SELECT scenario, year, level, place_id, landclass, sum(area) AS area
        FROM places GROUP BY ALL
    )
"""

LAND_CHANGE_BY_STEP = f"""
    SELECT scenario, region_id, metric_id, landclass, year, lag(year) OVER series AS previous_year,
        area, area - lag(area) OVER series AS area_change,
        (area - lag(area) OVER series) / (year - lag(year) OVER series) AS annual_change,
        area - first(area) OVER series AS total_change
    FROM {CLASS_AREAS}
    WINDOW series AS (PARTITION BY scenario, region_id, metric_id, landclass ORDER BY year)
    QUALIFY previous_year IS NOT NULL
"""

LAND_TRANSITIONS = f"""
    WITH areas AS {CLASS_AREAS}, sides AS (
        SELECT *, year AS step, 1 AS side FROM areas
        UNION ALL SELECT *, year + 5, -1 FROM areas
    ), changes AS (
        SELECT scenario, region_id, metric_id, step, landclass, sum(side * area) AS change
        FROM (
            SELECT * FROM sides
            QUALIFY count(DISTINCT side)
                OVER (PARTITION BY scenario, region_id, metric_id, step) = 2
        ) GROUP BY ALL
    ), scales AS (
        SELECT scenario, region_id, metric_id, step,
            greatest(sum(change) FILTER (change > 0), -sum(change) FILTER (change < 0)) AS scale
        FROM changes GROUP BY ALL
    )
    SELECT scenario, loser.landclass AS from_class, gainer.landclass AS to_class,
        sum(-loser.change * gainer.change / scale) AS area
    FROM changes loser
    JOIN changes gainer USING (scenario, region_id, metric_id, step)
    JOIN scales USING (scenario, region_id, metric_id, step)
    WHERE loser.change < 0 AND gainer.change > 0 GROUP BY ALL
"""

TOP_FOREST_LOSS = f"""
    SELECT scenario,
        CAST(row_number() OVER (PARTITION BY scenario ORDER BY loss DESC, metric_id) AS INTEGER)
            AS loss_rank,
        metric_id, start_area, end_area, loss
    FROM (
        SELECT scenario, metric_id, sum(area) FILTER (year = 2010) AS start_area,
            sum(area) FILTER (year = 2100) AS end_area, start_area - end_area AS loss
        FROM {COVER_AREAS} WHERE cover_class = 'forest' GROUP BY scenario, metric_id
    ) WHERE loss > 0 QUALIFY loss_rank <= 3
"""
