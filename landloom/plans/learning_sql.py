"""DuckDB reference SQL for the machine learning inputs, used to validate the models' results."""

from landloom.plans.inputs_sql import COVER_AREAS

FOREST_RATIOS = f"""
    SELECT scenario, started_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS is_test,
        late / early AS actual_ratio, carbon_price, population_growth, yield_growth
    FROM (
        SELECT scenario, sum(area) FILTER (year = 2010) AS early,
            sum(area) FILTER (year = 2050) AS late
        FROM {COVER_AREAS} WHERE cover_class = 'forest' GROUP BY ALL
    ) JOIN model_runs USING (scenario) WHERE early > 0 AND late IS NOT NULL
"""

# The last element of each run's list is the ratio for crops in 2100.
RUN_TRAJECTORIES = f"""
    WITH sums AS (
        SELECT scenario, cover_class, year, sum(area) AS area FROM {COVER_AREAS}
        WHERE cover_class IN ('forest', 'grass', 'crops') GROUP BY ALL
    )
    SELECT scenario, list(later.area / base.area ORDER BY cover_class DESC, later.year) AS ratios
    FROM sums base JOIN sums later USING (scenario, cover_class)
    WHERE base.year = 2010 AND base.area > 0 AND later.year > 2010
    GROUP BY ALL HAVING count(*) = 54
"""

REGIONAL_FOREST_LOSS = f"""
    SELECT region_id, 1 - late / early AS loss,
        started_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS is_test,
        carbon_price, population_growth, yield_growth
    FROM (
        SELECT scenario, region_id, sum(area) FILTER (year = 2010) AS early,
            sum(area) FILTER (year = 2100) AS late
        FROM {COVER_AREAS} WHERE cover_class = 'forest' GROUP BY ALL
    ) JOIN model_runs USING (scenario) WHERE early > 0 AND late IS NOT NULL
"""
