"""DuckDB reference SQL for the queries that compare runs."""

from landloom.plans.inputs_sql import CLASS_AREAS

ENSEMBLE_SPREAD = f"""
    SELECT region_id, metric_id, landclass, year, count(*) AS run_count, avg(area) AS mean_area,
        stddev_samp(area) AS stddev_area, min(area) AS min_area, median(area) AS median_area,
        max(area) AS max_area
    FROM {CLASS_AREAS} GROUP BY ALL
"""

OUTLIER_AREAS = f"""
    WITH centred AS (
        SELECT scenario, study, region_id, metric_id, landclass, year, area,
            median(area) OVER peers AS median_area
        FROM {CLASS_AREAS} JOIN model_runs USING (scenario)
        WINDOW peers AS (PARTITION BY study, region_id, metric_id, landclass, year)
        QUALIFY count(*) OVER peers >= 4
    )
    SELECT *, median(abs(area - median_area))
        OVER (PARTITION BY study, region_id, metric_id, landclass, year) AS median_deviation
    FROM centred
    QUALIFY abs(area - median_area) > greatest(10 * median_deviation, 0.001)
"""

DELTA_FROM_PARENT_RUN = f"""
    WITH areas AS {CLASS_AREAS}, families AS (
        SELECT scenario, parent_scenario FROM model_runs WHERE parent_scenario != scenario
    ), sides AS (
        SELECT f.*, region_id, landclass, year, area, a.scenario = f.scenario AS is_own
        FROM (SELECT *, unnest([scenario, parent_scenario]) AS member FROM families) f
        JOIN areas a ON a.scenario = f.member
        QUALIFY count(DISTINCT is_own) OVER (PARTITION BY f.scenario, year) = 2
    )
    SELECT *, area - parent_area AS delta,
        (area - parent_area) / nullif(parent_area, 0) AS relative_delta
    FROM (
        SELECT scenario, parent_scenario, region_id, landclass, year,
            coalesce(sum(sides.area) FILTER (is_own), 0) AS area,
            coalesce(sum(sides.area) FILTER (NOT is_own), 0) AS parent_area
        FROM sides GROUP BY ALL
    )
"""

PARAMETER_SENSITIVITY = f"""
    WITH classes AS (
        SELECT scenario, landclass, coalesce(sum(area) FILTER (year = 2010), 0) AS early,
            coalesce(sum(area) FILTER (year = 2050), 0) AS late
        FROM {CLASS_AREAS} WHERE year IN (2010, 2050) GROUP BY ALL
    ), responses AS (
        SELECT *, late / sum(late) OVER run - early / sum(early) OVER run AS response
        FROM classes WINDOW run AS (PARTITION BY scenario)
        QUALIFY sum(early) OVER run > 0 AND sum(late) OVER run > 0
    ), settings AS (
        SELECT landclass, response,
            unnest(['carbon_price', 'population_growth', 'yield_growth']) AS parameter,
            unnest([carbon_price, population_growth, yield_growth]) AS setting
        FROM responses JOIN model_runs USING (scenario)
    )
    SELECT landclass, parameter, run_count, CASE WHEN informative THEN slope END AS slope,
        CASE WHEN informative THEN correlation END AS correlation
    FROM (
        SELECT landclass, parameter, count(*) AS run_count,
            regr_slope(response, setting) AS slope, corr(response, setting) AS correlation,
            count(*) >= 3 AND count(DISTINCT setting) > 1 AND count(DISTINCT response) > 1
                AS informative
        FROM settings WHERE NOT isnan(setting) GROUP BY ALL
    )
"""

NEAREST_RUN = f"""
    WITH areas AS (
        SELECT * FROM {CLASS_AREAS} JOIN (SELECT scenario, study FROM model_runs) USING (scenario)
    ), sizes AS (
        SELECT study, scenario, sum(abs(area)) AS size FROM areas GROUP BY ALL
    ), shared AS (
        SELECT a.scenario, b.scenario AS other,
            sum(abs(a.area) + abs(b.area) - abs(a.area - b.area)) AS overlap
        FROM areas a JOIN areas b USING (study, region_id, metric_id, landclass, year) GROUP BY ALL
    )
    SELECT a.scenario, study, b.scenario AS nearest_scenario,
        a.size + b.size - coalesce(overlap, 0) AS distance
    FROM sizes a JOIN sizes b USING (study)
    LEFT JOIN shared ON shared.scenario = a.scenario AND shared.other = b.scenario
    WHERE a.scenario != b.scenario
    QUALIFY row_number() OVER (PARTITION BY a.scenario ORDER BY distance, b.scenario) = 1
"""

RUN_LINEAGE = """
    WITH RECURSIVE descent AS (
        SELECT scenario, parent_scenario IS NULL AS rooted, scenario AS baseline, 0 AS depth
        FROM model_runs
        WHERE parent_scenario IS NULL OR parent_scenario NOT IN (SELECT scenario FROM model_runs)
        UNION ALL
        SELECT r.scenario, rooted, baseline, depth + 1
        FROM model_runs r JOIN descent d ON r.parent_scenario = d.scenario
    )
    SELECT scenario,
        CASE WHEN rooted THEN 'rooted' WHEN NOT rooted THEN 'broken' ELSE 'loop' END AS status,
        CASE WHEN rooted THEN baseline END AS baseline, CASE WHEN rooted THEN depth END AS depth
    FROM model_runs LEFT JOIN descent USING (scenario)
"""

# Exact reference values for the two approximate queries.
SORTED_GROWTH_RATIOS = f"""
    WITH areas AS {CLASS_AREAS}
    SELECT landclass, later.year, list_sort(list(later.area / base.area)) AS ratios
    FROM areas base JOIN areas later USING (scenario, region_id, metric_id, landclass)
    WHERE base.year = 2010 AND base.area > 0 AND later.year > 2010 GROUP BY ALL
"""

EXACT_DISTINCT_SERIES = """
    SELECT region, count(*) AS row_count, count(DISTINCT scenario) AS scenario_count,
        count(DISTINCT land_allocation) AS label_count,
        count(DISTINCT (scenario, region, land_allocation)) AS series_count
    FROM allocations WHERE region IS NOT NULL AND land_allocation IS NOT NULL
    GROUP BY ROLLUP (region)
"""
