"""DuckDB SQL equivalents of the audit queries."""

from landloom.plans.extraction_sql import RESOLVE_LOOKUPS
from landloom.plans.inputs_sql import (
    CLASS_AREAS,
    COVER_AREAS,
    ALLOCATIONS_WITH_IDS,
    PROJECTED_AREAS,
    YEARS,
    area_sum_sql,
    cell_classes_sql,
    nan_to_null_sql,
    literal_list_sql,
    shares,
)
from landloom.schema import COVER_CLASSES

_SNOW_SHARES = (
    f"(SELECT * FROM {shares(['snow', 'sparse'])} WHERE cover_class = 'snow')"
)

EXTRACT_AREA_BALANCE = f"""
    SELECT scenario,
        CASE WHEN year IS NULL OR year NOT IN ({YEARS}) THEN 'other_year'
             WHEN glu_name IS NULL THEN 'bad_label' WHEN region_id IS NULL THEN 'unknown_region'
             WHEN metric_id IS NULL THEN 'unknown_basin' ELSE 'kept' END AS fate,
        count(*) AS row_count, count(*) - count({nan_to_null_sql("value")}) AS missing_values,
        {area_sum_sql("value")} AS area
    FROM {ALLOCATIONS_WITH_IDS} GROUP BY ALL
"""

# DuckDB computes edit distance in bytes, so first map each pair of names to single-byte characters.
UNMAPPED_NAMES = f"""
    WITH identified AS {ALLOCATIONS_WITH_IDS}, unmapped AS (
        SELECT lookup, name, count(*) AS row_count, count(DISTINCT scenario) AS scenario_count,
            {area_sum_sql("value")} AS area
        FROM (
            SELECT *, 'region' AS lookup, region AS name FROM identified WHERE region_id IS NULL
            UNION ALL SELECT *, 'basin', glu_name FROM identified WHERE metric_id IS NULL
        ) WHERE name IS NOT NULL GROUP BY ALL
    ), pairs AS (
        SELECT u.lookup, u.name, v.name AS suggestion,
            string_split(u.name || v.name, '') AS letters
        FROM unmapped u JOIN ({RESOLVE_LOOKUPS}) v USING (lookup)
        WHERE resolved_id IS NOT NULL AND abs(length(u.name) - length(v.name)) <= 2
    ), scored AS (
        SELECT *, array_to_string([chr(CAST(i AS INT)) FOR i IN range(1, 128)], '') AS plain,
            array_to_string(list_distinct(letters), '') AS used,
            levenshtein(translate(name, used, plain), translate(suggestion, used, plain)) AS edits
        FROM pairs
    )
    SELECT * FROM unmapped LEFT JOIN (
        SELECT lookup, name, first(suggestion ORDER BY edits, suggestion) AS suggestion
        FROM scored WHERE edits <= 2 GROUP BY lookup, name
    ) USING (lookup, name)
"""

REPEATED_ALLOCATION_KEYS = f"""
    SELECT scenario, region, land_allocation, year, count(*) AS row_count,
        count(DISTINCT area) AS value_count, min(area) AS min_value, max(area) AS max_value,
        count(DISTINCT area) > 1 AS is_conflict
    FROM (SELECT *, {nan_to_null_sql("value")} + 0.0 AS area FROM allocations)
    GROUP BY ALL HAVING count(*) > 1
"""

RUN_COMPLETENESS = f"""
    WITH usable AS (
        SELECT * FROM allocations WHERE year IN ({YEARS}) AND {nan_to_null_sql("value")} IS NOT NULL
    ), run_years AS (
        SELECT scenario, list(DISTINCT year) AS present FROM usable GROUP BY ALL
    ), series AS (
        SELECT scenario, count(*) AS series_count,
            count(*) FILTER (year_count < len(present)) AS gappy_series
        FROM (
            SELECT scenario, region, land_allocation, count(DISTINCT year) AS year_count
            FROM usable GROUP BY ALL
        ) JOIN run_years USING (scenario) GROUP BY ALL
    ), sizes AS (
        SELECT scenario, count(*) AS row_count, count(DISTINCT units) AS unit_count
        FROM allocations GROUP BY ALL
    )
    SELECT scenario, scenario IN (SELECT scenario FROM model_runs) AS is_registered,
        coalesce(row_count, 0) AS row_count, coalesce(unit_count, 0) AS unit_count,
        coalesce(array_to_string(
            [y FOR y IN [{YEARS}] IF list_position(present, y) IS NULL], ','
        ), '') AS missing_years,
        coalesce(series_count, 0) AS series_count, coalesce(gappy_series, 0) AS gappy_series
    FROM (SELECT scenario FROM allocations UNION SELECT scenario FROM model_runs)
    LEFT JOIN sizes USING (scenario) LEFT JOIN run_years USING (scenario)
    LEFT JOIN series USING (scenario)
"""

LAND_TOTAL_DRIFT = f"""
    SELECT *, total_area - base_area AS drift FROM (
        SELECT *, first(total_area) OVER (
            PARTITION BY scenario, region_id, metric_id ORDER BY year
        ) AS base_area
        FROM (
            SELECT scenario, region_id, metric_id, year, sum(area) AS total_area
            FROM {CLASS_AREAS} GROUP BY ALL
        )
    ) WHERE abs(total_area - base_area) > 0.001 * abs(base_area)
"""

OBSERVED_COVER_FAULTS = f"""
    WITH classes AS {cell_classes_sql()}
    SELECT cell_id, 'missing_id' AS fault, region_id FROM observed_cover
    WHERE region_id IS NULL OR basin_id IS NULL OR aez_id IS NULL
    UNION SELECT cell_id, 'missing_area', region_id FROM classes WHERE km2 IS NULL
    UNION SELECT cell_id, 'negative_area', region_id FROM classes WHERE km2 < 0
    UNION SELECT cell_id, 'overfull', region_id FROM classes
    GROUP BY cell_id, region_id, cell_km2 HAVING coalesce(sum(km2), 0) > 1.01 * {nan_to_null_sql("cell_km2")}
    UNION SELECT cell_id, 'repeated_position', region_id FROM observed_cover
    QUALIFY cell_id > min(cell_id) OVER (PARTITION BY latitude, longitude)
"""

SUBREGION_COVERAGE = f"""
    SELECT metric, region_id, metric_id, coalesce(used, 0) AS projected_rows,
        coalesce(runs, 0) AS scenario_count, coalesce(s.cell_count, 0) AS cell_count,
        CASE WHEN used IS NULL THEN 'not_projected' WHEN total IS NULL THEN 'not_observed'
             WHEN total = 0 THEN 'zero_total' ELSE 'splittable' END AS status
    FROM (
        SELECT metric, region_id, metric_id, count(*) AS used, count(DISTINCT scenario) AS runs
        FROM projected_land
        WHERE metric IN ('basin_id', 'aez_id') AND region_id IS NOT NULL AND metric_id IS NOT NULL
        GROUP BY ALL
    ) FULL JOIN {_SNOW_SHARES} s USING (metric, region_id, metric_id)
"""

SPLIT_AREA_BALANCE = f"""
    SELECT scenario, year, coalesce(sum(area), 0) AS target_area,
        coalesce(sum(area) FILTER (total != 0), 0) AS split_area,
        coalesce(sum(area) FILTER (total = 0), 0) AS zero_total_area,
        coalesce(sum(area) FILTER (total IS NULL), 0) AS unobserved_area
    FROM {PROJECTED_AREAS} LEFT JOIN {_SNOW_SHARES} USING (metric, region_id, metric_id)
    WHERE landclass = 'RockIceDesert' GROUP BY ALL
"""

SPLIT_VERSUS_EVEN = f"""
    SELECT scenario, region_id, year, coalesce(sum(area * share), 0) AS snow_by_share,
        coalesce(sum(area / 2), 0) AS snow_even,
        coalesce(sum(abs(area * share - area / 2)), 0) AS misplaced_area
    FROM {PROJECTED_AREAS} JOIN {_SNOW_SHARES} USING (metric, region_id, metric_id)
    WHERE landclass = 'RockIceDesert' AND metric = 'basin_id' AND total != 0 GROUP BY ALL
"""

BASE_YEAR_COVER_GAP = f"""
    WITH modelled AS (
        SELECT region_id, metric_id, cover_class, sum(area) AS area FROM {COVER_AREAS}
        WHERE year = 2010 AND cover_class IN ({literal_list_sql(COVER_CLASSES)}) GROUP BY ALL
    ), both_sides AS (
        SELECT *, sum(area) OVER (PARTITION BY region_id, metric_id) AS model_total
        FROM {shares(COVER_CLASSES)} LEFT JOIN modelled USING (region_id, metric_id, cover_class)
        WHERE metric = 'basin_id'
    )
    SELECT region_id, metric_id, cover_class, coalesce(area, 0) / model_total AS model_share,
        share AS observed_share, model_share - observed_share AS gap
    FROM both_sides WHERE model_total > 0 AND total > 0
"""
