"""DuckDB SQL for the streaming jobs' final results, treating each feed as a single batch."""

from landloom.plans.extraction_sql import EXTRACT_LAND
from landloom.plans.inputs_sql import (
    FILTERED_ALLOCATIONS,
    MAPPED_ALLOCATIONS,
    area_sum_sql,
    shares,
)
from landloom.plans.splitting_sql import BARREN_ROWS, split_columns_sql
from landloom.plans.updates_sql import (
    KEY,
    LATEST_REVISIONS,
    MERGE_COVER_UPDATES,
    VALID_REVISIONS,
)

STREAM_EXTRACT_LAND = EXTRACT_LAND

STREAM_SPLIT_LANDCLASS = f"SELECT {split_columns_sql()} FROM {BARREN_ROWS}"

STREAM_OBSERVED_FRACTIONS = f"""
    WITH merged AS ({MERGE_COVER_UPDATES})
    SELECT region_id, metric_id, cell_count,
        max(share) FILTER (cover_class = 'snow') AS frac_snow,
        max(share) FILTER (cover_class = 'sparse') AS frac_sparse
    FROM {shares(["snow", "sparse"], "merged")} WHERE metric = 'basin_id' GROUP BY ALL
"""

STREAM_LATEST_REVISIONS = f"""
    SELECT {KEY}, revision_id, change_kind, value, units, revised_at FROM {LATEST_REVISIONS}
"""

STREAM_DAILY_SURVEY_PROGRESS = """
    SELECT CAST(make_timestamp(epoch_us(observed_at)) AS DATE) AS survey_day, region_id,
        count(*) AS update_count, count(DISTINCT cell_id) AS cell_count,
        count(*) FILTER (epoch_us(received_at) - epoch_us(observed_at) > 86400000000) AS late_count
    FROM (SELECT DISTINCT * FROM cover_updates) GROUP BY ALL
"""

STREAM_REVISION_BURSTS = """
    WITH gaps AS (
        SELECT *, epoch_us(revised_at) - epoch_us(
            lag(revised_at) OVER (PARTITION BY scenario ORDER BY revised_at)
        ) AS gap
        FROM (SELECT DISTINCT * FROM allocation_revisions)
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 1800000000)
            OVER (PARTITION BY scenario ORDER BY revised_at) AS burst
        FROM gaps
    )
    SELECT scenario, min(revised_at) AS first_at, max(revised_at) AS last_at,
        count(*) AS revision_count, count(*) FILTER (change_kind = 'delete') AS delete_count
    FROM numbered GROUP BY scenario, burst
"""

STREAM_QUIET_RUNS = f"""
    WITH valid AS {VALID_REVISIONS}, releases AS (
        SELECT *, lag(quiet_at) OVER (PARTITION BY scenario ORDER BY quiet_at) AS previous_at
        FROM (SELECT DISTINCT scenario, received_at + INTERVAL 30 MINUTE AS quiet_at FROM valid) due
        WHERE quiet_at < (SELECT max(received_at) FROM allocation_revisions) AND NOT EXISTS (
            FROM valid WHERE scenario = due.scenario
                AND received_at > quiet_at - INTERVAL 30 MINUTE AND received_at <= quiet_at
        )
    ), known AS (
        SELECT * FROM releases JOIN valid USING (scenario) WHERE received_at <= quiet_at
    ), merged AS (
        SELECT quiet_at, {KEY}, value, units
        FROM (FROM releases JOIN allocations USING (scenario))
        ANTI JOIN known USING (quiet_at, {KEY})
        UNION ALL
        SELECT quiet_at, {KEY}, value, units FROM known
        QUALIFY change_kind = 'set' AND 1 = row_number()
            OVER (PARTITION BY quiet_at, {KEY} ORDER BY revised_at DESC, revision_id DESC)
    ), sizes AS (
        WITH allocations AS (SELECT * FROM merged)
        SELECT scenario, quiet_at, count(DISTINCT (region, glu_name, landclass)) AS row_count,
            {area_sum_sql("value")} AS total_area
        FROM {FILTERED_ALLOCATIONS} GROUP BY ALL
    )
    SELECT scenario, quiet_at, count(*) AS revision_count,
        count(*) FILTER (revised_at <= previous_at) AS late_count,
        coalesce(max(row_count), 0) AS row_count, coalesce(max(total_area), 0) AS total_area
    FROM known LEFT JOIN sizes USING (scenario, quiet_at)
    WHERE previous_at IS NULL OR received_at > previous_at GROUP BY scenario, quiet_at
"""

STREAM_REVISIONS_NEAR_SURVEYS = f"""
    WITH allocations AS {VALID_REVISIONS}
    SELECT r.region_id, r.metric_id, count(DISTINCT revision_id) AS revision_count,
        count(DISTINCT revision_id) FILTER (update_id IS NOT NULL) AS near_revisions,
        count(DISTINCT update_id) AS near_updates
    FROM {MAPPED_ALLOCATIONS} r LEFT JOIN cover_updates u
        ON u.region_id = r.region_id AND u.basin_id = r.metric_id
        AND observed_at BETWEEN revised_at - INTERVAL 24 HOUR AND revised_at + INTERVAL 24 HOUR
    GROUP BY ALL
"""
