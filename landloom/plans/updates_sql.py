"""DuckDB SQL equivalents of the revision and resurvey queries."""

from landloom.plans.extraction_sql import PROJECTED_KEYS, YEAR_SUMS
from landloom.plans.inputs_sql import (
    FILTERED_ALLOCATIONS,
    YEARS,
    area_sum_sql,
    cell_classes_sql,
    nan_to_null_sql,
    year_columns_sql,
    shares,
)
from landloom.schema import COVER_CLASSES, MODEL_YEARS

KEY = "scenario, region, land_allocation, year"

VALID_REVISIONS = """(
    SELECT DISTINCT * FROM allocation_revisions
    WHERE region IS NOT NULL AND land_allocation IS NOT NULL AND year IS NOT NULL
        AND change_kind IN ('set', 'delete')
)"""

LATEST_REVISIONS = f"""(
    SELECT * FROM {VALID_REVISIONS}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY revised_at DESC, revision_id DESC) = 1
)"""

LATEST_UPDATES = """(
    SELECT * FROM cover_updates
    QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY observed_at DESC, update_id DESC) = 1
)"""


def _updated_columns_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN u.update_id IS NULL THEN o.{col} ELSE u.{col} END AS {col}"
        for col in columns
    )


def dominant_classes_sql(cells_table: str) -> str:
    """Build SQL that selects each cell's largest class, excluding cells with no positive area."""
    return f"""(
        SELECT * FROM {cell_classes_sql(cells_table)} WHERE km2 > 0
        QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY km2 DESC, class_no) = 1
    )"""


MERGE_ALLOCATION_REVISIONS = f"""
    SELECT {KEY}, value, units, CAST(NULL AS BIGINT) AS revision_id
    FROM allocations ANTI JOIN {LATEST_REVISIONS} USING ({KEY})
    UNION ALL
    SELECT {KEY}, value, units, revision_id FROM {LATEST_REVISIONS} WHERE change_kind = 'set'
"""

REVISION_HISTORY = f"""
    SELECT revision_id, {KEY}, value, units, revised_at AS valid_from,
        lead(revised_at) OVER (PARTITION BY {KEY} ORDER BY revised_at) AS valid_to
    FROM (
        SELECT * FROM {VALID_REVISIONS}
        QUALIFY revision_id = max(revision_id) OVER (PARTITION BY {KEY}, revised_at)
    )
    QUALIFY change_kind = 'set'
"""

REFRESH_REVISED_RUNS = f"""
    WITH merged AS ({MERGE_ALLOCATION_REVISIONS})
    SELECT *, scenario IN (SELECT scenario FROM {VALID_REVISIONS}) AS refreshed
    FROM (
        WITH allocations AS (SELECT * FROM merged)
        SELECT scenario, {PROJECTED_KEYS}, {YEAR_SUMS} FROM {FILTERED_ALLOCATIONS} GROUP BY ALL
    )
"""

MERGE_COVER_UPDATES = f"""
    SELECT cell_id, {_updated_columns_sql("region_id", "basin_id", "aez_id")},
        latitude, longitude, cell_km2, {_updated_columns_sql(*COVER_CLASSES)}, update_id
    FROM observed_cover o FULL JOIN {LATEST_UPDATES} u USING (cell_id)
"""

REFRESH_SPLIT_AFTER_SURVEY = f"""
    WITH merged AS ({MERGE_COVER_UPDATES}), targets AS (
        SELECT *, unnest(['snow', 'sparse']) AS cover_class FROM projected_land
        WHERE metric = 'basin_id' AND landclass = 'RockIceDesert'
    )
    SELECT row_id, scenario, region_id, metric_id, cover_class AS landclass,
        earlier.share AS old_share, later.share AS new_share,
        {year_columns_sql(nan_to_null_sql("y@") + " * later.share")}
    FROM targets
    LEFT JOIN {shares(["snow", "sparse"])} earlier
        USING (metric, region_id, metric_id, cover_class)
    LEFT JOIN {shares(["snow", "sparse"], "merged")} later
        USING (metric, region_id, metric_id, cover_class)
    WHERE abs(earlier.share - later.share) > 1e-9
        OR (earlier.share IS NULL) != (later.share IS NULL)
"""

PREVIOUS_DELIVERY_CUTOFF = "TIMESTAMPTZ '2025-05-10 00:00:00+00'"


def _as_of_cutoff_sql(statement: str, feed: str) -> str:
    as_of_subquery = (
        f"(SELECT * FROM {feed} WHERE received_at <= {PREVIOUS_DELIVERY_CUTOFF})"
    )
    return statement.replace(feed, as_of_subquery)


def _extraction_sql(merge_query: str) -> str:
    return f"""
        WITH merged AS ({merge_query}) SELECT * FROM (
            WITH allocations AS (SELECT * FROM merged)
            SELECT scenario, {PROJECTED_KEYS}, {YEAR_SUMS} FROM {FILTERED_ALLOCATIONS} GROUP BY ALL
        )
    """


def _delivery_sql(projected_table: str, cells_table: str, area_alias: str) -> str:
    return f"""(
        SELECT scenario, region_name, glu_name, region_id, metric_id, landclass AS source_class,
            coalesce(cover_class, landclass) AS landclass, unnest([{YEARS}]) AS year,
            unnest([{", ".join(f'"{year}"' for year in MODEL_YEARS)}])
                * CASE WHEN cover_class IS NULL THEN 1 ELSE share END AS {area_alias}
        FROM (
            SELECT *, 'basin_id' AS metric,
                unnest(if(landclass = 'RockIceDesert', ['snow', 'sparse'], [NULL])) AS cover_class
            FROM {projected_table}
        ) LEFT JOIN {shares(["snow", "sparse"], cells_table)}
            USING (metric, region_id, metric_id, cover_class)
    )"""


ALLOCATIONS_AS_OF = _extraction_sql(
    _as_of_cutoff_sql(MERGE_ALLOCATION_REVISIONS, "allocation_revisions")
)

_DELIVERY_KEY = "scenario, region_name, glu_name, region_id, metric_id, source_class, landclass, year"

EXPLAIN_DELIVERY_CHANGES = f"""
    WITH old_runs AS ({ALLOCATIONS_AS_OF}), new_runs AS ({_extraction_sql(MERGE_ALLOCATION_REVISIONS)}),
        old_cells AS ({_as_of_cutoff_sql(MERGE_COVER_UPDATES, "cover_updates")}),
        new_cells AS ({MERGE_COVER_UPDATES})
    SELECT {_DELIVERY_KEY}, old_area, corrected_area, new_area
    FROM {_delivery_sql("old_runs", "old_cells", "old_area")} earlier
    FULL JOIN (
        SELECT * FROM {_delivery_sql("new_runs", "old_cells", "corrected_area")} corrected
        JOIN {_delivery_sql("new_runs", "new_cells", "new_area")} resurveyed USING ({_DELIVERY_KEY})
    ) later USING ({_DELIVERY_KEY})
    WHERE abs(old_area - new_area) > 1e-6 OR (old_area IS NULL) != (new_area IS NULL)
"""

# Manifest of the published files, excluding file names because they change with every delivery.
PUBLISHED_TOTALS = f"""
    WITH runs AS ({_extraction_sql(MERGE_ALLOCATION_REVISIONS)}), cells AS ({MERGE_COVER_UPDATES})
    SELECT scenario, count(*) FILTER (year = 2010) AS row_count,
        count(*) FILTER (year = 2010 AND source_class = 'RockIceDesert') AS split_rows,
        count(*) FILTER (year = 2010 AND area IS NULL) AS unobserved_rows,
        count(DISTINCT (region_id, metric_id)) AS subregion_count,
        coalesce(sum(area), 0) AS total_area
    FROM {_delivery_sql("runs", "cells", "area")} GROUP BY scenario
"""

COVER_TRANSITIONS = f"""
    WITH latest AS {LATEST_UPDATES}
    SELECT o.region_id, coalesce(earlier.cover_class, 'none') AS from_class,
        coalesce(later.cover_class, 'none') AS to_class,
        count(*) AS cell_count, {area_sum_sql("o.cell_km2")} AS area_km2
    FROM observed_cover o SEMI JOIN latest USING (cell_id)
    LEFT JOIN {dominant_classes_sql("observed_cover")} earlier USING (cell_id)
    LEFT JOIN {dominant_classes_sql("latest")} later USING (cell_id)
    GROUP BY ALL
"""
