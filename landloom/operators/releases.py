"""Releases: point-in-time extracts of a run, taken after each quiet period in its corrections.

A run may have many releases due at once, as in a backfill. Instead of extracting it once per
release, each area is assigned the interval of releases in which it is valid. The intervals are
extracted together, and only their totals are then exploded per release. No subtraction is used,
so rounding errors do not accumulate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode,
    expr,
    greatest,
    lead,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from landloom.distributed.joins import Dimension
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.years import sum_over_years
from landloom.operators.extraction import extract_land, sum_management
from landloom.operators.lookups import Lookups
from landloom.operators.revisions import SET, newest
from landloom.schema import ALLOCATION_KEY, MODEL_YEARS, PROJECTED_KEY

# An area is valid from release index ``since`` (inclusive) to ``until`` (exclusive).
_VALIDITY_INTERVAL_KEY = ("scenario", "since", "until")
_OPEN_INTERVAL_END = 2**31 - 1

# Maximum number of run names to push down to the allocations scan for file skipping.
_NAMED_RUNS = 200


class Releases(NamedTuple):
    """A ``log`` row per release, and each run's ``projected`` table as of its latest release."""

    log: DataFrame
    projected: DataFrame


def release_runs(
    allocations: DataFrame,
    lookups: Lookups,
    revisions: DataFrame,
    due_releases: DataFrame,
    prior_releases: DataFrame,
    years: Sequence[int] = MODEL_YEARS,
) -> Releases:
    """Release each ``scenario`` in ``due_releases`` with its corrections as of ``quiet_at``.

    ``revisions`` holds all valid revisions to date, deduplicated, and ``prior_releases`` holds all
    releases to date. Both include the ``batch_id`` of each row. A revision is counted in the first
    release that includes it, and is late if it was made at or before the preceding release.

    ``projected`` also has a null-class marker row per run, so that a run with no remaining rows is
    still overwritten.
    """
    release_times = sort_array(collect_list("quiet_at")).alias("instants")
    previous_release = F.max(struct("quiet_at", "batch_id")).alias("previous")
    schedule = Dimension.measure(
        due_releases.groupBy("scenario")
        .agg(release_times)
        .join(
            prior_releases.groupBy("scenario").agg(previous_release), "scenario", "left"
        )
    )
    scenarios = [
        row.scenario for row in schedule.rows.select("scenario").take(_NAMED_RUNS + 1)
    ]
    is_due = (
        col("scenario").isin(scenarios) if len(scenarios) <= _NAMED_RUNS else lit(True)
    )

    first_release_index = size(
        F.filter("instants", lambda release_time: release_time < col("received_at"))
    )
    visible_revisions = checkpoint_dataframe(
        schedule.join_onto(revisions.filter(is_due), ["scenario"])
        .withColumn("since", first_release_index)
        .filter("since < size(instants)")
        .withColumn(
            "release_before", expr("nvl(get(instants, since - 1), previous.quiet_at)")
        )
        .drop("instants")
    )
    due_allocations = schedule.join_onto(
        allocations.filter(is_due), ["scenario"], "semi"
    )
    interval_areas = checkpoint_dataframe(
        extract_land(
            _with_validity_intervals(due_allocations, visible_revisions),
            lookups,
            years,
            _VALIDITY_INTERVAL_KEY,
        )
    )

    latest_release_time = element_at("instants", -1).alias("quiet_at")
    current_areas = interval_areas.filter(col("until") == _OPEN_INTERVAL_END)
    current_totals = sum_management(current_areas, ["scenario", *PROJECTED_KEY], years)
    projected = schedule.join_onto(current_totals, ["scenario"]).select(
        latest_release_time, *current_totals.columns
    )
    projected_with_markers = projected.unionByName(
        schedule.rows.select("scenario", latest_release_time), allowMissingColumns=True
    )
    return Releases(
        _build_release_log(schedule, visible_revisions, interval_areas, years),
        projected_with_markers,
    )


def _with_validity_intervals(allocations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the original and revised areas, each with its validity interval."""
    order_cols = ("revised_at", "revision_id")
    allocation_window = Window.partitionBy(*ALLOCATION_KEY).orderBy("since")
    versions = (
        newest(revisions, [*ALLOCATION_KEY, "since"], order_cols)
        .withColumn(
            "wins",
            struct(*order_cols) == F.max(struct(*order_cols)).over(allocation_window),
        )
        .filter("wins")
        .withColumn("until", lead("since").over(allocation_window))
        .filter(col("change_kind") == SET)
    )
    superseded = revisions.groupBy(*ALLOCATION_KEY).agg(F.min("since").alias("until"))
    originals = Dimension.measure(superseded).join_sparsely(
        allocations, ALLOCATION_KEY, "left"
    )
    columns = [*ALLOCATION_KEY, "value", "since", "until"]
    intervals = (
        originals.withColumn("since", lit(0))
        .select(columns)
        .union(versions.select(columns))
    )
    return intervals.fillna(_OPEN_INTERVAL_END, ["until"]).filter("since < until")


def _build_release_log(
    schedule: Dimension,
    revisions: DataFrame,
    interval_areas: DataFrame,
    years: Sequence[int],
) -> DataFrame:
    was_released = expr(
        "received_at <= previous.quiet_at AND batch_id <= previous.batch_id"
    )
    revision_counts = revisions.filter(~was_released.eqNullSafe(True)).selectExpr(
        *("scenario", "since", "since + 1 AS until", "1 AS revision_count"),
        "int(revised_at <= release_before) AS late_count",
    )
    # A projected row can have overlapping intervals. Trim them to avoid double counting the row.
    row_window = Window.partitionBy("scenario", *PROJECTED_KEY).orderBy(
        "since", "until"
    )
    covered_until = F.max("until").over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    row_counts = interval_areas.withColumns(
        {"since": greatest("since", covered_until), "row_count": lit(1)}
    )
    area_totals = interval_areas.select(
        *_VALIDITY_INTERVAL_KEY, sum_over_years("{area}", years).alias("total_area")
    )

    stat_cols = ("revision_count", "late_count", "row_count", "total_area")
    sums = [zeroifnull(F.sum(name)).alias(name) for name in stat_cols]
    interval_stats = (
        revision_counts.unionByName(
            row_counts.select(*_VALIDITY_INTERVAL_KEY, "row_count"),
            allowMissingColumns=True,
        )
        .unionByName(area_totals, allowMissingColumns=True)
        .filter("since < until")
        .groupBy(*_VALIDITY_INTERVAL_KEY)
        .agg(*sums)
    )
    releases_in_interval = expr(
        "slice(instants, since + 1, least(until, size(instants)) - since)"
    )
    return (
        schedule.join_onto(interval_stats, ["scenario"])
        .withColumn("quiet_at", explode(releases_in_interval))
        .groupBy("scenario", "quiet_at")
        .agg(*sums)
    )
