"""Allocation revisions: validation, deduplication, merging and change history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    floor,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from landloom.distributed.joins import Dimension
from landloom.distributed.staging import checkpoint_dataframe
from landloom.schema import ALLOCATION_KEY

SET = "set"
DELETE = "delete"

_HOUR_MICROS = 3_600_000_000


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_by``.

    Uses an aggregate instead of a window so partial aggregation reduces hot keys before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("winner")).select(*keys, "winner.*")


def revision_rejection_reason() -> Column:
    """Return the reason a revision is invalid, or null if it is valid."""
    is_known_kind = coalesce(col("change_kind").isin(SET, DELETE), lit(False))
    key_has_null = expr(" OR ".join(f"{name} IS NULL" for name in ALLOCATION_KEY))
    return when(key_has_null, "null_in_key").when(~is_known_kind, "unknown_change_kind")


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the set and delete revisions that have no null key columns."""
    return revisions.filter(revision_rejection_reason().isNull()).select(
        *ALLOCATION_KEY, "revision_id", "change_kind", "value", "units", "revised_at"
    )


def filter_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the invalid revisions with their rejection ``reason``."""
    return revisions.withColumn("reason", revision_rejection_reason()).dropna(
        subset=["reason"]
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each key's latest valid revision by ``revised_at``, breaking ties by highest id.

    Deletes are retained as tombstones so they still supersede older, late-arriving sets.
    """
    return newest(
        filter_valid_revisions(revisions), ALLOCATION_KEY, ["revised_at", "revision_id"]
    )


def merge_revisions(allocations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge each key's latest revision into the allocations.

    A set upserts a single row in place of all rows for the key, and a delete removes them.
    ``revision_id`` identifies the revision that produced a row and is null on unchanged rows.
    The merge is idempotent.
    """
    latest = checkpoint_dataframe(latest_revisions(revisions))
    revised_keys = Dimension.of_stored(latest.select(*ALLOCATION_KEY))
    unchanged = revised_keys.join_sparsely(allocations, ALLOCATION_KEY, "anti")
    upserts = latest.filter(col("change_kind") == SET).select(
        *ALLOCATION_KEY, "value", "units", "revision_id"
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def revision_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per set revision, valid until the key's next revision.

    Revisions with the same key and timestamp are deduplicated to the highest id. To spread hot
    keys across tasks, the first window is partitioned by key and hour. Only the first and last
    revision of each hour go through the second window, which is partitioned by key alone.
    """
    versions = newest(
        filter_valid_revisions(revisions),
        [*ALLOCATION_KEY, "revised_at"],
        ["revision_id"],
    )
    hour = floor(unix_micros("revised_at") / _HOUR_MICROS)
    hour_window = Window.partitionBy(*ALLOCATION_KEY, "hour").orderBy("revised_at")
    versions = checkpoint_dataframe(
        versions.withColumn("hour", hour).withColumns(
            {
                "opens_hour": row_number().over(hour_window) == 1,
                "valid_to": lead("revised_at").over(hour_window),
            }
        )
    )
    is_boundary = col("opens_hour") | col("valid_to").isNull()
    key_window = Window.partitionBy(*ALLOCATION_KEY).orderBy("revised_at")
    boundary_rows = versions.filter(is_boundary).withColumn(
        "valid_to", coalesce("valid_to", lead("revised_at").over(key_window))
    )
    return (
        boundary_rows.unionByName(versions.filter(~is_boundary))
        .filter(col("change_kind") == SET)
        .withColumnRenamed("revised_at", "valid_from")
        .select(
            "revision_id", *ALLOCATION_KEY, "value", "units", "valid_from", "valid_to"
        )
    )


def to_bursts(revisions: DataFrame) -> DataFrame:
    """Convert each revision to a single-revision burst, as input for ``merge_bursts``."""
    return revisions.select(
        "scenario",
        col("revised_at").alias("first_at"),
        col("revised_at").alias("last_at"),
        lit(1).cast("bigint").alias("revision_count"),
        col("change_kind").eqNullSafe(DELETE).cast("bigint").alias("delete_count"),
    )


def merge_bursts(bursts: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each run's bursts, merging those that overlap or are at most ``gap_minutes`` apart.

    Bursts that start in the same time bucket of that length always share a session, so they are
    pre-aggregated. The window then processes one row per bucket, regardless of revision count.
    """
    gap_micros = gap_minutes * 60_000_000
    start = unix_micros("first_at")
    end = unix_micros("last_at")
    aggregations = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("revision_count").alias("revision_count"),
        F.sum("delete_count").alias("delete_count"),
    ]
    scenario_window = Window.partitionBy("scenario").orderBy("slot")
    previous_max_end = F.max(end).over(
        scenario_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy("scenario", floor(start / gap_micros).alias("slot"))
        .agg(*aggregations)
        .withColumn("after_quiet", start - previous_max_end > gap_micros)
        .withColumn("burst", count_if("after_quiet").over(scenario_window))
        .groupBy("scenario", "burst")
        .agg(*aggregations)
        .drop("burst")
    )
