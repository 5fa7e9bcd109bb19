"""Count revisions and cover updates that are close in time in a subregion, without a pairwise join.

Time is divided into buckets (``slot``) as wide as the maximum gap. A message has a match if and
only if the other feed has any message in the same bucket, its latest message in the previous bucket
is within the gap, or its earliest message in the next bucket is. The interval join therefore needs
only one row per subregion, bucket and feed, regardless of message volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from landloom.distributed.joins import join_dimension
from landloom.operators.extraction import drop_unmapped, resolve_subregion_ids
from landloom.operators.lookups import Lookups
from landloom.operators.revisions import revision_rejection_reason
from landloom.schema import SUBREGION

TIME_BUCKET_KEY = (*SUBREGION, "slot")
COUNT_COLUMNS = ("revision_count", "near_revisions", "near_updates")


def resolve_revision_subregions(revisions: DataFrame, lookups: Lookups) -> DataFrame:
    """Add each revision's subregion and its rejection ``reason``, which is null for valid rows."""
    reason = coalesce(
        revision_rejection_reason(),
        when(isnull("glu_name"), "undecodable_label"),
        when(isnull("region_id"), "unknown_region"),
        when(isnull("metric_id"), "unknown_basin"),
    )
    resolved = resolve_subregion_ids(revisions, lookups)
    return resolved.select(*revisions.columns, *SUBREGION, reason.alias("reason"))


def union_feeds(
    resolved_revisions: DataFrame, updates: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Union the valid rows of both feeds, with event time ``at`` and time bucket ``slot``."""
    revision_messages = resolved_revisions.filter("reason IS NULL").selectExpr(
        *SUBREGION,
        "true AS is_revision",
        "revision_id AS id",
        "unix_micros(revised_at) AS at",
    )
    update_messages = updates.selectExpr(
        "region_id", "basin_id", "false", "update_id", "unix_micros(observed_at)"
    )
    time_bucket = expr(f"(at - pmod(at, {max_gap_micros:d})) div {max_gap_micros:d}")
    return drop_unmapped(revision_messages.union(update_messages)).withColumn(
        "slot", time_bucket
    )


def explode_bucket_offsets(max_offset: int) -> Column:
    """Generate one row per bucket ``offset`` from ``-max_offset`` to ``max_offset`` inclusive."""
    return explode(sequence(lit(-max_offset), lit(max_offset))).alias("offset")


def count_nearby_messages(messages: DataFrame, max_gap_micros: int) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per subregion and bucket. Scans the deduplicated ``messages`` twice."""
    match_bounds = (
        messages.groupBy(*TIME_BUCKET_KEY, "is_revision")
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        .select("*", explode_bucket_offsets(1))
        .groupBy(
            *SUBREGION,
            expr("slot + offset AS slot"),
            expr("!is_revision AS is_revision"),
        )
        .agg(
            (expr("max(last_at) FILTER (WHERE offset >= 0)") + max_gap_micros).alias(
                "near_until"
            ),
            (expr("min(first_at) FILTER (WHERE offset < 0)") - max_gap_micros).alias(
                "near_from"
            ),
        )
    )
    is_revision = col("is_revision")
    is_near = expr("at <= near_until OR at >= near_from")
    conditions = (is_revision, is_revision & is_near, ~is_revision & is_near)
    return (
        join_dimension(
            messages, match_bounds, [*TIME_BUCKET_KEY, "is_revision"], "left"
        )
        .groupBy(*TIME_BUCKET_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in zip(COUNT_COLUMNS, conditions)
            )
        )
    )
