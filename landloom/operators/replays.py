"""Replay the feeds to rebuild past deliveries and compare them with the current state."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from landloom.distributed.joins import join_dimension
from landloom.distributed.screens import build_bloom_predicate
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.years import stack_years, get_year_column_names
from landloom.operators.extraction import extract_land
from landloom.operators.lookups import Lookups
from landloom.operators.resurveys import merge_cover_updates
from landloom.operators.revisions import merge_revisions, filter_valid_revisions
from landloom.operators.shares import class_fractions, sum_observed
from landloom.operators.split import block_share, fan_out_classes
from landloom.schema import MODEL_YEARS, PROJECTED_KEY, SUBREGION, quoted

AREA_TOLERANCE = 1e-6


def filter_received_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return the messages received at or before ``as_of``. Naive datetimes are treated as UTC."""
    return feed.filter(col("received_at") <= lit(_ensure_timezone_aware(as_of)))


def compute_changes_since_delivery(
    allocations: DataFrame,
    lookups: Lookups,
    revisions: DataFrame,
    observed: DataFrame,
    updates: DataFrame,
    as_of: datetime,
    target_class: str,
    classes: Sequence[str],
) -> DataFrame:
    """Return the areas in each run's split table that differ from those delivered at ``as_of``.

    Model corrections change ``old_area`` to ``corrected_area``, and resurveys change that to
    ``new_area``. An area is null where its row is absent or has no value. ``source_class`` is the
    class before the split.

    Only runs that may have later corrections are extracted twice. In all other runs, only
    ``target_class`` can change.
    """
    keys = ["scenario", *PROJECTED_KEY]

    def extract_snapshot(df: DataFrame, feed: DataFrame, alias: str) -> DataFrame:
        projected = extract_land(
            merge_revisions(df, feed), lookups, MODEL_YEARS, ["scenario"]
        )
        return projected.select(
            *keys, struct(*get_year_column_names(MODEL_YEARS)).alias(alias)
        )

    later_revisions = filter_valid_revisions(
        revisions.filter(col("received_at") > lit(_ensure_timezone_aware(as_of)))
    )
    may_be_corrected = build_bloom_predicate(
        checkpoint_dataframe(later_revisions.select("scenario").distinct()),
        ["scenario"],
    )
    old_snapshot = extract_snapshot(
        allocations, filter_received_as_of(revisions, as_of), "old"
    )
    new_snapshot = extract_snapshot(
        allocations.filter(may_be_corrected), revisions.filter(may_be_corrected), "new"
    )
    joined = (
        old_snapshot.filter(may_be_corrected | (col("landclass") == target_class))
        .join(new_snapshot, keys, "full")
        .withColumn("new", when(may_be_corrected, col("new")).otherwise(col("old")))
        .withColumn("source_class", col("landclass"))
    )

    cells = observed.select("cell_id", "region_id", "basin_id", *map(quoted, classes))
    for alias, feed in (
        ("old_shares", filter_received_as_of(updates, as_of)),
        ("new_shares", updates),
    ):
        sums = sum_observed(merge_cover_updates(cells, feed), classes, "basin_id")
        shares = sums.select(*SUBREGION, array(*class_fractions(classes)).alias(alias))
        joined = join_dimension(joined, shares, SUBREGION, "left")

    areas = stack_years(
        MODEL_YEARS,
        old_area="nanvl(old.{area} * old_share, NULL)",
        corrected_area="nanvl(new.{area} * old_share, NULL)",
        new_area="nanvl(new.{area} * new_share, NULL)",
    )
    old_area = col("old_area")
    new_area = col("new_area")
    is_close = old_area.eqNullSafe(new_area) | (
        F.abs(new_area - old_area) <= AREA_TOLERANCE
    ).eqNullSafe(True)
    return (
        fan_out_classes(joined, target_class, classes)
        .withColumns(
            {
                f"{version}_share": block_share(f"{version}_shares")
                for version in ("old", "new")
            }
        )
        .select(*keys[:-1], "source_class", "landclass", areas)
        .filter(~is_close)
    )


def _ensure_timezone_aware(timestamp: datetime) -> datetime:
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
