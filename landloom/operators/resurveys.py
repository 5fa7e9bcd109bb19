"""Upsert resurveyed cells into the observed cover and compute the resulting changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from landloom.distributed.joins import join_dimension
from landloom.functions.areas import area_sum, cover_areas, dominant_class
from landloom.functions.years import get_years
from landloom.operators.revisions import newest
from landloom.operators.shares import class_fractions, sum_observed
from landloom.operators.split import filter_target_class, scale_years
from landloom.schema import COVER_CLASSES, METRICS, SUBREGION

# The cell columns that an update overwrites.
RESTATED_COLUMNS = ("region_id", *METRICS, *COVER_CLASSES)

SHARE_TOLERANCE = 1e-9


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return each cell's latest update by ``observed_at``, then by highest ``update_id``."""
    return newest(updates, ["cell_id"], ["observed_at", "update_id"])


def merge_cover_updates(observed: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each cell's latest update. Nulls in an update also overwrite existing values.

    Position and size are not resurveyed, so they are null for new cells. ``update_id`` identifies
    the update applied to a cell. The merge is idempotent.
    """
    if "update_id" not in observed.columns:
        observed = observed.withColumn("update_id", lit(None).cast("bigint"))
    update_cols = [
        name for name in (*RESTATED_COLUMNS, "update_id") if name in observed.columns
    ]
    latest = latest_updates(
        updates.select("cell_id", "observed_at", *update_cols)
    ).select("cell_id", struct(*update_cols).alias("update"))
    update = col("update")
    merged_cols = {
        name: when(update.isNull(), col(name)).otherwise(update[name])
        for name in update_cols
    }
    return (
        observed.join(latest, "cell_id", "full").withColumns(merged_cols).drop("update")
    )


def compute_share_changes(
    before: DataFrame, after: DataFrame, classes: Sequence[str], metric: str
) -> DataFrame:
    """Return ``old_share`` and ``new_share`` for each subregion and class whose share changed.

    A share is null where the subregion has no cells.
    """

    def compute_shares(cells: DataFrame, alias: str) -> DataFrame:
        sums = sum_observed(cells, classes, metric)
        return sums.select(*SUBREGION, array(*class_fractions(classes)).alias(alias))

    old_share = col("old_share")
    new_share = col("new_share")
    has_changed = coalesce(
        F.abs(new_share - old_share) > SHARE_TOLERANCE,
        old_share.isNull() != new_share.isNull(),
    )
    return (
        compute_shares(before, "old")
        .join(compute_shares(after, "new"), list(SUBREGION), "full")
        .select("*", posexplode(lit(list(classes))).alias("position", "landclass"))
        .selectExpr(
            *SUBREGION,
            "landclass",
            "old[position] AS old_share",
            "new[position] AS new_share"
        )
        .filter(has_changed)
    )


def recompute_split_rows(
    projected: DataFrame, changes: DataFrame, target_class: str
) -> DataFrame:
    """Recompute the affected split rows using the new shares from ``compute_share_changes``."""
    target_rows = filter_target_class(projected, target_class).drop("landclass")
    affected = join_dimension(target_rows, changes, SUBREGION)
    return scale_years(affected, col("new_share"), get_years(projected))


def cover_transitions(observed: DataFrame, updates: DataFrame) -> DataFrame:
    """Count resurveyed cells per region by their dominant class before and after the update."""

    def classify(cells: DataFrame, alias: str, *passthrough_cols: str) -> DataFrame:
        dominant = coalesce(dominant_class(col("areas")), lit("none"))
        return cells.withColumn("areas", cover_areas()).select(
            *passthrough_cols, dominant.alias(alias)
        )

    before = classify(observed, "from_class", "cell_id", "region_id", "cell_km2")
    after = latest_updates(
        classify(updates, "to_class", "cell_id", "observed_at", "update_id")
    )
    return (
        before.join(after, "cell_id")
        .groupBy("region_id", "from_class", "to_class")
        .agg(count("*").alias("cell_count"), area_sum("cell_km2").alias("area_km2"))
    )
