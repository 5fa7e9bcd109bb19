"""Batch queries that apply revisions and resurveys."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from landloom.distributed.staging import make_staging_path
from landloom.jobs import updates as jobs
from landloom.jobs.publish import publish_runs
from landloom.operators import replays, resurveys, revisions
from landloom.plans.inputs import (
    BARREN,
    BARREN_CLASSES,
    load_lookups,
    load_projected_by_metric,
)
from landloom.sources.outputs import write_table
from landloom.sources.tables import load_table

EARLIER_DELIVERY = datetime(2025, 5, 10, tzinfo=timezone.utc)


def merge_allocation_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest revision per key into the allocations and write the result."""
    return jobs.store_merged_allocations(
        load_table(spark, data_dir, "allocations"),
        load_table(spark, data_dir, "allocation_revisions"),
        output or make_staging_path(spark, "merge_allocation_revisions"),
    )


def revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each revised area's version history with validity intervals (SCD Type 2)."""
    output = output or make_staging_path(spark, "revision_history")
    history = revisions.revision_history(
        load_table(spark, data_dir, "allocation_revisions")
    )
    return write_table(history, f"{output}/history")


def refresh_revised_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored projected tables, rewriting only the revised runs."""
    return jobs.refresh_revised_runs(
        load_table(spark, data_dir, "allocations"),
        load_lookups(spark, data_dir),
        load_table(spark, data_dir, "allocation_revisions"),
        output or make_staging_path(spark, "refresh_revised_runs"),
    )


def merge_cover_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest resurvey per cell into the observed cover and write the result."""
    return jobs.store_merged_cover(
        load_table(spark, data_dir, "observed_cover"),
        load_table(spark, data_dir, "cover_updates"),
        output or make_staging_path(spark, "merge_cover_updates"),
    )


def refresh_split_after_survey(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute and return the stored barren split rows whose shares changed after resurveys."""
    return jobs.refresh_split(
        load_projected_by_metric(spark, data_dir, "basin_id"),
        load_table(spark, data_dir, "observed_cover"),
        load_table(spark, data_dir, "cover_updates"),
        BARREN,
        BARREN_CLASSES,
        output or make_staging_path(spark, "refresh_split_after_survey"),
    )


def allocations_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    instant: datetime = EARLIER_DELIVERY,
) -> DataFrame:
    """Reproduce each run's projected file using only the revisions received by ``instant``."""
    return jobs.extract_as_of(
        load_table(spark, data_dir, "allocations"),
        load_lookups(spark, data_dir),
        load_table(spark, data_dir, "allocation_revisions"),
        instant,
        output or make_staging_path(spark, "allocations_as_of"),
    )


def explain_delivery_changes(
    spark: SparkSession, data_dir: str, instant: datetime = EARLIER_DELIVERY
) -> DataFrame:
    """Attribute changes in split areas since a previous delivery to revisions and resurveys."""
    return replays.compute_changes_since_delivery(
        load_table(spark, data_dir, "allocations"),
        load_lookups(spark, data_dir),
        load_table(spark, data_dir, "allocation_revisions"),
        load_table(spark, data_dir, "observed_cover"),
        load_table(spark, data_dir, "cover_updates"),
        instant,
        BARREN,
        BARREN_CLASSES,
    )


def publish_run_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one CSV file per run, with all revisions and resurveys applied."""
    allocations, allocation_revisions, observed, updates = (
        load_table(spark, data_dir, name)
        for name in (
            "allocations",
            "allocation_revisions",
            "observed_cover",
            "cover_updates",
        )
    )
    cells = observed.select("cell_id", "region_id", "basin_id", *BARREN_CLASSES)
    return publish_runs(
        spark,
        revisions.merge_revisions(allocations, allocation_revisions),
        *load_lookups(spark, data_dir),
        resurveys.merge_cover_updates(cells, updates),
        BARREN,
        BARREN_CLASSES,
        output or make_staging_path(spark, "publish_run_files"),
    )


def cover_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dominant cover class transitions of resurveyed cells, per region."""
    return resurveys.cover_transitions(
        load_table(spark, data_dir, "observed_cover"),
        load_table(spark, data_dir, "cover_updates"),
    )
