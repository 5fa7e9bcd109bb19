"""Backfills that replay a stored feed through a streaming job and return the final result."""

import math

from pyspark.sql import DataFrame, SparkSession

from landloom.distributed.staging import make_staging_path, get_shuffle_partitions
from landloom.plans.inputs import BARREN, BARREN_CLASSES, load_lookups
from landloom.sources.arrivals import replay_in_arrival_order, replay_table
from landloom.sources.folders import Location
from landloom.sources.tables import load_table, table_path, strip_year_prefixes
from landloom.streaming.coincidences import start_revisions_near_surveys
from landloom.streaming.projections import start_extraction, start_split
from landloom.streaming.releases import read_release_log, start_debounced_releases
from landloom.streaming.resurveys import start_daily_progress, start_observed_fractions
from landloom.streaming.revisions import (
    bursts_table,
    latest_revisions_table,
    start_latest_revisions,
    start_revision_bursts,
)
from landloom.streaming.running import StreamJob, await_all

# Target size of stored input per state partition.
_PARTITION_BYTES = 32 * 1024 * 1024
_LEAST_PARTITIONS = 4


def stream_land_extraction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the wide projected table as allocation exports arrive."""
    job, stream_df = _create_replay_job(spark, data_dir, output, "allocations")
    await_all(start_extraction(job, stream_df, load_lookups(spark, data_dir)))
    return job.table("projected").read()


def stream_split_landclass(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split barren land in incoming projected rows, using each row's metric (basin or zone)."""
    job, stream_df = _create_replay_job(spark, data_dir, output, "projected_land")
    observed = load_table(spark, data_dir, "observed_cover")
    await_all(
        start_split(
            job, strip_year_prefixes(stream_df), observed, BARREN, BARREN_CLASSES
        )
    )
    return spark.read.parquet(f"{job.output}/split")


def stream_observed_fractions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the snow and sparse shares per subregion as cells are resurveyed."""
    job, stream_df = _create_replay_job(
        spark, data_dir, output, "cover_updates", "observed_cover"
    )
    observed = load_table(spark, data_dir, "observed_cover")
    await_all(start_observed_fractions(job, stream_df, observed, BARREN_CLASSES))
    return job.table("shares").read()


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest revision per key from a feed with late and duplicate messages."""
    job, stream_df = _create_replay_job(spark, data_dir, output, "allocation_revisions")
    await_all(start_latest_revisions(job, stream_df))
    return latest_revisions_table(job).read()


def stream_daily_survey_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count resurveyed cells and late-arriving updates per day and region."""
    job, stream_df = _create_replay_job(spark, data_dir, output, "cover_updates")
    await_all(start_daily_progress(job, stream_df))
    return job.table("progress").read()


def stream_revision_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each run's revisions into bursts separated by inactivity gaps."""
    job, stream_df = _create_replay_job(spark, data_dir, output, "allocation_revisions")
    await_all(start_revision_bursts(job, stream_df))
    return bursts_table(job).read()


def stream_quiet_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Debounce revisions, re-extracting a run once they stop arriving, and log each release."""
    feed = "allocation_revisions"
    job = _create_sized_job(spark, data_dir, output, feed)
    static_inputs = load_table(spark, data_dir, "allocations"), load_lookups(
        spark, data_dir
    )
    for stream_df in replay_in_arrival_order(
        spark, data_dir, feed, f"{job.output}/arrivals"
    ):
        await_all(start_debounced_releases(job, stream_df, *static_inputs))
    return read_release_log(job)


def stream_revisions_near_surveys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each subregion's revisions made within 24 hours of a resurvey in that subregion."""
    job, revisions = _create_replay_job(
        spark, data_dir, output, "allocation_revisions", "cover_updates"
    )
    updates = replay_table(
        spark, data_dir, "cover_updates", f"{job.output}/survey_arrivals"
    )
    await_all(
        start_revisions_near_surveys(
            job, revisions, updates, load_lookups(spark, data_dir)
        )
    )
    return job.table("counts").read()


def _create_replay_job(
    spark: SparkSession, data_dir: str, output: str | None, feed: str, *seeds: str
) -> tuple[StreamJob, DataFrame]:
    """Return a job sized for the feed and its initial state tables, plus the replay stream."""
    job = _create_sized_job(spark, data_dir, output, feed, *seeds)
    return job, replay_table(spark, data_dir, feed, f"{job.output}/arrivals")


def _create_sized_job(
    spark: SparkSession, data_dir: str, output: str | None, *tables: str
) -> StreamJob:
    output = output or make_staging_path(spark, f"stream_{tables[0]}")
    input_bytes = sum(
        Location(spark, table_path(data_dir, name)).size() for name in tables
    )
    num_partitions = min(
        math.ceil(input_bytes / _PARTITION_BYTES), get_shuffle_partitions(spark)
    )
    return StreamJob(spark, output, partitions=max(num_partitions, _LEAST_PARTITIONS))
