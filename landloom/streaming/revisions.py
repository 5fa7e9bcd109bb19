"""Streaming jobs that process allocation revisions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landloom.distributed.staging import checkpoint_dataframe
from landloom.operators.revisions import (
    to_bursts,
    filter_invalid_revisions,
    latest_revisions,
    merge_bursts,
    filter_valid_revisions,
)
from landloom.sources.layered import LayeredTable
from landloom.streaming.running import StreamJob, deduplicate_stream

SESSION_GAP_MINUTES = 30


def latest_revisions_table(job: StreamJob) -> LayeredTable:
    """Return the table of each key's latest revision, written by ``start_latest_revisions``."""
    return LayeredTable(job.spark, f"{job.output}/latest", latest_revisions)


def bursts_table(
    job: StreamJob, quiet_minutes: int = SESSION_GAP_MINUTES
) -> LayeredTable:
    """Return the table of each run's revision bursts, written by ``start_revision_bursts``."""
    path = f"{job.output}/bursts"
    return LayeredTable(job.spark, path, lambda df: merge_bursts(df, quiet_minutes))


def start_latest_revisions(
    job: StreamJob, revisions: DataFrame
) -> list[StreamingQuery]:
    """Upsert the latest revision for each key into ``latest_revisions_table``.

    Invalid revisions are written to the ``invalid`` folder. Each batch writes only its own latest
    revisions, partitioned by the full key so that a heavily revised run is spread over all tasks.
    """
    return [
        job.each_batch(
            filter_valid_revisions(revisions),
            "latest",
            latest_revisions_table(job).upsert,
        ),
        job.append_to_folder(filter_invalid_revisions(revisions), "invalid"),
    ]


def start_revision_bursts(
    job: StreamJob, revisions: DataFrame, quiet_minutes: int = SESSION_GAP_MINUTES
) -> list[StreamingQuery]:
    """Sessionize each run's revisions into bursts and maintain them in ``bursts_table``.

    A gap of more than ``quiet_minutes`` ends a burst. New revisions are merged with the stored
    bursts rather than with the full revision history, and a late revision can merge two bursts.
    """
    table = bursts_table(job, quiet_minutes)

    def upsert_bursts(batch_df: DataFrame, batch_id: int) -> None:
        # The upstream stateful operator must run exactly once, even for a replayed batch.
        table.upsert(checkpoint_dataframe(batch_df), batch_id)

    events = revisions.select("revision_id", "scenario", "revised_at", "change_kind")
    return [
        job.each_batch(
            to_bursts(deduplicate_stream(events, ["revision_id"])),
            "bursts",
            upsert_bursts,
        )
    ]
