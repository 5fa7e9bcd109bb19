"""Debounced releases: re-extract a run as soon as it stops receiving revisions.

A run that is receiving revisions has one open session window in the state store. When the
watermark passes the end of the session, Spark emits and evicts it, so the state holds only the
currently active runs. The revisions themselves are persisted to storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    session_window,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from landloom.distributed.joins import join_dimension
from landloom.distributed.staging import checkpoint_dataframe, run_concurrently
from landloom.operators.lookups import Lookups
from landloom.operators.releases import release_runs
from landloom.operators.revisions import (
    filter_invalid_revisions,
    revision_rejection_reason,
)
from landloom.sources.layered import LayeredTable
from landloom.streaming.revisions import SESSION_GAP_MINUTES
from landloom.streaming.running import StreamJob


def read_release_log(job: StreamJob) -> DataFrame:
    """Return all releases so far, with the revisions each one included and its output size."""
    return _log_table(job).read().drop("batch_id")


def read_released_runs(job: StreamJob) -> DataFrame:
    """Return the projected table of each released run, as of its latest ``quiet_at``."""
    return _runs_table(job).read().filter("landclass IS NOT NULL")


def start_debounced_releases(
    job: StreamJob,
    revisions: DataFrame,
    allocations: DataFrame,
    lookups: Lookups,
    quiet_minutes: int = SESSION_GAP_MINUTES,
) -> list[StreamingQuery]:
    """Release a run ``quiet_minutes`` after a revision, unless it receives another by then.

    The stream should be ordered by ``received_at``, which serves as event time: a release is due
    once any row, valid or not, is received after its release time. It is then permanently logged
    (see ``read_release_log``) and its table is stored (see ``read_released_runs``). Invalid
    revisions are written to the ``invalid`` folder.

    Duplicate revisions count once, and late data is never dropped. A revision that arrives out of
    order, after its own release would have been due, is included in the run's next release.
    """
    log_table = _log_table(job)
    runs_table = _runs_table(job)
    received_table = LayeredTable(job.spark, f"{job.output}/received", _first_arrivals)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The upstream stateful operator must run exactly once, even for a replayed batch.
        batch_columns = {"batch_id": lit(batch_id).cast("bigint")}
        batch_df = checkpoint_dataframe(batch_df).withColumns(batch_columns)
        n_revisions, n_due = batch_df.agg(
            count("revision_id"), count("quiet_at")
        ).first()
        if n_revisions or not received_table.exists():
            received_table.upsert(
                batch_df.filter("quiet_at IS NULL").drop("quiet_at"), batch_id
            )
        if log_table.has_batch(batch_id) or (log_table.exists() and not n_due):
            return
        due_df = batch_df.filter("quiet_at IS NOT NULL").select(
            "scenario", "quiet_at", "batch_id"
        )
        history_df = (
            log_table.read() if log_table.exists() else due_df.filter(lit(False))
        )
        releases = release_runs(
            allocations, lookups, received_table.read(), due_df, history_df
        )
        log_entries, _ = run_concurrently(
            job.spark,
            lambda: checkpoint_dataframe(releases.log),
            lambda: runs_table.upsert(releases.projected, batch_id),
        )
        log_table.upsert(log_entries.withColumns(batch_columns), batch_id)

    valid_df = revisions.filter(revision_rejection_reason().isNull())
    events = valid_df.unionByName(
        _due_releases(revisions, quiet_minutes), allowMissingColumns=True
    )
    return [
        job.each_batch(events, "releases", process_batch),
        job.append_to_folder(filter_invalid_revisions(revisions), "invalid"),
    ]


def _due_releases(revisions: DataFrame, quiet_minutes: int) -> DataFrame:
    # Watermarks have millisecond precision, so scale event time by 1000 to preserve microseconds.
    scaled_time = timestamp_millis(unix_micros("received_at")).alias("clock")
    # Invalid rows advance the watermark but do not extend any run's session.
    session_key = when(revision_rejection_reason().isNull(), col("scenario")).alias(
        "scenario"
    )
    return (
        revisions.select(session_key, scaled_time)
        .withWatermark("clock", "1 millisecond")
        .groupBy("scenario", session_window("clock", f"{1000 * quiet_minutes} minutes"))
        .agg(count("scenario").alias("valid_rows"))
        .filter("valid_rows > 0")
        .selectExpr(
            "scenario", "timestamp_micros(unix_millis(session_window.end)) AS quiet_at"
        )
    )


def _first_arrivals(revisions: DataFrame) -> DataFrame:
    payload_columns = revisions.drop("batch_id").columns
    return revisions.groupBy(*payload_columns).agg(F.min("batch_id").alias("batch_id"))


def _log_table(job: StreamJob) -> LayeredTable:
    return LayeredTable(job.spark, f"{job.output}/releases", lambda df: df)


def _runs_table(job: StreamJob) -> LayeredTable:
    def filter_latest_release(df: DataFrame) -> DataFrame:
        release_markers = df.filter("landclass IS NULL")
        latest_df = release_markers.groupBy("scenario").agg(
            F.max("quiet_at").alias("quiet_at")
        )
        return join_dimension(df, latest_df, ["scenario", "quiet_at"], "semi")

    return LayeredTable(job.spark, f"{job.output}/runs", filter_latest_release)
