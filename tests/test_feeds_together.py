"""Tests for debounced releases and revisions near resurveys. Each delivery restarts the job."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from landloom import Lookups
from landloom.plans import streams, streams_sql
from landloom.sources.arrivals import read_arrivals
from landloom.sources.layered import LayeredTable
from landloom.streaming.coincidences import start_revisions_near_surveys
from landloom.streaming.releases import (
    read_release_log,
    read_released_runs,
    start_debounced_releases,
)
from landloom.streaming.running import StreamJob, await_all
from tests.support import (
    assert_same_rows,
    at,
    run_sql,
    save_table,
    table,
    collect_sorted_tuples,
)
from tests.test_streaming import update
from tests.test_updates import KEY, make_revision

MICROSECOND_IN_MINUTES = 1 / 60_000_000
MINUTES_PER_DAY = 1440


@pytest.fixture(scope="module")
def lookups(spark):
    return Lookups(
        table(
            spark,
            "region_lookup",
            [{"line_no": 1, "region_name": "North", "region_id": 1}],
        ),
        table(
            spark, "basin_lookup", [{"line_no": 1, "glu_name": "Alpha", "basin_id": 1}]
        ),
    )


class MultiFeedHarness:
    """Test harness for a streaming job with one input directory per feed."""

    def __init__(self, spark, folder, start):
        self.job = StreamJob(spark, str(folder / "out"), partitions=2)
        self._folder = folder
        self._start = start
        self._deliveries = 0

    def deliver(self, **feeds) -> int:
        """Add a file per feed and run the job, deleting its last commit to force a batch replay.

        Returns the number of rows left in the state store.
        """
        for commits_dir in (self._folder / "out" / "checkpoints").glob("*/commits"):
            last_batch_id = max(
                int(commit.name) for commit in commits_dir.glob("[0-9]*")
            )
            for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / file_name).unlink(missing_ok=True)
        self._deliveries += 1
        for name, rows in feeds.items():
            save_table(self._folder / name, name, rows, f"file{self._deliveries}")
        sources = (
            read_arrivals(self.job.spark, str(self._folder / name), name)
            for name in feeds
        )
        queries = self._start(self.job, *sources)
        await_all(queries)
        return sum(
            state.numRowsTotal for state in queries[0].lastProgress.stateOperators
        )

    def reasons(self, table_name: str) -> list[tuple]:
        rejected = self.job.spark.read.parquet(f"{self.job.output}/{table_name}")
        return collect_sorted_tuples(rejected, "revision_id", "reason")


def test_idle_run_is_released_once_and_evicted_from_state(spark, tmp_path, lookups):
    rows = [
        KEY | {"scenario": "run", "year": year, "value": 100.0}
        for year in (2010, 2010, 2015)
    ]
    allocations = table(spark, "allocations", rows)
    harness = MultiFeedHarness(
        spark,
        tmp_path,
        lambda *args: start_debounced_releases(*args, allocations, lookups),
    )

    def read_log():
        return sorted(
            tuple(row.values())
            for row in read_release_log(harness.job).toArrow().to_pylist()
        )

    corn = {"land_allocation": "Corn_Alpha"}
    burst = [
        make_revision(1, 0),
        make_revision(1, 0),
        make_revision(2, 30, **corn),
        make_revision(3, 60, None),
    ]
    assert harness.deliver(allocation_revisions=burst) == 2 and read_log() == []

    stale = make_revision(4, 60 + MICROSECOND_IN_MINUTES, revised_at=at(-5))
    assert harness.deliver(allocation_revisions=[stale, make_revision(1, 0)]) == 2
    assert read_log() == [("run", at(60), 2, 0, 2, 103.0)]
    assert collect_sorted_tuples(
        read_released_runs(harness.job), "landclass", "2010", "2015"
    ) == [
        ("Corn", 2.0, 0.0),
        ("Forest", 1.0, 100.0),
    ]

    out_of_order = make_revision(5, 1, year=2015)
    deletes = [make_revision(6, 200, "delete", **corn), make_revision(7, 300, "delete")]
    deletes += [
        make_revision(8, 301, "delete", year=2015),
        make_revision(9, 900, scenario="busy"),
    ]
    assert harness.deliver(allocation_revisions=[out_of_order, *deletes]) == 1
    assert read_log() == [
        ("run", at(60), 2, 0, 2, 103.0),
        ("run", at(90 + MICROSECOND_IN_MINUTES), 2, 2, 2, 8.0),
        ("run", at(230), 1, 0, 1, 6.0),
        ("run", at(331), 2, 0, 0, 0.0),
    ]
    assert read_released_runs(harness.job).isEmpty()
    assert harness.reasons("invalid") == [(3, "unknown_change_kind")]


def test_interrupted_backfill_emits_each_release_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_upsert = LayeredTable.upsert

    def fail_on_log_upsert(self, rows, batch_id):
        if "late_count" in rows.columns and not rows.isEmpty():
            raise OSError("stopped")
        original_upsert(self, rows, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LayeredTable, "upsert", fail_on_log_upsert)
        streams.stream_quiet_runs(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        resumed = streams.stream_quiet_runs(spark, odd_dir, str(tmp_path))
        assert_same_rows(
            resumed.toArrow(), run_sql(odd_dir, streams_sql.STREAM_QUIET_RUNS)
        )


def test_backfill_processes_growing_feed_in_arrival_order(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "the data"
    feed = "allocation_revisions"
    input_dir.mkdir()
    for name in ("allocations", "region_lookup", "basin_lookup"):
        (input_dir / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    for minutes in ([100, 0], [500, 110]):
        rows = [make_revision(minute, minute, scenario="base") for minute in minutes]
        save_table(input_dir / f"{feed}.parquet", feed, rows, f"until {minutes[0]}")
        log = streams.stream_quiet_runs(
            spark, str(input_dir), str(tmp_path / "out")
        ).toArrow()
        assert_same_rows(log, run_sql(input_dir, streams_sql.STREAM_QUIET_RUNS))
    assert sorted(log["quiet_at"].to_pylist()) == [at(30), at(140)]


def test_late_rows_are_joined_without_streaming_state(spark, tmp_path, lookups):
    harness = MultiFeedHarness(
        spark, tmp_path, lambda *args: start_revisions_near_surveys(*args, lookups)
    )

    def deliver_and_count(revisions, updates):
        assert (
            harness.deliver(allocation_revisions=revisions, cover_updates=updates) == 0
        )
        return collect_sorted_tuples(harness.job.table("counts").read())

    invalid = [
        make_revision(7, 0, None),
        make_revision(8, 0, land_allocation="x"),
        make_revision(9, 0, region="?"),
    ]
    valid = [
        make_revision(1, 10),
        make_revision(1, 10),
        make_revision(2, 90 * MINUTES_PER_DAY, year=1975),
    ]
    unmatched = [
        update(1, 1, 10 + MINUTES_PER_DAY + MICROSECOND_IN_MINUTES),
        update(2, 1, 10, basin_id=None),
    ]
    assert deliver_and_count(
        valid + invalid, [*unmatched, update(3, 1, 10, basin_id=2)]
    ) == [(1, 1, 2, 0, 0)]
    late = [update(4, 1, 10 - MINUTES_PER_DAY, delay=200 * MINUTES_PER_DAY)] * 2
    assert deliver_and_count(valid[:1], late) == [(1, 1, 2, 1, 1)]
    assert deliver_and_count(
        [make_revision(3, 10 + 2 * MINUTES_PER_DAY + MICROSECOND_IN_MINUTES)], late
    ) == [(1, 1, 3, 2, 2)]
    assert harness.reasons("unused") == [
        (7, "unknown_change_kind"),
        (8, "undecodable_label"),
        (9, "unknown_region"),
    ]
    with pytest.raises(ValueError, match="another reach"):
        start_revisions_near_surveys(
            harness.job, None, None, lookups, timedelta(hours=1)
        )
