"""Streaming job tests that deliver input incrementally, restarting and replaying each time."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landloom import Lookups
from landloom.plans import streams, streams_sql
from landloom.sources.arrivals import read_arrivals, replay_table
from landloom.sources.stored import StoredTable
from landloom.sources.tables import strip_year_prefixes
from landloom.streaming.projections import start_extraction, start_split
from landloom.streaming.resurveys import start_daily_progress, start_observed_fractions
from landloom.streaming.revisions import (
    bursts_table,
    latest_revisions_table,
    start_latest_revisions,
    start_revision_bursts,
)
from landloom.streaming.running import StreamJob, await_all
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    data_file_mtimes,
    run_sql,
    save_table,
    table,
    collect_sorted_tuples,
)
from tests.test_updates import KEY, make_revision


class FeedHarness:
    """Manage an input directory and the streaming job that reads from it."""

    def __init__(self, spark, folder, name, start):
        self.job = StreamJob(spark, str(folder / "out"), partitions=2)
        self._folder = folder
        self._name = name
        self._start = start
        self._files = 0

    def deliver(self, rows):
        """Add an input file and run the job, first deleting its last commit to force a replay."""
        for commits_dir in (self._folder / "out" / "checkpoints").glob("*/commits"):
            for filename in (str(self._files - 1), f".{self._files - 1}.crc"):
                (commits_dir / filename).unlink(missing_ok=True)
        save_table(self._folder / "in", self._name, rows, f"file{self._files}")
        self._files += 1
        self.run()

    def run(self):
        stream_df = read_arrivals(self.job.spark, str(self._folder / "in"), self._name)
        await_all(self._start(self.job, stream_df))

    def folder(self, name):
        return self.job.spark.read.parquet(f"{self.job.output}/{name}")


def update(update_id, cell_id, minute, delay=0, **overrides):
    timestamps = {"observed_at": at(minute), "received_at": at(minute + delay)}
    return (
        {"update_id": update_id, "cell_id": cell_id, "region_id": 1, "basin_id": 1}
        | timestamps
        | overrides
    )


def test_extraction_processes_each_row_exactly_once(spark, tmp_path):
    lookups = Lookups(
        table(
            spark,
            "region_lookup",
            [{"line_no": 1, "region_name": "North", "region_id": 1}],
        ),
        table(
            spark, "basin_lookup", [{"line_no": 1, "glu_name": "Alpha", "basin_id": 1}]
        ),
    )
    harness = FeedHarness(
        spark,
        tmp_path,
        "allocations",
        lambda job, df: start_extraction(job, df, lookups),
    )
    row = KEY | {"scenario": "run", "value": 1.5}
    harness.deliver([row, row | {"land_allocation": "Corn"}])
    assert collect_sorted_tuples(
        harness.job.table("projected").read(), "2010", "2015"
    ) == [(1.5, 0.0)]
    harness.deliver(
        [row, row | {"year": 2015, "value": NAN}, row | {"land_allocation": None}]
    )
    assert collect_sorted_tuples(
        harness.job.table("projected").read(), "2010", "2015"
    ) == [(3.0, 0.0)]
    assert collect_sorted_tuples(harness.folder("undecodable"), "land_allocation") == [
        (None,),
        ("Corn",),
    ]


def test_split_writes_output_exactly_once(spark, tmp_path):
    cell = {"region_id": 1, "basin_id": 1, "aez_id": 2, "snow": 1.0, "sparse": 3.0}
    observed_df = table(spark, "observed_cover", [cell])

    def start(job, stream_df):
        return start_split(
            job,
            strip_year_prefixes(stream_df),
            observed_df,
            "Barren",
            ["snow", "sparse"],
        )

    harness = FeedHarness(spark, tmp_path, "projected_land", start)
    row = {"region_id": 1, "metric_id": 2, "landclass": "Barren", "y2010": 8.0}
    harness.deliver([row | {"row_id": 1, "metric": "aez_id"}])
    harness.deliver([row | {"row_id": 2, "metric": "basin_id"}])
    assert collect_sorted_tuples(
        harness.folder("split"), "row_id", "landclass", "2010"
    ) == [
        (1, "snow", 2.0),
        (1, "sparse", 6.0),
        (2, "snow", None),
        (2, "sparse", None),
    ]


def test_out_of_order_set_does_not_restore_deleted_key(spark, tmp_path):
    harness = FeedHarness(
        spark, tmp_path, "allocation_revisions", start_latest_revisions
    )
    harness.deliver(
        [
            make_revision(1, 50, "delete"),
            make_revision(2, 50, scenario="b"),
            make_revision(3, 99, None),
        ]
    )
    harness.deliver(
        [
            make_revision(4, 10),
            make_revision(5, 50, scenario="b"),
            make_revision(1, 50, "delete"),
        ]
    )
    latest_df = latest_revisions_table(harness.job).read()
    assert collect_sorted_tuples(latest_df, "revision_id", "change_kind") == [
        (1, "delete"),
        (5, "set"),
    ]
    assert collect_sorted_tuples(
        harness.folder("invalid"), "revision_id", "reason"
    ) == [(3, "unknown_change_kind")]


def test_late_revision_merges_two_bursts(spark, tmp_path):
    harness = FeedHarness(
        spark, tmp_path, "allocation_revisions", start_revision_bursts
    )

    def collect_bursts():
        rows = bursts_table(harness.job).read().drop("scenario").toArrow().to_pylist()
        return sorted(tuple(row.values()) for row in rows)

    harness.deliver(
        [
            make_revision(1, 0),
            make_revision(1, 0),
            make_revision(2, 60, None),
            make_revision(3, 90.001),
        ]
    )
    assert [burst[2] for burst in collect_bursts()] == [1, 1, 1]
    harness.deliver([make_revision(4, 30, "delete"), make_revision(2, 60, None)])
    assert collect_bursts() == [(at(0), at(60), 3, 1), (at(90.001), at(90.001), 1, 0)]


def test_late_and_duplicate_updates_are_counted_once_by_event_date(spark, tmp_path):
    harness = FeedHarness(spark, tmp_path, "cover_updates", start_daily_progress)
    harness.deliver(
        [update(1, 7, 0, delay=1440), update(2, 7, 100_000, region_id=None)]
    )
    harness.deliver([update(1, 7, 0, delay=1440), update(3, 7, 1439, delay=200_000)])
    progress = [
        (str(day), *rest)
        for day, *rest in collect_sorted_tuples(harness.job.table("progress").read())
    ]
    assert progress == [("2025-01-01", 1, 2, 1, 1), ("2025-03-11", None, 1, 1, 0)]


def test_shares_reflect_reassigned_cells_after_failure_recovery(
    spark, tmp_path, monkeypatch
):
    cells = [
        {"cell_id": 1, "region_id": 1, "basin_id": 1, "snow": 0.1, "sparse": 0.7},
        {"cell_id": 5000, "region_id": 1, "basin_id": 2, "snow": 1.0, "sparse": 3.0},
    ]
    observed_df = table(spark, "observed_cover", cells)

    def start(job, stream_df):
        return start_observed_fractions(job, stream_df, observed_df, ["snow", "sparse"])

    harness = FeedHarness(spark, tmp_path, "cover_updates", start)
    harness.deliver([update(1, 1, 50, snow=NAN), update(2, 9, 50, snow=0.0)])
    assert collect_sorted_tuples(harness.job.table("shares").read()) == [
        (1, 1, 2, 0, 0),
        (1, 2, 1, 0.25, 0.75),
    ]

    original_add_part = StoredTable.add_part

    def fail_on_totals(self, name, df, *args):
        if "sums" in df.columns:
            raise OSError("storage went away")
        original_add_part(self, name, df, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "add_part", fail_on_totals)
        harness.deliver(
            [update(3, 1, 10, snow=9.0), update(4, 5000, 10, basin_id=3, sparse=2.0)]
        )
    harness.run()
    assert collect_sorted_tuples(harness.job.table("shares").read()) == [
        (1, 1, 2, 0, 0),
        (1, 3, 1, 0.0, 1.0),
    ]


def deliver_and_count_rows(harness, rows) -> list[int]:
    """Deliver a batch and return the row count of each new output file."""
    existing_files = data_file_mtimes(Path(harness.job.output))
    harness.deliver(rows)
    new_files = data_file_mtimes(Path(harness.job.output)).keys() - existing_files
    return [pq.read_metadata(file).num_rows for file in new_files]


def test_revision_writes_are_incremental_and_balanced_for_skewed_run(
    spark, tmp_path, nothing_fits
):
    harness = FeedHarness(
        spark, tmp_path, "allocation_revisions", start_latest_revisions
    )
    rows_per_file = deliver_and_count_rows(
        harness, [make_revision(i, 0, year=i) for i in range(1000)]
    )
    assert sum(rows_per_file) == 1000 and max(rows_per_file) < 600
    assert (
        sum(
            deliver_and_count_rows(
                harness, [make_revision(1000 + i, 1, year=i % 5) for i in range(20)]
            )
        )
        == 5
    )
    assert latest_revisions_table(harness.job).read().count() == 1000


def test_resurvey_batch_does_not_rewrite_grid(spark, tmp_path):
    def start(job, stream_df):
        return start_observed_fractions(job, stream_df, grid_df, ["snow", "sparse"])

    cover_exprs = ["1L AS region_id", "1L AS basin_id", "1D AS snow", "3D AS sparse"]
    grid_df = spark.range(20_000).selectExpr("id AS cell_id", *cover_exprs)
    harness = FeedHarness(spark, tmp_path, "cover_updates", start)
    harness.deliver([update(i, i * 100, 0, snow=1.0, sparse=3.0) for i in range(200)])
    basin_updates = [update(200 + i, i * 5000, 1, basin_id=None) for i in range(4)]
    assert sum(deliver_and_count_rows(harness, basin_updates)) == 4 + 4 + 1
    assert collect_sorted_tuples(harness.job.table("shares").read()) == [
        (1, 1, 19_996, 0.25, 0.75)
    ]

    grid_df = grid_df.limit(5)
    with pytest.raises(ValueError, match="another observed cover"):
        harness.run()


FEEDS = ["allocations", "projected_land", "cover_updates", "allocation_revisions"]


def test_stream_queries_match_sql_as_files_are_appended(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for name in ("region_lookup", "basin_lookup", "observed_cover"):
        (data_dir / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    query_names = [name for name in vars(streams) if name.startswith("stream_")]
    # Releases are final, so this query needs its input in arrival order. It is tested separately.
    query_names.remove("stream_quiet_runs")

    def assert_matches_sql(name):
        result_df = getattr(streams, name)(spark, str(data_dir), str(tmp_path / name))
        assert_same_rows(
            result_df.toArrow(), run_sql(data_dir, getattr(streams_sql, name.upper()))
        )

    for file_indices in ([0], [1], [2, 3]):
        for feed in FEEDS:
            source_table = pq.read_table(f"{odd_dir}/{feed}.parquet")
            (data_dir / f"{feed}.parquet").mkdir(exist_ok=True)
            for file_index in file_indices:
                chunk = source_table.take(list(range(file_index, len(source_table), 4)))
                pq.write_table(
                    chunk, data_dir / f"{feed}.parquet" / f"{file_index}.parquet"
                )
        with ThreadPoolExecutor(len(query_names)) as pool:
            assert len(list(pool.map(assert_matches_sql, query_names))) == 7


def test_replay_rejects_modified_single_file_source(spark, tmp_path):
    replay_args = (str(tmp_path), "cover_updates", str(tmp_path / "out" / "spool"))
    save_table(tmp_path, "cover_updates", [update(1, 1, 0)])
    replay_table(spark, *replay_args)
    replay_table(spark, *replay_args)
    save_table(tmp_path, "cover_updates", [update(1, 1, 0), update(2, 2, 0)])
    with pytest.raises(ValueError, match="use a new output"):
        replay_table(spark, *replay_args)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_all_rows_in_multiple_batches(spark, tmp_path, files):
    rows = [update(i, i, 0) for i in range(12)]
    if files == 1:
        save_table(tmp_path, "cover_updates", rows)
    else:
        for file_index in range(files):
            folder = tmp_path / "cover_updates.parquet"
            save_table(
                folder, "cover_updates", rows[file_index::files], f"part{file_index}"
            )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    batches = []
    stream_df = replay_table(
        spark, str(tmp_path), "cover_updates", str(tmp_path / "spool")
    )
    query = StreamJob(spark, str(tmp_path / "out"), partitions=3).each_batch(
        stream_df,
        "probe",
        lambda batch_df, _: batches.append(
            collect_sorted_tuples(batch_df, "update_id")
        ),
    )
    await_all([query])
    assert len(batches) == 3 and sorted(sum(batches, [])) == [(i,) for i in range(12)]
    assert (tmp_path / "spool").exists() == (files == 1)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
