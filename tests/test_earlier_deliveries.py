from hashlib import sha512

import pytest

import landloom.jobs.extract as extract_jobs
from landloom import Lookups
from landloom.jobs import updates
from landloom.sources.folders import Location
from tests.support import (
    at,
    csv_rows,
    settings,
    stage_figures,
    table,
    collect_sorted_tuples,
)
from tests.test_updates import KEY, make_revision


def test_batched_extract_as_of_sorts_only_once(spark, tmp_path, monkeypatch):
    original_number_rows = extract_jobs.number_rows
    sort_calls = []

    def spy_number_rows(*args):
        sort_calls.append(args)
        return original_number_rows(*args)

    def extract_in_small_batches(*args):
        return extract_jobs.extract_runs(*args, runs_per_wave=2)

    monkeypatch.setattr(extract_jobs, "number_rows", spy_number_rows)
    monkeypatch.setattr(updates, "extract_runs", extract_in_small_batches)
    allocations_df = table(
        spark, "allocations", [KEY | {"scenario": run, "value": 9.0} for run in "abcd"]
    )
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
    revisions = [make_revision(1, 0, scenario="a"), make_revision(2, 20, scenario="b")]
    revisions_df = table(spark, "allocation_revisions", revisions)
    result = updates.extract_as_of(
        allocations_df, lookups, revisions_df, at(10), str(tmp_path)
    )

    expected = [("a", 1.0), ("b", 9.0), ("c", 9.0), ("d", 9.0)]
    assert collect_sorted_tuples(result, "scenario", "2010") == expected
    files = map(csv_rows, sorted(tmp_path.glob("runs/run_folder=*")))
    assert [(row[0], float(row[6])) for _, row in files] == expected
    assert len(sort_calls) == 1


def deliver(spark, rows, output_dir, revisions=(make_revision(1, 0, scenario="0"),)):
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
    allocations_df = table(spark, "allocations", [KEY | row for row in rows])
    revisions_df = table(spark, "allocation_revisions", list(revisions))
    return updates.extract_as_of(
        allocations_df, lookups, revisions_df, at(10), str(output_dir)
    )


def read_run_files(output_dir):
    return {folder.name: csv_rows(folder) for folder in (output_dir / "runs").iterdir()}


def test_extract_as_of_does_not_collect_revised_keys_to_driver(spark, tmp_path):
    labels = [f"{sha512(b'%d' % i).hexdigest()}_Alpha" for i in range(40_000)]
    rows = [
        {"scenario": "run", "land_allocation": label, "value": 9.0}
        for label in labels[:100]
    ]
    revisions = [
        make_revision(i, 0, "delete", land_allocation=labels[i])
        for i in range(2, len(labels))
    ]
    revisions.append(make_revision(1, 0, land_allocation=labels[1]))
    with stage_figures(spark, lambda stage: stage.resultSize()) as result_sizes:
        result = deliver(spark, rows * 2, tmp_path, revisions)
    assert collect_sorted_tuples(result, "2010", "landclass") == [
        (1.0, labels[1][:128]),
        (18.0, labels[0][:128]),
    ]
    assert sum(result_sizes) / len(revisions) < 32


def test_new_delivery_does_not_collect_write_stats_per_run_folder(spark, tmp_path):
    collected_bytes = []
    for num_runs in (100, 900):
        rows = [
            {"scenario": str(i % num_runs), "land_allocation": f"Crop{i}_Alpha"}
            for i in range(900)
        ]
        with stage_figures(spark, lambda stage: stage.resultSize()) as result_sizes:
            deliver(spark, rows, tmp_path / str(num_runs))
        collected_bytes.append(sum(result_sizes))
        assert len(read_run_files(tmp_path / str(num_runs))) == num_runs
    assert (collected_bytes[1] - collected_bytes[0]) / 800 < 80


def test_delivery_output_matches_on_mounted_and_unmounted_storage(
    spark, tmp_path, monkeypatch
):
    # Synthetic names covering edge cases in CSV quoting and directory naming.
    names = [
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "a\rb",
        "#1",
        "a/b=\\",
        "1.5°",
        None,
    ]
    rows = [
        {
            "scenario": run,
            "land_allocation": f"{name}_Alpha",
            "value": 0.1 ** (5 * i - 20),
        }
        for run in names
        for i, name in enumerate(names)
    ]
    deliver(spark, rows, tmp_path / "on a mount")
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    deliver(spark, rows, tmp_path / "elsewhere")
    mounted = read_run_files(tmp_path / "on a mount")
    assert len(mounted) == len(names) + 1 and mounted == read_run_files(
        tmp_path / "elsewhere"
    )


def test_retry_after_interrupted_first_batch_leaves_no_stale_part_files(
    spark, tmp_path, monkeypatch
):
    original_write = extract_jobs.write_arranged_csv

    def fail_after_write(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError

    rows = [{"scenario": "0", "land_allocation": f"Crop{i}_Alpha"} for i in range(9)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(extract_jobs, "write_arranged_csv", fail_after_write)
        deliver(spark, rows, tmp_path)
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        deliver(spark, rows, tmp_path)
    ((_, *output_rows),) = read_run_files(tmp_path).values()
    assert [row[5] for row in output_rows] == [
        *(f"Crop{i}" for i in range(9)),
        "Forest",
    ]
