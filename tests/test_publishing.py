import csv

import pytest

from landloom import Lookups, publish_runs, published_runs
from landloom.cli import main
from landloom.jobs import publish
from landloom.operators.harmonisation import harmonise
from landloom.plans import updates, updates_sql
from landloom.schema import MODEL_YEARS, PROJECTED_KEY
from landloom.sources.folders import Location
from tests.support import (
    NAN,
    assert_same_rows,
    run_sql,
    stage_figures,
    table,
    collect_sorted_tuples,
)
from tests.worked_example import write_example


def read_published_runs(spark, output_dir) -> dict[str, list[list[str]]]:
    """Return each run's CSV rows, asserting that the manifest lists exactly the files on disk."""
    file_names = dict(
        collect_sorted_tuples(
            published_runs(spark, str(output_dir)), "scenario", "file_name"
        )
    )
    assert sorted(path.name for path in (output_dir / "files").glob("*.csv")) == sorted(
        file_names.values()
    )
    rows_by_run = {}
    for scenario, file_name in file_names.items():
        with (output_dir / "files" / file_name).open(
            newline="", encoding="utf-8"
        ) as csv_file:
            rows_by_run[scenario] = list(csv.reader(csv_file))
    return rows_by_run


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_manifest_totals_match_sql_and_published_files(
    spark, request, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    manifest_df = updates.publish_run_files(spark, input_dir, str(tmp_path))
    expected = run_sql(input_dir, updates_sql.PUBLISHED_TOTALS)
    assert_same_rows(manifest_df.drop("file_name").toArrow(), expected)
    rows_by_run = read_published_runs(spark, tmp_path)
    for entry in manifest_df.collect():
        header, *rows = rows_by_run[entry.scenario]
        assert (
            header == [*PROJECTED_KEY, *map(str, MODEL_YEARS)]
            and len(rows) == entry.row_count
        )
        total_area = sum(float(value or 0) for row in rows for value in row[5:])
        assert total_area == pytest.approx(entry.total_area)


def test_batched_publish_overwrites_previous_output_and_failure_leaves_empty_manifest(
    spark, tmp_path, monkeypatch
):
    regions = [{"line_no": 1, "region_name": 'N, "A"', "region_id": 1}]
    basins = [
        {"line_no": n, "glu_name": name, "basin_id": n}
        for n, name in enumerate("AB", 1)
    ]
    lookups = Lookups(
        table(spark, "region_lookup", regions), table(spark, "basin_lookup", basins)
    )
    cell = {"region_id": 1, "basin_id": 1, "snow": 1.0, "sparse": 3.0}

    def run_publish(runs):
        row = {"region": 'N, "A"', "year": 2010, "value": 8.0}
        labels = ["Corn_B", "Ice_B", "Corn_A", "Ice_A"]
        rows = [
            row | {"scenario": run, "land_allocation": label}
            for run in runs
            for label in labels
        ]
        inputs = (
            table(spark, "allocations", rows),
            *lookups,
            table(spark, "observed_cover", [cell]),
        )
        options = {"years": [2010], "runs_per_wave": 2}
        return publish_runs(
            spark, *inputs, "Ice", ["snow", "sparse"], str(tmp_path), **options
        )

    runs = ["a/b=1", "A/B=1", "é" * 300]
    run_publish(runs)
    data_rows = [
        ("A", "1", "sparse", "6.0"),
        ("B", "2", "sparse", ""),
        ("A", "1", "snow", "2.0"),
    ]
    data_rows += [
        ("B", "2", "snow", ""),
        ("A", "1", "Corn", "8.0"),
        ("B", "2", "Corn", "8.0"),
    ]
    expected = [
        [*PROJECTED_KEY, "2010"],
        *(['N, "A"', basin, "1", *rest] for basin, *rest in data_rows),
    ]
    assert read_published_runs(spark, tmp_path) == dict.fromkeys(runs, expected)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(publish, "numbered_csv_files", lambda *_: 1 / 0)
        run_publish(["stopped"])
    assert published_runs(spark, str(tmp_path)).isEmpty()
    run_publish(["only"])
    assert read_published_runs(spark, tmp_path) == {"only": expected}
    assert run_publish([]).isEmpty() and read_published_runs(spark, tmp_path) == {}


def test_publish_to_mounted_path_uses_few_tasks_and_matches_spark_writer(
    spark, tmp_path, monkeypatch
):
    # Synthetic names that exercise CSV quoting and escaping.
    names = ['N, "A"', " padded ", "", "#two\nlines\r", "é\\"]
    regions = [
        {"line_no": n, "region_name": name, "region_id": n}
        for n, name in enumerate(names)
    ]
    row = {"land_allocation": "Ice_A", "year": 2010, "value": 1e-9}
    rows = [
        row | {"scenario": str(run), "region": name}
        for run in range(40)
        for name in names
    ]
    inputs = (
        table(spark, "allocations", rows),
        table(spark, "region_lookup", regions),
        table(spark, "basin_lookup", [{"line_no": 1, "glu_name": "A", "basin_id": 1}]),
        table(spark, "observed_cover", [{"region_id": 1, "basin_id": 1, "snow": 1.0}]),
    )

    def publish_and_read_bytes(output_dir):
        manifest_df = publish_runs(
            spark, *inputs, "Ice", ["snow"], str(output_dir), years=[2010]
        )
        entries = collect_sorted_tuples(manifest_df, "scenario", "file_name")
        return {
            run: (output_dir / "files" / name).read_bytes() for run, name in entries
        }

    with stage_figures(spark, lambda stage: stage.numCompleteTasks()) as task_counts:
        mounted_output = publish_and_read_bytes(tmp_path / "on a mount")
    assert len(mounted_output) == 40 and max(task_counts) <= 16
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    assert publish_and_read_bytes(tmp_path / "elsewhere") == mounted_output


def test_cli_publishes_csv_inputs(spark, tmp_path):
    example = write_example(tmp_path)
    arguments = ["--allocations", example.allocations, "--observed", example.observed]
    arguments += ["--region-lookup", example.regions, "--basin-lookup", example.basins]
    arguments += ["--target", "RockIceDesert", "--classes", "snow", "sparse"]
    main(["publish", *arguments, "--output", str(example.output)])
    assert len(read_published_runs(spark, example.output)) == 2


def test_harmonise_matches_observed_shares_in_base_year_and_preserves_totals(spark):
    schema = "scenario string, region_id long, metric_id long, landclass string"
    areas = [(1, "Forest", 8.0, 1.0), (1, "Corn", 2.0, 11.0), (2, "Forest", 5.0, None)]
    series_df = spark.createDataFrame(
        [("run", 1, *row) for row in areas], f"{schema}, `2010` double, `2015` double"
    )
    classes = [("Forest", "forest"), ("Corn", "crops")]
    class_map_df = spark.createDataFrame(
        classes, "landclass string, cover_class string"
    )
    cell = {
        "region_id": 1,
        "basin_id": 1,
        "forest": 2.0,
        "crops": 2.0,
        "urban": 1.0,
        "snow": -3.0,
    }
    observed_df = table(
        spark, "observed_cover", [cell, {"region_id": 1, "basin_id": 2, "snow": NAN}]
    )
    harmonised_df = harmonise(series_df, class_map_df, observed_df)
    assert harmonised_df.count() == 3 * 8
    assert [
        row[2:]
        for row in collect_sorted_tuples(harmonised_df.filter("model_area + area > 0"))
    ] == [
        (1, 2010, "crops", 2.0, 4.0, True),
        (1, 2010, "forest", 8.0, 4.0, True),
        (1, 2010, "urban", 0.0, 2.0, True),
        (1, 2015, "crops", 11.0, pytest.approx(10.4), True),
        (1, 2015, "forest", 1.0, 0.0, True),
        (1, 2015, "urban", 0.0, pytest.approx(1.6), True),
        (2, 2010, "forest", 5.0, 5.0, False),
    ]
