from landloom import Lookups, split_landclass
from landloom.jobs.updates import refresh_revised_runs, refresh_split
from landloom.operators.allocation_audits import find_duplicate_keys
from landloom.operators.resurveys import merge_cover_updates
from landloom.operators.revisions import merge_revisions, revision_history
from landloom.plans import updates
from landloom.plans.inputs import (
    BARREN,
    BARREN_CLASSES,
    load_lookups,
    load_projected_by_metric,
)
from landloom.sources.stored import StoredTable
from landloom.sources.tables import load_table, strip_year_prefixes
from tests.support import (
    assert_same_rows,
    at,
    data_file_mtimes,
    track_shuffled_rows,
    table,
    collect_sorted_tuples,
)

KEY = {"region": "North", "land_allocation": "Forest_Alpha", "year": 2010}


def make_revision(revision_id, minute, kind="set", scenario="run", **changes):
    timestamps = {"revised_at": at(minute), "received_at": at(minute)}
    fields = {"revision_id": revision_id, "scenario": scenario, "change_kind": kind}
    return KEY | fields | timestamps | {"value": float(revision_id)} | changes


def test_merges_are_idempotent(spark, odd_dir):
    for merge, target_table, changes_table in (
        (merge_revisions, "allocations", "allocation_revisions"),
        (merge_cover_updates, "observed_cover", "cover_updates"),
    ):
        changes_df = load_table(spark, odd_dir, changes_table)
        merged_df = merge(load_table(spark, odd_dir, target_table), changes_df)
        assert_same_rows(merge(merged_df, changes_df).toArrow(), merged_df.toArrow())


def test_invalid_revisions_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    updates.merge_allocation_revisions(spark, odd_dir, str(tmp_path))
    expected = []
    for row in load_table(spark, odd_dir, "allocation_revisions").collect():
        if None in (row.region, row.land_allocation, row.year):
            expected.append((row.revision_id, "null_in_key"))
        elif row.change_kind not in ("set", "delete"):
            expected.append((row.revision_id, "unknown_change_kind"))
    invalid_df = spark.read.parquet(str(tmp_path / "invalid"))
    assert collect_sorted_tuples(invalid_df, "revision_id", "reason") == sorted(
        expected
    )


def test_validity_intervals_are_contiguous_across_hours_and_closed_by_deletes(spark):
    revisions = [
        make_revision(1, 0),
        make_revision(2, 0),
        make_revision(3, 10),
        make_revision(4, 59),
        make_revision(4, 59),
    ]
    revisions += [
        make_revision(5, 60),
        make_revision(6, 500, "delete"),
        make_revision(7, 9000),
        make_revision(8, 9, "Set"),
    ]
    history = (
        revision_history(table(spark, "allocation_revisions", revisions))
        .toArrow()
        .to_pylist()
    )
    assert sorted(
        (row["revision_id"], row["valid_from"], row["valid_to"]) for row in history
    ) == [
        (2, at(0), at(10)),
        (3, at(10), at(59)),
        (4, at(59), at(60)),
        (5, at(60), at(500)),
        (7, at(9000), None),
    ]


def test_refresh_rewrites_only_revised_runs(spark, tmp_path):
    runs = ["calm", "revised", "emptied"]
    rows = [KEY | {"scenario": run, "value": 9.0} for run in runs]
    allocations_df = table(spark, "allocations", rows)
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

    def refresh(revisions):
        revisions_df = table(spark, "allocation_revisions", revisions)
        stored_df = refresh_revised_runs(
            allocations_df, lookups, revisions_df, str(tmp_path)
        )
        return collect_sorted_tuples(stored_df, "scenario", "2010", "refreshed")

    assert refresh([]) == sorted((run, 9.0, False) for run in runs)
    (unchanged_partition,) = (tmp_path / "runs").glob("run_folder=calm-*")
    original_mtimes = data_file_mtimes(unchanged_partition)

    revisions = [
        make_revision(1, 0, scenario="revised"),
        make_revision(2, 0, "delete", scenario="emptied"),
        make_revision(3, 0, scenario="new"),
        make_revision(4, 0, "erase", scenario="calm"),
    ]
    expected = [("calm", 9.0, False), ("new", 3.0, True), ("revised", 1.0, True)]
    assert refresh(revisions) == expected
    assert refresh(revisions) == expected
    assert data_file_mtimes(unchanged_partition) == original_mtimes


def test_initial_refresh_scans_export_only_twice(spark, odd_dir, tmp_path):
    export_df = load_table(spark, odd_dir, "allocations")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    revisions_df = load_table(spark, odd_dir, "allocation_revisions")
    instrumented_df = export_df.mapInArrow(count_rows, export_df.schema)
    refresh_revised_runs(
        instrumented_df, load_lookups(spark, odd_dir), revisions_df, str(tmp_path)
    ).count()
    assert rows_read.value == 2 * export_df.count()


def test_refresh_detects_new_runs_changed_rows_and_updated_lookups(spark, tmp_path):
    def refresh(area_by_run, south_region_id):
        rows = [
            KEY
            | {
                "scenario": run,
                "value": area,
                "region": "South" if run == "south" else "North",
            }
            for run, area in area_by_run.items()
        ]
        regions = [("North", 1), ("South", south_region_id)]
        lookups = Lookups(
            spark.createDataFrame(regions, "region_name string, region_id long"),
            table(
                spark,
                "basin_lookup",
                [{"line_no": 1, "glu_name": "Alpha", "basin_id": 1}],
            ),
        )
        revisions_df = table(spark, "allocation_revisions", [])
        inputs = table(spark, "allocations", rows), lookups, revisions_df
        return collect_sorted_tuples(
            refresh_revised_runs(*inputs, str(tmp_path)),
            "scenario",
            "region_id",
            "2010",
        )

    refresh({"calm": 1.0, "changed": 1.0, "gone": 1.0, "south": 1.0}, south_region_id=2)
    (unchanged_partition,) = (tmp_path / "runs").glob("run_folder=calm-*")
    original_mtimes = data_file_mtimes(unchanged_partition)
    refreshed_rows = refresh(
        {"calm": 1.0, "changed": 5.0, "new": 7.0, "south": 1.0}, south_region_id=3
    )
    assert refreshed_rows == [
        ("calm", 1, 1.0),
        ("changed", 1, 5.0),
        ("new", 1, 7.0),
        ("south", 3, 1.0),
    ]
    assert data_file_mtimes(unchanged_partition) == original_mtimes


def test_split_refresh_includes_new_projected_rows(spark, tmp_path):
    cell = {"cell_id": 1, "region_id": 1, "basin_id": 1, "snow": 1.0, "sparse": 3.0}
    cover_inputs = table(spark, "observed_cover", [cell]), table(
        spark, "cover_updates", []
    )
    row = {
        "row_id": 1,
        "region_id": 1,
        "metric_id": 1,
        "landclass": BARREN,
        "y2010": 8.0,
    }
    for rows in ([row], [row, row | {"row_id": 2, "landclass": "Forest"}]):
        projected_df = strip_year_prefixes(table(spark, "projected_land", rows))
        refresh_split(
            projected_df, *cover_inputs, BARREN, BARREN_CLASSES, str(tmp_path)
        )
    stored_df = StoredTable(spark, str(tmp_path / "split")).read()
    assert collect_sorted_tuples(stored_df, "landclass", "2010") == [
        ("Forest", 8.0),
        ("snow", 2.0),
        ("sparse", 6.0),
    ]
    assert len(list((tmp_path / "split").glob("v*/table_part=*"))) == 2


def large_export(spark):
    """Build an allocations DataFrame with ten runs of 2,000 rows each."""
    key_exprs = [
        "string(id % 10) AS scenario",
        "'North' AS region",
        "'Forest_Alpha' AS land_allocation",
    ]
    area_exprs = ["int(id div 10) AS year", "1D AS value", "'km2' AS units"]
    return spark.range(20_000).selectExpr(*key_exprs, *area_exprs)


def test_merge_without_broadcast_shuffles_only_revised_runs(spark, nothing_fits):
    revisions_df = table(
        spark, "allocation_revisions", [make_revision(9, 0, scenario="3", year=7)]
    )
    with track_shuffled_rows(spark) as shuffle_counts:
        assert (
            merge_revisions(large_export(spark), revisions_df)
            .agg({"value": "sum"})
            .first()[0]
            == 20_008
        )
    assert 1 <= sum(shuffle_counts) < 100


def test_duplicate_key_check_shuffles_full_input_at_most_once(spark, nothing_fits):
    export_df = large_export(spark)
    duplicates_df = export_df.filter("year < 500")
    conflicts_df = export_df.filter("year = 0").replace(1.0, 2.5, "value")
    with track_shuffled_rows(spark) as shuffle_counts:
        assert (
            len(
                find_duplicate_keys(
                    export_df.union(duplicates_df).union(conflicts_df)
                ).collect()
            )
            == 5000
        )
    assert sum(row_count > 10_000 for row_count in shuffle_counts) == 1


def test_split_refresh_matches_full_recompute(spark, odd_dir, tmp_path):
    assert not updates.refresh_split_after_survey(
        spark, odd_dir, str(tmp_path)
    ).isEmpty()
    updated_cover_df = merge_cover_updates(
        load_table(spark, odd_dir, "observed_cover"),
        load_table(spark, odd_dir, "cover_updates"),
    )
    projected_df = load_projected_by_metric(spark, odd_dir, "basin_id")
    expected_df = split_landclass(
        projected_df, updated_cover_df, BARREN, BARREN_CLASSES
    )
    stored_df = StoredTable(spark, str(tmp_path / "split")).read()
    assert_same_rows(
        stored_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )
    assert len(list((tmp_path / "split").glob("v*/table_part=-1"))) == 1


def test_split_refresh_restores_rows_when_share_reverts(spark, tmp_path, nothing_fits):
    cell = {"cell_id": 1, "region_id": 1, "basin_id": 1, "snow": 1.0, "sparse": 3.0}
    observed_df = table(spark, "observed_cover", [cell])
    row = {
        "row_id": 1,
        "region_id": 1,
        "metric_id": 1,
        "landclass": BARREN,
        "y2010": 8.0,
    }
    projected_df = strip_year_prefixes(table(spark, "projected_land", [row]))

    def refresh(snow_areas):
        update_rows = [
            cell | {"update_id": i, "observed_at": at(i), "snow": snow}
            for i, snow in enumerate(snow_areas)
        ]
        updates_df = table(spark, "cover_updates", update_rows)
        refresh_split(
            projected_df, observed_df, updates_df, BARREN, BARREN_CLASSES, str(tmp_path)
        )
        return collect_sorted_tuples(
            StoredTable(spark, str(tmp_path / "split")).read(), "landclass", "2010"
        )

    assert refresh([5.0]) == [("snow", 5.0), ("sparse", 3.0)]
    assert refresh([5.0]) == [("snow", 5.0), ("sparse", 3.0)]
    assert refresh([5.0, 1.0]) == [("snow", 2.0), ("sparse", 6.0)]
