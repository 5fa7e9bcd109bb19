import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, sequence

import landloom.jobs.extract as extract_jobs
from landloom import (
    LookupFields,
    Lookups,
    UndecodableLabelError,
    extract,
    extract_land,
    extract_runs,
    finished_runs,
)
from landloom.functions.labels import STANDARD_GRAMMAR, LabelGrammar
from landloom.operators.extraction import decode_labels
from landloom.operators.lookups import dedupe_lookup
from landloom.plans import extraction as queries
from landloom.plans.inputs import load_lookups
from landloom.sources.stored import StoredTable
from landloom.sources.tables import load_table
from tests.support import (
    csv_rows,
    data_file_mtimes,
    physical_plan,
    stage_figures,
    collect_sorted_tuples,
)
from tests.worked_example import ALLOCATIONS, PROJECTED, parse_csv_rows, write_example

LABELS = {
    "Forest_Alpha": ("Forest", "Alpha", "", "Forest"),
    "Corn_Alpha_IRR_hi": ("Corn", "Alpha", "_IRR", "Corn_IRR"),
    "Root_Tuber_Alpha_RFD_lo": ("Root_Tuber", "Alpha", "_RFD", "Root_Tuber_RFD"),
    "biomass_tree_Beta": ("biomass_tree", "Beta", "", "biomass_tree"),
    "biomass_tree_tree": ("biomass_tree", "tree", "", "biomass_tree"),
    "biomass_Grass_Beta_IRR_hi": ("biomass", "Grass", "_IRR", "biomass_IRR"),
    "Other_Grain_Alpha_RFD_hi": ("Other", "Grain", "_RFD", "Other_RFD"),
    "Corn_Alpha_RFD_IRR": ("Corn", "Alpha", "_IRR", "Corn_IRR"),
    "Corn_IRRiver_irr": ("Corn", "IRRiver", "", "Corn"),
    "Corn_Sawgrass": ("Corn", "Sawgrass", "", "Corn"),
    "Corn_IRR": ("Corn", "IRR", "_IRR", "Corn_IRR"),
    "Corn_": ("Corn", "", "", "Corn"),
    "_Alpha": ("", "Alpha", "", ""),
    "Corn": (None,) * 4,
    "Root_Tuber": (None,) * 4,
    "": (None,) * 4,
    None: (None,) * 4,
}


def test_labels_decode_by_whole_tokens(spark):
    labels = spark.createDataFrame(
        [(label,) for label in LABELS], "land_allocation string"
    )
    decodable = STANDARD_GRAMMAR.is_decodable(col("land_allocation"))
    for row in decode_labels(labels).withColumn("decodable", decodable).collect():
        decoded = (row.base_class, row.glu_name, row.water_use, row.landclass)
        assert decoded == LABELS[row.land_allocation]
        assert row.decodable is (row.glu_name is not None)


def test_labels_decode_with_custom_grammar(spark):
    labels = spark.createDataFrame([("Oil.Palm.Alpha.IRR",)], "land_allocation string")
    decoded = decode_labels(labels, LabelGrammar(".", ("Palm",)))
    assert collect_sorted_tuples(decoded, "glu_name", "landclass") == [
        ("Alpha", "Oil.Palm.IRR")
    ]


def test_worked_example_is_written_in_key_order(spark, tmp_path, nothing_fits):
    files = write_example(tmp_path)
    extract(spark, *files.extraction, str(files.output), years=[2015, 2010])
    assert csv_rows(files.output / "projected") == parse_csv_rows(PROJECTED)


def test_second_extraction_overwrites_output(spark, tmp_path):
    files = write_example(tmp_path)
    extract(spark, *files.extraction, str(files.output))
    extract(spark, *files.extraction, str(files.output), years=[2005])
    assert csv_rows(files.output / "projected")[1:] == [
        ["North", "Alpha", "1", "1", "Wheat_IRR", "99.0"]
    ]


def test_years_without_matched_rows_are_omitted_by_default(spark, tmp_path):
    extra_rows = (
        "km2,ref,North,Forest_Alpha,2020,NaN\nkm2,ref,Nowhere,Forest_Alpha,2025,1\n"
    )
    files = write_example(tmp_path, allocations=ALLOCATIONS + extra_rows)
    years = [2030, 2025, 2020, 2010]
    assert extract(spark, *files.extraction, years=years).columns[5:] == [
        "2010",
        "2020",
    ]
    padded = extract(spark, *files.extraction, years=years, keep_empty_years=True)
    assert set(collect_sorted_tuples(padded, "2020", "2025", "2030")) == {
        (0.0, 0.0, 0.0)
    }
    assert extract(spark, *files.extraction, years=[1900]).isEmpty()


def test_lookups_support_custom_column_names(spark, tmp_path):
    files = write_example(
        tmp_path,
        regions="\ufeffzone.name,extra,code\r\nNorth,x,1.0\r\nSouth,y,2\r\n",
        basins='id,remark,catchment\n1,"two\nlines",Alpha\n2,,Beta\n,withdrawn,Beta\n',
    )
    fields = LookupFields("zone.name", "code", "catchment", "id")
    extract(spark, *files.extraction, str(files.output), years=[2015], fields=fields)
    assert csv_rows(files.output / "projected") == [
        ["zone.name", "catchment", "region_id", "metric_id", "landclass", "2015"],
        ["North", "Alpha", "1", "1", "Corn_IRR", "3.0"],
        ["North", "Alpha", "1", "1", "RockIceDesert", "80.0"],
    ]


@pytest.mark.parametrize(
    ("changed", "absent"),
    [
        ({"regions": "id,region_name\n1,North\n"}, "region_id"),
        ({"basins": "basin_id,name\n1,Alpha\n"}, "glu_name"),
        (
            {"allocations": "region,land-allocation,Year\nNorth,Forest_Alpha,2010\n"},
            "value",
        ),
    ],
)
def test_missing_column_raises_before_writing(spark, tmp_path, changed, absent):
    files = write_example(tmp_path, **changed)
    with pytest.raises(ValueError, match=absent):
        extract(spark, *files.extraction, str(files.output))
    assert not files.output.exists()


@pytest.mark.parametrize(
    "query", [queries.extract_land, queries.extract_land_with_options]
)
def test_query_validates_allocations_before_writing_lookups(
    spark, data_dir, tmp_path, query
):
    for name in ("region_lookup", "basin_lookup"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    spark.range(1).write.parquet(str(tmp_path / "allocations.parquet"))
    with pytest.raises(ValueError, match="land_allocation"):
        query(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_write_requires_output_path(spark, tmp_path):
    with pytest.raises(ValueError, match="output path"):
        extract(spark, *write_example(tmp_path).extraction, write=True)


def test_malformed_number_fails_job(spark, tmp_path):
    files = write_example(
        tmp_path, allocations=ALLOCATIONS + "km2,a,North,Forest_Alpha,2010,1;5\n"
    )
    with pytest.raises(PySparkException, match="1;5"):
        extract(spark, *files.extraction).collect()


def test_invalid_labels_in_selected_years_are_quarantined_or_fail_in_strict_mode(
    spark, tmp_path
):
    extra_rows = "km2,ref,North,Corn,2010,1\nkm2,ref,North,Rice,2005,1\n"
    files = write_example(tmp_path, allocations=ALLOCATIONS + extra_rows)
    with pytest.raises(UndecodableLabelError, match="'Corn'"):
        extract(spark, *files.extraction, str(files.output), strict=True)
    assert not files.output.exists()
    assert extract(spark, *files.extraction, years=[2015], strict=True).count() == 3

    extract(spark, *files.extraction, str(files.output))
    quarantined = spark.read.parquet(str(files.output / "undecodable"))
    assert collect_sorted_tuples(quarantined, "land_allocation", "year") == [
        ("Corn", 2010)
    ]
    assert csv_rows(files.output / "projected") == parse_csv_rows(PROJECTED)


def test_dedupe_lookup_without_line_numbers_rejects_conflicting_ids(spark):
    lookup = spark.createDataFrame(
        [("A", 1), ("A", 1), ("B", 2), ("B", 3)], "name string, id long"
    )
    assert collect_sorted_tuples(
        dedupe_lookup(lookup.filter("name = 'A'"), "name", "id")
    ) == [("A", 1)]
    with pytest.raises(PySparkException, match="several ids to B"):
        dedupe_lookup(lookup, "name", "id").collect()


def test_plan_prunes_filters_and_aggregates_before_decoding(spark, data_dir):
    allocations = load_table(spark, data_dir, "allocations")
    plan = physical_plan(extract_land(allocations, load_lookups(spark, data_dir)))
    assert "PushedFilters: [In(year" in plan
    assert "scenario" not in plan and "units" not in plan
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert plan.count("split(") == 1
    assert plan.index("split(") < plan.index("Exchange hashpartitioning(region#")


# Synthetic run names that are problematic as directory names.
EDGE_CASE_RUN_NAMES = [
    "a/b",
    "a_b",
    "A_B",
    "x=1,y:2",
    "1.5° low",
    "007",
    "",
    "..",
    "_hidden",
    "é" * 300,
]


@pytest.fixture
def ensemble(spark):
    rows = [
        (run, "North", label, 2010, float(run_index))
        for run_index, run in enumerate(EDGE_CASE_RUN_NAMES)
        for label in ("Scrub_Alpha", "Forest_Alpha", "Corn")
    ]
    rows.append(("all unmapped", "Nowhere", "Forest_Alpha", 2010, 1.0))
    allocations = spark.createDataFrame(
        rows,
        "scenario string, region string, land_allocation string, year int, value double",
    )
    lookups = Lookups(
        spark.createDataFrame([("North", 1)], "region_name string, region_id long"),
        spark.createDataFrame([("Alpha", 1)], "glu_name string, basin_id long"),
    )
    return allocations, *lookups


def test_resume_after_interruption_skips_finished_runs(
    spark, tmp_path, ensemble, monkeypatch
):
    original_write = extract_jobs.write_arranged_csv
    mtime_snapshots = []

    def interrupt_after_second_write(*args, **kwargs):
        original_write(*args, **kwargs)
        mtime_snapshots.append(data_file_mtimes(tmp_path / "runs"))
        if len(mtime_snapshots) == 2:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(extract_jobs, "write_arranged_csv", interrupt_after_second_write)
        extract_runs(spark, *ensemble, str(tmp_path), years=[2010], runs_per_wave=4)
    first_batch_mtimes = mtime_snapshots[0]
    finished_count = finished_runs(spark, str(tmp_path)).filter("row_count > 0").count()
    assert 0 < finished_count == len({path.parent for path in first_batch_mtimes})

    result = extract_runs(spark, *ensemble, str(tmp_path), years=[2010])
    assert first_batch_mtimes.items() <= data_file_mtimes(tmp_path / "runs").items()
    assert collect_sorted_tuples(
        result, "scenario", "line_no", "landclass", "2010"
    ) == sorted(
        (run, line_no, landclass, float(run_index))
        for run_index, run in enumerate(EDGE_CASE_RUN_NAMES)
        for line_no, landclass in ((1, "Forest"), (2, "Scrub"))
    )
    assert collect_sorted_tuples(finished_runs(spark, str(tmp_path))) == sorted(
        [("all unmapped", 0), *((run, 2) for run in EDGE_CASE_RUN_NAMES)]
    )
    run_dirs = list((tmp_path / "runs").glob("run_folder=*"))
    assert len(run_dirs) == len(EDGE_CASE_RUN_NAMES)
    for run_dir in run_dirs:
        assert [row[5] for row in csv_rows(run_dir)] == ["landclass", "Forest", "Scrub"]
    quarantined = StoredTable(spark, str(tmp_path / "undecodable")).read()
    assert collect_sorted_tuples(quarantined, "scenario") == sorted(
        (run,) for run in EDGE_CASE_RUN_NAMES
    )

    with pytest.raises(ValueError, match="other settings"):
        extract_runs(spark, *ensemble, str(tmp_path), years=[2015])


def test_resume_reprocesses_only_runs_affected_by_lookup_change(spark, tmp_path):
    export_csv = (
        "scenario,region,land-allocation,Year,value\nn,North,Bog_Alpha,2010,1\n"
    )
    files = write_example(
        tmp_path, allocations=export_csv + "s,South,Bog_Alpha,2010,2\n"
    )
    extract_runs(spark, *files.extraction, str(files.output), years=[2010])
    (north_dir,) = (files.output / "runs").glob("run_folder=n-*")
    original_mtimes = data_file_mtimes(north_dir)

    (tmp_path / "regions.csv").write_text("region_id,region_name\n1,North\n9,South\n")
    for _ in range(2):
        result = extract_runs(spark, *files.extraction, str(files.output), years=[2010])
        assert collect_sorted_tuples(result, "scenario", "region_id") == [
            ("n", 1),
            ("s", 9),
        ]
    assert collect_sorted_tuples(finished_runs(spark, str(files.output))) == [
        ("n", 1),
        ("s", 1),
    ]
    assert data_file_mtimes(north_dir) == original_mtimes

    (tmp_path / "allocations.csv").write_text(export_csv)
    with pytest.raises(ValueError, match="'s' has files"):
        extract_runs(spark, *files.extraction, str(files.output), years=[2010])


def test_strict_mode_fails_before_writing_any_run(spark, tmp_path, ensemble):
    with pytest.raises(UndecodableLabelError, match="'Corn'"):
        extract_runs(spark, *ensemble, str(tmp_path), years=[2010], strict=True)
    assert not (tmp_path / "runs").exists()


def test_batch_size_stays_bounded_with_many_runs(
    spark, tmp_path, ensemble, monkeypatch
):
    def interrupt_first_batch(df, *args, **kwargs):
        raise InterruptedError(df.count())

    allocations, *lookups = ensemble
    run_names = explode(sequence(lit(1), lit(2000)).cast("array<string>"))
    large_ensemble = allocations.limit(1).withColumn("scenario", run_names)
    monkeypatch.setattr(extract_jobs, "write_arranged_csv", interrupt_first_batch)
    with pytest.raises(InterruptedError) as exc_info:
        extract_runs(
            spark,
            large_ensemble,
            *lookups,
            str(tmp_path),
            years=[2010],
            runs_per_wave=40,
        )
    assert 20 < exc_info.value.args[0] < 60


def test_driver_result_size_does_not_scale_with_batch_count(spark, tmp_path, ensemble):
    allocations, *lookups = ensemble
    export = spark.range(12_000).selectExpr(
        "string(id % 24)",
        "'North'",
        "repeat(sha2(string(id), 512), 4) || '_Alpha'",
        "2010",
        "1D",
    )
    inputs = (export.toDF(*allocations.columns), *lookups)
    collected_bytes = []
    for size in (24, 6):
        with stage_figures(spark, lambda stage: stage.resultSize()) as result_sizes:
            extract_runs(
                spark, *inputs, f"{tmp_path}/{size}", years=[2010], runs_per_wave=size
            )
        collected_bytes.append(sum(result_sizes))
    assert collected_bytes[1] < 1.5 * collected_bytes[0]
    single_batch_dirs, multi_batch_dirs = (
        sorted(tmp_path.glob(f"{size}/runs/run_folder=*")) for size in (24, 6)
    )
    assert len(single_batch_dirs) == 24 and list(
        map(csv_rows, multi_batch_dirs)
    ) == list(map(csv_rows, single_batch_dirs))
