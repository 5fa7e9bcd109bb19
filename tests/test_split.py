import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from landloom import MultilineCsv, extract_then_split, fractions, split, split_landclass
from landloom.operators.split import split_by_rules, split_conserving_area
from landloom.plans import grid, splitting
from landloom.sources.folders import Location
from landloom.sources.tables import load_projected, load_table, strip_year_prefixes
from tests.support import (
    NAN,
    assert_same_rows,
    csv_rows,
    data_file_mtimes,
    count_shuffles,
    table,
    collect_sorted_tuples,
)
from tests.worked_example import (
    ALLOCATIONS,
    PROJECTED,
    SPLIT,
    parse_csv_rows,
    write_example,
)

TARGET = "RockIceDesert"
CLASSES = ["snow", "sparse"]
PROJECTED_SCHEMA = (
    "region_id long, metric_id long, landclass string, `2010` double, `2015` double"
)
OBSERVED_SCHEMA = "region_id long, basin_id long, snow double, sparse double"


def test_fractions_match_worked_example(spark, tmp_path):
    observed_path = write_example(tmp_path).observed
    assert collect_sorted_tuples(
        fractions(spark, observed_path, "basin_id", CLASSES)
    ) == [
        (1, 1, "1_1", 0.25, 0.75),
        (1, 2, "1_2", 0.0, 0.0),
        (2, 2, "2_2", 0.75, 0.25),
    ]
    by_zone_df = fractions(spark, observed_path, "aez_id", CLASSES)
    assert collect_sorted_tuples(by_zone_df, "reg_aez", "frac_snow") == [
        ("1_1", 0.5),
        ("1_2", 0.0),
        ("2_3", 0.75),
    ]


def test_fractions_accepts_arbitrary_metric_and_class_columns(spark):
    observed_df = spark.createDataFrame(
        [(1, 5, 1.0, 3.0)],
        "region_id long, county long, total double, `bare.rock` double",
    )
    fractions_df = fractions(spark, observed_df, "county", ["total", "bare.rock"])
    assert fractions_df.columns[2:] == ["reg_county", "frac_total", "frac_bare.rock"]
    assert collect_sorted_tuples(fractions_df) == [(1, 5, "1_5", 0.25, 0.75)]


@pytest.mark.parametrize(
    "projected", [PROJECTED, PROJECTED.replace(",1,1,", ",1.0,1e0,")]
)
def test_worked_example_output_is_grouped_by_split_class(
    spark, tmp_path, nothing_fits, projected
):
    files = write_example(tmp_path, projected=projected)
    split(
        spark,
        files.observed,
        files.projected,
        TARGET,
        CLASSES,
        output=str(files.output),
    )
    assert csv_rows(files.output / "split") == parse_csv_rows(SPLIT)


def test_preserves_extra_columns_and_input_order(spark, tmp_path):
    projected_csv = (
        "note,2010,landclass,metric_id,region_id\n"
        '" padded, ""quoted""\nnote ",1.0,Scrub,1,1\n'
        "NA,8.0,RockIceDesert,1,1\n"
        "#007\\,2.0,,1,1\n"
    )
    files = write_example(tmp_path, projected=projected_csv)
    source = MultilineCsv(files.projected)
    split(spark, files.observed, source, TARGET, CLASSES, output=str(files.output))
    assert csv_rows(files.output / "split") == [
        ["note", "2010", "landclass", "metric_id", "region_id"],
        ["NA", "6.0", "sparse", "1", "1"],
        ["NA", "2.0", "snow", "1", "1"],
        [' padded, "quoted"\nnote ', "1.0", "Scrub", "1", "1"],
        ["#007\\", "2.0", "", "1", "1"],
    ]


def test_split_landclass_handles_edge_cases(spark):
    observed_df = spark.createDataFrame(
        [(1, 1, 1.0, 3.0), (1, 2, 1.0, -1.0)], OBSERVED_SCHEMA
    )
    projected_df = spark.createDataFrame(
        [
            (1, 1, TARGET, 8.0, 80.0),
            (1, 1, "snow", 5.0, NAN),
            (1, 1, None, 1.0, 1.0),
            (1, 1, "rockicedesert", NAN, 1.0),
            (1, 2, TARGET, 4.0, NAN),
            (None, 1, TARGET, 4.0, 4.0),
        ],
        PROJECTED_SCHEMA,
    )
    assert collect_sorted_tuples(
        split_landclass(projected_df, observed_df, TARGET, CLASSES, years=[2010])
    ) == [
        (None, 1, "snow", None, 4.0),
        (None, 1, "sparse", None, 4.0),
        (1, 1, None, 1.0, 1.0),
        (1, 1, "rockicedesert", None, 1.0),
        (1, 1, "snow", 2.0, 80.0),
        (1, 1, "snow", 5.0, None),
        (1, 1, "sparse", 6.0, 80.0),
        (1, 2, "snow", 0.0, None),
        (1, 2, "sparse", 0.0, None),
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"classes": []}, "non-empty"),
        ({"classes": "snow"}, "non-empty"),
        ({"classes": ["snow", "Snow"]}, "repeated"),
        ({"classes": ["snow", "lichen"]}, "lichen"),
        ({"classes": CLASSES, "metric": "county"}, "county"),
        ({"classes": CLASSES, "years": [2010, 2020]}, "2020"),
    ],
)
def test_rejects_invalid_arguments_before_writing_output(
    spark, tmp_path, arguments, complaint
):
    files = write_example(tmp_path)
    with pytest.raises(ValueError, match=complaint):
        split(
            spark,
            files.observed,
            files.projected,
            TARGET,
            output=str(files.output),
            **arguments
        )
    assert not files.output.exists()


def test_non_integer_id_fails_job(spark, tmp_path):
    files = write_example(tmp_path, projected=PROJECTED.replace(",1,1,", ",1,1.5,"))
    with pytest.raises(PySparkException, match="metric_id holds no bigint: 1.5"):
        split(spark, files.observed, files.projected, TARGET, CLASSES).collect()


def test_projected_table_is_not_shuffled(spark, data_dir):
    observed_df = load_table(spark, data_dir, "observed_cover")
    projected_df = load_projected(spark, data_dir)
    assert (
        count_shuffles(split_landclass(projected_df, observed_df, TARGET, CLASSES)) == 0
    )


def test_each_run_is_sorted_by_split_class_then_row_id(spark, data_dir, tmp_path):
    result_df = splitting.split_landclass_aez(spark, data_dir, str(tmp_path))
    source_classes = dict(
        collect_sorted_tuples(load_projected(spark, data_dir), "row_id", "landclass")
    )
    class_order = ["sparse", "shrub", "grass"]
    rows_written = 0
    for partition_dir in (tmp_path / "split").glob("run_folder=*"):
        header, *rows = csv_rows(partition_dir)
        assert header == result_df.columns and len({row[1] for row in rows}) == 1
        sort_keys = [
            (
                (
                    class_order.index(row[7])
                    if source_classes[int(row[0])] == "Rangeland"
                    else 3
                ),
                int(row[0]),
            )
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        rows_written += len(rows)
    assert rows_written == result_df.count()


def test_coarsening_grid_preserves_fractions(spark, data_dir, tmp_path):
    grid.coarsen_observed_grid(spark, data_dir, str(tmp_path))
    assert_same_rows(
        fractions(spark, tmp_path / "observed", "basin_id", CLASSES).toArrow(),
        splitting.observed_fractions_basin(spark, data_dir).toArrow(),
    )


def _run_extract_then_split(spark, files):
    inputs = (*files.extraction, files.observed, TARGET, CLASSES)
    return extract_then_split(spark, *inputs, str(files.output), years=[2010, 2015])


def test_intermediate_output_is_reused_only_if_complete_and_up_to_date(
    spark, tmp_path, monkeypatch
):
    files = write_example(tmp_path)
    intermediate_dir = files.output / "projected"

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "mark_complete", raise_interrupt)
        _run_extract_then_split(spark, files)
    incomplete_mtimes = data_file_mtimes(intermediate_dir)

    result_df = _run_extract_then_split(spark, files)
    complete_mtimes = data_file_mtimes(intermediate_dir)
    assert complete_mtimes.keys().isdisjoint(incomplete_mtimes)
    assert csv_rows(files.output / "split") == parse_csv_rows(SPLIT)
    expected_order = [
        (line_no, row[4])
        for line_no, row in enumerate(parse_csv_rows(SPLIT)[1:], start=1)
    ]
    assert collect_sorted_tuples(result_df, "line_no", "landclass") == expected_order

    _run_extract_then_split(spark, files)
    assert data_file_mtimes(intermediate_dir) == complete_mtimes

    write_example(
        tmp_path, allocations=ALLOCATIONS + "km2,ref,North,Scrub_Alpha,2010,1\n"
    )
    assert _run_extract_then_split(spark, files).count() == len(expected_order) + 1


def test_edge_case_names_round_trip_through_intermediate_output(spark, tmp_path):
    files = write_example(
        tmp_path,
        regions='region_id,region_name\n9007199254740993,NA\n2," Outer, ""Rim"" "\n',
        allocations=(
            "region,land-allocation,Year,value\nNA,_Alpha,2010,0.1\n"
            '" Outer, ""Rim"" ",null_Beta,2015,1e-300\n'
        ),
    )
    assert collect_sorted_tuples(_run_extract_then_split(spark, files)) == [
        (1, ' Outer, "Rim" ', "Beta", 2, 2, "null", 0.0, 1e-300),
        (2, "NA", "Alpha", 9007199254740993, 1, "", 0.1, 0.0),
    ]


def test_split_rules_apply_once_using_per_row_metric(spark):
    observed_df = table(
        spark,
        "observed_cover",
        [
            {
                "region_id": 1,
                "basin_id": 1,
                "aez_id": 2,
                "snow": 1.0,
                "sparse": 3.0,
                "water": 9.0,
            },
            {"region_id": 1, "basin_id": 2, "aez_id": 1, "snow": 1.0, "sparse": NAN},
        ],
    )
    rules = [(TARGET, "snow"), (TARGET, "snow"), (TARGET, "sparse"), (TARGET, "lichen")]
    rules += [("snow", "water"), ("Meadow", None)]
    rows = [
        ("basin_id", TARGET),
        ("aez_id", TARGET),
        ("county", TARGET),
        ("basin_id", "Meadow"),
    ]
    projected_df = table(
        spark,
        "projected_land",
        [
            dict(
                row_id=n,
                metric=metric,
                region_id=1,
                metric_id=1,
                landclass=name,
                y2010=8.0,
            )
            for n, (metric, name) in enumerate(rows)
        ],
    )
    result_df = split_by_rules(
        strip_year_prefixes(projected_df),
        observed_df,
        spark.createDataFrame(rules, "target_landclass string, cover_class string"),
    )
    assert collect_sorted_tuples(result_df, "row_id", "landclass", "2010") == [
        (0, "snow", 2.0),
        (0, "sparse", 6.0),
        (1, "snow", 8.0),
        (1, "sparse", 0.0),
        (2, "snow", None),
        (2, "sparse", None),
        (3, "Meadow", 8.0),
    ]


_IDS = st.sampled_from([None, 1, 2])
_AREAS = st.sampled_from([None, NAN, -1.0, 0.0, 0.3, 7.0])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(cells=st.lists(st.tuples(_IDS, _IDS, _AREAS, _AREAS), max_size=6))
def test_split_conserving_area_preserves_totals(spark, cells):
    subregions = [(region, basin) for region in (None, 1, 2) for basin in (None, 1, 2)]
    projected_df = spark.createDataFrame(
        [(*key, TARGET, 10.0, NAN) for key in subregions], PROJECTED_SCHEMA
    )
    observed_df = spark.createDataFrame(cells, OBSERVED_SCHEMA)
    rows = split_conserving_area(projected_df, observed_df, TARGET, CLASSES).collect()

    keys_with_area = [
        cell[:2] for cell in cells if any(area and area > 0 for area in cell[2:])
    ]
    for region, basin in subregions:
        split_rows = [
            row for row in rows if (row.region_id, row.metric_id) == (region, basin)
        ]
        assert sum(row["2010"] for row in split_rows) == pytest.approx(10.0)
        assert [row["2015"] for row in split_rows] == [None, None]
        if region and basin and (region, basin) in keys_with_area:
            expected_source = "subregion"
        elif region and region in dict(keys_with_area):
            expected_source = "region"
        else:
            expected_source = "world" if keys_with_area else "even"
        assert {row.share_source for row in split_rows} == {expected_source}
