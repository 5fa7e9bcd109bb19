"""CSV input tests using synthetic records, some of which are intentionally malformed."""

import pytest

from landloom import MultilineCsv, extract, extract_then_split, fractions, split
from landloom.sources.readers import read_projected
from tests.support import csv_rows, settings, collect_sorted_tuples
from tests.worked_example import write_example

EXPORT = "scenario,region,land-allocation,Year,value\nref,North,Forest_Alpha,2010,5\n"
MULTILINE_RECORD = '"two\nlines",North,Forest_Alpha,2010,7\n'
CLASSES = ["snow", "sparse"]


@pytest.mark.parametrize(
    ("line", "named"),
    [
        (MULTILINE_RECORD, "two"),
        ("ref,North,Forest_Alpha,2010,1,234.5\n", "234.5"),
        ("cut,North,Forest_Alpha\n", "cut"),
        ("lonely\n", "lonely"),
        ('"stray"quote,North,Forest_Alpha,2010,7\n', "stray"),
    ],
)
def test_extract_raises_error_identifying_malformed_record(
    spark, tmp_path, line, named
):
    files = write_example(tmp_path, allocations=EXPORT + line)
    with pytest.raises(Exception, match=named):
        extract(spark, *files.extraction).collect()


def test_multiline_csv_reads_quoted_line_breaks(spark, tmp_path):
    observed_csv = 'region_id,note,basin_id,snow,sparse\n1,"two\nlines",1,1,3\n'
    files = write_example(
        tmp_path, allocations=EXPORT + MULTILINE_RECORD, observed=observed_csv
    )
    projected_df = extract(
        spark, MultilineCsv(files.allocations), files.regions, files.basins
    )
    assert collect_sorted_tuples(projected_df, "2010") == [(12.0,)]
    fractions_df = fractions(spark, MultilineCsv(files.observed), "basin_id", CLASSES)
    assert collect_sorted_tuples(fractions_df, "frac_snow") == [(0.25,)]


@pytest.mark.parametrize("years", [None, [2010]])
def test_short_numeric_headers_are_not_year_columns(spark, tmp_path, years):
    projected_csv = "region_id,metric_id,landclass,1,999,2010\n1,1,Barren,007,abc,8\n"
    files = write_example(tmp_path, projected=projected_csv)
    result = split(
        spark, files.observed, files.projected, "Barren", CLASSES, years=years
    )
    assert collect_sorted_tuples(result, "1", "999", "2010") == [
        ("007", "abc", 2.0),
        ("007", "abc", 6.0),
    ]


def test_projected_file_preserves_row_order_across_partitions(spark, tmp_path):
    areas = [str(float(i * 37 % 1000)) for i in range(1000)]
    lines = "".join(f"1,1,Forest,{area}\n" for area in areas)
    files = write_example(
        tmp_path, projected="region_id,metric_id,landclass,2010\n" + lines
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        assert read_projected(spark, files.projected).rdd.getNumPartitions() > 4
        split(
            spark,
            files.observed,
            files.projected,
            "Barren",
            CLASSES,
            output=str(files.output),
        )
    assert [row[3] for row in csv_rows(files.output / "split")[1:]] == areas


def test_extract_then_split_supports_aez_metric(spark, tmp_path):
    files = write_example(tmp_path)
    inputs = (*files.extraction, files.observed)
    result = extract_then_split(
        spark, *inputs, "RockIceDesert", CLASSES, str(files.output), metric="aez_id"
    )
    sparse_df = result.filter("landclass = 'sparse'")
    assert collect_sorted_tuples(sparse_df, "metric_id", "2010") == [
        (1, 50.0),
        (2, 40.0),
        (3, 2.0),
    ]
