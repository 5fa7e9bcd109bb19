"""Tests for deltas between runs and their parent runs, using synthetic series."""

import pytest

from landloom.operators.ensemble import compute_delta_from_parent
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    settings,
    track_shuffled_rows,
    collect_sorted_tuples,
)

SERIES_SCHEMA = (
    "scenario string, region_id long, landclass string, `2010` double, `2015` double"
)
RUNS_SCHEMA = "scenario string, parent_scenario string"


def collect_parent_comparison(
    spark, series: list[tuple], runs: list[tuple]
) -> list[tuple]:
    deltas_df = compute_delta_from_parent(
        spark.createDataFrame(series, SERIES_SCHEMA),
        spark.createDataFrame(runs, RUNS_SCHEMA),
    )
    return collect_sorted_tuples(deltas_df.drop("delta", "relative_delta"))


def test_finds_common_years_without_shuffling_joined_rows(spark):
    runs = [(f"run{i}", "base") for i in range(10)]
    series = [("base", region, "Corn", 1.0, None) for region in range(100)]
    series += [
        (run, region, "Bog", 2.0, 3.0) for run, _ in runs for region in range(100)
    ]
    with settings(spark, FORCE_SHUFFLE_SETTINGS), track_shuffled_rows(
        spark
    ) as shuffle_counts:
        actual = collect_parent_comparison(spark, series, runs)
    class_rows = [("Bog", 2010, 2, 0), ("Corn", 2010, 0, 1)]
    assert actual == [
        (*run, n, *row) for run in runs for n in range(100) for row in class_rows
    ]
    assert max(shuffle_counts) < len(actual)


@pytest.mark.parametrize(
    "limits", [{}, FORCE_SHUFFLE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_handles_null_keys_duplicates_and_empty_runs(spark, limits):
    series = [("base", 1, "Corn", 4.0, None), ("base", 1, None, 7.0, None)]
    series += [("a", 1, "Corn", 1.0, 1.0)] * 2 + [("a", 1, None, 5.0, None)]
    series += [("late", 1, "Corn", None, 6.0), (None, 1, "Corn", 9.0, 9.0)]
    series += [(run, 1, "Corn", 3.0, 3.0) for run in ("twice", "orphan", "root")]
    runs = [("a", "base"), ("late", "base"), ("empty", "base"), ("orphan", "empty")]
    runs += [("root", None), (None, "base"), ("base", "base")] + [("twice", "late")] * 2
    with settings(spark, limits):
        actual = collect_parent_comparison(spark, series, runs)
    assert actual == [
        ("a", "base", 1, None, 2010, 0, 7),
        ("a", "base", 1, None, 2010, 5, 0),
        ("a", "base", 1, "Corn", 2010, 2, 4),
        *[("twice", "late", 1, "Corn", 2015, 3, 6)] * 4,
    ]


def test_run_with_two_parents_is_compared_over_union_of_parent_years(spark):
    series = [
        ("a", 1, "Corn", 1.0, 2.0),
        ("p", 1, "Corn", 3.0, None),
        ("q", 1, "Corn", None, 4.0),
    ]
    assert collect_parent_comparison(spark, series, [("a", "p"), ("a", "q")]) == [
        ("a", "p", 1, "Corn", 2010, 1, 3),
        ("a", "p", 1, "Corn", 2015, 2, 0),
        ("a", "q", 1, "Corn", 2010, 1, 0),
        ("a", "q", 1, "Corn", 2015, 2, 4),
    ]


def test_empty_series_or_runs_return_no_rows(spark):
    assert collect_parent_comparison(spark, [], [("a", "p")]) == []
    assert collect_parent_comparison(spark, [("a", 1, "Corn", 1.0, 2.0)], []) == []
