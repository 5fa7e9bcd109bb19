"""Tests for transition flows between land classes, using synthetic series."""

from itertools import product

from landloom.operators.land_change import land_transitions
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    settings,
    track_shuffled_rows,
    collect_sorted_tuples,
)

SERIES_SCHEMA = (
    "scenario string, region_id long, metric_id long, landclass string, `2010` double,"
    " `2015` double, `2020` double"
)


def make_transition_series(runs: list[str], basins: int) -> list[tuple]:
    """Build series where four classes each lose 4 to four others: 16 unit flows per basin."""
    areas = {f"old{n}": (4.0, 0.0, 0.0) for n in range(4)}
    areas |= {f"new{n}": (0.0, 4.0, 4.0) for n in range(4)}
    keys = product(range(basins), runs, areas)
    return [
        (run, 1, basin, landclass, *areas[landclass]) for basin, run, landclass in keys
    ]


def expected_transition_flows(runs: list[str], basins: int) -> list[tuple]:
    keys = product(sorted(runs), range(4), range(4))
    return [
        (run, f"old{source}", f"new{target}", basins) for run, source, target in keys
    ]


def test_series_are_shuffled_once_and_flows_are_preaggregated(spark):
    runs = [f"run{run_index}" for run_index in range(40)]
    rows = make_transition_series(runs, basins=20)
    with settings(spark, FORCE_SHUFFLE_SETTINGS), track_shuffled_rows(
        spark
    ) as shuffle_counts:
        result = collect_sorted_tuples(
            land_transitions(spark.createDataFrame(rows, SERIES_SCHEMA))
        )
    assert result == expected_transition_flows(runs, basins=20)
    assert sum(shuffle_counts) < len(rows) + 2 * len(result)


def test_large_run_is_partitioned_across_tasks(spark):
    rows = make_transition_series(["large"], basins=400)
    with settings(spark, FORCE_SHUFFLE_SETTINGS), track_shuffled_rows(
        spark
    ) as shuffle_counts:
        result = collect_sorted_tuples(
            land_transitions(spark.createDataFrame(rows, SERIES_SCHEMA))
        )
    assert result == expected_transition_flows(["large"], basins=400)
    # Each task that processes part of the run shuffles one partial sum per class pair.
    assert (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * len(result)
        in shuffle_counts
    )


def test_sums_duplicates_and_drops_rows_with_null_scenario_or_subregion(spark):
    rows = [("a", 1, 1, "Forest", 3.0, 1.0, 2.0)] * 2 + [
        ("a", 1, 1, None, None, 4.0, 2.0)
    ]
    rows += [("a", 1, 1, "Bog", None, None, None)]
    rows += [
        ("gap", 1, 1, "Forest", 5.0, None, 0.0),
        ("gap", 1, 1, "Corn", 0.0, None, 5.0),
    ]
    for key in [(None, 1, 1), ("a", None, 1), ("a", 1, None)]:
        rows += [(*key, "Forest", 9.0, 0.0, 0.0), (*key, "Corn", 0.0, 9.0, 9.0)]
    result = land_transitions(spark.createDataFrame(rows, SERIES_SCHEMA))
    assert collect_sorted_tuples(result) == [
        ("a", None, "Forest", 2.0),
        ("a", "Forest", None, 4.0),
    ]


def test_empty_input_returns_no_flows(spark):
    assert land_transitions(spark.createDataFrame([], SERIES_SCHEMA)).isEmpty()
