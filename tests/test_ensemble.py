import random
from bisect import bisect_left, bisect_right
from functools import cache

import numpy as np
import pytest

from landloom.operators import nearest
from landloom.operators.lineage import resolve_run_lineage
from landloom.operators.spelling import find_closest_names
from landloom.plans import ensemble, ensemble_sql
from tests.support import run_sql, table, collect_sorted_tuples

SERIES_SCHEMA = (
    "scenario string, region_id long, metric_id long, landclass string, `2010` double,"
    " `2015` double"
)


def nearest_in_one_study(spark, areas: np.ndarray, block_runs: int) -> list[tuple]:
    """Return (nearest run index, distance) for each run in a single study.

    ``areas`` is indexed by run, class and year; NaN represents a missing row.
    """
    names = [f"run{run_index:05}" for run_index in range(len(areas))]
    rows = [
        (
            name,
            1,
            1,
            f"class{class_index}",
            *(None if np.isnan(x) else float(x) for x in series),
        )
        for name, run in zip(names, areas)
        for class_index, series in enumerate(run)
        if class_index == 0 or not np.isnan(series).all()
    ]
    runs = table(
        spark, "model_runs", [{"scenario": name, "study": "study"} for name in names]
    )
    result = nearest.find_nearest_runs(
        spark.createDataFrame(rows, SERIES_SCHEMA), runs, block_runs
    )
    return [(names.index(row[2]), row[3]) for row in collect_sorted_tuples(result)]


def brute_force_nearest(areas: np.ndarray) -> list[tuple]:
    vectors = np.nan_to_num(areas).reshape(len(areas), -1)
    distances = np.array([np.abs(vectors - vector).sum(axis=1) for vector in vectors])
    np.fill_diagonal(distances, np.inf)
    return list(zip(distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()))


@pytest.mark.parametrize("block_runs", [4, 256])
def test_nearest_runs_with_ties_nulls_and_negative_areas(
    spark, nothing_fits, block_runs
):
    areas = np.random.default_rng(0).choice(
        [np.nan, -1.0, -0.0, 0.0, 1.0, 2.0], size=(150, 3, 2)
    )
    areas[:2] = [[[np.nan, 0.0]], [[0.0, -0.0]]]
    assert nearest_in_one_study(spark, areas, block_runs) == brute_force_nearest(areas)


@pytest.fixture
def visit_counts(monkeypatch):
    """Record the number of probes into other blocks, first using totals, then yearly areas."""
    original_visit, counts = nearest._visit, []

    def counting_visit(visits, *tables):
        counts.append(visits.count())
        return original_visit(visits, *tables)

    monkeypatch.setattr(nearest, "_visit", counting_visit)
    return counts


def test_large_study_with_duplicate_runs_probes_few_blocks(spark, visit_counts):
    rng = np.random.default_rng(1)
    responses = rng.normal(size=(3, 8, 1)) * np.array([20, 40])
    areas = (
        np.round(8 * (100 + np.tensordot(rng.random((1500, 3)), responses, axes=1))) / 8
    )
    areas[500:1000] = areas[1200]
    assert nearest_in_one_study(spark, areas, block_runs=32) == brute_force_nearest(
        areas
    )
    assert 0 < sum(visit_counts) < 3 * len(areas)


@pytest.mark.parametrize("runs", [500, 4000])
def test_pivots_prune_blocks_when_all_run_totals_are_equal(spark, visit_counts, runs):
    rng = np.random.default_rng(2)
    offsets = np.round(rng.random((runs, 3)) @ rng.normal(size=(3, 8)) * 800) / 8
    areas = 500 + offsets[:, :, None] * np.array([1, -1])
    assert nearest_in_one_study(spark, areas, block_runs=32) == brute_force_nearest(
        areas
    )
    assert 0 < visit_counts[0] < 2 * runs


def test_lineage_handles_long_chains_cycles_and_high_fan_out(spark):
    parents = {f"chain{n}": f"chain{n - 1}" if n else None for n in range(130)}
    parents |= {f"child{n}": "chain0" for n in range(300)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 16}" for n in range(16)}
    parents |= {f"orphan{n}": f"orphan{n + 1}" for n in range(9)}
    parents |= {"tail": "ring3", "self": "self"}
    runs = [
        {"scenario": run, "parent_scenario": parent} for run, parent in parents.items()
    ]

    def expected_lineage(run):
        current = run
        for depth in range(len(parents) + 1):
            if current not in parents:
                return run, "broken", None, None
            if parents[current] is None:
                return run, "rooted", current, depth
            current = parents[current]
        return run, "loop", None, None

    assert collect_sorted_tuples(
        resolve_run_lineage(table(spark, "model_runs", runs))
    ) == sorted(map(expected_lineage, parents))


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one) + len(other)
    substitution = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


def test_name_suggestions_match_brute_force(spark):
    rng = random.Random(2)
    names = sorted(
        {"".join(rng.choices("abAé😀", k=rng.randrange(9))) for _ in range(500)}
    )
    valid_names = rng.sample(names, 60)
    closest = {
        name: min((edits(name, other), other) for other in valid_names)
        for name in names
    }
    expected = [
        (name, other) for name, (distance, other) in closest.items() if distance <= 2
    ]

    def make_names_df(values):
        return spark.createDataFrame(
            [("basin", v) for v in values], "lookup string, name string"
        )

    assert (
        collect_sorted_tuples(
            find_closest_names(make_names_df(names), make_names_df(valid_names), 2),
            "name",
            "suggestion",
        )
        == expected
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_growth_quantile_rank_error_is_within_one_percent(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    exact = run_sql(input_dir, ensemble_sql.SORTED_GROWTH_RATIOS).to_pylist()
    ratios = {(row["landclass"], row["year"]): row["ratios"] for row in exact}
    estimates = ensemble.approx_growth_quantiles(spark, input_dir).collect()
    assert sorted((row.landclass, row.year) for row in estimates) == sorted(ratios)
    for row in estimates:
        ordered = ratios[row.landclass, row.year]
        count = len(ordered)
        assert row.series_count == count and row.p05 <= row.p50 <= row.p95
        for quantile, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = range(
                bisect_left(ordered, value) + 1, bisect_right(ordered, value) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approx_distinct_counts_are_within_five_percent(spark, data_root, scale):
    input_dir = str(data_root / scale)
    exact = run_sql(input_dir, ensemble_sql.EXACT_DISTINCT_SERIES).to_pylist()
    estimates = {
        row.region: row
        for row in ensemble.approx_distinct_series(spark, input_dir).collect()
    }
    assert len(estimates) == len(exact)
    for expected in exact:
        row = estimates[expected["region"]]
        assert row.scope == ("all" if row.region is None else "region")
        assert row.row_count == expected["row_count"]
        for name in ("scenario_count", "label_count", "series_count"):
            assert abs(row[name] - expected[name]) <= max(0.05 * expected[name], 2)
