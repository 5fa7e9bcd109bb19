"""Check that each built-in query with a SQL equivalent matches its DuckDB reference result."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from landloom.plans.catalogue import all_queries
from tests.support import FORCE_SHUFFLE_SETTINGS, assert_same_rows, run_sql, settings

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), ""
        )
    )
}
END_TO_END_QUERIES = [
    name for name in STATEMENTS if not QUERIES[name].__module__.endswith("_stages")
]

# These are checked against brute force, error bounds or held-out accuracy in other modules.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_series",
    "approx_growth_quantiles",
    "cluster_cover_types",
    "cluster_run_trajectories",
    "cover_patches",
    "discover_loss_drivers",
    "emulate_forest_change",
    "predict_missing_aez",
    "publish_run_files",
    "recover_cell_subregions",
    "recovered_fractions_basin",
    "sampled_cover_shares",
}

# One query for each join or median that uses a different code path on large inputs.
SIZE_DEPENDENT_QUERIES = [
    "balance_cells_to_projection",
    "delta_from_parent_run",
    "ensemble_spread",
    "extract_land_per_run",
    "harmonise_to_observed",
    "load_projected_files",
    "merge_allocation_revisions",
    "nearest_run",
    "observed_cover_faults",
    "outlier_areas",
    "split_by_rules",
    "split_conserving_area",
    "stream_quiet_runs",
    "stream_revisions_near_surveys",
    "stream_split_landclass",
    "unmapped_names",
]


def run_all(spark, data_dir: str, query_names) -> dict[str, Future]:
    """Run queries concurrently, since query planning dominates runtime on small tables."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def typical_results(spark, data_dir):
    return run_all(spark, data_dir, STATEMENTS)


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        return run_all(spark, odd_dir, END_TO_END_QUERIES)


@pytest.fixture(scope="module")
def results_when_nothing_fits(spark, odd_dir):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        return run_all(spark, odd_dir, SIZE_DEPENDENT_QUERIES)


def test_every_query_has_reference_sql_or_is_exempt():
    assert set(QUERIES) - set(STATEMENTS) == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_data(typical_results, data_dir, name):
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(typical_results[name].result(), expected)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_edge_case_data(odd_results, odd_dir, name):
    expected = run_sql(odd_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_paths_match_sql(results_when_nothing_fits, odd_dir, name):
    assert_same_rows(
        results_when_nothing_fits[name].result(), run_sql(odd_dir, STATEMENTS[name])
    )
