"""Query tests on small synthetic tables with hand-calculated expected results."""

from collections import defaultdict

import pytest

from landloom.operators.allocation_audits import run_completeness
from landloom.plans.catalogue import all_queries
from landloom.sources.tables import TABLES
from tests.support import NAN, at, save_table, table, collect_sorted_tuples

LOOKUPS = {
    "region_lookup": [(1, 1, "North"), (2, 2, "South"), (3, 1, "Nord")],
    "basin_lookup": [
        (basin_id, basin_id, name) for basin_id, name in enumerate("ABCDE", start=1)
    ],
    "class_map": [
        ("Forest", "forest"),
        ("Wood", "forest"),
        ("Corn", "crops"),
        ("Bog", None),
    ],
}
LATER_YEARS = ",".join(map(str, range(2020, 2101, 5)))


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables whose rows are dicts or tuples of leading column values."""

    def run_query(query_name, **input_tables):
        for table_name, columns in TABLES.items():
            rows = (LOOKUPS | input_tables).get(table_name, [])
            records = [
                row if isinstance(row, dict) else dict(zip(columns, row))
                for row in rows
            ]
            save_table(tmp_path, table_name, records)
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def assert_rows(df, *expected):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert [
        tuple(map(approx_if_float, row)) for row in collect_sorted_tuples(df)
    ] == list(expected)


def series(label, area_by_year, scenario="a", region="North"):
    return [
        (scenario, region, label, year, float(area))
        for year, area in area_by_year.items()
    ]


def cell(cell_id, basin=1, **values):
    coordinates = {"latitude": float(cell_id), "longitude": 0.0}
    return (
        {"cell_id": cell_id, "region_id": 1, "basin_id": basin, "aez_id": 7}
        | coordinates
        | values
    )


def wide(row_id, metric_id=1, landclass="RockIceDesert", **values):
    keys = {"row_id": row_id, "scenario": "a", "metric": "basin_id", "region_id": 1}
    return keys | {"metric_id": metric_id, "landclass": landclass} | values


def test_extract_area_balance_reports_first_rejection_reason(run):
    rows = [("a", "Nowhere", "Corn", None, 1.0), ("a", "Nowhere", "Corn", 2010, 2.0)]
    rows += [("a", None, "Corn_Z", 2010, NAN), ("a", "North", "Corn_Z", 2010, -4.0)]
    rows += [("a", "North", "Corn_A", 2010, 5.0, "km2")] * 2 + [
        ("a", "North", "Corn_A", 2015)
    ]
    assert_rows(
        run("extract_area_balance", allocations=rows),
        ("a", "bad_label", 1, 0, 2),
        ("a", "kept", 3, 1, 10),
        ("a", "other_year", 1, 0, 1),
        ("a", "unknown_basin", 1, 0, -4),
        ("a", "unknown_region", 1, 1, 0),
    )


def test_unmapped_names_suggests_first_closest_match(run):
    rows = [("a", "Nort", "Corn_A", 1990, 1.0), ("b", "Nort", "Corn_XYZ", 2010, 2.0)]
    rows += [("a", "NORTH", "Corn_", 2010, NAN), ("a", None, "Corn", 2010, 8.0)]
    assert_rows(
        run("unmapped_names", allocations=rows),
        ("basin", "", 1, 1, 0, "A"),
        ("basin", "XYZ", 1, 1, 2, None),
        ("region", "NORTH", 1, 1, 0, None),
        ("region", "Nort", 2, 2, 3, "Nord"),
    )


def test_repeated_allocation_keys_counts_distinct_non_missing_values(run):
    by_year = {
        None: [3.0, 1.0, 2.0, 2.0, NAN],
        2010: [0.0, -0.0],
        2015: [NAN, None],
        2020: [1.0],
    }
    by_year |= {2025: [1.0, 1.0, 2.0]}
    rows = [
        ("a", None, "x", year, value)
        for year, values in by_year.items()
        for value in values
    ]
    assert_rows(
        run("repeated_allocation_keys", allocations=rows),
        ("a", None, "x", None, 5, 3, 1, 3, True),
        ("a", None, "x", 2010, 2, 1, 0, 0, False),
        ("a", None, "x", 2015, 2, 0, None, None, False),
        ("a", None, "x", 2025, 3, 2, 1, 2, True),
    )


def test_run_completeness_counts_only_usable_rows(run):
    rows = [("a", None, "x", 2010, 0.0, "km2"), ("a", None, "x", 2015, 1.0, "KM2")]
    rows += [("a", "North", "x", 2010, 1.0)] * 2 + [("a", "North", "x", 2020, NAN)]
    assert_rows(
        run("run_completeness", allocations=rows, model_runs=[("b", "study")]),
        ("a", False, 5, 2, LATER_YEARS, 2, 1),
        ("b", True, 0, 0, f"2010,2015,{LATER_YEARS}", 0, 0),
    )


def test_run_completeness_with_annual_time_steps(spark):
    years = range(2010, 2101)
    rows = [
        {"scenario": "a", "region": region, "year": year, "value": 1.0}
        for region, missing_years in (
            ("North", (2011, 2099)),
            ("South", (2011, 2073, 2099)),
        )
        for year in years
        if year not in missing_years
    ]
    tables = table(spark, "allocations", rows), table(spark, "model_runs", [])
    assert_rows(
        run_completeness(*tables, years), ("a", False, 177, 0, "2011,2099", 2, 1)
    )


def test_land_total_drift_must_exceed_relative_tolerance(run):
    rows = series("Corn_A", {2015: 600, 2020: 601, 2030: 598})
    rows += series("Forest_A", {2015: 400, 2020: 400, 2030: 400})
    assert_rows(
        run("land_total_drift", allocations=rows), ("a", 1, 1, 2030, 998, 1000, -2)
    )


def test_observed_cover_faults(run):
    valid = dict.fromkeys(
        "water forest shrub grass crops urban snow sparse".split(), 0.0
    )
    valid |= {"cell_km2": 100.0, "water": 101.0}
    cells = [cell(1, **valid), cell(2, **valid | {"latitude": 1.0, "water": 101.5})]
    cells += [cell(3, None, **valid | {"snow": NAN, "grass": -1.0, "cell_km2": NAN})]
    assert_rows(
        run("observed_cover_faults", observed_cover=cells),
        *((2, fault, 1) for fault in ("overfull", "repeated_position")),
        *((3, fault, 1) for fault in ("missing_area", "missing_id", "negative_area")),
    )


OBSERVED_CELLS = [cell(1, snow=1.0, sparse=3.0), cell(2, 2, snow=2.0, sparse=-2.0)]
OBSERVED_CELLS += [cell(3, 4, snow=3.0, sparse=1.0), cell(4, 4, snow=NAN)]
BARREN_PROJECTIONS = [
    wide(1, y2010=8.0),
    wide(2, y2010=NAN),
    wide(3, 2, y2010=2.0),
    wide(4, 3, y2010=1.0),
]
BARREN_PROJECTIONS += [
    wide(5, None, y2010=0.5),
    wide(6, landclass="Forest", scenario="b", y2010=99.0),
]


def test_subregion_coverage(run):
    assert_rows(
        run(
            "subregion_coverage",
            projected_land=BARREN_PROJECTIONS,
            observed_cover=OBSERVED_CELLS,
        ),
        ("aez_id", 1, 7, 0, 0, 4, "not_projected"),
        ("basin_id", 1, 1, 3, 2, 1, "splittable"),
        ("basin_id", 1, 2, 1, 1, 1, "zero_total"),
        ("basin_id", 1, 3, 1, 1, 0, "not_observed"),
        ("basin_id", 1, 4, 0, 0, 2, "not_projected"),
    )


def test_split_area_balance(run):
    assert_rows(
        run(
            "split_area_balance",
            projected_land=BARREN_PROJECTIONS,
            observed_cover=OBSERVED_CELLS,
        ),
        ("a", 2010, 11.5, 8, 2, 1.5),
        *(("a", year, 0, 0, 0, 0) for year in range(2015, 2101, 5)),
    )


def test_split_versus_even_sums_absolute_errors(run):
    rows = [*BARREN_PROJECTIONS, wide(7, 4, y2010=8.0)]
    assert_rows(
        run("split_versus_even", projected_land=rows, observed_cover=OBSERVED_CELLS),
        ("a", 1, 2010, 2 + 6, 4 + 4, 2 + 2),
        *(("a", 1, year, 0, 0, 0) for year in range(2015, 2101, 5)),
    )


def test_base_year_cover_gap(run):
    rows = series("Forest_A", {2010: 1, 2015: 50}) + series("Wood_A", {2010: 2}, "b")
    rows += (
        series("Corn_A", {2010: 1})
        + series("Bog_A", {2010: 9})
        + series("Corn_B", {2010: 1})
    )
    cells = [
        cell(1, forest=3.0, water=2.0, crops=-1.0, snow=NAN),
        cell(2, 2, crops=0.0),
    ]
    shares = {
        "crops": (0.25, -0.25, 0.5),
        "forest": (0.75, 0.75, 0),
        "water": (0, 0.5, -0.5),
    }
    classes = "crops forest grass shrub snow sparse urban water".split()
    assert_rows(
        run("base_year_cover_gap", allocations=rows, observed_cover=cells),
        *((1, 1, name, *shares.get(name, (0, 0, 0))) for name in classes),
    )


def test_irrigation_management_shares(run):
    rows = [("a", "North", "Corn_A_IRR_hi", 2010, 1000.0, "km2")]
    rows += series("Corn_B_RFD_IRR", {2010: 2}) + series(
        "Corn_A_hi_RFD", {2010: 5, 2015: NAN}
    )
    rows += series("Corn_A_irr_hi", {2010: 99})
    assert_rows(
        run("irrigation_management_shares", allocations=rows),
        ("a", 1, "Corn", 2010, 8, 3 / 8, 1 / 8),
        ("a", 1, "Corn", 2015, 0, None, None),
    )


def test_land_rollup(run):
    rows = series("Corn_A", {2010: 1}) + series("Forest_A", {2010: 3}, region="South")
    rows += series("Corn_B", {2010: 0})
    assert_rows(
        run("land_rollup", allocations=rows).drop("scenario", "year"),
        ("basin", 1, "Corn", 1, 0.25),
        ("basin", 1, "Forest", 3, 0.75),
        ("basin", 2, "Corn", 0, None),
        ("region", 1, "Corn", 1, 1),
        ("region", 2, "Forest", 3, 1),
        ("world", 0, "Corn", 1, 0.25),
        ("world", 0, "Forest", 3, 0.75),
    )


def test_land_change_by_step_spans_missing_years(run):
    assert_rows(
        run(
            "land_change_by_step",
            allocations=series("Corn_A", {2015: 10, 2020: NAN, 2040: 30}),
        ),
        ("a", 1, 1, "Corn", 2020, 2015, 0, -10, -2, -10),
        ("a", 1, 1, "Corn", 2040, 2020, 30, 30, 1.5, 20),
    )


def test_land_transitions_divide_by_the_larger_total(run):
    rows = series("Forest_A", {2010: 10, 2015: 4, 2025: 0}) + series("Bog_A", {2010: 2})
    rows += series("Corn_A", {2010: 1, 2015: 4, 2025: 9}) + series("Wood_A", {2015: 1})
    assert_rows(
        run("land_transitions", allocations=rows),
        ("a", "Bog", "Corn", 2 * 3 / 8),
        ("a", "Bog", "Wood", 2 * 1 / 8),
        ("a", "Forest", "Corn", 6 * 3 / 8),
        ("a", "Forest", "Wood", 6 * 1 / 8),
    )


def test_top_forest_loss_breaks_ties_by_basin(run):
    rows = [
        row for basin in "ABCD" for row in series(f"Forest_{basin}", {2010: 5, 2100: 3})
    ]
    rows += series("Wood_D", {2010: 1}, region="South") + series("Forest_E", {2010: 99})
    rows += series("Forest_A", {2010: 3, 2100: 3}, "b")
    assert_rows(
        run("top_forest_loss", allocations=rows),
        *(("a", 1, 4, 6, 3, 3), ("a", 2, 1, 5, 3, 2), ("a", 3, 2, 5, 3, 2)),
    )


def test_ensemble_spread(run):
    rows = [("a", "North", "Corn_A", 2020, 7.0)]
    for scenario, area in zip("abcd", (1, 2, 4, 9)):
        rows += series("Corn_A", {2010: area, 2015: 0.1}, scenario)
    result = run("ensemble_spread", allocations=rows).drop(
        "region_id", "metric_id", "landclass"
    )
    assert collect_sorted_tuples(result.filter("year = 2015"), "stddev_area") == [
        (0.0,)
    ]
    assert_rows(
        result,
        (2010, 4, 4, ((9 + 4 + 0 + 25) / 3) ** 0.5, 1, 3, 9),
        (2015, 4, 0.1, 0, 0.1, 0.1, 0.1),
        (2020, 1, 7, None, 7, 7, 7),
    )


def test_outlier_areas_must_exceed_both_thresholds(run):
    areas = {
        2010: (1, 2, 3, 13),
        2015: (1, 2, 3, 12.5),
        2020: (0, 0, 0, 0.001),
        2025: (1, 1, 99),
    }
    rows = [
        (scenario, "North", "Corn_A", year, float(area))
        for year, year_areas in areas.items()
        for scenario, area in [*zip("abcd", year_areas), ("unregistered", 1)]
    ]
    assert_rows(
        run(
            "outlier_areas",
            allocations=rows,
            model_runs=[(name, "s") for name in "abcd"],
        ),
        ("d", "s", 1, 1, "Corn", 2010, 13, 2.5, 1),
    )


def test_delta_from_parent_run_uses_shared_years(run):
    rows = series("Corn_A", {2010: 1, 2015: 9}) + series("Corn_B", {2010: 2})
    rows += series("Bog_A", {2010: 5}) + series("Corn_A", {2010: 4}, "p")
    rows += series("Forest_A", {2010: 2}, "p") + series("Corn_A", {2010: 1}, "own")
    runs = [("a", "s", "p"), ("own", "s", "own")]
    assert_rows(
        run("delta_from_parent_run", allocations=rows, model_runs=runs),
        ("a", "p", 1, "Bog", 2010, 5, 0, 5, None),
        ("a", "p", 1, "Corn", 2010, 3, 4, -1, -0.25),
        ("a", "p", 1, "Forest", 2010, 0, 2, -2, -1),
    )


def test_parameter_sensitivity(run):
    rows = series("Corn_A", {2010: 1}, "stopped")
    runs = [("stopped", "s", None, None, 5.0)]
    settings = [("a", 0.0, 1, 1.0), ("b", 1.0, 3, 2.0), ("c", 2.0, 2, NAN)]
    for scenario, carbon_price, corn_area, yield_growth in settings:
        rows += series("Forest_A", {2010: 8, 2050: 8 - corn_area}, scenario)
        rows += series("Corn_A", {2050: corn_area}, scenario)
        runs.append((scenario, "s", None, None, carbon_price, 0.1, yield_growth))
    assert_rows(
        run("parameter_sensitivity", allocations=rows, model_runs=runs),
        ("Corn", "carbon_price", 3, 1 / 16, 0.5),
        ("Corn", "population_growth", 3, None, None),
        ("Corn", "yield_growth", 2, None, None),
        ("Forest", "carbon_price", 3, -1 / 16, -0.5),
        ("Forest", "population_growth", 3, None, None),
        ("Forest", "yield_growth", 2, None, None),
    )


def test_downscale_to_cells_averages_runs_per_subregion(run):
    rows = series("Forest_A", {2050: 6}) + series("Wood_A", {2050: 2})
    rows += series("Bog_A", {2050: 1}, "b") + series("Forest_A", {2045: 1}, "c")
    cells = [cell(1, forest=1.0, crops=5.0), cell(2, forest=3.0), cell(3, forest=-1.0)]
    assert_rows(
        run(
            "downscale_to_cells",
            allocations=rows,
            observed_cover=[*cells, cell(4, forest=NAN)],
        ),
        *((1, 1, 1, "forest", 1), (2, 1, 1, "forest", 3)),
    )


def test_balance_cells_matches_ten_proportional_fitting_iterations(run):
    rows = series("Forest_A", {2050: 1}) + series("Corn_A", {2050: 2}) * 2
    cells = [cell(1, forest=9.0, crops=0.1, water=4.0), cell(2, forest=2.0, crops=-1.0)]
    cells.append(cell(3, forest=1.0, crops=2.0))
    initial = {(1, "crops"): 0.1, (1, "forest"): 9, (2, "forest"): 2}
    initial |= {(3, "crops"): 2, (3, "forest"): 1}

    def compute_marginals(areas, axis):
        sums = defaultdict(float)
        for key, area in areas.items():
            sums[key[axis]] += area
        return sums

    areas, class_targets = dict(initial), {"forest": 14.1 / 5, "crops": 14.1 * 4 / 5}
    for _ in range(10):
        for axis, targets in ((1, class_targets), (0, compute_marginals(initial, 0))):
            marginals = compute_marginals(areas, axis)
            areas = {
                key: a * targets[key[axis]] / marginals[key[axis]]
                for key, a in areas.items()
            }
    assert_rows(
        run("balance_cells_to_projection", allocations=rows, observed_cover=cells),
        *((key[0], 1, 1, key[1], initial[key], area) for key, area in areas.items()),
    )


def test_projected_to_long_keeps_zeros_and_negatives(run):
    rows = [wide(1, None, None, y2010=0.0, y2015=NAN, y2100=-1.0), wide(2)]
    assert_rows(
        run("projected_to_long", projected_land=rows),
        (1, "a", "basin_id", 1, None, None, 2010, 0),
        (1, "a", "basin_id", 1, None, None, 2100, -1),
    )


def test_reclassify_projected(run):
    classes = ["Forest", "Wood", "Bog", None, "forest"]
    rows = [wide(n, 1, name, y2010=2.0**n, y2015=NAN) for n, name in enumerate(classes)]
    assert_rows(
        run(
            "reclassify_projected",
            projected_land=[*rows, wide(9, None, "Corn", y2010=1.0)],
        ),
        ("a", "basin_id", 1, 1, "forest", 3, *[0] * 18),
        ("a", "basin_id", 1, 1, "unmapped", 28, *[0] * 18),
    )


def test_interpolate_annual_does_not_extrapolate(run):
    result = run(
        "interpolate_annual",
        projected_land=[wide(1, y2015=0.0, y2020=NAN, y2025=-20.0)],
    )
    assert_rows(
        result.select("year", "area", "is_known"),
        *(
            (
                year,
                -2 * (year - 2015) if 2015 <= year <= 2025 else None,
                year in (2015, 2025),
            )
            for year in range(2010, 2101)
        ),
    )


def test_class_areas_long_merges_aliases_and_converts_units(run):
    rows = [("a", "North", "Corn_A_IRR_hi", 2010, 500.0, "km2")] * 2
    rows += [
        ("a", "Nord", "Corn_A_IRR_lo", 2010, 2.0, "KM2"),
        ("a", "North", "Corn_A", 2020, NAN),
    ]
    rows += [("a", "North", "Corn_A", 2005, 1.0), ("a", "north", "Corn_A", 2010, 1.0)]
    assert_rows(
        run("class_areas_long", allocations=rows),
        *(("a", 1, 1, "Corn", 2020, 0, 1), ("a", 1, 1, "Corn_IRR", 2010, 3, 3)),
    )


def test_resolve_lookups_keeps_last_line_even_if_null(run):
    regions = [
        (3, 1, "NA"),
        (1, 2, "NA"),
        (2, 1, "na"),
        (4, 5, "Gone"),
        (5, None, "Gone"),
    ]
    basins = [(1, 1, "NA"), (2, 1, None), (3, None, "X"), (4, None, "Y")]
    assert_rows(
        run("resolve_lookups", region_lookup=regions, basin_lookup=basins),
        ("basin", "NA", 1, 1, 1, False),
        ("basin", "X", None, 1, 0, False),
        ("basin", "Y", None, 1, 0, False),
        ("region", "Gone", None, 2, 1, False),
        ("region", "NA", 1, 2, 2, True),
        ("region", "na", 1, 1, 1, True),
    )


def make_cover_update(update_id, cell_id, minute, **values):
    timestamps = {"observed_at": at(minute), "received_at": at(minute)}
    return {"update_id": update_id, "cell_id": cell_id} | timestamps | values


def test_cover_transitions(run):
    cells = [
        cell(1, snow=2.0, forest=2.0, cell_km2=3.0),
        cell(2, forest=1.0, cell_km2=NAN),
    ]
    cells += [cell(3, water=NAN, region_id=None, cell_km2=1.0), cell(4, water=1.0)]
    updates = [
        make_cover_update(1, 1, 5, water=1.0),
        make_cover_update(2, 1, 5, crops=1.0),
        make_cover_update(3, 1, 4),
    ]
    updates += [make_cover_update(4, 2, 0, crops=1.0)] * 2
    updates += [make_cover_update(5, 3, 0, snow=-1.0), make_cover_update(6, 9, 0)]
    assert_rows(
        run("cover_transitions", observed_cover=cells, cover_updates=updates),
        *((None, "none", "none", 1, 1), (1, "forest", "crops", 2, 3)),
    )


def test_split_landclass_per_run(run):
    rows = series("RockIceDesert_A", {2010: 8}) + series(
        "RockIceDesert_B", {2010: 8}, "b"
    )
    rows += series("RockIceDesert_C", {2010: 8}, "c") + series("Corn_C", {2015: 1}, "c")
    result = run(
        "split_landclass_per_run", allocations=rows, observed_cover=OBSERVED_CELLS
    )
    assert_rows(
        result.select("scenario", "landclass", "2010", "2015"),
        *(
            ("a", "snow", 2, 0),
            ("a", "sparse", 6, 0),
            ("b", "snow", 0, 0),
            ("b", "sparse", 0, 0),
        ),
        *(("c", "Corn", 0, 1), ("c", "snow", None, None), ("c", "sparse", None, None)),
    )


def test_extract_delivered_files_sums_accepted_lines(run):
    files = {
        "one": [
            "region,land-allocation,Year,value",
            *["North,Corn_A,2010,1"] * 2,
            "North,Corn_A",
        ],
        "two": [
            "value,Year,land-allocation,region",
            "4,2010.0,Corn_A,North",
            "x,2010,B_A,North",
        ],
    }
    lines = [
        (file_name, line_no, "allocation", text)
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    result = run("extract_delivered_files", inbox_lines=lines)
    assert_rows(result, ("North", "A", 1, 1, "Corn", 6, *[0] * 18))


# The cutoff for the earlier delivery is 00:00 on 10 May.
DELIVERY_CUTOFF_MINUTE = 129 * 24 * 60
ALLOCATION_ROWS = series("Corn_A", {2010: 1}) + series("Bog_A", {2010: 1}) * 2
ALLOCATION_ROWS += series("RockIceDesert_A", {2010: 8}) + series(
    "RockIceDesert_A", {2010: 4}, "b"
)
REVISION_ROWS = [
    (
        1,
        "a",
        "North",
        "Bog_A",
        2010,
        5.0,
        None,
        "set",
        at(DELIVERY_CUTOFF_MINUTE + 9),
        at(DELIVERY_CUTOFF_MINUTE),
    ),
    (
        2,
        "a",
        "North",
        "Corn_A",
        2010,
        None,
        None,
        "delete",
        at(0),
        at(DELIVERY_CUTOFF_MINUTE + 1),
    ),
    (
        3,
        "a",
        "North",
        "RockIceDesert_A",
        2010,
        16.0,
        None,
        "set",
        at(0),
        at(DELIVERY_CUTOFF_MINUTE + 1),
    ),
]


def test_allocations_as_of_filters_by_received_time(run):
    result = run(
        "allocations_as_of",
        allocations=ALLOCATION_ROWS,
        allocation_revisions=REVISION_ROWS,
    )
    assert_rows(
        result.select("scenario", "landclass", "2010"),
        *(
            ("a", "Bog", 5),
            ("a", "Corn", 1),
            ("a", "RockIceDesert", 8),
            ("b", "RockIceDesert", 4),
        ),
    )


def test_explain_delivery_changes_distinguishes_revisions_from_cover_updates(run):
    even_split_update = make_cover_update(
        1, 1, DELIVERY_CUTOFF_MINUTE + 1, region_id=1, basin_id=1, snow=1.0, sparse=1.0
    )
    result = run(
        "explain_delivery_changes",
        allocations=ALLOCATION_ROWS,
        allocation_revisions=REVISION_ROWS,
        observed_cover=OBSERVED_CELLS,
        cover_updates=[even_split_update],
    )
    assert_rows(
        result.drop("region_name", "glu_name", "region_id", "metric_id"),
        *(
            ("a", "Corn", "Corn", y, int(y == 2010), None, None)
            for y in range(2010, 2101, 5)
        ),
        ("a", "RockIceDesert", "snow", 2010, 2, 4, 8),
        ("a", "RockIceDesert", "sparse", 2010, 6, 12, 8),
        ("b", "RockIceDesert", "snow", 2010, 1, 1, 2),
        ("b", "RockIceDesert", "sparse", 2010, 3, 3, 2),
    )


def test_pivot_years_fills_gaps_with_zero(run):
    rows = series("Corn_A_RFD_hi", {2015: 1}) + series("Corn_A_RFD_lo", {2015: 2})
    result = run("pivot_years", allocations=rows)
    assert_rows(result, ("North", "A", 1, 1, "Corn_RFD", 0, 3, *[0] * 17))


def test_cluster_cover_types_handles_infinite_area(run):
    cells = [
        cell(1, snow=float("inf"), water=1.0),
        cell(2, snow=2.0),
        cell(3, water=1.0),
    ]
    assert_rows(
        run("cluster_cover_types", observed_cover=cells),
        (1, 6, 0),
        (2, 6, 0),
        (3, 0, 0),
    )


def test_cell_adjacency_handles_out_of_range_coordinates(run):
    coordinates = [
        (1e17, 0.005),
        (1e17, 0.005),
        (1e17, 0.015),
        (-1e17, 0.005),
        (1e308, 0.005),
    ]
    cells = [
        cell(
            cell_id, 1 if cell_id == 0 else None, latitude=lat, longitude=lon, snow=1.0
        )
        for cell_id, (lat, lon) in enumerate(coordinates)
    ]
    patches_df = run("cover_patches", observed_cover=cells)
    assert_rows(patches_df, (0, "snow", 3, 3), (3, "snow", 1, 1), (4, "snow", 1, 1))
    hops_df = run("recover_cell_subregions", observed_cover=cells).select(
        "cell_id", "hops"
    )
    assert_rows(hops_df, (1, 1), (2, 1), (3, None), (4, None))
