import math
import random
from collections import defaultdict

import pytest

from landloom.distributed.staging import LayeredStagingTable
from landloom.operators.cover_summaries import estimate_shares_from_sample
from landloom.operators.patches import cover_patches
from landloom.operators.recovery import recover_subregions
from landloom.plans import grid, grid_sql, projections, splitting_sql
from landloom.plans.inputs import load_projected_by_metric
from landloom.schema import COVER_CLASSES
from landloom.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    run_sql,
    save_table,
    table,
    collect_sorted_tuples,
)


def cell(cell_id: int, row: int, col: int, **overrides) -> dict:
    position = {"latitude": (row + 0.5) / 100, "longitude": (col + 0.5) / 100}
    return (
        {"cell_id": cell_id, "region_id": None, "basin_id": None} | position | overrides
    )


def make_bfs_traversal(cells: list[dict]):
    """Return a function that yields the cells at each BFS depth (1, 2, ...) from a start cell."""

    def get_position(record):
        if math.isfinite(record["latitude"]) and math.isfinite(record["longitude"]):
            return math.floor(record["latitude"] * 100), math.floor(
                record["longitude"] * 100
            )
        return None

    cells_by_position = defaultdict(list)
    for record in cells:
        cells_by_position[get_position(record)].append(record)

    def traverse(start):
        visited, frontier = {start["cell_id"]}, [start] if get_position(start) else []
        while frontier:
            neighbors = {
                neighbor["cell_id"]: neighbor
                for row, col in map(get_position, frontier)
                for row_offset, col_offset in ((0, 0), (0, 1), (0, -1), (1, 0), (-1, 0))
                for neighbor in cells_by_position.get(
                    (row + row_offset, col + col_offset), []
                )
                if neighbor["cell_id"] not in visited
            }
            visited.update(neighbors)
            yield (frontier := list(neighbors.values()))

    return traverse


def reference_patches(cells: list[dict]) -> list[tuple]:
    cells_by_class = defaultdict(list)
    for record in sorted(cells, key=lambda record: record["cell_id"]):
        if present_classes := [
            name for name in COVER_CLASSES if (record.get(name) or 0) > 0
        ]:
            cells_by_class[max(present_classes, key=record.get)].append(record)
    patches, visited = [], set()
    for name, members in cells_by_class.items():
        traverse = make_bfs_traversal(members)
        for record in members:
            if record["cell_id"] not in visited:
                patch = [
                    record,
                    *(other for frontier in traverse(record) for other in frontier),
                ]
                visited.update(other["cell_id"] for other in patch)
                patches.append(
                    (record["cell_id"], name, len(patch), sum(c[name] for c in patch))
                )
    return sorted(patches)


def reference_subregions(cells: list[dict]) -> list[tuple]:
    traverse = make_bfs_traversal(cells)

    def get_ids(record):
        return record["region_id"], record["basin_id"]

    def find_nearest_subregion(start):
        for hops, frontier in enumerate(traverse(start), start=1):
            if candidates := [
                get_ids(other) for other in frontier if None not in get_ids(other)
            ]:
                return start["cell_id"], *min(candidates), hops
        return start["cell_id"], None, None, None

    return sorted(
        find_nearest_subregion(record) for record in cells if None in get_ids(record)
    )


def serpentine_path(half_height: int, half_width: int) -> list[tuple[int, int]]:
    """Return the (row, col) positions of a serpentine path across the origin."""
    path = []
    for turn, row in enumerate(range(-half_height, half_height, 2)):
        cols = list(range(-half_width, half_width))[:: -1 if turn % 2 else 1]
        path += [(row, col) for col in cols] + [(row + 1, cols[-1])]
    return path


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_patches_and_recovered_subregions_match_brute_force(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    cells = run_sql(input_dir, "SELECT * FROM observed_cover").to_pylist()
    assert collect_sorted_tuples(
        grid.cover_patches(spark, input_dir)
    ) == reference_patches(cells)
    assert collect_sorted_tuples(
        grid.recover_cell_subregions(spark, input_dir)
    ) == reference_subregions(cells)


def test_shares_include_recovered_cells(spark, odd_dir, tmp_path):
    cells = run_sql(odd_dir, "SELECT * FROM observed_cover").to_pylist()
    recovered_ids = {
        cell_id: {"region_id": region, "basin_id": basin}
        for cell_id, region, basin, _ in reference_subregions(cells)
    }
    save_table(
        tmp_path,
        "observed_cover",
        [record | recovered_ids.get(record["cell_id"], {}) for record in cells],
    )
    assert_same_rows(
        grid.recovered_fractions_basin(spark, odd_dir).toArrow(),
        run_sql(tmp_path, splitting_sql.OBSERVED_FRACTIONS_BASIN),
    )


def test_patch_is_merged_across_many_tiles(spark):
    rng = random.Random(3)
    path = set(serpentine_path(40, 40))
    positions = [(row, col) for row in range(-42, 42) for col in range(-42, 42)]
    rng.shuffle(positions)
    cells = [
        cell(
            2**60 + index,
            *position,
            **{"snow" if position in path else background_class: 0.5},
        )
        for index, (position, background_class) in enumerate(
            zip(positions, rng.choices(["water", "forest"], k=len(positions)))
        )
    ]
    patches = collect_sorted_tuples(
        cover_patches(table(spark, "observed_cover", cells), tile_bits=2)
    )
    assert patches == reference_patches(cells)
    assert [count for _, name, count, _ in patches if name == "snow"] == [len(path)]


def test_subregion_search_crosses_tiles_and_breaks_ties_by_lowest_id(spark):
    path = serpentine_path(3, 5)
    cells = [cell(cell_id, *position) for cell_id, position in enumerate(path)]
    cells[0] |= {"region_id": 2**60 + 1, "basin_id": 1}
    cells[-1] |= {"region_id": 2**60, "basin_id": 9}
    cells += [
        cell(100, *path[0], region_id=5),
        cell(101, 500, 500),
        cell(102, 500, 501),
    ]
    recovered = collect_sorted_tuples(
        recover_subregions(table(spark, "observed_cover", cells), tile_bits=2)
    )
    assert recovered == reference_subregions(cells)
    assert (len(path) // 2, 2**60, 9, len(path) // 2) in recovered


def test_recovery_iteration_writes_only_updated_tiles(spark, monkeypatch):
    known_ids = {"region_id": 1, "basin_id": 1}
    cells = [cell(0, 0, 0, **known_ids), *(cell(col, 0, col) for col in range(1, 12))]
    for row in range(100, 300, 4):
        cells += [cell(row, row, 0, **known_ids), cell(row + 1, row, 1)]
    written_counts = []
    original_add = LayeredStagingTable.add

    def counting_add(self, df):
        original_add(self, df)
        written_counts.append(self.newest.count())

    monkeypatch.setattr(LayeredStagingTable, "add", counting_add)
    recovered = collect_sorted_tuples(
        recover_subregions(table(spark, "observed_cover", cells), tile_bits=2)
    )
    assert recovered == reference_subregions(cells)
    assert written_counts == [11 + 50, 4, 4]


def test_samples_have_exact_size_and_bounded_error(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    exact = run_sql(input_dir, grid_sql.MEAN_COVER_SHARES).to_pylist()
    sampled = {
        row[:2]: row for row in grid.sampled_cover_shares(spark, input_dir).collect()
    }
    assert len(sampled) == len(exact)
    for expected in exact:
        row, count = (
            sampled[expected["region_id"], expected["cover_class"]],
            expected["cell_count"],
        )
        assert row.cell_count == count
        assert row.sample_count == min(count, max(100, math.ceil(count / 10)))
        assert abs(row.mean_share - expected["mean_share"]) <= 2.5 / math.sqrt(
            row.sample_count
        )


def test_sampling_ignores_row_order_and_full_sample_is_exact(spark, odd_dir):
    observed = load_table(spark, odd_dir, "observed_cover")
    assert_same_rows(
        estimate_shares_from_sample(observed.repartition(5), at_least=7).toArrow(),
        estimate_shares_from_sample(observed, at_least=7).toArrow(),
    )
    assert_same_rows(
        estimate_shares_from_sample(observed, at_least=1000)
        .drop("sample_count")
        .toArrow(),
        run_sql(odd_dir, grid_sql.MEAN_COVER_SHARES),
    )


def test_zone_allocations_and_unallocated_rows_sum_to_input_total(
    spark, odd_dir, tmp_path
):
    def sum_area(df):
        return df.selectExpr("sum(nanvl(`2050`, 0D))").first()[0]

    by_zone = projections.basin_to_aez_projection(spark, odd_dir, str(tmp_path))
    unallocated = spark.read.parquet(str(tmp_path / "unspread"))
    assert set(collect_sorted_tuples(unallocated, "reason")) == {
        ("no_landclass",),
        ("no_zone_weights",),
    }
    expected = sum_area(load_projected_by_metric(spark, odd_dir, "basin_id"))
    assert sum_area(by_zone) + sum_area(unallocated) == pytest.approx(expected)
