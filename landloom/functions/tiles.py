"""Array functions that run inside a task on the positions of one grid tile.

Spark reduces cells to distinct positions and groups them by tile, which bounds the input size.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

UNREACHED = np.iinfo(np.int32).max

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_neighbour_table(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Return each position's four neighbour indices, using its own index for missing ones."""
    table = np.repeat(np.arange(len(rows))[:, None], 4, axis=1)
    for side, (fixed_axis, scan_axis) in ((0, (rows, cols)), (2, (cols, rows))):
        order = np.lexsort((scan_axis, fixed_axis))
        adjacent = (np.diff(fixed_axis[order]) == 0) & (np.diff(scan_axis[order]) == 1)
        first = order[:-1][adjacent]
        second = order[1:][adjacent]
        table[first, side], table[second, side + 1] = second, first
    return table


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label connected components from 0, using hooking and pointer jumping."""
    root = np.arange(len(adjacency))
    src = np.repeat(root, adjacency.shape[1])
    dst = adjacency.ravel()
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    return np.unique(root, return_inverse=True)[1]


def _with_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    arrays = [columns.get(name, table[name]) for name in table.column_names]
    return pa.Table.from_arrays(arrays, schema=table.schema)


def merge_patches(fragments: pa.Table, tile_bits: int | None) -> pa.Table:
    """Merge the fragments of one class and tile that are adjacent or share a ``patch_id``.

    An interior patch is returned as one row with ``is_open`` false. A patch that reaches the tile's
    edge is returned as its edge positions, one of which holds its totals. ``tile_bits`` is None for
    a tile with no neighbouring tiles.
    """
    rows, cols, ids = (
        fragments[name].to_numpy() for name in ("grid_row", "grid_col", "patch_id")
    )
    _, first_with_id, id_rank = np.unique(ids, return_index=True, return_inverse=True)
    adjacency = np.column_stack(
        [_build_neighbour_table(rows, cols), first_with_id[id_rank]]
    )
    labels = _label_components(adjacency)

    on_edge = np.zeros(len(fragments), dtype=bool)
    if tile_bits is not None:
        max_offset = 2**tile_bits - 1
        on_edge = np.isin(rows & max_offset, (0, max_offset)) | np.isin(
            cols & max_offset, (0, max_offset)
        )

    edges_first = np.lexsort((~on_edge, labels))
    starts = np.flatnonzero(np.diff(labels[edges_first], prepend=-1))
    representatives = edges_first[starts]

    def sum_by_patch(name: str) -> np.ndarray:
        values = fragments[name].to_numpy()
        totals = np.zeros_like(values)
        totals[representatives] = np.add.reduceat(values[edges_first], starts)
        return totals

    merged = _with_columns(
        fragments,
        patch_id=np.minimum.reduceat(ids[edges_first], starts)[labels],
        cell_count=sum_by_patch("cell_count"),
        area_km2=sum_by_patch("area_km2"),
        is_open=on_edge,
    )
    return merged.take(np.union1d(representatives, np.flatnonzero(on_edge)))


def spread_subregions(gaps: pa.Table) -> pa.Table:
    """Propagate the minimum ``(hops, region_id, basin_id)`` to each reachable tile position."""
    ids = np.column_stack([gaps["region_id"].to_numpy(), gaps["basin_id"].to_numpy()])
    subregions, rank = np.unique(ids, axis=0, return_inverse=True)
    hop_cost = len(subregions)
    hops = gaps["hops"].to_numpy().astype(np.int64)
    cost = hops * hop_cost + rank.ravel()
    neighbours = _build_neighbour_table(
        gaps["grid_row"].to_numpy(), gaps["grid_col"].to_numpy()
    )

    frontier = np.flatnonzero(hops != UNREACHED)
    while frontier.size:
        targets = neighbours[frontier].ravel()
        new_costs = np.repeat(cost[frontier] + hop_cost, 4)
        improved = new_costs < cost[targets]
        np.minimum.at(cost, targets[improved], new_costs[improved])
        frontier = np.unique(targets[improved])

    hops, rank = np.divmod(cost, hop_cost)
    region_id, basin_id = subregions[rank].T
    return _with_columns(gaps, hops=hops, region_id=region_id, basin_id=basin_id)
