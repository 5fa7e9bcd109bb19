"""Impute missing subregion ids from the nearest identified cell.

This is a multi-source breadth-first search from all identified cells over the distinct positions
of the unidentified ones. Each grid tile is searched to completion within a task, and results are
then propagated across tile edges until convergence. The number of iterations depends on how many
tiles a path crosses, not on its length. Only tiles that improved are searched and written again.
Matches never get worse, so the minimum written for a position is its current match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from landloom.distributed.joins import join_dimension
from landloom.distributed.staging import LayeredStagingTable, checkpoint_dataframe
from landloom.functions.grid import (
    POSITION_COLUMNS,
    NEIGHBOUR_OFFSETS,
    explode_offset_positions,
    on_tile_edge,
    tile,
    with_position,
)
from landloom.functions.tiles import UNREACHED, spread_subregions

_MATCH_COLUMNS = ("hops", "region_id", "basin_id")


def recover_subregions(observed: DataFrame, tile_bits: int = 8) -> DataFrame:
    """Return the nearest identified cell's ids and ``hops`` for cells missing a region or basin.

    A hop connects cells that share a position or a side. Ties are broken by the lowest region,
    then the lowest basin. All three columns are null if no identified cell is reachable.
    """
    cells = with_position(observed)
    is_identified = expr("region_id IS NOT NULL AND basin_id IS NOT NULL")
    unidentified = cells.filter(~is_identified).select("cell_id", *POSITION_COLUMNS)

    initial_matches = _initialize_search(unidentified, cells.filter(is_identified))
    search_state = LayeredStagingTable(_search_tiles(initial_matches, tile_bits))
    while not (
        updates := checkpoint_dataframe(
            _find_cross_tile_updates(search_state, tile_bits)
        )
    ).isEmpty():
        search_state.add(
            _apply_cross_tile_updates(search_state.read(), updates, tile_bits)
        )

    best_matches = _select_best_per_position(
        search_state.read().filter(col("hops") != UNREACHED)
    )
    return join_dimension(unidentified, best_matches, POSITION_COLUMNS, "left").select(
        "cell_id", "region_id", "basin_id", "hops"
    )


def with_recovered_subregions(observed: DataFrame) -> DataFrame:
    """Update the observed cover with the ids from ``recover_subregions``, where available."""
    recovered = recover_subregions(observed).selectExpr(
        "cell_id", "region_id AS found_region_id", "basin_id AS found_basin_id"
    )
    id_cols = {
        name: coalesce(f"found_{name}", name) for name in ("region_id", "basin_id")
    }
    return (
        observed.join(recovered, "cell_id", "left")
        .withColumns(id_cols)
        .select(*observed.columns)
    )


def _match_struct(hops: Column) -> Column:
    return struct(hops.alias("hops"), "region_id", "basin_id")


def _select_best_per_position(matches: DataFrame) -> DataFrame:
    best = matches.groupBy(*POSITION_COLUMNS).agg(
        F.min(struct(*_MATCH_COLUMNS)).alias("best")
    )
    return best.select(*POSITION_COLUMNS, "best.*")


def _initialize_search(unidentified: DataFrame, identified: DataFrame) -> DataFrame:
    """Mark each unidentified position as one hop from an identified cell, or as unreached."""
    targets = unidentified.select(*POSITION_COLUMNS).dropna().distinct()
    sources = identified.select(*POSITION_COLUMNS, "region_id", "basin_id").distinct()
    neighbours = targets.select(
        struct(*POSITION_COLUMNS).alias("gap"),
        explode_offset_positions(((0, 0), *NEIGHBOUR_OFFSETS)),
    )
    return _select_best_per_position(
        neighbours.join(sources, list(POSITION_COLUMNS), "left")
        .selectExpr(
            "gap.*",
            f"if(region_id IS NULL, {UNREACHED}, 1) AS hops",
            "region_id",
            "basin_id",
        )
        .fillna(0, ["region_id", "basin_id"])
    )


def _search_tiles(matches: DataFrame, tile_bits: int) -> DataFrame:
    return matches.groupBy(*tile(tile_bits)).applyInArrow(
        spread_subregions, matches.schema
    )


def _find_cross_tile_updates(
    search_state: LayeredStagingTable, tile_bits: int
) -> DataFrame:
    """Propagate the latest tile-edge matches to their neighbours, keeping only improvements."""
    on_edge = on_tile_edge(tile_bits)
    candidates = search_state.newest.filter(
        on_edge & (col("hops") != UNREACHED)
    ).select(
        _match_struct(col("hops") + 1).alias("offer"),
        explode_offset_positions(NEIGHBOUR_OFFSETS),
    )
    edge_matches = _select_best_per_position(search_state.read().filter(on_edge))
    current = edge_matches.select(
        *POSITION_COLUMNS, _match_struct(col("hops")).alias("held")
    )
    return (
        candidates.join(current, list(POSITION_COLUMNS))
        .filter("offer < held")
        .select(*POSITION_COLUMNS, "offer.*")
    )


def _apply_cross_tile_updates(
    matches: DataFrame, updates: DataFrame, tile_bits: int
) -> DataFrame:
    """Apply ``updates`` and rerun the search, returning only the affected tiles."""
    affected_tiles = updates.select(*tile(tile_bits)).distinct()
    affected_matches = matches.select("*", *tile(tile_bits)).join(
        affected_tiles, affected_tiles.columns, "semi"
    )
    candidates = affected_matches.select(*matches.columns).unionByName(updates)
    return _search_tiles(_select_best_per_position(candidates), tile_bits)
