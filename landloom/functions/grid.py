"""Positions of cells on the latitude and longitude grid."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

CELLS_PER_DEGREE = 100
POSITION_COLUMNS = ("grid_row", "grid_col")

# Row and column offsets of the four edge-adjacent neighbours.
NEIGHBOUR_OFFSETS = ((-1, 0), (1, 0), (0, -1), (0, 1))

# Above this magnitude, a coordinate's grid index could overflow 64 bits.
_MAX_INDEXABLE_COORDINATE = 1e16


def with_position(cells_df: DataFrame) -> DataFrame:
    """Add ``grid_row`` and ``grid_col``. Both are null unless both coordinates are finite."""
    is_finite = greatest(F.abs("latitude"), F.abs("longitude")) < math.inf
    return cells_df.withColumns(
        {
            name: when(is_finite, _grid_index(col(coordinate)))
            for name, coordinate in zip(POSITION_COLUMNS, ("latitude", "longitude"))
        }
    )


def _grid_index(coordinate: Column) -> Column:
    """Convert a coordinate to a grid index, hashing values too large to index directly.

    Such doubles are widely spaced integers, so their indices only need to be distinct. Hashed
    indices are above the regular range and never adjacent to one another.
    """
    scaled = coordinate * CELLS_PER_DEGREE
    hashed_index = 2**61 + 4 * shiftrightunsigned(xxhash64(scaled), 6)
    return when(F.abs(coordinate) < _MAX_INDEXABLE_COORDINATE, floor(scaled)).otherwise(
        hashed_index
    )


def explode_offset_positions(offsets: tuple[tuple[int, int], ...]) -> Column:
    """Generate one row per offset with the shifted ``grid_row`` and ``grid_col``."""
    stack_args = ", ".join(
        f"grid_row + {d_row}, grid_col + {d_col}" for d_row, d_col in offsets
    )
    return expr(f"stack({len(offsets)}, {stack_args}) AS (grid_row, grid_col)")


def tile(tile_bits: int) -> list[Column]:
    """Return the row and column of a position's square tile, ``2 ** tile_bits`` positions wide."""
    return [
        shiftright(name, tile_bits).alias(f"tile_{name}") for name in POSITION_COLUMNS
    ]


def on_tile_edge(tile_bits: int) -> Column:
    """Check whether a position is on the boundary of its tile."""
    max_offset = 2**tile_bits - 1
    is_edge_row, is_edge_col = (
        col(name).bitwiseAND(max_offset).isin(0, max_offset)
        for name in POSITION_COLUMNS
    )
    return is_edge_row | is_edge_col


def block_index(coordinate: str, limit: int, blocks_per_degree: int) -> Column:
    """Return a coarse block index; null if the coordinate's magnitude is NaN or above ``limit``."""
    index = floor(col(coordinate) * blocks_per_degree).cast("int")
    return when(F.abs(coordinate) <= limit, index)
