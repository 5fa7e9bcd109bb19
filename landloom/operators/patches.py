"""Find contiguous patches (connected components) of each dominant cover class.

Patches are first found within small grid tiles. Only those that touch a tile's edge stay open;
they are reduced to their edge positions and merged in progressively larger tiles. Regardless of
patch size, a task therefore holds at most one tile's positions or, at later levels, the sub-tile
boundaries within one tile. Three levels cover the globe regardless of patch shape.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, greatest, least, when

from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.areas import cover_areas, dominant_class
from landloom.functions.columns import prevent_pushdown
from landloom.functions.grid import POSITION_COLUMNS, tile, with_position
from landloom.functions.tiles import merge_patches

PATCH_COLUMNS = ("patch_id", "cover_class", "cell_count", "area_km2")

# Tile width grows by a factor of 2**4 at each level.
_GROWTH_BITS = 4


def cover_patches(observed: DataFrame, tile_bits: int = 8) -> DataFrame:
    """Return one row per patch with its lowest cell id, class, cell count and area of that class.

    Cells are connected if they share a position or a side, regardless of borders. Cells without a
    positive area are excluded, and a cell without finite coordinates forms its own patch.
    """
    fragments = checkpoint_dataframe(_build_initial_patches(observed))
    closed_patches = [fragments.filter(~col("is_open"))]
    fragments = fragments.filter("is_open")

    min_coord, max_coord = fragments.agg(
        F.min(least(*POSITION_COLUMNS)), F.max(greatest(*POSITION_COLUMNS))
    ).first()
    if min_coord is not None:
        fragments = fragments.withColumns(
            {name: col(name) - min_coord for name in POSITION_COLUMNS}
        )
        for bits in range(
            tile_bits, (max_coord - min_coord).bit_length(), _GROWTH_BITS
        ):
            merged = checkpoint_dataframe(_merge_within_tiles(fragments, bits))
            closed_patches.append(merged.filter(~col("is_open")))
            fragments = merged.filter("is_open")
        closed_patches.append(_merge_within_tiles(fragments, None))
    return reduce(
        DataFrame.unionByName, (df.select(*PATCH_COLUMNS) for df in closed_patches)
    )


def _build_initial_patches(observed: DataFrame) -> DataFrame:
    cells = (
        with_position(observed)
        .withColumn("areas", prevent_pushdown(cover_areas()))
        .withColumn("cover_class", dominant_class(col("areas")))
        .filter("cover_class IS NOT NULL")
    )
    isolated_cell_id = when(col("grid_row").isNull(), col("cell_id")).alias("lone_cell")
    return (
        cells.groupBy("cover_class", *POSITION_COLUMNS, isolated_cell_id)
        .agg(
            F.min("cell_id").alias("patch_id"),
            count("*").alias("cell_count"),
            F.sum(array_max("areas")).alias("area_km2"),
        )
        .withColumn("is_open", col("lone_cell").isNull())
        .drop("lone_cell")
    )


def _merge_within_tiles(fragments: DataFrame, tile_bits: int | None) -> DataFrame:
    tiles = fragments.groupBy(
        "cover_class", *(() if tile_bits is None else tile(tile_bits))
    )
    return tiles.applyInArrow(
        lambda table: merge_patches(table, tile_bits), fragments.schema
    )
