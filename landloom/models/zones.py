"""Predict a cell's agro-ecological zone from the zones of neighbouring cells.

Zones are contiguous, so the prediction is a plurality vote over the cell's 3x3 neighbourhood. If
that has no labelled cell, it falls back to increasingly large grid blocks, then the region, then
all cells. The model is a table of vote counts and prediction is a join, so both are distributed.
"""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from landloom.distributed.joins import Dimension
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.grid import with_position

# Block sizes in fallback order. Each block is 2**bits grid positions wide.
_BLOCK_BITS = (2, 4, 7)
_REGION_LEVEL = len(_BLOCK_BITS) + 1
_SPATIAL_BUCKET_KEY = ("level", "box_row", "box_col")


def _positions(offsets: Iterable[tuple[int, int]]) -> list[str]:
    return [
        f"0, grid_row + {row_offset}, grid_col + {col_offset}"
        for row_offset, col_offset in offsets
    ]


def _spatial_bucket_exprs() -> list[str]:
    block_exprs = [
        f"{level}, shiftright(grid_row, {bits}), shiftright(grid_col, {bits})"
        for level, bits in enumerate(_BLOCK_BITS, start=1)
    ]
    return [
        *block_exprs,
        f"{_REGION_LEVEL}, coalesce(region_id, 0L), bigint(region_id IS NULL)",
    ]


def _explode_to_buckets(
    cells: DataFrame, bucket_exprs: list[str], select_expr: str
) -> DataFrame:
    """Return one row per cell and spatial bucket. Off-grid cells get only their region's bucket."""
    generator = f"stack({len(bucket_exprs)}, {', '.join(bucket_exprs)}) AS ({', '.join(_SPATIAL_BUCKET_KEY)})"
    return (
        with_position(cells)
        .selectExpr(select_expr, generator)
        .filter("box_row IS NOT NULL")
    )


def count_votes(training: DataFrame) -> DataFrame:
    """Build the model by counting training cells per zone in each grid position, block and region."""
    bucket_exprs = _positions([(0, 0)]) + _spatial_bucket_exprs()
    return (
        _explode_to_buckets(
            training.filter("aez_id IS NOT NULL"), bucket_exprs, "aez_id AS zone"
        )
        .groupBy(*_SPATIAL_BUCKET_KEY, "zone")
        .agg(count("*").alias("votes"))
    )


def predict_zones(votes: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each cell's input ``aez_id`` and ``predicted_aez_id``, breaking ties by lowest zone."""
    votes = checkpoint_dataframe(votes)
    top_zone = min_by("zone", struct("level", -col("votes"), "zone"))

    def select_top_zone(matched_votes: DataFrame, *keys: str) -> DataFrame:
        totals = matched_votes.groupBy(*keys, "level", "zone").agg(
            F.sum("votes").alias("votes")
        )
        return totals.groupBy(*keys).agg(top_zone.alias("zone"))

    def predict(
        query_cells: DataFrame,
        bucket_exprs: list[str],
        level_filter: str,
        output_col: str,
    ) -> DataFrame:
        model = Dimension.of_stored(votes.filter(level_filter))
        matched_votes = model.join_onto(
            _explode_to_buckets(query_cells, bucket_exprs, "cell_id"),
            _SPATIAL_BUCKET_KEY,
        )
        return select_top_zone(matched_votes, "cell_id").withColumnRenamed(
            "zone", output_col
        )

    cells = cells.select("cell_id", "aez_id", "region_id", "latitude", "longitude")
    neighbour_zones = predict(
        cells, _positions(product((-1, 0, 1), repeat=2)), "level = 0", "nearby"
    )
    cells = checkpoint_dataframe(cells.join(neighbour_zones, "cell_id", "left"))
    fallback_zones = predict(
        cells.filter("nearby IS NULL"), _spatial_bucket_exprs(), "level > 0", "wider"
    )
    most_common_zone = (
        select_top_zone(votes.filter(col("level") == _REGION_LEVEL)).first().zone
    )
    prediction = coalesce("nearby", "wider", lit(most_common_zone))
    return cells.join(fallback_zones, "cell_id", "left").select(
        "cell_id", "aez_id", prediction.alias("predicted_aez_id")
    )
