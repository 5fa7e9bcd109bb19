"""Summarise observed cover by aggregating to a coarser grid or by random sampling."""

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from landloom.distributed.joins import join_dimension
from landloom.functions.areas import (
    build_class_columns,
    positive,
    row_total,
    stack_classes,
)
from landloom.functions.grid import block_index
from landloom.operators.shares import class_sums
from landloom.schema import COVER_CLASSES, METRICS

# For sampling, each region's cells are counted in 2**12 ordered hash buckets.
_SLOT_BITS = 12

# Cap on each area, so that a row's total cannot overflow to infinity.
_MAX_AREA = sys.float_info.max / (2 * len(COVER_CLASSES))


def coarsen_grid(observed: DataFrame, blocks_per_degree: int = 20) -> DataFrame:
    """Aggregate cells into grid blocks, split at subregion boundaries to preserve subregion totals."""
    return observed.groupBy(
        block_index("latitude", 90, blocks_per_degree).alias("block_row"),
        block_index("longitude", 180, blocks_per_degree).alias("block_col"),
        "region_id",
        *METRICS,
    ).agg(count("*").alias("cell_count"), *class_sums(["cell_km2", *COVER_CLASSES]))


def compute_cell_shares(observed: DataFrame) -> DataFrame:
    """Compute each class's share of a cell's positive area, dropping cells with no positive area.

    Classes with infinite area in the same cell get equal shares.
    """
    capped_areas = {
        name: least(positive(name), lit(_MAX_AREA)) for name in COVER_CLASSES
    }
    return (
        observed.withColumns(capped_areas)
        .withColumn("total", row_total(COVER_CLASSES))
        .filter("total > 0")
        .select("cell_id", "region_id", *build_class_columns("{name} / total"))
    )


def estimate_shares_from_sample(
    observed: DataFrame, downsample_factor: int = 10, at_least: int = 100, seed: int = 0
) -> DataFrame:
    """Estimate each region's mean cover shares from an exact-size uniform sample without replacement.

    The sample takes the first cells ordered by a hash of ``cell_id``, so it does not depend on row
    order or partitioning. A histogram of the hashes locates the bucket containing the sample's
    cutoff, and only the cells in that bucket are ranked.
    """
    cells = (
        compute_cell_shares(observed.filter("region_id IS NOT NULL"))
        .withColumn("draw", xxhash64(lit(seed), "cell_id"))
        .withColumn("slot", shiftright("draw", 64 - _SLOT_BITS))
    )
    region_window = Window.partitionBy("region_id")
    target_size = greatest(ceil(col("cell_count") / downsample_factor), lit(at_least))
    cutoff_buckets = (
        cells.groupBy("region_id", col("slot").alias("last_slot"))
        .count()
        .withColumn("cell_count", F.sum("count").over(region_window))
        .withColumn("sample_count", least(target_size, "cell_count"))
        .withColumn(
            "drawn",
            F.sum("count").over(region_window.orderBy("last_slot")) - col("count"),
        )
        .withColumn("still_needed", col("sample_count") - col("drawn"))
        .filter("still_needed BETWEEN 1 AND count")
    )
    cells = join_dimension(cells, cutoff_buckets, ["region_id"])
    cutoff_bucket_sample = (
        cells.filter("slot = last_slot")
        .withColumn("rank", row_number().over(region_window.orderBy("draw", "cell_id")))
        .filter("rank <= still_needed")
        .drop("rank")
    )
    return (
        cells.filter("slot < last_slot")
        .unionByName(cutoff_bucket_sample)
        .groupBy("region_id", "cell_count")
        .agg(count("*").alias("sample_count"), *build_class_columns("avg({name})"))
        .select(
            "region_id",
            "cell_count",
            "sample_count",
            stack_classes(mean_share="{name}"),
        )
        .select("region_id", "cover_class", "cell_count", "sample_count", "mean_share")
    )
