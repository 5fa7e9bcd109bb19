"""Queries on the cells of the observed grid."""

from pyspark.sql import DataFrame, SparkSession

from landloom.distributed.staging import checkpoint_dataframe, make_staging_path
from landloom.operators import cover_summaries, downscaling, patches, recovery, shares
from landloom.plans.inputs import BARREN_CLASSES, load_series
from landloom.schema import MID_YEAR
from landloom.sources.csv_files import write_csv
from landloom.sources.tables import load_table


def downscale_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downscale the 2050 ensemble mean areas to the cells where each class is observed."""
    return downscaling.downscale_to_cells(
        load_series(spark, data_dir, [MID_YEAR]),
        load_table(spark, data_dir, "class_map"),
        load_table(spark, data_dir, "observed_cover"),
        MID_YEAR,
    )


def balance_cells_to_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively fit the observed grid to the ensemble's 2050 shares, preserving cell areas."""
    return downscaling.balance_cells(
        load_series(spark, data_dir, [MID_YEAR], by=()),
        load_table(spark, data_dir, "class_map"),
        load_table(spark, data_dir, "observed_cover"),
        MID_YEAR,
    )


def coarsen_observed_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate observed cover to a 0.05 degree grid and write a CSV the class split can read."""
    output = output or make_staging_path(spark, "coarsen_observed_grid")
    observed = load_table(spark, data_dir, "observed_cover")
    coarse_grid = checkpoint_dataframe(cover_summaries.coarsen_grid(observed))
    write_csv(coarse_grid, f"{output}/observed")
    return coarse_grid


def sampled_cover_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's cover shares from a 10% random sample of its cells."""
    return cover_summaries.estimate_shares_from_sample(
        load_table(spark, data_dir, "observed_cover")
    )


def recover_cell_subregions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute subregions for cells missing a region or basin id from the nearest cell with both."""
    return recovery.recover_subregions(load_table(spark, data_dir, "observed_cover"))


def recovered_fractions_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute snow and sparse shares per basin, including cells with an imputed subregion."""
    cells = recovery.with_recovered_subregions(
        load_table(spark, data_dir, "observed_cover")
    )
    return shares.observed_fractions(cells, BARREN_CLASSES, "basin_id")


def cover_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous patches of each dominant cover class to measure fragmentation."""
    return patches.cover_patches(load_table(spark, data_dir, "observed_cover"))
