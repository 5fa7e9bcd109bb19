"""Queries on land use and land use change within each run."""

from pyspark.sql import DataFrame, SparkSession

from landloom.operators import land_change
from landloom.plans.inputs import load_series
from landloom.schema import BASE_YEAR, END_YEAR
from landloom.sources.tables import load_table


def irrigation_management_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute irrigated and high-management shares per crop, which extraction aggregates away."""
    return land_change.compute_management_shares(load_series(spark, data_dir))


def land_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each class's total area and land share to region, whole-basin and world levels."""
    return land_change.land_rollup(load_series(spark, data_dir))


def land_change_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's area change from one model year to the next, per subregion."""
    return land_change.compute_change_by_step(load_series(spark, data_dir))


def land_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate class-to-class transitions in each run from net area changes in subregions."""
    return land_change.land_transitions(load_series(spark, data_dir))


def top_forest_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top three basins by forest loss over the century."""
    series = load_series(spark, data_dir, [BASE_YEAR, END_YEAR])
    return land_change.top_forest_loss(series, load_table(spark, data_dir, "class_map"))
