"""Queries that compare runs within the ensemble."""

from pyspark.sql import DataFrame, SparkSession

from landloom.operators import ensemble, lineage, nearest
from landloom.plans.inputs import load_series
from landloom.schema import BASE_YEAR, MID_YEAR
from landloom.sources.tables import load_table


def ensemble_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of each class's area across runs, per subregion and year."""
    return ensemble.ensemble_spread(load_series(spark, data_dir))


def outlier_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier areas among a study's runs, which indicate failed solutions or bad exports."""
    runs = load_table(spark, data_dir, "model_runs")
    return ensemble.outlier_areas(load_series(spark, data_dir), runs)


def delta_from_parent_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with its parent run, by region, class and year."""
    runs = load_table(spark, data_dir, "model_runs")
    return ensemble.compute_delta_from_parent(load_series(spark, data_dir), runs)


def parameter_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each run parameter affects each class's land share by 2050."""
    series = load_series(spark, data_dir, [BASE_YEAR, MID_YEAR])
    return ensemble.parameter_sensitivity(
        series, load_table(spark, data_dir, "model_runs")
    )


def nearest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's nearest neighbour in its study, to avoid downscaling redundant runs."""
    runs = load_table(spark, data_dir, "model_runs")
    return nearest.find_nearest_runs(load_series(spark, data_dir), runs)


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's lineage to its baseline, detecting missing parents and cycles."""
    return lineage.resolve_run_lineage(load_table(spark, data_dir, "model_runs"))


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each class's growth since 2010, for use as uncertainty bands."""
    return ensemble.estimate_growth_quantiles(load_series(spark, data_dir))


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of runs, labels and time series, to size an ensemble in advance."""
    return ensemble.estimate_distinct_counts(load_table(spark, data_dir, "allocations"))
