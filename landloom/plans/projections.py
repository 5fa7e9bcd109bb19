"""Queries that transform the archived projections and the model runs."""

from pyspark.sql import DataFrame, SparkSession

from landloom.distributed.staging import make_staging_path
from landloom.operators import projections
from landloom.operators.harmonisation import harmonise
from landloom.plans.inputs import load_projected_by_metric, load_series
from landloom.sources.outputs import write_table
from landloom.sources.tables import load_projected, load_table


def projected_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the archived wide tables to one row per year, dropping missing values."""
    return projections.to_long(load_projected(spark, data_dir))


def reclassify_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the model's land classes into the observed cover classes, in wide format."""
    class_map = load_table(spark, data_dir, "class_map")
    return projections.reclassify(load_projected(spark, data_dir), class_map)


def basin_to_aez_projection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Allocate basin projections to agro-ecological zones, writing unallocated rows separately."""
    output = output or make_staging_path(spark, "basin_to_aez_projection")
    allocated, unallocated = projections.allocate_basins_to_zones(
        load_projected_by_metric(spark, data_dir, "basin_id"),
        load_table(spark, data_dir, "observed_cover"),
    )
    write_table(unallocated, f"{output}/unspread")
    return allocated


def interpolate_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate five-year projections to yearly values for models with an annual time step."""
    return projections.interpolate_annual(load_projected(spark, data_dir))


def harmonise_to_observed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Harmonise each run to start from the observed shares per subregion, and write the result."""
    output = output or make_staging_path(spark, "harmonise_to_observed")
    class_map, observed = (
        load_table(spark, data_dir, n) for n in ("class_map", "observed_cover")
    )
    harmonised = harmonise(load_series(spark, data_dir), class_map, observed)
    return write_table(harmonised, f"{output}/harmonised")
