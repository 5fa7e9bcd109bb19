"""Queries that compute observed shares and use them to split projected land classes."""

from pyspark.sql import DataFrame, SparkSession

from landloom.distributed.staging import checkpoint_dataframe, make_staging_path
from landloom.functions.years import get_year_column_names
from landloom.jobs import split as jobs
from landloom.operators import split
from landloom.operators.extraction import extract_land
from landloom.plans.inputs import (
    BARREN,
    BARREN_CLASSES,
    RANGELAND,
    RANGELAND_CLASSES,
    load_lookups,
    load_projected_by_metric,
)
from landloom.schema import MID_YEAR, MODEL_YEARS, SUBREGION
from landloom.sources.outputs import write_table
from landloom.sources.tables import load_projected, load_table, table_path


def observed_fractions_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute snow and sparse shares of their combined area, per region and basin."""
    return jobs.fractions(
        spark, table_path(data_dir, "observed_cover"), "basin_id", BARREN_CLASSES
    )


def observed_fractions_aez(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grass, shrub and sparse shares of their combined area, per region and zone."""
    observed_path = table_path(data_dir, "observed_cover")
    return jobs.fractions(spark, observed_path, "aez_id", RANGELAND_CLASSES)


def split_landclass_basin(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split barren land into snow and sparse land in the basin projections."""
    output = output or make_staging_path(spark, "split_landclass_basin")
    observed_path = table_path(data_dir, "observed_cover")
    projected = load_projected_by_metric(spark, data_dir, "basin_id")
    return jobs.split(
        spark,
        observed_path,
        projected,
        BARREN,
        BARREN_CLASSES,
        "basin_id",
        MODEL_YEARS,
        output,
    )


def split_landclass_aez(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split rangeland into three classes in the zone projections, scaling only through 2050."""
    output = output or make_staging_path(spark, "split_landclass_aez")
    observed_path = table_path(data_dir, "observed_cover")
    projected = load_projected_by_metric(spark, data_dir, "aez_id")
    years = [year for year in MODEL_YEARS if year <= MID_YEAR]
    return jobs.split(
        spark,
        observed_path,
        projected,
        RANGELAND,
        RANGELAND_CLASSES,
        "aez_id",
        years,
        output,
    )


def extract_then_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the downscaling model's input: extract raw allocations, stage as CSV, then split."""
    output = output or make_staging_path(spark, "extract_then_split")
    tables = ("allocations", "region_lookup", "basin_lookup", "observed_cover")
    input_paths = (table_path(data_dir, name) for name in tables)
    return jobs.extract_then_split(
        spark, *input_paths, BARREN, BARREN_CLASSES, output, keep_empty_years=True
    )


def split_landclass_per_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract, split and write the downscaling model's input separately for each run."""
    output = output or make_staging_path(spark, "split_landclass_per_run")
    allocations = load_table(spark, data_dir, "allocations")
    projected = checkpoint_dataframe(
        extract_land(allocations, load_lookups(spark, data_dir), by=["scenario"])
    )
    observed_path = table_path(data_dir, "observed_cover")
    return jobs.split(
        spark, observed_path, projected, BARREN, BARREN_CLASSES, output=output
    )


def split_by_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split every class listed in the rules table, in both basin and zone projections."""
    output = output or make_staging_path(spark, "split_by_rules")
    split_df = split.split_by_rules(
        load_projected(spark, data_dir),
        load_table(spark, data_dir, "observed_cover"),
        load_table(spark, data_dir, "split_rules"),
    )
    return write_table(split_df, f"{output}/split")


def split_conserving_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split barren land, conserving area by falling back to coarser shares if a basin has none."""
    projected = load_projected_by_metric(spark, data_dir, "basin_id")
    observed = load_table(spark, data_dir, "observed_cover")
    keys = ["row_id", "scenario", *SUBREGION, "landclass"]
    return split.split_conserving_area(
        projected, observed, BARREN, BARREN_CLASSES
    ).select(*keys, "share_source", "share", *get_year_column_names(MODEL_YEARS))
