"""Queries for individual extraction stages, used to trace rows and areas through the pipeline.

Each query applies the same operator as the full extraction and returns that stage's output.
"""

from pyspark.sql import DataFrame, SparkSession

from landloom.distributed.ranking import number_rows
from landloom.distributed.staging import make_staging_path
from landloom.functions.years import unpivot_years
from landloom.jobs.extract import extract
from landloom.operators import extraction, lookups
from landloom.plans.extraction import CATCHMENT_FIELDS
from landloom.plans.inputs import load_lookups
from landloom.schema import ALLOCATION_KEY, MODEL_YEARS, PROJECTED_KEY, SUBREGION
from landloom.sources import readers
from landloom.sources.tables import load_table, table_path


def scan_land_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the model's export, applying the extraction's column names and types."""
    return readers.read_allocations(spark, table_path(data_dir, "allocations"))


def scan_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the region lookup's names, ids and line numbers."""
    return readers.read_region_lookup(spark, table_path(data_dir, "region_lookup"))


def scan_basin_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the basin lookup's names, ids and line numbers, dropping its other columns."""
    return readers.read_basin_lookup(spark, table_path(data_dir, "basin_lookup"))


def dedupe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the basin lookup by name, keeping the id from the last occurrence."""
    return lookups.dedupe_lookup(
        scan_basin_lookup(spark, data_dir), "glu_name", "basin_id"
    )


def filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the allocations to the model years."""
    return extraction.filter_years(scan_land_allocation(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the run and unit columns, which the extraction aggregates over."""
    return extraction.drop_columns(scan_land_allocation(spark, data_dir))


def decode_landclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each allocation's base class, which spans two tokens for tubers and biomass crops."""
    return _load_decoded_allocations(spark, data_dir).select(
        *ALLOCATION_KEY, "base_class"
    )


def decode_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each allocation's basin name from the token after its class."""
    return _load_decoded_allocations(spark, data_dir).select(
        *ALLOCATION_KEY, "glu_name"
    )


def decode_water_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each allocation's water use: irrigated, rainfed or neither."""
    return _load_decoded_allocations(spark, data_dir).select(
        *ALLOCATION_KEY, "water_use"
    )


def append_water_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allocation's land class with its water use suffix, such as ``Corn_IRR``."""
    return _load_decoded_allocations(spark, data_dir).select(
        *ALLOCATION_KEY, "landclass"
    )


def join_region_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join region ids onto the allocations, leaving unmatched ids null."""
    allocations = scan_land_allocation(spark, data_dir)
    joined = lookups.join_region_id(allocations, scan_region_lookup(spark, data_dir))
    return joined.select(*ALLOCATION_KEY, "region_id")


def join_basin_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join basin ids onto the allocations, leaving unmatched ids null."""
    joined = lookups.join_basin_id(
        _load_decoded_allocations(spark, data_dir), scan_basin_lookup(spark, data_dir)
    )
    return joined.select(*ALLOCATION_KEY, "glu_name", "metric_id")


def drop_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop allocations that are missing a region id or a basin id."""
    resolved = extraction.resolve_subregion_ids(
        scan_land_allocation(spark, data_dir), load_lookups(spark, data_dir)
    )
    return extraction.drop_unmapped(resolved).select(
        *ALLOCATION_KEY, *SUBREGION, "value"
    )


def sum_management(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum area across management levels for each region, basin, class and year present."""
    raw_series = extraction.build_raw_series(
        scan_land_allocation(spark, data_dir), MODEL_YEARS
    )
    resolved = extraction.resolve_subregion_ids(
        raw_series, load_lookups(spark, data_dir)
    )
    mapped = extraction.drop_unmapped(resolved).withColumnRenamed(
        "region", "region_name"
    )
    totals = extraction.sum_management(mapped, PROJECTED_KEY, MODEL_YEARS)
    return unpivot_years(totals, PROJECTED_KEY).filter("area IS NOT NULL")


def pivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot totals per region, basin and class into model year columns, filling gaps with 0."""
    allocations = load_table(spark, data_dir, "allocations")
    return extraction.extract_land(allocations, load_lookups(spark, data_dir))


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply custom names to the projected table's region and basin columns."""
    column_names = (CATCHMENT_FIELDS.region_name, CATCHMENT_FIELDS.basin_name)
    return extraction.rename_fields(pivot_years(spark, data_dir), *column_names)


def order_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``line_no`` row number to the projected table, ordered by its five key columns."""
    return number_rows(pivot_years(spark, data_dir), PROJECTED_KEY, "line_no")


def sink_projected_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the projected table as CSV and read it back with the downstream job's reader."""
    output = output or make_staging_path(spark, "sink_projected_csv")
    allocations_path = table_path(data_dir, "allocations")
    extract(
        spark,
        allocations_path,
        *load_lookups(spark, data_dir),
        output,
        keep_empty_years=True,
    )
    return readers.read_projected(spark, f"{output}/projected").drop(readers.FILE_ORDER)


def _load_decoded_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.decode_labels(scan_land_allocation(spark, data_dir))
