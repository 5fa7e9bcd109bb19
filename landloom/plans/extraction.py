"""Queries that extract the model's allocations."""

from pyspark.sql import DataFrame, SparkSession

from landloom.distributed.staging import make_staging_path
from landloom.functions.years import normalise_years, unpivot_years
from landloom.jobs.extract import extract, extract_runs, get_sort_columns
from landloom.operators import extraction, lookups, series
from landloom.plans.inputs import export_lookups, load_lookups
from landloom.sources.outputs import write_table
from landloom.sources.readers import LookupFields, read_allocations
from landloom.sources.tables import load_table, table_path

REQUESTED_YEARS = (2050, 2005, 2012, 2030, 2110)
CATCHMENT_FIELDS = LookupFields("zone_name", "zone_code", "catchment", "catchment_code")


def extract_land(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the projected table: a row per region, basin and class, a column per model year."""
    output = output or make_staging_path(spark, "extract_land")
    allocations = read_allocations(spark, table_path(data_dir, "allocations"))
    region_path, basin_path = export_lookups(spark, data_dir, output)
    return extract(
        spark, allocations, region_path, basin_path, output, keep_empty_years=True
    )


def extract_land_with_options(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: tuple[int, ...] = REQUESTED_YEARS,
    fields: LookupFields = CATCHMENT_FIELDS,
) -> DataFrame:
    """Extract with custom years and lookup column names, and return the result in long format.

    The written table has columns only for years present in at least one row after filtering.
    """
    output = output or make_staging_path(spark, "extract_land_with_options")
    years = normalise_years(years)
    allocations = read_allocations(spark, table_path(data_dir, "allocations"))
    region_path, basin_path = export_lookups(spark, data_dir, output, fields)
    projected = extract(
        spark, allocations, region_path, basin_path, output, years=years, fields=fields
    )
    return unpivot_years(projected, get_sort_columns(fields), years)


def extract_land_per_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one projected file per run. Rerunning with the same output path resumes the job."""
    output = output or make_staging_path(spark, "extract_land_per_run")
    allocations_path = table_path(data_dir, "allocations")
    return extract_runs(spark, allocations_path, *load_lookups(spark, data_dir), output)


def resolve_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup name to its id, reporting overridden and shared ids."""
    return lookups.resolve_lookups(load_lookups(spark, data_dir))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each label into its class, basin and water use, flagging invalid labels."""
    return extraction.build_label_catalogue(load_table(spark, data_dir, "allocations"))


def class_areas_long(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ensemble areas in thousand km2, with one row per run, subregion, class and year."""
    output = output or make_staging_path(spark, "class_areas_long")
    allocations = load_table(spark, data_dir, "allocations")
    areas = series.class_areas_long(allocations, load_lookups(spark, data_dir))
    return write_table(areas, f"{output}/class_areas")
