"""Queries that check input data quality and reconcile losses from the extraction and the split."""

from pyspark.sql import DataFrame, SparkSession

from landloom.operators import allocation_audits, cover_audits
from landloom.plans.inputs import (
    BARREN,
    BARREN_CLASSES,
    load_lookups,
    load_projected_by_metric,
    load_series,
)
from landloom.schema import BASE_YEAR
from landloom.sources.tables import load_projected, load_table


def extract_area_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's row count and area by extraction outcome: kept, or the drop reason."""
    return allocation_audits.extract_area_balance(
        load_table(spark, data_dir, "allocations"), load_lookups(spark, data_dir)
    )


def unmapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names that the extraction drops, with the affected area and a suggested correction."""
    return allocation_audits.unmapped_names(
        load_table(spark, data_dir, "allocations"), load_lookups(spark, data_dir)
    )


def repeated_allocation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate allocation keys, whose values the extraction would sum."""
    return allocation_audits.find_duplicate_keys(
        load_table(spark, data_dir, "allocations")
    )


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for runs that are unregistered, empty or truncated, or have gaps or mixed units."""
    return allocation_audits.run_completeness(
        load_table(spark, data_dir, "allocations"),
        load_table(spark, data_dir, "model_runs"),
    )


def land_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a subregion's total land area drifts within a run."""
    return allocation_audits.land_total_drift(load_series(spark, data_dir))


def observed_cover_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed cells with data quality issues that would bias the shares."""
    return cover_audits.find_cover_faults(load_table(spark, data_dir, "observed_cover"))


def subregion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the subregions used in projections with those that have observed cells."""
    observed = load_table(spark, data_dir, "observed_cover")
    projected = load_projected(spark, data_dir)
    return cover_audits.subregion_coverage(projected, observed, BARREN_CLASSES)


def split_area_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the barren area retained by the split and the area lost for lack of observations."""
    observed = load_table(spark, data_dir, "observed_cover")
    projected = load_projected(spark, data_dir)
    return cover_audits.split_area_balance(projected, observed, BARREN, BARREN_CLASSES)


def split_versus_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the area an even split would misallocate, relative to a split by observed shares."""
    observed = load_table(spark, data_dir, "observed_cover")
    projected = load_projected_by_metric(spark, data_dir, "basin_id")
    return cover_audits.split_versus_even(projected, observed, BARREN, BARREN_CLASSES)


def base_year_cover_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare modelled 2010 land cover shares with observed shares in each subregion."""
    return cover_audits.compute_cover_gap(
        load_series(spark, data_dir, [BASE_YEAR], by=()),
        load_table(spark, data_dir, "class_map"),
        load_table(spark, data_dir, "observed_cover"),
        BASE_YEAR,
    )
