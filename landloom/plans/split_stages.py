"""Individual stages of the barren land split, for debugging share and area values.

Each query uses the same operator as the full split and returns its intermediate result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from landloom.distributed.ranking import number_rows
from landloom.distributed.staging import make_staging_path
from landloom.functions import areas
from landloom.operators import shares, split
from landloom.plans.inputs import BARREN, BARREN_CLASSES
from landloom.plans.splitting import split_landclass_basin
from landloom.schema import MODEL_YEARS, SUBREGION
from landloom.sources import readers
from landloom.sources.csv_files import read_csv
from landloom.sources.tables import load_table, table_path


def scan_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the observed cover columns required by the split."""
    observed_path = table_path(data_dir, "observed_cover")
    return readers.read_observed(spark, observed_path, BARREN_CLASSES, "basin_id")


def scan_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the projected table for the split, with prefixes stripped from the year columns."""
    return readers.read_projected(
        spark, table_path(data_dir, "projected_land"), MODEL_YEARS
    )


def sum_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cell count, snow area and sparse area by region and basin."""
    return shares.sum_observed(
        scan_observed(spark, data_dir), BARREN_CLASSES, "basin_id"
    )


def subregion_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string key of each observed subregion, such as ``7_12``."""
    return sum_observed(spark, data_dir).select(
        *SUBREGION, shares.subregion_key("basin_id")
    )


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``total`` to each subregion's sums, counting only the barren classes."""
    return sum_observed(spark, data_dir).withColumn(
        "total", areas.row_total(BARREN_CLASSES)
    )


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's share of the total, or null where the total is 0."""
    fraction_cols = [
        areas.class_share(name, "total").alias(shares.fraction_column_name(name))
        for name in BARREN_CLASSES
    ]
    return row_total(spark, data_dir).select(*SUBREGION, *fraction_cols)


def fill_zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares used by the split, defaulting to 0 where the total is 0."""
    return sum_observed(spark, data_dir).select(
        *SUBREGION, *shares.class_fractions(BARREN_CLASSES)
    )


def filter_target_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected rows that the split replaces."""
    return split.filter_target_class(scan_projected(spark, data_dir), BARREN)


def filter_other_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected rows that pass through unchanged, including those with a null class."""
    return split.filter_other_classes(scan_projected(spark, data_dir), BARREN)


def join_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each projected row to its basin or zone shares, which are null if unobserved."""
    fraction_cols = {
        shares.fraction_column_name(name): get(split.SHARES_COLUMN, index)
        for index, name in enumerate(BARREN_CLASSES)
    }
    joined_df = _with_shares(spark, data_dir, scan_projected(spark, data_dir))
    return joined_df.withColumns(fraction_cols).drop(split.SHARES_COLUMN)


def fan_out_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each target row into one unscaled row per new class."""
    target_df = filter_target_class(spark, data_dir)
    return split.fan_out_classes(target_df, BARREN, BARREN_CLASSES).drop(
        split.BLOCK_COLUMN
    )


def scale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the new rows, with each year column multiplied by the class's share."""
    target_df = _with_shares(spark, data_dir, filter_target_class(spark, data_dir))
    exploded_df = split.fan_out_classes(target_df, BARREN, BARREN_CLASSES)
    return split.scale_years(exploded_df, split.block_share(), MODEL_YEARS).drop(
        split.BLOCK_COLUMN, split.SHARES_COLUMN
    )


def union_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of new and unchanged rows for both basin and zone projections."""
    return _split_barren_with_blocks(spark, data_dir).drop(split.BLOCK_COLUMN)


def order_split_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ``line_no`` to the split output, ordered by sparse, snow, then unchanged rows."""
    sort_keys = [split.block_order(), "row_id"]
    return number_rows(
        _split_barren_with_blocks(spark, data_dir), sort_keys, "line_no"
    ).drop(split.BLOCK_COLUMN)


def sink_split_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the basin split to CSV and read it back as the downscaling model would."""
    output = output or make_staging_path(spark, "sink_split_csv")
    split_df = split_landclass_basin(spark, data_dir, output)
    return read_csv(spark, f"{output}/split", split_df.schema)


def _with_shares(spark: SparkSession, data_dir: str, projected: DataFrame) -> DataFrame:
    observed = load_table(spark, data_dir, "observed_cover")
    return split.join_fractions(projected, observed, BARREN_CLASSES, metric=None)


def _split_barren_with_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    projected = scan_projected(spark, data_dir)
    observed = load_table(spark, data_dir, "observed_cover")
    return split.split_landclass_with_blocks(
        projected, observed, BARREN, BARREN_CLASSES, metric=None
    )
