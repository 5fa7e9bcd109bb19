"""Input loaders and default arguments shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landloom.distributed.staging import run_concurrently
from landloom.operators.lookups import Lookups
from landloom.operators.series import build_label_series
from landloom.schema import MODEL_YEARS
from landloom.sources.csv_files import write_csv
from landloom.sources.readers import STANDARD_FIELDS, LookupFields
from landloom.sources.tables import load_projected, load_table

# Default class split: disaggregate the model's barren land into its two observed classes.
BARREN = "RockIceDesert"
BARREN_CLASSES = ("snow", "sparse")

RANGELAND = "Rangeland"
RANGELAND_CLASSES = ("grass", "shrub", "sparse")


def load_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    return Lookups(
        load_table(spark, data_dir, "region_lookup"),
        load_table(spark, data_dir, "basin_lookup"),
    )


def load_series(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = MODEL_YEARS,
    by: Sequence[str] = ("scenario",),
) -> DataFrame:
    """Load allocations as time series. Using fewer years or keys reduces the first shuffle."""
    allocations = load_table(spark, data_dir, "allocations")
    return build_label_series(allocations, load_lookups(spark, data_dir), years, by)


def load_projected_by_metric(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    """Load the archived projections for the subregion type given by ``metric``."""
    return load_projected(spark, data_dir).filter(col("metric") == metric)


def export_lookups(
    spark: SparkSession,
    data_dir: str,
    output: str,
    fields: LookupFields = STANDARD_FIELDS,
) -> tuple[str, str]:
    """Write both lookups under ``output`` as CSV in line order, and return the two paths.

    The job reads these files, so its output includes the exact lookups used to produce it.
    """
    regions, basins = load_lookups(spark, data_dir)
    regions = regions.withColumnsRenamed(
        {"region_name": fields.region_name, "region_id": fields.region_id}
    )
    basins = basins.withColumnsRenamed(
        {"glu_name": fields.basin_name, "basin_id": fields.basin_id}
    )
    region_path = f"{output}/region_lookup"
    basin_path = f"{output}/basin_lookup"
    run_concurrently(
        spark,
        lambda: write_csv(regions, region_path, ["line_no"], without=["line_no"]),
        lambda: write_csv(basins, basin_path, ["line_no"], without=["line_no"]),
    )
    return region_path, basin_path
