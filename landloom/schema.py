"""Constants, key columns and schema validation shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

MODEL_YEARS = tuple(range(2010, 2101, 5))
BASE_YEAR = 2010
MID_YEAR = 2050
END_YEAR = 2100

# Observed cover classes in tie-breaking order: earlier classes take precedence.
COVER_CLASSES = (
    "water",
    "forest",
    "shrub",
    "grass",
    "crops",
    "urban",
    "snow",
    "sparse",
)

# The observed columns that divide a region into subregions: water basins and ecological zones.
METRICS = ("basin_id", "aez_id")

RUN_PARAMETERS = ("carbon_price", "population_growth", "yield_growth")

SUBREGION = ("region_id", "metric_id")
ALLOCATION_KEY = ("scenario", "region", "land_allocation", "year")
PROJECTED_KEY = ("region_name", "glu_name", *SUBREGION, "landclass")
SERIES_KEY = ("scenario", *SUBREGION, "landclass")


def quoted(name: str) -> str:
    """Quote a column name so that Spark parses dots, dashes and digits as part of it."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, required_cols: Iterable[str], label: str) -> None:
    """Raise ``ValueError`` listing any columns missing from ``df``. Triggers no Spark job."""
    actual_cols = df.columns
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise ValueError(
            f"{label} lacks the column(s) {missing_cols}; it has {actual_cols}"
        )
