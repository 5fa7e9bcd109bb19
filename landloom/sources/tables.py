"""Schemas and loaders for the tables in a data directory, each stored as ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from landloom.schema import COVER_CLASSES, MODEL_YEARS, RUN_PARAMETERS, require_columns

_CELL_IDS = dict.fromkeys(["cell_id", "region_id", "basin_id", "aez_id"], "bigint")
_CLASS_AREAS = dict.fromkeys(COVER_CLASSES, "double")
_ALLOCATION = {
    "scenario": "string",
    "region": "string",
    "land_allocation": "string",
    "year": "int",
    "value": "double",
    "units": "string",
}

TABLES = {
    "allocations": _ALLOCATION,
    "allocation_revisions": {
        "revision_id": "bigint",
        **_ALLOCATION,
        "change_kind": "string",
        "revised_at": "timestamp",
        "received_at": "timestamp",
    },
    "region_lookup": {
        "line_no": "bigint",
        "region_id": "bigint",
        "region_name": "string",
    },
    "basin_lookup": {
        "line_no": "bigint",
        "basin_id": "bigint",
        "glu_name": "string",
        "note": "string",
    },
    "observed_cover": {
        **_CELL_IDS,
        **dict.fromkeys(["latitude", "longitude", "cell_km2"], "double"),
        **_CLASS_AREAS,
    },
    "cover_updates": {
        "update_id": "bigint",
        **_CELL_IDS,
        **_CLASS_AREAS,
        "observed_at": "timestamp",
        "received_at": "timestamp",
    },
    "projected_land": {
        "row_id": "bigint",
        **dict.fromkeys(["scenario", "metric", "region_name", "glu_name"], "string"),
        "region_id": "bigint",
        "metric_id": "bigint",
        "landclass": "string",
        **{f"y{year}": "double" for year in MODEL_YEARS},
        "note": "string",
    },
    "inbox_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "file_kind": "string",
        "line_text": "string",
    },
    "model_runs": {
        **dict.fromkeys(["scenario", "study", "parent_scenario", "pathway"], "string"),
        **dict.fromkeys(RUN_PARAMETERS, "double"),
        "started_at": "timestamp",
    },
    "class_map": {"landclass": "string", "cover_class": "string"},
    "split_rules": {"target_landclass": "string", "cover_class": "string"},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_schema(name: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[name].items()
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema. Raise if a declared column is missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, TABLES[name], name)
    actual_types = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                column
                if actual_types[column] == target_type
                else f"CAST({column} AS {target_type}) AS {column}"
            )
            for column, target_type in TABLES[name].items()
        )
    )


def strip_year_prefixes(projected_df: DataFrame) -> DataFrame:
    """Rename archived year columns such as ``y2010`` to the unprefixed form that all jobs use."""
    prefixed_columns = [
        name for name in projected_df.columns if re.fullmatch("y[0-9]{4}", name)
    ]
    return projected_df.withColumnsRenamed(
        {name: name[1:] for name in prefixed_columns}
    )


def load_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived projections, stripping the ``y`` prefix from year columns."""
    return strip_year_prefixes(load_table(spark, data_dir, "projected_land"))
