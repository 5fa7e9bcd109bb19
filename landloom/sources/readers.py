"""Readers for job inputs, each given as a DataFrame or as a path to Parquet or CSV.

CSV columns are matched by header name, not position. Required columns are validated before any
rows are processed. A malformed record or unparseable number fails the job and is reported.
"""

import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    substr,
    trim,
    when,
)

from landloom.functions.columns import as_column
from landloom.functions.csv_text import MISSING_TOKENS, whole_number
from landloom.functions.years import get_year_column_names, get_years
from landloom.schema import SUBREGION, quoted, require_columns
from landloom.sources.csv_files import read_csv
from landloom.sources.folders import Location
from landloom.sources.tables import TABLES, strip_year_prefixes


@dataclass(frozen=True)
class MultilineCsv(os.PathLike):
    """A path to CSV whose quoted fields may contain line breaks. Each file is read by one task."""

    path: str | os.PathLike

    def __fspath__(self) -> str:
        return os.fspath(self.path)


Source = DataFrame | str | os.PathLike

# Maps headers in the model's CSV export to table column names, where they differ.
EXPORT_HEADERS = {
    "Units": "units",
    "land-allocation": "land_allocation",
    "Year": "year",
}

# Null tokens for numeric columns, including those written by spreadsheets and DataFrame libraries.
_NUMERIC_NULL_TOKENS = (
    *MISSING_TOKENS,
    "",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "None",
)

FILE_ORDER = "_file_order"


@dataclass(frozen=True)
class LookupFields:
    """Header names in the two lookup files. The name fields are also used as output headers."""

    region_name: str = "region_name"
    region_id: str = "region_id"
    basin_name: str = "glu_name"
    basin_id: str = "basin_id"


STANDARD_FIELDS = LookupFields()


def read_allocations(
    spark: SparkSession,
    source: Source,
    column_mapping: Mapping[str, str] = EXPORT_HEADERS,
    needs_scenario: bool = False,
) -> DataFrame:
    """Read the model's long-format export, renaming source columns with ``column_mapping``.

    ``units`` defaults to null if absent, as does ``scenario`` unless ``needs_scenario`` is set.
    """
    df = _read_source(spark, source).withColumnsRenamed(dict(column_mapping))
    optional_columns = {"units"} if needs_scenario else {"scenario", "units"}
    df = df.withColumns(
        {name: lit(None) for name in optional_columns.difference(df.columns)}
    )
    return _cast_columns(df, TABLES["allocations"], "the allocations").select(
        *TABLES["allocations"]
    )


def read_region_lookup(
    spark: SparkSession, source: Source, fields: LookupFields = STANDARD_FIELDS
) -> DataFrame:
    """Read the lookup's ``region_name`` and ``region_id``, plus its line order if available."""
    column_mapping = {fields.region_name: "region_name", fields.region_id: "region_id"}
    return _read_lookup(spark, source, column_mapping, "the region lookup")


def read_basin_lookup(
    spark: SparkSession, source: Source, fields: LookupFields = STANDARD_FIELDS
) -> DataFrame:
    """Read the lookup's ``glu_name`` and ``basin_id``, plus its line order if available."""
    column_mapping = {fields.basin_name: "glu_name", fields.basin_id: "basin_id"}
    return _read_lookup(spark, source, column_mapping, "the basin lookup")


def read_observed(
    spark: SparkSession, source: Source, classes: Sequence[str], metric: str
) -> DataFrame:
    """Read the observed cover, selecting only the subregion ids and the given classes."""
    column_types = {
        "region_id": "bigint",
        metric: "bigint",
        **dict.fromkeys(classes, "double"),
    }
    return _cast_columns(
        _read_source(spark, source), column_types, "the observed cover"
    ).select(*map(quoted, column_types))


def read_projected(
    spark: SparkSession, source: Source, years: Iterable[int] = ()
) -> DataFrame:
    """Read a wide-format projected table that must contain ``years``. Other columns pass through.

    CSV sources get a ``FILE_ORDER`` column, a sort key that restores the input order.
    """
    df = strip_year_prefixes(_read_source(spark, source, in_order=True))
    year_types = dict.fromkeys(
        get_year_column_names([*years, *get_years(df)]), "double"
    )
    column_types = {
        **dict.fromkeys(SUBREGION, "bigint"),
        "landclass": "string",
        **year_types,
    }
    if "row_id" in df.columns:
        column_types["row_id"] = "bigint"
    return _cast_columns(df, column_types, "the projected table")


def _read_lookup(
    spark: SparkSession,
    source: Source,
    column_mapping: Mapping[str, str],
    source_name: str,
) -> DataFrame:
    name_field, id_field = column_mapping
    df = (
        source
        if isinstance(source, DataFrame)
        else _read_source(spark, MultilineCsv(source), True)
    )
    df = _cast_columns(df, {name_field: "string", id_field: "bigint"}, source_name)
    columns = [as_column(field).alias(name) for field, name in column_mapping.items()]
    order_column = next(
        (name for name in (FILE_ORDER, "line_no") if name in df.columns), None
    )
    if order_column:
        columns.append(col(order_column).alias("line_no"))
    return df.select(*columns)


def _read_source(
    spark: SparkSession, source: Source, in_order: bool = False
) -> DataFrame:
    """Read a source as a DataFrame. With ``in_order``, add the ``FILE_ORDER`` sort key to CSV rows."""
    if isinstance(source, DataFrame):
        return source
    path = os.fspath(source)
    location = Location(spark, path)
    if (location.first_data_file() or path).endswith(".parquet"):
        return spark.read.parquet(path)
    df = read_csv(spark, path, line_breaks=isinstance(source, MultilineCsv))
    if not in_order:
        return df
    # Strip the common path prefix to avoid storing it in every row.
    prefix_length = (
        len(unquote(urlsplit(location.uri()).path)) if location.exists() else 0
    )
    sort_key = struct(
        substr("_metadata.file_path", lit(prefix_length + 1)).alias("file"),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("record"),
    )
    return df.withColumn(FILE_ORDER, sort_key)


def _cast_columns(
    df: DataFrame, column_types: Mapping[str, str], source_name: str
) -> DataFrame:
    require_columns(df, column_types, source_name)
    actual_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                _number(name, target_type)
                if actual_types[name] == "string"
                else as_column(name).cast(target_type)
            )
            for name, target_type in column_types.items()
            if actual_types[name] != target_type
        }
    )


def _number(name: str, data_type: str) -> Column:
    text = trim(as_column(name))
    parsed = (
        text.try_cast("double")
        if data_type == "double"
        else whole_number(text, data_type)
    )
    parse_error = raise_error(
        concat(lit(f"column {name} holds no {data_type}: "), text)
    )
    return when(~text.isin(*_NUMERIC_NULL_TOKENS), coalesce(parsed, parse_error))
