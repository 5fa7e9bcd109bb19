"""Parse and validate CSV files that other teams deliver as raw text lines.

The input has one row per ``file_name`` and ``line_no``, with ``file_kind`` and ``line_text``. Each
file's header is parsed into column positions, which are joined to its data lines. Lines are then
validated independently, so a large file is never collected into a single task.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    exists,
    get,
    inline,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from landloom.distributed.joins import join_dimension
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.columns import prevent_pushdown
from landloom.functions.csv_text import (
    format_csv_field,
    decimal_number,
    field_text,
    is_missing,
    split_raw_fields,
    parse_value,
    strip_carriage_return,
)
from landloom.operators.split import (
    BLOCK_COLUMN,
    PASSTHROUGH_BLOCK,
    block_share,
    fan_out_classes,
    join_fractions,
)

# Rejection reasons, in order of precedence.
MISSING_COLUMNS = "missing_columns"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

LINE_KEY = ("file_name", "line_no")
REJECT_COLUMNS = (*LINE_KEY, "line_text", "reason")

_NUMBER_TYPES = ("int", "bigint", "double")


@dataclass(frozen=True)
class FieldSpec:
    """A column to load. ``header`` is its CSV header name, if different from ``name``."""

    name: str
    data_type: str = "string"
    header: str | None = None
    required: bool = True

    @property
    def title(self) -> str:
        return self.header or self.name


@dataclass(frozen=True)
class FileLayout:
    """Schema for one file kind. With ``has_years``, four-digit headers are year columns."""

    kind: str
    fields: tuple[FieldSpec, ...]
    has_years: bool = False

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_titles(self) -> list[str]:
        return sorted(field.title for field in self.fields if field.required)


ALLOCATION_LAYOUT = FileLayout(
    "allocation",
    (
        FieldSpec("scenario", required=False),
        FieldSpec("region"),
        FieldSpec("land_allocation", header="land-allocation"),
        FieldSpec("year", "int", header="Year"),
        FieldSpec("value", "double"),
        FieldSpec("units", header="Units", required=False),
    ),
)
OBSERVED_LAYOUT = FileLayout(
    "observed",
    (
        FieldSpec("region_id", "bigint"),
        FieldSpec("basin_id", "bigint"),
        FieldSpec("snow", "double"),
        FieldSpec("sparse", "double"),
    ),
)
PROJECTED_LAYOUT = FileLayout(
    "projected",
    (
        FieldSpec("region_name", required=False),
        FieldSpec("glu_name", required=False),
        FieldSpec("region_id", "bigint"),
        FieldSpec("metric_id", "bigint"),
        FieldSpec("landclass"),
    ),
    has_years=True,
)
LAYOUTS = (ALLOCATION_LAYOUT, OBSERVED_LAYOUT, PROJECTED_LAYOUT)


def build_observed_layout(classes: Sequence[str], metric: str) -> FileLayout:
    """Build an observed-file layout for the given class columns and metric column."""
    id_fields = (FieldSpec("region_id", "bigint"), FieldSpec(metric, "bigint"))
    return FileLayout(
        "observed", (*id_fields, *(FieldSpec(name, "double") for name in classes))
    )


def is_data_line() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return (col("line_no") != 1) & ~col("line_text").isin("", "\r")


def parse_file_headers(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return missing columns, field count and column positions for each validly quoted header.

    Positions are 1-based, with 0 for a missing column. Duplicate names use the first occurrence.
    """
    header_names = col("titles")

    def find_position(name: Column | str) -> Column:
        return array_position(header_names, name).cast("int")

    missing_columns = array_except(lit(layout.required_titles), header_names)
    columns = [
        array_join(missing_columns, ",").alias("missing_columns"),
        size(header_names).alias("width"),
        array(*(find_position(field.title) for field in layout.fields)).alias(
            "positions"
        ),
    ]
    if layout.has_years:
        years = array_distinct(
            F.filter(header_names, lambda name: name.rlike(r"\A[0-9]{4}\z"))
        )
        columns.append(years.cast("array<int>").alias("years"))
        columns.append(transform(years, find_position).alias("year_positions"))

    headers_df = _with_fields(
        _filter_by_file_kind(lines_df, layout).filter("line_no = 1")
    ).filter("fields IS NOT NULL")
    return headers_df.withColumn("titles", transform("fields", field_text)).select(
        "file_name", "line_text", *columns
    )


def validate_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse data lines of the layout's file kind into typed columns and a rejection ``reason``.

    The reason is null for accepted lines. Wide layouts also add ``years`` and ``areas`` arrays.
    """
    return _parse_and_validate(
        lines_df.filter(is_data_line()), parse_file_headers(lines_df, layout), layout
    )


def get_accepted_rows(validated_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return accepted lines as typed rows, exploding wide layouts to one row per line and year."""
    year_areas = arrays_zip(col("years").alias("year"), col("areas").alias("area"))
    stacked_years = [inline(year_areas)] if layout.has_years else []
    return validated_df.filter(col("reason").isNull()).select(
        *LINE_KEY, *layout.names, *stacked_years
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the file name, line number, text and reason for each rejected line."""
    return validated_df.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def build_file_report(lines_df: DataFrame, layouts: Sequence[FileLayout]) -> DataFrame:
    """Report each file's missing required columns and line counts by validation result.

    Headers are reduced to their numeric column positions, so one pass validates all file kinds.
    """
    lines_df = lines_df.filter(
        col("file_kind").isin([layout.kind for layout in layouts])
    )
    header_lines_df = checkpoint_dataframe(lines_df.filter("line_no = 1"))
    headers_df = reduce(
        DataFrame.union,
        (_get_numeric_positions(header_lines_df, layout) for layout in layouts),
    )

    def has_parse_error(data_type: str) -> Column:
        return exists(
            transform(f"{data_type}_positions", _field_text_at),
            lambda text: ~is_missing(text) & parse_value(text, data_type).isNull(),
        )

    def count_lines(condition: Column, name: str) -> Column:
        return count_if(col("is_data") & condition).alias(name)

    reason = col("reason")
    all_required_columns = (
        when(col("file_kind") == layout.kind, ",".join(layout.required_titles))
        for layout in layouts
    )
    return (
        _with_fields(
            join_dimension(lines_df, headers_df, ["file_name", "file_kind"], "left")
        )
        .withColumn(
            "reason",
            _rejection_reason(
                reduce(operator.or_, map(has_parse_error, _NUMBER_TYPES))
            ),
        )
        .withColumn("is_data", is_data_line())
        .withColumn(
            "missing_columns", coalesce("missing_columns", *all_required_columns)
        )
        .groupBy("file_name", "file_kind", "missing_columns")
        .agg(
            count_if("is_data").alias("data_lines"),
            count_lines(reason == BAD_SHAPE, "bad_shape_lines"),
            count_lines(reason == BAD_NUMBER, "bad_number_lines"),
            count_lines(reason.isNull(), "accepted_lines"),
        )
    )


def split_projected_lines(
    validated_df: DataFrame,
    observed_df: DataFrame,
    target_class: str,
    classes: Sequence[str],
    metric: str,
) -> DataFrame:
    """Split ``target_class`` into ``classes`` in the accepted lines of projected files.

    Columns and years may vary by file. Each new line gets scaled ``areas`` and a ``line_text`` in
    its source file's layout.
    """
    accepted_df = validated_df.filter(col("reason").isNull())
    split_df = fan_out_classes(
        join_fractions(accepted_df, observed_df, classes, metric), target_class, classes
    )
    split_df = split_df.withColumn("share", block_share()).withColumn(
        "areas", transform("areas", lambda area: area * col("share"))
    )
    class_position = col("positions")[PROJECTED_LAYOUT.names.index("landclass")]

    def rewrite_field(field: Column, index: Column) -> Column:
        year_index = array_position("year_positions", index + 1).cast("int")
        return (
            when(index + 1 == class_position, format_csv_field(col("landclass")))
            .when(
                year_index > 0,
                concat_ws("", element_at("areas", year_index).cast("string")),
            )
            .otherwise(field)
        )

    output_fields = when(
        col(BLOCK_COLUMN) == PASSTHROUGH_BLOCK, col("fields")
    ).otherwise(transform("fields", rewrite_field))
    return split_df.withColumn("line_text", array_join(output_fields, ","))


def _filter_by_file_kind(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    return lines_df.filter(col("file_kind") == layout.kind)


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(
        "fields", strip_carriage_return(col("line_text"))
    ).withColumn("fields", prevent_pushdown(split_raw_fields(col("fields"))))


def _parse_and_validate(
    lines_df: DataFrame, headers_df: DataFrame, layout: FileLayout
) -> DataFrame:
    df = _with_fields(
        join_dimension(
            _filter_by_file_kind(lines_df, layout),
            headers_df.drop("line_text"),
            ["file_name"],
            "left",
        )
    )

    field_specs = {f"text_{index}": field for index, field in enumerate(layout.fields)}
    df = df.withColumns(
        {
            text_col: _field_text_at(col("positions")[index])
            for index, text_col in enumerate(field_specs)
        }
    ).withColumns(
        {
            field.name: parse_value(col(text_col), field.data_type)
            for text_col, field in field_specs.items()
        }
    )
    has_parse_error = lit(False)
    for text_col, field in field_specs.items():
        if field.data_type != "string":
            has_parse_error |= col(field.name).isNull() & ~is_missing(col(text_col))

    if layout.has_years:
        df = df.withColumn("year_texts", transform("year_positions", _field_text_at))
        df = df.withColumn("areas", transform("year_texts", decimal_number))
        parse_errors = zip_with(
            "areas", "year_texts", lambda area, text: area.isNull() & ~is_missing(text)
        )
        has_parse_error |= array_contains(parse_errors, True)

    return df.withColumn("reason", _rejection_reason(has_parse_error)).drop(
        *field_specs, "year_texts"
    )


def _field_text_at(position: Column) -> Column:
    return field_text(get("fields", position - 1))


def _rejection_reason(has_parse_error: Column) -> Column:
    return prevent_pushdown(
        when(~col("missing_columns").eqNullSafe(""), MISSING_COLUMNS)
        .when(~array_size("fields").eqNullSafe(col("width")), BAD_SHAPE)
        .when(has_parse_error, BAD_NUMBER)
    )


def _get_numeric_positions(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    def get_positions(data_type: str) -> Column:
        field_indices = [
            index
            for index, field in enumerate(layout.fields)
            if field.data_type == data_type
        ]
        year_positions = (
            ["year_positions"] if layout.has_years and data_type == "double" else []
        )
        field_positions = array(
            *(col("positions")[index] for index in field_indices)
        ).cast("array<int>")
        return concat(field_positions, *year_positions).alias(f"{data_type}_positions")

    file_kind = lit(layout.kind).alias("file_kind")
    return parse_file_headers(lines_df, layout).select(
        "file_name",
        file_kind,
        "missing_columns",
        "width",
        *map(get_positions, _NUMBER_TYPES),
    )
