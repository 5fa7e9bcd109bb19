"""Strict validation and parsing of CSV text stored in a column.

Spark's built-in CSV parser tolerates malformed quotes and requires one schema for all rows. These
expressions support input files that each have their own header and need line-level rejection.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substr,
    when,
)

# Tokens that mark a missing value in a numeric column, in addition to an empty field.
MISSING_TOKENS = ("NA", "NaN", "nan", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field from ``split_raw_fields``, returning null if it is empty."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def format_csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting it if needed. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def is_missing(text: Column) -> Column:
    """Check whether a numeric field is null or a missing-value token."""
    return coalesce(text.isin(*MISSING_TOKENS), lit(True))


def decimal_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a double; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(text: Column, integer_type: str = "bigint") -> Column:
    """Parse an integer in any decimal notation (``7``, ``7.0``, ``0.7e1``); null if invalid.

    The digits are inspected directly because a double cannot represent large IDs or tiny
    fractional parts exactly. Values that overflow ``integer_type`` also become null.
    """
    int_part, frac_part, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = length(rtrim(concat(int_part, frac_part), lit("0")))
    integer_digits = length(int_part) + coalesce(exponent.try_cast("double"), lit(0.0))
    exact_value = text.try_cast("decimal(38, 0)").try_cast(integer_type)
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(significant_digits == 0, 0)
        .when(significant_digits <= integer_digits, exact_value)
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as ``string``, ``double``, ``int`` or ``bigint``; null if invalid."""
    if data_type == "string":
        return text
    return (
        decimal_number(text) if data_type == "double" else whole_number(text, data_type)
    )
