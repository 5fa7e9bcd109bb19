"""Area arithmetic that treats both null and NaN as missing.

Spark sorts NaN above every number and propagates it through sums, so areas are normalized with
these expressions before they are compared or added.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    element_at,
    expr,
    greatest,
    lit,
    nanvl,
    try_divide,
    when,
)

from landloom.functions.columns import as_column
from landloom.schema import COVER_CLASSES

KM2_UNITS = "km2"


def nan_to_null(area: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(as_column(area), lit(None))


def or_zero(area: Column | str) -> Column:
    """Replace null or NaN with 0."""
    return coalesce(nan_to_null(area), lit(0.0))


def positive(area: Column | str) -> Column:
    """Return the area if it is positive, otherwise 0."""
    return greatest(nan_to_null(area), lit(0.0))


def area_sum(area: Column | str) -> Column:
    """Sum the non-missing areas in a group, returning 0 if there are none."""
    return coalesce(F.sum(nan_to_null(area)), lit(0.0))


def row_total(areas: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of non-null area columns."""
    return reduce(operator.add, map(as_column, areas))


def class_share(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a fraction of ``total``, or null if the total is 0."""
    return try_divide(as_column(part), as_column(total))


def share_or_zero(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a fraction of ``total``, or 0 if the total is 0."""
    return or_zero(class_share(part, total))


def to_thousand_km2(value_col: str = "value", units_col: str = "units") -> Column:
    """Convert ``km2`` values to thousand km2, the model's default unit. Others are unchanged."""
    area = as_column(value_col)
    return when(as_column(units_col) == KM2_UNITS, area / 1000).otherwise(area)


def cover_areas() -> Column:
    """Return an array of a cell's areas in cover class order, with 0 for missing or negative."""
    return array(*map(positive, COVER_CLASSES))


def dominant_class(areas: Column) -> Column:
    """Return the class with the largest area in ``cover_areas``, or null if none is positive."""
    max_area = array_max(areas)
    position = array_position(areas, max_area).cast("int")
    return when(max_area > 0, element_at(lit(list(COVER_CLASSES)), position))


def stack_classes(**templates: str) -> Column:
    """Unpivot to one row per ``cover_class``, with a column for each SQL template.

    In a template, ``{name}`` is the placeholder for the class name.
    """
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{name}'",
                *(template.format(name=name) for template in templates.values()),
            ]
        )
        for name in COVER_CLASSES
    )
    return expr(
        f"stack({len(COVER_CLASSES)}, {stack_args}) AS (cover_class, {', '.join(templates)})"
    )


def build_class_columns(template: str, prefix: str = "") -> list[Column]:
    """Build one ``<prefix><class>`` column per cover class from a SQL template."""
    return [
        expr(f"{template.format(name=name)} AS {prefix}{name}")
        for name in COVER_CLASSES
    ]
