"""Small helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, split

from landloom.schema import quoted


def as_column(column: Column | str) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array, passing all values to the JVM in a single call."""
    values_csv = ",".join(map(str, values))
    return (split(lit(values_csv), ",") if values_csv else array()).cast(
        "array<bigint>"
    )


def prevent_pushdown(expression: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression.

    Spark pushes a filter on a derived column down to the scan by inlining the column's expression
    at every use. A filter cannot move below a generator, so a one-row ``explode`` prevents that.
    """
    return explode(array(expression))
