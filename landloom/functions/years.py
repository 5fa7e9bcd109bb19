"""Expressions for wide tables, which have one column per year, named after that year.

A wide row holds a whole time series, so shuffles move each key once instead of once per year,
and calculations across years need no window. The same arithmetic applies to every year, so it is
written once as a SQL template in which ``{area}`` is the year's column and ``{year}`` its number.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, greatest, lit, size

KNOWN_AREA = "nanvl({area}, NULL)"
AREA_SUM = "coalesce(sum(nanvl({area}, NULL)), 0D)"


def normalise_years(years: Iterable[int | str]) -> list[int]:
    """Return the distinct years in ascending order. Raise ValueError if empty or out of range."""
    sorted_years = sorted({int(year) for year in years})
    if not sorted_years or sorted_years[0] < 1 or sorted_years[-1] > 9999:
        raise ValueError(
            f"a non-empty list of years from 1 to 9999 is needed, not {sorted_years}"
        )
    return sorted_years


def get_year_column_names(years: Iterable[int]) -> list[str]:
    """Return the column names for ``years``."""
    return [str(year) for year in years]


def get_years(df: DataFrame, extra_years: Iterable[int] = ()) -> list[int]:
    """Return the years for which ``df`` has a column, in ascending order.

    Four-digit names are detected automatically. Others, such as ``1``, must be in ``extra_years``.
    """
    names = set(get_year_column_names(extra_years))
    return sorted(
        int(n) for n in df.columns if n in names or re.fullmatch("[1-9][0-9]{3}", n)
    )


def _render_template(template: str, year: int) -> str:
    return template.format(area=f"`{year}`", year=year)


def build_year_columns(
    template: str, years: Iterable[int], prefix: str = ""
) -> list[Column]:
    """Build one column per year, named ``prefix`` plus the year."""
    return [
        expr(f"{_render_template(template, year)} AS `{prefix}{year}`")
        for year in years
    ]


def build_year_updates(template: str, years: Iterable[int]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that replaces the year columns."""
    return {str(year): expr(_render_template(template, year)) for year in years}


def sum_over_years(template: str, years: Iterable[int]) -> Column:
    """Return the row-wise sum of the template over ``years``."""
    return expr(" + ".join(f"({_render_template(template, year)})" for year in years))


def stack_years(years: Sequence[int], **templates: str) -> Column:
    """Build a ``stack`` expression with one row per ``year`` and one column per template."""
    stack_args = ", ".join(
        ", ".join(
            [
                str(year),
                *(_render_template(template, year) for template in templates.values()),
            ]
        )
        for year in years
    )
    return expr(f"stack({len(years)}, {stack_args}) AS (year, {', '.join(templates)})")


def unpivot_years(
    df: DataFrame, id_columns: Iterable[str], extra_years: Iterable[int] = ()
) -> DataFrame:
    """Unpivot to rows of ``id_columns``, ``year`` and ``area``. Missing areas are null."""
    years = get_years(df, extra_years)
    if not years:
        null_columns = [expr("int(NULL) AS year"), expr("double(NULL) AS area")]
        return df.select(*id_columns, *null_columns).filter(lit(False))
    return df.select(*id_columns, stack_years(years, area=KNOWN_AREA))


def non_null_points(years: Sequence[int]) -> Column:
    """Return a row's non-missing areas as an array of ``(year, area)``, ascending by year."""
    point_template = f"named_struct('year', {{year}}, 'area', {KNOWN_AREA})"
    points = ", ".join(_render_template(point_template, year) for year in years)
    return expr(f"filter(array({points}), point -> point.area IS NOT NULL)")


def consecutive_pairs(points: Column) -> Column:
    """Pair each element of an array with the next, as an array of ``(earlier, later)``."""
    pair_count = greatest(size(points) - 1, lit(0))
    return arrays_zip(
        F.slice(points, 1, pair_count).alias("earlier"),
        F.slice(points, 2, pair_count).alias("later"),
    )
