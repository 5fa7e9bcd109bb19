"""Compute each selected cover class's share of their combined observed area, per subregion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from landloom.functions.areas import area_sum, row_total, share_or_zero
from landloom.functions.columns import as_column
from landloom.operators.extraction import drop_unmapped
from landloom.schema import METRICS, SUBREGION, quoted, require_columns

METRIC_SUBREGION_KEY = ("metric", *SUBREGION)


def validate_classes(classes: Sequence[str]) -> None:
    """Require a non-empty list of unique classes, so target area is not lost or double-counted."""
    if isinstance(classes, str) or not classes:
        raise ValueError(
            f"a non-empty list of observed classes is needed, not {classes!r}"
        )
    # Spark resolves column names case-insensitively.
    if len({name.lower() for name in classes}) < len(classes):
        raise ValueError(f"an observed class is repeated in {list(classes)}")


def fraction_column_name(cover_class: str) -> str:
    return f"frac_{cover_class}"


def sum_observed(observed: DataFrame, classes: Sequence[str], metric: str) -> DataFrame:
    """Sum each class per ``region_id`` and ``metric`` (as ``metric_id``), and count the cells.

    Cells missing either id are dropped. Missing areas count as 0; negative areas are summed as is.
    """
    validate_classes(classes)
    require_columns(observed, ["region_id", metric, *classes], "the observed cover")
    cells = observed.select(
        "region_id", as_column(metric).alias("metric_id"), *map(quoted, classes)
    )
    return (
        drop_unmapped(cells)
        .groupBy(*SUBREGION)
        .agg(count("*").alias("cell_count"), *class_sums(classes))
    )


def sum_observed_by_metric(observed: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute ``sum_observed`` for both basins and zones in one scan, labelled by ``metric``."""
    validate_classes(classes)
    require_columns(observed, ["region_id", *METRICS, *classes], "the observed cover")
    partial_sums = observed.groupBy("region_id", *METRICS).agg(
        count("*").alias("cell_count"), *class_sums(classes)
    )
    by_metric = partial_sums.unpivot(
        ["region_id", "cell_count", *map(quoted, classes)],
        list(METRICS),
        "metric",
        "metric_id",
    )
    return (
        drop_unmapped(by_metric)
        .groupBy(*METRIC_SUBREGION_KEY)
        .agg(F.sum("cell_count").alias("cell_count"), *class_sums(classes))
    )


def class_sums(classes: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that sum each class's area, aliased to the class name."""
    return [area_sum(name).alias(name) for name in classes]


def class_fractions(classes: Sequence[str]) -> list[Column]:
    """Return a ``frac_<class>`` column for each summed class. All are 0 where the total is 0."""
    total = row_total(classes)
    return [
        share_or_zero(name, total).alias(fraction_column_name(name)) for name in classes
    ]


def subregion_key(metric: str) -> Column:
    """Build a composite key such as ``7_12``, aliased ``reg_basin`` or ``reg_aez`` by metric."""
    key = expr("concat(string(region_id), '_', string(metric_id))")
    return key.alias(f"reg_{metric.partition('_')[0]}")


def observed_fractions(
    observed: DataFrame, classes: Sequence[str], metric: str = "basin_id"
) -> DataFrame:
    """Return one row per observed subregion with its key and a ``frac_<class>`` column per class."""
    sums = sum_observed(observed, classes, metric)
    return sums.select(*SUBREGION, subregion_key(metric), *class_fractions(classes))
