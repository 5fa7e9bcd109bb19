"""Split a coarse projected class into finer classes, allocating its area by observed shares.

The projected table is read once and not shuffled: each row is joined to its subregion's shares,
and target rows are exploded into one row per class. Area is lost in two distinguishable cases:
an observed total of zero gives areas of 0, and an unobserved subregion gives null areas.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    lit,
    struct,
    when,
)

from landloom.distributed.joins import Dimension, join_dimension, join_lookup
from landloom.functions.areas import positive, row_total, share_or_zero
from landloom.functions.years import (
    KNOWN_AREA,
    normalise_years,
    get_year_column_names,
    build_year_updates,
    get_years,
)
from landloom.operators.shares import (
    METRIC_SUBREGION_KEY,
    validate_classes,
    class_fractions,
    class_sums,
    sum_observed,
    sum_observed_by_metric,
)
from landloom.schema import COVER_CLASSES, SUBREGION, quoted, require_columns

# Index of a new row's class in the class list; PASSTHROUGH_BLOCK on rows that were not split.
BLOCK_COLUMN = "_block"
PASSTHROUGH_BLOCK = -1
SHARES_COLUMN = "_shares"


def is_target(target: str) -> Column:
    """Check whether the row's class equals ``target``. Null-safe: a null class gives false."""
    return col("landclass").eqNullSafe(target)


def filter_target_class(projected: DataFrame, target: str) -> DataFrame:
    """Return the rows whose class is ``target``."""
    return projected.filter(is_target(target))


def filter_other_classes(projected: DataFrame, target: str) -> DataFrame:
    """Return the rows whose class is not ``target``, including those with a null class."""
    return projected.filter(~is_target(target))


def join_fractions(
    projected: DataFrame,
    observed: DataFrame,
    classes: Sequence[str],
    metric: str | None,
) -> DataFrame:
    """Add ``SHARES_COLUMN``: the subregion's shares in class order, or null if it is unobserved.

    If ``metric`` is None, each row's ``metric`` column identifies it as a basin or a zone.
    """
    join_keys = SUBREGION if metric else METRIC_SUBREGION_KEY
    require_columns(projected, join_keys, "the projected table")
    if metric:
        sums = sum_observed(observed, classes, metric)
    else:
        sums = sum_observed_by_metric(observed, classes)
    shares = sums.select(
        *join_keys, array(*class_fractions(classes)).alias(SHARES_COLUMN)
    )
    joined = join_dimension(projected, shares, join_keys, "left")
    return joined.select(*map(quoted, projected.columns), SHARES_COLUMN)


def fan_out_classes(
    projected: DataFrame, target: str, classes: Sequence[str]
) -> DataFrame:
    """Explode target rows into one per class and pass others through, adding ``BLOCK_COLUMN``."""
    blocks = when(is_target(target), lit(list(range(len(classes)))))
    exploded = projected.withColumn(
        BLOCK_COLUMN, explode(blocks.otherwise(lit([PASSTHROUGH_BLOCK])))
    )
    new_class = get(lit(list(classes)), col(BLOCK_COLUMN))
    return exploded.withColumn("landclass", coalesce(new_class, "landclass"))


def block_share(shares_column: str = SHARES_COLUMN) -> Column:
    """Return an exploded row's share of the original area, or 1 for a passthrough row."""
    return when(col(BLOCK_COLUMN) == PASSTHROUGH_BLOCK, 1.0).otherwise(
        get(shares_column, col(BLOCK_COLUMN))
    )


def block_order() -> Column:
    """Return the sort order for split files: new classes in reverse, then passthrough rows."""
    return col(BLOCK_COLUMN).desc()


def scale_years(df: DataFrame, factor: Column, years: Sequence[int]) -> DataFrame:
    """Multiply only the listed years by ``factor``, and convert NaN to null in all year columns."""
    unscaled_years = [year for year in get_years(df) if year not in years]
    updates = build_year_updates(
        "nanvl({area} * _factor, NULL)", years
    ) | build_year_updates(KNOWN_AREA, unscaled_years)
    return df.withColumn("_factor", factor).withColumns(updates).drop("_factor")


def split_landclass_with_blocks(
    projected: DataFrame,
    observed: DataFrame,
    target: str,
    classes: Sequence[str],
    metric: str | None = "basin_id",
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Split as in ``split_landclass``, keeping ``BLOCK_COLUMN`` for sorting the output file."""
    years = get_years(projected) if years is None else normalise_years(years)
    require_columns(
        projected, ["landclass", *get_year_column_names(years)], "the projected table"
    )
    exploded = fan_out_classes(
        join_fractions(projected, observed, classes, metric), target, classes
    )
    return scale_years(exploded, block_share(), years).drop(SHARES_COLUMN)


def split_landclass(
    projected: DataFrame,
    observed: DataFrame,
    target: str,
    classes: Sequence[str],
    metric: str | None = "basin_id",
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Replace each ``target`` row with one row per class, scaled by that class's observed share.

    ``years`` defaults to every year column; omitted years are copied unscaled to each new row.
    New rows are not merged with existing rows of their class. ``projected`` may be a streaming
    DataFrame.
    """
    return split_landclass_with_blocks(
        projected, observed, target, classes, metric, years
    ).drop(BLOCK_COLUMN)


def split_by_rules(
    projected: DataFrame, observed: DataFrame, rules: DataFrame
) -> DataFrame:
    """Split every ``target_landclass`` in ``rules`` into its ``cover_class`` rows, in one pass.

    Each row's ``metric`` identifies it as a basin or a zone. Rules without a valid cover class are
    ignored, and new rows are not split recursively.
    """
    replacements = (
        rules.filter(col("cover_class").isin(*COVER_CLASSES))
        .groupBy(col("target_landclass").alias("landclass"))
        .agg(collect_set("cover_class").alias("_classes"))
    )
    observed_sums = sum_observed_by_metric(observed, COVER_CLASSES).select(
        *METRIC_SUBREGION_KEY, struct(*COVER_CLASSES).alias("_observed")
    )
    df = join_lookup(projected, replacements, ["landclass"], "left")
    df = join_dimension(df, observed_sums, METRIC_SUBREGION_KEY, "left")
    df = df.withColumn("_class", explode_outer("_classes"))

    new_class = col("_class")
    observed_areas = col("_observed")
    class_area = coalesce(
        *(when(new_class == name, observed_areas[name]) for name in COVER_CLASSES)
    )
    total = row_total(
        when(array_contains("_classes", name), observed_areas[name]).otherwise(0.0)
        for name in COVER_CLASSES
    )
    share = when(new_class.isNull(), 1.0).when(
        observed_areas.isNotNull(), share_or_zero(class_area, total)
    )
    return (
        scale_years(df, share, get_years(projected))
        .withColumn("landclass", coalesce(new_class, "landclass"))
        .select(*map(quoted, projected.columns))
    )


def split_conserving_area(
    projected: DataFrame,
    observed: DataFrame,
    target: str,
    classes: Sequence[str],
    metric: str = "basin_id",
) -> DataFrame:
    """Split the ``target`` rows so that the new rows always sum to the original area.

    Only positive observations are used. A subregion with none falls back to regional shares, then
    global shares, then equal shares; ``share_source`` records which was used.
    """
    validate_classes(classes)
    subregions = Dimension.measure(
        observed.groupBy("region_id", col(quoted(metric)).alias("metric_id")).agg(
            *(F.sum(positive(name)).alias(name) for name in classes)
        )
    )
    shares = when(row_total(classes) > 0, array(*class_fractions(classes)))
    global_shares = subregions.rows.agg(*class_sums(classes)).select(shares).first()[0]

    df = filter_target_class(projected, target)
    for level, keys in (("_subregion", SUBREGION), ("_region", ("region_id",))):
        sums = subregions.rows.groupBy(*keys).agg(*class_sums(classes))
        level_shares = Dimension(
            sums.select(*keys, shares.alias(level)), subregions.fits
        )
        df = level_shares.join_onto(df, keys, "left")

    resolved_shares = coalesce(
        "_subregion", "_region", lit(global_shares or [1 / len(classes)] * len(classes))
    )
    share_source = (
        when(col("_subregion").isNotNull(), "subregion")
        .when(col("_region").isNotNull(), "region")
        .otherwise("world" if global_shares else "even")
    )
    df = fan_out_classes(df, target, classes).select(
        *map(quoted, projected.columns),
        share_source.alias("share_source"),
        get(resolved_shares, col(BLOCK_COLUMN)).alias("share"),
    )
    return scale_years(df, col("share"), get_years(projected))
