"""Transform the model's long-format allocations into the wide projected table.

Years are pivoted first, grouped by raw region and label. This is the only step that processes
every row, and it partially aggregates before the shuffle. Labels are then decoded and looked up
once per time series instead of once per row.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when

from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.areas import or_zero
from landloom.functions.columns import prevent_pushdown
from landloom.functions.labels import STANDARD_GRAMMAR, LabelGrammar
from landloom.functions.years import normalise_years, build_year_columns
from landloom.operators.lookups import Lookups, join_basin_id, join_region_id
from landloom.schema import MODEL_YEARS, PROJECTED_KEY, SUBREGION, require_columns

RAW_SERIES_KEY = ("region", "land_allocation")


def filter_years(
    allocations_df: DataFrame, years: Iterable[int] = MODEL_YEARS
) -> DataFrame:
    """Filter allocations to the given years."""
    return allocations_df.filter(col("year").isin(list(years)))


def drop_columns(allocations_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select region, label, year, value and ``by``. Later steps sum across dropped dimensions."""
    required_columns = [*by, *RAW_SERIES_KEY, "year", "value"]
    require_columns(allocations_df, required_columns, "the allocations")
    return allocations_df.select(*required_columns)


def pivot_years(
    df: DataFrame, keys: Sequence[str], years: Sequence[int], *extra_aggs: Column
) -> DataFrame:
    """Sum ``value`` into one column per year, alongside any ``extra_aggs``.

    Missing values count as 0, so a result is null only when the year has no rows. Filtered sums
    need one shuffle, whereas ``pivot`` needs two.
    """
    year_sums = build_year_columns("sum(_area) FILTER (WHERE year = {year})", years)
    return (
        df.withColumn("_area", or_zero("value"))
        .groupBy(*keys)
        .agg(*year_sums, *extra_aggs)
    )


def build_raw_series(
    allocations_df: DataFrame, years: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Build one wide row per region, label and ``by`` group with data in the given years."""
    filtered_df = filter_years(drop_columns(allocations_df, by), years)
    return pivot_years(filtered_df, [*by, *RAW_SERIES_KEY], years)


def decode_labels(df: DataFrame, grammar: LabelGrammar = STANDARD_GRAMMAR) -> DataFrame:
    """Add ``base_class``, ``glu_name``, ``water_use`` and ``landclass`` from ``land_allocation``.

    All four are null if the label is null or contains no basin name.
    """
    tokens = col("_tokens")
    is_decodable = col("glu_name").isNotNull()
    return (
        df.withColumn(
            "_tokens", prevent_pushdown(grammar.tokens(col("land_allocation")))
        )
        .withColumn("glu_name", grammar.basin(tokens))
        .withColumns(
            {
                "base_class": when(is_decodable, grammar.base_class(tokens)),
                "water_use": when(is_decodable, grammar.water_use(tokens)),
            }
        )
        .withColumn("landclass", concat("base_class", "water_use"))
        .drop("_tokens")
    )


def find_undecodable_rows(
    allocations_df: DataFrame,
    years: Iterable[int] = MODEL_YEARS,
    grammar: LabelGrammar = STANDARD_GRAMMAR,
) -> DataFrame:
    """Return rows in the given years that extraction drops because of an undecodable label."""
    return filter_years(allocations_df, years).filter(
        ~grammar.is_decodable(col("land_allocation"))
    )


def resolve_subregion_ids(
    df: DataFrame, lookups: Lookups, grammar: LabelGrammar = STANDARD_GRAMMAR
) -> DataFrame:
    """Decode each label and add ``region_id`` and ``metric_id``, keeping unmatched rows."""
    with_region_df = join_region_id(decode_labels(df, grammar), lookups.regions)
    return join_basin_id(with_region_df, lookups.basins)


def drop_unmapped(df: DataFrame) -> DataFrame:
    """Drop rows where either subregion key column is null."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in SUBREGION))


def sum_management(
    series_df: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Sum series by ``keys``, merging the high and low management levels."""
    return series_df.groupBy(*keys).agg(*build_year_columns("sum({area})", years))


def project_series(
    series_df: DataFrame,
    lookups: Lookups,
    years: Sequence[int],
    by: Sequence[str] = (),
    keep_empty_years: bool = True,
    grammar: LabelGrammar = STANDARD_GRAMMAR,
) -> DataFrame:
    """Convert the output of ``build_raw_series`` to the projected table. See ``extract_land``."""
    return project_resolved_series(
        resolve_subregion_ids(series_df, lookups, grammar), years, by, keep_empty_years
    )


def project_resolved_series(
    series_df: DataFrame,
    years: Sequence[int],
    by: Sequence[str] = (),
    keep_empty_years: bool = True,
) -> DataFrame:
    """Build the projected table from ``resolve_subregion_ids`` output. See ``project_series``."""
    keys = [*by, *PROJECTED_KEY]
    mapped_df = drop_unmapped(series_df)
    wide_df = sum_management(
        mapped_df.withColumnRenamed("region", "region_name"), keys, years
    )
    if not keep_empty_years:
        wide_df = checkpoint_dataframe(wide_df)
        non_null_counts = wide_df.agg(
            *build_year_columns("count({area})", years)
        ).first()
        years = [year for year, count in zip(years, non_null_counts) if count]
    return wide_df.select(*keys, *build_year_columns("coalesce({area}, 0D)", years))


def extract_land(
    allocations_df: DataFrame,
    lookups: Lookups,
    years: Iterable[int] = MODEL_YEARS,
    by: Sequence[str] = (),
    keep_empty_years: bool = True,
    grammar: LabelGrammar = STANDARD_GRAMMAR,
) -> DataFrame:
    """Return one row per region, basin and land class, with a column per year and 0 for gaps.

    Rows with an undecodable label or an unknown region or basin are dropped. Values are summed
    without unit conversion, and across runs unless ``by`` includes ``scenario``. If
    ``keep_empty_years`` is false, years with no remaining rows are omitted, which requires
    evaluating the table eagerly.
    """
    years = normalise_years(years)
    series_df = build_raw_series(allocations_df, years, by)
    return project_series(series_df, lookups, years, by, keep_empty_years, grammar)


def rename_fields(
    projected_df: DataFrame, region_col: str, basin_col: str
) -> DataFrame:
    """Rename the region and basin name columns, leaving the ID columns unchanged."""
    renames = {"region_name": region_col, "glu_name": basin_col}
    return projected_df.toDF(
        *(renames.get(column, column) for column in projected_df.columns)
    )


def build_label_catalogue(
    allocations_df: DataFrame, grammar: LabelGrammar = STANDARD_GRAMMAR
) -> DataFrame:
    """Return each distinct label with its decoded fields and row count."""
    labels_df = allocations_df.groupBy("land_allocation").agg(
        F.count("*").alias("row_count")
    )
    return decode_labels(labels_df, grammar).select(
        "land_allocation",
        col("glu_name").isNotNull().alias("is_valid"),
        "base_class",
        "glu_name",
        "water_use",
        "landclass",
        "row_count",
    )
