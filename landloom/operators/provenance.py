"""Input fingerprints that let a job detect whether its stored output is stale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, shiftright, xxhash64

from landloom.functions.columns import as_column
from landloom.functions.labels import STANDARD_GRAMMAR, LabelGrammar
from landloom.operators.extraction import (
    RAW_SERIES_KEY,
    resolve_subregion_ids,
    pivot_years,
)
from landloom.operators.lookups import Lookups
from landloom.schema import SUBREGION

FINGERPRINT_COLUMN = "made_from"


def fingerprint(*columns: Column | str) -> Column:
    """Return an aggregate hash of ``columns``, aliased as ``FINGERPRINT_COLUMN``.

    The hash is sensitive to values and duplicate rows, but independent of row order.
    """
    values = [as_column(column) for column in columns]
    row_hash = xxhash64(*values, *(value.isNull() for value in values))
    # Pairs of identical rows cancel under XOR, so also sum the hashes, truncated to avoid overflow.
    return xxhash64(
        bit_xor(row_hash), F.sum(shiftright(row_hash, 44)), count(row_hash)
    ).alias(FINGERPRINT_COLUMN)


def series_fingerprint() -> Column:
    """Return an aggregate fingerprint of the allocations for one run, region and label."""
    return fingerprint("year", "value")


def run_fingerprint() -> Column:
    """Return an aggregate fingerprint of a run's series and their resolved subregion ids."""
    return fingerprint(*RAW_SERIES_KEY, *SUBREGION, FINGERPRINT_COLUMN)


def build_fingerprinted_series(
    allocations: DataFrame,
    lookups: Lookups,
    years: Sequence[int],
    grammar: LabelGrammar = STANDARD_GRAMMAR,
) -> DataFrame:
    """Build each run's series with resolved ids, sums for ``years`` and fingerprints in one pass."""
    series = pivot_years(
        allocations, ["scenario", *RAW_SERIES_KEY], years, series_fingerprint()
    )
    return resolve_subregion_ids(series, lookups, grammar)


def compute_run_fingerprints(
    allocations: DataFrame, lookups: Lookups, grammar: LabelGrammar = STANDARD_GRAMMAR
) -> DataFrame:
    """Compute a fingerprint per ``scenario``. A lookup row affects only the runs that use it."""
    series = allocations.groupBy("scenario", *RAW_SERIES_KEY).agg(series_fingerprint())
    return (
        resolve_subregion_ids(series, lookups, grammar)
        .groupBy("scenario")
        .agg(run_fingerprint())
    )


def compute_partition_fingerprints(
    df: DataFrame, partition_col: Column, columns: Sequence[str]
) -> dict[str, int]:
    """Collect fingerprints keyed by partition value. Assumes a small number of partitions."""
    return dict(
        df.groupBy(partition_col.cast("string")).agg(fingerprint(*columns)).collect()
    )
