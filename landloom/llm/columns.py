"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    isnull,
    lit,
    lower,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from landloom.functions.columns import long_array

MAX_LONG = 2**63 - 1

# Non-null composite key that only duplicate rows share, even when ids are missing or reused.
# Rows without an id sort last.
DOCUMENT_KEY = ("lacks_id", "id", "text_hash")

_PACKED_ROW_COLUMN = "packed_row"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ``translate`` is slow, so pure ASCII text uses ``lower`` instead."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)


def id_nulls_last(name: str) -> Column:
    """Return the id as a non-null join and sort key, with null ids sorting last."""
    return coalesce(col(name).cast("bigint"), lit(MAX_LONG))


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``."""
    return [
        isnull("doc_id").alias("lacks_id"),
        zeroifnull(col("doc_id").cast("bigint")).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def extract_doc_id(key: Column) -> Column:
    """Extract the nullable ``doc_id`` from a ``DOCUMENT_KEY`` struct."""
    return when(~key["lacks_id"], key["id"])


def packed_row() -> Column:
    """Pack all columns into a struct to avoid name collisions with temporary columns."""
    return struct("*").alias(_PACKED_ROW_COLUMN)


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack ``packed_row`` and append ``result_columns``, replacing columns of the same name."""
    names = [
        name
        for name in df.schema[_PACKED_ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col(_PACKED_ROW_COLUMN)[name].alias(name) for name in names), *result_columns
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it inside a higher-order array function."""
    return transform(array(value), lambda x: body(x))[0]


def search_sorted(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements that are at most ``value`` using binary search. Return 0 for null."""
    steps = long_array(1 << bit for bit in reversed(range(length.bit_length()))).cast(
        "array<int>"
    )

    def search(target: Column) -> Column:
        def advance(rank: Column, step: Column) -> Column:
            return when(
                get(sorted_array, rank + step - 1) <= target, rank + step
            ).otherwise(rank)

        return aggregate(steps, lit(0), advance)

    return let(value, search)


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
