"""Size-bounded Bloom filters that let most non-matching rows skip a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.columns import as_column, long_array

# Caps the filter at 512 KiB. With more keys than words, the false positive rate rises gradually.
_MAX_WORDS = 1 << 16

# A key sets one bit in each word of its block. A full block's false positive rate is under 0.5%.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16
_BYTES_PER_BLOCK = 72


def build_bloom_predicate(keys_df: DataFrame, on: Sequence[str]) -> Column:
    """Build a Bloom filter predicate that is true for rows whose ``on`` key is in ``keys_df``.

    False positives are rare. Nulls compare equal, and numbers are compared as strings.
    ``keys_df`` is read twice, so it should be materialized.
    """
    key_hash = xxhash64(*(col(name).cast("string") for name in on))
    num_words = min(
        keys_df.agg(approx_count_distinct(key_hash)).first()[0] + 1, _MAX_WORDS
    )
    word_index = pmod(key_hash, lit(num_words))
    mask = lit(0)
    for shift in (46, 52, 58):
        bit_index = shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    words_by_index = dict(keys_df.groupBy(word_index).agg(bit_or(mask)).collect())
    bitmap = long_array(words_by_index.get(index, 0) for index in range(num_words))
    return bitmap[word_index].bitwiseAND(mask) == mask


def sift(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``on`` key may be in ``keys_df`` and definite non-matches.

    Like ``build_bloom_predicate``, for millions of keys: the Bloom filter is a broadcast table that
    grows with the key count, up to ``max_bytes``. Key column types must match on both sides.
    """
    key_hash = xxhash64(*map(as_column, on))
    num_blocks = (
        min(keys_df.count() // _KEYS_PER_BLOCK, max_bytes // _BYTES_PER_BLOCK) + 1
    )
    block_index = pmod("_key", lit(num_blocks))
    masks = {
        f"_word{n}": expr(
            f"shiftleft(1L, int(shiftrightunsigned(_key, {58 - 6 * n}) & 63))"
        )
        for n in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (bit_or(mask).alias(word_col) for word_col, mask in masks.items())
    bloom_df = (
        keys_df.select(key_hash.alias("_key"))
        .groupBy(block_index.alias("_block"))
        .agg(*word_aggs)
    )
    joined_df = df.withColumn("_key", key_hash).join(
        broadcast(checkpoint_dataframe(bloom_df)), block_index == col("_block"), "left"
    )
    might_match = lit(True)
    for word_col, mask in masks.items():
        might_match &= zeroifnull(word_col).bitwiseAND(mask) != 0
    columns = [as_column(name) for name in df.columns]
    return joined_df.filter(might_match).select(columns), joined_df.filter(
        ~might_match
    ).select(columns)
