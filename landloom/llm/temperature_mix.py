"""Temperature-based mixing of corpus sources, with block sampling up to a token budget.

A source's weight is its share of tokens raised to an exponent and normalised. An exponent of 1
keeps the original distribution, and 0 gives uniform weights. The exponent is found by bisection:
low enough to reach a target entropy, but not so low that a small source exceeds the epoch limit.

To sample by these weights, each source's documents are hashed into blocks. Every epoch visits the
blocks in a new permutation until the source's quota is reached. The permutations are closed-form
expressions, so each document only needs its source's cutoff, and texts are not shuffled unless
there are too many sources to broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.ranking import with_group_row_number
from landloom.distributed.staging import staged
from landloom.functions.columns import prevent_pushdown
from landloom.llm.columns import (
    MAX_LONG,
    packed_row,
    text_or_empty,
    hash_to_uniform,
    unpack_rows,
)
from landloom.llm.offsets import with_offsets
from landloom.schema import require_columns

_BISECTION_ITERATIONS = 50
_RESULT_COLUMNS = ("n_tokens", "epoch", "progress")

# A source is sampled in full before ``last_epoch``; ``rest`` is the quota left for that epoch.
_BUDGET_COLUMNS = ("source_key", "blocks", "last_epoch", "rest")

# The product of two block indices must fit in a long. Sources beyond this cap get larger blocks.
_MAX_BLOCK_BITS = 31


@dataclass(frozen=True)
class MixTarget:
    """Target distribution and sampling limits for a mix.

    The target entropy of the weights is ``entropy_bits``. If that is unset, ``evenness``
    interpolates between the entropy of the corpus (0) and that of uniform weights (1). No source is
    sampled for more than ``max_epochs``, which takes precedence over the entropy target.
    ``budget_tokens`` defaults to the size of the corpus.
    """

    evenness: float = 0.75
    entropy_bits: float | None = None
    max_epochs: float = 2.0
    budget_tokens: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.evenness <= 1 or self.max_epochs <= 0 or self.block_tokens < 1:
            raise ValueError(
                "evenness must lie from 0 to 1, and the limits must be positive"
            )


@dataclass(frozen=True)
class Mix:
    """The solved ``exponent``, the per-source plan (``sources``) and the sampled rows (``draws``).

    ``listing`` has the same draws with only the ``doc_id`` and ``source`` of their documents, and
    can be read without scanning any text.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame
    listing: DataFrame


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Solve for the exponent, given ``source_counts[i]`` sources of ``sizes[i]`` tokens each."""
    total = float(sizes @ source_counts)
    budget = total if target.budget_tokens is None else target.budget_tokens
    if budget > target.max_epochs * total:
        raise ValueError(
            f"{total:.0f} tokens cannot fill the budget in {target.max_epochs} epochs"
        )
    if len(sizes) == 1:
        return 1.0

    def weights(exponent: float) -> np.ndarray:
        powers = (sizes / total) ** exponent
        return powers / (powers @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ source_counts

    def exceeds_max_epochs(exponent: float) -> bool:
        return (budget * weights(exponent) / sizes).max() > target.max_epochs

    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1) + target.evenness * (entropy(0) - entropy(1))
    entropy_exponent, _ = _bisect(lambda exponent: entropy(exponent) >= target_entropy)
    _, min_exponent = _bisect(exceeds_max_epochs)
    return max(entropy_exponent, min_exponent)


def _bisect(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Return lower and upper bounds on the exponent in [0, 1] where ``predicate`` turns false."""
    if predicate(1.0) or not predicate(0.0):
        return (float(predicate(1.0)),) * 2
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return low, high


def mix_sources(
    documents: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> Mix:
    """Sample ``documents`` so that each ``source`` fills its weighted share of the token budget.

    ``tokens`` gives a document's length and defaults to its word count. ``sources`` has each
    source's ``tokens``, ``weight`` and ``quota``. ``draws`` has a row per document and ``epoch`` in
    which it is sampled, with its ``n_tokens`` and ``progress``, its block's position in the
    schedule from 0 to 1. Ordering by ``progress`` interleaves the sources evenly. Documents are
    never truncated, so a source falls short of its quota by less than one document, however long.
    Results are deterministic for a given seed, regardless of partitioning.

    Null sources and ids are treated as ordinary values. Documents without tokens, such as those
    with null or empty text, are never sampled. Duplicate rows are sampled together, and sources of
    equal size get equal weights. Existing ``n_tokens``, ``epoch`` and ``progress`` columns are
    overwritten. Empty input produces empty ``sources`` and ``draws``.
    """
    require_columns(documents, ["doc_id", "text", "source"], "the documents")
    sampling_cols = _build_sampling_columns(target.seed, tokens)
    doc_index = staged(documents.select("doc_id", "source", *sampling_cols)).filter(
        "n_tokens > 0"
    )
    sizes = staged(
        doc_index.groupBy("source_key", "source").agg(F.sum("n_tokens").alias("tokens"))
    )
    exponent, sources = _plan_sources(sizes, target)
    cutoffs = Dimension.measure(
        _compute_cutoffs(
            doc_index, _compute_budgets(sources, target.block_tokens), target.seed
        )
    )
    visits = transform(sequence(lit(0), "last_epoch"), lambda n: _visit(n, target.seed))

    def sample_rows(df: DataFrame) -> DataFrame:
        return (
            cutoffs.join_onto(df, ["source_key"])
            .select("*", posexplode(visits).alias("epoch", "visit"))
            .filter("visit < last_visit OR (visit = last_visit AND key <= last_key)")
            .withColumn("progress", (col("visit") + 0.5) / (col("last_visit") + 1))
        )

    packed_docs = documents.select(
        packed_row(), inline(array(struct(*sampling_cols)))
    ).filter("n_tokens > 0")
    listing = sample_rows(doc_index).select("doc_id", "source", *_RESULT_COLUMNS)
    return Mix(
        exponent,
        sources.drop("source_key"),
        unpack_rows(sample_rows(packed_docs), *_RESULT_COLUMNS),
        listing,
    )


def schedule_draws(
    draws: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Recompute ``epoch`` and ``progress`` for draws that were stored as plain documents.

    A document's draws are assigned to consecutive epochs, and each epoch visits its source's blocks
    in the permutation used by ``mix_sources``. A fully sampled source keeps the exact order of the
    mix; a downsampled source gets its block count from the sampled tokens. Documents are jittered
    within their block's interval, so ``progress`` is uniform from 0 to 1, without ties.

    All rows are preserved, including those with null, empty or very long text, or a null id or
    source. Duplicate rows count as additional draws. Existing ``epoch`` and ``progress`` columns
    are overwritten. Empty input produces an empty result.
    """
    require_columns(draws, ["doc_id", "text", "source"], "the draws")
    sampling_cols = _build_sampling_columns(target.seed, tokens)
    draw_counts = staged(draws.groupBy(*sampling_cols).count())
    block_counts = draw_counts.groupBy("source_key").agg(
        _block_count(F.sum("n_tokens"), target.block_tokens)
    )
    last_visits = (
        join_dimension(draw_counts, block_counts, ["source_key"])
        .groupBy("source_key", "blocks")
        .agg(
            F.max(_visit((col("count") - 1).cast("int"), target.seed)).alias(
                "last_visit"
            )
        )
    )

    # Duplicates are interchangeable, so the input partition id can spread them across sort ranges.
    rows = draws.select(
        packed_row(), *sampling_cols, spark_partition_id().alias("piece")
    ).drop("n_tokens")
    duplicate_keys = Dimension.of_stored(draw_counts.filter("count > 1").select("key"))
    duplicate_rows = with_group_row_number(
        duplicate_keys.join_onto(rows, ["key"], "semi"), ["key"], ["piece"], "draw"
    )
    unique_rows = duplicate_keys.join_onto(rows, ["key"], "anti").withColumn(
        "draw", lit(1)
    )
    position = _visit(col("epoch"), target.seed) + hash_to_uniform("key", "epoch")
    scheduled = (
        join_dimension(
            unique_rows.unionByName(duplicate_rows), last_visits, ["source_key"]
        )
        .withColumn("epoch", (col("draw") - 1).cast("int"))
        .withColumn("progress", position / (col("last_visit") + 1))
    )
    return unpack_rows(scheduled, "epoch", "progress")


def _build_sampling_columns(seed: int, tokens: Column | None) -> list[Column]:
    if tokens is None:
        tokens = regexp_count(text_or_empty(), lit(r"\S+"))
    return [
        xxhash64("source").alias("source_key"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        tokens.cast("bigint").alias("n_tokens"),
    ]


def _block_count(tokens: Column, block_tokens: int) -> Column:
    """Return a source's number of ``blocks``, which is always a power of two."""
    bits = zeroifnull(ceil(log2(ceil(tokens / block_tokens))))
    return F.pow(2, least(bits, lit(_MAX_BLOCK_BITS))).cast("bigint").alias("blocks")


def _plan_sources(sizes: DataFrame, target: MixTarget) -> tuple[float, DataFrame]:
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct source sizes.
    histogram = sizes.groupBy("tokens").count().toArrow().sort_by("tokens")
    tokens, source_counts = (
        column.to_numpy().astype(np.float64) for column in histogram.columns
    )
    exponent = solve_exponent(tokens, source_counts, target) if len(histogram) else 1.0
    budget = float(
        tokens @ source_counts if target.budget_tokens is None else target.budget_tokens
    )
    weight = F.pow("tokens", exponent) / (
        math.fsum(tokens**exponent * source_counts) or 1.0
    )
    quota = least(F.round(weight * budget), floor(col("tokens") * target.max_epochs))
    return exponent, sizes.withColumns(
        {"weight": weight, "quota": quota.cast("bigint")}
    )


def _compute_budgets(sources: DataFrame, block_tokens: int) -> Dimension:
    """Compute the ``_BUDGET_COLUMNS`` for each source with a positive quota."""
    budgets = sources.filter("quota > 0").select(
        "source_key",
        _block_count(col("tokens"), block_tokens),
        expr("(quota - 1) div tokens").cast("int").alias("last_epoch"),
        expr("(quota - 1) % tokens + 1").alias("rest"),
    )
    return Dimension.of_stored(budgets)


def _visit(epoch: Column, seed: int) -> Column:
    """Return the visit index of a document's block in ``epoch``, counted per source across epochs.

    Modulo a power of two, an odd multiplier, an offset and the Gray code are each a permutation.
    """
    blocks = col("blocks")

    def permute(block: Column, step: int) -> Column:
        step_hash = xxhash64(lit(seed), "source_key", epoch, lit(step))
        multiplier = pmod(step_hash, blocks).bitwiseOR(1)
        return pmod(block * multiplier + shiftright(step_hash, 32), blocks)

    permuted = permute(pmod("key", blocks), 0)
    return epoch * blocks + permute(permuted.bitwiseXOR(shiftright(permuted, 1)), 1)


def _compute_cutoffs(doc_index: DataFrame, budgets: Dimension, seed: int) -> DataFrame:
    """Return each source's budget, its ``last_visit``, and that block's ``last_key`` within quota."""
    last_epoch_docs = budgets.join_onto(doc_index, ["source_key"]).withColumn(
        "visit", prevent_pushdown(_visit(col("last_epoch"), seed))
    )
    visits = staged(
        last_epoch_docs.groupBy(*_BUDGET_COLUMNS, "visit")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("spread", expr(f"visit % blocks * ({MAX_LONG} div blocks)"))
    )
    last_visits = (
        with_offsets(visits, ["source_key"], "spread", col("size"), "offset")
        .withColumn("room", col("rest") - col("offset"))
        .filter("room BETWEEN 1 AND size")
        .select("source_key", "visit", "room")
    )

    # Each source reaches its quota within one block, which is truncated at a document boundary.
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("source_key", "visit").orderBy("key")
    )
    return (
        join_dimension(last_epoch_docs, last_visits, ["source_key", "visit"])
        .groupBy(*_BUDGET_COLUMNS, "visit", "room", "key")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("fitting_key", when(running_total <= col("room"), col("key")))
        .groupBy(*_BUDGET_COLUMNS, col("visit").alias("last_visit"))
        .agg(F.max("fitting_key").alias("last_key"))
    )
