"""Find the training documents that contain a benchmark's test items.

Spark builds a BM25 inverted index of the items. Every passage of every document is run as a query
using block-max WAND, and each candidate is verified by measuring the text's overlap with the
item's question and answer.

The index is built on the executors, in shards of bounded size. A single small shard is broadcast,
so the documents are not shuffled. A larger index is never collected: the documents are hash
partitioned, and every shard is replicated to each partition and searched in turn. Either way, the
documents are read and tokenized once.
"""

import math
import pickle
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.staging import staged
from landloom.functions.columns import prevent_pushdown
from landloom.llm.columns import let, packed_row, unpack_rows
from landloom.llm.leak_search import (
    FULL_SCORE,
    LEAK_TYPE,
    LeakRules,
    LeakSearch,
    Passages,
    hash_words,
    tokenize_words,
)
from landloom.llm.tasks import bounded_slices, map_rows
from landloom.schema import require_columns

_LEAK_LIST_TYPE = pa.list_(LEAK_TYPE)
_MATCH_SCHEMA = pa.schema({"row": pa.int64(), "leak": LEAK_TYPE})
_TEXT_BYTES_PER_BATCH = 1 << 20


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    index_words: int = 500_000,
    party_bytes: int = 1 << 26,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array, sorted by ``item_id``, to each document.

    ``benchmark`` has ``item_id`` and either ``question`` and ``answer``, or a single ``text``. In
    a ``text``, the answer is whatever follows the last question mark, or else the last third of
    the words. Each leak records what ``leaked`` (the ``item``, only its ``question`` or ``answer``,
    or a verbatim ``fragment``), the retrieval ``score`` and both overlaps. Matching ignores case,
    whitespace and punctuation.

    Each task holds a shard of about ``index_words`` words and up to about ``party_bytes`` of text.
    All shards use benchmark-wide statistics, so neither setting affects the result.

    Null or empty texts are clean, and long texts and items are not truncated. Items too short to
    indicate contamination never match; ``find_skipped_items`` lists them. An item missing its
    question or answer is evaluated on the other part, with a null overlap for the missing one. If
    a text leaks an item twice, the larger overlap is reported, with ties broken by earliest
    position. Duplicate items count once, and duplicate documents get identical results. Ids may be
    null. Existing ``contaminated`` and ``leaks`` columns are overwritten. With an empty benchmark
    all documents are clean, and empty ``documents`` produce no rows.
    """
    require_columns(documents, ["doc_id", "text"], "the documents")
    items = staged(
        _prepare_items(benchmark).where(_n_words() >= max(rules.least_words, 1))
    )
    shards = _build_index_shards(items, rules, index_words)
    rows = documents.select(packed_row())
    if shards.count() <= 1 and Dimension.of_stored(shards).fits:
        with_leaks = rows.withColumn(
            "leaks", prevent_pushdown(_search_map_side(shards, rules))
        )
    else:
        with_leaks = _search_with_replicated_join(rows, shards, rules, party_bytes)
    flagged = with_leaks.withColumns(
        {
            "contaminated": size("leaks") > 0,
            "leaks": sort_array(array_distinct("leaks")),
        }
    )
    return unpack_rows(flagged, "contaminated", "leaks")


def find_skipped_items(
    benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the ``item_id`` and ``n_words`` of items too short to indicate contamination."""
    lengths = _prepare_items(benchmark).select("item_id", _n_words().alias("n_words"))
    return lengths.where(col("n_words") < max(rules.least_words, 1))


def _n_words() -> Column:
    return size("question") + size("answer")


def _text() -> Column:
    return coalesce("packed_row.text", lit("")).alias("text")


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize and deduplicate the items, and add a non-null surrogate key ``item``."""
    fields = (
        ["question", "answer"]
        if {"question", "answer"} <= {*benchmark.columns}
        else ["text"]
    )
    require_columns(benchmark, ["item_id", *fields], "the benchmark")
    items = map_rows(
        benchmark.select(col("item_id").cast("bigint"), *fields),
        _split_items,
        "item_id bigint, question array<bigint>, answer array<bigint>",
    )
    key = xxhash64("item_id", size("question"), "question", "answer")
    return items.distinct().withColumn("item", key)


def _split_items(items: Iterator[dict]) -> Iterator[dict]:
    for item in items:
        if "text" in item:
            item["question"], _, item["answer"] = (item["text"] or "").rpartition("?")
        question, answer = (
            hash_words(chain(*tokenize_words(item[p]))) for p in ("question", "answer")
        )
        if "text" in item and not len(question):
            split_at = len(answer) - len(answer) // 3
            question = answer[:split_at]
            answer = answer[split_at:]
        yield {"item_id": item["item_id"], "question": question, "answer": answer}


def _build_excerpts(rules: LeakRules) -> Column:
    """Build overlapping windows over the item, plus each shorter part that can leak on its own."""

    def sliding_windows(words: Column) -> Column:
        # Shift the last window back to full length, because a short one would match too easily.
        last_start = greatest(size(words) - rules.excerpt_words + 1, lit(1))
        return transform(
            sequence(
                lit(1), last_start + rules.excerpt_step - 1, lit(rules.excerpt_step)
            ),
            lambda start: F.slice(words, least(start, last_start), rules.excerpt_words),
        )

    short_parts = F.filter(
        array("question", "answer"),
        lambda part: size(part).between(
            rules.distinctive_words, rules.excerpt_words - 1
        ),
    )
    excerpts = concat(let(concat("question", "answer"), sliding_windows), short_parts)
    return F.filter(excerpts, lambda words: size(words) > 0)


def _build_postings(
    excerpts: DataFrame, n_excerpts: int, n_words: int, rules: LeakRules
) -> DataFrame:
    """Compute each term's ``impact``: its share of its excerpt's BM25 score against itself."""
    term_freqs = (
        excerpts.select(
            "*", size("words").alias("length"), explode("words").alias("term")
        )
        .groupBy("item", "excerpt", "length", "term")
        .agg(count("*").alias("tf"))
    )
    terms = excerpts.select(explode(array_distinct("words")).alias("term"))
    tf, doc_freq = col("tf"), col("count")
    idf = log1p((n_excerpts - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = 1 - rules.b + rules.b * col("length") * (n_excerpts / n_words)
    weight = idf * tf * (rules.k1 + 1) / (tf + rules.k1 * length_norm)
    normalized_weight = weight / F.sum(weight).over(
        Window.partitionBy("item", "excerpt")
    )
    return join_dimension(term_freqs, terms.groupBy("term").count(), ["term"]).select(
        "item", "excerpt", "term", ceil(normalized_weight * FULL_SCORE).alias("impact")
    )


def _build_index_shards(
    items: DataFrame, rules: LeakRules, index_words: int
) -> DataFrame:
    """Stage the index, one file per ``shard``. Each is a pickled ``LeakSearch`` of whole items."""
    excerpts = items.select(
        "item", posexplode(_build_excerpts(rules)).alias("excerpt", "words")
    )
    n_excerpts, n_words = excerpts.agg(count("*"), F.sum(size("words"))).first()
    postings = (
        _build_postings(excerpts, n_excerpts, n_words or 1, rules)
        .groupBy("item")
        .agg(collect_list(struct("excerpt", "term", "impact")).alias("postings"))
    )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            index = LeakSearch(pa.Table.from_batches(shard_batches), rules)
            yield pa.record_batch({"shard": [pickle.dumps(index)]})

    n_shards = math.ceil((n_words or 1) / index_words)
    return staged(
        items.select("item", "item_id", array("question", "answer").alias("parts"))
        .join(postings, "item")
        .repartitionById(n_shards, pmod("item", lit(n_shards)).cast("int"))
        .mapInArrow(build_shard, "shard binary")
    )


def _iter_passage_batches(
    texts: pa.Array, rules: LeakRules
) -> Iterator[tuple[slice, Passages]]:
    for chunk in bounded_slices(
        pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH
    ):
        yield chunk, Passages(texts[chunk].to_pylist(), rules)


def _search_map_side(shards: DataFrame, rules: LeakRules) -> Column:
    shard_row = shards.first()
    if not shard_row:
        return array().cast(from_arrow_type(_LEAK_LIST_TYPE))
    index_bc = shards.sparkSession.sparkContext.broadcast(pickle.loads(shard_row.shard))

    @arrow_udf(from_arrow_type(_LEAK_LIST_TYPE))
    def search_leaks(texts: pa.Array) -> pa.Array:
        leaks = (
            index_bc.value.leaks(passages)
            for _, passages in _iter_passage_batches(texts, rules)
        )
        return pa.array(list(chain.from_iterable(leaks)), _LEAK_LIST_TYPE)

    return search_leaks(_text())


def _search_with_replicated_join(
    rows: DataFrame, shards: DataFrame, rules: LeakRules, party_bytes: int
) -> DataFrame:
    """Add ``leaks`` using a fragment-and-replicate join that shuffles each text only once."""
    rows = staged(
        rows.withColumns(
            {"row": monotonically_increasing_id(), "size": octet_length(_text())}
        )
    )
    n_partitions = math.ceil((rows.agg(F.sum("size")).first()[0] or 1) / party_bytes)
    texts = rows.select(
        pmod(F.hash("row"), lit(n_partitions)).alias("party"), "row", _text()
    )

    # Replicate the shards in two stages, so that no single task writes a copy for every partition.
    fanout = math.isqrt(n_partitions)
    replicas = (
        shards.withColumn("relay", explode(sequence(lit(0), lit(fanout - 1))))
        .repartitionById(fanout, "relay")
        .selectExpr(
            "shard", f"explode(sequence(relay, {n_partitions - 1}, {fanout})) AS party"
        )
    )
    leaks_by_row = (
        texts.unionByName(replicas, allowMissingColumns=True)
        .repartitionById(n_partitions, "party")
        .sortWithinPartitions(isnull("row"))
        .mapInArrow(partial(_search_fragment, rules), from_arrow_schema(_MATCH_SCHEMA))
        .groupBy("row")
        .agg(collect_list("leak").alias("leaks"))
    )
    joined = join_dimension(rows, leaks_by_row, ["row"], "left")
    return joined.withColumn("leaks", coalesce("leaks", array()))


def _search_fragment(
    rules: LeakRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer a partition's passages and query each shard with them. Texts must precede shards."""
    buffered: list[tuple[list[int], Passages]] = []
    for batch in batches:
        texts = batch.select(["row", "text"]).drop_null()
        for chunk, passages in _iter_passage_batches(texts["text"], rules):
            buffered.append((texts["row"][chunk].to_pylist(), passages))
        for shard in batch["shard"].drop_null():
            index = pickle.loads(shard.as_buffer())
            for row_ids, passages in buffered:
                results = zip(row_ids, index.leaks(passages))
                matches = [
                    {"row": row, "leak": leak}
                    for row, leaks in results
                    for leak in leaks
                ]
                yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)
