"""Exact Jaccard similarity self-join on word shingles, using multi-ordering prefix filtering.

Two sufficiently similar sets share at least one shingle in their prefixes under any global shingle
ordering. The join prunes candidates in four stages, none of which introduces false negatives:

1. Deduplicate identical sets into one node, and prune nodes with too many unique shingles among
   their lowest hashes. This eliminates most of a corpus while shuffling under a third of its
   shingles.
2. Sort the remaining nodes' shingles by ascending frequency. For each prefix shingle, pick a leader
   among the nodes that contain it. A node is shuffled to each of its leaders' buckets once,
   regardless of how many shingles they share.
3. Group already connected nodes into cores, whose members are not compared again. Cores grow in
   trial passes (see ``meetings``) or, when counting links, consist of sets so close to a leader
   that every pair links. A huge near-duplicate cluster therefore costs a few tiles per member.
4. Split each bucket into blocks of bounded size. A task compares the prefixes of two blocks and
   keeps the pairs that share a shingle under the frequency ordering and every shuffled ordering.
   Full sets are fetched only to verify those candidates. Tasks return counts and spanning trees
   instead of pairs, and the trees are merged into connected components.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.staging import staged, staged_briefly
from landloom.functions.columns import prevent_pushdown
from landloom.llm.columns import DOCUMENT_KEY, MAX_LONG, extract_doc_id, hash_to_uniform
from landloom.llm.distinct_sets import (
    summarise_shingle_sets,
    deduplicate_sets,
    select_keyed_texts,
    assign_node_ids,
    keep_representatives,
    recompute_shingle_sets,
    with_representatives,
)
from landloom.llm.meetings import PASSIVE, SETTLED, CandidateMatcher
from landloom.llm.shingle_sets import (
    SimilarityConfig,
    share_prefixes,
    compute_shuffled_prefixes,
)

# The prefilter samples this multiple of the fraction of shingles a set may leave unmatched.
_PREFILTER_MARGIN = 1.5

# Shingles in at most this many sets count as equally rare, which keeps the frequency table small.
_RARITY_THRESHOLD = 4


def find_similar_documents(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    block_nodes: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``n_links`` is
    the number of other rows directly linked to it. ``count_links`` requires verifying pairs that
    are already connected, which is much more expensive for large, loosely connected near-duplicate
    clusters. ``block_nodes`` only controls how work is split. Shingles are compared by 64-bit hash.

    Null, empty and blank texts have no shingles and no links. Long texts are not truncated.
    Duplicate rows link to each other. Null ids sort last, and rows with the same id are treated as
    separate documents. Other columns are ignored. Empty input produces empty output.
    """
    members = _assign_components(documents, similarity, count_links, block_nodes)
    return members.select(
        extract_doc_id(struct(*DOCUMENT_KEY)).alias("doc_id"),
        col("size").alias("n_shingles"),
        extract_doc_id(col("keeper")).alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_similar_documents`` component.

    Ties are broken by a hash of the text, and only one copy of the selected row is kept. Rows
    without words are always kept. All input columns are preserved, regardless of name.
    """
    members = _assign_components(
        documents, similarity, count_links=False, block_nodes=512
    )
    return keep_representatives(documents, members)


def _assign_components(
    documents: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    block_nodes: int,
) -> DataFrame:
    """Return each row's key, ``size``, ``n_links`` and component representative (``keeper``)."""
    texts = select_keyed_texts(documents)
    members, nodes = _prefilter_sets(texts, similarity)
    sets = recompute_shingle_sets(nodes.filter("may_link"), texts, similarity.width)
    bucketed = _assign_prefix_buckets(_build_prefixes(sets, similarity), similarity)
    bucketed = staged(bucketed.join(_build_shuffled_prefixes(sets, similarity), "node"))

    is_early = array_contains("early_leaders", col("leader"))
    assignments = bucketed.withColumn(
        "leader", explode(array_distinct("prefix.leader"))
    ).select(
        "node", "size", "leader", when(is_early, 0).otherwise(PASSIVE).alias("traits")
    )
    signatures = bucketed.select("node", "prefix", "shuffled")
    matcher = CandidateMatcher(
        sets, signatures, share_prefixes, similarity, block_nodes
    )
    links = (
        _count_links(matcher, assignments)
        if count_links
        else matcher.spanning_links(assignments)
    )
    return with_representatives(members, nodes, links)


def _prefilter_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set digest, and one node per distinct set with a ``may_link`` flag."""
    sample_fraction = min(1.0, _PREFILTER_MARGIN * (100 - similarity.percent) / 100)
    max_hash = min(int((2 * sample_fraction - 1) * 2**63), MAX_LONG)

    sets = summarise_shingle_sets(
        texts,
        similarity.width,
        lambda hashes: hashes[hashes <= max_hash],
        "array<bigint>",
    )
    with staged_briefly(sets) as summaries:
        members = staged(summaries.drop("summary"))
        unique_counts = (
            summaries.select("set_high", explode("summary").alias("shingle"))
            .groupBy("shingle")
            .agg(
                F.min("set_high").alias("set_high"),
                F.max("set_high").alias("last_holder"),
            )
            .filter("set_high = last_holder")
            .groupBy("set_high")
            .agg(count("*").alias("private"))
        )
        # Counts are keyed by half of the digest, so sets that collide on it cannot be pruned.
        has_collision = count("*").over(Window.partitionBy("set_high")) > 1
        may_link = (
            similarity.can_spare(zeroifnull("private"), col("size")) | has_collision
        )
        nodes = deduplicate_sets(members).join(unique_counts, "set_high", "left")
        return members, assign_node_ids(
            nodes.withColumn("may_link", may_link).drop("private")
        )


def _build_shuffled_prefixes(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each node's prefixes under the ``shuffled`` orderings."""

    def compute_batch_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [
                compute_shuffled_prefixes(s.values.to_numpy(), similarity)
                for s in batch["shingles"]
            ]
            shuffled = pa.array(prefixes, pa.list_(pa.list_(pa.int32())))
            yield batch.select(["node"]).append_column("shuffled", shuffled)

    return sets.mapInArrow(
        compute_batch_prefixes, "node bigint, shuffled array<array<int>>"
    )


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each node's ``prefix`` as (frequency, shingle) pairs, rarest first."""
    postings = sets.select("node", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    common_shingles = (
        join_dimension(
            postings,
            frequencies.filter(col("frequency") > _RARITY_THRESHOLD),
            ["shingle"],
        )
        .groupBy("node")
        .agg(sort_array(collect_list(struct("frequency", "shingle"))).alias("common"))
    )
    size = F.size("shingles").cast("bigint")
    prefix_length = (floor((100 - similarity.percent) * size / 100) + 1).cast("int")
    rare_shingles = transform(
        F.slice(array_except("shingles", "common.shingle"), 1, prefix_length),
        lambda shingle: struct(lit(0).alias("frequency"), shingle.alias("shingle")),
    )
    prefix = F.slice(concat(rare_shingles, "common"), 1, prefix_length)
    return staged(
        sets.join(common_shingles, "node", "left")
        .withColumn("common", coalesce("common", array()))
        .select("node", size.alias("size"), prefix.alias("prefix"))
    )


def _assign_prefix_buckets(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter each ``prefix`` to shingles that yield candidate pairs and add their bucket leaders."""
    # The node with the highest mean prefix frequency is the most typical and links to most others.
    total_frequency = aggregate("prefix.frequency", lit(0.0), lambda acc, x: acc + x)
    typicality = total_frequency / F.size("prefix") + hash_to_uniform("node")
    postings = (
        prefixes.withColumn("typicality", typicality)
        .select(
            "node", "size", "typicality", posexplode("prefix").alias("place", "entry")
        )
        .withColumn("is_early", similarity.smaller_can_spare(col("place"), col("size")))
        .select("node", "size", "typicality", "is_early", "entry.*")
    )
    leaders = (
        postings.groupBy("shingle")
        .agg(
            max_by("node", "typicality").alias("leader"),
            ((count("*") > 1) & bool_or("is_early")).alias("is_meeting"),
        )
        .filter("is_meeting")
        .select("shingle", "leader")
    )
    return (
        join_dimension(postings, leaders, ["shingle"])
        .groupBy("node", "size")
        .agg(
            collect_list(struct("frequency", "shingle", "leader")).alias("prefix"),
            collect_set(when(col("is_early"), col("leader"))).alias("early_leaders"),
        )
    )


def _count_links(matcher: CandidateMatcher, assignments: DataFrame) -> DataFrame:
    """Return staged (``node``, ``other``, ``links``) rows that count each link exactly once."""
    large_buckets = Dimension.measure(
        assignments.groupBy("leader").agg(matcher.blocks()).filter("blocks > 1")
    )
    assignments = assignments.withColumn("core", -1 - col("node"))
    if large_buckets.rows.isEmpty():
        return staged(matcher.counted_links(assignments))
    cores = _assign_cores(assignments, large_buckets, matcher.sets, matcher.similarity)
    return staged(
        matcher.counted_links(_with_cores(assignments, cores)).union(
            _count_intra_core_links(cores)
        )
    )


def _assign_cores(
    assignments: DataFrame,
    large_buckets: Dimension,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each ``node``'s ``core``, if any: the close-enough leader with the largest bucket."""
    leader_sets = sets.select(
        col("node").alias("leader"), col("shingles").alias("leading")
    )
    candidates = join_dimension(
        sets, large_buckets.join_onto(assignments, ["leader"], "semi"), ["node"]
    )
    intersection_size = F.size(array_intersect("shingles", "leading")).cast("bigint")
    return staged(
        join_dimension(
            candidates, large_buckets.join_onto(leader_sets, ["leader"]), ["leader"]
        )
        .withColumn("shared", prevent_pushdown(intersection_size))
        .filter(
            similarity.lies_within_half(col("shared"), col("size"), F.size("leading"))
        )
        .groupBy("node", "copies")
        .agg(max_by("leader", struct("blocks", "leader")).alias("core"))
    )


def _with_cores(assignments: DataFrame, cores: DataFrame) -> DataFrame:
    """Join cores onto the bucket assignments. Unmatched nodes keep their singleton ``core``."""
    node_cores = cores.selectExpr("node", "core AS own")
    leader_cores = cores.selectExpr("node AS leader", "core AS leaders").join(
        assignments.select("leader").distinct(), "leader", "semi"
    )
    joined = join_dimension(
        assignments.join(node_cores, "node", "left"), leader_cores, ["leader"], "left"
    )
    flags = col("traits") + when(col("own") == col("leaders"), SETTLED).otherwise(0)
    core = coalesce("own", "core").alias("core")
    return staged(joined.select("node", "size", "leader", flags.alias("traits"), core))


def _count_intra_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(F.sum("copies").alias("total"))
    members = join_dimension(cores, totals, ["core"])
    return members.selectExpr("node", "core AS other", "total - copies AS links")
