"""Near-duplicate detection by chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each distinct shingle set gets a MinHash signature. The fraction of tokens that match between two
signatures estimates their Jaccard similarity. Each tree node hashes its path to sample one or two
token positions and partitions its sets by the tokens at those positions. The branching factor is
chosen so that a pair at the threshold shares one child on average, while less similar pairs
separate quickly. A node stops splitting when:

- it is small, in which case all pairs of its signatures are compared;
- it barely shrinks (as with a large cluster of near duplicates) or reaches the maximum depth, in
  which case its sets are compared in tiles, contracting linked sets first.

Enough independent trees are built in parallel to meet the target recall. Sampling depends only on
the path, so each set descends several levels locally, and only its paths are shuffled to compute
node sizes. Every match is verified against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    struct,
    transform,
    when,
)

from landloom.distributed.joins import Dimension
from landloom.distributed.staging import staged, staged_briefly
from landloom.functions.columns import long_array
from landloom.llm.columns import DOCUMENT_KEY, extract_doc_id
from landloom.llm.distinct_sets import (
    summarise_shingle_sets,
    deduplicate_sets,
    select_keyed_texts,
    assign_node_ids,
    keep_representatives,
    recompute_shingle_sets,
    with_representatives,
)
from landloom.llm.meetings import CandidateMatcher
from landloom.llm.shingle_sets import SimilarityConfig
from landloom.llm.tasks import to_byte_matrix, concatenate_ranges, mix64

# Number of tree levels that a set descends between shuffles.
_LEVELS_PER_STEP = 5

_SHINGLES_PER_BATCH = 1 << 10
_SETS_PER_BATCH = 1 << 10
_PAIRS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class Forest:
    """Chosen-path trees that find pairs at the ``similarity`` threshold with the given ``recall``.

    Recall is higher for more similar pairs. ``tokens`` is the MinHash signature length, and a node
    with at most ``leaf_sets`` sets is a leaf. The trees are deterministic for a given ``seed``.
    """

    similarity: SimilarityConfig = SimilarityConfig()
    recall: float = 0.9999
    tokens: int = 128
    leaf_sets: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.recall < 1 or self.tokens < 1 or self.leaf_sets < 2:
            raise ValueError(
                "recall must lie between 0 and 1, and a leaf must hold two sets"
            )
        if not self.least_agreement:
            raise ValueError(
                f"{self.tokens} tokens are too few for a recall of {self.recall}"
            )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a pair to be verified. Uses half the false-negative budget."""
        return int(np.cumsum(self._agreements).searchsorted((1 - self.recall) / 2))

    def depth(self, n_sets: int) -> int:
        """Return a depth that reduces ``n_sets`` sets to leaf size if half their tokens match."""
        return _LEVELS_PER_STEP * max(
            1, math.ceil(math.log2(max(n_sets, 1) / self.leaf_sets) / _LEVELS_PER_STEP)
        )

    def trees(self, depth: int) -> int:
        """Return the minimum tree count that meets the recall, even for pairs at full depth."""
        match_counts = np.arange(self.tokens + 1)
        extra_prob, min_children = math.modf(self._children)
        miss_prob = np.zeros(len(match_counts))
        for _ in range(depth):
            child_miss_prob = 1 - match_counts / self.tokens * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_prob + extra_prob * child_miss_prob
            )
        miss_prob[: self.least_agreement] = 1
        return next(
            n for n in count(1) if self._agreements @ miss_prob**n <= 1 - self.recall
        )

    def minwise_tokens(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature, keeping the low 16 bits of each permutation's minimum."""
        hashes = (mix64(shingles) >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(self.tokens, np.iinfo(np.uint32).max, np.uint32)
        for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = (
                hashes[offset : offset + _SHINGLES_PER_BATCH, None] * self._permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype(np.uint16).tobytes()

    def descend(
        self, signatures: np.ndarray, set_indices: np.ndarray, paths: np.ndarray
    ) -> tuple:
        """Extend ``paths`` by ``_LEVELS_PER_STEP`` levels.

        Return the new paths and the index of the input path that each descends from.
        ``set_indices`` maps each input path to its row in ``signatures``.
        """
        ancestors = np.arange(len(paths))
        for _ in range(_LEVELS_PER_STEP):
            path_hashes = mix64(paths)
            n_children = (self._children + path_hashes / 2.0**64).astype(np.int64)
            child_ids = concatenate_ranges(np.ones_like(n_children), n_children).astype(
                np.uint64
            )
            child_hashes = mix64(np.repeat(path_hashes, n_children) + child_ids)
            ancestors = np.repeat(ancestors, n_children)
            paths = (
                child_hashes
                ^ signatures[
                    set_indices[ancestors], (child_hashes % self.tokens).astype(np.intp)
                ]
            )
        return paths.view(np.int64), ancestors

    def plausible(
        self, tile: pa.Table, pairs: np.ndarray, is_complete: bool
    ) -> np.ndarray:
        """Filter a tile's candidate pairs to those with enough matching tokens to be verified."""
        signatures = to_byte_matrix(tile["tokens"].combine_chunks()).view(np.uint16)
        batches = np.split(
            pairs, range(_PAIRS_PER_BATCH, pairs.shape[1], _PAIRS_PER_BATCH), axis=1
        )
        match_counts = [
            np.count_nonzero(np.equal(*signatures[batch]), axis=1) for batch in batches
        ]
        return pairs[:, np.concatenate(match_counts) >= self.least_agreement]

    @property
    def _children(self) -> float:
        return 100 / self.similarity.percent

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.tokens, dtype="u4"
            )
            | 1
        )

    @cached_property
    def _agreements(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        match_prob = self.similarity.percent / 100
        return reduce(
            np.convolve, [np.array([1 - match_prob, match_prob])] * self.tokens
        )


def find_minhash_groups(documents: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component of near duplicates,
    and rows with that id are kept. Matches have no false positives, with shingles compared by
    their 64-bit hashes.

    Null, empty or blank text has no shingles and never matches. Long text is not truncated. Rows
    with identical shingle sets, such as duplicates, always match. Null ids sort last, and rows that
    share an id are still separate documents. Other columns are ignored. Empty input returns no
    rows.
    """
    doc_id = extract_doc_id(struct(*DOCUMENT_KEY))
    component_id = extract_doc_id(col("keeper"))
    return _assign_components(documents, forest).select(
        doc_id.alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_minhash_duplicates(
    documents: DataFrame, forest: Forest = Forest()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component of ``find_minhash_groups``.

    Ties are broken by text hash, and only one copy of the selected row is kept. All rows without
    words are kept. Every column is preserved, regardless of its name.
    """
    return keep_representatives(documents, _assign_components(documents, forest))


def _assign_components(documents: DataFrame, forest: Forest) -> DataFrame:
    texts = select_keyed_texts(documents)
    similarity = forest.similarity
    members = staged(
        summarise_shingle_sets(texts, similarity.width, forest.minwise_tokens, "binary")
    )
    nodes = assign_node_ids(
        deduplicate_sets(members, any_value("summary").alias("tokens"))
    )
    buckets = staged(
        _assign_candidate_buckets(nodes.select("node", "size", "tokens"), forest)
    )
    # Most sets have no candidate match, and a regular join would shuffle all their signatures.
    candidate_ids = Dimension.measure(buckets.select("node").distinct())
    candidates = staged(candidate_ids.join_sparsely(nodes, ["node"], "semi"))
    matcher = CandidateMatcher(
        recompute_shingle_sets(candidates, texts, similarity.width),
        candidates.select("node", "tokens"),
        forest.plausible,
        similarity,
        block_nodes=2 * forest.leaf_sets,
    )
    return with_representatives(
        members.drop("summary"), nodes, matcher.spanning_links(buckets)
    )


def _assign_candidate_buckets(sets: DataFrame, forest: Forest) -> DataFrame:
    """Build the trees and bucket each set by the smallest set id in every shared leaf it reaches.

    Similar sets share a leaf in most trees. Bucketing by that id (``leader``) avoids comparing
    them again for each tree.
    """
    n_sets = sets.count()
    depth = forest.depth(n_sets)
    roots = long_array(forest.seed << 20 | tree for tree in range(forest.trees(depth)))
    root_nodes = transform(roots, lambda path: struct(path, lit(n_sets).cast("bigint")))
    frontier = sets.withColumn("places", root_nodes)

    # If a node retains a larger fraction of its ancestor's sets, fan-out outpaces the reduction.
    is_shrinking = (
        col("sets")
        < col("before") * (forest.similarity.percent / 100) ** _LEVELS_PER_STEP
    )
    schema = "node bigint, size bigint, path bigint, before bigint"
    assignments = []
    for level in range(_LEVELS_PER_STEP, depth + 1, _LEVELS_PER_STEP):
        should_split = (
            (col("sets") > forest.leaf_sets) & is_shrinking & lit(level < depth)
        )
        with staged_briefly(
            frontier.mapInArrow(partial(_extend_paths, forest), schema)
        ) as paths:
            shared_paths = Dimension.measure(
                paths.groupBy("path", "before")
                .agg(F.count("*").alias("sets"), F.min("node").alias("leader"))
                .filter("sets > 1")
                .select("path", "sets", "leader", should_split.alias("branches"))
            )
            split_node = when(col("branches"), struct("path", "sets"))
            routes = staged(
                shared_paths.join_onto(paths.drop("before"), ["path"])
                .groupBy("node", "size")
                .agg(
                    collect_set(when(~col("branches"), col("leader"))).alias("leaders"),
                    collect_list(split_node).alias("places"),
                )
            )
        assignments.append(
            routes.select("node", "size", explode("leaders").alias("leader"))
        )
        if shared_paths.rows.filter("branches").isEmpty():
            break
        pending = Dimension.of_stored(
            routes.filter("size(places) > 0").select("node", "places")
        )
        frontier = pending.join_sparsely(sets, ["node"])
    return reduce(DataFrame.union, assignments).withColumn("traits", lit(0))


def _extend_paths(
    forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend each set's paths in ``places`` by one step. ``before`` is the ancestor node's size."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _SETS_PER_BATCH):
            sets = batch.slice(offset, _SETS_PER_BATCH)
            set_indices = np.repeat(
                np.arange(len(sets)), sets["places"].value_lengths()
            )
            start_paths, sizes = (
                field.to_numpy() for field in sets["places"].flatten().flatten()
            )
            signatures = to_byte_matrix(sets["tokens"]).view(np.uint16)
            paths, ancestors = forest.descend(signatures, set_indices, start_paths)
            rows = sets.select(["node", "size"]).take(set_indices[ancestors])
            yield rows.append_column("path", paths).append_column(
                "before", sizes[ancestors]
            )
