"""Verify similarity join candidates without materializing a table of candidate pairs.

A join supplies its candidates as *postings*: all sets with the same ``leader`` form a bucket, and
any two of them may match. Each bucket is split into tiles of bounded size, which are processed in
two passes. The first reads only a compact sketch of each set and marks the pairs that pass the
join's filter. The second fetches only the sets in a marked pair, verifies those pairs and returns
counts and spanning trees.

When only connected components are needed, contraction rounds run first. Each round compares a set
within a single tile and merges the matches into one component (``core``). A bucket with a single
component is resolved, and members of the same component are never compared again. The final pass
covers all remaining pairs.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    coalesce,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.staging import staged
from landloom.llm.components import connected_components
from landloom.llm.shingle_sets import (
    SimilarityConfig,
    mark_candidates,
    verify_candidates,
)

# Bit flags for ``traits``. Two sets that share a flag need not be compared. PASSIVE: cannot be the
# smaller set of a match in this bucket. SETTLED: already in the bucket's main component.
PASSIVE, SETTLED = 1, 2
_TRAITS = 4

_SHINGLES_PER_NODE = 1000
_TILE = ("leader", "low_block", "high_block")

# Contracting all buckets is worthwhile if sets average more than _FEW_VISITS postings. Otherwise
# only oversized buckets are contracted, while each round leaves at most _PROGRESS of their
# components.
_FEW_VISITS = 4
_PROGRESS = 0.9


def load() -> Column:
    """Return the block capacity a set uses: 1, or more if its ``size`` is large."""
    return greatest(F.col("size") / _SHINGLES_PER_NODE, lit(1))


@dataclass(frozen=True)
class CandidateMatcher:
    """Filter and verify the candidate pairs within each bucket.

    ``sets`` holds each ``node``'s ``copies`` and ``shingles``, and ``outlines`` holds its sketch.
    ``sift`` takes a tile of sketches, pairs of its rows, and whether every bucket containing those
    pairs is processed. It returns the pairs to verify.

    Postings have ``node``, ``size``, ``leader`` and ``traits``. Output edges have ``node``, a
    reachable ``other`` node, and a count of ``links``.
    """

    sets: DataFrame
    outlines: DataFrame
    sift: Callable[[pa.Table, np.ndarray, bool], np.ndarray]
    similarity: SimilarityConfig
    block_nodes: int

    def spanning_links(self, postings: DataFrame) -> DataFrame:
        """Return a materialized table of edges that span every connected component."""
        postings = postings.withColumn("core", F.col("node"))
        edge_dfs = []
        prev_components = math.inf
        for iteration in count():
            postings = staged(_filter_unresolved_buckets(postings))
            distinct_cols = (F.col("node"), when(self._is_crowd(), F.col("core")))
            n_postings, n_nodes, components_in_oversized = postings.agg(
                F.count("*"),
                *(approx_count_distinct(col, rsd=0.03) for col in distinct_cols),
            ).first()
            contract_all = iteration == 0 and n_postings > _FEW_VISITS * n_nodes
            if (
                not contract_all
                and not 0 < components_in_oversized <= _PROGRESS * prev_components
            ):
                break
            prev_components = components_in_oversized
            selected = postings if contract_all else postings.filter(self._is_crowd())
            edge_dfs.append(
                staged(
                    self._links(self._trial_seats(selected, iteration), False, "core")
                )
            )
            components = connected_components(edge_dfs[-1]).toDF("core", "label")
            postings = join_dimension(postings, components, ["core"], "left").select(
                "node",
                "size",
                "leader",
                "traits",
                coalesce("label", "core").alias("core"),
            )
        if components_in_oversized:
            postings = self._with_aloof_passive(postings)
        settled_flag = when(F.col("core") == F.col("main"), SETTLED).otherwise(0)
        assignments = self._all_seats(
            postings.withColumn("traits", F.col("traits") + settled_flag)
        )
        return reduce(
            DataFrame.union, edge_dfs, staged(self._links(assignments, True, "core"))
        )

    def counted_links(self, postings: DataFrame) -> DataFrame:
        """Count each node's matches outside its component. ``postings`` must include ``core``."""
        return self._links(self._all_seats(postings), True, "node")

    def blocks(self) -> Column:
        """Return an aggregate for the number of ``blocks`` a group of postings needs."""
        return ceil(F.sum(load()) / self.block_nodes).cast("int").alias("blocks")

    def _is_crowd(self) -> Column:
        """Check if a bucket is oversized: its load outside the main component exceeds one block."""
        return F.col("outside") > self.block_nodes

    def _links(
        self, assignments: DataFrame, is_exhaustive: bool, vertex_col: str
    ) -> DataFrame:
        filter_pairs = self.sift
        similarity = self.similarity

        def mark_tile(tile: pa.Table) -> pa.Table:
            return mark_candidates(
                tile, similarity, lambda pairs: filter_pairs(tile, pairs, is_exhaustive)
            )

        def verify_tile(tile: pa.Table) -> pa.Table:
            return verify_candidates(tile, similarity, vertex_col)

        bigint_fields = ", ".join(
            f"{name} bigint" for name in (*_TILE, "node", "core", "seat")
        )
        sketch_tiles = join_dimension(self.outlines, assignments, ["node"]).groupBy(
            *_TILE
        )
        candidates = sketch_tiles.applyInArrow(
            mark_tile, f"{bigint_fields}, partners binary"
        )
        set_tiles = join_dimension(self.sets, candidates, ["node"]).groupBy(*_TILE)
        return set_tiles.applyInArrow(
            verify_tile, "node bigint, other bigint, links bigint"
        )

    def _trial_seats(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Assign each unmerged set to one tile of its largest bucket, with a main component block.

        This keeps the cost of a round proportional to the number of unmerged sets.
        """
        unmerged = (
            postings.filter("core != main")
            .groupBy("node", "size", "core")
            .agg(max_by("leader", expr("(inside + outside, leader)")).alias("leader"))
        )
        block_counts = Dimension.measure(unmerged.groupBy("leader").agg(self.blocks()))
        node_hash = xxhash64(lit(iteration), "node")
        n_blocks = F.col("blocks")
        n_main_blocks = ceil(F.col("inside") / self.block_nodes)
        main_block = pmod(node_hash, n_main_blocks)
        tiles = when(
            main_block < n_blocks, sequence(main_block, n_blocks - 1, n_main_blocks)
        )
        cols = ["node", "size", "core", "leader"]
        unmerged_rows = block_counts.join_onto(unmerged, ["leader"]).select(
            *cols, pmod(node_hash, n_blocks)
        )
        main_rows = block_counts.join_onto(postings.filter("core = main"), ["leader"])
        assignments = unmerged_rows.union(main_rows.select(*cols, explode(tiles))).toDF(
            *cols, "block"
        )
        return assignments.withColumns(
            {"low_block": F.col("block"), "high_block": F.col("block")}
        )

    def _with_aloof_passive(self, postings: DataFrame) -> DataFrame:
        """Flag sets as PASSIVE if they have too many unique shingles to match as the smaller set.

        Applies only to oversized buckets. Pages built from one template, each with its own
        insertions, form an oversized bucket that contraction cannot shrink.
        """
        is_oversized = self._is_crowd()
        unique_counts = (
            self.sets.join(postings.filter(is_oversized), "node", "semi")
            .select("node", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(F.count("*").alias("private"))
        )
        is_passive = is_oversized & ~self.similarity.smaller_can_spare(
            F.col("private"), F.col("size")
        )
        flags = when(is_passive, PASSIVE).otherwise(F.col("traits"))
        return staged(
            postings.join(unique_counts, "node", "left").withColumn("traits", flags)
        )

    def _all_seats(self, postings: DataFrame) -> DataFrame:
        """Assign tiles so that any two sets in a bucket with no common flag share one tile."""
        blocks_by_flags = [
            F.sum(when(F.col("traits") == n, F.col("blocks"))) for n in range(_TRAITS)
        ]
        layout = array(*map(zeroifnull, blocks_by_flags)).alias("layout")
        layouts = (
            postings.groupBy("leader", "traits")
            .agg(self.blocks(), F.sum(load()).alias("load"))
            .groupBy("leader")
            .agg(layout, F.sum("load").alias("load"))
            .filter(F.col("load") > self.block_nodes)
            .drop("load")
        )
        block, partner_blocks = _assign_comparison_blocks(
            F.col("layout"), F.col("traits")
        )
        return (
            join_dimension(postings, layouts, ["leader"], "left")
            .select("*", block.alias("block"), explode(partner_blocks).alias("partner"))
            .select(
                *("node", "size", "core", "leader", "block"),
                least("block", "partner").alias("low_block"),
                greatest("block", "partner").alias("high_block"),
            )
        )


def _filter_unresolved_buckets(postings: DataFrame) -> DataFrame:
    """Keep multi-component buckets, adding the load ``inside`` and ``outside`` the main one."""
    rank = struct("count", F.col("core") == F.col("leader"), "core", "load")
    buckets = (
        postings.groupBy("leader", "core")
        .agg(F.count("*").alias("count"), F.sum(load()).alias("load"))
        .groupBy("leader")
        .agg(
            F.max(rank).alias("main"),
            F.sum("load").alias("total"),
            F.count("*").alias("cores"),
        )
        .filter("cores > 1")
        .selectExpr(
            "leader",
            "main.core AS main",
            "main.load AS inside",
            "total - main.load AS outside",
        )
    )
    return join_dimension(postings, buckets, ["leader"])


def _assign_comparison_blocks(layout: Column, flags: Column) -> tuple[Column, Column]:
    """Return a posting's block and the blocks it must be compared with.

    ``layout`` holds the block count per flag combination. A small bucket has a null layout and a
    single block.
    """

    def get_partner_blocks(n_blocks: Column, other_flags: Column) -> Column:
        block_ids = sequence(
            other_flags.cast("bigint"), n_blocks * _TRAITS - 1, lit(_TRAITS)
        )
        return when(
            (n_blocks > 0) & (other_flags.bitwiseAND(flags) == 0), block_ids
        ).otherwise(array())

    block = flags + _TRAITS * pmod(xxhash64("node"), layout[flags])
    partner_blocks = flatten(transform(layout, get_partner_blocks))
    return zeroifnull(block), coalesce(partner_blocks, array(lit(0)))
