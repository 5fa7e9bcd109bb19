"""Connected components of a large graph, computed by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from landloom.distributed.joins import Dimension
from landloom.distributed.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in the edge list (``node``, ``other``).

    Each iteration merges every node into the minimum of itself and its neighbours. Ranking by id
    collapses stars and cliques immediately. Every third iteration ranks by hash instead, which
    shrinks even a sorted chain by a constant factor, so the iteration count is logarithmic in the
    graph size. Nodes that have only a self-loop are omitted.
    """
    mappings: list[Dimension] = []
    edges = _normalise_edges(edges)
    while not edges.isEmpty():
        mapping = Dimension.of_stored(
            staged(_find_min_neighbours(edges, len(mappings)))
        )
        mappings.append(mapping)
        for _ in range(2):
            relabelled = mapping.join_onto(edges, ["node"])
            edges = relabelled.select(
                col("other").alias("node"), col("label").alias("other")
            )
        edges = _normalise_edges(edges)
    if not mappings:
        return edges.toDF("node", "label")

    labels = mappings[0].rows.toDF("start", "node")
    for mapping in mappings[1:]:
        joined = mapping.join_onto(labels, ["node"], "left")
        labels = joined.select("start", coalesce("label", "node").alias("node"))
    return labels.toDF("node", "label")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return staged(edges.filter("node != other").select(*endpoints).distinct())


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node: Column) -> Column:
        return xxhash64(lit(iteration), node) if iteration % 3 == 2 else node

    node, other = col("node"), col("other")
    min_node = when(rank(other) < rank(node), other).otherwise(node)
    endpoints = edges.select(
        explode(array(node, other)).alias("node"), min_node.alias("label")
    )
    return endpoints.groupBy("node").agg(
        min_by("label", rank(col("label"))).alias("label")
    )
