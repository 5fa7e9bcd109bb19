"""Turn a corpus's distinct shingle sets into graph nodes, and map components back to its rows."""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.staging import staged
from landloom.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    packed_row,
    text_or_empty,
    unpack_rows,
)
from landloom.llm.components import connected_components
from landloom.llm.shingle_sets import build_shingle_set
from landloom.llm.tasks import map_rows
from landloom.schema import require_columns

# The two 64-bit halves of a shingle set's 128-bit digest.
SET_DIGEST_COLUMNS = ("set_high", "set_low")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each row's ``DOCUMENT_KEY`` and its ``text`` as bytes."""
    require_columns(documents, ["doc_id", "text"], "the documents")
    return documents.select(
        *document_key(), text_or_empty().cast("binary").alias("text")
    )


def summarise_shingle_sets(
    texts: DataFrame,
    width: int,
    summarise: Callable[[np.ndarray], object],
    summary_type: str,
) -> DataFrame:
    """Replace each text with its shingle set's ``SET_DIGEST_COLUMNS``, ``size`` and ``summary``."""

    def summarise_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            shingles = build_shingle_set(row.pop("text"), width)
            digest_halves = np.frombuffer(xxh3_128_digest(shingles), np.int64).tolist()
            summary_fields = {"size": len(shingles), "summary": summarise(shingles)}
            yield row | dict(zip(SET_DIGEST_COLUMNS, digest_halves)) | summary_fields

    bigint_fields = ", ".join(
        f"{name} bigint" for name in (*SET_DIGEST_COLUMNS, "size")
    )
    schema = (
        f"{texts.drop('text').schema.toDDL()}, {bigint_fields}, summary {summary_type}"
    )
    return map_rows(texts, summarise_rows, schema)


def deduplicate_sets(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per non-empty set, with its ``first`` row's key and number of ``copies``."""
    first_key = F.min(struct(*DOCUMENT_KEY)).alias("first")
    grouped = members.filter("size > 0").groupBy(*SET_DIGEST_COLUMNS, "size")
    return grouped.agg(first_key, count("*").alias("copies"), *extra_aggs)


def assign_node_ids(sets: DataFrame) -> DataFrame:
    """Assign each set a ``node`` id. The ids are staged, so a lost executor cannot change them."""
    return staged(sets.withColumn("node", monotonically_increasing_id()))


def recompute_shingle_sets(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Recompute the shingles of one text per node, which is cheaper than storing every set."""

    def shingle_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield {"shingles": build_shingle_set(row.pop("text"), width)} | row

    node_texts = join_dimension(
        texts, nodes.select("first.*", "node", "copies"), DOCUMENT_KEY
    )
    schema = "node bigint, copies bigint, shingles array<bigint>"
    sets = staged(map_rows(node_texts, shingle_rows, schema))
    # Only duplicate rows share a key, so skip the deduplication shuffle when there are none.
    return (
        sets if sets.count() == nodes.count() else staged(sets.dropDuplicates(["node"]))
    )


def with_representatives(
    members: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add each row's ``keeper`` (the first document key in its component) and ``n_links``.

    ``edges`` is a staged table of ``node``, a connected ``other`` node, and a count of ``links``.
    """
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = staged(
        nodes.join(connected_components(edges), "node", "left")
        .filter("label IS NOT NULL OR copies > 1")
        .join(link_counts, "node", "left")
        .select(
            *SET_DIGEST_COLUMNS,
            "first",
            coalesce("label", "node").alias("label"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )
    )
    representatives = clustered.groupBy("label").agg(F.min("first").alias("keeper"))
    groups = join_dimension(clustered, representatives, ["label"]).select(
        *SET_DIGEST_COLUMNS, "keeper", "n_links"
    )
    return join_dimension(members, groups, SET_DIGEST_COLUMNS, "left").withColumns(
        {
            "keeper": coalesce("keeper", struct(*DOCUMENT_KEY)),
            "n_links": zeroifnull("n_links"),
        }
    )


def keep_representatives(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one copy of each row chosen by ``with_representatives``, and all rows without words."""
    duplicates = Dimension.measure(
        members.filter("size > 0")
        .groupBy(*DOCUMENT_KEY, (struct(*DOCUMENT_KEY) == col("keeper")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    rows = duplicates.join_onto(
        documents.select(packed_row(), *document_key()), DOCUMENT_KEY, "left"
    )
    deduped = rows.filter("stays IS NULL")
    if not duplicates.rows.filter("stays").isEmpty():
        deduped = deduped.union(rows.filter("stays").dropDuplicates(list(DOCUMENT_KEY)))
    return unpack_rows(deduped)
