"""A Merkle manifest with one root hash for a table and a short inclusion proof for every row.

Rows are the leaves of one Merkle tree per group, and the groups' subroots are the leaves of a top
tree. Each level is one window pass over blocks of consecutive nodes: ``lag`` and ``lead`` at fixed
offsets fetch a node's neighbours, its child index and its parent's child count mask out those that
are not siblings, and each first child computes the parent hash. This distributes a group of any
size across tasks. Proofs propagate from parent to children within the same blocks, so leaf proofs
are never shuffled.

Every digest is a SHA-256 in lower-case hex. A parent hashes its children's concatenated hex text.
"""

import json
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from landloom.distributed.joins import join_dimension
from landloom.distributed.ranking import number_rows
from landloom.distributed.staging import staged, staged_briefly
from landloom.functions.columns import as_column, prevent_pushdown
from landloom.schema import require_columns
from landloom.sources.folders import Location, TempFolder

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_RECORD = "_manifest.json"
_RUNS_PER_BLOCK = 32
_PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    values = (as_column(name).cast("string") for name in fields)
    prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a ``leaf`` and its inclusion ``proof``."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _parent_digest(step["before"], node, step["after"]),
    )


def write_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    arity: int = 8,
) -> "Manifest":
    """Write a manifest of every row's ``fields`` to ``path``, which must not already contain one.

    Rows are grouped by ``group_col``, with leaves sorted by ``doc_id``. Each run of ``arity``
    consecutive nodes, including a shorter final run, is hashed into a parent until one node
    remains; a single leaf is its own subroot. Subroots are sorted by group. The metadata file is
    written last and commits the manifest, so an interrupted call can be retried.

    Null ids and groups sort first, and null and empty fields hash differently. Texts are never
    truncated. Rows with the same id are sorted by leaf digest, and each duplicate row gets its own
    leaf. Other columns are ignored. Empty input produces no proofs and a root of ``None``.
    """
    require_columns(documents, ["doc_id", group_col, *fields], "the documents")
    if arity < 2 or not fields:
        raise ValueError(
            "a manifest needs a field, and at least two children per parent"
        )
    spark = documents.sparkSession
    metadata_file = Location(spark, path) / _RECORD
    if metadata_file.exists():
        raise FileExistsError(f"{path} already holds a manifest")
    attempt_dir = TempFolder(metadata_file.parent(), "levels")

    leaves = documents.select(
        as_column(group_col).alias("group"),
        "doc_id",
        leaf_digest(fields).alias("digest"),
    )
    with staged_briefly(leaves) as staged_leaves:
        # Break ties by input partition so heavily duplicated rows can span several ranges.
        salted = staged_leaves.withColumn("piece", spark_partition_id())
        entries = number_rows(salted, salted.columns, "entry").drop("piece")
    group_levels = _write_levels(_assign_trees(entries), arity, attempt_dir / "groups")

    root_dfs = (
        _filter_roots(level).select("tree", lit(n), "digest")
        for n, level in enumerate(group_levels)
    )
    subroots = reduce(DataFrame.union, root_dfs).toDF("subtree", "height", "digest")
    ranked = number_rows(subroots, ["subtree"], "rank")
    position_cols = {
        "tree": lit(0),
        "position": col("rank") - 1,
        "width": lit(ranked.count()),
    }
    top_levels = _write_levels(
        ranked.withColumns(position_cols), arity, attempt_dir / "top"
    )

    root = _filter_roots(top_levels[-1]).first()
    metadata = {
        "root": root and root.digest,
        "fields": fields,
        "arity": arity,
        "folder": attempt_dir.name,
    }
    for name, levels in (("groups", group_levels), ("top", top_levels)):
        metadata[name] = [level.schema.jsonValue() for level in levels]
    metadata_file.create_text(json.dumps(metadata))
    return Manifest(spark, path)


class Manifest:
    """A manifest loaded from ``path``. Its ``root`` is the hash that a publisher signs."""

    def __init__(self, spark: SparkSession, path: str):
        metadata = json.loads((Location(spark, path) / _RECORD).read_text())
        folder = Location(spark, path) / metadata["folder"]

        def read_levels(name: str) -> list[DataFrame]:
            return [
                spark.read.schema(StructType.fromJson(schema)).parquet(
                    f"{folder.path}/{name}/{n}"
                )
                for n, schema in enumerate(metadata[name])
            ]

        self.root: str | None = metadata["root"]
        self.fields: list[str] = metadata["fields"]
        self._arity = metadata["arity"]
        (self._entries, *self._lower), self._upper = read_levels("groups"), read_levels(
            "top"
        )

    def proofs(self) -> DataFrame:
        """Return each entry's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level, from the leaf up. Each step holds the concatenated sibling
        digests ``before`` and ``after`` the node.
        """
        return self._proven()

    def verify(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``proofs`` columns, recomputed ``folded_root`` and ``verified`` flag.

        A row is checked against the entry with the same id and content. Failing that, if it is the
        only modified version of its id, it is checked against the first entry with that id. Any
        other row gets only its ``doc_id`` and the ``root``, and fails verification. Id matching is
        null-safe, and duplicate rows get identical results.
        """
        input_digests = staged(self._offers(documents))
        versions = staged(self._versions(input_digests))
        first_entries = (
            versions.groupBy("id")
            .agg(*_first_entry(), count_if(isnull("entry")).alias("altered"))
            .filter("altered = 1 AND entry IS NOT NULL")
        )
        modified = versions.filter("entry IS NULL").drop("tree", "entry")
        matched = join_dimension(
            modified, first_entries.drop("altered"), ["id"], "left"
        )
        lookups = versions.filter("entry IS NOT NULL AND copies > 0").unionByName(
            matched
        )

        lookup_cols = ("id", "offered", "copies")
        positioned = lookups.filter("entry IS NOT NULL").withColumn(
            "position", expr("entry - tree")
        )
        unmatched = lookups.filter("entry IS NULL").select(
            *lookup_cols, "id.doc_id", self._root_column()
        )
        computed_root = prevent_pushdown(folded_root(col("offered"), col("proof")))
        results = (
            self._proven(positioned.select("tree", "position", *lookup_cols))
            .withColumn("folded_root", computed_root)
            .unionByName(unmatched, allowMissingColumns=True)
            .withColumn(
                "verified", (col("folded_root") == col("root")).eqNullSafe(True)
            )
        )
        if not versions.filter("copies > 1").isEmpty():
            duplicates = join_dimension(
                input_digests, results.filter("copies > 1"), ["id", "offered"]
            )
            results = results.filter("copies = 1").unionByName(duplicates)
        return results.drop(*lookup_cols)

    def missing_from(self, documents: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of entries that were deleted or modified."""
        missing = self._versions(self._offers(documents)).filter("copies = 0")
        return missing.select("id.doc_id", col("offered").alias("leaf"))

    def _offers(self, documents: DataFrame) -> DataFrame:
        require_columns(documents, ["doc_id", *self.fields], "the documents")
        return documents.select(
            _null_safe_id_key(), leaf_digest(self.fields).alias("offered")
        )

    def _versions(self, input_digests: DataFrame) -> DataFrame:
        """Return the first entry and input ``copies`` per id and leaf in the manifest or input."""
        entries = self._entries.select(
            _null_safe_id_key(), col("digest").alias("offered"), "tree", "entry"
        )
        grouped = entries.unionByName(input_digests, allowMissingColumns=True).groupBy(
            "id", "offered"
        )
        return grouped.agg(*_first_entry(), count_if(isnull("entry")).alias("copies"))

    def _root_column(self) -> Column:
        return lit(self.root).cast("string").alias("root")

    def _proven(self, lookups: DataFrame | None = None) -> DataFrame:
        """Build proofs for all entries, or for each ``tree`` and ``position`` in ``lookups``."""
        empty_path = struct(
            array().cast(_PROOF).alias("proof"), lit("").alias("subroot")
        )
        nodes = _filter_roots(self._upper[-1]).select(
            "tree", "position", empty_path.alias("path")
        )
        for level in reversed(self._upper):
            nodes = _propagate_proof_paths(nodes, level, self._arity)
        path = col("path").withField("subroot", col("node.digest")).alias("path")
        subroots = staged(
            nodes.select(col("node.subtree").alias("tree"), "node.height", path)
        )

        nodes = None
        for height, level in reversed(list(enumerate([self._entries, *self._lower]))):
            parents = subroots.filter(col("height") == height).withColumn(
                "position", lit(0)
            )
            if nodes:
                parents = parents.unionByName(nodes, allowMissingColumns=True)
            nodes = _propagate_proof_paths(
                parents, level, self._arity, None if height else lookups
            )
        return nodes.select(
            "node.doc_id",
            col("node.digest").alias("leaf"),
            "path.subroot",
            self._root_column(),
            "path.proof",
            *(lookups.drop("tree", "position").columns if lookups else ()),
        )


def _parent_digest(before: Column, node: Column, after: Column) -> Column:
    return sha2(concat(before, node, after), 256)


def _null_safe_id_key() -> Column:
    """Wrap ``doc_id`` in a struct to make it a null-safe join key."""
    return struct("doc_id").alias("id")


def _first_entry() -> list[Column]:
    return [F.min(name).alias(name) for name in ("tree", "entry")]


def _filter_roots(level: DataFrame) -> DataFrame:
    return level.filter("width = 1")


def _block_window(arity: int) -> WindowSpec:
    """Return a window over blocks of nodes, aligned so that siblings share a partition."""
    return Window.partitionBy("tree", expr(f"position div {arity * _RUNS_PER_BLOCK}"))


def _assign_trees(entries: DataFrame) -> DataFrame:
    """Add each entry's ``tree`` (its group's first entry number), ``position`` and ``width``."""
    keyed = entries.withColumn("key", struct("group"))
    trees = keyed.groupBy("key").agg(
        F.min("entry").alias("tree"), count("*").alias("width")
    )
    joined = join_dimension(keyed, trees, ["key"]).drop("key")
    return joined.withColumn("position", col("entry") - col("tree"))


def _write_levels(nodes: DataFrame, arity: int, folder: Location) -> list[DataFrame]:
    """Write the levels of all trees from the leaves up. A tree ends at its level of width 1."""
    max_width = nodes.agg(F.max("width")).first()[0] or 1
    levels = []
    while True:
        level = _with_siblings(nodes, arity)
        path = f"{folder.path}/{len(levels)}"
        level.write.parquet(path, compression="zstd")
        levels.append(nodes.sparkSession.read.schema(level.schema).parquet(path))
        if max_width == 1:
            return levels
        max_width = -(-max_width // arity)
        first_children = levels[-1].filter(f"width > 1 AND position % {arity} = 0")
        nodes = first_children.select(
            "tree",
            expr(f"position div {arity}").alias("position"),
            expr(f"(width + {arity - 1}) div {arity}").alias("width"),
            _parent_digest(lit(""), col("digest"), col("after")).alias("digest"),
        )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the concatenated sibling digests ``before`` and ``after`` each node."""
    child_index = col("position") % arity
    n_children = least(lit(arity), col("width") - col("position") + child_index)
    window = _block_window(arity).orderBy("position")
    offsets = range(1, arity)
    before = (
        when(child_index >= n, lag("digest", n).over(window)) for n in reversed(offsets)
    )
    after = (
        when(child_index + n < n_children, lead("digest", n).over(window))
        for n in offsets
    )
    return nodes.select(
        "*",
        concat_ws("", *before).alias("before"),
        concat_ws("", *after).alias("after"),
    )


def _propagate_proof_paths(
    parents: DataFrame, level: DataFrame, arity: int, lookups: DataFrame | None = None
) -> DataFrame:
    """Build each ``node``'s ``path`` by prepending its own proof step to its parent's path.

    A parent sorts just before its children, and ``lookups`` just after the node they refer to. If
    given, the lookups are returned instead of the nodes. A tree's root inherits its parent's path
    unchanged.
    """
    dfs = [
        parents.select("tree", (col("position") * arity).alias("position"), "path"),
        level.select("tree", "position", struct("*").alias("node")),
        *([lookups] if lookups else []),
    ]
    ranked = (df.withColumn("rank", lit(rank)) for rank, df in enumerate(dfs, start=1))
    window = (
        _block_window(arity)
        .orderBy("position", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_cols = {
        name: last(name, ignorenulls=True).over(window) for name in ("path", "node")
    }
    extended_proof = concat(array(struct("node.before", "node.after")), "path.proof")
    proof = when(col("node.width") > 1, extended_proof).otherwise(col("path.proof"))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), ranked)
        .withColumns(filled_cols)
        .filter(col("rank") == len(dfs))
        .withColumn("path", col("path").withField("proof", proof))
    )
