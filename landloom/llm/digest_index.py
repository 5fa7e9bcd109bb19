"""Exact deduplication against a persistent text index that supports inserts and deletes.

The index is bucketed by the leading bits of the digests. Each bucket has a cuckoo filter of its
live digests, and its content is a range of Parquet files sorted by digest. A digest that misses
the filter is new and requires no read of stored content; a hit is confirmed by comparing the texts
themselves.

Filters are sized from the number of live texts. A filter that overflows is rebuilt with a larger
capacity by streaming its stored keys through a task. When the buckets are full, each is split on
further bits of the digest, without moving any content. A task therefore holds one bounded filter
and one batch of keys, however large the index grows.

Each change is written to a new folder and committed by creating a numbered version record last, so
an interrupted job or a lost executor leaves the previous version intact. Concurrent writers are
not supported. Deletes only write tombstones; compaction rewrites the index without deleted content.
"""

import json
import math
from collections.abc import Iterator
from copy import copy
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    isnull,
    left,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    raise_error,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.staging import get_shuffle_partitions, staged, staged_briefly
from landloom.llm.columns import text_or_empty
from landloom.llm.cuckoo_filter import CuckooFilter
from landloom.llm.tasks import ship_library
from landloom.schema import require_columns
from landloom.sources.folders import Location, TempFolder

# Matches every run of whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# A change stores new ``content``, a ``match`` per digest that was verified to be live, and filters.
_ENTRY_SCHEMA = "digest binary, prefix int, doc_id bigint, text string, version int"
_FILTER_SCHEMA = "bucket int, slots binary"

# The number of leading digest bits used for bucketing, and the number used to prune content reads.
_PREFIX_BITS = 28
_SECTOR_BITS = 7


class DigestIndex:
    """A digest index at ``path``. The other arguments tune a new index and never affect results.

    The index starts with ``buckets`` buckets, which split once they average more than
    ``bucket_keys`` digests. Each filter has at least ``capacity`` slots.

    Texts are compared after collapsing each run of ASCII whitespace to one space. A null text is
    treated as empty, and long texts are not truncated. A null ``doc_id`` sorts last. Only one copy
    of a duplicated row is kept. Columns other than ``doc_id`` and ``text`` are ignored. Empty input
    returns no rows and leaves the entries unchanged. A SHA-256 collision fails the job instead of
    merging different texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        capacity: int = 1 << 12,
        bucket_keys: int = 1 << 20,
    ):
        ship_library(spark)
        self._spark = spark
        self._root = Location(spark, path)
        self._records = self._root / "_versions"
        names = [name for name in self._records.names() if name.endswith(".json")]
        initial = {
            "buckets": buckets or get_shuffle_partitions(spark),
            "bucket_keys": bucket_keys,
        }
        initial |= {"capacity": capacity, "live": 0, "changes": []}
        self._state = (
            json.loads((self._records / names[-1]).read_text()) if names else initial
        )
        self._version = int(names[-1].removesuffix(".json")) if names else 0
        if self._state.keys() != initial.keys():
            raise ValueError(
                f"{path} holds an index of an older layout; fill a new one"
            )

    def insert(self, documents: DataFrame, batches: int = 1) -> DataFrame:
        """Insert the new texts and return a ``kept`` flag for every input row.

        ``keep_id`` is the text's representative in the index: the document already stored, or else
        the smallest ``doc_id`` in the input. ``group_size`` counts the input rows with that text.
        Using several ``batches`` of ascending ids gives the same result with less scratch space:
        each batch is probed against the earlier ones and committed separately.
        """
        members, matches = [], []
        for batch in _split_by_id_range(documents, batches):
            with staged_briefly(_compute_digests(batch)) as incoming:
                matches.append(self._apply("insert", incoming))
                row_id = struct(lit(len(members)), monotonically_increasing_id()).alias(
                    "row"
                )
                members.append(staged(incoming.select("doc_id", "digest", row_id)))
        members = reduce(DataFrame.union, members)
        matches = reduce(DataFrame.union, matches)

        rank = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row")
        counts = members.groupBy("digest").agg(
            count("*").alias("n"), F.min(rank).alias("first")
        )
        preexisting = matches.filter(col("version") <= self._version - batches)
        stored = preexisting.select(
            "digest", struct("doc_id").alias("stored")
        ).distinct()
        duplicate_groups = counts.filter("n > 1").join(stored, "digest", "full")
        is_new = isnull("stored")
        first_row = coalesce("first", rank)
        return join_dimension(members, duplicate_groups, ["digest"], "left").select(
            "doc_id",
            when(is_new, first_row["doc_id"])
            .otherwise(col("stored.doc_id"))
            .alias("keep_id"),
            coalesce("n", lit(1)).alias("group_size"),
            (is_new & (first_row["row"] == col("row"))).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def delete(self, documents: DataFrame) -> DataFrame:
        """Delete these texts, so that a later copy counts as new; return the removed entries."""
        with staged_briefly(_compute_digests(documents)) as incoming:
            return _format_entries(self._apply("delete", incoming))

    def lookup(self, documents: DataFrame) -> DataFrame:
        """Return the live entries (``text_sha256``, ``keep_id``) that match these texts."""
        return _format_entries(
            self._compared(_compute_digests(documents), adds_content=False)
        )

    def compact(self, buckets: int | None = None) -> list[str]:
        """Rewrite the live texts as a single change, optionally with a new initial ``buckets``.

        Query results are unchanged. Returns the folders that the index no longer reads. They
        contain all deleted content, and the caller should remove them once older readers finish.
        """
        changes = self._state["changes"]
        compacted = copy(self)
        buckets = buckets or self._state["buckets"]
        compacted._state = self._state | {"buckets": buckets, "live": 0, "changes": []}
        compacted._apply("insert", self._live_content(changes).drop("version"))
        self._state, self._version = compacted._state, compacted._version
        return [(self._root / change["folder"]).path for change in changes]

    def entries(self) -> DataFrame:
        """Return all live entries."""
        return _format_entries(self._live_content(self._state["changes"]))

    def filters(self) -> DataFrame:
        """Return the latest filter ``slots`` of every ``bucket`` that has been used."""
        since_split = [
            c for c in self._state["changes"] if c["buckets"] == self._state["buckets"]
        ]
        stored = self._read(
            since_split, "filter", f"{_FILTER_SCHEMA}, version int"
        ).dropna()
        return stored.groupBy("bucket").agg(max_by("slots", "version").alias("slots"))

    def _apply(self, action: str, incoming: DataFrame) -> DataFrame:
        """Write and commit one change. Returns its matches, each with its stored ``version``."""
        version = self._version + 1
        is_insert = action == "insert"
        folder = TempFolder(self._root, f"v{version}")
        entries = self._compared(incoming, adds_content=is_insert).fillna(
            version, ["version"]
        )
        entries.write.partitionBy("kind").parquet(folder.path, compression="zstd")

        change = {
            "folder": folder.name,
            "action": action,
            "buckets": self._state["buckets"],
        }
        keys = self._read([change], "content" if is_insert else "match")
        n_live = self._state["live"] + keys.count() * (1 if is_insert else -1)
        while n_live > change["buckets"] * self._state["bucket_keys"]:
            change["buckets"] *= 2
        changes = [*self._state["changes"], change]
        state = self._state | {
            "buckets": change["buckets"],
            "live": n_live,
            "changes": changes,
        }
        self._write_filters(state, keys, version)

        (self._records / f"{version:012d}.json").create_text(json.dumps(state))
        self._state, self._version = state, version
        return self._read([change], "match")

    def _compared(self, incoming: DataFrame, adds_content: bool) -> DataFrame:
        """Classify each incoming digest by ``kind``, verifying that all of its texts are equal."""
        stored = self._read([], "content")
        if self._state["live"]:
            hits = self._hits(incoming)
            stored = self._content_of(hits)
            if not adds_content:
                incoming = hits.join_onto(incoming, ["digest", "prefix"], "semi")
        n_partitions = get_shuffle_partitions(self._spark)
        is_stored = col("version").isNotNull()
        entries = (
            incoming.mapInArrow(_deduplicate_batches, incoming.schema.toNullable())
            .unionByName(stored, allowMissingColumns=True)
            .withColumn("range", _bucket(n_partitions))
            .repartitionById(n_partitions, "range")
            .groupBy("range", "prefix", "digest")
            .agg(
                F.min(struct(~is_stored, isnull("doc_id"), "doc_id")).alias("holder"),
                F.min("text").alias("text"),
                F.max("text").alias("other_text"),
                F.max("version").alias("version"),
            )
        )
        collision = raise_error(
            concat(lit("different texts have the digest "), F.hex("digest"))
        )
        kind = when(col("text") != col("other_text"), collision).when(
            is_stored, "match"
        )
        return entries.select(
            *("digest", "prefix", "holder.doc_id", "version"),
            when(~is_stored, col("text")).alias("text"),
            kind.otherwise("content").alias("kind"),
        ).filter(lit(adds_content) | (col("kind") == "match"))

    def _hits(self, incoming: DataFrame) -> Dimension:
        """Return the incoming digests that hit the filters, including false positives."""
        keys = incoming.select("digest", "prefix").distinct()
        probes = _repartition_by_bucket(self._state["buckets"], keys, self.filters())
        return Dimension.of_stored(
            staged(probes.mapInArrow(_probe_filters, "digest binary, prefix int"))
        )

    def _content_of(self, hits: Dimension) -> DataFrame:
        """Read the live content for the hits, pruning digest ranges that have none."""
        width = 1 << _PREFIX_BITS - _SECTOR_BITS
        starts = hits.rows.select(col("prefix").bitwiseAND(-width)).distinct().collect()
        bounds = sorted(
            {start for (start,) in starts} ^ {start + width for (start,) in starts}
        )
        lows, highs = bounds[::2], bounds[1::2]
        ranges = (
            f"prefix >= {low} AND prefix < {high}" for low, high in zip(lows, highs)
        )
        content = self._live_content(self._state["changes"]).filter(
            " OR ".join(ranges) or "false"
        )
        return hits.join_onto(content, ["digest", "prefix"], "semi")

    def _write_filters(self, state: dict, keys: DataFrame, version: int) -> None:
        """Write the filters affected by a change, rebuilding any that split or overflow."""
        buckets = state["buckets"]
        change = state["changes"][-1]
        capacity = max(state["capacity"], math.ceil(2 * state["live"] / buckets))
        filters = [self.filters()]
        if buckets != self._state["buckets"]:
            keys = self._live_content(state["changes"])
            filters = []
        while True:
            update = partial(_update_filters, change["action"], capacity)
            updated = _repartition_by_bucket(buckets, keys, *filters).mapInArrow(
                update, _FILTER_SCHEMA
            )
            path = (self._root / change["folder"] / "kind=filter").path
            updated.withColumn("version", lit(version)).write.parquet(
                path, mode="append"
            )

            written = self._read([change], "filter", _FILTER_SCHEMA).groupBy("bucket")
            overflowed = (
                written.agg(count("slots").alias("n")).filter("n = 0").select("bucket")
            )
            if overflowed.isEmpty():
                return
            live_rows = self._live_content(state["changes"]).withColumn(
                "bucket", _bucket(buckets)
            )
            keys = join_dimension(live_rows, overflowed, ["bucket"], "semi")
            capacity = capacity if filters else 2 * capacity
            filters = []

    def _read(
        self, changes: list[dict], kind: str, schema: str = _ENTRY_SCHEMA
    ) -> DataFrame:
        folders = [self._root / change["folder"] / f"kind={kind}" for change in changes]
        paths = [folder.path for folder in folders if folder.exists()]
        return self._spark.read.schema(schema).parquet(*paths)

    def _live_content(self, changes: list[dict]) -> DataFrame:
        content = self._read(changes, "content")
        deletions = [change for change in changes if change["action"] == "delete"]
        if not deletions:
            return content
        tombstones = self._read(deletions, "match").select("digest", "version")
        return Dimension.of_stored(tombstones).join_onto(
            content, tombstones.columns, "anti"
        )


def _compute_digests(documents: DataFrame) -> DataFrame:
    require_columns(documents, ["doc_id", "text"], "the documents")
    text = regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")
    hex_prefix = left(F.hex("digest"), lit(_PREFIX_BITS // 4))
    return (
        documents.select(col("doc_id").cast("bigint"), text.alias("text"))
        .withColumn("digest", unhex(sha2("text", 256)))
        .withColumn("prefix", conv(hex_prefix, 16, 10).cast("int"))
    )


def _split_by_id_range(documents: DataFrame, batches: int) -> list[DataFrame]:
    """Split the documents into id ranges of similar row counts. Null ids go in the last range."""
    require_columns(documents, ["doc_id"], "the documents")
    if batches == 1:
        return [documents]
    quantiles = percentile_approx("doc_id", [n / batches for n in range(1, batches)])
    bounds = documents.agg(quantiles).first()[0] or []
    batch_id = sum(((col("doc_id") > bound).cast("int") for bound in bounds), lit(0))
    return [
        documents.filter(coalesce(batch_id, lit(batches - 1)) == n)
        for n in range(batches)
    ]


def _format_entries(entries: DataFrame) -> DataFrame:
    return entries.selectExpr("lower(hex(digest)) AS text_sha256", "doc_id AS keep_id")


def _bucket(buckets: int) -> Column:
    """Map a digest to one of ``buckets`` equal ranges. Doubling ``buckets`` halves each range."""
    return shiftright(col("prefix").cast("bigint") * buckets, _PREFIX_BITS).cast("int")


def _repartition_by_bucket(
    buckets: int, keys: DataFrame, *filters: DataFrame
) -> DataFrame:
    """Create one partition per bucket, with the bucket's filter sorted before its keys."""
    bucketed = keys.select("digest", "prefix", _bucket(buckets).alias("bucket"))
    rows = bucketed.withColumn("slots", lit(None).cast("binary"))
    rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), filters, rows
    )
    return rows.repartitionById(buckets, "bucket").sortWithinPartitions(
        "bucket", "digest"
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch map-side, so that a heavily duplicated text does not cause skew."""
    for batch in batches:
        grouped = pa.table(batch).group_by(
            ["text", "digest", "prefix"], use_threads=False
        )
        deduped = grouped.aggregate([("doc_id", "min")]).rename_columns(
            {"doc_id_min": "doc_id"}
        )
        yield from deduped.select(batch.schema.names).to_batches()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Split each batch by bucket, yielding the bucket, its leading filter if any, and its keys."""
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(buckets, prepend=-1)), len(batch)]
        ):
            keys = (
                batch.slice(start, stop - start)
                .select(["digest", "prefix"])
                .drop_null()
            )
            yield int(buckets[start]), batch["slots"][start].as_py(), keys


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(_pieces(batches), itemgetter(0)):
        cuckoo = CuckooFilter.empty(0)
        for _, slots, keys in chunks:
            cuckoo = CuckooFilter(slots) if slots else cuckoo
            yield keys.filter(cuckoo.may_hold(keys["digest"].to_pylist()))


def _update_filters(
    action: str, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the new ``slots`` of each bucket that received keys; null if its filter overflowed."""
    schema = pa.schema({"bucket": pa.int32(), "slots": pa.binary()})
    for bucket, chunks in groupby(_pieces(batches), itemgetter(0)):
        cuckoo, n_keys = CuckooFilter.empty(capacity), 0
        for _, slots, keys in chunks:
            cuckoo = CuckooFilter(slots) if slots else cuckoo
            (cuckoo.add if action == "insert" else cuckoo.remove)(
                keys["digest"].to_pylist()
            )
            n_keys += len(keys)
        if n_keys:
            slots = None if cuckoo.overflowed else cuckoo.to_bytes()
            yield pa.record_batch([[bucket], [slots]], schema=schema)
