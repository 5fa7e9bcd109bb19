import math
import random
from collections import defaultdict
from itertools import accumulate, combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, zeroifnull

from landloom.llm.kd_sharding import shard_documents, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    records,
    spark_hash,
    with_conflicting_columns,
)

DIMENSIONS = ["source", "n_chars"]


def group_by_shard(sharded_df) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in records(sharded_df):
        shards[row["shard"]].append(row)
    for rows in shards.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    return shards


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: half are duplicates from one source and cannot be split by value."""
    rng = random.Random(0)
    varied = [
        (doc_id, "é" * rng.randrange(50), None, f"s{doc_id % 7}", rng.randrange(10_000))
        for doc_id in range(1500)
    ]
    return varied + [
        (doc_id, "copy " * 10, None, "s3", 50) for doc_id in range(1500, 3000)
    ]


@pytest.fixture(scope="module")
def shards(spark, rows):
    return group_by_shard(
        shard_documents(documents(spark, rows), DIMENSIONS, target_bytes=30_000)
    )


def test_shards_meet_target_size_despite_source_skew(shards, rows):
    total_bytes = sum(len(row[1].encode()) + 8 for row in rows)
    assert (
        sorted(shards) == list(range(math.ceil(total_bytes / 30_000)))
        and len(shards) == 6
    )
    assert sorted(
        row["doc_id"] for shard_rows in shards.values() for row in shard_rows
    ) == list(range(3000))
    for shard_rows in shards.values():
        assert abs(sum(row["size"] for row in shard_rows) - total_bytes / 6) <= 106


def test_shard_bounding_boxes_overlap_only_at_boundaries(shards):
    def precedes(first, second, dimension):
        return max(row[dimension] for row in first) <= min(
            row[dimension] for row in second
        )

    separating_dims = [
        {
            dimension
            for dimension in DIMENSIONS
            if precedes(shards[low], shards[high], dimension)
        }
        for low, high in combinations(sorted(shards), 2)
    ]
    assert (
        all(separating_dims)
        and {"source"} in separating_dims
        and {"n_chars"} in separating_dims
    )


def reference_kd_tree(
    points: list[dict], num_shards: int, root_widths: list[float] | None = None
) -> list[set]:
    """Build a k-d tree by sorting and return the IDs in each leaf."""
    if num_shards == 1:
        return [{point["id"] for point in points}]
    widths = [max(axis) - min(axis) for axis in zip(*(point["at"] for point in points))]
    relative_widths = [
        width / root_width for width, root_width in zip(widths, root_widths or widths)
    ]
    ordered = sorted(
        points,
        key=lambda p: (p["at"][relative_widths.index(max(relative_widths))], p["tie"]),
    )
    num_left = math.ceil(num_shards / 2)
    prefix_sums = list(accumulate((point["size"] for point in ordered), initial=0))
    split = min(
        reversed(range(len(prefix_sums))),
        key=lambda n: abs(prefix_sums[n] - prefix_sums[-1] * num_left / num_shards),
    )
    children = ((ordered[:split], num_left), (ordered[split:], num_shards - num_left))
    return [
        leaf
        for child in children
        for leaf in reference_kd_tree(*child, root_widths or widths)
    ]


@pytest.fixture(scope="module")
def many_sources():
    rng = random.Random(1)
    names = [f"{rng.choice('aZé😀')}{rng.random()}.example" for _ in range(10_000)]
    sources = names * 2 + [names[0]] * 10_000
    return [
        (doc_id, "x" * rng.randrange(40), None, source, int(rng.paretovariate(0.5)))
        for doc_id, source in enumerate(sources)
    ]


def test_high_cardinality_sources_match_reference_kd_tree(spark, many_sources):
    ranks = {
        name: rank for rank, name in enumerate(sorted({row[3] for row in many_sources}))
    }
    points = [
        {"id": n, "size": len(text) + 8, "at": (ranks[source], n_chars)}
        | {"tie": spark_hash(n, text, source, n_chars) % 2**63}
        for n, text, _, source, n_chars in many_sources
    ]
    sharded_df = shard_documents(
        documents(spark, many_sources), DIMENSIONS, shards=7, tolerance=0
    )
    actual = [
        {row["doc_id"] for row in shard_rows}
        for _, shard_rows in sorted(group_by_shard(sharded_df).items())
    ]
    assert actual == reference_kd_tree(points, 7)


def test_boundary_splits_at_most_one_source_and_slots_are_ordered_by_progress(
    spark, many_sources
):
    corpus = documents(spark, many_sources).withColumn(
        "due", col("doc_id") * 7 % 1001 / 1000
    )
    shards = group_by_shard(
        shard_documents(corpus, ["source"], shards=8, progress="due")
    )
    sources = [sorted(row["source"] for row in shards[shard]) for shard in range(8)]
    assert all(
        previous[-1] <= current[0] for previous, current in zip(sources, sources[1:])
    )
    for shard_rows in shards.values():
        progress = [
            row["due"] for row in sorted(shard_rows, key=lambda row: row["slot"])
        ]
        assert progress == sorted(progress)


def test_sharding_is_independent_of_input_partitioning(
    spark, rows, shards, nothing_fits
):
    resharded_df = shard_documents(
        documents(spark, rows[::-1]).repartition(5), DIMENSIONS, shards=6
    )
    expected = {
        (row["doc_id"], row["shard"], row["slot"])
        for shard_rows in shards.values()
        for row in shard_rows
    }
    assert (
        set(map(tuple, resharded_df.select("doc_id", "shard", "slot").collect()))
        == expected
    )


def test_thousand_leaf_tree_splits_at_exact_medians(spark):
    corpus = spark.range(3000).selectExpr("id AS doc_id", "'text' AS text")
    shards = group_by_shard(shard_documents(corpus, ["doc_id"], target_bytes=36))
    assert all(
        row["doc_id"] // 3 == shard
        for shard, shard_rows in shards.items()
        for row in shard_rows
    )


def test_assigns_shard_to_every_edge_case_row(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "x" * 500_000, "a"),
        (3, "same", "a"),
        (3, "same", "a"),
    ]
    scores = lit([None, math.nan, math.inf, -1e308])[zeroifnull("doc_id")]
    corpus = with_conflicting_columns(
        documents(spark, rows).withColumn("score", scores), "Shard", "size"
    )
    sharded_df = shard_documents(
        corpus, ["lang", "source", "score", "n_chars"], shards=3
    )
    output_rows = [
        row for shard_rows in group_by_shard(sharded_df).values() for row in shard_rows
    ]
    assert sorted(row["size"] for row in output_rows) == [8, 8, 12, 12, 500_008]
    assert len({row["shard"] for row in output_rows if row["doc_id"] == 3}) == 1
    assert all(
        row[name] == "extra" and 0 <= row["shard"] < 3
        for row in output_rows
        for name in CONFLICTING_COLUMNS
    )


def test_written_shards_are_in_slot_order(spark, tmp_path, nothing_fits):
    sharded_df = spark.range(200).selectExpr(
        "int(id % 2) AS shard", "99 - id div 2 AS slot"
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(100))


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), DIMENSIONS, shards=2).isEmpty()
