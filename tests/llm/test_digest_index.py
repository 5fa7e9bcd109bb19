from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from landloom.llm.cuckoo_filter import CuckooFilter
from landloom.llm.digest_index import DigestIndex
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import data_file_mtimes, settings, collect_sorted_tuples

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
INT64_MAX = 2**63 - 1


def digest(text: object) -> bytes:
    return sha256(str(text).encode()).digest()


def build_cuckoo_filter(keys: list[bytes], capacity: int) -> CuckooFilter:
    cuckoo_filter = CuckooFilter.empty(capacity)
    cuckoo_filter.add(keys)
    return cuckoo_filter


@pytest.mark.parametrize("batches", [1, 3])
def test_deduplication_keeps_smallest_id(spark, tmp_path, batches):
    long_text = "word " * 100_000
    rows = [
        (5, "a  b"),
        (4, "a\t\r\n\x0b\x0cb"),
        (6, "a b "),
        (7, "A b"),
        (8, "a\xa0b"),
    ]
    rows += [
        (2, None),
        (3, ""),
        (1, " "),
        (9, "twice"),
        (9, "twice"),
        (None, "twice"),
        (None, "z"),
    ]
    rows += [
        (10, long_text + "x"),
        (11, long_text + "y"),
        *((n, "hot") for n in range(100, 400)),
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*rows, (INT64_MAX, "last"), (None, "last")]), "kept"
    )
    decisions = DigestIndex(spark, str(tmp_path)).insert(corpus, batches)
    assert collect_sorted_tuples(decisions, *DECISION_COLUMNS) == [
        (None, None, 1, True),
        (None, 9, 3, False),
        (None, INT64_MAX, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
        *((n, n, 1, True) for n in (6, 7, 8)),
        (9, 9, 3, False),
        (9, 9, 3, True),
        *((n, n, 1, True) for n in (10, 11)),
        *((n, 100, 300, n == 100) for n in range(100, 400)),
        (INT64_MAX, INT64_MAX, 2, True),
    ]
    assert decisions.filter("doc_id = 4").first().text_sha256 == digest("a b").hex()


def test_insert_and_delete_work_as_filters_grow(spark, tmp_path):
    def open_index():
        return DigestIndex(spark, str(tmp_path), buckets=2, capacity=8)

    open_index().insert(documents(spark, [(n, f"text {n}") for n in range(100, 300)]))
    filters = [CuckooFilter(row.slots) for row in open_index().filters().collect()]
    assert len(filters) == 2 and all(
        cuckoo_filter.capacity >= 128 for cuckoo_filter in filters
    )

    to_delete = documents(
        spark, [(0, "text  100"), (0, "text 101"), (0, "never there")]
    )
    assert collect_sorted_tuples(open_index().delete(to_delete), "keep_id") == [
        (100,),
        (101,),
    ]
    for row in open_index().filters().collect():
        assert not CuckooFilter(row.slots).may_hold([digest("text 100")]).any()

    decisions = open_index().insert(
        documents(spark, [(1, "text 100"), (2, "text 102"), (103, "text 103")])
    )
    assert collect_sorted_tuples(decisions, *DECISION_COLUMNS) == [
        (1, 1, 1, True),
        (2, 102, 1, False),
        (103, 103, 1, False),
    ]
    assert collect_sorted_tuples(open_index().lookup(to_delete), "keep_id") == [(1,)]
    assert collect_sorted_tuples(open_index().entries(), "keep_id") == [
        (n,) for n in (1, *range(102, 300))
    ]


def test_rebuilds_filters_and_splits_buckets_without_rewriting_content(spark, tmp_path):
    def make_documents(start, stop):
        return spark.range(start, stop).selectExpr("id AS doc_id", "string(id) AS text")

    def get_capacities():
        return [CuckooFilter(row.slots).capacity for row in index.filters().collect()]

    index = DigestIndex(spark, str(tmp_path), buckets=1, capacity=4, bucket_keys=256)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        index.insert(make_documents(0, 30))
        assert get_capacities() == [64]
        index.insert(make_documents(30, 200))
        assert get_capacities() == [512]
        mtimes_before = data_file_mtimes(tmp_path)
        assert index.insert(make_documents(100, 1500)).filter("kept").count() == 1300
    assert (
        get_capacities() == [512] * 8
        and mtimes_before.items() <= data_file_mtimes(tmp_path).items()
    )
    assert collect_sorted_tuples(index.lookup(make_documents(0, 3000)), "keep_id") == [
        (n,) for n in range(1500)
    ]


def test_compaction_rebuckets_and_purges_deleted_texts(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=1)
    index.insert(
        documents(spark, [(None, "no  id"), *((n, f"text {n}") for n in range(30))])
    )
    index.delete(documents(spark, [(0, "text 0")]))
    superseded = index.compact(buckets=3)

    (current_dir,) = (
        folder for folder in tmp_path.glob("v*") if str(folder) not in superseded
    )
    stored_texts = pq.read_table(current_dir / "kind=content")["text"].to_pylist()
    assert sorted(stored_texts) == sorted(
        ["no id", *(f"text {n}" for n in range(1, 30))]
    )
    assert collect_sorted_tuples(index.filters(), "bucket") == [(0,), (1,), (2,)]

    to_insert = documents(spark, [(40, "text 0"), (41, "text 1"), (42, "no id")])
    decisions = collect_sorted_tuples(
        DigestIndex(spark, str(tmp_path)).insert(to_insert), *DECISION_COLUMNS
    )
    assert decisions == [(40, 40, 1, True), (41, 1, 1, False), (42, None, 1, False)]


def test_false_positive_neither_drops_nor_deletes_text(spark, tmp_path):
    is_hit = build_cuckoo_filter([digest("first")], 4).may_hold(
        [digest(n) for n in range(500_000)]
    )
    colliding_text = str(is_hit.nonzero()[0][0])
    index = DigestIndex(spark, str(tmp_path), buckets=1, capacity=4)
    index.insert(documents(spark, [(1, "first")]))
    assert index.delete(documents(spark, [(2, colliding_text)])).isEmpty()
    decisions = index.insert(documents(spark, [(2, colliding_text), (3, "first")]))
    assert collect_sorted_tuples(decisions, *DECISION_COLUMNS) == [
        (2, 2, 1, True),
        (3, 1, 1, False),
    ]


def test_empty_insert_is_noop(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert index.insert(documents(spark, [])).isEmpty() and index.entries().isEmpty()


def test_filter_has_no_false_negatives_and_few_false_positives():
    keys = [digest(n) for n in range(3800)]
    cuckoo_filter = CuckooFilter(build_cuckoo_filter(keys, 4000).to_bytes())
    assert cuckoo_filter.capacity == 4096
    cuckoo_filter.remove(keys[::2])
    assert (
        cuckoo_filter.may_hold(keys[1::2]).all()
        and cuckoo_filter.may_hold(keys[::2]).sum() < 5
    )


def test_digests_with_same_fingerprint_are_removed_individually():
    colliding_keys = [bytes([n]) + digest("twin")[1:] for n in range(3)]
    cuckoo_filter = build_cuckoo_filter(colliding_keys, 64)
    cuckoo_filter.remove(colliding_keys[:2])
    assert cuckoo_filter.may_hold(colliding_keys[2:]).all()
    cuckoo_filter.remove(colliding_keys[2:])
    assert not cuckoo_filter.may_hold(colliding_keys).any()


def test_overflowed_filter_has_no_false_negatives_but_cannot_be_serialized():
    keys = [digest(n) for n in range(100)]
    cuckoo_filter = build_cuckoo_filter(keys, 8)
    assert cuckoo_filter.overflowed and cuckoo_filter.may_hold(keys).all()
    with pytest.raises(OverflowError):
        cuckoo_filter.to_bytes()
