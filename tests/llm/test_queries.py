"""Check the built-in corpus queries on the stored tables against SQL or Python references."""

import os
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from landloom.llm import queries, queries_sql
from tests.llm.corpus import DOCUMENTS
from tests.llm.test_merkle_manifest import reference_proofs
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_spelling_variants import is_spelling_variant
from tests.support import assert_same_rows

QUERIES_WITH_SQL = [
    "exact_duplicates",
    "readmitted_copies",
    "near_duplicates",
    "near_duplicate_links",
    "minhash_duplicates",
    "archived_pages",
]
QUERIES_WITHOUT_SQL = [
    "document_shards",
    "predicted_languages",
    "personal_data_spans",
    "stored_token_ids",
    "benchmark_leaks",
    "mixed_sources",
    "spelling_groups",
    "document_proofs",
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run all queries in a thread pool, since planning dominates their runtime on small tables."""

    def run_query(name):
        return getattr(queries, name)(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL
        }


@pytest.fixture(scope="module")
def corpus(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def paired(results, corpus):
    def pair_with_documents(name):
        rows = results[name].result().sort_by("doc_id").to_pylist()
        assert [row["doc_id"] for row in rows] == [
            document["doc_id"] for document in corpus
        ]
        return list(zip(rows, corpus))

    return pair_with_documents


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_rows(results[name].result(), expected)


def test_token_checksums(paired):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    offset = 0
    for row, document in paired("stored_token_ids"):
        encoding = tokenizer.encode(document["text"], add_special_tokens=False)
        token_ids = np.array([*encoding.ids, 0], "<u4")
        assert tuple(row.values())[1:] == (
            offset,
            len(token_ids),
            zlib.crc32(token_ids),
        )
        offset += len(token_ids)


def test_personal_data_digests(paired):
    for row, document in paired("personal_data_spans"):
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in reference_spans(document["text"])
        ]
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row["spans"].split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_shards_are_balanced_by_byte_size(paired):
    sizes = Counter()
    slots = {shard: [] for shard in range(24)}
    for row, document in paired("document_shards"):
        content = document["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 8,
            zlib.crc32(content),
        )
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    max_row_size = max(row["size"] for row, _ in paired("document_shards"))
    assert all(
        abs(sizes[shard] - sizes.total() / 24) <= max_row_size for shard in slots
    )


def test_language_prediction_accuracy_on_held_out_documents(paired):
    correct = []
    for row, document in paired("predicted_languages"):
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        if row["held_out"]:
            correct.append(
                row["lang_pred"] == document["lang"] and not row["ambiguous"]
            )
    assert np.mean(correct) >= 0.99


def test_flags_exactly_the_documents_containing_benchmark_items(paired, data_dir):
    items = (
        pq.read_table(f"{data_dir}/benchmark.parquet").sort_by("item_id").to_pylist()
    )
    for row, document in paired("benchmark_leaks"):
        text = document["text"].casefold()
        matched_ids = [
            str(item["item_id"]) for item in items if item["text"].casefold() in text
        ]
        assert (row["contaminated"], row["item_ids"]) == (
            bool(matched_ids),
            ",".join(matched_ids),
        )


def test_mixing_rebalances_sources_within_token_budget(results, corpus):
    samples = results["mixed_sources"].result().to_pylist()
    tokens_before = Counter()
    tokens_after = Counter()
    for document in corpus:
        tokens_before[document["source"]] += len(document["text"].encode().split())
    for row in samples:
        tokens_after[row["source"]] += row["n_tokens"]
    assert sorted(row["position"] for row in samples) == list(
        range(1, len(samples) + 1)
    )
    assert 0.95 * tokens_before.total() < tokens_after.total() <= tokens_before.total()
    assert np.std(list(tokens_after.values())) < 0.7 * np.std(
        list(tokens_before.values())
    )


def test_word_and_variant_counts_match_reference(results, corpus):
    texts = (document["text"].encode().lower().decode() for document in corpus)
    counts = Counter(
        word for text in texts for word in re.findall("[a-zÀ-ÿ]{7,}", text)
    )
    counts = {word: n for word, n in counts.items() if n > 1}
    rows = results["spelling_groups"].result().sort_by("word").to_pylist()
    assert {row["word"]: row["n"] for row in rows} == counts
    for row in rows[::100]:
        assert row["n_near"] == sum(
            is_spelling_variant(row["word"], other) for other in counts
        )


def test_document_proofs_match_reference_merkle_tree(paired, corpus):
    expected = reference_proofs(
        [tuple(map(document.get, DOCUMENTS.names)) for document in corpus]
    )
    actual = [row for row, _ in paired("document_proofs")]
    assert actual == sorted(expected, key=lambda row: row["doc_id"])
