"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from landloom.llm import block_max_wand
from landloom.llm.block_max_wand import BlockMaxIndex
from landloom.llm.decontamination import find_leaks, find_skipped_items
from landloom.llm.leak_search import LeakRules
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    documents,
    make_df,
    generate_text,
    records,
    with_conflicting_columns,
    words,
)
from tests.support import count_shuffles

ITEMS = pa.schema({"item_id": pa.int64(), "text": pa.string()})
QUIZ = pa.schema(
    {"item_id": pa.int64(), "question": pa.string(), "answer": pa.string()}
)


def collect_leaks(spark, texts, benchmark, **options) -> list[list[tuple]]:
    rows_by_id = collect_by_doc_id(
        find_leaks(documents(spark, enumerate(texts)), benchmark, **options)
    )
    assert all(row["contaminated"] == bool(row["leaks"]) for row in rows_by_id.values())
    return [
        [(leak["item_id"], leak["leaked"]) for leak in rows_by_id[doc_id]["leaks"]]
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("threshold", [1, 120, 300])
def test_block_max_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(block_max_wand, "_CURSORS_AT_ONCE", 500)
    rng = np.random.default_rng(threshold)
    impacts = rng.integers(1, 100, (60, 75)) * (rng.random((60, 75)) < 0.2)
    queries = rng.random((200, 60)) < rng.random((200, 1)) / 3
    index = BlockMaxIndex(*impacts.nonzero(), impacts[impacts > 0], 60, threshold)
    scores = queries @ impacts
    expected = [[*hit, scores[tuple(hit)]] for hit in np.argwhere(scores >= threshold)]
    assert expected and sorted(index.search(*queries.nonzero()).tolist()) == expected


def test_skips_most_postings_of_frequent_terms():
    rng = np.random.default_rng(0)
    ranks = np.arange(1, 5001)

    def sample_term_matrix(count, length):
        has_term = np.zeros((count, len(ranks)), bool)
        term_ids = rng.choice(
            len(ranks), (count, length), p=1 / ranks / (1 / ranks).sum()
        )
        np.put_along_axis(has_term, term_ids, True, axis=1)
        return has_term

    entries = sample_term_matrix(4000, 16)
    queries = sample_term_matrix(300, 56)
    queries[:30] |= entries[::100][:30]
    weights = entries * np.log(len(entries) / (entries.sum(axis=0) + 0.5))
    impacts = np.ceil(1000 * weights.T / weights.sum(axis=1)).astype(np.int64)
    index = BlockMaxIndex(
        *impacts.nonzero(), impacts[impacts > 0], len(ranks), threshold=600
    )
    scores = queries @ impacts.astype(np.float32)
    expected = [[*hit, scores[tuple(hit)]] for hit in np.argwhere(scores >= 600)]
    assert (
        len(expected) >= 30
        and sorted(index.search(*queries.nonzero()).tolist()) == expected
    )
    assert index.reads.total() < 0.05 * (queries @ entries.sum(axis=0)).sum()


@pytest.mark.parametrize("index_words", [500_000, 500])
def test_detects_items_at_any_offset_without_flagging_clean_texts(spark, index_words):
    items = [
        (n, generate_text(length, ("item", n)))
        for n, length in enumerate([*range(8, 60, 3), 400])
    ]
    contaminated = [
        f"{generate_text(offset, offset)} {items[offset % len(items)][1]} {generate_text(offset % 3 * 40, -offset)}"
        for offset in range(200)
    ]
    reworded = items[12][1].split()
    reworded[20] = "changed"
    obfuscated = [items[5][1].upper().replace(" ", "!! \n"), " ".join(reworded)]
    obfuscated.append(f"{generate_text(200_000, 'long')} {items[3][1]}")
    clean = [generate_text(300, ("clean", n)) for n in range(100)]
    clean += [" ".join(sorted(items[9][1].split())), " ".join(items[9][1].split()[:7])]
    clean += [None, "", "?"]
    actual = collect_leaks(
        spark,
        contaminated + obfuscated + clean,
        make_df(spark, ITEMS, items),
        index_words=index_words,
    )
    leaked_ids = [offset % len(items) for offset in range(200)] + [5, 12, 3]
    assert actual == [[(item_id, "item")] for item_id in leaked_ids] + [[]] * len(clean)


def test_questions_and_answers_are_verified_separately(spark):
    question = generate_text(20, "q")
    answer = generate_text(15, "a")
    short_question = generate_text(7, "s")
    quiz = [
        (1, question, answer),
        (2, short_question, "forty two"),
        (3, generate_text(9, "t"), None),
    ]
    quiz += [
        (3, generate_text(9, "t"), None),
        (None, "语言模型的测试题目", "答案"),
        (5, None, " "),
    ]
    texts = [
        f"{question}? Answer: {answer}",
        question,
        answer,
        short_question,
        f"{short_question}: Forty-two.",
    ]
    texts += [
        f"{short_question} {generate_text(900, 0)} forty two",
        generate_text(9, "t"),
        "这是语言模型的测试题目，答案在此",
    ]
    assert collect_leaks(spark, texts, make_df(spark, QUIZ, quiz)) == [
        *([(1, part)] for part in ("item", "question", "answer")),
        *([], [(2, "item")], [], [(3, "item")], [(None, "item")]),
    ]


def test_detects_verbatim_fragments_at_min_length_but_not_below(spark):
    item = words(150, "long item")
    min_length = LeakRules().verbatim_words

    def make_fragment_texts(count):
        return [
            " ".join(["before"] * start + item[start : start + count] + ["after"] * 40)
            for start in range(len(item) - count + 1)
        ]

    contaminated = make_fragment_texts(min_length)
    clean = make_fragment_texts(min_length - 1)
    actual = collect_leaks(
        spark, contaminated + clean, make_df(spark, ITEMS, [(1, " ".join(item))])
    )
    assert actual == [[(1, "fragment")]] * len(contaminated) + [[]] * len(clean)


def test_rejects_verbatim_length_too_short_to_retrieve():
    with pytest.raises(ValueError):
        LeakRules(excerpt_words=16, verbatim_words=15)


def test_score_matches_bm25_and_other_columns_pass_through(spark):
    items = [words(12, 1) + ["ka", "ka"], words(9, 2) + ["ka"], words(16, 3)]
    text = " ".join(items[0][1:])
    edge_case_rows = [(None, text), (1, text), (1, text), (1, "clean")]
    corpus = with_conflicting_columns(documents(spark, edge_case_rows), "leaks")
    benchmark = with_conflicting_columns(
        make_df(spark, ITEMS, enumerate(map(" ".join, items))), "item", "answer"
    )
    result_df = find_leaks(corpus, benchmark)
    rows = records(result_df)
    assert count_shuffles(result_df) == 0

    def bm25(query):
        norm = 1.2 * (
            0.25 + 0.75 * len(items[0]) / np.mean([len(item) for item in items])
        )
        doc_freq = Counter(word for item in items for word in set(item))
        return sum(
            math.log(1 + (3.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            * count
            * 2.2
            / (count + norm)
            for word, count in Counter(items[0]).items()
            if word in query
        )

    expected_score = pytest.approx(bm25(text.split()) / bm25(items[0]), abs=1e-4)
    assert [[leak["score"] for leak in row["leaks"]] for row in rows] == [
        [expected_score]
    ] * 3 + [[]]
    (leak,) = rows[0]["leaks"]
    assert (leak["question_overlap"], leak["answer_overlap"]) == (0.9, 1)
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def test_short_items_cause_no_false_positives(spark):
    items = enumerate(
        ["Why? No", "And? The", "Was the train late? No, it was early", None], 1
    )
    texts = ["No one knows why the train was late.", "Why? No. And the rest."]
    texts += [
        "No it was early, or was the train late",
        "So: was the train late? No, it was early.",
    ]
    benchmark = make_df(spark, ITEMS, items)
    assert collect_leaks(spark, texts, benchmark) == [[], [], [], [(3, "item")]]
    assert sorted(find_skipped_items(benchmark).collect()) == [(1, 2), (2, 2), (4, 0)]


def test_sharded_index_join_scans_corpus_once(spark, monkeypatch):
    items = [(n, generate_text(40, ("item", n))) for n in range(30)]
    rows = [
        (n % 50, f"{generate_text(70, n)} {items[n % 30][1] * (n % 2)}")
        for n in range(100)
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*rows, (None, None), rows[1]]), "size", "party"
    )
    benchmark = make_df(spark, ITEMS, items)
    rows_read = spark.sparkContext.accumulator(0)
    expected = sorted(records(find_leaks(corpus, benchmark)), key=str)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = corpus.selectExpr("struct(*) AS whole")
    instrumented_df = instrumented_df.mapInArrow(
        count_rows, instrumented_df.schema
    ).select("whole.*")
    monkeypatch.delattr(SparkContext, "broadcast")
    actual = records(
        find_leaks(instrumented_df, benchmark, index_words=400, party_bytes=12_000)
    )
    assert sorted(actual, key=str) == expected and rows_read.value == 102
    assert sum(row["contaminated"] for row in actual) == 51


def test_empty_tables(spark):
    assert collect_leaks(spark, ["some text"], make_df(spark, ITEMS, [])) == [[]]
    assert collect_leaks(
        spark, [None, "!"], make_df(spark, ITEMS, [(1, generate_text(9, 1))])
    ) == [[], []]
    assert collect_leaks(spark, [], make_df(spark, ITEMS, [(1, "some text")])) == []
