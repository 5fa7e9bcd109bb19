"""Tests for spelling variant grouping. All misspellings are synthetic."""

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from landloom.llm.spelling_variants import (
    SpellingConfig,
    group_variants,
    extract_words,
    find_similar_words,
)
from tests.llm.corpus import documents, make_df, with_conflicting_columns, words
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    physical_plan,
    settings,
    collect_sorted_tuples,
)

WORD_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "n": pa.int64()})


def is_spelling_variant(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, first, second)) == 1
    deletion_indices = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in deletion_indices
    )


def brute_force_variants(counts: Counter) -> list[tuple]:
    """Return the expected ``group_variants`` rows by comparing all pairs of words."""
    vocabulary = sorted(word for word, n in counts.items() if len(word) >= 7 and n >= 2)
    neighbors = {
        word: [other for other in vocabulary if is_spelling_variant(word, other)]
        for word in vocabulary
    }
    most_frequent = {
        word: max(others, key=counts.get)
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in most_frequent.items()
        if counts[candidate] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w in vocabulary
    ]


@pytest.fixture(scope="module")
def counts():
    rng, counts = random.Random(1), Counter()
    for word in words(250, "vocabulary", "ka lo mi tué rÀs van ÿb aa"):
        for _ in range(4):
            counts[word] += rng.choice([1, 2, 3, 30, 40])
            index = rng.randrange(len(word) + 1)
            word = (
                word[:index]
                + rng.choice(["", *"aqké"])
                + word[index + rng.randrange(2) :]
            )
    chain_counts = {"abcdefgh" + "x" * step: 2 * 10**step for step in range(5)}
    tied_counts = {"tiedworda": 2, "tiedwordé": 20, "tiedwordz": 20}
    return counts + Counter(chain_counts | tied_counts)


def test_groups_match_brute_force(spark, counts):
    texts = [
        (n, f"{word.replace('a', 'A')}, " * counts[word])
        for n, word in enumerate(counts)
    ]
    actual = collect_sorted_tuples(
        group_variants(extract_words(documents(spark, texts)))
    )
    assert actual == brute_force_variants(counts)
    assert ("abcdefgh", "abcdefghx", "abcdefghxxxx", 2, 1, 20) in actual
    assert ("tiedworda", "tiedwordz", "tiedwordz", 2, 2, 20) in actual


@pytest.mark.parametrize("groups, task_letters", [(16, 2500), (2, 400)])
def test_finds_all_pairs_with_small_tasks_and_skewed_leaves(
    spark, counts, groups, task_letters
):
    anagrams = {
        "".join(permutation)
        for letters in ("aabbcc", "aabbccc")
        for permutation in permutations(letters)
    }
    vocabulary = sorted({*counts, *anagrams, "a", "b", "😀", "a😀", "c😀"} - {""})
    config = SpellingConfig(letter_groups=groups, task_letters=task_letters)
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        pairs_df = find_similar_words(
            make_df(spark, WORD_COUNTS_SCHEMA, [(word, 2) for word in vocabulary]),
            config,
        )
        assert "NestedLoop" not in physical_plan(pairs_df)
        pairs = sorted(map(sorted, collect_sorted_tuples(pairs_df, "word", "other")))
    assert pairs == [
        [a, b]
        for a in vocabulary
        for b in vocabulary
        if a < b and is_spelling_variant(a, b)
    ]


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "ab" * 100_000
    rows = [
        (None, None),
        (1, ""),
        (None, "Example1example_EXAMPLE"),
        (2, "short short"),
    ]
    rows += [(3, f"{long_word} {long_word}c")] * 2
    words_df = extract_words(with_conflicting_columns(documents(spark, rows), "word"))
    blank_words_df = spark.createDataFrame(
        [(1, None), (1, None), (1, ""), (1, "")], "a long, b string"
    )
    assert collect_sorted_tuples(
        group_variants(
            with_conflicting_columns(words_df.union(blank_words_df), "n", "form")
        )
    ) == [
        (long_word, None, long_word, 2, 1, None),
        (long_word + "c", None, long_word + "c", 2, 1, None),
        ("example", None, "example", 3, 0, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_variants(extract_words(documents(spark, []))).isEmpty()


def test_rejects_dominance_ratio_that_allows_cycles():
    with pytest.raises(ValueError):
        SpellingConfig(dominance=1)
