"""Tests for word encoding in benchmark leak detection. All texts are synthetic."""

from itertools import chain

from hypothesis import example, given, settings
from hypothesis import strategies as st

from landloom.llm.leak_search import encode_words, hash_words, tokenize_words

# Characters whose length or Unicode category changes under case folding, plus word separators.
EDGE_CASE_CHARS = "aZ9 _-\n\x00\x1c\x85\xa0ßİΣςǅ\u0345\u0301\u212a語の。—😀"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text() | st.text(EDGE_CASE_CHARS), min_size=1))
@example([None, "", " ?! "])
@example(["語" * 1_100_000 + "Straße " * 200_000])
def test_batch_encoding_matches_per_text_tokenization(texts):
    tokenized = [list(chain.from_iterable(tokenize_words(text))) for text in texts]
    vocabulary, word_ids, word_counts = encode_words(texts)
    word_hashes = hash_words(chain.from_iterable(tokenized)).tolist()
    assert vocabulary[word_ids].tolist() == word_hashes
    assert vocabulary.tolist() == sorted(set(word_hashes))
    assert word_counts.tolist() == list(map(len, tokenized))
