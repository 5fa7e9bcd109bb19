"""Task-local test set leak detection: retrieve candidates by passage, verify by n-gram overlap."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from landloom.llm.block_max_wand import BlockMaxIndex
from landloom.llm.tasks import concatenate_ranges, sorted_distinct

# The score of a passage that contains every word of an excerpt.
FULL_SCORE = 1 << 20

LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "leaked": pa.string(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)

# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(f"[^\\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_WORD_OR_LINE_END = re.compile(f"{_WORD.pattern}|\n")
_WORD_BREAK = re.compile(r"\W|\Z")
_CHARS_AT_ONCE = 1 << 20

# UTF-8 byte translation table: lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_ASCII_FOLD_TABLE = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for candidate retrieval and leak verification.

    Items are indexed as excerpts of up to ``excerpt_words``. Passages of ``passage_words`` overlap
    by that amount, so a copied excerpt is fully contained in one of them. A passage retrieves an
    excerpt if it scores at least ``min_score`` times the excerpt's BM25 score against itself.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    ``ngram`` that also occur near the passage. A leak requires both to reach ``joint_overlap``, or
    one with at least ``distinctive_words`` words to reach ``sole_overlap``. Otherwise, an exact
    match of ``verbatim_words`` consecutive words of an item also counts as a leak. Excerpts overlap
    so that any such match contains a complete excerpt.

    The words of a short item can co-occur by chance, so items shorter than ``distinctive_words``
    must match in full as a contiguous sequence. Items shorter than ``least_words`` never count as
    leaks.
    """

    passage_words: int = 56
    excerpt_words: int = 16
    min_score: float = 0.6
    k1: float = 1.2
    b: float = 0.75
    ngram: int = 5
    joint_overlap: float = 0.5
    sole_overlap: float = 0.8
    distinctive_words: int = 13
    verbatim_words: int = 24
    least_words: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.excerpt_words < self.passage_words
            or not 0 < self.min_score <= 1
        ):
            raise ValueError(
                "passages must be longer than excerpts, and min_score in (0, 1]"
            )
        if self.verbatim_words < self.excerpt_words:
            raise ValueError(
                "a verbatim run shorter than an excerpt might not be retrieved"
            )

    @property
    def excerpt_step(self) -> int:
        """Maximum stride, in words, between consecutive excerpts."""
        return min(self.verbatim_words - self.excerpt_words + 1, self.excerpt_words)


def tokenize_words(
    text: str | None, pattern: re.Pattern = _WORD
) -> Iterator[list[str]]:
    """Yield a list of case-folded alphanumeric tokens for each chunk of the text."""
    start = 0
    while text and start < len(text):
        stop = _WORD_BREAK.search(text, start + _CHARS_AT_ONCE).start()
        yield pattern.findall(text[start:stop].casefold())
        start = stop


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hash words to 64-bit integers that are stable across tasks."""
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64).view(
        np.int64
    )


def encode_words(
    texts: Sequence[str | None],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary, each word's index in it, and the word count of each text.

    Tokenization matches ``tokenize_words``. Arrow first splits the texts on ASCII separators, so
    Python only case-folds, tokenizes and hashes the distinct segments, which it reads one per line.
    """
    normalised = [(text or "").encode().translate(_ASCII_FOLD_TABLE) for text in texts]
    segments = pc.ascii_split_whitespace(pa.array(normalised, pa.large_string()))
    encoded = segments.flatten().dictionary_encode()

    lines = "\n".join([*encoded.dictionary.to_numpy(zero_copy_only=False), ""])
    terms = hash_words(chain.from_iterable(tokenize_words(lines, _WORD_OR_LINE_END)))
    is_word = terms != hash_words(["\n"])
    vocabulary, term_ids = np.unique(terms[is_word], return_inverse=True)
    offsets = np.append(0, np.cumsum(is_word)[~is_word])

    segment_ids = encoded.indices.to_numpy()
    lengths = np.diff(offsets)[segment_ids]
    word_counts = np.bincount(
        segments.value_parent_indices(), lengths, len(texts)
    ).astype(np.int64)
    return (
        vocabulary,
        term_ids.astype(np.int32)[concatenate_ranges(offsets[segment_ids], lengths)],
        word_counts,
    )


class Passages:
    """A batch of texts, split into passages once and reused across searches.

    Passage ``p`` starts at word offset ``starts[p]`` of text ``owners[p]``.
    """

    def __init__(self, texts: Sequence[str | None], rules: LeakRules):
        self.vocabulary, term_ids, word_counts = encode_words(texts)
        self._texts = np.split(term_ids, np.cumsum(word_counts))[:-1]

        width = rules.passage_words
        overlap = rules.excerpt_words
        passage_counts = np.maximum(-((overlap - word_counts) // (width - overlap)), 1)
        self.owners = np.repeat(np.arange(len(texts)), passage_counts)
        self.starts = concatenate_ranges(
            np.zeros_like(passage_counts), passage_counts
        ) * (width - overlap)
        lengths = np.minimum(word_counts[self.owners] - self.starts, width)
        offsets = (np.cumsum(word_counts) - word_counts)[self.owners] + self.starts
        passage_terms = term_ids[concatenate_ranges(offsets, lengths)]
        distinct_pairs = sorted_distinct(
            np.repeat(np.arange(len(lengths)) << 32, lengths) | passage_terms
        )
        self._sizes = np.bincount(distinct_pairs >> 32)
        self._words = distinct_pairs.astype(np.int32)

    def __len__(self) -> int:
        return len(self._texts)

    def as_queries(self, term_id_map: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each passage id with the mapped ids of its distinct words, dropping negative ids."""
        passage_ids = np.repeat(np.arange(len(self._sizes)), self._sizes)
        term_ids = term_id_map[self._words]
        return passage_ids[term_ids >= 0], term_ids[term_ids >= 0]

    def terms(self, text_index: int, span: slice) -> np.ndarray:
        return self.vocabulary[self._texts[text_index][span]]


class LeakSearch:
    """An index shard over a subset of test items, each with its ``parts`` and ``postings``."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        parts = items["parts"].combine_chunks().flatten()
        self._item_terms = parts.flatten().to_numpy()
        self._part_bounds = np.append(0, np.cumsum(parts.value_lengths()))

        postings = items["postings"].combine_chunks()
        excerpts, terms, impacts = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        item_indices = np.repeat(np.arange(len(items)), postings.value_lengths())
        excerpts, entries = np.unique(
            item_indices << 32 | excerpts, return_inverse=True
        )
        self._item_of_entry = excerpts >> 32
        self._vocabulary, terms = np.unique(terms, return_inverse=True)
        threshold = rules.min_score * FULL_SCORE
        self.index = BlockMaxIndex(
            terms, entries, impacts, len(self._vocabulary), threshold
        )

    def leaks(self, passages: Passages) -> list[list[tuple]]:
        """For each text, return the highest-overlap ``LEAK_TYPE`` record per leaked item."""
        leaks_by_text: list[list[tuple]] = [[] for _ in range(len(passages))]
        for (text_index, item_index), hits in groupby(
            sorted(self._hits(passages)), itemgetter(0, 1)
        ):
            spans = self._stretches(item_index, hits)
            matches = (
                self._verify(item_index, passages.terms(text_index, span), score)
                for span, score in spans
            )
            if leak := max(filter(None, matches), key=_total_overlap, default=None):
                leaks_by_text[text_index].append(leak)
        return leaks_by_text

    def _parts(self, item_index: int) -> tuple[np.ndarray, np.ndarray]:
        start, middle, end = self._part_bounds[2 * item_index : 2 * item_index + 3]
        return self._item_terms[start:middle], self._item_terms[middle:end]

    def _hits(self, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
        """Query with each passage and return (text index, item index, passage start, score) hits."""
        positions = self._vocabulary[:-1].searchsorted(passages.vocabulary)
        term_id_map = np.where(
            self._vocabulary[positions] == passages.vocabulary, positions, -1
        )
        passage_ids, entries, scores = self.index.search(
            *passages.as_queries(term_id_map)
        ).T
        return zip(
            passages.owners[passage_ids],
            self._item_of_entry[entries],
            passages.starts[passage_ids],
            scores,
        )

    def _stretches(
        self, item_index: int, hits: Iterator[tuple]
    ) -> list[tuple[slice, float]]:
        """Pad each hit by the item length on both sides and merge overlapping or adjacent spans."""
        padding = sum(map(len, self._parts(item_index)))
        merged: list[tuple[slice, float]] = []
        for _, _, start, score in hits:
            span_start = max(start - padding, 0)
            span_score = min(score / FULL_SCORE, 1.0)
            if merged and span_start <= merged[-1][0].stop:
                prev_span, prev_score = merged.pop()
                span_start = prev_span.start
                span_score = max(span_score, prev_score)
            merged.append(
                (
                    slice(span_start, start + self._rules.passage_words + padding),
                    span_score,
                )
            )
        return merged

    def _verify(
        self, item_index: int, context: np.ndarray, score: float
    ) -> tuple | None:
        rules = self._rules
        parts = self._parts(item_index)
        item_terms = np.concatenate(parts)
        if len(item_terms) < rules.distinctive_words and not _compute_overlap(
            item_terms, context, len(item_terms)
        ):
            return None
        overlaps = [_compute_overlap(part, context, rules.ngram) for part in parts]
        if all(
            overlap is None or overlap >= rules.joint_overlap for overlap in overlaps
        ):
            return self._item_ids[item_index], "item", score, *overlaps
        for name, part, overlap in zip(("question", "answer"), parts, overlaps):
            if len(part) >= rules.distinctive_words and overlap >= rules.sole_overlap:
                return self._item_ids[item_index], name, score, *overlaps
        if any(overlaps) and _compute_overlap(
            item_terms, context, rules.verbatim_words
        ):
            return self._item_ids[item_index], "fragment", score, *overlaps
        return None


def _total_overlap(leak: tuple) -> float:
    return sum(overlap or 0.0 for overlap in leak[-2:])


def _compute_overlap(
    part: np.ndarray, context: np.ndarray, ngram_size: int
) -> float | None:
    if not len(part):
        return None
    ngram_size = min(ngram_size, len(part))

    def iter_ngrams(terms: list[int]) -> Iterator[tuple]:
        return zip(*(terms[offset:] for offset in range(ngram_size)))

    context_ngrams = set(iter_ngrams(context.tolist()))
    is_match_start = [ngram in context_ngrams for ngram in iter_ngrams(part.tolist())]
    return float(np.mean(np.convolve(is_match_start, np.ones(ngram_size)) > 0))
