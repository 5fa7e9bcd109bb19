"""A language classifier built from binary n-gram classifiers and error-correcting output codes.

Each language has a codeword of +1/-1 values, and each code position has its own logistic
classifier. Decoding is loss-weighted, following Escalera, Pujol and Radeva (2008): a classifier's
loss against a codeword is weighted by its accuracy on that language.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

UNDETERMINED = "und"
PASSAGE_CHARS = 256

_LONGEST_NGRAM = 4
_BUCKET_BITS = 17
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 1 << 15
_BLANK = np.uint32(1)

_MOST_EXHAUSTIVE_LANGUAGES = 6
_RANDOM_CODE_TRIALS = 64
_CODEWORDS_AT_ONCE = 256

_EPOCHS = 3
_LEARNING_RATE = 0.3
_VALIDATION_STEP = 8


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``code`` and ``reliability`` have one row per language; ``weights`` has one per n-gram bucket.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, passages: Sequence[str], labels: Sequence[str]) -> "LanguageModel":
        """Train on shuffled passages. Every eighth is held out for validation, then trained on."""
        valid_pairs = [
            pair for pair in zip(passages, labels) if any(map(str.isalpha, pair[0]))
        ]
        languages = tuple(sorted({label for _, label in valid_pairs}))
        label_to_index = {label: index for index, label in enumerate(languages)}
        examples = [
            (*_extract_features(text), label_to_index[label])
            for text, label in valid_pairs
        ]
        code = generate_codewords(len(languages))
        weights = np.zeros((1 << _BUCKET_BITS, code.shape[1]), np.float32)
        grad_sq_sums = np.full_like(weights, 1e-3)
        validation = examples[_VALIDATION_STEP - 1 :: _VALIDATION_STEP]
        del examples[_VALIDATION_STEP - 1 :: _VALIDATION_STEP]
        _run_adagrad(weights, grad_sq_sums, code, examples * _EPOCHS)

        n_correct = np.ones_like(code)
        n_total = np.full((len(code), 1), 2.0)
        for buckets, values, language in validation:
            n_correct[language] += values @ weights[buckets] * code[language] > 0
            n_total[language] += 1
        # Floor accuracy at chance level. Otherwise a rare language could ignore exactly the code
        # positions that distinguish it from a common one.
        accuracy = np.maximum(n_correct / n_total, 0.5)
        _run_adagrad(weights, grad_sq_sums, code, validation)
        return cls(
            languages, code, weights, accuracy / accuracy.mean(axis=1, keepdims=True)
        )

    def margins(self, text: str) -> np.ndarray | None:
        """Return each classifier's margin on the full text, or ``None`` if it has no letters."""
        total, n_ngrams = np.zeros(self.code.shape[1]), 0
        for buckets in iter_ngram_buckets(text):
            total += np.ones(len(buckets), np.float32) @ self.weights.take(
                buckets, axis=0
            )
            n_ngrams += len(buckets)
        return total * _length_scale_factor(n_ngrams) if n_ngrams > 1 else None

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Return the nearest codeword's language, its 0-1 score and its gap to the second best."""
        losses = (self.reliability * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        # Codewords differ in about half of their positions, and those classifiers are correlated.
        scores = np.exp((losses.min() - losses) / np.sqrt(self.code.shape[1] / 2))
        scores /= scores.sum()
        second_best, best = np.sort(np.append(scores, 0))[-2:]
        return self.languages[scores.argmax()], float(best), float(best - second_best)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        margins = self.margins(text) if text and self.languages else None
        return (UNDETERMINED, 0.0, 0.0) if margins is None else self.decode(margins)


def generate_codewords(n_languages: int) -> np.ndarray:
    """Generate well-separated +1/-1 codewords: exhaustive for few languages, otherwise random."""
    if n_languages <= _MOST_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2**n_languages // 2, 2))
        return (2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1).astype(
            np.float32
        )
    rng = np.random.default_rng(0)
    balanced_signs = np.resize(np.float32([1, -1]), n_languages)
    base_code = np.tile(balanced_signs[:, None], round(8 * np.log2(n_languages)))
    candidates = (rng.permuted(base_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS))
    return min(candidates, key=_max_codeword_similarity)


def _max_codeword_similarity(code: np.ndarray) -> float:
    return max(
        np.triu(code[start : start + _CODEWORDS_AT_ONCE] @ code[start:].T, 1).max()
        for start in range(0, len(code), _CODEWORDS_AT_ONCE)
    )


def iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield hashed character n-grams of the lower-cased text, one chunk at a time.

    Each run of non-letters collapses to one blank. Chunks overlap, so their boundaries do not
    affect the n-grams. A text without letters yields a single n-gram, the blank.
    """
    padded = f" {text.lower()} "
    symbols = np.empty(0, np.uint32)
    for start in range(0, len(padded), _CHARS_AT_ONCE):
        code_points = np.frombuffer(
            padded[start : start + _CHARS_AT_ONCE].encode("utf-32-le"), "u4"
        )
        overlap = symbols[1 - _LONGEST_NGRAM :]
        symbols = np.concatenate(
            [overlap, code_points * _letters().take(code_points) + _BLANK]
        )
        is_letter = symbols != _BLANK
        symbols = symbols[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
        hashes = [symbols * _MULTIPLIER]
        for offset in range(1, _LONGEST_NGRAM):
            hashes.append((hashes[-1][:-1] + symbols[offset:]) * _MULTIPLIER)
        new_hashes = [
            values[max(len(overlap) - offset, 0) :]
            for offset, values in enumerate(hashes)
        ]
        yield np.concatenate(new_hashes) >> (32 - _BUCKET_BITS)


@cache
def _letters() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _extract_features(passage: str) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.unique(
        np.concatenate([*iter_ngram_buckets(passage)]), return_counts=True
    )
    return buckets, (counts * _length_scale_factor(counts.sum())).astype(np.float32)


def _length_scale_factor(n_ngrams: int) -> float:
    """Return a factor that makes margins grow as sqrt(length), up to the maximum passage length."""
    return np.sqrt(min(n_ngrams, PASSAGE_CHARS * _LONGEST_NGRAM)) / n_ngrams


def _run_adagrad(
    weights: np.ndarray, grad_sq_sums: np.ndarray, code: np.ndarray, examples: list
) -> None:
    """Update all classifiers in place using AdaGrad on the logistic loss."""
    for buckets, values, language in examples:
        active_weights = weights.take(buckets, axis=0)
        errors = (np.tanh(values @ active_weights / 2) - code[language]) / 2
        gradient = np.outer(values, errors)
        grad_sq_sums[buckets] = active_sq_sums = (
            grad_sq_sums.take(buckets, axis=0) + gradient**2
        )
        weights[buckets] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
            active_sq_sums
        )
