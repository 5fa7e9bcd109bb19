"""Encoding batches of texts with a ``tokenizers`` vocabulary, inside a task."""

import json
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from landloom.llm.tasks import bounded_slices, concatenate_ranges

# The bytes with which a white space character can begin in UTF-8.
_BLANK_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_BEGINS_WORD = ~np.isin(np.arange(256), _BLANK_LEAD_BYTES)
_SPACE = ord(" ")

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_CLOSING_MARKS = b'.,;:!?)"\n'

_MEMORY_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 13


class WholeTextEncoder:
    """Passes every text through the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and where those of each text end."""
        ids = [self._tokenise(text.as_py()) for text in texts]
        return np.concatenate(ids), np.cumsum([len(part) for part in ids])

    def _tokenise(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


class WordwiseEncoder(WholeTextEncoder):
    """Gives the same ids for a byte-level BPE, but passes each distinct word through it only once.

    Such a tokenizer always starts a token at a space that precedes a word, and at a mark that
    follows a letter. Texts are cut there, and the ids of the resulting pieces are remembered until
    ``_MEMORY_BYTES`` are full.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._pieces = pa.chunked_array([], pa.string())
        self._ids = np.empty(_MEMORY_BYTES // 4, np.int32)
        self._bounds = np.zeros(1, np.int32)

        # An added token is split off first and whole, and leaves a space to the piece before it.
        self._begins_word = _BEGINS_WORD.copy()
        self._closes_word = bytearray(byte in _CLOSING_MARKS for byte in range(256))
        for token in tokenizer.get_added_tokens_decoder().values():
            self._begins_word[ord(token.content[0])] = False
            for byte in token.content.encode():
                self._closes_word[byte] = False

    @staticmethod
    def suits(definition: dict) -> bool:
        """Whether cutting before words cannot change this tokenizer's result."""
        splitter = definition["pre_tokenizer"] or {}
        model = definition["model"]
        marks = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            definition["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
            and model.get("type") == "BPE"
            and not any(model.get(mark) for mark in marks)
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and all(
                token["content"].isascii()
                and " " not in token["content"]
                and not (token["lstrip"] or token["rstrip"])
                for token in definition["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, text_ends = self._cut(texts)
        coded = pc.dictionary_encode(pieces)
        ids, starts, lengths = self._look_up(coded.dictionary)
        codes = coded.indices.to_numpy()
        lengths = lengths[codes]
        piece_starts = np.concatenate([[0], np.cumsum(lengths)])
        return ids[concatenate_ranges(starts[codes], lengths)], piece_starts[text_ends]

    def _token_starts(self, content: np.ndarray) -> np.ndarray:
        """For each byte and the end, whether a token is sure to start there."""
        starts = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == _SPACE)
        starts[spaces] = self._begins_word[content[spaces + 1]]
        is_mark = np.frombuffer(
            content[1:].tobytes().translate(self._closes_word), bool
        )
        before_marks = np.flatnonzero(is_mark)
        starts[before_marks + 1] = _IS_LETTER[content[before_marks]]
        return starts

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        content, bounds = _concatenate_utf8_bytes(texts)
        is_cut = self._token_starts(content)
        # A space that ends one text does not precede the first word of the next.
        is_cut[bounds[bounds > 0] - 1] = False
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        buffers = pa.py_buffer(cuts), pa.py_buffer(content)
        return pa.StringArray.from_buffers(len(cuts) - 1, *buffers), cuts.searchsorted(
            bounds[1:]
        )

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, with the start and length of each distinct piece's ids in it."""
        asked = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        entries = np.full(len(pieces), -1)
        entries[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        unknown = np.flatnonzero(entries < 0)
        entries[unknown] = len(self._pieces) + np.arange(len(unknown))
        bounds = self._bounds
        if len(unknown):
            new_pieces = pieces.take(unknown)
            used = bounds[-1]
            new_ids, new_ends = self._encode_pieces(new_pieces)
            bounds = np.concatenate([bounds, used + new_ends], dtype=np.int32)
            if bounds[-1] > len(self._ids):
                self._ids = np.resize(self._ids, bounds[-1])
            self._ids[used : bounds[-1]] = new_ids
            if (
                self._pieces.nbytes + new_pieces.nbytes + 4 * int(bounds[-1])
                <= _MEMORY_BYTES
            ):
                self._pieces = pa.chunked_array([*self._pieces.chunks, new_pieces])
                self._bounds = bounds
        return self._ids, bounds[entries], bounds[entries + 1] - bounds[entries]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode runs of pieces as one text each, and tell their ids apart by counting bytes."""
        content, bounds = _concatenate_utf8_bytes(pieces)
        sizes = np.diff(bounds)
        begins_run = ~self._token_starts(content)[bounds[:-1]] | (sizes == 1)
        begins_run[[run.start for run in bounded_slices(sizes, _BYTES_PER_CALL)]] = True
        runs = np.split(content, bounds[:-1][begins_run][1:])
        ids = np.concatenate([self._tokenise(run.tobytes().decode()) for run in runs])
        return ids, np.cumsum(self._token_bytes[ids]).searchsorted(
            bounds[1:], side="right"
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str, specials_as_text: bool) -> WholeTextEncoder:
    """The fastest exact encoder for a tokenizer's JSON, kept from task to task."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    kind = (
        WordwiseEncoder
        if WordwiseEncoder.suits(json.loads(definition))
        else WholeTextEncoder
    )
    return kind(tokenizer)


def _concatenate_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in a row, and the bounds between them."""
    texts = texts.cast(pa.string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
