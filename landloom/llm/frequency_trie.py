"""Vectorized search of one subtree of a frequency-vector trie for a batch of query words.

A word's vector counts its letters by group, and the trie's level ``d`` branches on the count of
group ``d``. A deletion decrements one count. A substitution decrements one count and increments
another, or changes none. So each query has an edit budget of one deficit and one surplus. The
surplus is only spent after the deficit, because the opposite order would find the same pair
starting from its other word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.llm.tasks import bounded_slices, concatenate_ranges, mix64

NOTHING_SPENT, DEFICIT_SPENT, BOTH_SPENT = range(3)

# Maps each budget state to its allowed (child count minus query count, next state) pairs.
BUDGET_TRANSITIONS = {
    NOTHING_SPENT: ((0, NOTHING_SPENT), (-1, DEFICIT_SPENT)),
    DEFICIT_SPENT: ((0, DEFICIT_SPENT), (1, BOTH_SPENT)),
    BOTH_SPENT: ((0, BOTH_SPENT),),
}

_LETTERS_PER_BATCH = 1 << 20


def find_one_edit_pairs(entries: pa.Table, n_groups: int) -> pa.Table:
    """Return the word pairs one edit apart, as ``word``, ``n``, ``other`` and ``other_n``.

    All ``entries`` are at the same trie node at ``depth``. Rows flagged ``reside`` are indexed in
    its subtree, and rows flagged ``search`` query it, resuming from the budget state in ``spent``.
    """
    words = _PackedWords(entries["word"])
    vectors = words.vectors(n_groups)[:, entries["depth"][0].as_py() :]
    indexed, queries = (np.flatnonzero(entries[role]) for role in ("reside", "search"))
    levels, leaves = _build_trie(vectors[indexed])
    states = entries["spent"].to_numpy()
    probes, probe_leaves = _search_trie(levels, vectors, queries, states)
    verified = words.verified(probes, probe_leaves, indexed, leaves)
    pairs = np.hstack([np.empty((2, 0), np.int64), *verified])

    # Two words in the same leaf match each other, so keep only one direction.
    is_symmetric = (states[pairs[0]] == NOTHING_SPENT) & np.equal(*vectors[pairs]).all(
        axis=1
    )
    left, right = (entries.select(["word", "n"]).take(side) for side in pairs)
    matches = pa.table(
        [*left.columns, *right.columns], names=["word", "n", "other", "other_n"]
    )
    return matches.filter(
        pc.or_(~is_symmetric, pc.less(matches["word"], matches["other"]))
    )


def _encode_edge(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (nodes << 32) + counts


def _build_trie(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each level's sorted edges, whose indices are its node ids, and each vector's leaf."""
    levels = []
    nodes = np.zeros(len(vectors), np.int64)
    for counts in vectors.T:
        edges, nodes = np.unique(_encode_edge(nodes, counts), return_inverse=True)
        levels.append(np.append(edges, np.iinfo(np.int64).max))
    return levels, nodes


def _search_trie(
    levels: list[np.ndarray],
    vectors: np.ndarray,
    queries: np.ndarray,
    states: np.ndarray,
) -> np.ndarray:
    """Pair each query with every leaf within its edit budget, using depth-first search."""
    queries_by_state = (
        (state, queries[states[queries] == state]) for state in BUDGET_TRANSITIONS
    )
    stack = [
        (0, state, active, np.zeros_like(active)) for state, active in queries_by_state
    ]
    results = [np.empty((2, 0), np.int64)]
    while stack:
        depth, state, active, nodes = stack.pop()
        if depth == len(levels):
            results.append(np.stack([active, nodes]))
            continue
        for delta, next_state in BUDGET_TRANSITIONS[state]:
            target_edges = _encode_edge(nodes, vectors[active, depth] + delta)
            children = levels[depth].searchsorted(target_edges)
            exists = levels[depth][children] == target_edges
            if exists.any():
                stack.append((depth + 1, next_state, active[exists], children[exists]))
    return np.hstack(results)


class _PackedWords:
    """Words packed into one flat array of code points."""

    def __init__(self, words: pa.ChunkedArray):
        self._letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        self._lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._ends = np.cumsum(self._lengths)
        self._starts = self._ends - self._lengths

    def vectors(self, n_groups: int) -> np.ndarray:
        offsets = np.repeat(np.arange(len(self._lengths)) * n_groups, self._lengths)
        counts = np.bincount(
            offsets + self._letters % n_groups, minlength=len(self._lengths) * n_groups
        )
        return counts.astype(np.int32).reshape(-1, n_groups)

    def verified(
        self,
        probes: np.ndarray,
        probe_leaves: np.ndarray,
        indexed: np.ndarray,
        leaves: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Pair each probe word with the indexed words in its leaf that are one edit away.

        A single edit leaves one half of a word intact, so a probe is compared only with indexed
        words that share its first or last half. This keeps leaves with many anagrams cheap.
        """
        lengths = np.zeros(len(indexed) + 1, np.int64)
        lengths[leaves] = self._lengths[indexed]
        prefixes, suffixes = self._halves(
            np.concatenate([probes, indexed]),
            np.concatenate([probe_leaves, leaves]),
            lengths,
        )
        for hashes in (prefixes, suffixes):
            for left, right in _iter_key_matches(
                *np.split(hashes, [len(probes)]), lengths[probe_leaves]
            ):
                is_new = (hashes is prefixes) | (
                    prefixes[left] != prefixes[len(probes) + right]
                )
                pairs = np.stack([probes[left], indexed[right]])
                pairs = pairs[:, is_new & (probe_leaves[left] == leaves[right])]
                yield pairs[:, self._one_edit_apart(*pairs)]

    def _halves(
        self, words: np.ndarray, leaves: np.ndarray, lengths: np.ndarray
    ) -> list:
        """Hash each word's prefix and suffix with its leaf; each is half the leaf's word length."""
        positions = concatenate_ranges(np.zeros_like(self._lengths), self._lengths)
        reverse_positions = np.repeat(self._lengths, self._lengths) - positions
        starts = self._starts[words]
        ends = self._ends[words]
        prefix_len = lengths[leaves] // 2
        hashes = []
        for offsets, start, stop in (
            (positions, starts, starts + prefix_len),
            (reverse_positions, ends - lengths[leaves] + prefix_len, ends),
        ):
            sums = np.cumsum(
                np.append(np.uint64(0), mix64(offsets << 21 | self._letters))
            )
            hashes.append(sums[stop] - sums[start] + mix64(~leaves))
        return hashes

    def _one_edit_apart(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Check that the words differ and a common prefix and suffix cover all but one letter."""
        lengths = self._lengths[shorter]
        positions = concatenate_ranges(np.zeros_like(lengths), lengths)
        pair_ids = np.repeat(np.arange(len(lengths)), lengths)

        def count_matching(origins: np.ndarray, step: int) -> np.ndarray:
            left, right = (
                origins[side][pair_ids] + step * positions for side in (longer, shorter)
            )
            is_mismatch = self._letters[left] != self._letters[right]
            counts = lengths.copy()
            np.minimum.at(counts, pair_ids[is_mismatch], positions[is_mismatch])
            return counts

        prefix_len = count_matching(self._starts, 1)
        suffix_len = count_matching(self._ends - 1, -1)
        return (prefix_len < self._lengths[longer]) & (
            prefix_len + suffix_len >= self._lengths[longer] - 1
        )


def _iter_key_matches(
    probe_keys: np.ndarray, keys: np.ndarray, costs: np.ndarray
) -> Iterator[tuple]:
    """Yield the indices of equal values in ``probe_keys`` and ``keys``, in bounded batches."""
    order = keys.argsort()
    starts, stops = (
        keys[order].searchsorted(probe_keys, side) for side in ("left", "right")
    )
    counts = stops - starts
    for chunk in bounded_slices(counts * costs, _LETTERS_PER_BATCH):
        probe_indices = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        yield probe_indices, order[concatenate_ranges(starts[chunk], counts[chunk])]
