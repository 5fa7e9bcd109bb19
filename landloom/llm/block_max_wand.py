"""Batched threshold retrieval from an inverted index using block-max WAND.

Postings are split into two tiers (Rossi et al., 2013). An entry's most frequent terms are
*non-essential* as long as their total impact stays well below the threshold; the rest are
*essential* (the leading tier). A common term therefore has almost no essential postings, and an
entry must match at least one essential posting to be a hit. Each query:

1. reads only the essential posting lists of its terms, and bounds the non-essential contribution
   using per-term and per-entry upper bounds;
2. uses skip pointers to advance one cursor per term to each candidate block of eight entries, and
   prunes the block if its block-max scores sum to less than the threshold (Ding and Suel, 2011);
3. advances the cursors from pivot to pivot within the block, scoring only the pivots.

The search is exact: it uses every term and returns every entry that reaches the threshold.
"""

from collections import Counter

import numpy as np

from landloom.llm.tasks import bounded_slices, concatenate_ranges, sorted_distinct

BLOCK = 8

# Non-essential postings sum to less than this fraction of the threshold. The remaining margin
# exceeds the impact of a single rare term, which a query often shares with an entry by chance.
_TRAILING_SHARE = 0.7

# A cursor is a one-byte bitmask of the block offsets that its term has yet to visit.
_FIRST_PLACE = np.array(
    [(bits & -bits).bit_length() - 1 for bits in range(256)], np.int8
)
_PLACES_AFTER = np.array(
    [0xFF << offset + 1 & 0xFF for offset in range(BLOCK)], np.uint8
)

_IMPACT_BITS = 21
_CURSORS_AT_ONCE = 1 << 16


class BlockMaxIndex:
    """An inverted index over posting arrays that finds scores of at least ``threshold``.

    Impacts are positive integers below two million, so sums are exact. ``reads`` counts the
    essential ``postings`` and the posting ``blocks`` read by searches.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
        threshold: float,
    ):
        self.reads: Counter[str] = Counter()
        self._threshold = threshold
        self._n_blocks = int(entries.max(initial=0)) // BLOCK + 1
        self._entry_bits = (self._n_blocks * BLOCK).bit_length()

        block_keys = terms.astype(np.int64) * self._n_blocks + entries // BLOCK
        block_keys, rows = np.unique(block_keys, return_inverse=True)
        block_impacts = np.zeros((len(block_keys), BLOCK), np.int32)
        block_impacts[rows, entries % BLOCK] = impacts
        self._skips = np.append(block_keys, n_terms * self._n_blocks)
        self._places = np.packbits(block_impacts > 0, axis=1, bitorder="little").ravel()
        self._maxima = block_impacts.max(axis=1)
        self._impacts = block_impacts.ravel()

        non_essential = _is_non_essential(
            terms, entries, impacts, _TRAILING_SHARE * threshold
        )
        self._term_bounds = np.zeros(n_terms, np.int64)
        np.maximum.at(self._term_bounds, terms[non_essential], impacts[non_essential])
        self._entry_bounds = np.bincount(entries, impacts * non_essential).astype(
            np.int32
        )
        by_term = np.flatnonzero(~non_essential)[terms[~non_essential].argsort()]
        self._leading = (
            entries[by_term].astype(np.int64) << _IMPACT_BITS | impacts[by_term]
        )
        self._leading_lengths = np.bincount(terms[by_term], minlength=n_terms)
        self._leading_starts = np.cumsum(self._leading_lengths) - self._leading_lengths

    def search(self, queries: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return a (query, entry, score) row for every score that reaches the threshold.

        ``queries`` and ``terms`` are parallel arrays. ``queries`` must be sorted in ascending
        order, and each query's terms must be distinct.
        """
        term_counts = np.bincount(queries)
        query_starts = np.cumsum(term_counts) - term_counts
        # A minimum cost per query caps the batch size, so batch-local ids fit the remaining bits.
        min_cost = 1 + (_CURSORS_AT_ONCE >> 62 - _IMPACT_BITS - self._entry_bits)
        costs = (
            np.bincount(queries, self._leading_lengths[terms]).astype(np.int64)
            + min_cost
        )
        candidates = [np.empty((2, 0), np.int64)]
        for batch in bounded_slices(costs, _CURSORS_AT_ONCE):
            span = slice(*queries.searchsorted([batch.start, batch.stop]))
            query_ids, blocks = self._promising_blocks(
                queries[span] - batch.start, terms[span]
            )
            candidates.append(np.stack([batch.start + query_ids, blocks]))

        query_ids, blocks = np.hstack(candidates)
        results = [np.empty((0, 3), np.int64)]
        for batch in bounded_slices(term_counts[query_ids], _CURSORS_AT_ONCE):
            query, block = query_ids[batch], blocks[batch]
            pair_ids = np.repeat(np.arange(len(query)), term_counts[query])
            query_terms = terms[
                concatenate_ranges(query_starts[query], term_counts[query])
            ]
            rows, has_postings = self._skip_to(query_terms, block[pair_ids])
            pair_ids = pair_ids[has_postings]
            rows = rows[has_postings]
            is_active = np.bincount(pair_ids, self._maxima[rows]) >= self._threshold
            pair, offset, score = self._pivot_through(is_active, pair_ids, rows)
            results.append(
                np.stack([query[pair], block[pair] * BLOCK + offset, score], axis=1)
            )
        return np.concatenate(results)

    def _promising_blocks(self, queries: np.ndarray, terms: np.ndarray) -> tuple:
        """Return the (query, block) pairs where some entry's upper bound reaches the threshold."""
        lengths = self._leading_lengths[terms]
        postings = self._leading[
            concatenate_ranges(self._leading_starts[terms], lengths)
        ]
        postings |= np.repeat(queries << self._entry_bits + _IMPACT_BITS, lengths)
        postings.sort()
        self.reads["postings"] += len(postings)

        match_keys = postings >> _IMPACT_BITS
        group_ends = np.flatnonzero(np.diff(match_keys, append=-1))
        scores = np.diff(
            np.cumsum(postings & (1 << _IMPACT_BITS) - 1)[group_ends], prepend=0
        )
        candidates = np.flatnonzero(
            scores >= int((1 - _TRAILING_SHARE) * self._threshold)
        )
        query, entry = np.divmod(
            match_keys[group_ends[candidates]], 1 << self._entry_bits
        )
        query_bounds = np.bincount(queries, self._term_bounds[terms])[query]
        bounds = scores[candidates] + np.minimum(
            query_bounds, self._entry_bounds[entry]
        )
        pair_keys = (query * self._n_blocks + entry // BLOCK)[bounds >= self._threshold]
        return np.divmod(sorted_distinct(pair_keys), self._n_blocks)

    def _skip_to(
        self, terms: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the skip table row for each (term, block) pair and whether it has postings."""
        block_keys = terms.astype(np.int64) * self._n_blocks + blocks
        rows = self._skips.searchsorted(block_keys)
        self.reads["blocks"] += len(rows)
        return rows, self._skips[rows] == block_keys

    def _pivot_through(
        self, is_active: np.ndarray, pair_ids: np.ndarray, rows: np.ndarray
    ):
        """Run WAND on each active (query, block) pair. ``pair_ids`` maps cursors to pairs."""
        results = [np.empty((3, 0), np.int64)]
        pairs = np.arange(len(is_active))
        active_cursors = np.flatnonzero(is_active[pair_ids])
        cursors = self._places[rows]
        while len(active_cursors):
            pairs = pairs[is_active]
            pair_ids = (np.cumsum(is_active) - 1)[pair_ids[active_cursors]]
            rows = rows[active_cursors]
            cursors = cursors[active_cursors]

            # The pivot is the first offset where the cumulative block maxima reach the threshold.
            positions = pair_ids * BLOCK + _FIRST_PLACE[cursors]
            bounds = np.bincount(positions, self._maxima[rows], len(pairs) * BLOCK)
            meets_threshold = (
                bounds.reshape(-1, BLOCK).cumsum(axis=1) >= self._threshold
            )
            is_active = meets_threshold[:, -1]
            pivots = meets_threshold.argmax(axis=1)

            cursor_pivots = pivots[pair_ids]
            scores = np.bincount(
                pair_ids, self._impacts[rows * BLOCK + cursor_pivots], len(pairs)
            )
            hits = np.flatnonzero(is_active & (scores >= self._threshold))
            results.append(
                np.stack([pairs[hits], pivots[hits], scores[hits].astype(np.int64)])
            )

            cursors &= _PLACES_AFTER[cursor_pivots]
            active_cursors = np.flatnonzero(is_active[pair_ids] & (cursors > 0))
        return np.concatenate(results, axis=1)


def _is_non_essential(
    terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray, limit: float
) -> np.ndarray:
    """Flag each entry's postings, most frequent term first, while they sum to under ``limit``."""
    order = np.lexsort((-np.bincount(terms)[terms], entries))
    totals = np.bincount(entries, impacts).astype(np.int64)
    running_totals = (
        np.cumsum(impacts[order]) - (np.cumsum(totals) - totals)[entries[order]]
    )
    non_essential = np.empty(len(order), bool)
    non_essential[order] = running_totals < limit
    return non_essential
