"""Array routines for similarity joins: build shingle sets and find matching pairs within a tile."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from landloom.llm.tasks import to_byte_matrix, sorted_distinct

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BREAK = re.compile(rb"\s|\Z")
_BYTES_PER_CHUNK = 1 << 20
_BITSET_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (``width``) and minimum Jaccard similarity for a match (``percent``).

    ``orders`` is the number of global orderings in which a candidate pair's prefixes must overlap.
    The methods accept integers, arrays or Spark columns.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.width < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and orders must be positive, and percent from 1 to 100"
            )

    def links(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def lies_within_half(self, overlap, size, other_size):
        """Check whether two sets are within half the maximum Jaccard distance for a match.

        Jaccard distance is a metric, so any two sets this close to a third also match each other.
        """
        return 200 * overlap >= (100 + self.percent) * (size + other_size - overlap)

    def can_spare(self, n_missing, size):
        """Check whether a set can match another that lacks ``n_missing`` of its shingles."""
        return 100 * n_missing <= (100 - self.percent) * size

    def smaller_can_spare(self, n_missing, size):
        """Like ``can_spare``, but assume the other set is at least as large."""
        return (100 + self.percent) * n_missing <= (100 - self.percent) * size


def build_shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct shingles in a UTF-8 text.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than
    ``width`` words produces one shingle; a text with no words produces none.
    """
    word_hashes = np.concatenate([np.empty(0, np.uint64), *_iter_word_hashes(text)])
    width = min(width, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:n_shingles]
    for offset in range(1, width):
        shingles = (
            shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
        )
    return sorted_distinct(shingles.view(np.int64))


def _iter_word_hashes(text: bytes) -> Iterator[np.ndarray]:
    start = 0
    while start < len(text):
        stop = _WORD_BREAK.search(text, start + _BYTES_PER_CHUNK).start()
        words = text[start:stop].lower().split()
        yield np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        start = stop


def mark_candidates(
    tile: pa.Table,
    config: SimilarityConfig,
    filter_pairs: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    """Find the candidate pairs between the two blocks of a tile, or within its only block.

    Pairs with the same ``core`` are already connected and are skipped. Returns the rows in any
    candidate pair, each with a row index (``seat``) and a bitmap of partner indices (``partners``).
    """
    nodes, sizes, blocks, cores = (
        tile[n].to_numpy() for n in ("node", "size", "block", "core")
    )
    side_keys = nodes if tile["low_block"][0] == tile["high_block"][0] else blocks
    pairs = np.stack(
        np.nonzero((side_keys[:, None] < side_keys) & (cores[:, None] != cores))
    )
    pairs = pairs[:, config.links(sizes[pairs].min(axis=0), *sizes[pairs])]
    if pairs.size:
        pairs = filter_pairs(pairs)

    has_partner = np.bincount(pairs.ravel(), minlength=len(nodes)) > 0
    indices = np.cumsum(has_partner) - 1
    adjacency = np.zeros((has_partner.sum(),) * 2, bool)
    adjacency[tuple(indices[pairs])] = True
    bitmaps = pa.array(map(bytes, np.packbits(adjacency, axis=1)), pa.binary())
    candidates = tile.select(
        ["leader", "low_block", "high_block", "node", "core"]
    ).filter(has_partner)
    return candidates.append_column("seat", [indices[has_partner]]).append_column(
        "partners", bitmaps
    )


def verify_candidates(
    tile: pa.Table, config: SimilarityConfig, vertex_col: str
) -> pa.Table:
    """Verify a tile's candidate pairs against their full shingle sets.

    For each matched value of ``vertex_col``, returns its number of matching documents (``links``)
    and its connected component's root (``other``), both local to the tile. The pairs themselves
    are never emitted from the task.
    """
    tile = tile.sort_by("seat")
    shingle_sets = _to_numpy_arrays(tile["shingles"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    pairs = np.stack(np.unpackbits(to_byte_matrix(tile["partners"]), axis=1).nonzero())
    pairs = pairs[:, config.links(_count_overlaps(shingle_sets, pairs), *sizes[pairs])]

    vertices, indices = np.unique(tile[vertex_col].to_numpy(), return_inverse=True)
    n_links = np.zeros(len(vertices), np.int64)
    np.add.at(
        n_links, indices[pairs].ravel(), tile["copies"].to_numpy()[pairs[::-1]].ravel()
    )
    roots = vertices[_find_component_roots(len(vertices), indices[pairs])]
    return pa.table({"node": vertices, "other": roots, "links": n_links}).filter(
        n_links > 0
    )


def share_prefixes(tile: pa.Table, pairs: np.ndarray, is_complete: bool) -> np.ndarray:
    """Return the pairs whose prefixes overlap in the rarest-first and all ``shuffled`` orderings.

    On a complete pass (``is_complete``), each pair is kept in only one of the buckets it shares.
    """
    if is_complete:
        pairs = pairs[:, _is_first_shared_bucket(tile, pairs)]
    else:
        rare_prefixes = [
            prefix.values.field("shingle").to_numpy() for prefix in tile["prefix"]
        ]
        pairs = pairs[:, _count_overlaps(rare_prefixes, pairs) > 0]
    for prefixes in zip(*(_to_numpy_arrays(row.values) for row in tile["shuffled"])):
        if pairs.size:
            pairs = pairs[:, _count_overlaps(prefixes, pairs) > 0]
    return pairs


def compute_shuffled_prefixes(
    shingles: np.ndarray, config: SimilarityConfig
) -> list[np.ndarray]:
    """Return a set's prefix under each additional ordering, an independent 64-bit permutation.

    Values are truncated to 32 bits, which can cause false positives but never false negatives.
    """
    prefixes = []
    for seed in range(1, config.orders):
        hashes = shingles.view(np.uint64) * (_HASH_MULTIPLIER + np.uint64(2 * seed))
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
        prefix = np.sort(hashes)[config.can_spare(np.arange(len(hashes)), len(hashes))]
        prefixes.append(sorted_distinct(prefix.astype(np.int32)))
    return prefixes


def _to_numpy_arrays(list_array: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [scalar.values.to_numpy() for scalar in list_array]


def _is_first_shared_bucket(tile: pa.Table, pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs whose rarest shared prefix shingle is in this tile's bucket
    (``leader``). Two sets can share several buckets, so this avoids counting a pair twice.
    """
    prefixes = tile["prefix"].combine_chunks()
    frequency, shingle, leader = (
        field.to_numpy() for field in prefixes.flatten().flatten()
    )
    order = np.lexsort((shingle, frequency))
    bitsets, is_shared, columns = _build_bitsets(
        prefixes.value_parent_indices().to_numpy()[order], shingle[order], len(tile) + 1
    )
    bucket_columns = sorted_distinct(
        columns[leader[order][is_shared] == tile["leader"][0].as_py()]
    )
    _set_bits(bitsets, np.full(len(bucket_columns), len(tile)), bucket_columns)

    masks = [np.empty(0, bool)]
    for intersection in _intersect_bitsets(bitsets, pairs):
        word_index = (intersection != 0).argmax(axis=1)
        word = intersection[np.arange(len(intersection)), word_index]
        masks.append(word & -word & bitsets[-1, word_index] != 0)
    return np.concatenate(masks)


def _count_overlaps(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    values = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    order = values.argsort()
    bitsets, _, _ = _build_bitsets(set_ids[order], values[order], len(sets))
    counts = (
        np.bitwise_count(intersection)
        for intersection in _intersect_bitsets(bitsets, pairs)
    )
    return np.concatenate([count.sum(axis=1, dtype=np.int64) for count in counts])


def _build_bitsets(
    set_ids: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Build a bit matrix with one row per set and one column per repeated value.

    Equal ``values`` must be adjacent. Also returns a mask of the repeated values and their columns.
    """
    is_repeat = np.concatenate([[False], values[1:] == values[:-1]])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    bitsets = np.zeros((n_rows, columns.max(initial=0) // 64 + 1), np.uint64)
    _set_bits(bitsets, set_ids[is_shared], columns)
    return bitsets, is_shared, columns


def _set_bits(bitsets: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
    """Set bits in place. Uses addition for speed, so each (row, column) pair must be unique."""
    offsets = rows * bitsets.shape[1] + columns // 64
    np.add.at(
        bitsets.reshape(-1), offsets, np.uint64(1) << (columns % 64).astype(np.uint64)
    )


def _intersect_bitsets(bitsets: np.ndarray, pairs: np.ndarray) -> Iterator[np.ndarray]:
    batch_size = max(1, _BITSET_WORDS_PER_BATCH // bitsets.shape[1])
    for start in range(0, pairs.shape[1], batch_size):
        left, right = pairs[:, start : start + batch_size]
        yield bitsets.take(left, axis=0) & bitsets.take(right, axis=0)


def _find_component_roots(n_vertices: int, edges: np.ndarray) -> np.ndarray:
    parents = np.arange(n_vertices)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents
