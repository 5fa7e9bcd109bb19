"""A cuckoo filter over SHA-256 digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from collections.abc import Sequence

import numpy as np

from landloom.llm.tasks import mix64

_SLOTS_PER_CELL = 4
_MAX_EVICTIONS = 1000
_EMPTY_SLOT = 0


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of two four-slot buckets.

    Operations take a batch of digests and need memory only for the batch and the slots. The filter
    has no false negatives and a false-positive rate of about 1 in 8,000. If an insertion fails,
    ``overflowed`` is set: every lookup then returns true, and the filter must be rebuilt from its
    keys before it can be serialised.
    """

    def __init__(self, data: bytes):
        self._cells = np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_CELL).copy()
        self._chance = np.random.default_rng(0)
        self.overflowed = False

    @classmethod
    def empty(cls, capacity: int) -> "CuckooFilter":
        """Create an empty filter with at least ``capacity`` slots, rounded up to a power of two."""
        return cls(bytes(2 << (max(capacity, _SLOTS_PER_CELL) - 1).bit_length()))

    @property
    def capacity(self) -> int:
        return self._cells.size

    def to_bytes(self) -> bytes:
        if self.overflowed:
            raise OverflowError("an overflowed filter must be rebuilt from its keys")
        return self._cells.tobytes()

    def may_hold(self, digests: Sequence[bytes]) -> np.ndarray:
        fingerprints, buckets = self._places(digests)
        candidates = np.hstack(
            [
                self._cells[buckets],
                self._cells[self._other_cells(buckets, fingerprints)],
            ]
        )
        return (candidates == fingerprints[:, None]).any(axis=1) | self.overflowed

    def add(self, digests: Sequence[bytes]) -> None:
        """Insert digests in rounds, retrying evicted fingerprints in their alternate buckets."""
        fingerprints, buckets = self._places(digests)
        for _ in range(_MAX_EVICTIONS):
            if self.overflowed or not len(buckets):
                return
            is_free = self._cells[buckets] == _EMPTY_SLOT
            random_slots = self._chance.integers(_SLOTS_PER_CELL, size=len(buckets))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), random_slots)
            selected = _resolve_slot_conflicts(buckets, slots)
            evicted = self._cells[buckets[selected], slots[selected]]
            self._cells[buckets[selected], slots[selected]] = fingerprints[selected]
            fingerprints[selected], buckets[selected] = evicted, self._other_cells(
                buckets[selected], evicted
            )
            is_pending = fingerprints != _EMPTY_SLOT
            buckets = buckets[is_pending]
            fingerprints = fingerprints[is_pending]
        self.overflowed = len(buckets) > 0

    def remove(self, digests: Sequence[bytes]) -> None:
        """Remove previously added digests. Any other digest may delete a colliding fingerprint."""
        fingerprints, buckets = self._places(digests)
        while len(buckets) and not self.overflowed:
            in_bucket = (self._cells[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(
                in_bucket, buckets, self._other_cells(buckets, fingerprints)
            )
            matches = self._cells[buckets] == fingerprints[:, None]
            if not matches.any(axis=1).all():
                raise KeyError("a digest that was never added cannot be removed")
            slots = matches.argmax(axis=1)
            self._cells[buckets, slots] = _EMPTY_SLOT
            removed = _resolve_slot_conflicts(buckets, slots)
            buckets = np.delete(buckets, removed)
            fingerprints = np.delete(fingerprints, removed)

    def _places(self, digests: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The first of a digest's four 64-bit words is reserved for sharding across filters.
        words = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)
        fingerprints = (words[:, 1] % 0xFFFF + 1).astype(np.uint16)
        return fingerprints, (words[:, 2] % len(self._cells)).astype(np.intp)

    def _other_cells(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints) % len(self._cells)).astype(np.intp)


def _resolve_slot_conflicts(buckets: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return np.unique(buckets * _SLOTS_PER_CELL + slots, return_index=True)[1]
