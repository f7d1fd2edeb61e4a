"""A vectorized cuckoo filter (Fan et al., 2014) over arrays of 64-bit hashes."""

from itertools import count

import numpy as np

from riskweave.llm.hashing import mix64

MAX_LOAD = 0.85
SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500


class CuckooFilter:
    """A multiset of 16-bit fingerprints, each in one of two buckets. Zero marks an empty slot.

    Counts are never underestimated, and are overestimated for about one hash in 10,000.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def with_room_for(cls, capacity: int) -> "CuckooFilter":
        num_buckets = (
            1 << max(int(capacity / MAX_LOAD / SLOTS_PER_BUCKET), 1).bit_length()
        )
        return cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2"))

    @classmethod
    def from_bytes(cls, data: bytes, num_buckets: int) -> "CuckooFilter":
        return cls(np.frombuffer(data, "<u2").reshape(num_buckets, -1).copy())

    @property
    def room(self) -> int:
        """Remaining capacity before the load factor makes insertions slow."""
        return int(MAX_LOAD * self.slots.size) - np.count_nonzero(self.slots)

    def copies(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the count of each hash."""
        fingerprints, buckets = self._locate(hashes)
        candidates = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).sum(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert one entry per hash. Add a slot to every bucket when the eviction limit is hit."""
        fingerprints, buckets = self._locate(hashes)
        for attempt in count(1):
            if not len(fingerprints):
                return
            if attempt % MAX_EVICTIONS == 0:
                self.slots = np.pad(self.slots, ((0, 0), (0, 1)))
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[targets] == 0
            victim_slots = (
                mix64(targets + (attempt << 32)).view(np.int64) % self.slots.shape[1]
            )
            cells = targets, np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), victim_slots
            )
            self.slots[cells], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self.slots[cells],
            )
            fingerprints, buckets = self._move_on(fingerprints, buckets)

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one entry per hash. Each hash must have been inserted previously."""
        fingerprints, buckets = self._locate(hashes)
        stalled_rounds = 0
        while len(fingerprints):
            targets, first_idx = np.unique(buckets, return_index=True)
            matches = self.slots[targets] == fingerprints[first_idx, None]
            found = matches.any(axis=1)
            stalled_rounds = 0 if found.any() else stalled_rounds + 1
            if stalled_rounds == 2:
                raise KeyError("A hash to be deleted is not in the filter.")
            self.slots[targets[found], matches.argmax(axis=1)[found]] = fingerprints[
                first_idx[found]
            ] = 0
            fingerprints, buckets = self._move_on(fingerprints, buckets)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (1 + (hashes >> 32) % 0xFFFF).astype("<u2"), hashes & len(self.slots) - 1

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints).view(np.int64) & len(self.slots) - 1 | 1)

    def _move_on(
        self, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pending fingerprints and their alternate buckets."""
        fingerprints, buckets = (
            fingerprints[fingerprints != 0],
            buckets[fingerprints != 0],
        )
        return fingerprints, self._other(buckets, fingerprints)
