"""A compact hash table keyed by byte string digests, with vectorized inserts and lookups."""

import numpy as np
import xxhash

ABSENT = -1


def compute_digests(strings: np.ndarray) -> np.ndarray:
    """Return the 128-bit digest of each byte string as a row of two int64 values."""
    buffer = b"".join(map(xxhash.xxh3_128_digest, strings))
    return np.frombuffer(buffer, np.int64).reshape(-1, 2)


class DigestTable:
    """A linear-probing hash table that maps up to `capacity` digests to non-negative integers."""

    def __init__(self, capacity: int) -> None:
        n_slots = 2 << max(capacity - 1, 0).bit_length()
        self._keys = np.zeros((n_slots, 2), np.int64)
        self._values = np.full(n_slots, ABSENT, np.int32)
        self._mask = n_slots - 1

    def get(self, digests: np.ndarray) -> np.ndarray:
        """Return the value for each digest, or `ABSENT` if it is not in the table."""
        result = np.full(len(digests), ABSENT, np.int64)
        pending = np.arange(len(digests))
        slots = digests[:, 0] & self._mask
        while len(pending):
            values = self._values[slots]
            key_diff = self._keys.take(slots, axis=0) ^ digests.take(pending, axis=0)
            is_match = (key_diff[:, 0] | key_diff[:, 1]) == 0
            result[pending[is_match]] = values[is_match]
            is_collision = ~is_match & (values != ABSENT)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) & self._mask
        return result

    def put(self, digests: np.ndarray, values: np.ndarray) -> None:
        """Insert digests and their values. Digests must be distinct and not already present."""
        pending = np.arange(len(digests))
        slots = digests[:, 0] & self._mask
        while len(pending):
            free = np.flatnonzero(self._values[slots] == ABSENT)
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self._keys[slots[placed]] = digests[pending[placed]]
            self._values[slots[placed]] = values[pending[placed]]
            pending = np.delete(pending, placed)
            slots = (np.delete(slots, placed) + 1) & self._mask
