"""Suffix merge sort that uses prefix hashes for logarithmic-time comparisons."""

import itertools

import numpy as np

FIRST_BASE = 0x9E3779B1

_MODULUS = (1 << 40) - 87


def sort_suffixes(
    suffixes: np.ndarray, bounds: np.ndarray, first_base: int = FIRST_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within each group delimited by `bounds`.

    Returns the sort order and each sorted row's longest common prefix (LCP) length with the
    previous row (-1 for the first in a group). Both are verified against the actual bytes. If a
    hash collision produces a wrong order, the sort is retried with another base.
    """
    for base in itertools.count(first_base):
        order = _merge_sort(_PrefixHashes(suffixes, base), bounds)
        current = suffixes[order]
        previous = suffixes[np.roll(order, 1)]
        rows = np.arange(len(order))
        lcp = (current != previous).argmax(axis=1)
        byte_diff = current[rows, lcp].astype(np.int16) - previous[rows, lcp]
        lcp[byte_diff == 0] = suffixes.shape[1]
        lcp[bounds[:-1]] = -1
        if (byte_diff[lcp >= 0] >= 0).all():
            return order, lcp


class _PrefixHashes:
    """Precomputed polynomial hashes for every prefix of each suffix."""

    def __init__(self, suffixes: np.ndarray, base: int) -> None:
        self._depth = suffixes.shape[1]
        powers = np.array(
            [pow(base, i, _MODULUS) for i in range(self._depth)], np.uint64
        )
        terms = suffixes * powers
        self._bytes = suffixes.ravel()
        self._hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `left` suffix sorts before `right`, by binary search for the LCP."""
        left = left * self._depth
        right = right * self._depth
        last_index = self._depth - 1
        lcp = np.zeros(len(left), np.int64)
        for power in reversed(range(last_index.bit_length())):
            probe = np.minimum(lcp + ((1 << power) - 1), last_index)
            is_equal = self._hashes.take(left + probe) == self._hashes.take(
                right + probe
            )
            lcp += is_equal * (1 << power)
        lcp = np.minimum(lcp, last_index)
        return self._bytes.take(left + lcp) < self._bytes.take(right + lcp)


def _merge_sort(hashes: _PrefixHashes, bounds: np.ndarray) -> np.ndarray:
    """Run a stable, bottom-up merge sort, vectorized across all groups."""
    group_sizes = np.diff(bounds)
    indices = np.arange(bounds[-1])
    order = indices
    index_in_group = indices - np.repeat(bounds[:-1], group_sizes)
    for level in range(int(group_sizes.max() - 1).bit_length()):
        width = 1 << level
        source = np.flatnonzero(index_in_group & width)
        target = source - (index_in_group[source] & (width - 1)) - 1
        out_of_order = hashes.precedes(order[source], order[target])
        source = source[out_of_order]
        target = target[out_of_order]
        for power in reversed(range(level)):
            target -= hashes.precedes(order[source], order[target - (1 << power)]) * (
                1 << power
            )
        sort_keys = 2 * indices + 1
        sort_keys[source] = 2 * target
        order = order[np.argsort(sort_keys, kind="stable")]
    return order
