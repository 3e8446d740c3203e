"""Bin packing of one bounded pool of items: best fit decreasing, then swap-based local search."""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Sequence

Bin = list[int]
Items = tuple[int, ...]

# (outgoing, incoming) item counts per exchange: a move, a swap, and both two-for-one swaps.
_EXCHANGES = ((0, 1), (1, 1), (2, 1), (1, 2))


class _BucketQueue:
    """A bucket queue indexed by small non-negative integers, with a bitmap of non-empty buckets."""

    def __init__(self) -> None:
        self.entries: dict[int, dict] = defaultdict(dict)
        self._used = 0

    def add(self, bucket: int, key: int, value: Items = ()) -> None:
        self.entries[bucket][key] = value
        self._used |= 1 << bucket

    def remove(self, bucket: int, key: int) -> None:
        del self.entries[bucket][key]
        if not self.entries[bucket]:
            self._used &= ~(1 << bucket)

    def at_least(self, bucket: int) -> int | None:
        upper_bits = self._used >> bucket
        return (
            bucket + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def at_most(self, bucket: int) -> int:
        return (self._used & ((2 << bucket) - 1)).bit_length() - 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the bin where it leaves the least free space."""
    bins, by_free_space = [], _BucketQueue()
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        free_space = by_free_space.at_least(sizes[item])
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = next(reversed(by_free_space.entries[free_space]))
            by_free_space.remove(free_space, bin_id)
        bins[bin_id].append(item)
        by_free_space.add(free_space - sizes[item], bin_id)
    return bins


def improve_packing(bins: list[Bin], sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins until a local optimum or the lower bound is reached.

    Every exchange moves load to a bin that is at least as full as the donor. This increases the
    sum of squared loads, which guarantees termination, and drains the least-loaded bins.
    """
    min_bins = -(-sum(sizes) // capacity)
    bins = [list(items) for items in bins]
    while len(bins) > min_bins and _ExchangePass(bins, sizes, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _ExchangePass:
    """One local search pass that fills each underfull bin, fullest first, from the later bins."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int) -> None:
        self._bins = bins
        self._sizes = sizes
        self._capacity = capacity
        self._loads = [sum(sizes[item] for item in items) for items in bins]
        self._offers = {1: _BucketQueue(), 2: _BucketQueue()}
        self._waiting: list[tuple[int, int]] = []
        # Offers of the same size are taken in LIFO order, so register the least-loaded bins last.
        for bin_id in sorted(range(len(bins)), key=lambda bin_id: -self._loads[bin_id]):
            if self._loads[bin_id] < capacity:
                self._offer(bin_id)

    def run(self) -> bool:
        """Run the pass and return whether any items were exchanged."""
        changed = False
        while self._waiting:
            negated_load, receiver = heapq.heappop(self._waiting)
            if -negated_load == self._loads[receiver]:
                self._withdraw(receiver)
                while self._exchange(receiver):
                    changed = True
        return changed

    def _exchange(self, receiver: int) -> bool:
        """Apply the exchange that adds the most load to `receiver`; return False if none does."""
        free_space = self._capacity - self._loads[receiver]
        gain = 0
        best = None
        for num_outgoing, num_incoming in _EXCHANGES:
            for size, outgoing in self._choices(receiver, num_outgoing).items():
                offer_size = self._offers[num_incoming].at_most(size + free_space)
                if offer_size - size > gain:
                    gain = offer_size - size
                    best = (outgoing, self._offers[num_incoming].entries[offer_size])
        if best is None:
            return False
        outgoing, offers = best
        donor, incoming = next(reversed(offers.items()))
        self._withdraw(donor)
        for bin_id, removed, added in (receiver, outgoing, incoming), (
            donor,
            incoming,
            outgoing,
        ):
            self._bins[bin_id] = [
                item for item in self._bins[bin_id] if item not in removed
            ] + [*added]
        self._loads[receiver] += gain
        self._loads[donor] -= gain
        self._offer(donor)
        return True

    def _choices(self, bin_id: int, count: int) -> dict[int, Items]:
        """Map each achievable total size to one combination of `count` items from the bin."""
        by_size = defaultdict(list)
        for item in self._bins[bin_id]:
            by_size[self._sizes[item]].append(item)
        candidates = [item for group in by_size.values() for item in group[:count]]
        return {
            sum(self._sizes[item] for item in items): items
            for items in itertools.combinations(candidates, count)
        }

    def _offer(self, bin_id: int) -> None:
        heapq.heappush(self._waiting, (-self._loads[bin_id], bin_id))
        for count, offers in self._offers.items():
            for size, items in self._choices(bin_id, count).items():
                offers.add(size, bin_id, items)

    def _withdraw(self, bin_id: int) -> None:
        for count, offers in self._offers.items():
            for size in self._choices(bin_id, count):
                offers.remove(size, bin_id)
