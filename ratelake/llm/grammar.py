"""Vectorized Re-Pair compression (Larsson and Moffat, 2000) for a shard of token ids."""

from dataclasses import dataclass

import numpy as np

from ratelake.llm import ragged

# Storing a rule costs three or four symbols, so replacing a rarer pair saves no space.
MIN_USES = 4

_INITIAL_THRESHOLD_RATIO = 1 / 2_048
_THRESHOLD_DIVISOR = 6
_MIN_SAVING = 0.01
_HASH_FACTOR = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A straight-line grammar whose symbols index `terminals` first, followed by `rules`.

    Each rule is a pair of earlier symbols, and `rule_lengths` holds the number of ids it expands
    to. Expanding `sequence` reconstructs the whole shard.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in `[start, stop)`, expanding only the symbols that overlap that range."""
        first_rule = len(self.terminals)
        lengths = np.concatenate([np.ones(first_rule, np.int64), self.rule_lengths])
        offsets = ragged.lengths_to_offsets(lengths.take(self.sequence)) - start
        size = stop - start
        low, high = np.searchsorted(offsets, [1, size])
        symbols = self.sequence[low - 1 : high]
        starts = offsets[low - 1 : high]
        left_children, right_children = np.ascontiguousarray(self.rules.T)
        ids = np.empty(size, self.terminals.dtype)
        while len(symbols):
            in_range = (starts < size) & (starts + lengths.take(symbols) > 0)
            terminal_idx = np.flatnonzero(in_range & (symbols < first_rule))
            ids[starts.take(terminal_idx)] = self.terminals.take(
                symbols.take(terminal_idx)
            )
            rule_idx = np.flatnonzero(in_range & (symbols >= first_rule))
            rules = symbols.take(rule_idx).astype(np.int64) - first_rule
            starts = starts.take(rule_idx)
            left = left_children.take(rules)
            symbols = np.concatenate([left, right_children.take(rules)])
            starts = np.concatenate([starts, starts + lengths.take(left)])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by iteratively replacing pairs with new symbols, most frequent first.

    Each pass lowers the minimum pair count. Once it reaches `MIN_USES`, passes continue until one
    saves at most 1%. Symbols are 16-bit if the shard's distinct ids leave enough values for rules.
    """
    present = np.bincount(ids) > 0
    terminals = np.flatnonzero(present).astype(ids.dtype)
    symbol_dtype = np.dtype(np.uint16 if len(terminals) <= 3 << 14 else np.uint32)
    sequence = (np.cumsum(present) - 1).astype(symbol_dtype).take(ids)
    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(len(terminals), np.int64)
    min_count = max(MIN_USES, int(len(ids) * _INITIAL_THRESHOLD_RATIO))
    while max_new_rules := np.iinfo(symbol_dtype).max + 1 - len(lengths):
        prev_length = len(sequence)
        sequence, pairs = _replace_frequent_pairs(
            sequence, min_count, len(lengths), max_new_rules
        )
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        if (
            min_count == MIN_USES
            and prev_length - len(sequence) <= _MIN_SAVING * prev_length
        ):
            break
        min_count = max(MIN_USES, min_count // _THRESHOLD_DIVISOR)
    return Grammar(terminals, rules, lengths[len(terminals) :], sequence)


def _replace_frequent_pairs(
    sequence: np.ndarray, min_count: int, next_symbol: int, max_new_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs seen at least `min_count` times, preferring the more frequent on overlap."""
    bits = 8 * sequence.itemsize
    keys = sequence[:-1].astype(f"u{2 * sequence.itemsize}") << bits | sequence[1:]
    frequent = _most_frequent(keys, min_count)[:max_new_rules]
    ranks = _lookup_ranks(keys, frequent)
    # Break ties by position parity within a run of identical symbols.
    priority = 2 * ranks
    priority[1::2] += 1
    is_selected = ranks < len(frequent)
    is_selected[1:] &= priority[1:] < priority[:-1]
    is_selected[:-1] &= priority[:-1] < priority[1:]
    positions = np.flatnonzero(is_selected)
    has_min_uses = (
        np.bincount(ranks.take(positions), minlength=len(frequent)) >= MIN_USES
    )
    positions = positions[has_min_uses.take(ranks.take(positions))]
    sequence[positions] = (next_symbol - 1 + np.cumsum(has_min_uses)).take(
        ranks.take(positions)
    )
    pairs = np.column_stack([frequent >> bits, frequent])[has_min_uses].astype(
        sequence.dtype
    )
    return np.delete(sequence, positions + 1), pairs


def _most_frequent(keys: np.ndarray, min_count: int) -> np.ndarray:
    """Return the keys that occur at least `min_count` times, most frequent first."""
    sorted_keys, lag = np.sort(keys), min_count - 1
    repeated_keys = sorted_keys[lag:][sorted_keys[lag:] == sorted_keys[:-lag]]
    bounds = ragged.run_bounds(repeated_keys)
    return repeated_keys[bounds[np.argsort(-np.diff(bounds), kind="stable")]]


def _lookup_ranks(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Return each key's index in `frequent`, or `len(frequent)` if it is missing.

    On a hash collision between frequent keys, the rarer key is deferred to the next pass.
    """
    width = 8 * keys.itemsize
    slot_bits = len(frequent).bit_length() + 4
    factor = keys.dtype.type(_HASH_FACTOR >> (64 - width))
    table = np.full(1 << slot_bits, len(frequent), np.int32)
    np.minimum.at(
        table,
        frequent * factor >> (width - slot_bits),
        np.arange(len(frequent), dtype=np.int32),
    )
    ranks = table.take((keys * factor >> (width - slot_bits)).astype(np.intp))
    is_unmatched = np.append(frequent, frequent.dtype.type(0)).take(ranks) != keys
    return np.maximum(ranks, is_unmatched * np.int32(len(frequent)))
