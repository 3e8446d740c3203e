"""Brute-force reference implementations of the corpus operators, for small inputs."""

import itertools
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Row
from tokenizers import Tokenizer

from ratelake.llm.queries import TRAINING_TOKENIZER
from ratelake.llm.tokenizing import tokenizer_path


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def token_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_document(text: str | None) -> bytes:
    ids = [*token_ids(TRAINING_TOKENIZER, text), 1]
    return struct.pack(f"<{len(ids)}I", *ids)


def pieces(texts: Mapping[int, str], capacity: int) -> dict[tuple, bytes]:
    """Return each chunk's encoded token IDs, keyed by `doc_id`, `piece`, `start` and `length`."""
    chunks = {}
    for doc_id, text in texts.items():
        encoded = encode_document(text)
        for chunk_index, start in enumerate(range(0, len(encoded) // 4, capacity)):
            chunk = encoded[4 * start : 4 * (start + capacity)]
            chunks[doc_id, chunk_index, start, len(chunk) // 4] = chunk
    return chunks


def sequence_lengths(packed_chunks: Iterable[Row]) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    position_set = set(positions)
    starts = sorted(pos for pos in position_set if pos - 1 not in position_set)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in position_set if pos + 1 not in position_set),
        )
    )


def sliding_windows(items: list | bytes, size: int) -> list:
    """Return every window of `size` consecutive items."""
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def contamination(
    texts: Mapping[int, str], benchmark_items: Iterable[tuple]
) -> dict[int, tuple]:
    """Return `n_words`, `spans` and `item_ids` by document."""

    def split_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(
            split_words(text), min(13, len(split_words(text)))
        ):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram)) - {0}
    results = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (
            len(words),
            runs(matched_positions),
            sorted(matched_item_ids - {None}),
        )
    return results


def compute_text_counts(text: str | None) -> tuple[int, ...]:
    """Return `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`."""
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngram_counts = Counter(sliding_windows(words, 8))
    starts = [
        start
        for start, ngram in enumerate(sliding_windows(words, 8))
        if ngram_counts[ngram] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_duplicate_components(
    texts: Mapping[int, str], shingle_size: int
) -> dict[int, tuple[int, int]]:
    """Return `n_shingles` and `component_id` by document, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles[doc_id] = set(
            sliding_windows(words, min(shingle_size, len(words)))
        ) - {()}
    labels = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        if (
            labels[left_id] != labels[right_id]
            and left
            and 4 * len(right) <= 5 * len(left) <= 7 * len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                min_label, max_label = sorted((labels[left_id], labels[right_id]))
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in texts}


def remove_repeated_spans(
    texts: Mapping[int, str], window_size: int
) -> dict[int, tuple]:
    """Return `n_bytes`, the `removed` spans and the `kept` bytes by document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data, removed_positions = (texts[doc_id] or "").encode(), set()
        for start, window in enumerate(sliding_windows(data, window_size)):
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        results[doc_id] = (len(data), runs(removed_positions), deduplicated)
    return results
