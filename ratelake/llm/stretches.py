"""Per-partition steps of substring deduplication, orchestrated by `repeated_spans`.

A *window* is any `length` consecutive bytes of a text. Its *anchor* is its minimizer, the short
substring with the smallest hash, so identical windows have the same anchor at the same offset, or
*depth*. A *segment* is a run of windows that share an anchor, and `lead` is the anchor's byte
offset in the segment. Rows with null `content` are resolved duplicates: their bytes in
[`start`, `end`) also occur earlier.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from ratelake.llm import ragged
from ratelake.llm.suffix_sort import sort_suffixes

ROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "key": pa.int64(),
        "lead": pa.int32(),
        "content": pa.binary(),
    }
)

_WINDOWS_PER_PASS = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class RepeatFinder:
    """Finds duplicate `length`-byte windows, buffering about `chunk_rows` segments at a time."""

    length: int
    chunk_rows: int

    @property
    def anchor_bytes(self) -> int:
        """The anchor size: long enough to rarely repeat by chance, yet shared by many windows."""
        return 1 << max((self.length // 3).bit_length() - 1, 0)

    @property
    def depths(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.length - self.anchor_bytes + 1

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the `doc_id`, `start` and anchor `key` of every segment in the input texts."""
        for block in ragged.iter_text_blocks(batches):
            for segments, _ in self._locate(block):
                yield segments.select(["doc_id", "start", "key"])

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts into segments, skipping those with a unique anchor (`lone_starts`).

        Duplicate segments within a chunk are resolved locally to avoid shuffling them.
        """
        for block in ragged.iter_text_blocks(batches):
            block = block.sort_by("doc_id")
            data, offsets = ragged.unpack(block["text"])
            unique_starts = block["lone_starts"]
            skip = np.zeros(len(data), bool)
            skip[
                offsets[unique_starts.value_parent_indices().to_numpy()]
                + unique_starts.flatten()
            ] = True
            for segments, starts in self._locate(block):
                segments, starts = (
                    segments.filter(pa.array(~skip[starts])),
                    starts[~skip[starts]],
                )
                sizes = segments["end"].to_numpy() - segments["start"].to_numpy()
                content = ragged.gather(data, starts, sizes)
                is_first = _first_occurrences(
                    content.dictionary_encode().indices.to_numpy()
                )
                yield segments.append_column("content", content).filter(
                    pa.array(is_first)
                )
                yield _build_span_batch(
                    *(
                        segments[name].to_numpy()[~is_first]
                        for name in ROW_SCHEMA.names[:3]
                    )
                )

    def resolve(
        self, batches: Iterator[pa.RecordBatch], band: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Find duplicate spans in segments sorted by `key`, `doc_id` and `start`.

        A key group may be split across chunks or tasks. Its local first occurrences are then
        re-emitted with finer keys, in segments of `band` depths. If `band` is None, groups are
        never split.
        """
        for segments, first_split, last_split in self._chunks(
            batches, may_tear=band is not None
        ):
            bounds = ragged.run_bounds(segments["key"].to_numpy())
            is_valid, is_first = self._judge_windows(segments, bounds)
            indices, starts, ends = self._cover(segments, is_valid & ~is_first, 0)
            yield _build_span_batch(
                segments["doc_id"].to_numpy()[indices], starts, ends
            )
            is_first[
                :, bounds[1] if first_split else 0 : bounds[-2] if last_split else None
            ] = False
            if is_first.any():
                for min_depth in range(0, self.depths, band):
                    yield self._narrow(
                        segments, is_first[min_depth : min_depth + band], min_depth
                    )

    def _locate(
        self, block: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield a block's segments without `content`, and their byte offsets in the block."""
        data, offsets = ragged.unpack(block["text"])
        if len(data) < self.length:
            return
        depths = self._anchor_depths(data)
        is_start = np.append(True, depths[1:] != depths[:-1] - 1)
        is_start[offsets[offsets < len(is_start)]] = True
        bounds = np.append(np.flatnonzero(is_start), len(is_start))
        hash_coefficients = np.random.PCG64(0).random_raw(self.anchor_bytes)
        for chunk_start in range(0, len(bounds) - 1, self.chunk_rows):
            chunk = bounds[chunk_start : chunk_start + self.chunk_rows + 1]
            doc_indices = np.searchsorted(offsets, chunk[:-1], "right") - 1
            ends = np.minimum(chunk[1:] - 1 + self.length, offsets[doc_indices + 1])
            is_valid = ends - chunk[:-1] >= self.length
            starts = chunk[:-1][is_valid]
            ends = ends[is_valid]
            doc_indices = doc_indices[is_valid]
            anchors = sliding_window_view(data, self.anchor_bytes)[
                starts + depths[starts]
            ]
            columns = {
                "doc_id": block["doc_id"].to_numpy()[doc_indices],
                "start": (starts - offsets[doc_indices]).astype(np.int32),
                "end": (ends - offsets[doc_indices]).astype(np.int32),
                "key": (anchors @ hash_coefficients).view(np.int64),
                "lead": depths[starts].astype(np.int32),
            }
            yield pa.record_batch(columns), starts

    def _anchor_depths(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor offset of each window, choosing the leftmost on a hash tie."""
        depths = np.empty(len(data) - self.length + 1, np.min_scalar_type(-self.length))
        for start in range(0, len(depths), _WINDOWS_PER_PASS):
            hashes = data[start : start + _WINDOWS_PER_PASS + self.length - 1].astype(
                np.uint32
            )
            for width in (
                1 << power for power in range(self.anchor_bytes.bit_length() - 1)
            ):
                mixed = hashes[:-width] * _HASH_MULTIPLIER
                hashes = (mixed ^ mixed >> 15) + hashes[width:]
            indices = np.arange(len(hashes))
            minima = (hashes * _HASH_MULTIPLIER).astype(np.int64) << 31 | indices
            covered = 1
            while step := min(covered, self.depths - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            depths[start : start + len(minima)] = (minima & (1 << 31) - 1) - indices[
                : len(minima)
            ]
        return depths

    def _chunks(
        self, batches: Iterator[pa.RecordBatch], may_tear: bool
    ) -> Iterator[tuple[pa.RecordBatch, bool, bool]]:
        """Yield chunks of segments, aligned to key boundaries where possible.

        Each chunk comes with flags for whether its first and last key groups may be split.
        """
        buffer, first_split = None, may_tear
        for batch in batches:
            for start in range(0, len(batch), self.chunk_rows):
                segments = batch.slice(start, self.chunk_rows)
                buffer = (
                    segments
                    if buffer is None
                    else pa.concat_batches([buffer, segments])
                )
                if len(buffer) <= self.chunk_rows:
                    continue
                if last_group_start := ragged.run_bounds(buffer["key"].to_numpy())[-2]:
                    yield buffer[:last_group_start], first_split, False
                    buffer = buffer[last_group_start:]
                    first_split = False
                elif may_tear:
                    yield buffer[:-1], True, True
                    buffer, first_split = buffer[-1:], True
        if buffer is not None:
            yield buffer, first_split, may_tear

    def _judge_windows(
        self, segments: pa.RecordBatch, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of valid windows and first occurrences, indexed by depth and segment.

        Suffixes at the anchors are sorted both forward and backward. Two windows at the same depth
        are equal if, in both orders, every adjacent pair between them has a long enough longest
        common prefix (LCP).
        """
        data, offsets = ragged.unpack(segments["content"])
        leads = segments["lead"].to_numpy()
        anchors = offsets[:-1] + leads
        tail_lengths = offsets[1:] - anchors
        forward_rank, forward_lcp = _rank_suffixes(data, anchors, tail_lengths, bounds)
        backward_rank, backward_lcp = _rank_suffixes(
            data[::-1], len(data) - anchors, leads, bounds
        )
        depths = np.arange(self.depths)[:, None]
        is_valid = (depths <= leads) & (self.length - depths <= tail_lengths)
        is_first = np.zeros_like(is_valid)
        for depth in range(self.depths):
            indices = np.flatnonzero(is_valid[depth])
            tail_class = np.cumsum(forward_lcp < self.length - depth)[
                forward_rank[indices]
            ]
            head_class = np.cumsum(backward_lcp < depth)[backward_rank[indices]]
            is_first[depth, indices] = _first_occurrences(tail_class << 32 | head_class)
        return is_valid, is_first

    def _cover(
        self, segments: pa.RecordBatch, mask: np.ndarray, min_depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of segments with selected windows, and the spans covering them.

        `mask` selects windows by depth and segment, with its first row at `min_depth`.
        """
        indices = np.flatnonzero(mask.any(axis=0))
        selected = mask[:, indices]
        max_starts = (segments["start"].to_numpy() + segments["lead"].to_numpy())[
            indices
        ] - min_depth
        max_depths = len(selected) - 1 - selected[::-1].argmax(axis=0)
        return (
            indices,
            max_starts - max_depths,
            max_starts - selected.argmax(axis=0) + self.length,
        )

    def _narrow(
        self, segments: pa.RecordBatch, mask: np.ndarray, min_depth: int
    ) -> pa.RecordBatch:
        """Build segments for one band of windows, keyed by a hash of the bytes they all share."""
        indices, starts, ends = self._cover(segments, mask, min_depth)
        data, offsets = ragged.unpack(segments["content"])
        anchors = offsets[indices] + segments["lead"].to_numpy()[indices]
        data_starts = offsets[indices] + starts - segments["start"].to_numpy()[indices]
        overlap = self.length - len(mask) + 1
        keys = [
            xxhash.xxh3_64_intdigest(data[i : i + overlap], min_depth)
            for i in anchors - min_depth
        ]
        columns = [
            segments["doc_id"].to_numpy()[indices],
            starts,
            ends,
            np.array(keys, np.uint64).view(np.int64),
            anchors - data_starts,
            ragged.gather(data, data_starts, ends - starts),
        ]
        return pa.record_batch(columns, ROW_SCHEMA)


def _rank_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank and the longest common prefix (LCP) array in rank order."""
    max_length = max(int(lengths.max()), 1)
    suffixes = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    suffixes *= np.arange(max_length) < lengths[:, None]
    order, lcp = sort_suffixes(suffixes, bounds)
    return np.argsort(order), lcp


def _first_occurrences(values: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(values), bool)
    is_first[np.unique(values, return_index=True)[1]] = True
    return is_first


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of duplicate spans, merging any span that extends the previous one."""
    is_boundary = np.ones(len(starts) + 1, bool)
    extends = (
        (starts[:-1] <= starts[1:])
        & (starts[1:] <= ends[:-1])
        & (ends[:-1] <= ends[1:])
    )
    is_boundary[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | ~extends
    columns = [
        doc_ids[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    ]
    null_columns = [
        pa.nulls(len(columns[0]), dtype) for dtype in ROW_SCHEMA.types[len(columns) :]
    ]
    return pa.record_batch([*columns, *null_columns], ROW_SCHEMA)
