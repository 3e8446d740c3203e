"""MinHash signatures and exact Jaccard similarity checks over word shingles."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData

from ratelake.llm import ragged

_EDGE_SCHEMA = "node bigint, peer bigint"
_SHINGLES_PER_PASS = 1_024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `min_percent`.

    A shingle is `shingle_words` consecutive words, and a shorter text is a single shingle. Words
    are split on ASCII whitespace, with A to Z lowercased. Signatures have `coordinates` values.
    Their false negative rate is at most `miss_rate` at the threshold and drops sharply above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-5

    @property
    def min_matches(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = itertools.accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, a 128-bit shingle set `fingerprint`, and `signature`."""
        schema = "doc_id bigint, n_shingles bigint, fingerprint binary, signature array<bigint>"
        return texts.select("doc_id", "text").mapInArrow(self._sketch, schema)

    def shingles(self, texts: DataFrame) -> DataFrame:
        """Return `doc_id`, `component` and the distinct hashed `shingles` of each text."""
        schema = "doc_id bigint, component bigint, shingles array<bigint>"
        return texts.select("doc_id", "component", "text").mapInArrow(
            self._shingles, schema
        )

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return `node` and `peer` where `node_text` and `peer_text` match by exact Jaccard."""
        pairs = pairs.select("node", "peer", "node_text", "peer_text")
        return pairs.mapInArrow(self._confirm, _EDGE_SCHEMA)

    def link_tiles(self, tiles: GroupedData) -> DataFrame:
        """Return (`node`, `peer`) edges that form a spanning forest of each tile's matches.

        Each row has a `component`, `signature` and `text`. Rows flagged as `probing` are compared
        with the unflagged rows. Components that are already connected are skipped.
        """
        return tiles.applyInArrow(lambda tile: self._link_tile(tile), _EDGE_SCHEMA)

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        is_probe = tile["probing"].to_numpy()
        texts = list(_iter_utf8_bytes(tile["text"]))
        build_rows = np.flatnonzero(~is_probe)
        signatures = np.stack(tile["signature"].to_numpy())
        sets = [self._hashed_set(text) for text in texts]
        sizes = np.array([len(hashes) for hashes in sets])
        unique_hashes, codes = np.unique(np.concatenate(sets), return_inverse=True)
        offsets = ragged.lengths_to_offsets(sizes)
        components = tile["component"].to_numpy().copy()
        edges = []
        for probe in np.flatnonzero(is_probe):
            candidates = build_rows[components[build_rows] != components[probe]]
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1)
                >= self.min_matches
            ]
            in_probe = np.zeros(len(unique_hashes), bool)
            in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
            hits = in_probe.take(
                codes.take(ragged.concat_ranges(offsets[candidates], sizes[candidates]))
            )
            overlap = np.diff(
                ragged.lengths_to_offsets(hits)[
                    ragged.lengths_to_offsets(sizes[candidates])
                ]
            )
            for other in candidates[
                self._suffices(overlap, sizes[candidates] + sizes[probe])
            ]:
                edge = components[probe], components[other]
                if edge[0] != edge[1] and self._links(
                    texts[probe], self._exact_set(texts[other])
                ):
                    edges.append(edge)
                    components[components == edge[0]] = edge[1]
        nodes, peers = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"node": nodes, "peer": peers})

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Multiplying by an odd number permutes the 64-bit hashes.
        factors = (np.random.PCG64(0).random_raw(self.coordinates) | np.uint64(1))[
            :, None
        ]
        for block in ragged.iter_text_blocks(batches):
            sets = [self._hashed_set(text) for text in _iter_utf8_bytes(block["text"])]
            signatures = np.full(
                (len(sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
            )
            for signature, hashes in zip(signatures, sets):
                for start in range(0, len(hashes), _SHINGLES_PER_PASS):
                    permuted = factors * hashes[start : start + _SHINGLES_PER_PASS]
                    np.minimum(signature, permuted.min(axis=1), out=signature)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": [len(hashes) for hashes in sets],
                    "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "signature": list(signatures.view(np.int64)),
                }
            )

    def _shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ragged.iter_text_blocks(batches):
            sets = [
                self._hashed_set(text).view(np.int64)
                for text in _iter_utf8_bytes(block["text"])
            ]
            yield block.drop_columns("text").append_column("shingles", pa.array(sets))

    def _confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_text, peer_shingles = None, set()
        for batch in batches:
            is_match = []
            for node_text, peer_text in zip(
                _iter_utf8_bytes(batch["node_text"]),
                _iter_utf8_bytes(batch["peer_text"]),
            ):
                if peer_text != cached_text:
                    cached_text = peer_text
                    peer_shingles = self._exact_set(peer_text)
                is_match.append(self._links(node_text, peer_shingles))
            yield batch.select(["node", "peer"]).filter(pa.array(is_match, pa.bool_()))

    def _suffices(
        self, overlap: int | np.ndarray, size_sum: int | np.ndarray
    ) -> bool | np.ndarray:
        return 100 * overlap >= self.min_percent * (size_sum - overlap)

    def _links(self, text: bytes, peer_shingles: set[tuple[bytes, ...]]) -> bool:
        shingles = self._exact_set(text)
        return self._suffices(
            len(shingles & peer_shingles), len(shingles) + len(peer_shingles)
        )

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _hashed_set(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            mixed = hashes[:-1] * _HASH_MULTIPLIER
            hashes = (mixed ^ mixed >> 29) + word_hashes[offset:]
        hashes.sort()
        return hashes[ragged.run_bounds(hashes)[:-1]]


def _iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() for text in texts.cast(pa.large_binary()))
