"""Tokenization with a pre-token cache, producing exactly the same ids as the tokenizers library.

BPE never merges across pre-tokens, so a text's ids are the concatenated ids of its pre-tokens.
Texts are split only where the bytes alone guarantee a boundary. Ambiguous spans, such as unusual
whitespace, are passed intact to the library to split. Plain words need no splitting, so they go
directly to the tokenizer's model, which takes a quarter of the time.
"""

import os
import re
import string
from array import array
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ratelake.llm import ragged
from ratelake.llm.digest_table import ABSENT, DigestTable, compute_digests
from ratelake.llm.sharing import cache_per_worker

TOKEN_ID = np.dtype("<u4")
CACHE_ENTRIES = 1 << 20

_IDS_PER_ENTRY = 8
# Number of code points that UTF-8 encodes in up to two bytes (Latin, Greek, Cyrillic, Arabic etc.).
_NARROW_CODES = 1 << 11
_SPACE, _NEWLINE, _LETTER, _STOP, _ENDS_INK, _STARTS_INK = (
    1 << bit for bit in range(6)
)

# Covers every split rule. Splitting is disabled for a tokenizer if it changes this text's ids.
_PROBE_TEXT = "One two,  three. It's 12 345; café é: no!\nYes?\n\n(x)...\n y.z\n"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer's JSON file and return a getter for each worker's cached `Encoder`."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return cache_per_worker(spark, partial(Encoder, file.read()))


class Encoder:
    """Tokenizer wrapper that caches the ids of up to `cache_entries` distinct pre-tokens."""

    def __init__(self, tokenizer_json: str, cache_entries: int = CACHE_ENTRIES) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._capacity = cache_entries
        self._ids = np.empty(cache_entries * _IDS_PER_ENTRY, TOKEN_ID)
        self._offsets = np.zeros(cache_entries + 1, np.int64)
        self._forget()
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._model, self._spelling = self._tokenizer.model, _spelling(
            self._tokenizer, added
        )
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        self._plain_word = re.compile(f" ?[{letters}]+") if letters else None
        self._classes = _byte_classes(self._tokenizer, added)
        self._second_byte_classes = np.zeros(_NARROW_CODES, np.uint8)
        self._second_byte_classes[list(map(ord, letters))] = _LETTER | _ENDS_INK
        probe = f"{letters}. {_PROBE_TEXT}" + "".join(
            f"a  {token} b{token}.\n" for token in added
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]))[0].tolist() != expected_ids:
            self._classes[:], self._second_byte_classes[:], self._plain_word = (
                0,
                0,
                None,
            )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts and per-text offsets into them."""
        data, text_offsets = ragged.unpack(texts)
        classes = self._classes.take(data)
        lead_indices = np.flatnonzero(data[:-1] & 0xE0 == 0xC0)
        codes = (data[lead_indices] & 0x1F).astype(np.intp) << 6 | data[
            lead_indices + 1
        ] & 0x3F
        classes[lead_indices + 1] = self._second_byte_classes.take(codes)
        previous = classes[:-2]
        current = classes[1:-1]
        following = classes[2:]
        after_nonspace = previous & _ENDS_INK > 0
        before_nonspace = following & _STARTS_INK > 0
        is_line_break = (current == _NEWLINE) & after_nonspace
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (current == _SPACE) & (after_nonspace | before_nonspace)
        is_boundary[1:-2] |= is_line_break | (
            (previous & _LETTER > 0) & (current & _STOP > 0)
        )
        is_boundary[2:-1] |= is_line_break & before_nonspace
        # Clear any boundary before a text's last byte: its lookahead may have read the next text.
        is_boundary[np.maximum(text_offsets - 1, 0)] = False
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        return ragged.pack(data, splits).dictionary_encode(), np.searchsorted(
            splits, text_offsets
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and offsets, appending `end_id` to each text if given."""
        pre_tokens, text_offsets = self.split(texts)
        ids, starts, lengths = self.look_up(
            pre_tokens.dictionary.to_numpy(zero_copy_only=False)
        )
        indices = pre_tokens.indices.to_numpy()
        lengths = lengths.take(indices)
        ids = ids.take(ragged.concat_ranges(starts.take(indices), lengths))
        offsets = ragged.lengths_to_offsets(lengths)[text_offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def look_up(
        self, pre_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each distinct pre-token's start and length within it.

        The buffer is only valid until the next call. The cache is cleared when it overflows.
        """
        digests = compute_digests(pre_tokens)
        entries = self._entries.get(digests)
        misses = np.flatnonzero(entries == ABSENT)
        new_ids, new_offsets = self._encode_each(pre_tokens[misses])
        write_offset = self._offsets[self._size]
        new_size = self._size + len(misses)
        starts = self._offsets[entries]
        ends = self._offsets[entries + 1]
        starts[misses], ends[misses] = (
            write_offset + new_offsets[:-1],
            write_offset + new_offsets[1:],
        )
        if new_size > self._capacity or write_offset + len(new_ids) > len(self._ids):
            self._forget()
            return (
                np.concatenate([self._ids[:write_offset], new_ids]),
                starts,
                ends - starts,
            )
        self._entries.put(digests[misses], np.arange(self._size, new_size))
        self._offsets[self._size : new_size + 1] = write_offset + new_offsets
        self._ids[write_offset : write_offset + len(new_ids)] = new_ids
        self._size = new_size
        return self._ids, starts, ends - starts

    def _forget(self) -> None:
        self._entries, self._size = DigestTable(self._capacity), 0

    def _encode_each(self, pre_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), array("q", [0])
        for pre_token in pre_tokens:
            ids.fromlist(self._encode_one(pre_token.decode()))
            offsets.append(len(ids))
        return np.asarray(ids, TOKEN_ID), np.asarray(offsets, np.int64)

    def _encode_one(self, text: str) -> list[int]:
        if self._plain_word and self._plain_word.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Apply the tokenizer's normalizer and pre-tokenizer, returning the inputs to its model."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [
        pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


def _spelling(tokenizer: Tokenizer, added_tokens: list[str]) -> dict[int, str]:
    """Map a word's leading space and each one- or two-byte letter to its pre-tokenized form.

    Letters that split a word or change form inside one are excluded. The mapping is empty if a
    plain word could contain an added token, which only the full tokenizer would detect.
    """
    pre_tokenize = partial(_pre_tokenize, tokenizer)
    space_pre_tokens = pre_tokenize(" a")
    if len(space_pre_tokens) != 1 or any(
        re.fullmatch(r" ?\w*", token) for token in added_tokens
    ):
        return {}
    translation_table = {ord(" "): space_pre_tokens[0].removesuffix("a")}
    for letter in filter(str.isalpha, map(chr, range(_NARROW_CODES))):
        translated = "".join(pre_tokenize(letter))
        if translated and pre_tokenize(f"a{letter}{letter}a") == [
            f"a{translated}{translated}a"
        ]:
            translation_table[ord(letter)] = translated
    return translation_table


def _byte_classes(tokenizer: Tokenizer, added_tokens: list[str]) -> np.ndarray:
    """Return the class flags guaranteed by each byte value. `*_INK` flags mean non-whitespace."""
    classes = np.zeros(256, np.uint8)
    classes[0x21:0x7F] = _STARTS_INK | _ENDS_INK
    # UTF-8 lead bytes, excluding those of multibyte whitespace (0xC2 and 0xE1 to 0xE3).
    classes[0xC3:0xE1] = classes[0xE4:0xF5] = _STARTS_INK
    classes[ord("A") : ord("Z") + 1] |= _LETTER
    classes[ord("a") : ord("z") + 1] |= _LETTER
    # Whether an apostrophe or a character of an added token ends a word depends on what follows.
    for char in set(string.punctuation + string.digits).difference("'", *added_tokens):
        if _pre_tokenize(tokenizer, f"a{char}a")[:1] == ["a"]:
            classes[ord(char)] |= _STOP
    classes[ord(" ")], classes[ord("\n")] = _SPACE, _NEWLINE
    # The library splits at added tokens first, which changes how preceding spaces are tokenized.
    classes[[token.encode()[0] for token in added_tokens]] &= 0xFF ^ _STARTS_INK
    return classes
