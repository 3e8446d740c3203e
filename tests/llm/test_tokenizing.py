"""Test cached encoding and two-tier token counting against the reference tokenizer."""

import json
import string
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratelake.llm import queries, token_counts
from ratelake.llm.digest_table import ABSENT, DigestTable, compute_digests
from ratelake.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from ratelake.llm.sharing import stored
from ratelake.llm.token_counts import count_tokens, build_token_count_table
from ratelake.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

FRAGMENTS = [*"  \n\n\t\raJs'.,!1<é中Σ\x1c\x85\xa0 　́̌", "<|endoftext|>"]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join)
    | st.text()
    | st.none()
)
NARROW_CHARS = [chr(code_point) for code_point in range(0x800)]
WORD_STRATEGY = st.text(
    [character for character in NARROW_CHARS if character.isalpha()], max_size=6
)


@cache
def encoder_with_tiny_cache(name: str) -> Encoder:
    return Encoder(Path(tokenizer_path(name)).read_text(), cache_entries=32)


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=12))
def test_pre_tokenization_and_caching_preserve_token_ids(name, texts):
    ids, offsets = encoder_with_tiny_cache(name).encode(
        pa.array(texts, pa.string()), end_id=1
    )
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [[*token_ids(name, text), 1] for text in texts]


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_splits_prose_into_individual_pre_tokens(name):
    pre_tokens, _ = encoder_with_tiny_cache(name).split(
        pa.array(["One, two.\nThé end"])
    )
    assert b"|".join(pre_tokens.to_pylist()).decode() == "One|,| two|.|\n|Thé| end"


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_splits_one_and_two_byte_letters_from_punctuation_and_digits(name):
    pre_tokens, _ = encoder_with_tiny_cache(name).split(
        pa.array(["café, мир*** x86 it's"])
    )
    assert b"|".join(pre_tokens.to_pylist()).decode() == "café|,| мир|***| x|86| it's"


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_one_and_two_byte_characters_match_reference_at_any_word_position(name):
    texts = [
        f"{c} {c}{c}, a{c} {c}a. A{c}b {c}1\n{c}\n{c}'s {c}=\u0338"
        for c in NARROW_CHARS
    ]
    ids, offsets = encoder_with_tiny_cache(name).encode(pa.array(texts))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [token_ids(name, text) for text in texts]


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
@settings(max_examples=200, deadline=None)
@given(st.lists(WORD_STRATEGY | st.sampled_from(string.printable)).map("".join))
def test_plain_word_ids_match_full_tokenizer(name, text):
    ids, _ = encoder_with_tiny_cache(name).encode(pa.array([text]))
    assert ids.tolist() == token_ids(name, text)


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_plain_words_bypass_full_tokenizer(name):
    encoder = Encoder(Path(tokenizer_path(name)).read_text())
    text = "Größe ΟΔΟΣ añejo words"
    encoder._tokenizer = None
    assert encoder.encode(pa.array([text]))[0].tolist() == token_ids(name, text)


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
@pytest.mark.parametrize("added", ["qzq", "q#q", "é2"])
def test_matches_added_token_inside_word(name, added):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    text = f"one in{added}side, two"
    tokenizer.add_tokens([added])
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([text]))
    assert (
        ids.tolist() == tokenizer.encode(text).ids
        and tokenizer.token_to_id(added) in ids
    )


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path(COUNTING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one,two.\nthree"
    ids, _ = Encoder(config_json).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(config_json).encode(text).ids


def test_full_digest_table_finds_only_inserted_keys():
    digests = compute_digests([b"%d" % number for number in range(2_048)])
    table = DigestTable(1_024)
    for indices in np.split(np.arange(1_024), 4):
        table.put(digests[indices], indices)
    assert table.get(digests).tolist() == [*range(1_024), *[ABSENT] * 1_024]


def test_first_tier_caches_frequent_pre_tokens_and_is_reusable_on_new_texts(spark):
    path = tokenizer_path(COUNTING_TOKENIZER)
    texts = {
        seed: f"{generate_text(seed, 20)} qzqzq qzqzq qzqzq end" for seed in range(300)
    }
    table = build_token_count_table(make_documents_df(spark, texts), path, entries=16)
    expected = [len(token_ids(COUNTING_TOKENIZER, " qzqzq")), ABSENT]
    assert table.get(compute_digests([b" qzqzq", b" unseen"])).tolist() == expected
    counts_df = count_tokens(
        make_documents_df(spark, {1: "an qzqzq unseen"}), path, table
    )
    assert counts_df.collect() == [
        (1, 15, len(token_ids(COUNTING_TOKENIZER, "an qzqzq unseen")))
    ]


def test_summary_task_count_scales_with_corpus_size(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    partition_counts = []

    def record_partitions_and_store(df, label):
        partition_counts.append(df.rdd.getNumPartitions())
        return stored(df, label)

    monkeypatch.setattr(token_counts, "SPLITS_PER_SUMMARY", 2)
    monkeypatch.setattr(token_counts, "stored", record_partitions_and_store)
    texts_df = spark.range(500, numPartitions=4 * parallelism).selectExpr(
        "id || ' qzqzq end' AS text"
    )
    table = build_token_count_table(
        texts_df, tokenizer_path(COUNTING_TOKENIZER), entries=4
    )
    assert (
        partition_counts[0] == 2 * parallelism
        and table.get(compute_digests([b" qzqzq"]))[0] != ABSENT
    )


def test_edge_case_rows(odd):
    assert Counter(
        count_tokens(odd, tokenizer_path(COUNTING_TOKENIZER)).collect()
    ) == Counter(
        (doc_id, len((text or "").encode()), len(token_ids(COUNTING_TOKENIZER, text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_empty_input(odd):
    assert count_tokens(odd.limit(0), tokenizer_path(COUNTING_TOKENIZER)).isEmpty()


def test_document_token_counts_query_on_sample_data(spark, sample_dir, sample_texts):
    counts_df = queries.document_token_counts(spark, sample_dir)
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens", "over_limit") == {
        doc_id: (
            len(text.encode()),
            n_tokens := len(token_ids(COUNTING_TOKENIZER, text)),
            n_tokens > 1_024,
        )
        for doc_id, text in sample_texts.items()
    }
