"""Test lossless round trips and random access for grammar compression and the token store."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from ratelake.llm import queries
from ratelake.llm.grammar import compress
from ratelake.llm.queries import TRAINING_TOKENIZER
from ratelake.llm.token_store import read_documents, read_token_range, write_token_store
from ratelake.llm.tokenizing import TOKEN_ID, tokenizer_path
from tests.llm.brute_force import encode_document
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

COLUMNS = ("start", "n_tokens", "ids")


def build_expected_store(texts):
    start, documents = 0, {}
    for doc_id in sorted(texts):
        ids = encode_document(texts[doc_id])
        documents[doc_id] = (start, len(ids) // 4, ids)
        start += len(ids) // 4
    return documents


def write(documents_df, store_dir, **options):
    write_token_store(
        documents_df, str(store_dir), tokenizer_path(TRAINING_TOKENIZER), 1, **options
    )
    return str(store_dir)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1),
    st.integers(1, 40),
    st.data(),
)
def test_grammar_decodes_any_range(pattern, repeats, data):
    ids = np.array(pattern * repeats, TOKEN_ID)
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert compress(ids).decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("distinct", [1, 500, 70_000])
def test_nested_rules_compress_repetitive_input(distinct):
    ids = np.resize(np.random.default_rng(0).permutation(distinct), 420_000).astype(
        TOKEN_ID
    )
    grammar = compress(ids)
    assert len(grammar.sequence) < 100 and grammar.rule_lengths.max() > 10_000
    assert (grammar.decode(0, len(ids)) == ids).all()


def test_documents_and_ranges_are_read_across_shards_and_parts(
    spark, settings, tmp_path
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = {3 * seed - 50: generate_text(seed % 40, seed % 90) for seed in range(300)}
    path = write(make_documents_df(spark, texts), tmp_path, shard_text_bytes=3_000)
    expected = build_expected_store(texts)
    assert (
        spark.read.parquet(f"{path}/shards").filter("part > 0 AND offset > 0").count()
        > 10
    )
    assert collect_by_doc_id(read_documents(spark, path), *COLUMNS) == expected
    expected_subset = {
        doc_id: row for doc_id, row in expected.items() if 99 <= doc_id <= 160
    }
    assert (
        collect_by_doc_id(read_documents(spark, path, 99, 160), *COLUMNS)
        == expected_subset
    )
    assert read_documents(spark, path, 101, 102).isEmpty()
    range_rows = sorted(read_token_range(spark, path, 5_001, 12_345).collect())
    corpus_bytes = b"".join(ids for *_, ids in expected.values())
    assert (
        b"".join(row.ids for row in range_rows) == corpus_bytes[4 * 5_001 : 4 * 12_345]
    )


def test_token_range_read_pushes_down_shard_filter(spark, tmp_path, capsys):
    texts = {doc_id: generate_text(doc_id, 30) for doc_id in range(10)}
    path = write(make_documents_df(spark, texts), tmp_path, shard_text_bytes=1)
    start, n_tokens, ids = build_expected_store(texts)[4]
    range_df = read_token_range(spark, path, start, start + n_tokens)
    range_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(first_doc_id,4), LessThanOrEqual(first_doc_id,4)" in plan
    assert range_df.collect() == [(start, ids)]
    for empty_range in (start, start), (10**9, 10**9 + 1):
        assert read_token_range(spark, path, *empty_range).isEmpty()


def test_edge_case_rows(spark, odd, tmp_path):
    assert collect_by_doc_id(
        read_documents(spark, write(odd, tmp_path)), *COLUMNS
    ) == build_expected_store(EDGE_CASE_TEXTS)


def test_empty_input_creates_store_that_rejects_overwrite(spark, odd, tmp_path):
    assert read_documents(spark, write(odd.limit(0), tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write(odd.limit(0), tmp_path)


def test_stored_token_ids_query_on_sample_data(spark, sample_dir, sample_texts):
    assert collect_by_doc_id(
        queries.stored_token_ids(spark, sample_dir), "start", "n_tokens", "ids_crc32"
    ) == {
        doc_id: (start, n_tokens, zlib.crc32(ids))
        for doc_id, (start, n_tokens, ids) in build_expected_store(sample_texts).items()
    }
