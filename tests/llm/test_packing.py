"""Test that sequence packing preserves tokens, leaves no gaps and improves on best-fit decreasing."""

import math
import random
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.llm import queries
from ratelake.llm.bin_search import best_fit_decreasing, improve_packing
from ratelake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from ratelake.llm.queries import TRAINING_TOKENIZER
from ratelake.llm.tokenizing import tokenizer_path
from tests.llm.brute_force import pieces, sequence_lengths
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def run_packing(documents_df, capacity, **options):
    chunks_df = chunk_documents(
        documents_df, tokenizer_path(TRAINING_TOKENIZER), 1, capacity
    )
    return pack_chunks(chunks_df, capacity, **options)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30)))
def test_local_search_preserves_items_and_never_lowers_sum_of_squared_loads(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    improved_bins = improve_packing(initial_bins, sizes, 30)
    loads_before, loads_after = (
        [sum(sizes[i] for i in items) for items in bins]
        for bins in (initial_bins, improved_bins)
    )
    assert sorted(item for items in improved_bins for item in items) == list(
        range(len(sizes))
    )
    assert max(loads_after, default=0) <= 30 and len(loads_after) <= len(loads_before)
    assert sum(load**2 for load in loads_after) >= sum(load**2 for load in loads_before)


def test_local_search_uses_fewer_bins_than_best_fit_decreasing():
    sizes = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(sizes, 10)
    assert (len(initial_bins), len(improve_packing(initial_bins, sizes, 10))) == (3, 2)
    sizes = random.Random(0).choices(range(800, 2_000), k=1_000)
    initial_bins = best_fit_decreasing(sizes, 4_096)
    assert len(improve_packing(initial_bins, sizes, 4_096)) < 0.99 * len(initial_bins)


def test_pools_are_independent_of_partitioning_and_sequences_contain_their_chunks(
    spark,
):
    texts = {seed: generate_text(seed, seed % 37) for seed in range(400)} | {
        400: "a " * 63,
        401: "a " * 64,
    }
    documents_df = make_documents_df(spark, texts)
    packed_df = run_packing(documents_df, 64, pool_pieces=100)
    rows = packed_df.collect()
    assert {row[:4]: row.ids for row in rows} == pieces(texts, 64)
    assert sorted(
        run_packing(documents_df.repartition(5), 64, pool_pieces=100).collect()
    ) == sorted(rows)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 64 and sum(lengths) > 0.95 * 64 * len(lengths)


def test_handles_edge_case_rows(odd):
    rows = run_packing(odd, 4_096).collect()
    assert sorted((row[:4], row.ids) for row in rows) == sorted(
        pieces(EDGE_CASE_TEXTS, 4_096).items()
    )
    assert max(sequence_lengths(rows)) <= 4_096


def test_handles_empty_input(odd):
    assert run_packing(odd.limit(0), 4_096).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    expected = [
        (*chunk_key, zlib.crc32(ids))
        for chunk_key, ids in pieces(sample_texts, 4_096).items()
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 4_096 and len(lengths) <= math.ceil(sum(lengths) / 4_096) + 1
