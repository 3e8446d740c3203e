"""Test near-duplicate components against a brute-force all-pairs comparison."""

import pytest

from ratelake.llm import near_duplicates, queries
from ratelake.llm.minhash import Similarity
from ratelake.llm.near_duplicates import find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)

COLUMNS = ("n_shingles", "component_id")


def test_min_matches_depends_on_miss_rate_and_similarity_threshold():
    assert Similarity().min_matches == 36
    assert (
        Similarity(miss_rate=1e-9).min_matches
        < 36
        < Similarity(min_percent=90).min_matches
    )
    assert Similarity(min_percent=100).min_matches == 64


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    texts = dict(
        enumerate(map(" ".join, [words_a, words_a[:84], words_b, words_b[:83]]))
    )
    texts |= {4: "Two  WORDS", 5: "two\nwords", 6: "two", 7: "É", 8: "é"}
    components = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts)), "component_id"
    )
    assert [components[doc_id][0] for doc_id in range(9)] == [0, 0, 2, 3, 4, 4, 6, 7, 8]


@pytest.mark.parametrize("cheap_pairs", [0, 10**6])
def test_matches_brute_force_on_dense_clusters_chains_and_boilerplate(
    spark, monkeypatch, cheap_pairs
):
    monkeypatch.setattr(near_duplicates, "CHEAP_PAIRS_PER_POSTING", cheap_pairs)
    monkeypatch.setattr(near_duplicates, "TILE_SIDE_VALUES", 5_000)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 200)
    chain_words = generate_text(1, 700).split()
    boilerplate = generate_text(2, 100)
    cluster_texts = [
        replace_random_words(generate_text(3, 150), seed, 1 + seed % 5)
        for seed in range(200)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 600, 9)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(100 + seed, 5 + seed % 60)}"
        for seed in range(180)
    ]
    edited_copies = [
        replace_random_words(text, seed, 1)
        for seed, text in enumerate(boilerplate_texts[::7], 1_000)
    ]
    texts = dict(
        enumerate(
            cluster_texts
            + chain_texts
            + boilerplate_texts
            + edited_copies
            + [cluster_texts[4]] * 100
        )
    )
    result_df = find_near_duplicates(make_documents_df(spark, texts))
    assert collect_by_doc_id(
        result_df, *COLUMNS
    ) == brute_force.find_duplicate_components(texts, 5)


def test_handles_edge_case_rows(odd):
    assert collect_by_doc_id(
        find_near_duplicates(odd), *COLUMNS
    ) == brute_force.find_duplicate_components(EDGE_CASE_TEXTS, 5)


def test_handles_empty_input(odd):
    assert find_near_duplicates(odd.limit(0)).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    result_df = queries.near_duplicate_components(spark, sample_dir)
    assert collect_by_doc_id(result_df, *COLUMNS, "kept") == {
        doc_id: (n_shingles, component_id, component_id == doc_id)
        for doc_id, (n_shingles, component_id) in brute_force.find_duplicate_components(
            sample_texts, 4
        ).items()
    }
