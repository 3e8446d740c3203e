"""Test repeated span removal against a brute-force sliding-window search."""

import hashlib
import random

import numpy as np
import pytest

from ratelake.llm import queries
from ratelake.llm.repeated_spans import remove_repeats
from ratelake.llm.suffix_sort import FIRST_BASE, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

COLUMNS = ("n_bytes", "removed", "kept")


@pytest.mark.parametrize("base", [FIRST_BASE, 0, 1])
def test_suffixes_are_sorted_within_groups_even_if_hashes_collide(base):
    suffixes = np.random.default_rng(0).integers(0, 2, (300, 9), dtype=np.uint8)
    bounds = np.array([0, 1, 3, 40, 300])
    order, common_prefix_lengths = sort_suffixes(suffixes, bounds, base)
    group_ids = np.searchsorted(bounds, np.arange(300), "right")
    assert order.tolist() == sorted(
        range(300), key=lambda i: (group_ids[i], suffixes[i].tobytes())
    )
    expected = np.cumprod(suffixes[order] == suffixes[np.roll(order, 1)], axis=1).sum(
        axis=1
    )
    expected[bounds[:-1]] = -1
    assert common_prefix_lengths.tolist() == expected.tolist()


def test_repeat_must_span_100_bytes_without_crossing_documents(spark):
    text = generate_text(1, 60)
    texts = {
        1: text,
        2: f"#{text[:99]}#",
        3: f"%{text[5:105]}%",
        4: text[:60],
        5: text[60:120],
    }
    texts |= {6: "x" * 100, 7: "y" * 101, 8: "é" * 5_000}
    removed_by_doc = collect_by_doc_id(
        remove_repeats(make_documents_df(spark, texts)), "removed"
    )
    assert {doc_id: spans for doc_id, (spans,) in removed_by_doc.items() if spans} == {
        3: [(1, 101)],
        7: [(1, 101)],
        8: [(2, 10_000)],
    }


@pytest.mark.parametrize(("min_bytes", "chunk_rows"), [(100, 16), (12, 50), (1, 1_000)])
def test_groups_split_across_chunks_and_tasks_match_brute_force(
    spark, settings, min_bytes, chunk_rows
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(min_bytes)
    line = generate_text(2, 14)[:93]

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(30)))

    texts = {
        doc_id: f"{generate_noise()}{line}{generate_noise()}" * rng.randint(1, 2)
        for doc_id in range(150)
    }
    result_df = remove_repeats(make_documents_df(spark, texts), min_bytes, chunk_rows)
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force.remove_repeated_spans(
        texts, min_bytes
    )


def test_edge_case_rows(odd):
    assert collect_by_doc_id(
        remove_repeats(odd), *COLUMNS
    ) == brute_force.remove_repeated_spans(EDGE_CASE_TEXTS, 100)


def test_empty_input(odd):
    assert remove_repeats(odd.limit(0)).isEmpty()


def test_repeated_passages_query_on_sample_data(spark, sample_dir, sample_texts):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in brute_force.remove_repeated_spans(
            sample_texts, 100
        ).items()
    }
    result_df = queries.repeated_passages(spark, sample_dir)
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
