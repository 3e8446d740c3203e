"""Test benchmark contamination detection against a brute-force n-gram search."""

import hashlib

import pyarrow.parquet as pq

from ratelake.llm import queries
from ratelake.llm.decontamination import ContaminationRule, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PASSAGE,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

COLUMNS = ("n_words", "spans", "item_ids")


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_handles_short_duplicate_and_null_benchmark_items(spark):
    words = PASSAGE.split()
    items = [
        (1, PASSAGE),
        (1, PASSAGE),
        (10, " ".join(words[5:20])),
        (2, "Solo"),
        (3, "a b"),
    ]
    items += [
        (4, "é x y z w"),
        (5, None),
        (6, "?!"),
        (None, "nobody's item"),
        (7, "la " * 20),
    ]
    texts = {
        0: " ".join(words[:12]),
        1: "-".join(words[:13]).upper(),
        2: f"{PASSAGE} gap {' '.join(words[6:19])}",
        3: "solo, A_B a",
        4: "É x y z w",
        5: "é X y z w",
        6: "nobody s item b",
        7: "la " * 12,
        8: "la " * 500,
    }
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force.contamination(
        texts, items
    )


def test_flags_contamination_at_five_percent_overlap(spark):
    texts = {
        1: f"{PASSAGE} {generate_text(9, 760)}",
        2: f"{PASSAGE} {generate_text(9, 761)}",
        3: "",
    }
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(1, PASSAGE)])
    )
    assert collect_by_doc_id(result_df, "n_hit", "contaminated") == {
        1: (40, True),
        2: (40, False),
        3: (0, False),
    }


def test_partial_containment_increases_prefix_length(spark):
    words = PASSAGE.split()[:13]
    texts = {
        pos: " ".join([*words[:pos], "other", *words[pos + 1 :]]) for pos in range(13)
    }
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words))])
    rule = ContaminationRule(containment_percent=80)
    result_df = find_contamination(make_documents_df(spark, texts), benchmark_df, rule)
    assert collect_by_doc_id(result_df.filter("contaminated")).keys() == {0, 1, 11, 12}


def test_handles_edge_case_rows(spark, odd):
    items = [(1, PASSAGE), (2, "12345")]
    result_df = find_contamination(
        odd, make_benchmark_df(spark, items).selectExpr("*", "0 AS doc_id")
    )
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force.contamination(
        EDGE_CASE_TEXTS, items
    )


def test_handles_empty_corpus_or_benchmark(spark, odd):
    assert find_contamination(
        odd.limit(0), make_benchmark_df(spark, [(1, PASSAGE)])
    ).isEmpty()
    result_df = find_contamination(odd, make_benchmark_df(spark, []))
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force.contamination(
        EDGE_CASE_TEXTS, []
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    items = zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    expected = {}
    for doc_id, (n_words, spans, item_ids) in brute_force.contamination(
        sample_texts, items
    ).items():
        n_matched = sum(end - start for start, end in spans)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[doc_id] = (
            n_words,
            n_matched,
            len(item_ids),
            digest,
            n_matched > 0 and 20 * n_matched >= n_words,
        )
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == expected
