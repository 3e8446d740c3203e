"""Test that text statistics are exact and the decision list recovers the labeling rules."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from ratelake.llm import queries
from ratelake.llm.corpus import read_corpus_table
from ratelake.llm.decision_list import DecisionList, learn_decision_list
from ratelake.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_document_statistics,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
KEEP_ALL = DecisionList((), True)


def test_counts_and_base_rules_at_boundary_values(spark):
    repeated_phrase = generate_text(1, 9)
    texts = {
        1: generate_text(2, 19),
        2: generate_text(2, 20),
        3: f"{repeated_phrase} {generate_text(3, 42)} {repeated_phrase}",
        4: f"{repeated_phrase} {generate_text(3, 41)} {repeated_phrase}",
        5: "a " * 8,
        6: "a " * 9,
        7: "x\n \nx\n \nx \n\n<#|>\x0b🙂 \n",
    }
    verdicts_df = apply_quality_rules(
        compute_document_statistics(make_documents_df(spark, texts)), KEEP_ALL
    )
    assert collect_by_doc_id(verdicts_df, *COUNTS, "kept") == {
        doc_id: (*brute_force.compute_text_counts(text), doc_id in (2, 3))
        for doc_id, text in texts.items()
    }


def test_learns_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    a, b, c, noise = rng.random((4, 8_000))
    labels = ~(((a > 0.7) & (b <= 0.4)) | (c > 0.9))
    train = slice(6_000)
    rules = learn_decision_list(
        {"a": a[train], "b": b[train], "c": c[train]}, (labels ^ (noise < 0.03))[train]
    )
    assert len(rules.rules) <= 5
    held_out_rows = list(zip(a.tolist(), b.tolist(), c.tolist(), labels.tolist()))[
        6_000:
    ]
    held_out_df = spark.createDataFrame(
        held_out_rows, "a double, b double, c double, good boolean"
    )
    prediction = rules.verdict({name: col(name) for name in "abc"})
    assert held_out_df.filter(prediction != col("good")).count() <= 20


def test_constant_features_fall_back_to_majority_class():
    labels = np.array([False] * 9 + [True] * 3)
    assert learn_decision_list({"a": np.ones(12)}, labels) == DecisionList((), False)


def test_held_out_accuracy_with_limited_training_examples(spark, sample_dir):
    stats_df = compute_document_statistics(
        read_corpus_table(spark, sample_dir, "documents")
    )
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rules = learn_quality_rules(
        stats_df, labels_df.filter("doc_id % 3 != 0"), max_examples=220
    )
    verdicts_df = apply_quality_rules(stats_df, rules).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    is_correct = [
        row.kept == row.quality
        for row in verdicts_df.filter("NOT base_failed").collect()
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_edge_case_rows(spark, odd):
    label_rows = [(4, 1), (4, 1), (5, 0), (5, 1), (8, None), (None, 0)]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    stats_df = compute_document_statistics(odd)
    assert (
        learn_quality_rules(stats_df, labels_df.withColumn("n_words", lit(0)))
        == KEEP_ALL
    )
    assert Counter(stats_df.select("doc_id", *COUNTS).collect()) == Counter(
        (doc_id, *brute_force.compute_text_counts(text))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_empty_input(spark, odd):
    stats_df = compute_document_statistics(odd.limit(0))
    rules = learn_quality_rules(
        stats_df, spark.createDataFrame([], "doc_id bigint, quality int")
    )
    assert rules == KEEP_ALL and apply_quality_rules(stats_df, rules).isEmpty()


def test_quality_verdicts_query_on_sample_data(spark, sample_dir, sample_texts):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    counts_by_doc = {
        doc_id: brute_force.compute_text_counts(text)
        for doc_id, text in sample_texts.items()
    }
    assert collect_by_doc_id(verdicts_df, *COUNTS, "base_failed") == {
        doc_id: (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        for doc_id, counts in counts_by_doc.items()
    }
    assert verdicts_df.filter("kept = (base_failed OR rule IS NOT NULL)").isEmpty()
