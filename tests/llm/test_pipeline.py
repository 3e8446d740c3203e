"""Test that each stage changes only the documents it targets. The test credential is fake."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.brute_force import pieces, sequence_lengths
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    PASSAGE,
    SYLLABLES,
    replace_random_words,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    benchmark_df = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    benchmark_df.coalesce(1).write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_applies_every_stage(spark, folder):
    languages = dict(enumerate(list(SYLLABLES) * 10))
    clean_texts = {
        doc_id: generate_text(100 + doc_id, 200, lang)
        for doc_id, lang in languages.items()
    }
    dirty_texts = {
        50: "404 - 500",
        51: clean_texts[0],
        52: replace_random_words(clean_texts[3], 1, 2),
        53: f"{generate_text(53, 200)} {PASSAGE}",
        54: f"{generate_text(54, 200)} token=madeUpValue",
    }
    texts = clean_texts | dirty_texts
    rows = [
        (doc_id, text, languages.get(doc_id, "aa"), "web", len(text))
        for doc_id, text in texts.items()
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    expected = clean_texts | {54: dirty_texts[54].replace("madeUpValue", "[REDACTED]")}
    assert {row[:4]: row.ids for row in packed_rows} == pieces(expected, 4_096)
    assert max(sequence_lengths(packed_rows)) <= 4_096


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [-5, 4, 4, 5, None, 8, 2**62]),
        ("near_dedup", EDGE_CASE_TEXTS.keys() - {4}),
        ("decontamination", EDGE_CASE_TEXTS.keys() - {-5, 4}),
        ("secret_scan", [doc_id for doc_id, *_ in EDGE_CASE_ROWS]),
    ],
)
def test_stage_preserves_columns_of_edge_case_rows(spark, odd, folder, stage, kept):
    result_df = STAGES[stage](spark, odd, folder)
    assert result_df.dtypes == odd.dtypes
    output_rows = result_df.collect()
    input_rows = odd.collect()
    assert Counter(row.doc_id for row in output_rows) == Counter(kept)
    redacted = LONG_TEXT.replace("madeUpValue123", "[REDACTED]")
    changed = [(row.text, row.n_chars) for row in output_rows if row not in input_rows]
    assert changed == [(redacted, len(redacted))] * (stage == "secret_scan")


def test_packing_handles_edge_case_rows(spark, odd, folder):
    packed_rows = STAGES["packing"](spark, odd, folder).collect()
    assert {row[:4]: row.ids for row in packed_rows} == pieces(EDGE_CASE_TEXTS, 4_096)


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input(spark, odd, folder, tmp_path, stage):
    odd.limit(0).write.parquet(str(tmp_path / "none"))
    assert STAGES[stage](
        spark, spark.read.parquet(str(tmp_path / "none")), folder
    ).isEmpty()
