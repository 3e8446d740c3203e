"""Test language identification accuracy on held-out texts and rejection of ambiguous input."""

import zlib
from collections import Counter

import pytest

from ratelake.llm import language_id, queries
from ratelake.llm.corpus import read_corpus_table
from ratelake.llm.language_id import identify_language, train_dictionaries
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(seed, 80, lang))
        for lang in SYLLABLES
        for seed in range(60)
    ]
    return spark.createDataFrame(rows + rows[:1] * 500, "lang string, text string")


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(labelled, sample_texts=30, dictionary_bytes=4_096)


def run_language_id(documents_df, dictionaries):
    prediction = identify_language(documents_df.sparkSession, "text", dictionaries)
    return documents_df.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(
    labelled, dictionaries
):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert all(4_000 < len(dictionary) <= 4_096 for dictionary in dictionaries.values())
    assert train_dictionaries(labelled.repartition(5), 30, 4_096) == dictionaries


def test_prediction_uses_full_text_and_ignores_case(spark, dictionaries):
    texts = {
        1: generate_text(100, 20, "cc").upper(),
        2: f"{generate_text(101, 2_000, 'aa')} {generate_text(102, 9_000, 'bb')}",
        3: "###".join(generate_text(103, 20, "aa").split()),
    }
    predictions = collect_by_doc_id(
        run_language_id(make_documents_df(spark, texts), dictionaries),
        "lang",
        "rejected",
    )
    assert predictions == {1: ("cc", False), 2: ("bb", False), 3: ("aa", False)}


def test_rejects_ties_and_accepts_single_candidate_language(spark, dictionaries):
    documents_df = make_documents_df(spark, {1: generate_text(100, 50)})
    dictionary = dictionaries["aa"]
    assert run_language_id(
        documents_df, {"y": dictionary, "x": dictionary}
    ).collect() == [(1, "x", 0.0, True)]
    assert collect_by_doc_id(
        run_language_id(documents_df, {"x": dictionary}), "lang", "rejected"
    ) == {1: ("x", False)}


def test_raises_on_too_many_languages(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(labelled)


def test_handles_edge_case_rows(odd):
    rows = run_language_id(odd, train_dictionaries(odd)).collect()
    expected = {"und": [1, 2, 3, 5, 7], "aa": [-5, 4, 4, 5, 2**62], "bb": [None, 8]}
    assert Counter(
        (row.lang, row.doc_id) for row in rows if row.doc_id != 6
    ) == Counter((lang, doc_id) for lang, ids in expected.items() for doc_id in ids)
    assert all(
        0 <= row.score <= 1 and (row.rejected or row.lang != "und") for row in rows
    )


def test_handles_empty_input_and_dictionaries(odd):
    assert train_dictionaries(odd.limit(0)) == {}
    assert run_language_id(odd, {}).drop("doc_id").distinct().collect() == [
        ("und", 0.0, True)
    ]
    assert run_language_id(odd.limit(0), {}).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = collect_by_doc_id(
        read_corpus_table(spark, sample_dir, "documents"), "lang"
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        (row.lang_pred,) == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)
