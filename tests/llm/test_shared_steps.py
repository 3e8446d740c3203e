"""Test Bloom filter joins, document ID deduplication and query plan constraints."""

import re

import pyarrow as pa
import pytest

from ratelake.llm import decontamination, quality, queries, queries_sql, ragged, sieve
from ratelake.llm.corpus import deduplicate_documents
from ratelake.llm.sharing import stored
from ratelake.llm.sieve import BloomFilter, sparse_join
from tests.support import assert_matches_sql, assert_rows


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_sparse_join_matches_regular_join(spark, how):
    left_df = spark.range(500).selectExpr(
        "int(nullif(id % 400, 7)) AS key", "id slot", "id bits"
    )
    lookup_df = spark.range(0, 900, 9).selectExpr("id AS key", "-id AS value")
    assert_rows(
        sparse_join(left_df, lookup_df, "key", how), left_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_sparse_join_scans_once_above_bloom_filter_key_limit(
    spark, monkeypatch, capsys, how
):
    left_df = spark.range(500).selectExpr("-id AS text", "nullif(id % 400, 7) AS key")
    lookup_df = spark.range(0, 900, 9).selectExpr("id AS key", "-id AS value")
    bloom_join_df = sparse_join(left_df, lookup_df, "key", how)
    monkeypatch.setattr(sieve, "MAX_USEFUL_KEYS", 99)
    fallback_join_df = sparse_join(left_df, lookup_df, "key", how)
    fallback_join_df.explain()
    assert capsys.readouterr().out.count("Range (0, 500") == 1
    assert fallback_join_df.columns == bloom_join_df.columns
    assert_rows(fallback_join_df, bloom_join_df)


@pytest.mark.parametrize(("slots", "most_passing"), [(1, 20_000), (1 << 10, 1_020)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, slots, most_passing):
    candidates_df = BloomFilter(spark.range(1_000), "id", slots).passing(
        spark.range(20_000)
    )
    assert (
        candidates_df.where("id < 1000").count() == 1_000
        and candidates_df.count() <= most_passing
    )


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "same", lang) for lang in ("aa", "bb", None)] + [
        (1, "less", "zz"),
        (2, None, None),
    ]
    forward_df, reversed_df = (
        deduplicate_documents(
            spark.createDataFrame(ordered_rows, "doc_id int, text string, lang string")
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert_rows(forward_df, reversed_df)
    assert_rows(forward_df.drop("lang"), [(1, "same"), (2, None)])


def test_text_blocks_are_bounded_and_preserve_all_rows_in_order():
    texts = ["abc", None, "", "x" * 25, "de", "fghi", "jklm", None]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=3)
    blocks = [
        block["text"].to_pylist() for block in ragged.iter_text_blocks(batches, 10)
    ]
    assert blocks == [texts[:4], texts[4:7], texts[7:]]


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.url_verdicts]
)
def test_query_matches_sql(spark, sample_dir, query):
    sql = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.quality_verdicts]
)
def test_plans_avoid_python_udfs_cross_joins_and_repeated_tokenization(
    spark, sample_dir, monkeypatch, capsys, query
):
    def check_plan_and_store(df, label):
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan), label
        assert "documents" not in plan or plan.count("regexp_extract_all") <= 1, label
        return stored(df, label)

    for module in decontamination, quality, queries:
        monkeypatch.setattr(module, "stored", check_plan_and_store)
    check_plan_and_store(query(spark, sample_dir), "result")
