"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import make_edge_case_documents_df


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    """Sample document texts, keyed by `doc_id`."""
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFrame:
    """`EDGE_CASE_ROWS`, with extra columns whose names conflict with those the operators use."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    make_edge_case_documents_df(spark).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)
