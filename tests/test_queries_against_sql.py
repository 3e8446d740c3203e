"""Test every query that has a DuckDB reference statement against that statement's results."""

import pytest

from ratelake.queries import (
    currencies,
    currencies_sql,
    fact_table,
    fact_table_sql,
    ingestion,
    ingestion_sql,
    models,
    models_sql,
    yields,
    yields_sql,
)
from tests.support import assert_matches_sql

MODULES = {
    fact_table: fact_table_sql,
    ingestion: ingestion_sql,
    yields: yields_sql,
    currencies: currencies_sql,
    models: models_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in MODULES.items()
    for name, query in vars(query_module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
