"""Test that queries return the same rows when no table is small enough to broadcast."""

import pytest

from ratelake.operators import balance
from ratelake.queries import currencies, fact_table, ingestion, models, yields
from tests.support import assert_rows


@pytest.mark.parametrize(
    "query",
    [
        fact_table.run_raw_to_gold,
        ingestion.product_collisions,
        yields.spread_over_bills,
        currencies.markup_over_fixing,
        models.learn_quote_anomalies,
    ],
)
def test_results_do_not_depend_on_broadcasting(
    spark, awkward_dir, settings, monkeypatch, query
):
    expected = query(spark, awkward_dir).collect()
    assert expected
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(balance, "MAX_BROADCAST_ROWS", 0)
    assert_rows(query(spark, awkward_dir), expected)
