"""Test that approximate profiles match exact results within their stated error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest

from ratelake.plans.profile import hot_keys
from ratelake.queries import fact_table
from ratelake.queries.fact_table_sql import VALID_SILVER
from ratelake.sources.tables import read_table
from tests.support import assert_rows, run_sql


@pytest.fixture(scope="module")
def valid(data_dir):
    return run_sql(data_dir, VALID_SILVER)


def key_of(row: dict) -> tuple:
    return row["date"], row["entity_id"], row["product_id"]


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, valid):
    groups = defaultdict(list)
    for row in valid:
        bisect.insort(
            groups[row["product_id"], row["date"].replace(day=1)], row["rate"]
        )
    profile = fact_table.approx_rate_quantiles(spark, data_dir).collect()
    assert len(profile) == len(groups)
    for row in profile:
        rates = groups[row.product_id, row.month]
        assert (row.n, row.min_rate, row.max_rate) == (len(rates), rates[0], rates[-1])
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            ranks = [rank for rank, rate in enumerate(rates, 1) if rate == estimate]
            assert (
                min(abs(rank - quantile * row.n) for rank in ranks) <= 0.01 * row.n + 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir, valid):
    keys_by_period = defaultdict(list)
    for row in valid:
        for period in (row["dt"], row["dt"][:7], "all"):
            keys_by_period[period].append(key_of(row))
    profile = fact_table.approx_distinct_keys(spark, data_dir).collect()
    assert len(profile) == len(keys_by_period)
    for row in profile:
        keys = keys_by_period[row.period]
        assert row.records == len(keys)
        assert row.business_keys == pytest.approx(len(set(keys)), rel=0.05, abs=2)
        assert row.entities == pytest.approx(
            len({key[1] for key in keys}), rel=0.05, abs=2
        )


@pytest.mark.parametrize("share", [0.002, 0.03, 0.9])
def test_hot_keys_are_exact(spark, data_dir, valid, share):
    counts = Counter(map(key_of, valid))
    expected = [
        (*key, n, len(valid)) for key, n in counts.items() if n >= share * len(valid)
    ]
    assert_rows(hot_keys(read_table(spark, data_dir, "silver_rates"), share), expected)
