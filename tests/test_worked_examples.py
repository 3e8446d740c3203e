"""Test report output against manually calculated results."""

import pytest

from ratelake.plans.market import premium_tier_uplift, term_inversions
from ratelake.plans.series import mirror_disagreements
from tests import awkward_tables, markup
from tests.support import assert_rows, timestamp_at, day, make_df


@pytest.fixture
def offers(spark):
    """Return the gold rates and product rules DataFrames.

    Products 1, 5 and 9 are standard tier with terms of 0, 7 and 90 days.
    Products 2 and 6 are premium tier with terms of 0 and 7 days.
    """
    daily_rates = [
        {1: 5.0, 5: 5.0, 9: 4.0, 2: 9.0, 6: 8.0},
        {1: 5.0, 5: 6.0, 9: 7.0, 2: 5.0},
        {1: 5.0, 2: 7.0, 6: 7.0},
    ]
    facts = [
        {"date": day(offset), "entity_id": 2, "product_id": product_id, "rate": rate}
        for offset, rates_by_product in enumerate(daily_rates)
        for product_id, rate in rates_by_product.items()
    ]
    rules = awkward_tables.product_rules()
    return make_df(spark, "gold_rates", facts), make_df(spark, "product_rules", rules)


def test_terms_are_compared_within_each_tier(offers):
    expected = [
        (day(0), 2, "standard", 90, 4.0, 0, 5.0),
        (day(0), 2, "premium", 7, 8.0, 0, 9.0),
    ]
    assert_rows(term_inversions(*offers), expected)


def test_uplift_counts_only_days_with_both_tiers(offers):
    expected = [(2, 0, day(0), 3, 2.0, 1), (2, 7, day(0), 1, 3.0, 0)]
    assert_rows(premium_tier_uplift(*offers), expected)


def test_reports_mirror_that_missed_a_revision(spark):
    source_values = [
        ("a", "7.1"),
        ("b", "7.1"),
        ("c", "7.1"),
        ("a", "7.2"),
        ("b", "7.2"),
    ]
    payloads = [
        {
            "payload_id": payload_id,
            "source": source,
            "fetched_at": timestamp_at(payload_id),
            "body": markup.series_response(("SF1", [("1/6/2025", value)])),
        }
        for payload_id, (source, value) in enumerate(source_values)
    ]
    disagreements_df = mirror_disagreements(make_df(spark, "series_payloads", payloads))
    assert_rows(
        disagreements_df, [("c", "SF1", day(0), 7.1, timestamp_at(2), 7.2, 2, 3)]
    )
