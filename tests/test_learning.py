"""Test model accuracy on held-out data and guard against lookahead leakage."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace

from ratelake.learning import forecast, product_suggestions, sharded_regression
from ratelake.learning.pricing_styles import cluster_institutions
from ratelake.learning.product_suggestions import suggest_products
from ratelake.learning.quote_anomalies import find_quote_anomalies
from ratelake.learning.selector_repairs import propose_selector_repairs
from ratelake.plans.extract import explode_rows, extract_pages
from ratelake.plans.layouts import PAGE_LAYOUTS, ROW_FIELDS
from ratelake.queries import models
from ratelake.queries.models_sql import PRICING_PROFILES, RATES_TO_FORECAST
from ratelake.sources.tables import read_table, read_tables
from tests import markup
from tests.support import (
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    make_bank_quote,
    make_bronze_file,
    day,
    make_df,
    make_page,
    pair_quote,
)


def test_forecasts_cover_every_testable_rate(spark, data_dir):
    forecasts = models.forecast_weekly_rates(spark, data_dir)
    assert_matches_sql(forecasts.drop("predicted_rate"), data_dir, RATES_TO_FORECAST)
    assert all(0 < row.predicted_rate < 200 for row in forecasts.collect())


def test_forecasts_outperform_naive_baseline(spark, sample_dir):
    errors = models.forecast_weekly_rates(spark, sample_dir).selectExpr(
        "avg(abs(rate - predicted_rate))", "avg(abs(rate - last_rate))"
    )
    model_mae, naive_mae = errors.first()
    assert model_mae < naive_mae


def test_backtest_matches_forecast_from_pre_cutoff_data(spark, sample_dir):
    gold, rules = read_tables(spark, sample_dir, "gold_rates", "product_rules")
    cutoff = date(2025, 5, 23)
    forecast_df = forecast.forecast_next_week(gold.filter(gold.date < cutoff), rules)
    backtest_df = forecast.backtest_forecast(gold, rules, cutoff).filter(
        "date < '2025-05-30'"
    )
    assert forecast_df.agg(F.min("date"), F.max("date")).first() == (
        cutoff,
        date(2025, 5, 29),
    )
    join_keys = ["entity_id", "product_id", "date"]
    week_ahead_df = (
        forecast_df.filter("age_days = 7")
        .drop("age_days")
        .join(backtest_df, join_keys, "left_semi")
    )
    assert not week_ahead_df.isEmpty()
    assert_rows(week_ahead_df, backtest_df.join(week_ahead_df, join_keys, "left_semi"))


def make_fact_row(day_offset, entity_id, product_id, rate):
    return {
        "date": day(day_offset),
        "entity_id": entity_id,
        "product_id": product_id,
        "rate": rate,
    }


def test_forecasts_seven_days_per_product_despite_gaps_and_later_bills(
    spark, awkward_dir
):
    facts = [
        make_fact_row(0, 2, 1, 5.0),
        make_fact_row(38, 2, 9, 6.0),
        make_fact_row(40, 2, 9, 7.0),
        make_fact_row(60, 1, 26, 8.0),
    ]
    rules = read_table(spark, awkward_dir, "product_rules")
    assert_rows(
        forecast.forecast_next_week(make_df(spark, "gold_rates", facts), rules),
        [
            (2, product, day(offset), rate, offset - last_seen, rate)
            for product, last_seen, rate in [(1, 0, 5.0), (9, 40, 7.0)]
            for offset in range(41, 48)
        ],
    )


def test_forecast_anchor_decays_from_market_rate_to_product_rate(spark, awkward_dir):
    rates_by_entity = {1: 6.0, 2: 8.0, 3: 8.0}
    facts = [
        make_fact_row(n, entity, 1, rate)
        for n in range(6)
        for entity, rate in rates_by_entity.items()
    ]
    rules = read_table(spark, awkward_dir, "product_rules")
    features = forecast.build_forecast_features(
        make_df(spark, "gold_rates", facts), rules, memory_days=5
    )
    gaps = [
        row.gap for row in features.filter("entity_id = 1").orderBy("date").collect()
    ]
    assert gaps == pytest.approx(
        [2 * forecast.MARKET_DECAY**n for n in (0, 1, 2, 3, 4, 4)]
    )


def test_pricing_profiles_are_lower_medians(spark, data_dir):
    result = models.cluster_institutions(spark, data_dir)
    assert_matches_sql(result.drop("cluster"), data_dir, PRICING_PROFILES)


def run_clustering(spark, awkward_dir, profiles):
    facts = [
        {"date": day(0), "entity_id": entity, "product_id": product, "rate": rate}
        for entity, (base, premium) in enumerate(profiles)
        for product, rate in [(1, base), (9, base + premium)]
    ]
    rules = read_table(spark, awkward_dir, "product_rules")
    result = cluster_institutions(make_df(spark, "gold_rates", facts), rules)
    return result.orderBy("base_rate", "entity_id").collect()


def test_clusters_converge_with_lower_inertia_than_quantile_bins(spark, awkward_dir):
    rng = random.Random(8)
    profiles = [
        (round(rng.gauss(9, 1), 1), rng.choice([0, 3]) + rng.random())
        for _ in range(402)
    ]
    rows = run_clustering(spark, awkward_dir, profiles)
    points = np.array([(row.base_rate, row.term_premium) for row in rows])
    labels = np.array([row.cluster for row in rows])
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 4)
    )
    assert (nearest == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() < baseline_inertia / 2


@pytest.mark.parametrize(("entities", "clusters"), [(0, 0), (1, 1), (9, 1)])
def test_identical_profiles_share_a_cluster(spark, awkward_dir, entities, clusters):
    rows = run_clustering(spark, awkward_dir, [(7.1, 0.3)] * entities)
    assert (len(rows), len({row.cluster for row in rows})) == (entities, clusters)


def test_suggestions_match_rules_on_held_out_files(spark, sample_dir):
    suggestions = models.learn_product_suggestions(spark, sample_dir).collect()
    matched = [row for row in suggestions if row.rule_product_id is not None]
    correct = [
        row for row in matched if row.predicted_product_id == row.rule_product_id
    ]
    assert sum(row.later_records for row in correct) > 0.97 * sum(
        r.later_records for r in matched
    )
    assert all(0 <= row.confidence <= 1 for row in suggestions)


@pytest.mark.parametrize(
    ("known", "expected"),
    [
        (
            ["Sin plazo", "90 días"],
            {"sinplaso": 21, "meta ９１ dias": 23, "cuenta": None},
        ),
        (["Sin plazo"], {"90 días": 21, "cuenta": None}),
        ([], {"90 días": None}),
    ],
)
def test_suggestions_train_only_on_pre_cutoff_files(
    spark, awkward_dir, known, expected
):
    files = [
        make_bronze_file(1, "cobre", *known),
        make_bronze_file(24, "cobre", "Sinplaso", "Meta ９１ dias", "90 días"),
        make_bronze_file(25, "alfa", "Cuenta"),
    ]
    lookups = read_tables(spark, awkward_dir, "institutions", "product_rules")
    suggestions = suggest_products(
        make_df(spark, "bronze_files", files), *lookups, day(1)
    ).collect()
    assert (
        expected.items()
        <= {row.name: row.predicted_product_id for row in suggestions}.items()
    )
    assert all(
        (row.confidence is None) == (row.predicted_product_id is None)
        for row in suggestions
    )


def test_rare_token_determines_prediction_in_large_vocabulary(spark, awkward_dir):
    common_names = [
        f"{term} {90_000 + n}" for n in range(5_000) for term in ("Sin plazo", "90")
    ]
    files = [
        make_bronze_file(1, "cobre", *common_names, "Sin plazo xq", "90 zj"),
        make_bronze_file(24, "cobre", "xq", "zj"),
    ]
    lookups = read_tables(spark, awkward_dir, "institutions", "product_rules")
    suggestions = suggest_products(
        make_df(spark, "bronze_files", files), *lookups, day(1)
    )
    unmatched = suggestions.filter("rule_product_id IS NULL").select(
        "name", "predicted_product_id"
    )
    assert_rows(unmatched, [("xq", 21), ("zj", 23)])


def test_sharded_model_matches_broadcast_model(spark, sample_dir, monkeypatch):
    def collect_suggestions():
        return sorted(models.learn_product_suggestions(spark, sample_dir).collect())

    expected = collect_suggestions()
    monkeypatch.delattr(product_suggestions, "LogisticRegression")
    monkeypatch.setattr(product_suggestions, "MAX_BROADCAST_COEFFICIENTS", 0)
    monkeypatch.setattr(sharded_regression, "SHARD_COEFFICIENTS", 100_000)
    actual = collect_suggestions()
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    confidences = [row.confidence for row in expected]
    assert [row.confidence for row in actual] == pytest.approx(confidences, abs=1e-6)


def test_flags_decimal_shifts_but_not_stable_quotes_at_any_history_length(
    spark, awkward_dir
):
    market_quotes = [
        make_bank_quote(n, source=f"usual{k}", venta=17.1)
        for n in range(20)
        for k in range(30)
    ]
    stable_quotes = [
        make_bank_quote(n, source=f"wide{size}")
        for size in range(2, 13)
        for n in range(size)
    ]
    decimal_shift_quotes = [
        make_bank_quote(
            n, source=f"slip{size}", compra=17.0 * factor, venta=17.1 * factor
        )
        for size in range(2, 13)
        for n, factor in enumerate([100, *[1] * size])
    ]
    anomalies = find_quote_anomalies(
        make_df(
            spark, "bank_quotes", market_quotes + stable_quotes + decimal_shift_quotes
        ),
        make_df(spark, "pair_quotes", []),
        read_table(spark, awkward_dir, "currency_labels"),
    )
    assert_rows(
        anomalies.select("source", "fetched_at"),
        [(f"slip{n}", timestamp_at(0)) for n in range(2, 13)],
    )


def test_flags_injected_quote_errors_but_not_normal_source_pricing(spark, awkward_dir):
    # Synthetic errors, expressed as multipliers on the buy and sell prices.
    errors = {
        ("narrow", 40): ("shifted_decimal", 100, 100),
        ("narrow", 80): ("unusual_spread", 1, 1.03),
        ("wide", 120): ("unusual_spread", 1.04, 0.96),
        ("dear", 160): ("off_market", 0.95, 0.95),
    }
    pricing_profiles = {
        "narrow": (1.0, 0.005),
        "wide": (1.0, 0.05),
        "dear": (1.05, 0.01),
    }
    rng = random.Random(9)
    quotes = [make_bank_quote(0, compra=math.nan)]
    pairs = []
    for hour in range(0, 240, 4):
        market_rate = 18 * 1.02 ** (hour // 24)
        pairs.append(pair_quote(hour, market_rate))
        for source, (level, margin) in pricing_profiles.items():
            mid = market_rate * level * rng.gauss(1, 0.002)
            _, buy_factor, sell_factor = errors.get((source, hour), (None, 1, 1))
            prices = {
                "compra": mid * (1 - margin) * buy_factor,
                "venta": mid * (1 + margin) * sell_factor,
            }
            quotes.append(make_bank_quote(hour, source=source, **prices))
    quotes.append(make_bank_quote(3, source="new", compra=17.8, venta=18.2))
    anomalies = find_quote_anomalies(
        make_df(spark, "bank_quotes", quotes * 2),
        make_df(spark, "pair_quotes", pairs),
        read_table(spark, awkward_dir, "currency_labels"),
    )
    expected = [
        (source, timestamp_at(hour), reason)
        for (source, hour), (reason, *_) in errors.items()
    ]
    assert_rows(anomalies.select("source", "fetched_at", "reason"), expected)


# Synthetic markup changes that simulate site redesigns.
MARKUP_REPLACEMENTS = {
    "long-detail": "plan-column",
    "MobileYieldBox__StyledRowTitle": "OfferName",
    "md:w-3/4": "lg:w-2/3",
    "ndivisa": "data-fx",
    "c-lightergray": "rates-grid",
    "rateLabel": "midRate",
}


def test_repairs_recover_rows_from_redesigned_sample_pages(spark, sample_dir):
    pages = read_table(spark, sample_dir, "page_snapshots")
    is_held_out = pages.modified_at >= timestamp_at(24 * 103)
    extracted = extract_pages(pages, PAGE_LAYOUTS)
    training_pages = extracted.filter(
        col("modified_at") < timestamp_at(24 * 103)
    ).filter("status = 200")
    held_out = pages.filter(is_held_out).join(training_pages, "source", "left_semi")
    body = col("body")
    for old, new in MARKUP_REPLACEMENTS.items():
        body = replace(body, lit(old), lit(new))
    redesigned = pages.filter(~is_held_out).unionByName(
        held_out.withColumn("body", body)
    )

    columns = ["doc_id", "row_seq", *ROW_FIELDS]
    expected = set(
        explode_rows(extract_pages(held_out, PAGE_LAYOUTS)).select(*columns).collect()
    )
    recovered = set(propose_selector_repairs(redesigned).select(*columns).collect())
    evaluated = {
        row
        for row in recovered
        if row.doc_id in {expected_row.doc_id for expected_row in expected}
    }
    assert len(expected) > 500
    assert len(evaluated & expected) >= 0.95 * len(expected)
    assert len(evaluated & expected) >= 0.98 * len(evaluated)


def test_repairs_require_earlier_valid_page_and_recoverable_rows(spark):
    valid_html = markup.term_row("Sin plazo", "5%") + markup.term_row("90 días", "7%")
    redesigned_html = valid_html.replace("border-b", "underline").replace("7%", "70%")
    bodies = [
        redesigned_html,
        valid_html,
        redesigned_html,
        "<h1 class=error>Acceso denegado</h1>",
        None,
    ]
    pages = make_df(
        spark, "page_snapshots", [make_page(n, body) for n, body in enumerate(bodies)]
    )
    assert_rows(
        propose_selector_repairs(pages).selectExpr(
            "doc_id", "repairs.part", "rate", "learned_from", "agrees"
        ),
        [(2, ["lines"], 5.0, 1, True), (2, ["lines"], 70.0, 1, False)],
    )


def test_repairs_reject_selectors_matching_other_elements_on_valid_pages(spark):
    rate_button = markup.pair_button("1 USD = 18.4 MXN")
    fee_button = markup.pair_button("1 USD = 0.01 USD").replace("rateLabel", "feeLabel")
    bodies = [
        fee_button + rate_button,
        fee_button,
        fee_button + rate_button.replace("rateLabel", "midRate"),
    ]
    pages = [make_page(n, body, layout="pair_quote") for n, body in enumerate(bodies)]
    recovered = propose_selector_repairs(make_df(spark, "page_snapshots", pages))
    expected = [(2, ['button[aria-describedby="midRate"]'], 18.4)]
    assert_rows(recovered.select("doc_id", "repairs.selector", "rate"), expected)


def test_repairs_learn_from_all_prior_valid_pages_and_compare_with_latest(spark):
    def make_rate_button(value):
        return markup.pair_button(f"1 USD = {value} MXN")

    fee_button = markup.pair_button("1 USD = 0.01 USD").replace("rateLabel", "feeLabel")
    # Only the second page of the first day distinguishes the fee element from the rate element.
    bodies = {
        0: make_rate_button(5),
        1: fee_button + make_rate_button(5),
        **{24 * days: make_rate_button(5) for days in range(1, 10)},
    }
    bodies |= {
        217: make_rate_button(9),
        218: fee_button,
        219: make_rate_button(9).replace("rateLabel", "midRate"),
        220: make_rate_button(1),
    }
    pages = [
        make_page(hours, body, layout="pair_quote") for hours, body in bodies.items()
    ]
    recovered = propose_selector_repairs(make_df(spark, "page_snapshots", pages))
    actual = recovered.select("doc_id", "learned_from", "last_value", "agrees")
    assert_rows(actual, [(219, 217, 9.0, True)])
