"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql.functions import lit

from ratelake.operators.days import filter_by_utc_dates
from ratelake.plans import (
    conform,
    conversions,
    extract,
    facts,
    market,
    pairs,
    quotes,
    series,
)
from ratelake.plans.drift import layout_drift, page_slices
from ratelake.plans.layouts import PAGE_LAYOUTS, YIELD_LAYOUTS
from ratelake.sources.lake import read_silver
from ratelake.sources.tables import read_table, read_tables
from tests.brute_force import pages as pages_by_hand
from tests.support import assert_rows, timestamp_at, make_df, make_page


@pytest.fixture
def plan(spark, sample_dir, settings, capsys):
    """Return a helper that captures plans, with auto-broadcast off to simulate large tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.maxMetadataStringLength", "1000")

    def explain(transform, *tables):
        transform(*read_tables(spark, sample_dir, *tables)).explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_build_facts_uses_one_pre_aggregated_shuffle_and_no_python_udfs(plan):
    plan_text = plan(facts.build_facts, "silver_rates")
    assert plan_text.count("Exchange") == 1
    assert "partial_max" in plan_text
    assert "GreaterThan(rate,0.0), LessThan(rate,200.0)" in plan_text
    assert not re.search("Python|Arrow", plan_text)


def test_reading_one_day_prunes_partitions(spark, lake, awkward_dir, plan):
    silver_df = read_table(spark, awkward_dir, "silver_rates")
    lake.silver.append(silver_df.withColumn("row_seq", lit(0)))
    plan_text = plan(
        lambda: read_silver(spark, lake.silver.path).filter(
            "snapshot_date = '2025-06-01'"
        )
    )
    assert re.search(r"PartitionFilters: \[.*snapshot_date = 2025-06-01", plan_text)


def test_date_filters_are_pushed_down_to_scan(plan):
    plan_text = plan(
        lambda df: filter_by_utc_dates(df, "fetched_at", ["2025-09-14"]),
        "series_payloads",
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fetched_at.*LessThan\(fetched_at",
        plan_text,
    )
    plan_text = plan(
        lambda *tables: conform.get_latest_files(
            *tables, conform.CONFORMED_LAYOUTS, ["2025-08-12"]
        ),
        "bronze_files",
        "institutions",
    )
    assert "StringContains(path,2025-08-12)" in plan_text


def test_pages_with_identical_timestamps_are_distributed_across_slices(spark):
    snapshots = [
        make_page(n, f"<p class=c{n % 7 // 3}>", modified_at=timestamp_at())
        for n in range(300)
    ]
    snapshots += [make_page(n, "<p>", source="otro") for n in range(300, 900)]
    pages = make_df(spark, "page_snapshots", snapshots)
    sizes = (
        pages.filter("source = 'cobre'")
        .groupBy(page_slices(pages).index)
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 100
    assert_rows(layout_drift(pages), pages_by_hand.layout_drift(snapshots))


def test_pages_are_parsed_once_without_a_shuffle(plan):
    plan_text = plan(
        lambda pages: extract.to_bronze_rows(
            extract.extract_pages(pages, PAGE_LAYOUTS)
        ),
        "page_snapshots",
    )
    assert (
        plan_text.count("MapInArrow"),
        plan_text.count("Exchange"),
        plan_text.count("Filter "),
    ) == (1, 0, 0)


def test_older_pages_are_dropped_before_the_shuffle(plan):
    plan_text = plan(
        lambda pages: extract.get_latest_pages(pages, YIELD_LAYOUTS), "page_snapshots"
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


@pytest.mark.parametrize(
    "function", [series.official_fixings, series.dated_observations]
)
def test_json_payloads_are_parsed_once(plan, function):
    plan_text = plan(function, "series_payloads")
    assert (plan_text.count("from_json"), plan_text.count("regexp_replace")) == (1, 1)


def test_csv_is_parsed_with_built_in_expressions(plan):
    plan_text = plan(conform.read_bronze_csv, "bronze_files")
    assert plan_text.count("regexp_extract_all(content") == 1
    assert not re.search("Python|Arrow", plan_text)


@pytest.mark.parametrize(
    ("function", "tables"),
    [
        (layout_drift, ["page_snapshots"]),
        (pairs.smoothed_pair_rates, ["pair_quotes"]),
        (quotes.frozen_quote_runs, ["bank_quotes", "currency_labels"]),
        (quotes.quote_vs_mid_market, ["bank_quotes", "currency_labels", "pair_quotes"]),
        (quotes.best_bank_quotes, ["bank_quotes", "currency_labels"]),
        (market.market_yield_curve, ["gold_rates", "product_rules"]),
    ],
)
def test_windows_over_unbounded_groups_are_sliced(plan, function, tables):
    plan_text = plan(function, *tables)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan_text)
    assert windows
    assert all(re.search("_slice|_lane", window) for window in windows)


@pytest.mark.parametrize(
    ("function", "tables"),
    [
        (conversions.triangular_gaps, ["pair_quotes"]),
        (market.spread_over_bills, ["gold_rates", "product_rules"]),
        (
            quotes.markup_over_fixing,
            ["bank_quotes", "currency_labels", "series_payloads"],
        ),
    ],
)
def test_plans_use_only_equi_joins(plan, function, tables):
    assert not re.search("NestedLoop|Cartesian", plan(function, *tables))
