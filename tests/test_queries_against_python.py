"""Test every HTML and CSV parsing query against a row-by-row Python reference implementation."""

import pytest

from ratelake.queries import currencies, fact_table, ingestion
from ratelake.queries.currencies_sql import CONFORM_BANK_QUOTES
from tests.brute_force import bronze, pages
from tests.support import assert_matches_sql, assert_rows, load_rows, write_tables


@pytest.mark.parametrize("layout", ["column_chart", "yield_cards", "term_rows"])
def test_yield_scrapers_read_latest_page_per_day(spark, data_dir, layout):
    expected = pages.extract_latest_rows(load_rows(data_dir, "page_snapshots"), layout)
    assert expected
    assert_rows(getattr(ingestion, f"scrape_{layout}")(spark, data_dir), expected)


@pytest.mark.parametrize("layout", ["attr_quotes", "transposed_table", "pair_quote"])
def test_quote_scrapers_read_every_page(spark, data_dir, layout):
    expected = pages.extract_all_rows(load_rows(data_dir, "page_snapshots"), layout)
    assert expected
    assert_rows(getattr(ingestion, f"scrape_{layout}")(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "by_hand", "tables"),
    [
        (ingestion.scrape_quote_cards, pages.visit_rows, ["capture_frames"]),
        (ingestion.capture_fallback_report, pages.fallback_report, ["capture_frames"]),
        (ingestion.reparse_comma_prices, pages.comma_prices, ["capture_frames"]),
        (ingestion.layout_drift, pages.layout_drift, ["page_snapshots"]),
        (
            ingestion.document_status,
            pages.document_status,
            ["page_snapshots", "institutions"],
        ),
    ],
)
def test_page_reports_match_reference(spark, data_dir, query, by_hand, tables):
    expected = list(by_hand(*(load_rows(data_dir, table) for table in tables)))
    assert expected
    assert_rows(query(spark, data_dir), expected)


def test_raw_to_quotes_matches_conformed_reference_quotes(spark, data_dir, tmp_path):
    snapshots = load_rows(data_dir, "page_snapshots")
    scraped_quotes = [
        *pages.extract_all_rows(snapshots, "attr_quotes"),
        *pages.extract_all_rows(snapshots, "transposed_table"),
        *pages.visit_rows(load_rows(data_dir, "capture_frames")),
    ]
    labels = load_rows(data_dir, "currency_labels")
    reference_dir = write_tables(
        tmp_path, bank_quotes=scraped_quotes, currency_labels=labels
    )
    assert_matches_sql(
        currencies.run_raw_to_quotes(spark, data_dir),
        reference_dir,
        CONFORM_BANK_QUOTES,
    )


def test_read_bronze_csv(spark, data_dir):
    expected = [
        row
        for file in load_rows(data_dir, "bronze_files")
        for row in bronze.records(file)
    ]
    assert_rows(ingestion.read_bronze_csv(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "by_hand"),
    [
        (ingestion.clean_yields, lambda tables: tables.silver(bronze.YIELD_LAYOUTS)),
        (ingestion.clean_bills, lambda tables: tables.silver(("series_api",))),
        (ingestion.cleaner_run_summary, bronze.BronzeTables.run_summary),
        (ingestion.classify_product_names, bronze.BronzeTables.product_names),
        (ingestion.product_collisions, bronze.BronzeTables.collisions),
        (fact_table.run_raw_to_gold, bronze.BronzeTables.facts_from_raw),
    ],
)
def test_cleaning_queries_match_reference(spark, data_dir, query, by_hand):
    expected = list(by_hand(bronze.BronzeTables(data_dir)))
    assert expected
    assert_rows(query(spark, data_dir), expected)
