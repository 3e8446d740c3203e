"""Test the output, reports and rerun behaviour of the raw-to-bronze and bronze-to-silver jobs."""

import pytest

from ratelake.jobs import clean, load_series, marts, raw_to_gold, scrape
from ratelake.jobs.raw_to_quotes import collect_bank_quotes
from ratelake.plans.layouts import ATTR_QUOTES
from ratelake.plans.series import FX_SERIES
from ratelake.queries import currencies
from ratelake.sources.lake import read_silver, rejects_table
from ratelake.sources.tables import read_table, read_tables
from tests import awkward_tables, markup
from tests.support import (
    assert_rows,
    timestamp_at,
    make_bank_quote,
    make_bronze_file,
    list_data_files,
    day,
    make_df,
    make_page,
    stop_while_publishing,
    write_tables,
)

VALID_TERM_ROWS_HTML = markup.term_row("Sin plazo", "5%") + markup.term_row(
    "90 días", "7%"
)


def make_payload(
    payload_id: int, run_id: int, feed: str, serie_id: str | None, body: str | None
) -> dict:
    source_fields = {
        "source": "central",
        "fetched_at": timestamp_at(24),
        "source_url": "https://a.example",
    }
    request_fields = {
        "payload_id": payload_id,
        "run_id": run_id,
        "feed": feed,
        "serie_id": serie_id,
    }
    return {**source_fields, **request_fields, "body": body}


def test_rescrape_overwrites_source_day_even_if_extraction_fails(spark, lake):
    initial_pages = [
        make_page(1, VALID_TERM_ROWS_HTML),
        make_page(2, VALID_TERM_ROWS_HTML, source="vecino"),
    ]
    scrape.scrape_yields(make_df(spark, "page_snapshots", initial_pages), lake)
    report = scrape.scrape_yields(
        make_df(spark, "page_snapshots", [initial_pages[0], make_page(3, "<p>")]), lake
    )
    assert_rows(
        report.select("doc_id", "status", "records", "destination"), [(3, 404, 0, None)]
    )
    assert_rows(lake.bronze_yields.read().select("source"), [("vecino",)] * 2)
    (csv_file,) = list_data_files(lake.bronze_yields.folder("2025-06-01"))
    assert csv_file.read_text().startswith(
        "producto,tasa_anual_fija,fetched_at,source_url,"
    )
    assert (
        "Sin plazo,5.0,2025-06-01T02:00:00.000000,https://a.example,"
        in csv_file.read_text()
    )


def test_quote_scrape_appends_only_new_pages(spark, lake):
    bodies = [
        markup.keyed_prices(("usd_com", "17.5")),
        markup.keyed_prices(("usd_com", "x")),
        None,
    ]
    bodies.append(markup.keyed_prices(("euro_ven", "21")))
    rows = [
        make_page(doc_id, body, layout="attr_quotes")
        for doc_id, body in enumerate(bodies)
    ]
    pages = make_df(spark, "page_snapshots", rows)
    bronze = lake.bronze_feed("board_quotes")
    scrape.scrape_quote_pages(
        pages.filter("doc_id < 3"), lake, [ATTR_QUOTES], "board_quotes"
    )
    files_before = list_data_files(bronze.path)
    report = scrape.scrape_quote_pages(pages, lake, [ATTR_QUOTES], "board_quotes")

    outcomes = report.select("doc_id", "status", "records")
    assert_rows(outcomes, [(0, 200, 1), (1, 500, 0), (2, 404, 0), (3, 200, 1)])
    assert_rows(bronze.read().select("divisa"), [("USD",), ("EURO",)])
    assert files_before < list_data_files(
        report.filter("status = 200").first().destination
    )
    assert all(
        path.read_text().startswith("\ufeffdivisa,compra,venta,")
        for path in files_before
    )
    assert_rows(lake.archive.read().select("item_id", "body"), list(enumerate(bodies)))


def test_every_capture_is_reported_and_every_frame_archived(spark, lake, awkward_dir):
    frames = read_table(spark, awkward_dir, "capture_frames")
    report = scrape.scrape_captures(frames, lake)
    assert_rows(frames.select("capture_id").distinct(), report)
    row_counts = lake.bronze_feed("card_quotes").read().groupBy("capture_id").count()
    assert_rows(
        row_counts.withColumnRenamed("count", "records"), report.filter("status = 200")
    )
    assert report.filter("status = 404 AND records = 0").count() > 0
    assert_rows(
        frames.selectExpr("url AS address", "fetched_at", "body"), lake.archive.read()
    )


def test_load_bills_reports_payload_status_and_is_idempotent(spark, lake):
    valid_body = markup.series_response(
        ("SF60633", [("29/5/2025", "7.1"), ("x", "N/E")])
    )
    bodies = [valid_body, markup.series_response(), "{"]
    rows = [
        make_payload(index, index, "cetes", None, body)
        for index, body in enumerate(bodies)
    ]
    for _ in range(2):
        report = load_series.load_bills(make_df(spark, "series_payloads", rows), lake)
    bronze = lake.bronze_feed("cetes")
    assert_rows(
        report.payloads.select("payload_id", "status"), [(0, 200), (1, 404), (2, 500)]
    )
    failed_runs = [(run_id, "failed", 1, 0, None) for run_id in (1, 2)]
    assert_rows(report.runs, [(0, "complete", 0, 2, bronze.path), *failed_runs])
    assert_rows(
        bronze.read().select("fecha", "tasa"), [("29/5/2025", 7.1), ("x", None)]
    )


@pytest.mark.parametrize(
    ("feed", "days", "expected"),
    [
        (
            "fx_daily",
            (),
            [("complete", 4), ("partial", 3), ("complete", 3), ("failed", 0)],
        ),
        ("fx_month", (), [("complete", 8), *[("failed", 0)] * 3]),
        ("fx_month", (day(-1), day(5)), [("complete", 16), *[("failed", 0)] * 3]),
    ],
)
def test_fx_loads_apply_failure_policy_and_date_range(
    spark, lake, feed, days, expected
):
    valid_body = markup.series_response(
        (None, [(f"{day(n):%d/%m/%Y}", "18.1") for n in range(-1, 3)])
    )
    runs = [[valid_body] * 4, [valid_body] * 3 + [None], [valid_body] * 3, [None] * 4]
    rows = [
        make_payload(run_id * 10 + position, run_id, feed, serie_id, body)
        for run_id, bodies in enumerate(runs)
        for position, (serie_id, body) in enumerate(zip(FX_SERIES, bodies))
    ]
    job = load_series.load_fx_daily if feed == "fx_daily" else load_series.load_fx_range
    report = job(make_df(spark, "series_payloads", rows), lake, *days)
    assert (
        report.runs.orderBy("run_id").select("state", "records").collect() == expected
    )
    assert lake.bronze_feed(feed).read().count() == sum(
        records for _, records in expected
    )


def test_newer_empty_file_clears_its_source_day(spark, lake, awkward_dir):
    lookups = read_tables(spark, awkward_dir, "institutions", "product_rules")
    initial_files = [
        make_bronze_file(1, "alfa", "Cuenta", "90"),
        make_bronze_file(2, "cobre", "90"),
    ]
    clean.clean_yield_files(
        make_df(spark, "bronze_files", initial_files), *lookups, lake
    )
    rerun_df = make_df(
        spark, "bronze_files", [initial_files[0], make_bronze_file(3, "alfa")]
    )
    report = clean.clean_yield_files(rerun_df, *lookups, lake)
    partition_dir = lake.silver.folder("2025-06-01")
    assert_rows(
        report.select("file_id", "records", "destination"), [(3, 0, partition_dir)]
    )
    assert_rows(lake.silver.read().select("source", "product__id"), [("cobre", 23)])


def test_gold_keeps_all_facts_after_interrupted_clean_job(
    spark, lake, name, awkward_dir
):
    lookups = read_tables(spark, awkward_dir, "institutions", "product_rules")
    initial_files = [
        make_bronze_file(1, "alfa", "Cuenta"),
        make_bronze_file(2, "cobre", "90"),
    ]
    clean.clean_yield_files(
        make_df(spark, "bronze_files", initial_files), *lookups, lake
    )
    updates_df = make_df(spark, "bronze_files", [make_bronze_file(3, "alfa", "90")])
    with stop_while_publishing():
        clean.clean_yield_files(updates_df, *lookups, lake)
    raw_to_gold.run_gold_stage(lake, name)
    assert_rows(spark.table(str(name)).select("product_id"), [(9,), (23,)])
    assert read_silver(spark, lake.silver.path).count() == 2


def test_incremental_quote_collection_matches_full_run(spark, lake, awkward_dir):
    tables = read_tables(
        spark, awkward_dir, "page_snapshots", "capture_frames", "currency_labels"
    )
    expected = currencies.run_raw_to_quotes(spark, awkward_dir).collect()
    assert collect_bank_quotes(*tables, lake, [str(day(0))]).count() < len(expected)
    assert_rows(collect_bank_quotes(*tables, lake), expected)
    files_before = list_data_files(f"{lake.root}/bronze") | list_data_files(
        lake.quotes.path
    )
    assert_rows(collect_bank_quotes(*tables, lake, [str(day(30))]), expected)
    assert (
        list_data_files(f"{lake.root}/bronze") | list_data_files(lake.quotes.path)
        == files_before
    )


def test_cleaning_one_day_preserves_other_partitions(spark, lake, awkward_dir):
    lookups = read_tables(spark, awkward_dir, "institutions", "product_rules")
    next_day_file = make_bronze_file(2, "alfa", "90") | {
        "path": "alfa/2025-06-02/2025-06-01.csv"
    }
    files_df = make_df(
        spark, "bronze_files", [make_bronze_file(1, "alfa", "Cuenta"), next_day_file]
    )
    clean.clean_yield_files(files_df, *lookups, lake)
    files_before = list_data_files(lake.silver.folder(str(day(1))))
    report = clean.clean_yield_files(files_df, *lookups, lake, [str(day(0))])
    assert_rows(report.select("file_id", "records"), [(1, 1)])
    assert list_data_files(lake.silver.folder(str(day(1)))) == files_before


def test_conform_quotes_rerun_overwrites_valid_and_rejected_partitions(
    spark, lake, awkward_dir
):
    labels = read_table(spark, awkward_dir, "currency_labels")
    for rows in (
        [make_bank_quote(0), make_bank_quote(24)],
        [make_bank_quote(1, compra=99.0)] * 2,
    ):
        marts.conform_quotes(make_df(spark, "bank_quotes", rows), labels, lake)
    assert_rows(lake.quotes.read().select("day"), [(day(1),)])
    assert_rows(
        lake.rejected_quotes.read().select("verdict", "copies"), [("crossed", 2)]
    )


def test_stages_run_separately_are_idempotent_and_propagate_failed_scrapes(
    spark, lake, name, tmp_path
):
    duplicate_product_html = (
        VALID_TERM_ROWS_HTML
        + markup.term_row("190 días", "6%")
        + markup.term_row("Otro", "1%")
    )
    bills_response = markup.series_response(("SF60633", [("29/5/2025", "7.1")]))
    data_dir = write_tables(
        tmp_path,
        page_snapshots=[make_page(1, duplicate_product_html)],
        series_payloads=[make_payload(1, 1, "cetes", None, bills_response)],
        institutions=awkward_tables.institutions(),
        product_rules=awkward_tables.product_rules(),
    )
    expected = [
        ("2025-06-02", 26, 7.1),
        ("2025-06-01", 21, 5.0),
        ("2025-06-01", 23, 6.0),
    ]

    def read_facts():
        return spark.table(str(name)).select("dt", "product_id", "rate")

    for stage in raw_to_gold.STAGES:
        raw_to_gold.run_stages(data_dir, lake, name, [stage])
    assert_rows(read_facts(), expected)
    raw_to_gold.run_stages(data_dir, lake, name)
    assert_rows(read_facts(), expected)
    rejects = rejects_table(spark, lake.gold_path)
    assert (lake.silver.read().count(), rejects.read().count()) == (5, 1)

    write_tables(tmp_path, page_snapshots=[make_page(2, "<p>En mantenimiento")])
    raw_to_gold.run_stages(data_dir, lake, name, days=["2025-06-01"])
    assert_rows(read_facts(), expected[:1])
