"""Test that streaming output is correct across out-of-order arrivals, restarts and replays."""

import math
from dataclasses import replace
from pathlib import Path

import pytest

from ratelake.jobs.clean import clean_yield_files
from ratelake.plans.facts import build_facts
from ratelake.sources.lake import gold_table, rejects_table
from ratelake.sources.landing import read_landed_pages
from ratelake.streaming import ingest, quotes, rates
from ratelake.streaming.deployment import Deployment
from ratelake.streaming.sinks import run_available_now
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
    pair_quote,
    make_silver_row,
    stop_while_publishing,
    write_tables,
)


@pytest.fixture
def site(tmp_path, lake, name):
    data_dir = write_tables(
        tmp_path / "data",
        institutions=awkward_tables.institutions(),
        product_rules=awkward_tables.product_rules(),
        currency_labels=awkward_tables.currency_labels(),
    )
    return Deployment(data_dir, lake, name)


def write_and_process(site: Deployment, stream: str, **tables: list[dict]) -> None:
    """Write input rows and process them with a new run of the streaming query."""
    write_tables(Path(site.data_dir), **tables)
    run_available_now(site.writer(stream))


def replay_last_batch(site: Deployment, stream: str) -> None:
    """Replay the last micro-batch, simulating a crash between sink write and checkpoint commit."""
    commits_dir = Path(site.lake.root, "checkpoints", stream, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()
    run_available_now(site.writer(stream))
    assert (commits_dir / str(last_batch_id)).exists()


def test_pages_are_extracted_once_and_failures_recorded(spark, site):
    write_and_process(
        site,
        "pages",
        page_snapshots=[make_page(1, markup.term_row("a", "5%")), make_page(2, None)],
    )
    write_and_process(
        site, "pages", page_snapshots=[make_page(3, markup.term_row("b", "6%"))]
    )
    replay_last_batch(site, "pages")
    path = f"{site.lake.root}/bronze/page_rows"
    assert_rows(
        ingest.read_ingested_rows(spark, path).select("doc_id", "rate"),
        [(1, 5.0), (3, 6.0)],
    )
    assert_rows(
        ingest.read_failed_pages(spark, path).select("doc_id", "reason"),
        [(2, "no_input")],
    )
    assert list_data_files(f"{path}/fetch_date={day(0)}") == list_data_files(path)
    assert ingest.read_ingested_rows(spark, path, [str(day(1))]).isEmpty()


def test_pages_can_be_streamed_from_landing_files(spark, site, tmp_path):
    landing_dir = tmp_path / "landing/html/cobre/2025-06-01"
    output_path = str(tmp_path / "rows")
    landing_dir.mkdir(parents=True)
    for rate in (5, 6):
        (landing_dir / f"{rate}.html").write_text(
            "<html>\n" + markup.term_row("a", f"{rate}%")
        )
        pages_df = read_landed_pages(
            spark, f"{tmp_path}/landing", site.static("institutions"), True
        )
        run_available_now(
            ingest.ingest_new_snapshots(
                pages_df, output_path, str(tmp_path / "progress")
            )
        )
    assert_rows(
        ingest.read_ingested_rows(spark, output_path).select("rate"), [(5.0,), (6.0,)]
    )
    assert ingest.read_failed_pages(spark, output_path).isEmpty()


def test_older_file_does_not_overwrite_newer_file(site):
    initial_files = [
        make_bronze_file(2, "alfa", "Cuenta", "90"),
        make_bronze_file(3, "cobre", "90", "90"),
    ]
    write_and_process(site, "silver", bronze_files=initial_files)
    newer_files = [
        make_bronze_file(8, "alfa"),
        make_bronze_file(9, "cobre", "Sin plazo"),
    ]
    with stop_while_publishing(after=1):
        write_and_process(site, "silver", bronze_files=newer_files)
    older_files = [make_bronze_file(4, "alfa", "7"), make_bronze_file(1, "cobre", "90")]
    write_and_process(site, "silver", bronze_files=older_files)
    write_and_process(
        site, "silver", bronze_files=[make_bronze_file(10, "desconocido", "90")]
    )
    assert_rows(
        site.lake.silver.read().select("source", "product__id"), [("cobre", 21)]
    )


def test_late_silver_rows_update_only_affected_partitions(spark, site):
    write_and_process(site, "gold", silver_rates=[make_silver_row(rate=0.0)])
    assert spark.table(str(site.name)).isEmpty()
    write_and_process(
        site, "gold", silver_rates=[make_silver_row(0), make_silver_row(1)]
    )
    unaffected_partition = gold_table(spark, site.lake.gold_path).folder("2025-06-02")
    files_before = list_data_files(unaffected_partition)
    late_rows = [
        make_silver_row(0, rate=9.0),
        make_silver_row(2),
        make_silver_row(date=""),
    ]
    write_and_process(site, "gold", silver_rates=late_rows)
    replay_last_batch(site, "gold")
    assert_rows(spark.table(str(site.name)), build_facts(site.static("silver_rates")))
    assert list_data_files(unaffected_partition) == files_before
    assert rejects_table(spark, site.lake.gold_path).read().count() == 2


def test_gold_is_not_rewritten_when_facts_are_unchanged(spark, site):
    gold = gold_table(spark, site.lake.gold_path)
    write_and_process(
        site, "gold", silver_rates=[make_silver_row(0), make_silver_row(1)]
    )
    files_before = list_data_files(gold.path)
    write_and_process(
        site, "gold", silver_rates=[make_silver_row(0), make_silver_row(1, rate=0.0)]
    )
    assert list_data_files(gold.path) == files_before
    assert rejects_table(spark, site.lake.gold_path).read().count() == 1


def test_gold_stays_in_sync_when_silver_partitions_are_replaced_or_emptied(spark, site):
    lake = site.lake
    site = replace(site, silver_path=site.lake.silver.path)
    lookups = site.static("institutions"), site.static("product_rules")
    for files, expected_product_ids in [
        (
            [
                make_bronze_file(1, "cobre", "Sin plazo", "90"),
                make_bronze_file(2, "alfa", "90"),
            ],
            {9, 21, 23},
        ),
        ([make_bronze_file(3, "cobre", "90"), make_bronze_file(4, "alfa")], {23}),
        ([make_bronze_file(5, "cobre")], set()),
    ]:
        clean_yield_files(make_df(spark, "bronze_files", files), *lookups, lake)
        write_and_process(site, "gold")
        gold_df = spark.table(str(site.name))
        assert_rows(gold_df, build_facts(lake.silver.read()))
        assert {fact.product_id for fact in gold_df.collect()} == expected_product_ids


def test_latest_rates_keep_latest_date_and_count_all_observations(site):
    write_and_process(
        site,
        "board",
        silver_rates=[make_silver_row(5), make_silver_row(5, product__id=2)],
    )
    late_rows = [
        make_silver_row(1, rate=9.0),
        make_silver_row(1, rate=9.0),
        make_silver_row(9, rate=0.0),
    ]
    table = site.output(rates.board_table, "board")
    files_before = list_data_files(table.path)
    write_and_process(site, "board", silver_rates=late_rows)
    replay_last_batch(site, "board")
    assert_rows(
        rates.read_latest_rates(table).select(
            "product_id", "date", "rate", "first_date", "observations"
        ),
        [(1, day(5), 8.0, day(1), 3), (2, day(5), 8.0, day(5), 1)],
    )
    assert files_before < list_data_files(table.path)


def test_latest_rates_log_compaction_recovers_from_crash(site, tmp_path):
    table = site.output(rates.board_table, "board")

    def process_rows(*rows):
        write_tables(Path(site.data_dir), silver_rates=rows)
        silver_df = site.arriving("silver_rates")
        checkpoint_path = str(tmp_path / "progress")
        run_available_now(
            rates.track_latest_rates(silver_df, table, checkpoint_path, compact_every=2)
        )

    process_rows(make_silver_row(0))
    with stop_while_publishing():
        process_rows(make_silver_row(1))
    process_rows()
    assert_rows(table.read().select("date", "observations"), [(day(1), 2)])


def test_late_rows_insert_update_and_delete_rate_changes(site):
    def read_changes():
        changes_df = site.output(rates.changes_table, "changes").read()
        return changes_df.select("product_id", "date", "previous_date", "direction")

    other_product_rows = [
        make_silver_row(0, product__id=2),
        make_silver_row(9, product__id=2, rate=1.0),
    ]
    history = [
        make_silver_row(0),
        make_silver_row(4, rate=7.0),
        make_silver_row(400, rate=9.0),
    ]
    write_and_process(site, "changes", silver_rates=other_product_rows + history)
    unaffected_change = (2, day(9), day(0), "down")
    assert_rows(
        read_changes(),
        [unaffected_change, (1, day(4), day(0), "down"), (1, day(400), day(4), "up")],
    )
    write_and_process(
        site,
        "changes",
        silver_rates=[make_silver_row(4, source_file="b.csv"), make_silver_row(300)],
    )
    assert_rows(read_changes(), [unaffected_change, (1, day(400), day(300), "up")])
    write_and_process(
        site,
        "changes",
        silver_rates=[make_silver_row(350, rate=9.0), make_silver_row(-5, rate=1.0)],
    )
    replay_last_batch(site, "changes")
    write_and_process(site, "changes", silver_rates=[make_silver_row(rate=None)])
    assert_rows(
        read_changes(),
        [unaffected_change, (1, day(0), day(-5), "up"), (1, day(350), day(300), "up")],
    )


def test_batch_rewrites_only_affected_rate_change_partitions(site):
    history = [
        make_silver_row(n, product__id=p, rate=1.0 + n)
        for n in range(12)
        for p in range(20)
    ]
    write_and_process(site, "changes", silver_rates=history)
    live_path = f"{site.lake.root}/live"
    table = site.output(rates.changes_table, "changes")
    live_files_before = list_data_files(live_path)
    change_files_before = list_data_files(table.path)
    write_and_process(site, "changes", silver_rates=history[:30])
    assert list_data_files(live_path) == live_files_before
    write_and_process(
        site,
        "changes",
        silver_rates=[
            make_silver_row(3, rate=99.0),
            make_silver_row(0, product__id=77),
        ],
    )
    rewritten_partitions = {
        path.parent.name for path in change_files_before - list_data_files(table.path)
    }
    assert rewritten_partitions == {f"date={day(3)}", f"date={day(4)}"}


def test_quotes_are_deduplicated_regardless_of_lateness(site):
    edge_case_quotes = [
        make_bank_quote(0, compra=math.nan),
        make_bank_quote(0, compra=None, divisa=None),
    ]
    new_quotes = [make_bank_quote(24 * 400), make_bank_quote(0, divisa="usd ")]
    write_and_process(
        site, "quotes", bank_quotes=edge_case_quotes + edge_case_quotes + new_quotes[:1]
    )
    write_and_process(site, "quotes", bank_quotes=edge_case_quotes + new_quotes)
    replay_last_batch(site, "quotes")
    assert_rows(
        site.output(quotes.landed_quotes_table, "quotes").read().drop("day"),
        edge_case_quotes + new_quotes,
    )


def test_candles_count_each_quote_exactly_once_across_crashes(site):
    initial_quotes = [pair_quote(0.5, 18.0)] * 2 + [
        pair_quote(1, 20.0),
        pair_quote(0.2, 0.0),
    ]
    with stop_while_publishing():
        write_and_process(site, "candles", pair_quotes=initial_quotes)
    write_and_process(site, "candles")
    write_and_process(
        site, "candles", pair_quotes=[pair_quote(0, 19.0), pair_quote(0.5, 17.0)]
    )
    replay_last_batch(site, "candles")
    candles_df = quotes.read_candles(site.output(quotes.candles_table, "candles"))
    assert_rows(
        candles_df.drop("base_currency", "quote_currency"),
        [
            (timestamp_at(0), 19.0, 19.0, 17.0, 18.0, 4),
            (timestamp_at(1), 20.0, 20.0, 20.0, 20.0, 1),
        ],
    )


def test_late_quote_merges_two_sessions(site):
    def read_sessions():
        return (
            site.output(quotes.sessions_table, "sessions").read().drop("source", "day")
        )

    write_and_process(
        site,
        "sessions",
        bank_quotes=[make_bank_quote(0), make_bank_quote(48), make_bank_quote(72.01)],
    )
    assert read_sessions().count() == 3
    write_and_process(site, "sessions", bank_quotes=[make_bank_quote(24, venta=None)])
    replay_last_batch(site, "sessions")
    assert_rows(
        read_sessions(),
        [
            (timestamp_at(0), timestamp_at(48), 3, 1),
            (timestamp_at(72.01), timestamp_at(72.01), 1, 0),
        ],
    )


def test_new_quotes_from_many_sources_do_not_rewrite_old_sessions(site):
    table = site.output(quotes.sessions_table, "sessions")
    sources = list("abcdefghijklmnop")
    history = [
        make_bank_quote(hours, source=source)
        for source in sources
        for hours in (0, 240)
    ]
    write_and_process(site, "sessions", bank_quotes=history)
    files_before = list_data_files(table.folder(str(day(0))))
    with stop_while_publishing():
        write_and_process(
            site,
            "sessions",
            bank_quotes=[make_bank_quote(264, source=s) for s in sources],
        )
    write_and_process(site, "sessions")
    assert_rows(
        table.read().select("day", "quotes"), [(day(0), 1), (day(11), 2)] * len(sources)
    )
    assert list_data_files(table.folder(str(day(0)))) == files_before


def test_markups_join_bank_and_pair_quotes_in_either_arrival_order(site):
    def read_markups():
        return quotes.read_markups(site.output(quotes.market_hours_table, "markups"))

    write_and_process(
        site,
        "markups",
        bank_quotes=[make_bank_quote(0.1)],
        pair_quotes=[pair_quote(1.5, 16.0)],
    )
    assert read_markups().isEmpty()
    write_and_process(
        site, "markups", pair_quotes=[pair_quote(0.9, 10.0), pair_quote(0.2, 99.0)]
    )
    write_and_process(
        site,
        "markups",
        bank_quotes=[make_bank_quote(1), make_bank_quote(0, source="otro", venta=18.0)],
    )
    expected = [
        ("USD", timestamp_at(0), 18.0, "otro", 10.0, 1.8),
        ("USD", timestamp_at(1), 20.0, "tabla", 16.0, 1.25),
    ]
    assert_rows(read_markups(), expected)
