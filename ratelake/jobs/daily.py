"""Daily incremental load of unprocessed documents into the lake.

Every step is idempotent, and documents are marked as processed only at the end, so a failed run
can safely be retried.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, sha2, struct, to_json, unhex

from ratelake.functions.dates import utc_day
from ratelake.jobs import load_series, raw_to_gold, scrape
from ratelake.operators.balance import lookup_join
from ratelake.operators.days import (
    collect_distinct_strings,
    filter_by_utc_dates,
    filter_by_dates,
)
from ratelake.plans.captures import filter_visits_by_dates
from ratelake.plans.extract import get_latest_pages, filter_by_layouts
from ratelake.plans.layouts import QUOTE_FEEDS, YIELD_LAYOUTS
from ratelake.plans.series import BILL_FEED
from ratelake.sources.catalog import TableName
from ratelake.sources.lake import Lake, gold_table
from ratelake.sources.tables import read_tables
from ratelake.workspace import materialize, run_concurrently

# The id column for each document kind.
_ID_COLUMNS = {"page": "doc_id", "visit": "capture_id", "answer": "payload_id"}
_DOCUMENT_TABLES = ("page_snapshots", "capture_frames", "series_payloads")
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def run_increment(
    data_dir: str, lake: Lake, table_name: TableName, until: datetime | None = None
) -> int:
    """Process new documents, limited to arrivals before `until` if set, and return their count.

    Arrival time is `modified_at` for pages, `fetched_at` for payloads and the last frame's
    `fetched_at` for visits. Late-arriving documents update the date they belong to. Only ids and
    timestamps are reread for previously processed documents.
    """
    spark = lake.spark
    pages, frames, payloads = read_tables(spark, data_dir, *_DOCUMENT_TABLES)
    arrivals = _list_arrivals(pages, frames, payloads)
    if until:
        arrivals = arrivals.filter(col("arrived_at") < until)
        pages = pages.filter(col("modified_at") < until)
    unprocessed = materialize(
        arrivals.join(lake.processed.read(), ["kind", "item_id"], "left_anti")
    )
    if not (days := collect_distinct_strings(unprocessed, "day")):
        return 0

    def filter_unprocessed(documents: DataFrame, kind: str, salt_col: str) -> DataFrame:
        ids = (
            unprocessed.filter(col("kind") == kind)
            .select("item_id")
            .toDF(_ID_COLUMNS[kind])
        )
        return materialize(
            lookup_join(documents, ids, ids.columns, salt_col, "left_semi")
        )

    new_pages = filter_unprocessed(
        filter_by_utc_dates(pages, "modified_at", days), "page", "doc_id"
    )
    new_frames = filter_unprocessed(
        filter_visits_by_dates(frames, days), "visit", "frame_id"
    )
    new_payloads = filter_unprocessed(
        filter_by_utc_dates(payloads, "fetched_at", days), "answer", "payload_id"
    )
    lookups = read_tables(spark, data_dir, "institutions", "product_rules")
    run_concurrently(
        spark,
        lambda: _update_facts(
            _select_latest_pages(new_pages, pages),
            new_payloads,
            *lookups,
            lake,
            table_name,
        ),
        lambda: _update_quotes(new_pages, new_frames, lake),
        lambda: load_series.load_fx_daily(new_payloads, lake),
    )
    lake.processed.append(unprocessed)
    return unprocessed.count()


def snapshot_row_digests(lake: Lake) -> DataFrame:
    """Snapshot the `job`, `day` and `digest` of every row in the daily load's output tables."""
    layouts = (
        lake.processed.read()
        .filter("kind = 'page'")
        .selectExpr("item_id doc_id", "layout")
    )
    board_quotes = lake.bronze_feed("board_quotes").read().join(layouts, "doc_id")
    scrape_job_name = concat(lit("scrape_"), "layout")
    feeds_by_job = {
        "scrape_quote_cards": "card_quotes",
        "scrape_pair_quote": "pair_quotes",
        "load_bill_series": BILL_FEED,
        "load_fx_series_daily": "fx_daily",
    }
    tables = [
        (scrape_job_name, lake.bronze_yields.read(), "snapshot_date"),
        (scrape_job_name, board_quotes, "fetch_date"),
        *(
            (lit(job), lake.bronze_feed(feed).read(), "fetch_date")
            for job, feed in feeds_by_job.items()
        ),
        (lit("run_raw_to_gold"), gold_table(lake.spark, lake.gold_path).read(), "dt"),
    ]
    digest = unhex(sha2(to_json(struct("*"), _TIMESTAMP_OPTIONS), 256))
    digest_dfs = (
        df.select(job, col(date_col).cast("date"), digest)
        for job, df, date_col in tables
    )
    return materialize(reduce(DataFrame.union, digest_dfs).toDF("job", "day", "digest"))


def count_row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `snapshot_row_digests` results: total, added and removed rows per job and day."""
    old_df = before.selectExpr("*", "1 old", "0 new")
    new_df = after.selectExpr("*", "0 old", "1 new")
    count_exprs = (F.sum(side).alias(side) for side in ("old", "new"))
    digest_counts = old_df.union(new_df).groupBy(*before.columns).agg(*count_exprs)
    return digest_counts.groupBy("job", "day").agg(
        expr("sum(old) AS rows_before"),
        expr("sum(new) AS rows_after"),
        expr("sum(greatest(new - old, 0)) AS added"),
        expr("sum(greatest(old - new, 0)) AS removed"),
    )


def _list_arrivals(
    pages: DataFrame, frames: DataFrame, payloads: DataFrame
) -> DataFrame:
    visits = frames.groupBy("capture_id").agg(F.max("fetched_at").alias("fetched_at"))
    return (
        pages.selectExpr(
            "'page' kind", "doc_id item_id", "layout", "modified_at arrived_at"
        )
        .union(visits.selectExpr("'visit'", "capture_id", "NULL", "fetched_at"))
        .union(payloads.selectExpr("'answer'", "payload_id", "NULL", "fetched_at"))
        .withColumn("day", utc_day("arrived_at"))
    )


def _select_latest_pages(new_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the new yield pages that are the latest for their source and snapshot date."""
    candidates = filter_by_dates(
        pages, "snapshot_date", collect_distinct_strings(new_pages, "snapshot_date")
    )
    return new_pages.join(
        get_latest_pages(candidates, YIELD_LAYOUTS), "doc_id", "left_semi"
    )


def _update_facts(
    pages: DataFrame,
    payloads: DataFrame,
    institutions: DataFrame,
    rules: DataFrame,
    lake: Lake,
    table_name: TableName,
) -> None:
    raw_to_gold.run_bronze_stage(pages, payloads, lake)
    bill_days = payloads.filter(col("feed") == BILL_FEED).select(utc_day("fetched_at"))
    days = collect_distinct_strings(
        pages.select("snapshot_date").union(bill_days), "snapshot_date"
    )
    raw_to_gold.run_silver_stage(institutions, rules, lake, days)
    raw_to_gold.run_gold_stage(lake, table_name, days)


def _update_quotes(pages: DataFrame, frames: DataFrame, lake: Lake) -> None:
    for feed, layouts in QUOTE_FEEDS.items():
        if not filter_by_layouts(pages, layouts).isEmpty():
            scrape.scrape_quote_pages(pages, lake, layouts, feed)
    if not frames.isEmpty():
        scrape.scrape_captures(frames, lake)
