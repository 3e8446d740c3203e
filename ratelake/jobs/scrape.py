"""Raw to bronze for web pages. Each job parses its documents once and returns its run report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ratelake.functions.dates import utc_day
from ratelake.jobs.archive import (
    archive_items,
    frames_to_archive_items,
    pages_to_archive_items,
)
from ratelake.plans import extract
from ratelake.plans.captures import extract_frames, first_nonempty_source
from ratelake.plans.conform import SOURCE_DAY_KEY
from ratelake.plans.extract import OUTCOME_COLUMNS
from ratelake.plans.layouts import QUOTE_CARDS, YIELD_LAYOUTS, Layout
from ratelake.sources.lake import Lake
from ratelake.sources.lake_table import LakeTable
from ratelake.workspace import cached, run_concurrently


def scrape_yields(
    pages: DataFrame, lake: Lake, layouts: Sequence[Layout] = YIELD_LAYOUTS
) -> DataFrame:
    """Extract the latest yield page per source and day into bronze.

    Existing rows for that source and day are overwritten, even if extraction fails with no rows.
    """
    bronze = lake.bronze_yields
    with cached(
        extract.extract_pages(extract.get_latest_pages(pages, layouts), layouts)
    ) as outcomes:
        source_days = outcomes.select("source", "snapshot_date", "layout")
        bronze.replace_groups(extract.to_bronze_rows(outcomes), source_days)
        report = _build_report(outcomes, bronze, *source_days.columns, "doc_id")
        return run_concurrently(
            lake.spark,
            lambda: lake.scraped_days.append_new(source_days, SOURCE_DAY_KEY),
            lambda: lake.write_report("yield_pages", report),
        )[-1]


def scrape_quote_pages(
    pages: DataFrame, lake: Lake, layouts: Sequence[Layout], feed: str
) -> DataFrame:
    """Idempotently append page quotes to a bronze feed and archive pages matching `layouts`."""

    def scrape() -> DataFrame:
        documents = pages.drop("path", "snapshot_date", "modified_at")
        outcomes = extract.extract_pages(
            extract.get_all_pages(documents, layouts), layouts
        )
        return _append_quotes(outcomes, lake, feed, "doc_id")

    items = pages_to_archive_items(extract.filter_by_layouts(pages, layouts))
    return run_concurrently(lake.spark, lambda: archive_items(items, lake), scrape)[-1]


def scrape_captures(
    frames: DataFrame, lake: Lake, layout: Layout = QUOTE_CARDS
) -> DataFrame:
    """Idempotently append each browser capture's quotes to bronze and archive all its frames."""

    def scrape() -> DataFrame:
        outcomes = first_nonempty_source(extract_frames(frames, layout))
        return _append_quotes(
            outcomes, lake, "card_quotes", "capture_id", "frame_id", "tier"
        )

    return run_concurrently(
        lake.spark, lambda: archive_items(frames_to_archive_items(frames), lake), scrape
    )[-1]


def _append_quotes(
    outcomes: DataFrame, lake: Lake, feed: str, *id_cols: str
) -> DataFrame:
    """Append rows from documents not yet in bronze. The first of `id_cols` is the document key."""
    bronze = lake.bronze_feed(feed)
    with cached(
        outcomes.withColumn("fetch_date", utc_day("fetched_at"))
    ) as with_fetch_date:
        bronze.append_new(extract.to_bronze_rows(with_fetch_date), id_cols[:1])
        return lake.write_report(
            feed, _build_report(with_fetch_date, bronze, "source", *id_cols)
        )


def _build_report(outcomes: DataFrame, bronze: LakeTable, *id_cols: str) -> DataFrame:
    destination = when(col("records") > 0, bronze.destination).alias("destination")
    return outcomes.select(*id_cols, "fetched_at", *OUTCOME_COLUMNS, destination)
