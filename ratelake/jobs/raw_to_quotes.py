"""End-to-end pipeline for bank quotes, from pages and browser captures to the validated table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratelake.functions.dates import utc_day
from ratelake.jobs.marts import conform_quotes
from ratelake.jobs.scrape import scrape_captures, scrape_quote_pages
from ratelake.operators.days import collect_distinct_strings, filter_by_utc_dates
from ratelake.plans.captures import filter_visits_by_dates
from ratelake.plans.layouts import QUOTE_FEEDS
from ratelake.sources.lake import Lake


def collect_bank_quotes(
    pages: DataFrame,
    frames: DataFrame,
    labels: DataFrame,
    lake: Lake,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Scrape bank pages and captures for `days` (default: all) and validate the affected days.

    Returns all stored quotes with their `verdict`. Bronze ingests each document only once, so
    the job is idempotent.
    """
    filtered_pages = filter_by_utc_dates(pages, "fetched_at", days)
    board_report = scrape_quote_pages(
        filtered_pages, lake, QUOTE_FEEDS["board_quotes"], "board_quotes"
    )
    card_report = scrape_captures(filter_visits_by_dates(frames, days), lake)
    day = utc_day("fetched_at").alias("day")
    affected_days = collect_distinct_strings(
        board_report.select(day).union(card_report.select(day)), "day"
    )
    return conform_quotes(lake.scraped_bank_quotes(affected_days), labels, lake)
