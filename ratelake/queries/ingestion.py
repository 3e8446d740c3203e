"""Ingestion jobs and monitoring reports for raw documents and bronze files."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratelake.jobs import archive, clean, daily, load_series, publish, scrape
from ratelake.plans import (
    captures,
    conform,
    delivery,
    drift,
    extract,
    inventory,
    layouts,
    series,
)
from ratelake.queries.destinations import create_empty_lake, generate_table_name
from ratelake.sources.tables import read_table, read_tables

_ORIGIN = ("fetched_at", "source_url")
_QUOTE = ("source", "divisa", "compra", "venta", *_ORIGIN)
_FX_ROW = (
    "payload_id",
    "row_seq",
    "run_id",
    "source",
    "divisa",
    "fecha",
    "valor",
    *_ORIGIN,
)
_CLEANER_INPUTS = ("bronze_files", "institutions", "product_rules")


def scrape_column_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze rows for both customer tiers from the latest chart per source and day."""
    return _scrape_yields(spark, data_dir, layouts.COLUMN_CHART, rate_type="string")


def scrape_yield_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze rows from the latest page of yield cards per source and day."""
    return _scrape_yields(spark, data_dir, layouts.YIELD_CARDS, rate_type="double")


def scrape_term_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze rows from the latest page of terms and yields per source and day."""
    return _scrape_yields(spark, data_dir, layouts.TERM_ROWS, rate_type="double")


def _scrape_yields(
    spark: SparkSession, data_dir: str, layout: layouts.Layout, rate_type: str
) -> DataFrame:
    lake = create_empty_lake(spark)
    scrape.scrape_yields(read_table(spark, data_dir, "page_snapshots"), lake, [layout])
    rate = col("tasa_anual_fija").cast(rate_type)
    return lake.bronze_yields.read().select(
        "source", "snapshot_date", "row_seq", "doc_id", "producto", rate, *_ORIGIN
    )


def scrape_attr_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buy/sell quotes from rate boards keyed by an HTML attribute; archive the pages."""
    quotes = _scrape_quotes(spark, data_dir, layouts.ATTR_QUOTES, "board_quotes")
    return quotes.select("doc_id", "row_seq", *_QUOTE)


def scrape_transposed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buy/sell quotes from tables with one column per currency; archive the pages."""
    quotes = _scrape_quotes(spark, data_dir, layouts.TRANSPOSED_TABLE, "board_quotes")
    return quotes.select("doc_id", "row_seq", *_QUOTE)


def scrape_pair_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mid-market currency pair quote from each converter page; archive the pages."""
    pair_columns = ("base_currency", "quote_currency", "exchange_rate")
    quotes = _scrape_quotes(spark, data_dir, layouts.PAIR_QUOTE, "pair_quotes")
    return quotes.select("doc_id", "source", *pair_columns, "source_url", "fetched_at")


def _scrape_quotes(
    spark: SparkSession, data_dir: str, layout: layouts.Layout, feed: str
) -> DataFrame:
    lake = create_empty_lake(spark)
    scrape.scrape_quote_pages(
        read_table(spark, data_dir, "page_snapshots"), lake, [layout], feed
    )
    return lake.bronze_feed(feed).read()


def scrape_quote_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quotes from each capture's first frame with currency cards; archive all frames."""
    lake = create_empty_lake(spark)
    scrape.scrape_captures(read_table(spark, data_dir, "capture_frames"), lake)
    quotes = lake.bronze_feed("card_quotes").read()
    return quotes.select("capture_id", "row_seq", "frame_id", "tier", *_QUOTE)


def load_bill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten treasury-bill API responses into bronze rows."""
    lake = create_empty_lake(spark)
    load_series.load_bills(read_table(spark, data_dir, "series_payloads"), lake)
    observation_columns = ("serie_id", "titulo", "fecha", "tasa")
    bills = lake.bronze_feed(series.BILL_FEED).read()
    return bills.select(
        "payload_id", "row_seq", "source", *observation_columns, *_ORIGIN
    )


def load_fx_series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write official FX rates for the day before each run, skipping failed series."""
    lake = create_empty_lake(spark)
    load_series.load_fx_daily(read_table(spark, data_dir, "series_payloads"), lake)
    return lake.bronze_feed("fx_daily").read().select(*_FX_ROW)


def load_fx_series_month_to_date(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write official FX rates from complete runs for the month to date or a given date range."""
    lake = create_empty_lake(spark)
    load_series.load_fx_range(
        read_table(spark, data_dir, "series_payloads"), lake, start, end
    )
    return lake.bronze_feed("fx_month").read().select(*_FX_ROW)


def render_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and content of one delivery CSV per yield page and bill API response."""
    pages, payloads = read_tables(spark, data_dir, "page_snapshots", "series_payloads")
    return delivery.render_source_files(pages, payloads).drop("day")


def publish_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each source's bronze and silver files, then read them back and summarise them."""
    lake = create_empty_lake(spark)
    documents = read_tables(spark, data_dir, "page_snapshots", "series_payloads")
    lookups = read_tables(spark, data_dir, "institutions", "product_rules")
    publish.publish_files(delivery.render_source_files(*documents), *lookups, lake)
    return publish.describe_published(lake)


def run_daily_increment(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 9, 14, 9, tzinfo=UTC),
) -> DataFrame:
    """Backfill to `cutoff`, run a daily incremental load, and count row changes per job and day."""
    lake = create_empty_lake(spark)
    table_name = generate_table_name(lake)
    daily.run_increment(data_dir, lake, table_name, until=cutoff)
    digests_before = daily.snapshot_row_digests(lake)
    daily.run_increment(data_dir, lake, table_name)
    return daily.count_row_changes(digests_before, daily.snapshot_row_digests(lake))


def clean_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver rows from the latest yield file per source and day."""
    lake = create_empty_lake(spark)
    clean.clean_yield_files(*read_tables(spark, data_dir, *_CLEANER_INPUTS), lake)
    return lake.silver.read()


def clean_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver rows from the latest treasury-bill file per source and day."""
    lake = create_empty_lake(spark)
    clean.clean_bill_files(*read_tables(spark, data_dir, *_CLEANER_INPUTS), lake)
    return lake.silver.read()


def archive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and frame, then read them back and return their sizes and hashes."""
    lake = create_empty_lake(spark)
    pages, frames = read_tables(spark, data_dir, "page_snapshots", "capture_frames")
    archive.archive_items(
        archive.pages_to_archive_items(pages).unionByName(
            archive.frames_to_archive_items(frames)
        ),
        lake,
    )
    return archive.read_archive_digests(lake)


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored object with its layer, source and snapshot date."""
    return inventory.snapshot_inventory(read_table(spark, data_dir, "lake_objects"))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file that each polling job would process next."""
    return inventory.latest_snapshot(read_table(spark, data_dir, "lake_objects"))


def lake_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (source, date) pairs with a missing or stale pipeline stage."""
    return inventory.lake_backlog(
        *read_tables(spark, data_dir, "lake_objects", "institutions")
    )


def read_bronze_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every version of every bronze file into records with string fields."""
    return conform.read_bronze_csv(read_table(spark, data_dir, "bronze_files"))


def cleaner_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaner's input file, record count and destination per source and day."""
    return conform.run_summary(
        *read_tables(spark, data_dir, "bronze_files", "institutions")
    )


def classify_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product name, its mapped product, and whether a rule or the default applied."""
    return conform.classify_product_names(
        *read_tables(spark, data_dir, *_CLEANER_INPUTS)
    )


def product_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in which multiple names map to the same product."""
    return conform.product_collisions(*read_tables(spark, data_dir, *_CLEANER_INPUTS))


def document_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a status code and reason for each page and for each source with no page."""
    return extract.document_status(
        *read_tables(spark, data_dir, "page_snapshots", "institutions")
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSS classes added or removed between a source's consecutive page snapshots."""
    return drift.layout_drift(read_table(spark, data_dir, "page_snapshots"))


def filter_rate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter captured network traffic to responses that may contain quotes."""
    return captures.filter_rate_responses(read_table(spark, data_dir, "capture_frames"))


def capture_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captures per source and day by the fallback tier that supplied their quotes."""
    return captures.capture_fallback_report(
        read_table(spark, data_dir, "capture_frames")
    )


def reparse_comma_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse captured prices that contain commas, using explicit separators."""
    return captures.reparse_comma_prices(read_table(spark, data_dir, "capture_frames"))


def payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each API response and the completion state of its run."""
    return series.payload_status(read_table(spark, data_dir, "series_payloads"))


def latest_observation(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 9, 10)
) -> DataFrame:
    """Return the latest value per source and official series as of the given date."""
    return series.latest_observation(
        read_table(spark, data_dir, "series_payloads"), as_of
    )


def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find official observations whose value changed between fetches."""
    return series.series_revisions(read_table(spark, data_dir, "series_payloads"))


def mirror_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources whose official values differ from the consensus across sources."""
    return series.mirror_disagreements(read_table(spark, data_dir, "series_payloads"))
