"""Reports on bank quotes and mid-market exchange rates."""

from pyspark.sql import DataFrame, SparkSession

from ratelake.jobs import marts
from ratelake.jobs.fx_gold import build_fx_gold
from ratelake.jobs.raw_to_quotes import collect_bank_quotes
from ratelake.plans import conversions, pairs, quotes
from ratelake.queries.destinations import create_empty_lake, generate_table_name
from ratelake.sources.tables import read_table, read_tables

_BANKS = ("bank_quotes", "currency_labels")


def conform_bank_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct bank quotes with currency codes, quarantining those that fail validation."""
    return marts.conform_quotes(
        *read_tables(spark, data_dir, *_BANKS), create_empty_lake(spark)
    )


def run_raw_to_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bank pages and browser captures through bronze into the validated quotes table."""
    tables = read_tables(
        spark, data_dir, "page_snapshots", "capture_frames", "currency_labels"
    )
    return collect_bank_quotes(*tables, create_empty_lake(spark))


def build_fact_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the daily table of bank, mid-market and official exchange rates."""
    lake = create_empty_lake(spark)
    return build_fx_gold(data_dir, lake, generate_table_name(lake, "fact_fx_rates"))


def daily_quote_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bid-ask spreads per bank, currency and day."""
    return quotes.daily_quote_spreads(*read_tables(spark, data_dir, *_BANKS))


def best_bank_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banks with the highest buy and lowest sell price at each day's close."""
    return quotes.best_bank_quotes(*read_tables(spark, data_dir, *_BANKS))


def markup_over_fixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bank's closing prices with the latest official rate."""
    return quotes.markup_over_fixing(
        *read_tables(spark, data_dir, *_BANKS, "series_payloads")
    )


def quote_vs_mid_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bank quote with the mid-market rate as of its fetch time."""
    return quotes.quote_vs_mid_market(
        *read_tables(spark, data_dir, *_BANKS, "pair_quotes")
    )


def frozen_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged prices lasting at least two days, per bank and currency."""
    return quotes.frozen_quote_runs(*read_tables(spark, data_dir, *_BANKS))


def pair_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of daily returns per currency pair, source and month."""
    return pairs.pair_volatility(read_table(spark, data_dir, "pair_quotes"))


def smoothed_pair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially smoothed rates per source and currency pair."""
    return pairs.smoothed_pair_rates(read_table(spark, data_dir, "pair_quotes"))


def triangular_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source's closing cross rates for triangular arbitrage gaps."""
    return conversions.triangular_gaps(read_table(spark, data_dir, "pair_quotes"))


def cross_rates_to_peso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's peso cross rate along the shortest path of quoted pairs."""
    return conversions.cross_rates_to_peso(read_table(spark, data_dir, "pair_quotes"))
