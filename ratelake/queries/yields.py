"""Reports on deposit and treasury-bill yields."""

from pyspark.sql import DataFrame, SparkSession

from ratelake.jobs import marts
from ratelake.plans import history, market
from ratelake.sources.tables import read_table, read_tables
from ratelake.workspace import new_folder_path


def rate_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table with one validity interval per period of constant rate."""
    gold_rates = read_table(spark, data_dir, "gold_rates")
    return marts.write_rate_history(gold_rates, new_folder_path(spark, "rate_history"))


def daily_rates_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rate for every calendar day, forward-filling gaps."""
    return history.daily_rates_filled(read_table(spark, data_dir, "gold_rates"))


def rolling_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate with its trailing 30-day mean, min and max, and its 7-day change."""
    return history.rolling_rate_stats(read_table(spark, data_dir, "gold_rates"))


def monthly_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rates per month by institution and product, with subtotals."""
    return history.monthly_rate_rollup(read_table(spark, data_dir, "gold_rates"))


def best_yields_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five institutions by yield per term and day."""
    return market.best_yields_by_term(
        *read_tables(spark, data_dir, "gold_rates", "product_rules")
    )


def market_yield_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate quartiles across all deposit offers per term and day."""
    return market.market_yield_curve(
        *read_tables(spark, data_dir, "gold_rates", "product_rules")
    )


def spread_over_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deposit's yield spread over the treasury bill with the nearest term."""
    return market.spread_over_bills(
        *read_tables(spark, data_dir, "gold_rates", "product_rules")
    )


def premium_tier_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium tier's uplift over the standard rate per institution, term and month."""
    return market.premium_tier_uplift(
        *read_tables(spark, data_dir, "gold_rates", "product_rules")
    )


def term_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that yield less than a shorter-term offer from the same institution."""
    return market.term_inversions(
        *read_tables(spark, data_dir, "gold_rates", "product_rules")
    )


def shared_rate_sheet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group institutions into connected components linked by identical rate sheets."""
    return market.shared_rate_sheet_groups(read_table(spark, data_dir, "gold_rates"))
