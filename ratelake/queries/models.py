"""Queries that fit models on the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratelake.learning import forecast, pass_through, pricing_styles
from ratelake.learning.product_suggestions import suggest_products
from ratelake.learning.quote_anomalies import find_quote_anomalies
from ratelake.learning.selector_repairs import propose_selector_repairs
from ratelake.sources.tables import read_table, read_tables

_FACTS = ("gold_rates", "product_rules")


def fit_bill_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pass-through by regressing each deposit rate on the shortest-term bill rate."""
    return pass_through.fit_bill_pass_through(*read_tables(spark, data_dir, *_FACTS))


def forecast_weekly_rates(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 23)
) -> DataFrame:
    """Backtest week-ahead deposit rate forecasts on facts dated on or after `cutoff`."""
    return forecast.backtest_forecast(*read_tables(spark, data_dir, *_FACTS), cutoff)


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily rates per deposit product for the seven days after the latest deposit fact."""
    return forecast.forecast_next_week(*read_tables(spark, data_dir, *_FACTS))


def cluster_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster institutions into four pricing styles."""
    return pricing_styles.cluster_institutions(*read_tables(spark, data_dir, *_FACTS))


def learn_product_suggestions(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 8, 27)
) -> DataFrame:
    """Suggest a product for each name using a model trained on files stored before `cutoff`."""
    tables = read_tables(
        spark, data_dir, "bronze_files", "institutions", "product_rules"
    )
    return suggest_products(*tables, cutoff)


def learn_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag plausible-looking bank quotes that are probably scraping errors."""
    tables = read_tables(
        spark, data_dir, "bank_quotes", "pair_quotes", "currency_labels"
    )
    return find_quote_anomalies(*tables)


def learn_selector_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new selectors for redesigned pages, with the rows that they recover."""
    return propose_selector_repairs(read_table(spark, data_dir, "page_snapshots"))
