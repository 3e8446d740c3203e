"""Time-series analysis of mid-market rates for currency pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ln, trunc, unix_date

from ratelake.functions.dates import utc_day
from ratelake.operators.latest import dedup_latest
from ratelake.operators.slices import Slices
from ratelake.operators.smoothing import exponential_smoothing

PESO = "MXN"
PAIR_KEY = ("base_currency", "quote_currency")
PAIR_SERIES_KEY = ("source", *PAIR_KEY)


def filter_valid_pairs(pairs: DataFrame) -> DataFrame:
    """Keep positive rates between two different currencies."""
    return pairs.filter("exchange_rate > 0 AND base_currency != quote_currency")


def peso_mid_rates(pairs: DataFrame) -> DataFrame:
    """Return positive MXN-quoted rates from all sources as `currency`, `fetched_at` and `mid`."""
    peso_quotes = pairs.filter(f"quote_currency = '{PESO}' AND exchange_rate > 0")
    return peso_quotes.selectExpr(
        "base_currency AS currency", "fetched_at", "exchange_rate AS mid"
    )


def pair_volatility(pairs: DataFrame) -> DataFrame:
    """Compute monthly volatility per series as the root mean square of daily log returns."""
    valid_pairs = filter_valid_pairs(pairs).withColumn("day", utc_day("fetched_at"))
    daily_closes = dedup_latest(
        valid_pairs, [*PAIR_SERIES_KEY, "day"], ["fetched_at", "exchange_rate"]
    )
    prev_day_window = (
        Window.partitionBy(*PAIR_SERIES_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(-1, -1)
    )
    log_return = ln(col("exchange_rate") / F.max("exchange_rate").over(prev_day_window))
    return (
        daily_closes.withColumn("move", log_return)
        .filter("move IS NOT NULL")
        .groupBy(*PAIR_SERIES_KEY, trunc("day", "month").alias("month"))
        .agg(
            count("*").alias("n_returns"),
            expr("sqrt(avg(move * move)) AS volatility"),
            F.max(F.abs("move")).alias("largest_move"),
        )
    )


def smoothed_pair_rates(pairs: DataFrame, weight: float = 0.2) -> DataFrame:
    """Exponentially smooth each series and add each rate's ratio to the previous smoothed value."""
    observations = (
        filter_valid_pairs(pairs)
        .groupBy(*PAIR_SERIES_KEY, "fetched_at")
        .agg(F.max("exchange_rate").alias("exchange_rate"))
    )
    slices = Slices.of_times(pairs, "fetched_at")
    return exponential_smoothing(
        observations, PAIR_SERIES_KEY, "fetched_at", "exchange_rate", weight, slices
    ).selectExpr(
        *observations.columns, "smoothed", "exchange_rate / previous_smoothed AS jump"
    )
