"""Banks' buy (`compra`) and sell (`venta`) prices for currencies, in pesos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct, unix_micros, when

from ratelake.functions.dates import MICROS_PER_HOUR, micros_between, utc_day
from ratelake.functions.text import fold
from ratelake.operators.asof import asof_join, daily_asof_join
from ratelake.operators.balance import broadcast_if_small, summary_join
from ratelake.operators.latest import dedup_latest
from ratelake.operators.parsing import with_parsed
from ratelake.operators.quantiles import lower_medians
from ratelake.operators.sequences import constant_runs
from ratelake.operators.slices import Slices
from ratelake.plans.pairs import peso_mid_rates
from ratelake.plans.series import FX_SERIES, official_fixings

BOARD_KEY = ("source", "currency")
PRICE_COLUMNS = ("compra", "venta")


def _with_currency(quotes: DataFrame, labels: DataFrame, how: str) -> DataFrame:
    labelled = with_parsed(quotes, label=fold("divisa"))
    return labelled.join(broadcast_if_small(labels), "label", how).drop("label")


def validate_quotes(quotes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return distinct quotes with their currency code, occurrence count and validation result."""
    dedup_key = ("source", "fetched_at", "divisa", *PRICE_COLUMNS)
    deduped = quotes.groupBy(*dedup_key).agg(count("*").alias("copies"))
    return _with_currency(deduped, labels, "left").selectExpr(
        *dedup_key,
        "currency",
        """CASE WHEN currency IS NULL THEN 'unknown_currency'
                WHEN compra IS NULL AND venta IS NULL THEN 'no_price'
                WHEN least(compra, venta) <= 0 OR greatest(compra, venta) >= double('inf')
                    THEN 'bad_price'
                WHEN compra IS NULL OR venta IS NULL THEN 'one_sided'
                WHEN compra > venta THEN 'crossed'
                ELSE 'ok' END AS verdict""",
        "copies",
    )


def filter_valid_quotes(quotes: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep quotes of a known `currency` whose prices are positive, finite and not crossed."""
    valid_prices = quotes.filter(
        "compra > 0 AND compra <= venta AND venta < double('inf')"
    )
    return _with_currency(valid_prices, labels, "inner").select(
        *BOARD_KEY, "fetched_at", *PRICE_COLUMNS
    )


def dedup_quotes_per_visit(quotes: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate valid quotes by source, currency and fetch time, keeping the highest priced."""
    return dedup_latest(
        filter_valid_quotes(quotes, labels), [*BOARD_KEY, "fetched_at"], PRICE_COLUMNS
    )


def closing_quotes(quotes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the latest valid quote per source, currency and `day`."""
    with_day = filter_valid_quotes(quotes, labels).withColumn(
        "day", utc_day("fetched_at")
    )
    return dedup_latest(
        with_day, [*BOARD_KEY, "day"], ["fetched_at", *PRICE_COLUMNS]
    ).drop("fetched_at")


def relative_spread() -> Column:
    """Return the bid-ask spread as a fraction of the mid price."""
    return expr("(venta - compra) / ((venta + compra) / 2)")


def _price_ratio_exprs(benchmark_col: str) -> list[str]:
    return [
        f"compra / {benchmark_col} AS buy_ratio",
        f"venta / {benchmark_col} AS sell_ratio",
    ]


def daily_quote_spreads(quotes: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate the bid-ask spreads of distinct quotes per bank, currency and day."""
    return (
        filter_valid_quotes(quotes, labels)
        .distinct()
        .withColumn("spread", relative_spread())
        .groupBy(*BOARD_KEY, utc_day("fetched_at").alias("day"))
        .agg(
            count("*").alias("quotes"),
            F.min("spread").alias("min_spread"),
            F.max("spread").alias("max_spread"),
            avg("spread").alias("mean_spread"),
        )
    )


def best_bank_quotes(quotes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the banks with the best closing buy and sell prices per currency and day.

    Only quotes with a sell price between half and twice the daily median are considered, which
    excludes outliers caused by a missing decimal separator.
    """
    key = ["currency", "day"]
    closing = closing_quotes(quotes, labels)
    slices = Slices.of_values(quotes.filter("venta < double('inf')"), col("venta"))
    medians = lower_medians(closing, key, "venta", "median_venta", slices)
    return (
        summary_join(closing, medians, key, spread_by="source")
        .filter("venta BETWEEN median_venta / 2 AND median_venta * 2")
        .groupBy(*key)
        .agg(
            count("*").alias("banks"),
            F.min("median_venta").alias("median_venta"),
            F.max("compra").alias("best_compra"),
            F.min(struct(-col("compra"), "source"))["source"].alias("buy_source"),
            F.min("venta").alias("best_venta"),
            F.min(struct("venta", "source"))["source"].alias("sell_source"),
        )
    )


def markup_over_fixing(
    quotes: DataFrame, labels: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Compare closing prices with the central bank's latest fixing, with no staleness limit."""
    closing = closing_quotes(
        quotes, labels.filter(col("currency").isin(*FX_SERIES.values()))
    )
    last_day = quotes.agg(utc_day(F.max("fetched_at"))).scalar()
    fixings = official_fixings(payloads)
    return daily_asof_join(
        closing, fixings, "currency", "day", "fixing_date", last_day, spread_by="source"
    ).selectExpr(
        *BOARD_KEY,
        "day",
        *PRICE_COLUMNS,
        "fixing_date",
        "fixing",
        *_price_ratio_exprs("fixing"),
    )


def quote_vs_mid_market(
    quotes: DataFrame, labels: DataFrame, pairs: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Compare each quote with the mid-market rate as of its fetch time, nulling out stale rates."""
    fetch_times = quotes.select("fetched_at", "source").union(
        pairs.select("fetched_at", "source")
    )
    slices = Slices.of_values(fetch_times, unix_micros("fetched_at"), F.hash("source"))
    joined = asof_join(
        dedup_quotes_per_visit(quotes, labels),
        peso_mid_rates(pairs),
        "currency",
        "fetched_at",
        ["mid"],
        slices,
    )
    is_fresh = (
        micros_between("latest.fetched_at", "fetched_at")
        <= max_age_hours * MICROS_PER_HOUR
    )
    return joined.withColumn("latest", when(is_fresh, col("latest"))).selectExpr(
        *BOARD_KEY,
        "fetched_at",
        *PRICE_COLUMNS,
        "latest.fetched_at AS mid_at",
        "latest.mid",
        *_price_ratio_exprs("latest.mid"),
    )


def frozen_quote_runs(
    quotes: DataFrame, labels: DataFrame, min_hours: int = 48
) -> DataFrame:
    """Find runs of unchanged prices lasting at least `min_hours`, per source and currency."""
    slices = Slices.of_times(quotes, "fetched_at")
    return (
        constant_runs(
            dedup_quotes_per_visit(quotes, labels),
            BOARD_KEY,
            "fetched_at",
            PRICE_COLUMNS,
            slices,
        )
        .filter(micros_between("started_at", "ended_at") >= min_hours * MICROS_PER_HOUR)
        .selectExpr(
            *BOARD_KEY, "started_at", "ended_at", *PRICE_COLUMNS, "length AS visits"
        )
    )
