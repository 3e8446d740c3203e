"""Daily exchange-rate facts from three feeds: banks, converters and the central bank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from ratelake.functions.dates import utc_day
from ratelake.functions.hashing import audit_hash
from ratelake.operators.latest import dedup_latest
from ratelake.plans.facts import OUT_OF_RANGE, RateBounds
from ratelake.plans.quotes import validate_quotes
from ratelake.schemas import FX_FACTS, FX_RATES

FX_KEY = ("date", "source", "kind", "base_currency", "quote_currency")
FX_BOUNDS = RateBounds(0.0, 200.0)


def bank_rates(quotes: DataFrame, labels: DataFrame) -> DataFrame:
    """Unpivot each valid or one-sided bank quote into a "buy" row and a "sell" row."""
    accepted_quotes = validate_quotes(quotes, labels).filter(
        "verdict IN ('ok', 'one_sided')"
    )
    return _with_fetch_date(
        accepted_quotes.selectExpr(
            "*",
            "stack(2, 'buy', compra, 'sell', venta) AS (kind, rate)",
            "currency AS base_currency",
            "'MXN' AS quote_currency",
        )
    )


def mid_rates(pairs: DataFrame) -> DataFrame:
    """Return a "mid" rate for each quote of two different currencies, in the direction quoted."""
    valid_pairs = pairs.filter("base_currency != quote_currency")
    return _with_fetch_date(
        valid_pairs.selectExpr("*", "'mid' AS kind", "exchange_rate AS rate")
    )


def official_rates(observations: DataFrame) -> DataFrame:
    """Map exchange-rate observations to "official" rates, keeping the observation date."""
    return observations.selectExpr(
        "*",
        "'official' kind",
        "divisa base_currency",
        "'MXN' quote_currency",
        "valor rate",
    ).select(*FX_RATES.names)


def build_fx_facts(rates: DataFrame, bounds: RateBounds = FX_BOUNDS) -> DataFrame:
    """Keep the latest valid rate per date, source, kind and pair, and add `business_hash`."""
    latest_df = dedup_latest(
        rates.filter(bounds.hold(col("rate"))), FX_KEY, ["fetched_at", "rate"]
    )
    return latest_df.withColumn("business_hash", audit_hash(*FX_KEY, "rate")).select(
        *FX_FACTS.names
    )


def filter_rejected_fx_rates(
    rates: DataFrame, bounds: RateBounds = FX_BOUNDS
) -> DataFrame:
    """Return rows with a null or out-of-bounds rate, each with its `reject_reason`."""
    reason = when(isnull("rate"), "NULL_rate").when(
        ~bounds.hold(col("rate")), OUT_OF_RANGE
    )
    return rates.withColumn("reject_reason", reason).filter("reject_reason IS NOT NULL")


def _with_fetch_date(rates: DataFrame) -> DataFrame:
    return rates.withColumn("date", utc_day("fetched_at")).select(*FX_RATES.names)
