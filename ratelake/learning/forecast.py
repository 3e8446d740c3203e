"""Forecast deposit rates one week ahead.

The forecast starts from the last known rate and adds two learned corrections:

    last_rate + reversion * (anchor - last_rate) + pass_through * bill_move

`anchor` is the mean-reversion target. It shifts from the market median to the product's rolling
median as its history grows. `bill_move` is the change in the benchmark bill rate since the product
was last repriced. Both weights minimize mean absolute error and are fitted separately for outlier
and non-outlier rates.
"""

import itertools
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    last,
    lit,
    percentile_approx,
    sequence,
    when,
)

from ratelake.operators.balance import broadcast_if_small, summary_join
from ratelake.operators.latest import dedup_latest
from ratelake.plans.facts import RATE_BOUNDS, SERIES_KEY
from ratelake.plans.history import product_date_window
from ratelake.plans.market import deposit_rates, with_benchmark
from ratelake.workspace import materialize

HORIZON_DAYS = 7
LOOKBACK_DAYS = 28
OUTLIER_FACTOR = 2.5

# The market's weight in the anchor decays by this factor with each additional recent observation.
MARKET_DECAY = 0.25

WEIGHT_GRID = (0.0, 0.25, 0.5, 0.75, 1.0)

PRODUCT_DAY = ("product_id", "date")
REGIME = ("is_freak",)


def build_forecast_features(
    gold: DataFrame, rules: DataFrame, memory_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build features from each observed deposit rate for a target `date` one week later.

    `rate` is the label: the actual rate on that date, if known. Features use no future data, and
    each product's rolling median has a lookback window of `memory_days`.
    """
    rates = deposit_rates(gold, rules)
    market_medians = rates.groupBy(*PRODUCT_DAY).agg(
        percentile_approx("rate", 0.5).alias("market_rate")
    )
    is_repriced = ~col("rate").eqNullSafe(lag("rate").over(product_date_window()))
    return (
        with_benchmark(rates, gold, rules)
        .withColumn("priced_at", when(is_repriced, col("bill_rate")))
        .withColumns(
            {
                "priced_at": last("priced_at", ignorenulls=True).over(
                    product_date_window()
                ),
                "recent": collect_list("rate").over(
                    product_date_window().rangeBetween(1 - memory_days, 0)
                ),
                "outcome": F.max("rate").over(
                    product_date_window().rangeBetween(HORIZON_DAYS, HORIZON_DAYS)
                ),
            }
        )
        .selectExpr(
            "* EXCEPT (recent)",
            f"pow({MARKET_DECAY}D, array_size(recent) - 1) AS market_share",
            "sort_array(recent)[int((array_size(recent) - 1) / 2)] AS own_median",
        )
        .transform(summary_join, market_medians, PRODUCT_DAY, spread_by="entity_id")
        .withColumn(
            "anchor", expr("own_median + market_share * (market_rate - own_median)")
        )
        .selectExpr(
            *SERIES_KEY,
            "date AS last_date",
            f"date_add(date, {HORIZON_DAYS}) AS date",
            "outcome AS rate",
            "rate AS last_rate",
            "anchor - rate AS gap",
            "coalesce(bill_rate - priced_at, 0) AS bill_move",
            f"greatest(rate, anchor) > {OUTLIER_FACTOR} * least(rate, anchor) AS is_freak",
        )
    )


def _forecast_expr(reversion: str, pass_through: str) -> str:
    return f"(last_rate + {reversion} * gap + {pass_through} * bill_move)"


def fit_forecast(features: DataFrame) -> DataFrame:
    """Return the best weights per regime, running the grid search in a single aggregation."""
    candidates = (
        f"struct(round(avg(abs(rate - {_forecast_expr(f'{reversion}D', f'{pass_through}D')})), 9), "
        f"{reversion}D AS reversion, {pass_through}D AS pass_through)"
        for reversion, pass_through in itertools.product(WEIGHT_GRID, WEIGHT_GRID)
    )
    best = expr(f"least({', '.join(candidates)}) AS best")
    return (
        features.filter("rate IS NOT NULL")
        .groupBy(*REGIME)
        .agg(best)
        .select(*REGIME, "best.*")
    )


def apply_forecast(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `predicted_rate`, using `last_rate` for unseen regimes or out-of-bounds predictions."""
    model = broadcast_if_small(weights.select(*REGIME, "reversion", "pass_through"))
    forecast = expr(_forecast_expr("reversion", "pass_through"))
    predicted = when(RATE_BOUNDS.hold(forecast), forecast).otherwise(col("last_rate"))
    return features.join(model, list(REGIME), "left").withColumn(
        "predicted_rate", predicted
    )


def backtest_forecast(
    gold: DataFrame, rules: DataFrame, cutoff: date, memory_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Train on labelled rows dated before `cutoff` and predict those on or after it."""
    labelled = materialize(
        build_forecast_features(gold, rules, memory_days).filter("rate IS NOT NULL")
    )
    weights = fit_forecast(labelled.filter(col("date") < cutoff))
    predictions = apply_forecast(labelled.filter(col("date") >= cutoff), weights)
    return predictions.select(
        *SERIES_KEY, "date", "rate", "last_rate", "predicted_rate"
    )


def forecast_next_week(
    gold: DataFrame, rules: DataFrame, memory_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Train on all labelled rows and forecast every product for the next seven days.

    The horizon starts after the latest deposit rate date. Each forecast uses the product's last
    known rate, observed `age_days` before the forecast date.
    """
    features = materialize(build_forecast_features(gold, rules, memory_days))
    state_cols = ["last_date", "last_rate", "gap", "bill_move", *REGIME]
    forecast_date = date_add(features.agg(F.max("last_date")).scalar(), "ahead")
    return (
        apply_forecast(
            dedup_latest(features, SERIES_KEY, state_cols), fit_forecast(features)
        )
        .withColumn("ahead", explode(sequence(lit(1), lit(HORIZON_DAYS))))
        .withColumn("date", forecast_date)
        .withColumn("age_days", datediff("date", "last_date"))
        .select(*SERIES_KEY, "date", "last_rate", "age_days", "predicted_rate")
    )
