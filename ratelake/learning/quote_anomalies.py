"""Detect bank quotes that pass static validation but are anomalous for that bank.

Each board (a source's prices for one currency) has baselines for its spread and for the distance
of its mid price from the daily market rate. Each source also has an hourly activity profile.
Baselines use medians and quartiles, so they are robust to the outliers being detected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hypot,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
)

from ratelake.functions.dates import utc_day, utc_hour_of_day
from ratelake.operators.balance import broadcast_if_small, lookup_join
from ratelake.plans.pairs import peso_mid_rates
from ratelake.plans.quotes import (
    BOARD_KEY,
    PRICE_COLUMNS,
    relative_spread,
    filter_valid_quotes,
)
from ratelake.workspace import materialize

# Minimum standard deviation per feature, so a one-cent move on a stable board is not flagged.
NOISE_FLOORS = {"spread": 0.001, "distance": 0.004}

# A board with one quote is scored against the pooled baseline of all banks for its currency. Each
# additional quote multiplies the pooled baseline's weight by this factor.
COMMON_DECAY = 0.75

# The interquartile range of a normal distribution, in standard deviations.
IQR_TO_SIGMA = 1.349

# Maximum score added for an unusual hour: enough to flag a borderline quote, but not a normal one.
TIMING_WEIGHT = 2.0

QUANTILE_ACCURACY = 1_000


def build_quote_features(
    quotes: DataFrame, pairs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute `spread`, `hour` and log `distance` from the market for each distinct valid quote.

    The market rate is the daily median of the mid-market rates and each bank's closing mid price.
    """
    derived = {"day": utc_day("fetched_at"), "mid": expr("(compra + venta) / 2")}
    valid = filter_valid_quotes(quotes, labels).withColumns(derived)
    mid_rates = peso_mid_rates(pairs).select(
        "currency", utc_day("fetched_at").alias("day"), "mid"
    )
    closing_mid = F.max(struct("fetched_at", "mid"))["mid"]
    bank_closes = valid.groupBy(*BOARD_KEY, "day").agg(closing_mid.alias("mid"))
    market = (
        bank_closes.select(*mid_rates.columns)
        .unionByName(mid_rates)
        .groupBy("currency", "day")
        .agg(percentile_approx("mid", 0.5, QUANTILE_ACCURACY).alias("market_mid"))
    )
    features = {
        "spread": relative_spread(),
        "distance": expr("ln(mid / market_mid)"),
        "hour": utc_hour_of_day("fetched_at"),
    }
    enriched = lookup_join(
        valid.distinct(), market, ["currency", "day"], spread_by="fetched_at"
    )
    return enriched.withColumns(features).drop("day", "mid")


def _quartiles() -> Column:
    quartile_columns = (
        percentile_approx(name, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(name)
        for name in NOISE_FLOORS
    )
    return struct(*quartile_columns)


def fit_baselines(features: DataFrame) -> DataFrame:
    """Return each board's `usual_<feature>` and `<feature>_noise`, shrunk towards pooled values."""
    board_stats = features.groupBy(*BOARD_KEY).agg(
        _quartiles().alias("own"), count("*").alias("quotes")
    )
    pooled_stats = features.groupBy("currency").agg(_quartiles().alias("common"))
    baselines = [column for name in NOISE_FLOORS for column in _blend_baseline(name)]
    return board_stats.join(broadcast_if_small(pooled_stats), "currency").select(
        *BOARD_KEY, *baselines
    )


def _blend_baseline(name: str) -> tuple[Column, Column]:
    """Blend the board and pooled baselines. Their gap adds uncertainty while both have weight."""

    def robust_std(quartiles: Column) -> Column:
        return greatest(
            (quartiles[2] - quartiles[0]) / IQR_TO_SIGMA, lit(NOISE_FLOORS[name])
        )

    board = col("own")[name]
    pooled = col("common")[name]
    weight = F.pow(lit(COMMON_DECAY), col("quotes") - 1)
    gap = pooled[1] - board[1]
    scale = robust_std(board) * F.pow(robust_std(pooled) / robust_std(board), weight)
    uncertainty = sqrt(weight * (1 - weight)) * gap
    baseline = board[1] + weight * gap
    return baseline.alias(f"usual_{name}"), hypot(scale, uncertainty).alias(
        f"{name}_noise"
    )


def fit_hour_rarity(features: DataFrame) -> DataFrame:
    """Return the rarity of each `hour` per source, from 0 (its most frequent hour) towards 1."""
    max_count = F.max("count").over(Window.partitionBy("source"))
    counts = features.groupBy("source", "hour").count()
    rarity = 1 - log1p("count") / log1p(max_count)
    return counts.select("source", "hour", rarity.alias("hour_rarity"))


def score_quotes(
    features: DataFrame, baselines: DataFrame, hour_rarity: DataFrame
) -> DataFrame:
    """Score quotes by z-score against their board's baselines and label the most likely cause."""
    z_scores = (
        f"({name} - usual_{name}) / {name}_noise AS {name}_z" for name in NOISE_FLOORS
    )
    return (
        features.transform(lookup_join, baselines, BOARD_KEY, spread_by="fetched_at")
        .transform(
            lookup_join,
            hour_rarity,
            ["source", "hour"],
            spread_by="fetched_at",
            how="left",
        )
        .fillna({"hour_rarity": 1.0})
        .selectExpr(
            "*",
            *z_scores,
            "market_mid * exp(usual_distance) AS expected_mid",
            "(distance - usual_distance) / ln(10) AS digits_off",
        )
        .selectExpr(
            *BOARD_KEY,
            "fetched_at",
            *PRICE_COLUMNS,
            "expected_mid * (1 - usual_spread / 2) AS expected_compra",
            "expected_mid * (1 + usual_spread / 2) AS expected_venta",
            "spread_z",
            "distance_z",
            "hour_rarity",
            f"greatest(abs(spread_z), abs(distance_z)) + {TIMING_WEIGHT} * hour_rarity AS score",
            """CASE WHEN rint(digits_off) != 0 AND abs(digits_off - rint(digits_off)) < 0.02
                        THEN 'shifted_decimal'
                    WHEN abs(spread_z) >= abs(distance_z) THEN 'unusual_spread'
                    ELSE 'off_market' END AS reason""",
        )
    )


def find_quote_anomalies(
    quotes: DataFrame, pairs: DataFrame, labels: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Fit baselines for every board and return the quotes that score above `threshold`."""
    features = materialize(build_quote_features(quotes, pairs, labels))
    baselines = materialize(fit_baselines(features))
    hour_rarity = materialize(fit_hour_rarity(features))
    return score_quotes(features, baselines, hour_rarity).filter(
        col("score") > threshold
    )
