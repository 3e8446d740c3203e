"""Time-series transformations of each product's rate history.

Window functions run on rates deduplicated to one row per product and date, so even with skewed
input, a window partition has at most one row per day of history.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    trunc,
    unix_date,
)

from ratelake.operators.asof import forward_fill_days
from ratelake.plans.facts import SERIES_KEY, current_facts


def product_date_window() -> WindowSpec:
    """Return a window per entity and product, ordered by date. Range frames count calendar days."""
    return Window.partitionBy(*SERIES_KEY).orderBy(unix_date("date"))


def rate_history_intervals(gold: DataFrame) -> DataFrame:
    """Collapse consecutive facts with the same rate into SCD Type 2 validity intervals."""
    interval_window = Window.partitionBy(*SERIES_KEY).orderBy("valid_from")
    return (
        current_facts(gold)
        .withColumn("changes", col("rate") != lag("rate").over(product_date_window()))
        .withColumn("stretch", count_if("changes").over(product_date_window()))
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            F.min("date").alias("valid_from"),
            F.max("date").alias("last_seen"),
            F.min("rate").alias("rate"),
            count("*").alias("days_seen"),
        )
        .select(
            *SERIES_KEY,
            "valid_from",
            lead("valid_from").over(interval_window).alias("valid_to"),
            "last_seen",
            "rate",
            lag("rate").over(interval_window).alias("previous_rate"),
            "days_seen",
        )
    )


def daily_rates_filled(gold: DataFrame) -> DataFrame:
    """Forward-fill each product's rate to every day from its first date through its last."""
    return forward_fill_days(
        current_facts(gold), SERIES_KEY, observed="date", day="day"
    ).selectExpr(
        *SERIES_KEY,
        "day",
        "rate",
        "date AS observed_on",
        "datediff(day, date) AS age_days",
    )


def rolling_rate_stats(gold: DataFrame) -> DataFrame:
    """Add rolling 30-calendar-day statistics and the rate change from exactly 7 days earlier."""
    window_30d = product_date_window().rangeBetween(-29, 0)
    lag_window_7d = product_date_window().rangeBetween(-7, -7)
    return current_facts(gold).withColumns(
        {
            "days_30": count("*").over(window_30d),
            "mean_30": avg("rate").over(window_30d),
            "min_30": F.min("rate").over(window_30d),
            "max_30": F.max("rate").over(window_30d),
            "change_7": col("rate") - F.max("rate").over(lag_window_7d),
        }
    )


def rate_changes(rates: DataFrame) -> DataFrame:
    """Return the current rates that differ from the product's previous rate, with a `direction`."""
    lag_cols = {
        f"previous_{name}": lag(name).over(product_date_window())
        for name in ("date", "rate")
    }
    return (
        rates.withColumns(lag_cols)
        .filter("rate != previous_rate")
        .withColumn("direction", expr("if(rate > previous_rate, 'up', 'down')"))
    )


def monthly_rate_rollup(gold: DataFrame) -> DataFrame:
    """Aggregate rates per month by entity and product, by entity, by product, and overall.

    Pre-aggregating at the finest grain avoids expanding every fact into four grouping sets.
    """
    base_aggregates = (
        current_facts(gold)
        .groupBy(trunc("date", "month").alias("month"), *SERIES_KEY)
        .agg(
            count("*").alias("n"),
            F.min("rate").alias("low"),
            F.max("rate").alias("high"),
            F.sum("rate").alias("total"),
        )
    )
    grouping_sets = [
        ["month", *SERIES_KEY],
        ["month", "entity_id"],
        ["month", "product_id"],
        ["month"],
    ]
    level = expr(
        """CASE WHEN entity_id IS NULL THEN if(product_id IS NULL, 'month', 'product')
                ELSE if(product_id IS NULL, 'entity', 'entity_product') END AS level"""
    )
    return (
        base_aggregates.groupingSets(grouping_sets, "month", *SERIES_KEY)
        .agg(
            F.sum("n").alias("facts"),
            F.min("low").alias("min_rate"),
            F.max("high").alias("max_rate"),
            (F.sum("total") / F.sum("n")).alias("mean_rate"),
        )
        .select(level, "*")
    )
