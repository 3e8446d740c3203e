"""Data quality checks and reconciliation reports for the silver and gold layers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from ratelake.functions.dates import utc_day
from ratelake.functions.hashing import business_hash
from ratelake.operators.balance import broadcast_if_small
from ratelake.operators.days import collect_distinct_strings, filter_by_dates
from ratelake.operators.quantiles import lower_median
from ratelake.plans import facts
from ratelake.plans.facts import BUSINESS_KEY, LOAD_KEY, SERIES_KEY
from ratelake.plans.products import bill_products

REJECT_COUNTS = {
    "null_date": "NULL_date",
    "null_entity": "NULL_entity_id",
    "null_product": "NULL_product_id",
    "null_rate": "NULL_rate",
    "out_of_range": facts.OUT_OF_RANGE,
}

DAYS_BETWEEN_AUCTIONS = 7

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def silver_quality_report(silver: DataFrame) -> DataFrame:
    """Count rejected (by reason), superseded, kept and late rows per source and snapshot date."""
    is_late = utc_day("ingestion_ts") > col("snapshot_date")
    key_counts = (
        facts.normalize_staging(silver)
        .groupBy(
            "source",
            "snapshot_date",
            *BUSINESS_KEY,
            facts.reject_reason().alias("reason"),
        )
        .agg(count("*").alias("records"), count_if(is_late).alias("late"))
    )
    agg_exprs = [
        "sum(records) AS records",
        *(
            f"sum(if(reason = '{reason}', records, 0)) {name}"
            for name, reason in REJECT_COUNTS.items()
        ),
        "count_if(reason IS NULL) AS kept",
        "sum(if(reason IS NULL, records - 1, 0)) AS superseded",
        "sum(late) AS late",
    ]
    return key_counts.groupBy("source", "snapshot_date").agg(*map(expr, agg_exprs))


def audit_business_hash(gold: DataFrame) -> DataFrame:
    """Return the facts whose stored `business_hash` differs from the recomputed hash."""
    return (
        gold.withColumn("expected_hash", business_hash())
        .filter("business_hash != expected_hash")
        .groupBy(*LOAD_KEY, "rate", "business_hash", "expected_hash")
        .agg(count("*").alias("copies"))
    )


def reconcile_silver_gold(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Report missing rows and rate mismatches for load dates present in both silver and gold."""
    common_dates = sorted(
        set(collect_distinct_strings(gold, "dt"))
        & set(collect_distinct_strings(silver, "snapshot_date"))
    )
    inputs = {
        "silver_rate": facts.filter_valid_rates(
            filter_by_dates(silver, "snapshot_date", common_dates)
        ),
        "gold_rate": gold.filter(col("dt").isin(common_dates)),
    }
    expected_df, actual_df = (
        facts.dedup_by_recency(df, LOAD_KEY).select(*LOAD_KEY, col("rate").alias(name))
        for name, df in inputs.items()
    )
    mismatch_type = expr("""CASE WHEN gold_rate IS NULL THEN 'missing_in_gold'
                WHEN silver_rate IS NULL THEN 'missing_in_silver'
                ELSE 'rate_differs' END""")
    return (
        expected_df.join(actual_df, list(LOAD_KEY), "full")
        .filter("silver_rate IS DISTINCT FROM gold_rate")
        .withColumn("finding", mismatch_type)
    )


def source_freshness(silver: DataFrame, institutions: DataFrame) -> DataFrame:
    """Report freshness for each source expected to feed gold, as of the latest silver snapshot."""
    as_of_date = silver.agg(F.max("snapshot_date")).scalar()
    delivery_date = when(facts.is_valid(), col("snapshot_date")).alias("day")
    delivery_stats = (
        facts.normalize_staging(silver)
        .select("source", delivery_date)
        .distinct()
        .groupBy("source")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("day").alias("days"),
        )
    )
    return (
        institutions.filter("entity_id IS NOT NULL")
        .join(delivery_stats, "source", "left")
        .withColumn("days_behind", datediff(as_of_date, "last_day"))
        .selectExpr(
            "source",
            "entity_id",
            "first_day",
            "last_day",
            "days_behind",
            "coalesce(days, 0) AS days_delivered",
            """CASE WHEN days IS NULL THEN 'silent'
                    WHEN days = 0 THEN 'invalid'
                    WHEN days_behind = 0 THEN 'fresh'
                    ELSE 'stale' END AS state""",
        )
    )


def coverage_gaps(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Find gaps where a product's consecutive dates are over a day apart (a week for bills)."""
    bill_intervals = bill_products(rules).select(
        "product_id", lit(DAYS_BETWEEN_AUCTIONS).alias("step")
    )
    return (
        gold.select(*BUSINESS_KEY)
        .distinct()
        .withColumn(
            "earlier", lag("date").over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
        )
        .join(broadcast_if_small(bill_intervals), "product_id", "left")
        .filter("datediff(date, earlier) > coalesce(step, 1)")
        .selectExpr(
            *SERIES_KEY,
            "date_add(earlier, 1) AS gap_start",
            "date_sub(date, 1) AS gap_end",
            "datediff(date, earlier) - 1 AS days_missing",
        )
    )


def rate_outliers(
    gold: DataFrame, threshold: float = 3.5, min_dates: int = 5, min_mad: float = 0.1
) -> DataFrame:
    """Return rates whose robust z-score within their product's history exceeds `threshold`.

    `min_mad` is a floor on the median absolute deviation, so that small changes in a nearly
    constant series are not flagged.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    abs_deviation = "abs(rate - median_rate)"
    return (
        facts.current_facts(gold)
        .withColumn("dates", count("*").over(series_window))
        .withColumn("median_rate", lower_median("rate").over(series_window))
        .withColumn("mad", lower_median(abs_deviation).over(series_window))
        .withColumn(
            "score",
            expr(abs_deviation) / (greatest("mad", lit(min_mad)) * MAD_TO_SIGMA),
        )
        .filter((col("dates") >= min_dates) & (col("score") > threshold))
        .drop("dates")
    )


def summarize_days(gold: DataFrame) -> DataFrame:
    """Compute summary statistics for each load date in the fact table."""
    return gold.groupBy("dt").agg(
        count("*").alias("records"),
        count_distinct("entity_id").alias("entities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("rate").alias("rate_sum"),
    )


def reload_report(
    gold_before: DataFrame, silver: DataFrame, gold_after: DataFrame
) -> DataFrame:
    """Report each load date's action and row counts before and after a reload of `silver`."""
    counts_before = gold_before.groupBy("dt").agg(count("*").alias("rows_before"))
    reloaded_dates = silver.select("snapshot_date").distinct()
    return (
        reloaded_dates.withColumn("dt", col("snapshot_date").cast("string"))
        .join(counts_before, "dt", "full")
        .join(summarize_days(gold_after), "dt", "left")
        .selectExpr(
            "dt",
            """CASE WHEN snapshot_date IS NULL THEN 'kept'
                    WHEN rows_before IS NULL THEN 'added'
                    ELSE 'replaced' END AS action""",
            "rows_before",
            "records AS rows_after",
            "entities",
            "rate_sum",
        )
        .fillna(0)
    )
