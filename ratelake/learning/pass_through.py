"""Estimate the pass-through from the shortest-term treasury bill rate to deposit rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope

from ratelake.operators.quantiles import lower_median
from ratelake.plans.facts import SERIES_KEY
from ratelake.plans.market import deposit_rates, with_benchmark


def fit_bill_pass_through(
    gold: DataFrame, rules: DataFrame, min_observations: int = 10
) -> DataFrame:
    """Fit a least-squares regression of deposit rate on bill rate per entity and product.

    Rates below half or above twice the product's median are excluded as decimal point errors.
    """
    inliers = (
        deposit_rates(gold, rules)
        .withColumn("usual", lower_median("rate").over(Window.partitionBy(*SERIES_KEY)))
        .filter("rate BETWEEN usual / 2 AND usual * 2")
    )
    return (
        with_benchmark(inliers, gold, rules)
        .groupBy(*SERIES_KEY)
        .agg(
            count("bill_rate").alias("n"),
            regr_slope("rate", "bill_rate").alias("slope"),
            regr_intercept("rate", "bill_rate").alias("intercept"),
            (F.min("bill_rate") < F.max("bill_rate")).alias("bill_moved"),
        )
        .filter((col("n") >= min_observations) & col("bill_moved"))
        .drop("bill_moved")
    )
