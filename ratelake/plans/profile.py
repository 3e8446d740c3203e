"""Profile silver data using fixed-size sketches to minimize shuffle volume."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
    trunc,
    xxhash64,
)

from ratelake.functions.hashing import hash_bucket
from ratelake.plans.facts import BUSINESS_KEY, filter_valid_rates

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# Hash buckets per possible hot key, sized so at most 3% of other keys collide with a hot key.
COUNTERS_PER_HOT_KEY = 32


def approx_rate_quantiles(silver: DataFrame) -> DataFrame:
    """Compute approximate quantiles of valid rates per product and month."""
    quantiles = percentile_approx("rate", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        filter_valid_rates(silver)
        .groupBy("product_id", trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.min("rate").alias("min_rate"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p05", "p50", "p95"))
            ),
            F.max("rate").alias("max_rate"),
        )
    )


def approx_distinct_keys(silver: DataFrame) -> DataFrame:
    """Estimate distinct business keys and entities per day, per month and overall.

    HyperLogLog sketches are built once per day, then merged for the monthly and overall counts.
    """
    key_cols = {
        "business_keys": xxhash64(*BUSINESS_KEY),
        "entities": F.col("entity_id"),
    }
    sketches = (
        hll_sketch_agg(col, SKETCH_BITS).alias(name) for name, col in key_cols.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in key_cols
    )
    day = F.col("snapshot_date").cast("string")
    return (
        filter_valid_rates(silver)
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("records"), *sketches)
        .withColumn(
            "period", explode(array(day, substring_index(day, "-", 2), lit("all")))
        )
        .groupBy("period")
        .agg(F.sum("records").alias("records"), *estimates)
    )


def hot_keys(silver: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the business keys that account for at least `min_share` of the valid rows.

    The first pass counts rows in a fixed number of hash buckets, of which at most `1 / min_share`
    can reach the threshold. The second pass computes exact counts only for keys in those buckets.
    """
    bucket = hash_bucket(round(COUNTERS_PER_HOT_KEY / min_share), *BUSINESS_KEY)
    valid_df = filter_valid_rates(silver).select(*BUSINESS_KEY, bucket.alias("counter"))
    bucket_counts = dict(valid_df.groupBy("counter").count().collect())
    total_rows = sum(bucket_counts.values())
    min_count = math.ceil(Fraction(str(min_share)) * total_rows)
    candidate_buckets = [
        index for index, count in bucket_counts.items() if count >= min_count
    ]
    return (
        valid_df.filter(F.col("counter").isin(candidate_buckets))
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.count("*").alias("records"), lit(total_rows).cast("bigint").alias("total")
        )
        .filter(F.col("records") >= min_count)
    )
