"""Cluster institutions by demand deposit rate and term premium."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnotnull, lit

from ratelake.operators.quantiles import lower_median
from ratelake.operators.sequences import with_running_total
from ratelake.operators.slices import Slices
from ratelake.plans.market import deposit_rates
from ratelake.workspace import materialize

LONG_TERM_DAYS = 90

Centroids = Mapping[int, tuple[float, float]]


def build_pricing_profiles(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each entity's median demand deposit `base_rate` and long-term `term_premium`."""
    return (
        deposit_rates(gold, rules)
        .groupBy("entity_id")
        .agg(
            lower_median("if(term_days = 0, rate, NULL)").alias("base_rate"),
            lower_median(f"if(term_days >= {LONG_TERM_DAYS}, rate, NULL)").alias(
                "long_rate"
            ),
        )
        .selectExpr("entity_id", "base_rate", "long_rate - base_rate AS term_premium")
        .filter("term_premium IS NOT NULL")
    )


def cluster_institutions(
    gold: DataFrame, rules: DataFrame, k: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Run k-means on pricing profiles until at most a `tolerance` fraction would be reassigned.

    Clusters are initialized from base rate quantiles rather than randomly as in MLlib. This makes
    cluster IDs deterministic and guarantees a fit no worse than the quantile buckets.
    """
    profiles = materialize(build_pricing_profiles(gold, rules))
    centroids, _ = _update_centroids(
        _assign_initial_clusters(profiles, k), moves=lit(False)
    )
    assignment = None
    while True:
        next_assignment = _nearest_centroid(centroids)
        is_reassigned = (
            lit(True) if assignment is None else assignment - next_assignment != 0
        )
        centroids, reassigned_ratio = _update_centroids(
            profiles.withColumn("cluster", next_assignment), is_reassigned
        )
        if assignment is not None and reassigned_ratio <= tolerance:
            return profiles.withColumn("cluster", assignment)
        assignment = next_assignment


def _assign_initial_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Bucket profiles by base rate into `k` clusters of near-equal size, larger clusters first."""
    order_cols = ["base_rate", "entity_id"]
    slices = Slices.of_values(profiles, *map(col, order_cols))
    single_group = profiles.withColumn("market", isnotnull("entity_id"))
    offsets = (f"{n} * (total div {k}) + least({n}, total % {k})" for n in range(k))
    bucket = expr(
        f"array_size(filter(array({', '.join(offsets)}), start -> running > start)) - 1"
    )
    ranked = with_running_total(single_group, ["market"], order_cols, lit(1), slices)
    return ranked.withColumn("cluster", bucket)


def _nearest_centroid(centroids: Centroids) -> Column:
    if not centroids:
        return lit(0)
    distance_exprs = (
        f"struct(hypot(base_rate - {base!r}D, term_premium - {premium!r}D), {cluster_id} AS number)"
        for cluster_id, (base, premium) in centroids.items()
    )
    return expr(f"array_min(array({', '.join(distance_exprs)})).number")


def _update_centroids(clustered: DataFrame, moves: Column) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the fraction of rows that `moves` flags as reassigned.

    Centroids are rounded so that floating-point summation order across tasks cannot affect results.
    """
    cluster_stats = (
        clustered.groupBy("cluster")
        .agg(
            F.round(avg("base_rate"), 9).alias("base"),
            F.round(avg("term_premium"), 9).alias("premium"),
            count("*").alias("members"),
            count_if(moves).alias("moving"),
        )
        .collect()
    )
    centroids = {row.cluster: (row.base, row.premium) for row in cluster_stats}
    total_rows = sum(row.members for row in cluster_stats)
    return centroids, sum(row.moving for row in cluster_stats) / max(total_rows, 1)
