"""Data lake inventory and backlog reports built from an object store listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, struct, unix_micros

from ratelake.functions.dates import utc_day
from ratelake.functions.paths import key_date, key_date_style, key_layer, key_source
from ratelake.operators.parsing import with_parsed
from ratelake.plans.layouts import YIELD_LAYOUT_NAMES

LAYERS = ("raw", "bronze", "silver")


def snapshot_inventory(objects: DataFrame) -> DataFrame:
    """List every object with its layer, source, snapshot date and lag in days."""
    return objects.select(
        "path",
        key_layer("path").alias("layer"),
        key_source("path").alias("source"),
        "size",
        "modified_at",
        key_date("path").alias("snapshot_date"),
        key_date_style("path").alias("date_style"),
    ).withColumn("lag_days", datediff(utc_day("modified_at"), "snapshot_date"))


def latest_snapshot(objects: DataFrame) -> DataFrame:
    """Return the most recently modified object per prefix, breaking ties by ascending path.

    A prefix is dropped if that object's name has no date, as it cannot be assigned to a partition.
    """
    sort_key = struct(-unix_micros("modified_at"), "path", "size", "modified_at")
    return (
        objects.groupBy("prefix")
        .agg(F.min(sort_key).alias("newest"), count("*").alias("objects"))
        .select(
            "prefix",
            "newest.path",
            key_date("newest.path").alias("snapshot_date"),
            "newest.size",
            "newest.modified_at",
            "objects",
        )
        .filter("snapshot_date IS NOT NULL")
    )


def lake_backlog(objects: DataFrame, institutions: DataFrame) -> DataFrame:
    """Report which layer is missing or older than its input, per yield source and snapshot date."""
    yield_sources = institutions.filter(col("layout").isin(*YIELD_LAYOUT_NAMES))
    path_cols = {
        "layer": key_layer("path"),
        "source": key_source("path"),
        "snapshot_date": key_date("path", "dashed"),
    }
    last_modified_exprs = (
        expr(f"max(modified_at) FILTER (WHERE layer = '{layer}') AS {layer}_at")
        for layer in LAYERS
    )
    state = expr(
        """CASE WHEN coalesce(bronze_at < raw_at, raw_at IS NOT NULL) THEN 'needs_scrape'
                WHEN coalesce(silver_at < bronze_at, bronze_at IS NOT NULL) THEN 'needs_clean'
                WHEN raw_at IS NULL THEN 'orphan'
                ELSE 'done' END"""
    )
    return (
        objects.filter("size > 0")
        .transform(with_parsed, **path_cols)
        .filter(
            "snapshot_date IS NOT NULL AND (layer != 'bronze' OR endswith(path, '/data.csv'))"
        )
        .groupBy("source", "snapshot_date")
        .agg(*last_modified_exprs)
        .join(yield_sources.select("source"), "source")
        .withColumn("state", state)
    )
