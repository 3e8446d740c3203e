"""Build, maintenance and data quality queries for the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratelake.jobs import gold, maintenance, marts, raw_to_gold
from ratelake.plans import facts, profile, quality
from ratelake.queries.destinations import create_empty_lake, generate_table_name
from ratelake.sources.catalog import register_table
from ratelake.sources.lake import gold_table
from ratelake.sources.tables import read_table, read_tables, table_path
from ratelake.workspace import new_folder_path


def build_fact_rates(
    spark: SparkSession, data_dir: str, run_day: date | None = None
) -> DataFrame:
    """Build and register one daily fact partition, defaulting to the latest silver snapshot."""
    if run_day is None:
        run_day = (
            read_table(spark, data_dir, "silver_rates")
            .agg(F.max("snapshot_date"))
            .first()[0]
        )
    lake = create_empty_lake(spark)
    silver_path = table_path(data_dir, "silver_rates")
    return gold.build_gold_day(
        spark, silver_path, lake.gold_path, generate_table_name(lake), run_day
    )


def backfill_fact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and register all daily partitions of the fact table in one run."""
    lake = create_empty_lake(spark)
    silver_df = read_table(spark, data_dir, "silver_rates")
    return gold.backfill_gold(silver_df, lake.gold_path, generate_table_name(lake))


def run_raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yield pages and T-bill payloads via bronze and silver into the registered fact table."""
    lake = create_empty_lake(spark)
    table_name = generate_table_name(lake)
    raw_to_gold.run_stages(data_dir, lake, table_name)
    return spark.table(str(table_name))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine silver rows that fail gold validation, along with their reject reason."""
    return gold.write_quarantine(
        read_table(spark, data_dir, "silver_rates"), create_empty_lake(spark).gold_path
    )


def upsert_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver into a table of gold's current rates and report the merge action per key."""
    target = marts.current_rates_table(spark, new_folder_path(spark, "current_rates"))
    marts.seed_current_rates(read_table(spark, data_dir, "gold_rates"), target)
    return marts.upsert_rates(read_table(spark, data_dir, "silver_rates"), target)


def compact_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the fact table, deduplicating each load date partition by business key."""
    table = gold_table(spark, create_empty_lake(spark).gold_path)
    table.append(read_table(spark, data_dir, "gold_rates"))
    return maintenance.compact(table)


def register_gold_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register historical gold partitions, add the latest, and summarise those in the catalog."""
    gold_df = read_table(spark, data_dir, "gold_rates")
    latest_dt = gold_df.agg(F.max("dt")).first()[0]
    lake = create_empty_lake(spark)
    table = gold_table(spark, lake.gold_path)
    table_name = generate_table_name(lake)
    table.append(gold_df.filter(col("dt") < latest_dt))
    register_table(table, table_name)
    table.append(gold_df.filter(col("dt") == latest_dt))
    register_table(table, table_name, [latest_dt])
    return quality.summarize_days(spark.table(str(table_name))).drop("rate_sum")


def current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fact per business key, with its load and version counts."""
    return facts.current_rates(read_table(spark, data_dir, "gold_rates"))


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept, superseded, rejected and late silver rows per source and day."""
    return quality.silver_quality_report(read_table(spark, data_dir, "silver_rates"))


def audit_business_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose recomputed business hash does not match the stored one."""
    return quality.audit_business_hash(read_table(spark, data_dir, "gold_rates"))


def reconcile_silver_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, extra and mismatched facts for load dates present in both silver and gold."""
    silver_df, gold_df = read_tables(spark, data_dir, "silver_rates", "gold_rates")
    return quality.reconcile_silver_gold(silver_df, gold_df)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each source expected to feed gold last delivered a valid rate."""
    return quality.source_freshness(
        *read_tables(spark, data_dir, "silver_rates", "institutions")
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date gaps in each product's rate history."""
    return quality.coverage_gaps(
        *read_tables(spark, data_dir, "gold_rates", "product_rules")
    )


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid rates that are outliers relative to their product's median."""
    return quality.rate_outliers(read_table(spark, data_dir, "gold_rates"))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of silver rates per product and month."""
    return profile.approx_rate_quantiles(read_table(spark, data_dir, "silver_rates"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct fact and entity counts in silver per day, per month and overall."""
    return profile.approx_distinct_keys(read_table(spark, data_dir, "silver_rates"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency business keys (hot keys) in silver."""
    return profile.hot_keys(read_table(spark, data_dir, "silver_rates"))
