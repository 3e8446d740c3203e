"""Build fact tables from silver: cast, validate, deduplicate by business key, and hash."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    struct,
    when,
)

from ratelake.functions.dates import iso_day, iso_time
from ratelake.functions.hashing import business_hash
from ratelake.operators.latest import dedup_latest
from ratelake.operators.parsing import with_parsed
from ratelake.schemas import GOLD_RATES, REJECTS

SERIES_KEY = ("entity_id", "product_id")
BUSINESS_KEY = ("date", *SERIES_KEY)
LOAD_KEY = ("dt", *BUSINESS_KEY)

# Deduplication keeps the row with the greatest values in these columns, compared in order.
RECENCY_COLUMNS = ("ingestion_ts", "source_file", "rate")

REQUIRED_COLUMNS = (*BUSINESS_KEY, "rate")
OUT_OF_RANGE = "rate_out_of_range"


class RateBounds(NamedTuple):
    """Exclusive lower and upper bounds for valid annual yields, in percent."""

    low: float
    high: float

    def hold(self, rate: Column) -> Column:
        """Check that a rate is within bounds. NaN fails, as Spark sorts it above every number."""
        return (rate > self.low) & (rate < self.high)


RATE_BOUNDS = RateBounds(0.0, 200.0)


def normalize_staging(silver: DataFrame) -> DataFrame:
    """Rename and cast silver columns to the fact schema, adding the snapshot date as `dt`."""
    column_mapping = {
        "entity__id": "entity_id",
        "product__id": "product_id",
        "date": "raw_date",
    }
    return with_parsed(
        silver.withColumnsRenamed(column_mapping), date=iso_day("raw_date")
    ).withColumns(
        {
            "ingestion_ts": iso_time("ingestion_ts"),
            "dt": col("snapshot_date").cast("string"),
        }
    )


def is_valid(bounds: RateBounds = RATE_BOUNDS) -> Column:
    """Return true if the business key has no nulls and the rate is in bounds, else false or null."""
    condition = bounds.hold(col("rate"))
    for col_name in BUSINESS_KEY:
        condition &= isnotnull(col_name)
    return condition


def reject_reason(bounds: RateBounds = RATE_BOUNDS) -> Column:
    """Return the first validation rule a normalized row fails, or null if the row is valid."""
    null_checks = (when(isnull(name), f"NULL_{name}") for name in REQUIRED_COLUMNS)
    return coalesce(*null_checks, when(~bounds.hold(col("rate")), OUT_OF_RANGE))


def filter_valid_rates(
    silver: DataFrame, bounds: RateBounds = RATE_BOUNDS
) -> DataFrame:
    """Normalize silver and return the rows that pass validation."""
    return normalize_staging(silver).filter(is_valid(bounds))


def filter_rejected_rates(
    silver: DataFrame, bounds: RateBounds = RATE_BOUNDS
) -> DataFrame:
    """Return exactly the normalized rows that `filter_valid_rates` drops, with a `reject_reason`."""
    validated_df = normalize_staging(silver).withColumn(
        "reject_reason", reject_reason(bounds)
    )
    return validated_df.filter("reject_reason IS NOT NULL").select(*REJECTS.names)


def dedup_by_recency(
    df: DataFrame, keys: Sequence[str] = BUSINESS_KEY, *extra_cols: str
) -> DataFrame:
    """Deduplicate to the latest row per key, keeping `RECENCY_COLUMNS` and `extra_cols`.

    If `row_seq` (position in the source file) is present, the later row wins ties within a file.
    """
    order_cols = [*RECENCY_COLUMNS, *extra_cols]
    if "row_seq" in df.columns:
        order_cols.insert(order_cols.index("rate"), "row_seq")
    return dedup_latest(df, keys, order_cols).drop("row_seq")


def build_latest_facts(valid_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the latest valid row per load date and business key, and add `business_hash`."""
    latest_df = dedup_by_recency(valid_df, LOAD_KEY, *extra_cols)
    return latest_df.withColumn("business_hash", business_hash()).select(
        *GOLD_RATES.names, *extra_cols
    )


def build_facts(silver: DataFrame, bounds: RateBounds = RATE_BOUNDS) -> DataFrame:
    """Build facts for every snapshot date in `silver` with a single shuffle.

    Validation runs before deduplication, so a newer invalid row never supersedes a valid one.
    """
    return build_latest_facts(filter_valid_rates(silver, bounds))


def current_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts or valid rows across loads to the latest `rate` per business key.

    The result has at most one row per product and date, which keeps window partitions small.
    """
    return dedup_by_recency(facts).select(*BUSINESS_KEY, "rate")


def current_rates(gold: DataFrame) -> DataFrame:
    """Return the latest row per business key, with counts of its loads and distinct rates."""
    latest_df = dedup_latest(
        gold,
        BUSINESS_KEY,
        [*RECENCY_COLUMNS, "dt"],
        first_dt=F.min("dt"),
        loads=count("*"),
        versions=count_distinct("rate"),
    )
    return latest_df.select(
        *BUSINESS_KEY,
        "rate",
        "ingestion_ts",
        "source_file",
        "dt",
        "first_dt",
        "loads",
        "versions",
    )


def compact_facts(gold: DataFrame) -> DataFrame:
    """Keep the latest row per load date and business key as is, counting duplicates in `removed`."""
    deduped_df = dedup_latest(
        gold, LOAD_KEY, [*RECENCY_COLUMNS, "business_hash"], removed=count("*") - 1
    )
    return deduped_df.select(*GOLD_RATES.names, "removed")


def merge_rates(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert `updates_df` into `target_df` by business key, recording each key's `action`.

    Both inputs must be unique by business key. An update replaces the target row only if it is
    strictly more recent, so the merge is idempotent.
    """
    old_df = target_df.select(*BUSINESS_KEY, struct(*RECENCY_COLUMNS).alias("old"))
    new_df = updates_df.select(*BUSINESS_KEY, struct(*RECENCY_COLUMNS).alias("new"))
    return (
        old_df.join(new_df, list(BUSINESS_KEY), "full")
        .withColumn("winner", greatest("old", "new"))
        .selectExpr(
            *BUSINESS_KEY,
            "winner.rate",
            "winner.ingestion_ts",
            "winner.source_file",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL OR new <= old THEN 'kept'
                    WHEN new.rate = old.rate THEN 'confirmed'
                    ELSE 'updated' END AS action""",
            "old.rate AS previous_rate",
        )
    )
