"""Data marts: current rates, rate history and validated bank quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratelake.functions.dates import utc_day
from ratelake.operators.days import collect_distinct_strings, filter_by_dates
from ratelake.plans import facts
from ratelake.plans.facts import BUSINESS_KEY, RECENCY_COLUMNS, SERIES_KEY
from ratelake.plans.history import rate_history_intervals
from ratelake.plans.quotes import validate_quotes
from ratelake.schemas import GOLD_RATES
from ratelake.sources.lake import Lake
from ratelake.sources.lake_table import LakeTable, no_rows
from ratelake.workspace import cached, materialize, run_concurrently

CURRENT_RATES = StructType(
    [GOLD_RATES[name] for name in (*BUSINESS_KEY, *RECENCY_COLUMNS)]
)


def current_rates_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the current rates table: one row per business key, partitioned by rate date."""
    return LakeTable(spark, path, CURRENT_RATES, "date", SERIES_KEY)


def seed_current_rates(gold: DataFrame, target: LakeTable) -> None:
    """Initialize the current rates table from an append-only fact table."""
    target.replace(facts.dedup_by_recency(gold), gold)


def merge_silver(silver: DataFrame, target: LakeTable) -> DataFrame:
    """Upsert valid silver rows into the current rates table, rewriting only changed partitions.

    Returns every key in the incoming date partitions, with its `action` and `previous_rate`.
    """
    target.recover()
    with cached(facts.dedup_by_recency(facts.filter_valid_rates(silver))) as incoming:
        merged = materialize(facts.merge_rates(target.read(incoming), incoming))
    if changed_dates := collect_distinct_strings(
        merged.filter("action != 'kept'"), "date"
    ):
        target.update(
            changed_dates, lambda _: filter_by_dates(merged, "date", changed_dates)
        )
    return merged


def upsert_rates(silver: DataFrame, target: LakeTable) -> DataFrame:
    """Run `merge_silver` and include the keys from all other partitions in the result."""
    merged = merge_silver(silver, target)
    unaffected_dates = set(target.partitions()).difference(
        collect_distinct_strings(merged, "date")
    )
    empty_updates = no_rows(target.spark, CURRENT_RATES)
    return merged.unionByName(
        facts.merge_rates(target.read(unaffected_dates), empty_updates)
    )


def write_rate_history(gold: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the history table, partitioned into open and closed intervals."""
    intervals = rate_history_intervals(gold).selectExpr(
        "*", "if(valid_to IS NULL, 'open', 'closed') AS state"
    )
    table = LakeTable(gold.sparkSession, path, intervals.schema, "state", SERIES_KEY)
    table.replace(intervals, ["open", "closed"])
    return table.read().drop("state")


def conform_quotes(quotes: DataFrame, labels: DataFrame, lake: Lake) -> DataFrame:
    """Validate `quotes` and overwrite their daily partitions in the quote and quarantine tables.

    Returns the union of both stored tables.
    """
    with cached(
        validate_quotes(quotes, labels).withColumn("day", utc_day("fetched_at"))
    ) as validated:
        run_concurrently(
            lake.spark,
            lambda: lake.quotes.replace(validated.filter("verdict = 'ok'"), validated),
            lambda: lake.rejected_quotes.replace(
                validated.filter("verdict != 'ok'"), validated
            ),
        )
    return lake.quotes.read().unionByName(lake.rejected_quotes.read()).drop("day")
