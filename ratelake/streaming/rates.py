"""Streaming queries over silver that maintain the latest rates and a rate change feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit
from pyspark.sql.streaming import DataStreamWriter

from ratelake.functions.hashing import hash_bucket
from ratelake.jobs.marts import current_rates_table
from ratelake.operators.days import collect_distinct_strings
from ratelake.operators.latest import dedup_latest
from ratelake.plans import facts
from ratelake.plans.facts import BUSINESS_KEY, RECENCY_COLUMNS, SERIES_KEY
from ratelake.plans.history import product_date_window, rate_changes
from ratelake.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, columns
from ratelake.sources.lake_table import LakeTable
from ratelake.streaming.sinks import append_to_log, for_each_batch
from ratelake.workspace import cached, materialize, scratch_folder

NUM_BUCKETS = 8
COMPACTION_INTERVAL_BATCHES = 64

# The previous and next rates are nearly always within this many days, so wider scans are rare.
NEIGHBOR_SEARCH_DAYS = 8

DATE_RANGES_SCHEMA = columns(
    entity_id=BIGINT, product_id=BIGINT, first_date=DATE, last_date=DATE, bucket=INT
)

LATEST_RATES_SCHEMA = columns(
    entity_id=BIGINT,
    product_id=BIGINT,
    date=DATE,
    rate=DOUBLE,
    ingestion_ts=TIMESTAMP,
    source_file=STRING,
    first_date=DATE,
    observations=BIGINT,
    bucket=INT,
)

RATE_CHANGES_SCHEMA = columns(
    entity_id=BIGINT,
    product_id=BIGINT,
    date=DATE,
    rate=DOUBLE,
    previous_date=DATE,
    previous_rate=DOUBLE,
    direction=STRING,
)


def board_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the log of latest rates per entity and product, partitioned by hash bucket."""
    return LakeTable(spark, path, LATEST_RATES_SCHEMA, "bucket", SERIES_KEY)


def read_latest_rates(table: LakeTable) -> DataFrame:
    """Read the latest rate for each entity and product."""
    return _deduplicate_rate_log(table.read()).drop("bucket")


def _deduplicate_rate_log(log: DataFrame) -> DataFrame:
    # `observations` increases with every update, so it acts as the row version.
    order = ["observations", "date", *RECENCY_COLUMNS, "first_date"]
    return dedup_latest(log, [*SERIES_KEY, "bucket"], order).select(
        *LATEST_RATES_SCHEMA.names
    )


def track_latest_rates(
    silver: DataFrame,
    table: LakeTable,
    checkpoint: str,
    compact_every: int = COMPACTION_INTERVAL_BATCHES,
) -> DataStreamWriter:
    """Maintain the latest valid rate for each product, writing only the products that change.

    The state store holds one row per product, so it does not grow over time. It emits complete
    rows, which makes the upsert idempotent.
    """
    latest = dedup_latest(
        facts.filter_valid_rates(silver),
        SERIES_KEY,
        ["date", *RECENCY_COLUMNS],
        first_date=F.min("date"),
        observations=count("*"),
    ).withColumn("bucket", hash_bucket(NUM_BUCKETS, *SERIES_KEY))

    def upsert_batch(batch: DataFrame, batch_key: str) -> None:
        append_to_log(table, batch, _deduplicate_rate_log, batch_key, compact_every)

    return for_each_batch(latest, checkpoint, upsert_batch).outputMode("update")


def changes_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the rate changes table: one row per increase or decrease, partitioned by date."""
    return LakeTable(spark, path, RATE_CHANGES_SCHEMA, "date", SERIES_KEY)


class RateMemory(NamedTuple):
    """State tables for the change feed: all current rates and each product's date range."""

    current: LakeTable
    extents: LakeTable

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "RateMemory":
        """Return the state tables located under `folder`."""
        date_ranges = LakeTable(
            spark, f"{folder}/rate_extents", DATE_RANGES_SCHEMA, "bucket", SERIES_KEY
        )
        return cls(current_rates_table(spark, f"{folder}/current_rates"), date_ranges)


def track_rate_changes(
    silver: DataFrame, state: RateMemory, changes: LakeTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain the rate changes table, updating or deleting rows when late data arrives.

    A new or restated rate affects only its own date and the product's next observed date, so only
    those partitions are rewritten. Current rates are written last, so replaying a partially
    applied batch recomputes the same updates.
    """
    spark = silver.sparkSession
    current = state.current

    def merge_batch(batch: DataFrame, batch_key: str) -> None:
        current.recover()
        with scratch_folder(spark, "batch") as scratch_dir:
            with cached(
                facts.dedup_by_recency(facts.filter_valid_rates(batch))
            ) as incoming:
                merged = facts.merge_rates(current.read(incoming), incoming)
                updates = materialize(
                    merged.filter("action != 'kept'"), f"{scratch_dir}/news"
                )
            if days := collect_distinct_strings(updates, "date"):
                changed_rates = updates.filter("action != 'confirmed'").select(
                    *BUSINESS_KEY, "rate"
                )
                _update_rate_changes(
                    changes,
                    _load_rates_with_neighbors(state, changed_rates, scratch_dir),
                )
                date_ranges = _compute_date_ranges(
                    updates.filter("action = 'inserted'")
                )
                append_to_log(
                    state.extents,
                    date_ranges,
                    _merge_date_ranges,
                    batch_key,
                    COMPACTION_INTERVAL_BATCHES,
                )
                rows = updates.select(*current.schema.names)
                current.update(
                    days, lambda existing: facts.dedup_by_recency(existing.union(rows))
                )

    return for_each_batch(silver, checkpoint, merge_batch)


def _compute_date_ranges(rates: DataFrame) -> DataFrame:
    bounds = dict.fromkeys(("first_date", "last_date"), col("date"))
    return _merge_date_ranges(
        rates.withColumns(bounds | {"bucket": hash_bucket(NUM_BUCKETS, *SERIES_KEY)})
    )


def _merge_date_ranges(extents: DataFrame) -> DataFrame:
    return extents.groupBy(*SERIES_KEY, "bucket").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )


def _load_rates_with_neighbors(
    state: RateMemory, changed_rates: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return `changed_rates` along with at least the previous and next stored rate for each.

    For a rate outside its product's date range, the neighbor is the nearest endpoint. Within the
    range, nearby partitions are read; the full range is scanned only if a rate falls in a longer gap.
    """
    join_keys = list(SERIES_KEY)
    date_ranges = _merge_date_ranges(
        state.extents.read().join(changed_rates, join_keys, "left_semi")
    ).drop("bucket")
    rates_with_ranges = materialize(
        changed_rates.join(date_ranges, join_keys, "left"), f"{scratch_dir}/placed"
    )

    def union_existing_rates(days: list[str], subdir: str) -> DataFrame:
        existing = (
            state.current.read(days)
            .select(*changed_rates.columns)
            .join(changed_rates, join_keys, "left_semi")
        )
        unchanged = existing.join(changed_rates, list(BUSINESS_KEY), "left_anti")
        flagged = rates_with_ranges.withColumn("moved", lit(True))
        return materialize(
            flagged.unionByName(unchanged, allowMissingColumns=True),
            f"{scratch_dir}/{subdir}",
        )

    search_days_expr = expr(f"""explode(CASE WHEN date > last_date THEN array(last_date)
                         WHEN date < first_date THEN array(first_date)
                         ELSE transform(sequence(-{NEIGHBOR_SEARCH_DAYS}, {NEIGHBOR_SEARCH_DAYS}), n -> date + n) END)
            AS day""")
    days = collect_distinct_strings(
        rates_with_ranges.filter("first_date IS NOT NULL").select(search_days_expr),
        "day",
    )
    rate_history = union_existing_rates(days, "nearby")
    preceding_count, following_count = (
        count("*").over(product_date_window().rangeBetween(*frame))
        for frame in ((-NEIGHBOR_SEARCH_DAYS, -1), (1, NEIGHBOR_SEARCH_DAYS))
    )
    neighbor_counts = rate_history.withColumns(
        {"before": preceding_count, "after": following_count}
    )
    rates_in_gaps = neighbor_counts.filter(
        "date > first_date AND before = 0 OR date < last_date AND after = 0"
    )
    start_day, end_day = rates_in_gaps.selectExpr(
        "string(min(first_date))", "string(max(last_date))"
    ).first()
    if start_day is None:
        return rate_history
    days_in_range = [
        day for day in state.current.partitions() if start_day <= day <= end_day
    ]
    return union_existing_rates(days + days_in_range, "spans")


def _update_rate_changes(changes: LakeTable, rate_history: DataFrame) -> None:
    join_keys = list(BUSINESS_KEY)
    is_affected = coalesce("moved", lag("moved").over(product_date_window()))
    flagged = rate_history.withColumn("affected", is_affected)
    changes.recover()
    with cached(flagged.filter("affected").select(*join_keys)) as affected_keys:
        stale = changes.read(affected_keys).join(affected_keys, join_keys, "left_semi")
        changes.exchange(stale, rate_changes(flagged).filter("affected"))
