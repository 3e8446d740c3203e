"""Streaming queries over bank and mid-market quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ratelake.functions.dates import MICROS_PER_DAY, utc_day, utc_hour_start
from ratelake.operators.sequences import merge_spans
from ratelake.plans.pairs import PAIR_KEY, peso_mid_rates, filter_valid_pairs
from ratelake.plans.quotes import filter_valid_quotes
from ratelake.schemas import (
    BANK_QUOTES,
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    columns,
)
from ratelake.sources.lake_table import LakeTable
from ratelake.streaming.sinks import upsert_aggregates, for_each_batch
from ratelake.workspace import cached

LANDED_QUOTES_SCHEMA = StructType([*BANK_QUOTES, *columns(day=DATE)])

_TICK_SCHEMA = columns(fetched_at=TIMESTAMP, exchange_rate=DOUBLE)
CANDLES_SCHEMA = columns(
    base_currency=STRING,
    quote_currency=STRING,
    hour_start=TIMESTAMP,
    opening=_TICK_SCHEMA,
    closing=_TICK_SCHEMA,
    high_rate=DOUBLE,
    low_rate=DOUBLE,
    quotes=BIGINT,
    day=DATE,
)

SESSIONS_SCHEMA = columns(
    source=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    quotes=BIGINT,
    incomplete=BIGINT,
    day=DATE,
)

HOURLY_MARKET_SCHEMA = columns(
    currency=STRING,
    hour_start=TIMESTAMP,
    cheapest=columns(venta=DOUBLE, source=STRING),
    last_mid=columns(fetched_at=TIMESTAMP, mid=DOUBLE),
    day=DATE,
)


def landed_quotes_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the table of deduplicated bank quotes, partitioned by day."""
    return LakeTable(spark, path, LANDED_QUOTES_SCHEMA, "day", ("source", "fetched_at"))


def append_deduplicated_quotes(
    quotes: DataFrame, table: LakeTable, checkpoint: str
) -> DataStreamWriter:
    """Append new quotes, dropping duplicates regardless of how late they arrive.

    Duplicates share a fetch time, so only the date partitions in the batch need to be checked.
    """

    def append_batch(batch: DataFrame, _: str) -> None:
        with cached(
            batch.distinct().withColumn("day", utc_day("fetched_at"))
        ) as deduplicated:
            table.append_new(deduplicated, BANK_QUOTES.names)

    return for_each_batch(quotes, checkpoint, append_batch)


def candles_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the candles table: one row per currency pair and hour, partitioned by day."""
    return LakeTable(spark, path, CANDLES_SCHEMA, "day", (*PAIR_KEY, "hour_start"))


def track_candles(
    pairs: DataFrame, table: LakeTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain hourly open, high, low and close (OHLC) candles for each currency pair."""
    tick = struct(*_TICK_SCHEMA.names)
    single_quote_candles = filter_valid_pairs(pairs).withColumns(
        {
            "hour_start": utc_hour_start("fetched_at"),
            "day": utc_day("fetched_at"),
            "opening": tick,
            "closing": tick,
            "high_rate": col("exchange_rate"),
            "low_rate": col("exchange_rate"),
            "quotes": lit(1),
        }
    )
    return upsert_aggregates(
        single_quote_candles, table, checkpoint, _merge_candles, _merge_candles
    )


def _merge_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy(*PAIR_KEY, "hour_start", "day").agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max("high_rate").alias("high_rate"),
        F.min("low_rate").alias("low_rate"),
        F.sum("quotes").alias("quotes"),
    )


def read_candles(table: LakeTable) -> DataFrame:
    """Read the candles without the internal fields used to merge late-arriving quotes."""
    return table.read().selectExpr(
        *PAIR_KEY,
        "hour_start",
        "opening.exchange_rate AS open_rate",
        "high_rate",
        "low_rate",
        "closing.exchange_rate AS close_rate",
        "quotes",
    )


def sessions_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the sessions table: one row per source session, partitioned by current end date."""
    return LakeTable(spark, path, SESSIONS_SCHEMA, "day", ("source", "started_at"))


def track_sessions(
    quotes: DataFrame, table: LakeTable, checkpoint: str
) -> DataStreamWriter:
    """Sessionize quotes by source, starting a new session after over 24 hours of inactivity.

    Quotes from the same day always share a session, so each batch is pre-aggregated to one span
    per source and day before sorting. Sessions that ended over a day before the batch are not
    read, and only partitions with a changed session are rewritten.
    """

    def merge_batch(batch: DataFrame, batch_key: str) -> None:
        spans = batch.groupBy("source", utc_day("fetched_at").alias("day")).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("quotes"),
            expr("count_if(compra IS NULL OR venta IS NULL) AS incomplete"),
        )
        table.recover()
        with cached(spans) as new_spans:
            (start_day,) = new_spans.selectExpr("string(min(day) - 1)").first()
            days = [day for day in table.partitions() if start_day and day >= start_day]
            existing = table.read(days).join(new_spans, "source", "left_semi")
            count_columns = ["quotes", "incomplete"]
            merged = merge_spans(
                existing.unionByName(new_spans),
                ["source"],
                MICROS_PER_DAY,
                count_columns,
            )
            table.exchange(
                existing, merged.withColumn("day", utc_day("ended_at")), once=batch_key
            )

    return for_each_batch(quotes, checkpoint, merge_batch)


def market_hours_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the hourly market table, partitioned by day.

    Each row holds the cheapest bank and the latest mid-market rate for a currency and hour.
    """
    return LakeTable(
        spark, path, HOURLY_MARKET_SCHEMA, "day", ("currency", "hour_start")
    )


def track_markups(
    quotes: DataFrame,
    pairs: DataFrame,
    labels: DataFrame,
    table: LakeTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Combine the bank and mid-market streams by currency and hour.

    Each stream populates its own column of the hourly row, so arrival order does not matter and
    no stream-stream join is needed.
    """
    bank_quotes = filter_valid_quotes(quotes, labels).selectExpr(
        "currency", "fetched_at", "struct(venta, source) AS cheapest"
    )
    mid_rates = peso_mid_rates(pairs).selectExpr(
        "currency", "fetched_at", "struct(fetched_at, mid) AS last_mid"
    )
    combined = bank_quotes.unionByName(mid_rates, allowMissingColumns=True).withColumns(
        {"hour_start": utc_hour_start("fetched_at"), "day": utc_day("fetched_at")}
    )
    return upsert_aggregates(
        combined, table, checkpoint, _merge_hourly_market, _merge_hourly_market
    )


def _merge_hourly_market(hours: DataFrame) -> DataFrame:
    return hours.groupBy("currency", "hour_start", "day").agg(
        F.min("cheapest").alias("cheapest"), F.max("last_mid").alias("last_mid")
    )


def read_markups(table: LakeTable) -> DataFrame:
    """Read the cheapest bank's markup for each hour with both a bank and a mid-market quote."""
    return (
        table.read()
        .filter("cheapest IS NOT NULL AND last_mid IS NOT NULL")
        .selectExpr(
            "currency",
            "hour_start",
            "cheapest.venta AS best_venta",
            "cheapest.source AS sell_source",
            "last_mid.mid",
            "cheapest.venta / last_mid.mid AS sell_ratio",
        )
    )
