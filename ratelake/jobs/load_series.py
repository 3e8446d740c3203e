"""Raw to bronze: ingest the central bank's API responses."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from ratelake.functions.dates import utc_day
from ratelake.functions.numbers import to_number
from ratelake.plans import series
from ratelake.sources.lake import Lake
from ratelake.workspace import cached, run_concurrently


class LoadReport(NamedTuple):
    """The outcome of each payload, and the state, record count and destination of each run."""

    payloads: DataFrame
    runs: DataFrame


def load_bills(payloads: DataFrame, lake: Lake) -> LoadReport:
    """Append all observations from treasury bill payloads to bronze."""
    parsed = series.payload_outcomes(payloads.filter(col("feed") == series.BILL_FEED))
    with cached(parsed) as outcomes:
        records = series.flatten_series(outcomes).withColumn("tasa", to_number("dato"))
        validated = series.mark_accepted_payloads(outcomes, on_error="skip")
        return _write_bronze_and_reports(validated, records, lake, series.BILL_FEED)


def load_fx_daily(payloads: DataFrame, lake: Lake) -> LoadReport:
    """Append official FX rates for the day before each run to bronze, skipping failed series."""
    return _load_fx(series.parse_fx_payloads(payloads, "fx_daily"), lake, "fx_daily")


def load_fx_range(
    payloads: DataFrame, lake: Lake, start: date | None = None, end: date | None = None
) -> LoadReport:
    """Append official FX rates for a date range to bronze, all or nothing per run.

    The range defaults to month-to-date as of each payload's fetch time.
    """
    return _load_fx(
        series.parse_fx_payloads(payloads, "fx_month", start, end), lake, "fx_month"
    )


def _load_fx(parsed: DataFrame, lake: Lake, feed: str) -> LoadReport:
    with cached(parsed):
        validated = series.mark_accepted_payloads(
            parsed, series.FX_ERROR_POLICIES[feed]
        )
        return _write_bronze_and_reports(
            validated, series.explode_fx_observations(validated), lake, feed
        )


def _write_bronze_and_reports(
    validated: DataFrame, records: DataFrame, lake: Lake, feed: str
) -> LoadReport:
    """Append records not already in bronze, then write the payload and run reports."""
    bronze = lake.bronze_feed(feed)
    with_fetch_date = records.withColumn("fetch_date", utc_day("fetched_at"))
    bronze.append_new(with_fetch_date, ["payload_id", "row_seq"])
    outcomes = validated.select(
        "payload_id",
        "run_id",
        "source",
        "serie_id",
        "status",
        "reason",
        "observations",
        "accepted",
    )
    reports = run_concurrently(
        lake.spark,
        lambda: lake.write_report(f"{feed}_payloads", outcomes),
        lambda: lake.write_report(
            f"{feed}_runs", _build_run_report(validated, records, bronze.path)
        ),
    )
    return LoadReport(*reports)


def _build_run_report(
    validated: DataFrame, records: DataFrame, destination: str
) -> DataFrame:
    runs = validated.groupBy("run_id").agg(
        series.run_state(F.min("accepted"), F.max("accepted")).alias("state"),
        count_if(col("reason") != "ok").alias("failed_payloads"),
    )
    return (
        runs.join(
            records.groupBy("run_id").agg(count("*").alias("records")), "run_id", "left"
        )
        .fillna({"records": 0})
        .withColumn("destination", when(col("records") > 0, destination))
    )
