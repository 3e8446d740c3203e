"""Central bank time series: treasury-bill yields and official exchange rates."""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    transform,
    trunc,
    when,
)

from ratelake.functions.dates import day_first, utc_day
from ratelake.functions.numbers import to_number
from ratelake.operators.balance import summary_join, with_group_aggregates
from ratelake.operators.latest import dedup_latest
from ratelake.operators.parsing import with_parsed
from ratelake.plans.extract import status_code
from ratelake.sources.series_json import parse_payloads
from ratelake.workspace import materialize

BILL_FEED = "cetes"

# Maps each official exchange-rate series ID to its currency code.
FX_SERIES = {"SF43718": "USD", "SF46410": "EUR", "SF46407": "GBP", "SF46406": "JPY"}

# How each FX feed handles a failed payload; see `mark_accepted_payloads`.
FX_ERROR_POLICIES = {"fx_daily": "skip", "fx_month": "fail"}

# SQL expressions for the observations of a payload's first series and of all its series, in order.
FIRST_SERIES_OBSERVATIONS = "get(series, 0).datos"
ALL_OBSERVATIONS = """flatten(transform(series, s -> transform(
    coalesce(s.datos, array()),
    d -> struct(s.idSerie AS serie_id, s.titulo AS titulo, d.fecha AS fecha, d.dato AS dato))))"""


def payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Replace each payload's `body` with `series`, an `observations` count, `status` and `reason`.

    Treasury-bill payloads contain several series; for other feeds only the first is counted.
    """
    observation_count = expr(f"""bigint(coalesce(if(
            feed = '{BILL_FEED}',
            array_size(flatten(array_compact(series.datos))),
            array_size({FIRST_SERIES_OBSERVATIONS})), 0))""")
    reason = expr("""CASE WHEN NOT has_body THEN 'no_input'
                WHEN NOT is_json THEN 'bad_json'
                WHEN coalesce(array_size(series), 0) = 0 THEN 'no_container'
                WHEN observations = 0 THEN 'no_rows'
                ELSE 'ok' END""")
    return (
        parse_payloads(payloads)
        .withColumn("observations", observation_count)
        .withColumn("reason", reason)
        .withColumn("status", status_code())
        .drop("has_body", "is_json")
    )


def run_state(all_ok: Column, any_ok: Column) -> Column:
    """Return `complete`, `partial` or `failed` when all, some or no payloads in a run are valid."""
    return when(all_ok, "complete").when(any_ok, "partial").otherwise("failed")


def payload_status(payloads: DataFrame) -> DataFrame:
    """Return each payload's parse outcome along with the overall state of its run."""
    columns = (
        "payload_id",
        "run_id",
        "source",
        "feed",
        "status",
        "reason",
        "observations",
    )
    outcomes = materialize(payload_outcomes(payloads).select(*columns))
    is_ok = col("reason") == "ok"
    return with_group_aggregates(
        outcomes, ["run_id"], "payload_id", all_ok=(F.min, is_ok), any_ok=(F.max, is_ok)
    ).select(*columns, run_state(col("all_ok"), col("any_ok")).alias("run_state"))


def _explode_observations(parsed: DataFrame, observations_expr: str) -> DataFrame:
    passthrough_cols = parsed.drop("series").columns
    exploded = posexplode(expr(observations_expr)).alias("row_seq", "_observation")
    return parsed.select(*passthrough_cols, exploded).select(
        *passthrough_cols, "row_seq", "_observation.*"
    )


def flatten_series(parsed: DataFrame) -> DataFrame:
    """Explode all series to one row per observation, taking `serie_id` from the payload body."""
    return _explode_observations(parsed.drop("serie_id"), ALL_OBSERVATIONS)


def flatten_fx_series(parsed: DataFrame) -> DataFrame:
    """Explode each payload's first series to one row per observation, with `date` and `valor`."""
    observations = _explode_observations(parsed, FIRST_SERIES_OBSERVATIONS)
    return with_parsed(observations, date=day_first("fecha"), valor=to_number("dato"))


def lookup_series_currency(payloads: DataFrame) -> DataFrame:
    """Filter to payloads requested for an official FX series and add the currency as `divisa`."""
    currency_map = map_from_arrays(lit(list(FX_SERIES)), lit(list(FX_SERIES.values())))
    series_id = col("serie_id")
    return payloads.filter(series_id.isin(*FX_SERIES)).withColumn(
        "divisa", currency_map[series_id]
    )


def mark_accepted_payloads(
    outcomes: DataFrame, on_error: Literal["skip", "fail"]
) -> DataFrame:
    """Add an `accepted` flag marking the FX payloads to include in their run's combined table.

    With `skip`, only failed payloads are rejected. With `fail`, a run is accepted only if it
    requested every currency and none of its payloads failed.
    """
    is_ok = col("reason") == "ok"
    if on_error == "skip":
        return outcomes.withColumn("accepted", is_ok)
    if on_error != "fail":
        raise ValueError(f"Unknown error policy: {on_error!r}")
    run_checks = {
        f"_has_{code}": (F.max, col("divisa") == code) for code in FX_SERIES.values()
    }
    run_checks["_all_ok"] = (F.min, is_ok)
    with_checks = with_group_aggregates(
        outcomes, ["run_id"], "payload_id", **run_checks
    )
    return with_checks.withColumn("accepted", least(*run_checks)).drop(*run_checks)


def series_in_range(
    outcomes: DataFrame,
    start: Column | date | None = None,
    end: Column | date | None = None,
) -> DataFrame:
    """Replace `series` with `rows`, the first series' observations from `start` through `end`.

    The range defaults to month-to-date as of the fetch date.
    """
    fetch_date = utc_day("fetched_at")
    start_date = trunc(fetch_date, "month") if start is None else lit(start)
    end_date = fetch_date if end is None else lit(end)

    def add_date_and_seq(observation: Column, position: Column) -> Column:
        with_date = observation.withField("date", day_first(observation["fecha"]))
        return with_date.withField("row_seq", position)

    rows = transform(expr(FIRST_SERIES_OBSERVATIONS), add_date_and_seq)
    in_range = F.filter(rows, lambda row: row["date"].between(start_date, end_date))
    return outcomes.withColumn("rows", in_range).drop("series")


def parse_fx_payloads(
    payloads: DataFrame, feed: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Parse an FX feed's payloads, adding their outcome and the `rows` from `series_in_range`.

    The daily feed ignores `start` and `end` because it requests the day before the fetch date.
    """
    if feed == "fx_daily":
        start = end = date_sub(utc_day("fetched_at"), 1)
    feed_payloads = lookup_series_currency(payloads.filter(col("feed") == feed))
    return series_in_range(payload_outcomes(feed_payloads), start, end)


def explode_fx_observations(flagged_payloads: DataFrame) -> DataFrame:
    """Explode accepted `parse_fx_payloads` output into observations with `date` and `valor`."""
    observations = (
        flagged_payloads.filter("accepted").select("*", inline("rows")).drop("rows")
    )
    return observations.withColumn("valor", to_number("dato"))


def dated_observations(payloads: DataFrame) -> DataFrame:
    """Return every observation that has a series ID, a valid date and a numeric value."""
    return (
        flatten_series(parse_payloads(payloads))
        .transform(with_parsed, date=day_first("fecha"), value=to_number("dato"))
        .filter("serie_id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL")
        .select(
            "source", "serie_id", "date", "value", "payload_id", "fetched_at", "row_seq"
        )
    )


def latest_observation(payloads: DataFrame, as_of: date) -> DataFrame:
    """Return the latest value per source and series on or before `as_of`, as last revised."""
    observations = dated_observations(payloads).filter(col("date") <= as_of)
    order_by = ["date", "fetched_at", "payload_id", "row_seq", "value"]
    latest = dedup_latest(observations, ["source", "serie_id"], order_by)
    return latest.select(
        "source", "serie_id", "date", "value", "payload_id", "fetched_at"
    )


def series_revisions(payloads: DataFrame) -> DataFrame:
    """List the observations for which a source published more than one value."""
    key = ["source", "serie_id", "date"]
    observations = materialize(dated_observations(payloads))
    payload_counts = observations.groupBy(*key).agg(
        count_distinct("payload_id").alias("payloads")
    )
    version = struct("fetched_at", "payload_id", "row_seq", "value")
    return (
        observations.groupBy(*key)
        .agg(
            F.min(version).alias("initial"),
            F.max(version).alias("final"),
            count_distinct("value").alias("versions"),
        )
        .filter("versions > 1")
        .join(payload_counts, key)
        .selectExpr(
            *key,
            "initial.value AS initial_value",
            "final.value AS final_value",
            "initial.fetched_at AS first_seen",
            "final.fetched_at AS last_seen",
            "versions",
            "payloads",
        )
    )


def mirror_disagreements(payloads: DataFrame) -> DataFrame:
    """List the sources whose latest value for an observation differs from the consensus.

    A mismatch indicates a missed revision or a corrupted value. The consensus is the most common
    value across sources, with ties broken by the latest fetch time.
    """
    key = ["serie_id", "date"]
    order_by = ["fetched_at", "payload_id", "row_seq", "value"]
    latest = materialize(
        dedup_latest(dated_observations(payloads), ["source", *key], order_by)
    )
    value_counts = latest.groupBy(*key, col("value").alias("consensus")).agg(
        count("*").alias("agreeing"), F.max("fetched_at").alias("confirmed_at")
    )
    consensus = dedup_latest(
        value_counts,
        key,
        ["agreeing", "confirmed_at", "consensus"],
        sources=F.sum("agreeing"),
    )
    return (
        summary_join(latest, consensus, key, spread_by="source")
        .filter("value != consensus")
        .select(
            "source", *key, "value", "fetched_at", "consensus", "agreeing", "sources"
        )
    )


def official_fixings(payloads: DataFrame) -> DataFrame:
    """Return the most recently fetched positive `fixing` per `currency` and `fixing_date`."""
    fixings = (
        flatten_fx_series(parse_payloads(lookup_series_currency(payloads)))
        .withColumnsRenamed(
            {"divisa": "currency", "date": "fixing_date", "valor": "fixing"}
        )
        .filter("fixing_date IS NOT NULL AND fixing > 0")
    )
    key = ["currency", "fixing_date"]
    return dedup_latest(fixings, key, ["fetched_at", "payload_id", "fixing"]).select(
        *key, "fixing"
    )
