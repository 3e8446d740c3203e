"""Build and register the daily exchange rate fact table, and quarantine rejected rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratelake.operators.days import (
    collect_distinct_strings,
    filter_by_utc_dates,
    filter_by_dates,
)
from ratelake.plans import fx_facts, series
from ratelake.plans.facts import RateBounds
from ratelake.sources.catalog import TableName, register_table
from ratelake.sources.lake import Lake
from ratelake.sources.tables import read_tables
from ratelake.workspace import cached, materialize, run_concurrently

_FEEDS = ("bank_quotes", "currency_labels", "pair_quotes", "series_payloads")


def build_fx_gold(
    data_dir: str,
    lake: Lake,
    table_name: TableName,
    days: Sequence[str] | None = None,
    bounds: RateBounds = fx_facts.FX_BOUNDS,
) -> DataFrame:
    """Overwrite partitions for `days` (default: all feed dates) and return the catalog table."""
    spark = lake.spark
    quotes, labels, pairs, payloads = read_tables(spark, data_dir, *_FEEDS)
    rates = fx_facts.bank_rates(filter_by_utc_dates(quotes, "fetched_at", days), labels)
    rates = rates.union(
        fx_facts.mid_rates(filter_by_utc_dates(pairs, "fetched_at", days))
    )
    for feed, on_error in series.FX_ERROR_POLICIES.items():
        flagged_payloads = series.mark_accepted_payloads(
            materialize(series.parse_fx_payloads(payloads, feed)), on_error
        )
        rates = rates.union(
            fx_facts.official_rates(series.explode_fx_observations(flagged_payloads))
        )
    with cached(filter_by_dates(rates, "date", days)) as filtered_rates:
        days = (
            collect_distinct_strings(filtered_rates, "date") if days is None else days
        )
        run_concurrently(
            spark,
            lambda: lake.fx_facts.replace(
                fx_facts.build_fx_facts(filtered_rates, bounds), days
            ),
            lambda: lake.fx_rejects.replace(
                fx_facts.filter_rejected_fx_rates(filtered_rates, bounds), days
            ),
        )
    register_table(lake.fx_facts, table_name, days)
    return spark.table(str(table_name)).select(*lake.fx_facts.schema.names)
