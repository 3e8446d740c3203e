"""End-to-end pipeline for yields and bills.

Stages exchange data only through the lake, so each can run independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ratelake.jobs.gold import write_gold
from ratelake.jobs.load_series import load_bills
from ratelake.jobs.scrape import scrape_yields
from ratelake.operators.balance import lookup_join
from ratelake.operators.days import filter_by_utc_dates, filter_by_dates
from ratelake.operators.latest import dedup_latest
from ratelake.plans.conform import (
    SOURCE_DAY_KEY,
    conform_series,
    conform_yields,
    add_provenance,
)
from ratelake.plans.series import BILL_FEED
from ratelake.sources.catalog import TableName
from ratelake.sources.csv_text import null_if_missing
from ratelake.sources.lake import Lake
from ratelake.sources.tables import read_table
from ratelake.workspace import cached, run_concurrently

STAGES = ("bronze", "silver", "gold")


def run_stages(
    data_dir: str,
    lake: Lake,
    gold_table_name: TableName,
    stages: Sequence[str] = STAGES,
    days: Sequence[str] | None = None,
) -> None:
    """Run the selected stages on the input tables in `data_dir`, optionally limited to `days`."""
    if unknown := set(stages).difference(STAGES):
        raise ValueError(f"Unknown stages: {sorted(unknown)}")

    def read_input(table_name: str) -> DataFrame:
        return read_table(lake.spark, data_dir, table_name)

    if "bronze" in stages:
        run_bronze_stage(
            read_input("page_snapshots"), read_input("series_payloads"), lake, days
        )
    if "silver" in stages:
        run_silver_stage(
            read_input("institutions"), read_input("product_rules"), lake, days
        )
    if "gold" in stages:
        run_gold_stage(lake, gold_table_name, days)


def run_bronze_stage(
    pages: DataFrame, payloads: DataFrame, lake: Lake, days: Sequence[str] | None = None
) -> None:
    """Extract yield pages and bill payloads into bronze CSV and report any failures."""
    run_concurrently(
        lake.spark,
        lambda: scrape_yields(filter_by_dates(pages, "snapshot_date", days), lake),
        lambda: load_bills(filter_by_utc_dates(payloads, "fetched_at", days), lake),
    )


def run_silver_stage(
    institutions: DataFrame,
    rules: DataFrame,
    lake: Lake,
    days: Sequence[str] | None = None,
) -> None:
    """Conform bronze to silver, using the latest non-empty bill payload per source and day.

    Existing silver rows are deleted for any source and day whose page failed extraction.
    """
    bronze_bills = lake.bronze_feed(BILL_FEED).read(days)
    with (
        cached(lake.bronze_yields.read(days).drop("source_url")) as yields,
        cached(bronze_bills.withColumnRenamed("fetch_date", "snapshot_date")) as bills,
    ):
        source_days = (
            lake.scraped_days.read(days)
            .unionByName(yields.select(*SOURCE_DAY_KEY))
            .unionByName(bills.select(*SOURCE_DAY_KEY))
        )
        conformed = _conform(yields, bills, institutions, rules)
        lake.silver.replace_groups(conformed, source_days.distinct())


def _conform(
    yields: DataFrame, bills: DataFrame, institutions: DataFrame, rules: DataFrame
) -> DataFrame:
    latest_payloads = dedup_latest(bills, SOURCE_DAY_KEY, ["fetched_at", "payload_id"])
    latest_bills = bills.join(latest_payloads, "payload_id", "left_semi")
    normalized_yields = yields.withColumn("producto", null_if_missing(col("producto")))
    null_entity_id = {"entity_id": lit(None)}
    yield_records = add_provenance(normalized_yields, "fetched_at", col("path"))
    bill_records = add_provenance(
        latest_bills, "fetched_at", expr("'payload/' || payload_id")
    )
    conformed = conform_yields(
        yield_records.withColumns(null_entity_id), rules
    ).unionByName(conform_series(bill_records.withColumns(null_entity_id), rules))
    entities = institutions.selectExpr("source", "entity_id AS entity__id").dropna()
    return lookup_join(
        conformed.drop("entity__id"), entities, ["source"], "source_file", "left"
    )


def run_gold_stage(
    lake: Lake, table_name: TableName, days: Sequence[str] | None = None
) -> None:
    """Rebuild and register daily fact partitions from silver, and quarantine rejected rows."""
    write_gold(
        lake.silver.read(days), lake.gold_path, table_name, lake.silver.partitions(days)
    )
