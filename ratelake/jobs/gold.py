"""Silver to gold: build and register the fact table, and quarantine rejected rows."""

from collections.abc import Sequence
from datetime import date
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratelake.operators.days import collect_distinct_strings
from ratelake.plans import facts
from ratelake.sources.catalog import TableName, register_table
from ratelake.sources.lake import gold_table, read_silver, rejects_table
from ratelake.sources.lake_table import LakeTable
from ratelake.sources.legacy_silver import read_silver_days
from ratelake.workspace import run_concurrently

WriteMode = Literal["replace", "refresh", "append"]


def build_gold_day(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    table_name: TableName,
    run_date: date,
    mode: WriteMode = "replace",
    legacy_silver: bool = False,
) -> DataFrame:
    """Build one daily fact partition from all silver sources and return it from the catalog.

    Raises `FileNotFoundError` if there is no silver data for `run_date`. Set `legacy_silver` to
    read per-source directories whose files may have inconsistent column types.
    """
    if legacy_silver:
        silver = read_silver_days(spark, silver_path, [run_date])
    else:
        silver = read_silver(spark, silver_path, [run_date.isoformat()])
    if silver.isEmpty():
        raise FileNotFoundError(f"No silver under {silver_path} for {run_date}")
    write_gold(silver, gold_path, table_name, [run_date.isoformat()], mode)
    return spark.table(str(table_name)).filter(col("dt") == run_date.isoformat())


def backfill_gold(
    silver: DataFrame, gold_path: str, table_name: TableName, days: Sequence[str] = ()
) -> DataFrame:
    """Backfill every date in `silver` in a single pass and return the table from the catalog.

    If the dates are known from the partition directories, pass them as `days` to avoid a scan.
    """
    write_gold(
        silver,
        gold_path,
        table_name,
        days or collect_distinct_strings(silver, "snapshot_date"),
    )
    return silver.sparkSession.table(str(table_name))


def write_gold(
    silver: DataFrame,
    gold_path: str,
    table_name: TableName,
    days: Sequence[str],
    mode: WriteMode = "replace",
) -> None:
    """Write and register the fact partitions for `days`, and quarantine rejected rows.

    `silver` must contain all rows for those days. "replace" overwrites each partition, clearing
    any that no longer has rows. "refresh" does the same but skips partitions whose rows are
    unchanged. "append" preserves earlier loads.
    """
    if mode not in get_args(WriteMode):
        raise ValueError(f"Unknown write mode: {mode!r}")
    spark = silver.sparkSession

    def write(table: LakeTable, df: DataFrame) -> None:
        if mode == "append":
            table.append(df)
        elif mode == "refresh":
            table.refresh(df, days)
        else:
            table.replace(df, days)

    gold = gold_table(spark, gold_path)
    run_concurrently(
        spark,
        lambda: write(gold, facts.build_facts(silver)),
        lambda: write(
            rejects_table(spark, gold_path), facts.filter_rejected_rates(silver)
        ),
    )
    register_table(gold, table_name, days)


def write_quarantine(silver: DataFrame, gold_path: str) -> DataFrame:
    """Overwrite the quarantine partitions for the dates in `silver` and return the full table."""
    rejects = rejects_table(silver.sparkSession, gold_path)
    rejects.replace(
        facts.filter_rejected_rates(silver), silver.selectExpr("snapshot_date AS dt")
    )
    return rejects.read()
