"""Publish bronze files and their silver rows so consumers can fetch them by source and day."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    octet_length,
    sort_array,
    struct,
)

from ratelake.functions.paths import output_key
from ratelake.jobs.clean import clean_bill_files, clean_yield_files
from ratelake.operators.days import collect_distinct_strings
from ratelake.operators.latest import first_row_per_key
from ratelake.plans.conform import SOURCE_DAY_KEY
from ratelake.sources.csv_text import count_records
from ratelake.sources.lake import Lake
from ratelake.workspace import cached

# Matches the date at the end of a yield or bill file path.
_DAY_IN_NAME = re.compile(r"(\d{4})-?(\d\d)-?(\d\d)(?:/data|_\d{6})\.csv\Z")


def publish_files(
    files: DataFrame, institutions: DataFrame, rules: DataFrame, lake: Lake
) -> None:
    """Publish the latest rendered file per path and clean the affected source days into silver."""
    published = lake.published_files
    latest_first = [desc("modified_at"), desc("file_id")]
    published.recover()
    with cached(files) as incoming:
        days = collect_distinct_strings(incoming, "day")
        existing = published.read(days).join(incoming, "path", "left_semi")
        published.exchange(
            existing,
            first_row_per_key(existing.unionByName(incoming), ["path"], latest_first),
        )
        source_days = incoming.select("source", "day").distinct()
        affected_files = published.read(days).join(
            source_days, source_days.columns, "left_semi"
        )
        for clean in clean_yield_files, clean_bill_files:
            clean(affected_files, institutions, rules, lake)


def fetch_source_day(lake: Lake, source: str, day: str) -> DataFrame:
    """Return a source's published files for a `yyyy-mm-dd` day, or raise `FileNotFoundError`."""
    files = lake.published_files.read([day]).filter(col("source") == source)
    return _require_rows(files, f"{source} on {day}")


def fetch_file(lake: Lake, path: str) -> DataFrame:
    """Return the published file at `path`, or raise `FileNotFoundError`."""
    days = ["-".join(parts) for parts in _DAY_IN_NAME.findall(path)]
    return _require_rows(
        lake.published_files.read(days).filter(col("path") == path), path
    )


def fetch_silver(lake: Lake, source: str, day: str) -> DataFrame:
    """Return a source's silver rows for a `yyyy-mm-dd` day, or raise `FileNotFoundError`."""
    silver = lake.silver.read([day]).filter(col("source") == source)
    return _require_rows(silver, f"the silver of {source} on {day}")


def describe_published(lake: Lake) -> DataFrame:
    """List every published file with its size and the silver rows derived from it."""
    rows_agg = sort_array(collect_list(struct("row_seq", "product__id", "rate"))).alias(
        "rows"
    )
    silver = (
        lake.silver.read()
        .groupBy(*SOURCE_DAY_KEY, col("source_file").alias("path"))
        .agg(rows_agg)
    )
    cleaned = silver.select(
        "path", output_key(*SOURCE_DAY_KEY, "silver").alias("silver_path"), "rows"
    )
    file_stats = lake.published_files.read().select(
        "path",
        "source",
        "day",
        octet_length("content").cast("bigint").alias("n_bytes"),
        count_records("content").alias("records"),
    )
    return file_stats.join(cleaned, "path", "left").selectExpr(
        "* EXCEPT (rows)", "rows.product__id AS product_ids", "rows.rate AS rates"
    )


def _require_rows(df: DataFrame, description: str) -> DataFrame:
    if df.isEmpty():
        raise FileNotFoundError(f"Nothing is published for {description}")
    return df
