"""Streaming ingestion of page snapshots through the bronze, silver and gold layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode_outer
from pyspark.sql.streaming import DataStreamWriter

from ratelake.functions.dates import utc_day
from ratelake.jobs.gold import write_gold
from ratelake.operators.days import collect_distinct_strings, filter_by_dates
from ratelake.operators.latest import first_row_per_key
from ratelake.plans import conform, extract
from ratelake.plans.conform import SOURCE_DAY_KEY
from ratelake.plans.layouts import PAGE_LAYOUTS, Layout
from ratelake.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, columns
from ratelake.sources.catalog import TableName, register_table
from ratelake.sources.lake import (
    Lake,
    gold_table,
    read_silver,
    rejects_table,
    silver_table,
)
from ratelake.sources.lake_table import LakeTable
from ratelake.streaming.sinks import for_each_batch
from ratelake.workspace import cached

PAGE_ROWS_SCHEMA = columns(
    doc_id=BIGINT,
    row_seq=INT,
    source=STRING,
    layout=STRING,
    label=STRING,
    rate_text=STRING,
    rate=DOUBLE,
    compra=DOUBLE,
    venta=DOUBLE,
    fetched_at=TIMESTAMP,
    reason=STRING,
    fetch_date=DATE,
    status=INT,
)

CLEANED_VERSIONS_SCHEMA = columns(
    source=STRING,
    snapshot_date=DATE,
    modified_at=TIMESTAMP,
    path=STRING,
    file_id=BIGINT,
)


def ingest_new_snapshots(
    pages: DataFrame,
    path: str,
    checkpoint: str,
    layouts: Sequence[Layout] = PAGE_LAYOUTS,
) -> DataStreamWriter:
    """Append the rows extracted from each new page, plus one error row per failed page.

    Both share a file sink, partitioned by fetch date and status, so they commit atomically and
    exactly once.
    """
    return (
        extract.extract_pages(extract.filter_by_layouts(pages, layouts), layouts)
        .select("*", posexplode_outer("rows").alias("row_seq", "row"))
        .select("*", "row.*", utc_day("fetched_at").alias("fetch_date"))
        .select(*PAGE_ROWS_SCHEMA.names)
        .writeStream.format("parquet")
        .partitionBy("fetch_date", "status")
        .options(path=path, checkpointLocation=checkpoint)
    )


def read_ingested_rows(
    spark: SparkSession, path: str, days: Sequence[str] | None = None
) -> DataFrame:
    """Read the rows extracted by `ingest_new_snapshots`, optionally filtered by fetch date."""
    rows = filter_by_dates(
        spark.read.schema(PAGE_ROWS_SCHEMA).parquet(path), "fetch_date", days
    )
    return rows.filter("status = 200").drop("fetch_date", "status", "reason")


def read_failed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages that `ingest_new_snapshots` could not extract."""
    failures = spark.read.schema(PAGE_ROWS_SCHEMA).parquet(path).filter("status != 200")
    return failures.select(
        "doc_id", "source", "layout", "fetched_at", "status", "reason"
    )


def clean_new_files(
    files: DataFrame,
    institutions: DataFrame,
    rules: DataFrame,
    lake: Lake,
    checkpoint: str,
) -> DataStreamWriter:
    """Keep silver in sync with the latest bronze file for each source and date.

    A table of latest versions prevents a late-arriving older file from overwriting a newer one,
    even if the newer file had no records. That table is updated first and a replayed file still
    matches its own entry, so replaying a failed batch completes the write.
    """
    versions = LakeTable(
        lake.spark,
        f"{lake.root}/silver_versions",
        CLEANED_VERSIONS_SCHEMA,
        "snapshot_date",
        ("source",),
    )

    def clean_batch(batch: DataFrame, _: str) -> None:
        with cached(
            conform.get_latest_files(batch, institutions, conform.CONFORMED_LAYOUTS)
        ) as incoming:
            days = collect_distinct_strings(incoming, "snapshot_date")
            updates = incoming.select(*CLEANED_VERSIONS_SCHEMA.names)
            order = conform.latest_first_order()
            versions.update(
                days,
                lambda existing: first_row_per_key(
                    existing.unionByName(updates), SOURCE_DAY_KEY, order
                ),
            )
            with cached(
                incoming.join(versions.read(days), "file_id", "left_semi")
            ) as latest_files:
                yields = conform.conform_yield_files(latest_files, rules)
                bills = conform.conform_bill_files(latest_files, rules)
                lake.silver.replace_groups(
                    yields.unionByName(bills), latest_files.select(*SOURCE_DAY_KEY)
                )

    return for_each_batch(files, checkpoint, clean_batch)


def stream_silver(
    spark: SparkSession, silver_path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the source and snapshot date of new silver rows, ignoring files deleted by rewrites."""
    reader = spark.readStream.schema(columns(source=STRING, snapshot_date=DATE))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.option("ignoreMissingFiles", True).parquet(silver_path)


def refresh_gold(
    silver_stream: DataFrame,
    silver_path: str,
    gold_path: str,
    table_name: TableName,
    checkpoint: str,
) -> DataStreamWriter:
    """Rebuild the fact and quarantine partitions for the dates in `silver_stream`.

    Each partition is recomputed from all current rows for that date in `silver_path` and written
    once, only if it changed. Late rows therefore correct their own partition, deletes propagate,
    and a replayed batch rewrites nothing.
    """
    spark = silver_stream.sparkSession

    def refresh_partitions(batch: DataFrame, _: str) -> None:
        orphaned_days = _find_orphaned_gold_days(spark, silver_path, gold_path)
        if days := sorted(
            orphaned_days.union(collect_distinct_strings(batch, "snapshot_date"))
        ):
            write_gold(
                read_silver(spark, silver_path, days),
                gold_path,
                table_name,
                days,
                "refresh",
            )

    register_table(gold_table(spark, gold_path), table_name, partitions=[])
    return for_each_batch(silver_stream, checkpoint, refresh_partitions)


def _find_orphaned_gold_days(
    spark: SparkSession, silver_path: str, gold_path: str
) -> set[str]:
    """Return gold dates whose silver rows were all deleted, which the stream cannot detect."""
    silver = silver_table(spark, silver_path)
    days = set()
    if emptied_days := set(silver.ever_emptied()):
        emptied_days.difference_update(
            collect_distinct_strings(silver.read(emptied_days), "snapshot_date")
        )
        for table in gold_table(spark, gold_path), rejects_table(spark, gold_path):
            days.update(emptied_days.intersection(table.unfinished()))
            days.update(collect_distinct_strings(table.read(emptied_days - days), "dt"))
    return days
