"""Conform bronze CSV files to silver. Invalid values become null for validation to report later."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bitwise_not,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    unix_micros,
    when,
)

from ratelake.functions import ColumnOrName
from ratelake.functions.dates import day_first, format_iso_time, iso_time, utc_day
from ratelake.functions.numbers import strip_percent, to_number
from ratelake.functions.paths import key_date, output_key
from ratelake.functions.text import fold
from ratelake.operators.balance import (
    ensure_min_partitions,
    collect_if_small,
    lookup_join,
)
from ratelake.operators.days import filter_by_dates
from ratelake.operators.latest import first_row_per_key
from ratelake.plans.layouts import BILL_LAYOUT_NAME, COLUMN_CHART, YIELD_LAYOUT_NAMES
from ratelake.plans.products import classify_product
from ratelake.schemas import SILVER
from ratelake.sources.csv_text import parse_csv_records, count_records

SOURCE_DAY_KEY = ("source", "snapshot_date")
CONFORMED_LAYOUTS = (*YIELD_LAYOUT_NAMES, BILL_LAYOUT_NAME)

YIELD_FIELDS = ("producto", "tasa_anual_fija", "fetched_at")
BILL_FIELDS = ("serie_id", "fecha", "tasa")
BRONZE_FIELDS = (
    "producto",
    "tasa_anual_fija",
    "serie_id",
    "titulo",
    "fecha",
    "tasa",
    "fetched_at",
    "source_url",
)


def latest_first_order() -> list[Column]:
    """Return the sort order for deduplicating file versions per source and day, latest first."""
    return [desc("modified_at"), asc("path"), desc("file_id")]


def _with_path_dates(files: DataFrame, layouts: Sequence[str]) -> DataFrame:
    """Parse `snapshot_date` from each path, one row per matching bill or yield format in `layouts`."""
    bill_flags = sorted({layout == BILL_LAYOUT_NAME for layout in layouts})
    date_candidates = (
        struct(
            lit(is_bill).alias("is_bill"),
            key_date("path", "stamped" if is_bill else "dashed").alias("snapshot_date"),
        )
        for is_bill in bill_flags
    )
    return files.select("*", inline(array(*date_candidates))).filter(
        "snapshot_date IS NOT NULL"
    )


def _join_institutions(
    snapshots: DataFrame, institutions: DataFrame, layouts: Sequence[str]
) -> DataFrame:
    """Join institutions on source and file type. Joining after aggregation avoids skew."""
    lookup_df = institutions.filter(col("layout").isin(*layouts)).select(
        "source",
        "layout",
        "entity_id",
        (col("layout") == BILL_LAYOUT_NAME).alias("is_bill"),
    )
    return snapshots.join(lookup_df, ["source", "is_bill"]).drop("is_bill")


def get_latest_files(
    files: DataFrame,
    institutions: DataFrame,
    layouts: Sequence[str],
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest file per source and day, with its `layout` and `entity_id`.

    If `dates` is given, only those snapshot dates are included.
    """
    if dates is not None:
        # A filter on the raw path is pushed down to the scan, unlike one on the parsed date.
        date_strings = (
            text for date in dates for text in (date, date.replace("-", ""))
        )
        files = files.filter(
            reduce(or_, map(col("path").contains, date_strings), lit(False))
        )
    sources_df = collect_if_small(
        institutions.filter(col("layout").isin(*layouts)).select("source")
    )
    if sources_df is not None:
        files = files.join(broadcast(sources_df), "source", "left_semi")
    dated_df = filter_by_dates(_with_path_dates(files, layouts), "snapshot_date", dates)
    latest_df = first_row_per_key(
        dated_df, [*SOURCE_DAY_KEY, "is_bill"], latest_first_order()
    )
    return _join_institutions(latest_df, institutions, layouts)


def add_provenance(
    df: DataFrame, ingested_at: ColumnOrName, source_file: Column
) -> DataFrame:
    """Add the ingestion timestamp and source file columns."""
    return df.withColumns(
        {"ingestion_ts": format_iso_time(ingested_at), "source_file": source_file}
    )


def to_silver_schema(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Project classified records to the silver schema plus `extra_cols`."""
    column_mapping = {"entity_id": "entity__id", "product_id": "product__id"}
    return records.withColumnsRenamed(column_mapping).select(*SILVER.names, *extra_cols)


def parse_yield_values(records: DataFrame) -> DataFrame:
    """Add `name`, `rate` and `date` (the UTC fetch date) to bronze yield records.

    Only chart layouts keep the percent sign in bronze; in other layouts it makes the value invalid.
    """
    rate_col = "tasa_anual_fija"
    chart_rate = when(col("layout") == COLUMN_CHART.name, strip_percent(rate_col))
    return records.withColumns(
        {
            "name": lower("producto"),
            "date": utc_day("fetched_at").cast("string"),
            "rate": chart_rate.otherwise(to_number(rate_col)),
        }
    )


def conform_yields(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Conform bronze yield records with provenance columns to silver."""
    return to_silver_schema(classify_product(parse_yield_values(records), rules))


def conform_series(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Conform bronze treasury-bill records with provenance columns to silver, using auction dates."""
    derived_cols = {
        "layout": lit(BILL_LAYOUT_NAME),
        "name": col("serie_id"),
        "date": day_first("fecha").cast("string"),
        "rate": to_number("tasa"),
    }
    return to_silver_schema(classify_product(records.withColumns(derived_cols), rules))


def parse_yield_files(files: DataFrame) -> DataFrame:
    """Parse the selected yield files into records with provenance columns."""
    provenance_df = add_provenance(files, "modified_at", col("path"))
    records_df = parse_csv_records(
        provenance_df.filter(col("layout") != BILL_LAYOUT_NAME), YIELD_FIELDS
    )
    return records_df.withColumn("fetched_at", iso_time("fetched_at"))


def conform_yield_files(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one silver row per record in the selected yield files."""
    return conform_yields(parse_yield_files(files), rules)


def conform_bill_files(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one silver row per record in the selected treasury-bill files."""
    provenance_df = add_provenance(files, "modified_at", col("path"))
    records_df = parse_csv_records(
        provenance_df.filter(col("layout") == BILL_LAYOUT_NAME), BILL_FIELDS
    )
    return conform_series(records_df, rules)


def read_bronze_csv(files: DataFrame) -> DataFrame:
    """Return every file's records as string columns, numbered in file order by `row_seq`."""
    records_df = parse_csv_records(
        ensure_min_partitions(files.select("file_id", "path", "content")), BRONZE_FIELDS
    )
    return records_df.select("file_id", "row_seq", "path", *BRONZE_FIELDS)


def run_summary(files: DataFrame, institutions: DataFrame) -> DataFrame:
    """Report the file selected for cleaning, its record count and output path per source and day."""
    # Bitwise NOT reverses integer ordering, so a single `min` finds the latest version.
    version = struct(
        bitwise_not(unix_micros("modified_at")),
        "path",
        bitwise_not("file_id"),
        "file_id",
        "modified_at",
        "records",
    )
    record_counts_df = files.withColumn("records", count_records("content")).drop(
        "content"
    )
    snapshots_df = (
        _with_path_dates(record_counts_df, CONFORMED_LAYOUTS)
        .groupBy(*SOURCE_DAY_KEY, "is_bill")
        .agg(count("*").alias("versions"), F.min(version).alias("newest"))
    )
    return _join_institutions(snapshots_df, institutions, CONFORMED_LAYOUTS).select(
        *SOURCE_DAY_KEY,
        "versions",
        "newest.file_id",
        "newest.modified_at",
        "newest.records",
        output_key(*SOURCE_DAY_KEY, "silver").alias("output_path"),
    )


def named_records(files: DataFrame, institutions: DataFrame) -> DataFrame:
    """Return records with a non-null product `name` from all versions of all yield files."""
    yield_institutions_df = institutions.filter(col("layout").isin(*YIELD_LAYOUT_NAMES))
    yield_files_df = lookup_join(
        ensure_min_partitions(files.drop("path")),
        yield_institutions_df.select("source", "layout"),
        ["source"],
        "file_id",
    )
    return (
        parse_csv_records(yield_files_df, ["producto"])
        .filter("producto IS NOT NULL")
        .withColumn("name", fold("producto"))
    )


def classify_product_names(
    files: DataFrame, institutions: DataFrame, rules: DataFrame
) -> DataFrame:
    """List each product name with its product ID and whether it matched a rule or used the default."""
    name_stats_df = (
        named_records(files, institutions)
        .groupBy("layout", "name")
        .agg(
            count("*").alias("records"),
            count_distinct("source").alias("sources"),
            F.min("modified_at").alias("first_seen"),
        )
    )
    return classify_product(name_stats_df, rules).select(
        "layout", "name", "product_id", "matched", "records", "sources", "first_seen"
    )


def product_collisions(
    files: DataFrame, institutions: DataFrame, rules: DataFrame
) -> DataFrame:
    """List products that several names in one file map to, where only the last would be kept.

    Each group's names come from a single file, so the collected set is bounded by the file size.
    """
    return (
        classify_product(named_records(files, institutions), rules)
        .groupBy("file_id", "product_id", "source")
        .agg(
            sort_array(collect_set("name")).alias("names"),
            count("product_id").alias("records"),
            F.max(struct("row_seq", "name", "matched")).alias("final"),
        )
        .filter("records > 0 AND array_size(names) > 1")
        .selectExpr(
            "* EXCEPT (final)",
            "final.name AS last_name",
            "NOT final.matched AS last_by_default",
        )
    )
