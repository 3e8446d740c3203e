"""Render bronze as one small CSV file per document, for consumers that fetch files by name.

Each file is rendered within its document's row, so no regrouping is needed. The output has the
schema of the `bronze_files` table read by the cleaning jobs, plus each file's `day`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    transform,
    when,
)

from ratelake.functions.dates import format_iso_time, utc_day
from ratelake.functions.numbers import to_number
from ratelake.functions.paths import output_key, timestamped_key
from ratelake.operators.parsing import with_parsed
from ratelake.plans.extract import extract_pages, get_latest_pages
from ratelake.plans.layouts import YIELD_LAYOUTS
from ratelake.plans.series import ALL_OBSERVATIONS, BILL_FEED
from ratelake.sources.csv_text import format_csv_file, format_csv_line
from ratelake.sources.lake_table import BYTE_ORDER_MARK
from ratelake.sources.series_json import parse_payloads

YIELD_HEADER = ("producto", "tasa_anual_fija", "fetched_at", "source_url")
BILL_HEADER = ("serie_id", "titulo", "fecha", "tasa", "fetched_at", "source_url")


def render_source_files(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Render CSV files for both yield pages and treasury-bill payloads."""
    return render_yield_files(pages).unionByName(render_bill_files(payloads))


def render_yield_files(pages: DataFrame) -> DataFrame:
    """Render `<source>/<day>/data.csv` for the latest page per source and day, if it has rows."""

    def format_row(row: Column) -> Column:
        rate = coalesce(row["rate_text"], row["rate"].cast("string"))
        return concat_ws(",", format_csv_line(row["label"], rate), "origin")

    outcomes_df = extract_pages(get_latest_pages(pages, YIELD_LAYOUTS), YIELD_LAYOUTS)
    content = format_csv_file(
        YIELD_HEADER, transform("rows", format_row), line_end="\r\n"
    )
    dated_df = outcomes_df.withColumnRenamed("snapshot_date", "day")
    return _render_files(
        dated_df, "doc_id", output_key("source", "day", "bronze"), content
    )


def render_bill_files(payloads: DataFrame) -> DataFrame:
    """Render `<source>/cetes/<source>_cetes_<time>.csv` for each treasury-bill payload with rows."""

    def format_row(row: Column) -> Column:
        fields = row["serie_id"], row["titulo"], row["fecha"], to_number(row["dato"])
        return concat_ws(",", format_csv_line(*fields), "origin")

    parsed_df = parse_payloads(payloads.filter(col("feed") == BILL_FEED))
    path_prefix = format_string(f"%s/{BILL_FEED}/%s_{BILL_FEED}", "source", "source")
    content = format_csv_file(
        BILL_HEADER, transform("rows", format_row), "\n", prefix=BYTE_ORDER_MARK
    )
    dated_df = parsed_df.withColumns(
        {"rows": expr(ALL_OBSERVATIONS), "day": utc_day("fetched_at")}
    )
    return _render_files(
        dated_df, "payload_id", timestamped_key(path_prefix, "fetched_at"), content
    )


def _render_files(
    documents: DataFrame, id_col: str, path: Column, content: Column
) -> DataFrame:
    return (
        documents.withColumn(
            "origin", format_csv_line(format_iso_time("fetched_at"), col("source_url"))
        )
        .transform(with_parsed, content=when(array_size("rows") > 0, content))
        .filter("content IS NOT NULL")
        .withColumn("path", path)
        .selectExpr(
            f"xxhash64(path, {id_col}) AS file_id",
            "source",
            "path",
            "fetched_at AS modified_at",
            "content",
            "day",
        )
    )
