"""Extract rows from stored pages. A failed page gets a reason and no rows; others are unaffected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from ratelake.operators.balance import ensure_min_partitions
from ratelake.operators.latest import first_row_per_key
from ratelake.plans.layouts import PAGE_LAYOUTS, Layout
from ratelake.sources.html import select_by_layout

OUTCOME_COLUMNS = ("status", "reason", "records")


def filter_by_layouts(df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Filter pages or institutions to the given layouts."""
    return df.filter(col("layout").isin([layout.name for layout in layouts]))


def get_all_pages(pages: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return all pages with the given layouts, repartitioned as needed for parallel parsing."""
    return ensure_min_partitions(filter_by_layouts(pages, layouts))


def get_latest_pages(pages: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the latest page per source, day and layout, breaking ties by ascending path."""
    dated_df = filter_by_layouts(pages, layouts).filter("snapshot_date IS NOT NULL")
    return first_row_per_key(
        dated_df, ["source", "snapshot_date", "layout"], [desc("modified_at"), "path"]
    )


def status_code() -> Column:
    """Map `reason` to 200 for success, 500 for unparseable content and 404 for missing content."""
    return expr("""CASE WHEN reason = 'ok' THEN 200
                WHEN reason IN ('bad_number', 'bad_json') THEN 500
                ELSE 404 END""")


def extract_pages(pages: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Replace each page's `body` with its extracted `rows`, `status`, `reason` and `records` count.

    Every page must have a `source` and one of the given layouts. Requires no shuffle and supports
    streaming DataFrames.
    """
    selections_df = select_by_layout(
        pages, {layout.name: layout.part for layout in layouts}
    )
    return parse_selections(selections_df, layouts)


def parse_selections(selections: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Replace `found`, each page's selected elements by layout, with its parsed rows and outcome."""
    parse_exprs = (
        when(col("layout") == layout.name, _parse_layout(layout)) for layout in layouts
    )
    reason = expr("""CASE WHEN found IS NULL THEN 'no_input'
                WHEN _reading.flaw IS NOT NULL THEN _reading.flaw
                WHEN exists(_reading.rows, r -> isnan(r.rate) OR isnan(r.compra) OR isnan(r.venta))
                    THEN 'bad_number'
                WHEN array_size(_reading.rows) = 0 THEN 'no_rows'
                ELSE 'ok' END""")
    outcome_cols = {
        "status": status_code(),
        "records": expr("bigint(if(reason = 'ok', array_size(_reading.rows), 0))"),
        "rows": expr("if(reason = 'ok', _reading.rows, NULL)"),
    }
    return (
        selections.withColumn("_reading", coalesce(*parse_exprs))
        .withColumn("reason", reason)
        .withColumns(outcome_cols)
        .drop("found", "_reading")
    )


def _parse_layout(layout: Layout) -> Column:
    parsed = layout.read(col("found")[layout.name])
    failure_reason = when(~parsed.has_container, "no_container").when(
        ~lit(parsed.has_shape), "wrong_shape"
    )
    return struct(failure_reason.alias("flaw"), parsed.rows.alias("rows"))


def explode_rows(outcomes: DataFrame) -> DataFrame:
    """Explode the extracted `rows`, numbered by `row_seq`, keeping the non-outcome columns."""
    passthrough_cols = outcomes.drop("rows", *OUTCOME_COLUMNS).columns
    # Exploding the column directly would make Spark infer a filter that re-extracts every page.
    exploded = posexplode(coalesce("rows", array())).alias("row_seq", "_row")
    return outcomes.select(*passthrough_cols, exploded).select(
        *passthrough_cols, "row_seq", "_row.*"
    )


def to_bronze_rows(outcomes: DataFrame) -> DataFrame:
    """Explode the extracted rows and add the columns used by the bronze tables."""
    return explode_rows(outcomes).selectExpr(
        "*",
        "label AS producto",
        "coalesce(rate_text, string(rate)) AS tasa_anual_fija",
        "label AS divisa",
        "substring_index(label, '/', 1) AS base_currency",
        "substring_index(label, '/', -1) AS quote_currency",
        "rate AS exchange_rate",
    )


def document_status(
    pages: DataFrame, institutions: DataFrame, layouts: Sequence[Layout] = PAGE_LAYOUTS
) -> DataFrame:
    """Return one outcome per page, plus a `no_input` outcome for each institution with no pages."""
    documents_df = pages.select("source", "doc_id", "layout", "body")
    outcomes_df = extract_pages(get_all_pages(documents_df, layouts), layouts)
    page_sources_df = filter_by_layouts(pages, layouts).select("source").distinct()
    missing_sources_df = (
        filter_by_layouts(institutions, layouts)
        .join(page_sources_df, "source", "left_anti")
        .selectExpr(
            "*", "bigint(NULL) AS doc_id", "'no_input' AS reason", "0L AS records"
        )
        .withColumn("status", status_code())
    )
    output_cols = ("source", "doc_id", "layout", *OUTCOME_COLUMNS)
    return outcomes_df.select(*output_cols).unionByName(
        missing_sources_df.select(*output_cols)
    )
