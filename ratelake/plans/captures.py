"""Quote extraction from the main frames, inner frames and network responses of browser visits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    when,
)

from ratelake.functions.dates import utc_day
from ratelake.functions.numbers import DECIMAL_COMMA, DECIMAL_POINT, find_price
from ratelake.functions.text import normalize_label, remove
from ratelake.operators.balance import ensure_min_partitions, lookup_join
from ratelake.operators.days import filter_by_utc_dates
from ratelake.operators.latest import first_row_per_key
from ratelake.operators.parsing import with_parsed
from ratelake.operators.sequences import with_running_total
from ratelake.operators.slices import Slices
from ratelake.plans.extract import extract_pages
from ratelake.plans.layouts import CARD_PRICES, QUOTE_CARDS, Layout
from ratelake.sources.html import select_part
from ratelake.workspace import materialize

MAIN_FRAME, INNER_FRAME, RESPONSE = range(3)

# URL keywords that suggest a response contains currency quotes.
RATE_URL_KEYWORDS = ("divisa", "tipo", "cambio", "exchange", "rates", "fx")


def _is_rate_response() -> Column:
    content_type = lower(coalesce("content_type", lit("")))
    return (
        (col("tier") == RESPONSE)
        & lower("url").rlike("|".join(RATE_URL_KEYWORDS))
        & ~content_type.contains("application/json")
        & col("body").rlike("(?i)<html")
    )


def filter_rate_responses(frames: DataFrame) -> DataFrame:
    """Return the responses likely to contain quotes, numbered by `try_order` within each visit."""
    metadata_cols = ("frame_id", "capture_id", "source", "url", "content_type")
    body_length = length("body").cast("bigint").alias("n_chars")
    responses_df = materialize(
        frames.filter(_is_rate_response()).select(
            *metadata_cols, "ordinal", body_length
        )
    )
    slices = Slices.of_values(responses_df, col("ordinal"), col("frame_id"))
    ranked_df = with_running_total(
        responses_df, ["capture_id"], ["ordinal", "frame_id"], lit(1), slices
    )
    return ranked_df.selectExpr(*metadata_cols, "int(running) AS try_order", "n_chars")


def filter_visits_by_dates(frames: DataFrame, dates: Sequence[str] | None) -> DataFrame:
    """Keep all frames of visits with any frame fetched on the given UTC dates; None keeps all.

    Capture IDs are roughly chronological, so filtering on their range enables data skipping.
    """
    if dates is None:
        return frames
    visits_df = (
        filter_by_utc_dates(frames, "fetched_at", dates).select("capture_id").distinct()
    )
    min_id, max_id = visits_df.agg(F.min("capture_id"), F.max("capture_id")).first()
    in_range_df = frames.filter(col("capture_id").between(lit(min_id), lit(max_id)))
    return lookup_join(in_range_df, visits_df, ["capture_id"], "frame_id", "left_semi")


def extract_frames(frames: DataFrame, layout: Layout = QUOTE_CARDS) -> DataFrame:
    """Add each frame's extracted rows and outcome. Only likely rate responses are parsed."""
    is_candidate = col("tier").isin(MAIN_FRAME, INNER_FRAME) | _is_rate_response()
    candidates_df = frames.withColumns(
        {"body": when(is_candidate, col("body")), "layout": lit(layout.name)}
    ).drop("url", "content_type")
    return extract_pages(ensure_min_partitions(candidates_df), [layout])


def first_nonempty_source(outcomes: DataFrame) -> DataFrame:
    """Return each visit's first frame with extracted rows, falling back to its first frame."""
    order = [col("records") == 0, "tier", "ordinal", "frame_id"]
    return first_row_per_key(outcomes, ["capture_id"], order)


def capture_fallback_report(frames: DataFrame) -> DataFrame:
    """Count visits per source and day by the lowest tier that produced quotes."""
    return (
        extract_frames(frames.drop("source_url"))
        .groupBy("source", utc_day("fetched_at").alias("day"), "capture_id")
        .agg(expr("min(tier) FILTER (WHERE records > 0) AS tier"))
        .groupBy("source", "day")
        .agg(
            count("*").alias("visits"),
            count_if(col("tier") == MAIN_FRAME).alias("from_main"),
            count_if(col("tier") == INNER_FRAME).alias("from_inner"),
            count_if(col("tier") == RESPONSE).alias("from_response"),
            count_if(isnull("tier")).alias("failed"),
        )
    )


def reparse_comma_prices(frames: DataFrame) -> DataFrame:
    """Parse prices containing a comma using the default, decimal-point and decimal-comma formats."""
    selections_df = select_part(
        ensure_min_partitions(frames.select("frame_id", "source", "body")), CARD_PRICES
    )
    price_text = remove(normalize_label("span.pieces", "tight"), "$")
    return (
        selections_df.select(
            "frame_id", "source", posexplode("prices").alias("span_seq", "span")
        )
        .transform(with_parsed, price_text=price_text)
        .select("frame_id", "span_seq", "source", "price_text")
        .filter(col("price_text").contains(","))
        .withColumns(
            {
                "default_value": find_price("price_text"),
                "point_value": find_price("price_text", DECIMAL_POINT),
                "comma_value": find_price("price_text", DECIMAL_COMMA),
            }
        )
    )
