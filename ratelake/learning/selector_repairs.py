"""Repair broken selectors to recover a source's rates after a site redesign.

A page is broken when its selectors extract nothing. All of the source's good pages up to the end
of that day serve as references: they provide the features of the target elements (markup,
neighbours and text) and rule out selectors that match other elements. The broken page's remaining
candidate selectors are scored by the similarity of their matches to the targets. Extraction is
then retried with the best ones, and the result is compared with the last preceding good page.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    unix_micros,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from ratelake.functions.dates import utc_day
from ratelake.functions.numbers import strip_percent
from ratelake.learning.page_traits import (
    describe_candidates,
    profile_reference_page,
    repair_part,
)
from ratelake.operators.asof import asof_join
from ratelake.operators.balance import (
    ensure_min_partitions,
    lookup_join,
    shuffle_partitions,
    spread_join,
)
from ratelake.operators.slices import Slices
from ratelake.plans import extract
from ratelake.plans.layouts import PAGE_LAYOUTS, ROW_FIELDS, Layout
from ratelake.schemas import DOUBLE, STRING, columns
from ratelake.sources.html import Page, Part, build_selection_field, map_pages
from ratelake.workspace import materialize

# A recovered value agrees with the last good one if it differs by at most this fraction.
AGREEMENT_TOLERANCE = 0.25

_SELECTOR = columns(tag=STRING, attribute=STRING, test=STRING, value=STRING)
_FEATURES = ArrayType(columns(trait=STRING, share=DOUBLE))
_PROPOSALS = ArrayType(columns(distance=DOUBLE, part=STRING, selector=_SELECTOR))

_CSS_NOTATION = """r.selector.tag || '[' || r.selector.attribute || CASE
    WHEN r.selector.test = 'equals' THEN '="' || r.selector.value || '"]'
    WHEN r.selector.test = 'contains' THEN '*="' || r.selector.value || '"]'
    WHEN r.selector.value != '' THEN '~="' || r.selector.value || '"]'
    ELSE ']' END"""


def propose_selector_repairs(
    pages: DataFrame,
    layouts: Sequence[Layout] = PAGE_LAYOUTS,
    min_similarity: float = 0.3,
) -> DataFrame:
    """Return the rows recovered from broken pages, with the `repairs` that were applied.

    `last_value` is the value for the same label on the good page `learned_from`, and `agrees` is
    true if the recovered value is within tolerance of it. Both are null for a label that page lacks.
    """
    parts = {layout.name: layout.part for layout in layouts}
    site = concat_ws("/", "layout", "source").alias("site")
    day = utc_day("modified_at").alias("day")
    documents = pages.select(
        "doc_id", "source", "layout", "modified_at", "body", site, day
    )
    extracted = materialize(
        extract.extract_pages(extract.get_all_pages(documents, layouts), layouts)
    )
    page_pairs = materialize(_match_last_good_page(extracted))
    broken_pages = materialize(documents.join(page_pairs, "doc_id", "left_semi"))
    failure_days = materialize(
        broken_pages.groupBy("site").agg(collect_set("day").alias("days"))
    )
    good_pages = lookup_join(
        extracted.filter("reason = 'ok'"), failure_days, ["site"], "doc_id"
    )
    reference_pages = documents.join(
        good_pages.filter("day <= array_max(days)"), "doc_id", "left_semi"
    )
    num_partitions = shuffle_partitions(pages.sparkSession)
    page_profiles = materialize(
        _profile_reference_pages(
            reference_pages.repartition(num_partitions, "doc_id"), parts
        )
    )
    candidates = materialize(_extract_candidate_features(broken_pages, page_profiles))
    proposals = _rank_selectors(
        _build_part_profiles(page_profiles, failure_days), candidates, min_similarity
    )
    retried = _retry_extraction(broken_pages.join(proposals, "doc_id"), parts)
    recovered = extract.explode_rows(extract.parse_selections(retried, layouts))
    return _compare_with_last_good(recovered, page_pairs, extracted)


def _match_last_good_page(extracted: DataFrame) -> DataFrame:
    """As-of join each broken page to its site's last good page, returned as `learned_from`."""
    pages = extracted.select("doc_id", "site", "modified_at", "reason")
    broken_pages = pages.filter("reason IN ('no_container', 'wrong_shape', 'no_rows')")
    slices = Slices.of_values(pages, unix_micros("modified_at"), col("doc_id"))
    good_pages = pages.filter("reason = 'ok'")
    paired = asof_join(
        broken_pages, good_pages, "site", "modified_at", ["doc_id"], slices
    )
    return paired.selectExpr("doc_id", "latest.doc_id AS learned_from").dropna()


def _profile_reference_pages(
    reference_pages: DataFrame, parts: Mapping[str, Part]
) -> DataFrame:
    """Extract the features of each reference page's `parts`, and its `misleading` selectors."""
    profile_schema = columns(
        parts=ArrayType(columns(part=STRING, traits=_FEATURES)),
        misleading=ArrayType(_SELECTOR),
    )
    return map_pages(
        reference_pages.select("site", "day", "layout", "body"),
        lambda page, layout: profile_reference_page(page, parts[layout]),
        StructField("lesson", profile_schema),
        ["layout"],
    ).select("site", "day", "lesson.*")


def _total_feature_frequency() -> Column:
    return expr("aggregate(traits.share, 0D, (a, b) -> a + b)")


def _build_part_profiles(
    page_profiles: DataFrame, failure_days: DataFrame
) -> DataFrame:
    """Compute each feature's mean frequency (`wanted`) per site and part as of each failure day."""
    keys = ["site", "part"]
    page_parts = page_profiles.select("site", "day", inline("parts"))
    part_totals = _cumulative_totals(
        page_parts, keys, failure_days, pages=lit(1), shares=_total_feature_frequency()
    )
    features = page_parts.select(*keys, "day", inline("traits"))
    feature_totals = _cumulative_totals(
        features, [*keys, "trait"], failure_days, seen=col("share")
    )
    return feature_totals.join(part_totals, [*keys, "day"]).selectExpr(
        *keys,
        "day",
        "trait",
        "seen / pages AS wanted",
        "shares / pages AS wanted_total",
    )


def _cumulative_totals(
    df: DataFrame, keys: Sequence[str], failure_days: DataFrame, **measures: Column
) -> DataFrame:
    """Compute running totals of `measures` per key as of each of its site's failure `days`.

    Rows are pre-aggregated by day, so window size is bounded by the number of days, not pages.
    """
    window = Window.partitionBy(*keys).orderBy("day")
    daily = df.groupBy(*keys, "day").agg(
        *(F.sum(v).alias(name) for name, v in measures.items())
    )
    running_totals = daily.withColumns(
        {name: F.sum(name).over(window) for name in measures}
    )
    intervals = running_totals.withColumn("next_day", lead("day").over(window))
    days_in_range = expr(
        "filter(days, d -> d >= day AND (next_day IS NULL OR d < next_day))"
    )
    joined = lookup_join(intervals, failure_days, ["site"], spread_by=keys[-1])
    return joined.select(*keys, explode(days_in_range).alias("day"), *measures)


def _extract_candidate_features(
    broken_pages: DataFrame, page_profiles: DataFrame
) -> DataFrame:
    """Extract features of candidate selectors, excluding those marked `misleading` by that day."""
    misleading = page_profiles.select(
        "site", "day", explode("misleading").alias("selector")
    )
    excluded = misleading.groupBy("site", "selector").agg(F.min("day").alias("since"))
    output_field = StructField(
        "candidates", ArrayType(columns(selector=_SELECTOR, traits=_FEATURES))
    )
    pages = ensure_min_partitions(broken_pages.select("doc_id", "site", "day", "body"))
    candidates = materialize(map_pages(pages, describe_candidates, output_field, []))
    return (
        candidates.select("doc_id", "site", "day", inline("candidates"))
        .transform(spread_join, excluded, ["site", "selector"], "doc_id", "left")
        .filter("since IS NULL OR since > day")
        .withColumn("share_total", _total_feature_frequency())
        .select("doc_id", "site", "day", "selector", "share_total", inline("traits"))
    )


def _rank_selectors(
    profiles: DataFrame, candidates: DataFrame, min_similarity: float
) -> DataFrame:
    """Collect each broken page's `proposals`, sorted by weighted Jaccard distance of features.

    Proposals come from the page's own markup, so the array is never much larger than the page.
    """
    proposal = struct(*_PROPOSALS.elementType.names)
    return (
        spread_join(candidates, profiles, ["site", "day", "trait"], "doc_id")
        .groupBy("doc_id", "part", "selector")
        .agg(
            expr("sum(least(wanted, share)) AS overlap"),
            expr("max(wanted_total + share_total) AS together"),
        )
        .withColumn("distance", expr("round(1 - overlap / (together - overlap), 6)"))
        .filter(col("distance") <= 1 - min_similarity)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(proposal)).alias("proposals"))
    )


def _retry_extraction(pages: DataFrame, parts: Mapping[str, Part]) -> DataFrame:
    def repair_and_select(page: Page, layout: str, proposals: list[dict]) -> dict:
        part, repairs = repair_part(page, parts[layout], proposals)
        return {"repairs": repairs, "found": {layout: page.select(part)}}

    schema = StructType(
        [StructField("repairs", _PROPOSALS), build_selection_field(parts)]
    )
    selected = map_pages(
        pages, repair_and_select, StructField("retry", schema), ["layout", "proposals"]
    )
    return selected.select("doc_id", "source", "layout", "retry.*")


def _main_value(row: Column) -> Column:
    return coalesce(
        row["rate"], row["venta"], row["compra"], strip_percent(row["rate_text"])
    )


def _compare_with_last_good(
    recovered: DataFrame, page_pairs: DataFrame, extracted: DataFrame
) -> DataFrame:
    matching_rows = F.filter("last_rows", lambda row: row["label"] == col("label"))
    values = {
        "value": _main_value(struct(*ROW_FIELDS)),
        "last_value": _main_value(get(matching_rows, 0)),
    }
    reference_rows = extracted.selectExpr("doc_id AS learned_from", "rows AS last_rows")
    return (
        recovered.join(
            spread_join(page_pairs, reference_rows, ["learned_from"], "doc_id"),
            "doc_id",
        )
        .withColumns(values)
        .selectExpr(
            "doc_id",
            "row_seq",
            "source",
            "layout",
            f"""transform(repairs, r -> struct(
                r.part, {_CSS_NOTATION} AS selector, 1 - r.distance AS similarity)) AS repairs""",
            *ROW_FIELDS,
            "learned_from",
            "last_value",
            f"abs(value - last_value) <= {AGREEMENT_TOLERANCE} * abs(last_value) AS agrees",
        )
    )
