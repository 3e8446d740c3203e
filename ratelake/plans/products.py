"""Map product names and series ids to products using the rules in `product_rules`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    contains,
    expr,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from ratelake.operators.balance import collect_if_small
from ratelake.plans.layouts import BILL_LAYOUT_NAME


def classify_product(
    df: DataFrame, rules: DataFrame, strict: bool = False
) -> DataFrame:
    """Add `product_id` and `matched` based on each row's `layout` and `name`.

    The layout's first matching rule in priority order applies. A deposit's lowercase name must
    contain the rule's `needle` and any `extra_needle`; if no rule matches, it falls back to the
    layout's default with `matched` false. A bill's name is its series id, must equal `needle` and
    has no default. A null name yields a null product. If `strict`, a digits-only substring must
    match a complete number in the name, and defaults are not applied.

    Rules are evaluated by filtering a per-layout array. One CASE branch per rule would make the
    generated method too long for the JVM to compile.
    """
    local_rules = collect_if_small(rules)
    rules_by_layout = (
        _group_rules_by_layout(rules)
        if local_rules is None
        else broadcast(_group_rules_by_layout(local_rules))
    )
    name = col("name")
    is_bill = col("layout") == BILL_LAYOUT_NAME

    def matches_rule(rule: Column) -> Column:
        matches_extra = coalesce(
            _name_contains(rule["extra_needle"], strict), lit(True)
        )
        is_exact_match = when(is_bill, name == rule["needle"])
        return _name_contains(rule["needle"], strict) & is_exact_match.otherwise(
            matches_extra
        )

    default_id = when(~(lit(strict) | is_bill | name.isNull()), col("_default"))
    return (
        df.join(rules_by_layout, "layout", "left")
        .withColumn("_fit", get(F.filter("_rules", matches_rule), 0)["product_id"])
        .withColumns(
            {"product_id": coalesce("_fit", default_id), "matched": isnotnull("_fit")}
        )
        .drop("_rules", "_default", "_fit")
    )


def _name_contains(substring: Column, strict: bool) -> Column:
    has_substring = contains("name", substring)
    if not strict:
        return has_substring
    numeric_tokens = regexp_extract_all("name", lit("[0-9]+"), 0)
    return has_substring & (
        ~substring.rlike(r"\A[0-9]+\z") | array_contains(numeric_tokens, substring)
    )


def _group_rules_by_layout(rules: DataFrame) -> DataFrame:
    rule = struct("priority", "needle", "extra_needle", "product_id")
    return rules.groupBy("layout").agg(
        sort_array(collect_list(rule)).alias("_rules"),
        expr("min(product_id) FILTER (WHERE is_default) AS _default"),
    )


def deposit_products(rules: DataFrame) -> DataFrame:
    """Return the id and term of every product that is not a treasury bill."""
    return rules.filter(col("layout") != BILL_LAYOUT_NAME).select(
        "product_id", "term_days"
    )


def bill_products(rules: DataFrame) -> DataFrame:
    """Return the id and term of every treasury bill."""
    return rules.filter(col("layout") == BILL_LAYOUT_NAME).select(
        "product_id", "term_days"
    )
