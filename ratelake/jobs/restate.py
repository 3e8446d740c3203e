"""Restate facts that were misclassified by the lenient product rules.

Those rules let `7` match `270 días` and assign a default product to unknown names, so a
misclassified record can overwrite a product's correct rate. Replaying bronze with the strict
rules fixes both problems.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratelake.plans import conform, facts
from ratelake.plans.conform import SOURCE_DAY_KEY
from ratelake.plans.facts import LOAD_KEY
from ratelake.plans.layouts import YIELD_LAYOUT_NAMES
from ratelake.plans.products import classify_product
from ratelake.schemas import REJECTS
from ratelake.sources.lake import Lake, gold_table, rejects_table
from ratelake.sources.lake_table import LakeTable
from ratelake.workspace import materialize


def restate_facts(
    files: DataFrame, institutions: DataFrame, rules: DataFrame, lake: Lake
) -> DataFrame:
    """Restate the facts derived from the given yield files using the strict product rules.

    Returns a report of "added", "withdrawn" and "corrected" rates, with the product names of the
    old and new records. Records that no longer match a product are quarantined. Unrelated facts
    and unchanged partitions are preserved, so a rerun is a no-op with an empty report. Existing
    silver rows from these files are also corrected, so the fix survives a partition rebuild.
    """
    gold = gold_table(lake.spark, lake.gold_path)
    join_keys = list(LOAD_KEY)
    gold.recover()
    silver = materialize(_replay(files, institutions, rules))
    old_facts = _latest_facts_by_product(
        silver.withColumn("product__id", col("lenient_id")), "old_name"
    )
    new_facts = _latest_facts_by_product(silver, "new_name")
    replayed = materialize(
        old_facts.select(*join_keys, "old_name").join(new_facts, join_keys, "full")
    )
    existing = gold.read(replayed).join(replayed, join_keys, "left_semi")
    report = lake.write_report("restated_facts", _diff_facts(existing, replayed))
    unmatched = facts.filter_rejected_rates(
        silver.filter("product__id IS NULL AND lenient_id IS NOT NULL")
    )
    rejects_table(lake.spark, lake.gold_path).append_new(unmatched, REJECTS.names)
    gold.exchange(existing, replayed.filter("rate IS NOT NULL"))
    _restate_silver(silver, lake.silver)
    return report


def _restate_silver(replayed: DataFrame, table: LakeTable) -> None:
    """Overwrite each (source, day) group that still contains a misclassified record."""
    if not table.partitions():
        return
    table.recover()
    reclassified = replayed.filter("product__id IS DISTINCT FROM lenient_id")
    misclassified = reclassified.withColumn("product__id", col("lenient_id")).select(
        *table.schema.names
    )
    stale_keys = materialize(
        table.read(misclassified)
        .intersect(misclassified)
        .select(*SOURCE_DAY_KEY)
        .distinct()
    )
    if not stale_keys.isEmpty():
        table.replace_groups(
            replayed.join(stale_keys, list(SOURCE_DAY_KEY), "left_semi"), stale_keys
        )


def _replay(files: DataFrame, institutions: DataFrame, rules: DataFrame) -> DataFrame:
    """Rebuild silver rows with the strict rules, including `producto` and `lenient_id`."""
    latest_files = conform.get_latest_files(files, institutions, YIELD_LAYOUT_NAMES)
    lenient = classify_product(
        conform.parse_yield_values(conform.parse_yield_files(latest_files)), rules
    )
    records = lenient.withColumnRenamed("product_id", "lenient_id").drop("matched")
    strict = classify_product(records, rules, strict=True)
    return conform.to_silver_schema(strict, "producto", "lenient_id")


def _latest_facts_by_product(silver: DataFrame, name_col: str) -> DataFrame:
    return facts.build_latest_facts(
        facts.filter_valid_rates(silver.withColumnRenamed("producto", name_col)),
        name_col,
    )


def _diff_facts(existing: DataFrame, replayed: DataFrame) -> DataFrame:
    return (
        replayed.join(
            existing.selectExpr(*LOAD_KEY, "rate AS old_rate"), list(LOAD_KEY), "left"
        )
        .filter("old_rate IS DISTINCT FROM rate")
        .selectExpr(
            *LOAD_KEY,
            """CASE WHEN old_rate IS NULL THEN 'added'
                    WHEN rate IS NULL THEN 'withdrawn'
                    ELSE 'corrected' END AS action""",
            "old_rate",
            "rate AS new_rate",
            "old_name",
            "new_name",
        )
    )
