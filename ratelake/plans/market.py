"""Compare deposit yields across institutions and against treasury bills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    trunc,
    xxhash64,
)

from ratelake.operators.asof import daily_asof_join
from ratelake.operators.balance import broadcast_if_small, with_group_aggregates
from ratelake.operators.components import connected_components
from ratelake.operators.latest import top_n_per_key
from ratelake.operators.quantiles import exact_quantiles, lower_median
from ratelake.operators.slices import Slices
from ratelake.plans.facts import BUSINESS_KEY, current_facts
from ratelake.plans.layouts import BILL_LAYOUT_NAME
from ratelake.plans.products import bill_products, deposit_products
from ratelake.workspace import materialize

TERM_DAY_KEY = ("date", "term_days")


def deposit_rates(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the current rates of deposit products, with their `term_days`."""
    return current_facts(gold).join(
        broadcast_if_small(deposit_products(rules)), "product_id"
    )


def best_yields_by_term(gold: DataFrame, rules: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` institutions per date and term, ranked by their highest rate."""
    best_offers = (
        deposit_rates(gold, rules)
        .groupBy(*TERM_DAY_KEY, "entity_id")
        .agg(F.min(struct(-col("rate"), "product_id", "rate")).alias("best"))
        .select(*TERM_DAY_KEY, "entity_id", "best.product_id", "best.rate")
    )
    offer_counts = best_offers.groupBy(*TERM_DAY_KEY).agg(count("rate").alias("offers"))
    return (
        top_n_per_key(
            best_offers, TERM_DAY_KEY, [desc("rate"), "entity_id"], top_n, "place"
        )
        .join(offer_counts, list(TERM_DAY_KEY))
        .select(*TERM_DAY_KEY, "place", "entity_id", "product_id", "rate", "offers")
    )


def market_yield_curve(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute exact quartiles of deposit rates per date and term."""
    offers = deposit_rates(gold, rules)
    offer_counts = offers.groupBy(*TERM_DAY_KEY).agg(
        count("rate").alias("offers"), count_distinct("entity_id").alias("entities")
    )
    quartiles = {"q1": 0.25, "median_rate": 0.5, "q3": 0.75}
    slices = Slices.of_values(gold, col("rate"))
    return offer_counts.join(
        exact_quantiles(offers, TERM_DAY_KEY, "rate", quartiles, slices),
        list(TERM_DAY_KEY),
    )


def _best_rates_by_tier(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest `standard` and `premium` rate per entity, date and term."""
    is_premium = isnotnull("extra_needle").alias("is_premium")
    deposit_rules = rules.filter(col("layout") != BILL_LAYOUT_NAME)
    return (
        current_facts(gold)
        .join(
            broadcast_if_small(
                deposit_rules.select("product_id", "term_days", is_premium)
            ),
            "product_id",
        )
        .groupBy("entity_id", *TERM_DAY_KEY)
        .agg(
            F.expr("max(rate) FILTER (WHERE NOT is_premium) AS standard"),
            F.expr("max(rate) FILTER (WHERE is_premium) AS premium"),
        )
    )


def premium_tier_uplift(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the median premium-tier uplift and days without uplift per entity, term and month."""
    return (
        _best_rates_by_tier(gold, rules)
        .filter("standard IS NOT NULL AND premium IS NOT NULL")
        .groupBy("entity_id", "term_days", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("days"),
            lower_median("premium - standard").alias("median_uplift"),
            F.expr("count_if(premium <= standard) AS days_without_uplift"),
        )
    )


def term_inversions(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Find yield curve inversions: offers that pay less than a shorter term in the same `tier`.

    Each row includes the entity's best shorter-term offer that day, the shortest one on a tie.
    """
    term_window = Window.partitionBy("date", "entity_id", "tier").orderBy("term_days")
    sort_key = struct("rate", -col("term_days"), "term_days")
    return (
        _best_rates_by_tier(gold, rules)
        .unpivot(["entity_id", *TERM_DAY_KEY], ["standard", "premium"], "tier", "rate")
        .withColumn(
            "best",
            F.max(sort_key).over(
                term_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("rate < best.rate")
        .selectExpr(
            "date",
            "entity_id",
            "tier",
            "term_days",
            "rate",
            "best.term_days AS shorter_term_days",
            "best.rate AS shorter_rate",
        )
    )


def match_nearest_bills(rules: DataFrame) -> DataFrame:
    """Match each deposit product to the bill with the nearest term, the shorter one on a tie."""
    bills_by_term = (
        bill_products(rules).groupBy("term_days").agg(F.min("product_id").alias("id"))
    )
    bills = bills_by_term.agg(collect_list(struct("term_days", "id"))).scalar()
    nearest_bill_sql = """array_min(transform(bills, bill -> struct(
        abs(bigint(bill.term_days) - term_days), bill.term_days, bill.id AS id))).id"""
    deposits_with_bills = deposit_products(rules).withColumn("bills", bills)
    return deposits_with_bills.selectExpr(
        "product_id", f"{nearest_bill_sql} AS bill_product_id"
    )


def with_latest_auction(
    deposits: DataFrame, gold: DataFrame, rules: DataFrame
) -> DataFrame:
    """As-of join deposits to auctions on `bill_product_id`, adding `bill_date` and `bill_rate`."""
    bills = gold.join(
        broadcast_if_small(bill_products(rules)), "product_id", "left_semi"
    )
    auctions = (
        current_facts(bills)
        .groupBy(
            col("product_id").alias("bill_product_id"), col("date").alias("bill_date")
        )
        .agg(min_by("rate", "entity_id").alias("bill_rate"))
    )
    max_date = gold.agg(F.max("date")).scalar()
    return daily_asof_join(
        deposits,
        auctions,
        "bill_product_id",
        "date",
        "bill_date",
        max_date,
        spread_by="entity_id",
    )


def with_benchmark(deposits: DataFrame, gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `bill_date` and `bill_rate` of the shortest-term bill's latest auction as of each date."""
    shortest_bill_df = bill_products(rules).agg(
        F.min(struct("term_days", "product_id"))["product_id"]
    )
    deposits_with_bill_id = deposits.withColumn(
        "bill_product_id", lit(shortest_bill_df.first()[0]).cast("bigint")
    )
    return with_latest_auction(deposits_with_bill_id, gold, rules)


def spread_over_bills(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each deposit's spread over the nearest-term treasury bill's latest auction rate."""
    deposits = current_facts(gold).join(
        broadcast_if_small(match_nearest_bills(rules)), "product_id"
    )
    return with_latest_auction(deposits, gold, rules).selectExpr(
        *BUSINESS_KEY,
        "rate",
        "bill_product_id",
        "bill_date",
        "bill_rate",
        "rate - bill_rate AS spread",
    )


def shared_rate_sheet_groups(gold: DataFrame, min_products: int = 5) -> DataFrame:
    """Find connected components of entities that published identical rate sheets on the same date.

    A sheet is identified by its product count and a 128-bit fingerprint of its products and rates.
    Entities that share a sheet are linked to the one with the lowest id, so the number of edges
    grows linearly rather than quadratically.
    """
    fingerprint = {
        f"hash_{seed}": bit_xor(xxhash64(lit(seed), "product_id", "rate"))
        for seed in (1, 2)
    }
    rate_sheets = materialize(
        current_facts(gold)
        .groupBy("date", "entity_id")
        .agg(
            count("*").alias("products"),
            *(expr.alias(name) for name, expr in fingerprint.items()),
        )
    )
    edges = with_group_aggregates(
        rate_sheets.filter(col("products") >= min_products).withColumnRenamed(
            "entity_id", "node"
        ),
        keys=["date", "products", *fingerprint],
        spread_by="node",
        peer=(F.min, "node"),
    )
    components = connected_components(
        edges.filter("node != peer").select("node", "peer").distinct()
    )
    groups = (
        rate_sheets.select("entity_id")
        .distinct()
        .join(components.withColumnRenamed("node", "entity_id"), "entity_id", "left")
        .select("entity_id", coalesce("component", "entity_id").alias("group_id"))
    )
    groups_with_size = with_group_aggregates(
        groups, ["group_id"], "entity_id", group_size=(F.sum, lit(1))
    )
    return groups_with_size.select("entity_id", "group_id", "group_size")
