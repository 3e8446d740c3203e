"""Currency conversion graphs built from closing rates, one per source and day."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from ratelake.functions.dates import utc_day
from ratelake.operators.latest import dedup_latest
from ratelake.plans.pairs import PAIR_KEY, PESO, filter_valid_pairs
from ratelake.workspace import materialize, new_folder_path

GRAPH_KEY = ("source", "day")

# Graphs with at most this many edges are traversed within one row; larger ones use iterative joins.
MAX_EDGES_IN_ROW = 256


def build_closing_edges(pairs: DataFrame) -> DataFrame:
    """Build an edge per currency pair (`low` < `high`) from the day's last quote in either direction.

    `up` is the rate from `low` to `high`, and `down` is its inverse.
    """
    edge_cols = {
        "day": utc_day("fetched_at"),
        "low": least(*PAIR_KEY),
        "high": greatest(*PAIR_KEY),
    }
    edge_key = [*GRAPH_KEY, "low", "high"]
    order = ["fetched_at", "base_currency", "exchange_rate"]
    return dedup_latest(
        filter_valid_pairs(pairs).withColumns(edge_cols), edge_key, order
    ).selectExpr(
        *edge_key,
        "if(base_currency = low, exchange_rate, 1 / exchange_rate) AS up",
        "if(base_currency = high, exchange_rate, 1 / exchange_rate) AS down",
    )


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    """Emit both directions of each edge: `currency` converts to `via` at `rate`, with inverse `back`."""
    return edges.selectExpr(
        *GRAPH_KEY,
        "stack(2, low, high, up, down, high, low, down, up) AS (currency, via, rate, back)",
    )


def triangular_gaps(pairs: DataFrame) -> DataFrame:
    """Compute the round-trip rate of every currency triangle; consistent rates multiply to 1.

    Edges are oriented from the lower-degree to the higher-degree currency. This finds each triangle
    once and avoids enumerating all neighbour pairs of a hub such as the dollar.
    """
    degree = count("*").over(Window.partitionBy(*GRAPH_KEY, "currency"))
    oriented_edges_df = (
        _to_directed_edges(build_closing_edges(pairs))
        .withColumn("degree", degree)
        .groupBy(*GRAPH_KEY, least("currency", "via"), greatest("currency", "via"))
        .agg(F.min(struct("degree", "currency", "via", "rate", "back")).alias("arrow"))
    )

    def alias_edges(src: str, dst: str) -> DataFrame:
        endpoint_exprs = (f"arrow.currency AS {src}", f"arrow.via AS {dst}")
        return oriented_edges_df.selectExpr(
            *GRAPH_KEY, *endpoint_exprs, f"arrow AS {src}{dst}"
        )

    return (
        alias_edges("x", "y")
        .join(alias_edges("y", "z"), [*GRAPH_KEY, "y"])
        .join(alias_edges("x", "z"), [*GRAPH_KEY, "x", "z"])
        .withColumn("corners", sort_array(array("x", "y", "z")))
        .withColumn("runs_forward", expr("int(x < y) + int(y < z) + int(z < x) = 2"))
        .selectExpr(
            *GRAPH_KEY,
            *(
                f"corners[{index}] AS currency_{letter}"
                for index, letter in enumerate("abc")
            ),
            """if(runs_forward, xy.rate * yz.rate * xz.back, xz.rate * yz.back * xy.back)
               AS round_trip""",
        )
    )


def cross_rates_to_peso(
    pairs: DataFrame, max_links_in_row: int = MAX_EDGES_IN_ROW
) -> DataFrame:
    """Compute each currency's peso cross rate along the shortest path; null if unreachable.

    Ties between shortest paths are broken by taking the alphabetically first currency at each hop.
    """
    edges_df = materialize(build_closing_edges(pairs))
    large_keys_df = (
        edges_df.groupBy(*GRAPH_KEY).count().filter(col("count") > max_links_in_row)
    )
    if large_keys_df.isEmpty():
        return _bfs_in_row(_to_directed_edges(edges_df))
    large_keys_df = materialize(large_keys_df)
    small_graphs_df = _to_directed_edges(
        edges_df.join(large_keys_df, list(GRAPH_KEY), "left_anti")
    )
    large_graphs_df = _to_directed_edges(
        edges_df.join(large_keys_df, list(GRAPH_KEY), "left_semi")
    )
    return _bfs_in_row(small_graphs_df).unionByName(_bfs_with_joins(large_graphs_df))


def _bfs_in_row(directed_edges: DataFrame) -> DataFrame:
    """Run breadth-first search over each graph's collected edge list, using a single shuffle."""
    bfs_expr = expr(f"""aggregate(
            sequence(1, array_size(currencies)),
            map('{PESO}', named_struct('hops', 0, 'via', string(NULL), 'pesos', 1D)),
            (reached, hop) -> if(
                array_max(map_values(reached).hops) < hop - 1,
                reached,
                aggregate(steps, reached, (found, step) -> if(
                    found[step.via].hops = hop - 1 AND found[step.currency] IS NULL,
                    map_concat(found, map(step.currency, named_struct(
                        'hops', hop, 'via', step.via, 'pesos', step.rate * found[step.via].pesos))),
                    found))))""")
    return (
        directed_edges.groupBy(*GRAPH_KEY)
        .agg(sort_array(collect_list(struct("via", "currency", "rate"))).alias("steps"))
        .withColumn("currencies", array_remove(array_distinct("steps.currency"), PESO))
        .withColumn("routes", bfs_expr)
        .withColumn("currency", explode_outer("currencies"))
        .withColumn("route", expr("routes[currency]"))
        .select(*GRAPH_KEY, "currency", "route.*")
    )


def _bfs_with_joins(directed_edges: DataFrame) -> DataFrame:
    """Run distributed breadth-first search, materializing one level of all graphs per iteration."""
    spark = directed_edges.sparkSession
    base_path = new_folder_path(spark, "routes")
    node_key = [*GRAPH_KEY, "currency"]
    next_node_key = [*GRAPH_KEY, "via"]
    edges_df = materialize(
        directed_edges.filter(col("currency") != PESO), f"{base_path}/steps"
    )
    remaining_edges_df = edges_df
    candidates_df = edges_df.filter(col("via") == PESO).withColumn("worth", lit(1.0))
    for hops in itertools.count(1):
        route = F.min(struct("via", (col("rate") * col("worth")).alias("pesos")))
        discovered_df = candidates_df.groupBy(*node_key).agg(route.alias("route"))
        level_df = materialize(
            discovered_df.select(*node_key, lit(hops).alias("hops"), "route.*"),
            f"{base_path}/levels/{hops}",
        )
        if level_df.isEmpty():
            break
        remaining_edges_df = materialize(
            remaining_edges_df.join(level_df, node_key, "left_anti"),
            f"{base_path}/open/{hops}",
        )
        frontier_df = level_df.selectExpr(
            *GRAPH_KEY, "currency AS via", "pesos AS worth"
        )
        candidates_df = remaining_edges_df.join(frontier_df, next_node_key)
    routes_df = spark.read.schema(level_df.schema).parquet(
        f"{base_path}/levels", recursiveFileLookup=True
    )
    return edges_df.select(*node_key).distinct().join(routes_df, node_key, "left")
