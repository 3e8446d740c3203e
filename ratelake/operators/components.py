"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
shortens paths geometrically and never increases the edge count. Between iterations, edges are also
contracted within each partition, which resolves most small components immediately.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ratelake.operators.balance import with_group_aggregates
from ratelake.workspace import materialize, new_folder_path, ship_module_with_tasks

ship_module_with_tasks(__name__)

_EDGE_SCHEMA = "node bigint, peer bigint"
_BATCHES_PER_COLLAPSE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the minimum node id in their component, given (`node`, `peer`) edges.

    Returns `node` and `component` for every node in `edges` except each component's minimum.
    """
    checkpoint_dir = new_folder_path(edges.sparkSession, "components")
    edges = edges.selectExpr("bigint(node) AS node", "bigint(peer) AS peer")
    for step in itertools.count():
        edges = materialize(
            edges.mapInArrow(_contract_edges, _EDGE_SCHEMA).distinct(),
            f"{checkpoint_dir}/{step}",
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("peer", "component")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, peer, peer, node) AS (node, peer)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], "peer", least_peer=(F.min, "peer"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("peer > node")
        .selectExpr("peer AS node", "least(node, least_peer) AS peer")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges).selectExpr(
        "if(peer = least_peer, node, peer) AS node", "least_peer AS peer"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("peer").alias("least_peer"))
        .filter("least_peer < node AND degree > 1")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to its minimum reachable node within a bounded chunk of edges."""
    while chunk := list(itertools.islice(batches, _BATCHES_PER_COLLAPSE)):
        edges = pa.concat_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["peer"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        is_non_root = nodes[root] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "peer": nodes[root][is_non_root]}
        )
