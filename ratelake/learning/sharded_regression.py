"""Multinomial regression on sparse counts, with the coefficients sharded across executors.

Fits the same model as `LogisticRegression` without an intercept, but avoids its roughly thirty
copies of the coefficients in driver memory. Rows are split into blocks and features into shards;
shuffles send coefficients to the blocks and gradients back. The coefficients are always a linear
combination of the previous gradients, so the driver needs only their inner products (Gram matrix).

Every RDD here holds `(block or shard, (tag, value))` and is partitioned by its key.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import unwrap_udt
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ratelake.learning.descent import MAX_TRIALS, minimize
from ratelake.workspace import materialize, ship_module_with_tasks

ship_module_with_tasks(__name__)

# Each block and shard is serialized as a single record, so both are limited to a few megabytes.
BLOCK_ROWS = 12_500
SHARD_COEFFICIENTS = 1 << 19
BLOCKS_PER_SHARD = 16

# A tile of this many adjacent rows has few enough distinct features for dense multiplication.
TILE_ROWS = 64


def with_class_probabilities(
    rows: DataFrame,
    examples: DataFrame,
    order: Sequence[str],
    num_features: int,
    classes: int,
    reg_param: float,
    max_iter: int,
) -> DataFrame:
    """Fit on `examples` and replace the sparse `features` of `rows` with probabilities (`chance`).

    `examples` needs `features`, a zero-based `label` and a `weight`. The unique sort key `order`
    does not affect the result, but less data is shuffled when adjacent rows share more features.
    """
    with ExitStack() as cleanup:

        def persist(rdd: RDD) -> RDD:
            cleanup.callback(rdd.unpersist)
            return rdd.persist(StorageLevel.MEMORY_AND_DISK)

        def evaluate(basis_weights: np.ndarray) -> tuple[float, np.ndarray]:
            index = len(gradients)
            joined = _join_coefficients(
                training_blocks,
                routing_table,
                [feature_stats, *gradients],
                basis_weights,
                classes,
            )
            partials = joined.flatMap(
                partial(_block_gradient, shards, classes)
            ).partitionBy(shards)
            shard_gradients = _cogroup_by_tag(feature_stats, partials).mapValues(
                partial(_shard_gradient, index, classes)
            )
            gradients.append(persist(shard_gradients))
            loss, *dot_products = (
                _cogroup_by_tag(*gradients).values().map(_loss_and_dot_products).sum()
            )
            shard_gradients.cleanShuffleDependencies()
            gram_matrix[index, : index + 1] = gram_matrix[: index + 1, index] = (
                dot_products
            )
            gradient = reg_param * basis_weights
            gradient[index] += 1
            return loss + reg_param / 2 * dot(basis_weights, basis_weights), gradient

        def dot(left: np.ndarray, right: np.ndarray) -> float:
            active = slice(len(gradients))
            return left[active] @ gram_matrix[active, active] @ right[active]

        training_blocks = persist(_build_blocks(examples, order, ["label", "weight"]))
        shards = math.ceil(num_features * classes / SHARD_COEFFICIENTS)
        shards = max(shards, training_blocks.getNumPartitions() // BLOCKS_PER_SHARD)
        routing_table = persist(_build_routing_table(training_blocks, shards))
        moments = training_blocks.flatMap(partial(_block_moments, shards)).groupByKey(
            shards
        )
        feature_stats = persist(moments.mapValues(_shard_feature_stats))
        gradients = []
        gram_matrix = np.zeros((1 + max_iter * MAX_TRIALS,) * 2)
        solution = minimize(evaluate, dot, np.zeros(len(gram_matrix)), max_iter)

        passthrough_schema = rows.drop("features").schema
        scoring_blocks = persist(_build_blocks(rows, order, passthrough_schema.names))
        scoring_input = _join_coefficients(
            scoring_blocks,
            _build_routing_table(scoring_blocks, shards),
            [feature_stats, *gradients],
            solution,
            classes,
        )
        schema = StructType(
            [*passthrough_schema, StructField("chance", ArrayType(DoubleType()))]
        )
        predictions = scoring_input.values().flatMap(_block_probabilities)
        return materialize(
            rows.sparkSession.createDataFrame(predictions, schema, verifySchema=False)
        )


def _cogroup_by_tag(*parts: RDD) -> RDD:
    """Group each key's values into a dict by tag. Co-partitioned inputs need no shuffle."""
    return (
        reduce(RDD.union, parts).groupByKey(parts[0].getNumPartitions()).mapValues(dict)
    )


def _build_blocks(
    rows: DataFrame, order: Sequence[str], passthrough_columns: Sequence[str]
) -> RDD:
    """Partition rows into blocks, each holding its sorted feature indices and sparse tiles."""

    def pack_partition(block: int, records: Iterator[Row]) -> Iterator[tuple]:
        tiles = []
        while tile := list(islice(records, TILE_ROWS)):
            indices, values, *passthrough = zip(*tile)
            tile_features, columns = np.unique(
                np.concatenate(indices).astype(np.int32), return_inverse=True
            )
            flat_indices = columns + np.repeat(
                np.arange(len(tile)) * len(tile_features), list(map(len, indices))
            )
            counts = np.concatenate(values, dtype=np.float32)
            tiles.append(
                (
                    list(zip(*passthrough)),
                    tile_features,
                    flat_indices.astype(np.int32),
                    counts,
                )
            )
        if tiles:
            yield block, (
                "rows",
                (np.unique(np.concatenate([tile[1] for tile in tiles])), tiles),
            )

    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = cores * max(1, math.ceil(rows.count() / BLOCK_ROWS / cores))
    vector = unwrap_udt("features")
    sorted_rows = rows.repartitionByRange(num_blocks, *order).sortWithinPartitions(
        *order
    )
    sparse_rows = sorted_rows.select(
        vector["indices"], vector["values"], *passthrough_columns
    )
    return sparse_rows.rdd.mapPartitionsWithIndex(pack_partition).partitionBy(
        num_blocks
    )


def _iter_dense_tiles(features: np.ndarray, tiles: list[tuple]) -> Iterator[tuple]:
    """Yield each tile's passthrough values, column positions in `features` and dense matrix."""
    for passthrough, tile_features, flat_indices, values in tiles:
        matrix = np.zeros((len(passthrough), len(tile_features)))
        matrix.put(flat_indices, values)
        yield passthrough, features.searchsorted(tile_features), matrix


def _split_by_shard(
    features: np.ndarray, shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    shard_ids = features % shards
    return ((shard, np.flatnonzero(shard_ids == shard)) for shard in range(shards))


def _build_routing_table(blocks: RDD, shards: int) -> RDD:
    """For each shard, list the features each block needs and their positions in that block."""

    def emit_routes(item: tuple) -> Iterator[tuple]:
        block, (_, (features, _)) = item
        for shard, positions in _split_by_shard(features, shards):
            yield shard, (block, positions, features[positions])

    return (
        blocks.flatMap(emit_routes)
        .groupByKey(shards)
        .mapValues(lambda routes: ("wanted", list(routes)))
    )


def _join_coefficients(
    blocks: RDD,
    routing_table: RDD,
    model: list[RDD],
    basis_weights: np.ndarray,
    classes: int,
) -> RDD:
    """Join each block to its features' coefficients, computed as a weighted sum of gradients."""

    def route_coefficients(item: tuple) -> Iterator[tuple]:
        shard, values_by_tag = item
        (shard_features, scales, _), routes = values_by_tag.pop(
            "known"
        ), values_by_tag.pop("wanted")
        coefficients = np.zeros((len(shard_features), classes))
        for index, (_, gradient) in values_by_tag.items():
            coefficients += basis_weights[index] * gradient
        coefficients *= scales
        for block, positions, features in routes:
            in_model = np.isin(features, shard_features)
            yield block, (
                shard,
                (
                    positions[in_model],
                    coefficients[shard_features.searchsorted(features[in_model])],
                ),
            )

    coefficient_slices = _cogroup_by_tag(routing_table, *model).flatMap(
        route_coefficients
    )
    return _cogroup_by_tag(
        blocks, coefficient_slices.partitionBy(blocks.getNumPartitions())
    )


def _block_moments(shards: int, item: tuple) -> Iterator[tuple]:
    _, (_, (features, tiles)) = item
    moments = np.zeros((len(features), 2))
    weight_sums = np.zeros(2)
    for passthrough, positions, matrix in _iter_dense_tiles(features, tiles):
        _, weights = np.array(passthrough).T
        moments[positions] += np.column_stack([weights @ matrix, weights @ matrix**2])
        weight_sums += weights.sum(), weights @ weights
    for shard, positions in _split_by_shard(features, shards):
        yield shard, (features[positions], moments[positions], weight_sums)


def _shard_feature_stats(parts: Iterable[tuple]) -> tuple:
    """Return a shard's features, inverse standard deviations (0 if constant) and total weight."""
    features, moments, weight_sums = zip(*parts)
    shard_features, positions = np.unique(np.concatenate(features), return_inverse=True)
    sums, sum_squares = (
        np.bincount(positions, moment) for moment in np.concatenate(moments).T
    )
    total_weight, squared_weights = sum(weight_sums)
    squared_deviations = sum_squares - sums**2 / total_weight
    scales = np.zeros(len(shard_features))
    has_variance = squared_deviations > 1e-12 * sum_squares
    scales[has_variance] = np.sqrt(
        (total_weight - squared_weights / total_weight)
        / squared_deviations[has_variance]
    )
    return "known", (shard_features, scales[:, None], total_weight)


def _log_probabilities(held: dict) -> Iterator[tuple]:
    """Yield each dense tile with its log-probabilities, for a block joined to its coefficients."""
    features, tiles = held["rows"]
    coefficient_slices = (value for tag, value in held.items() if tag != "rows")
    fitted_positions, values = map(np.concatenate, zip(*coefficient_slices))
    coefficients = np.zeros((len(features), values.shape[1]))
    coefficients[fitted_positions] = values
    for passthrough, positions, matrix in _iter_dense_tiles(features, tiles):
        margins = matrix @ coefficients[positions]
        margins -= margins.max(axis=1, keepdims=True)
        yield passthrough, positions, matrix, margins - np.log(
            np.exp(margins).sum(axis=1, keepdims=True)
        )


def _block_probabilities(held: dict) -> Iterator[tuple]:
    for passthrough, _, _, log_probs in _log_probabilities(held):
        yield from (
            (*row, probs) for row, probs in zip(passthrough, np.exp(log_probs).tolist())
        )


def _block_gradient(shards: int, classes: int, item: tuple) -> Iterator[tuple]:
    block, values_by_tag = item
    features, _ = values_by_tag["rows"]
    loss = 0.0
    gradient = np.zeros((len(features), classes))
    for passthrough, positions, matrix, log_probs in _log_probabilities(values_by_tag):
        labels, weights = np.array(passthrough).T
        one_hot = labels[:, None] == np.arange(classes)
        loss -= weights @ log_probs[one_hot]
        gradient[positions] += matrix.T @ (
            weights[:, None] * (np.exp(log_probs) - one_hot)
        )
    for shard, positions in _split_by_shard(features, shards):
        yield shard, (block, (loss / shards, features[positions], gradient[positions]))


def _shard_gradient(number: int, classes: int, held: dict) -> tuple:
    shard_features, scales, total_weight = held.pop("known")
    loss = 0.0
    gradient = np.zeros((len(shard_features), classes))
    for partial_loss, features, partial_gradient in held.values():
        loss += partial_loss
        gradient[shard_features.searchsorted(features)] += partial_gradient
    return number, (loss / total_weight, gradient * scales / total_weight)


def _loss_and_dot_products(held: dict) -> np.ndarray:
    """Return a shard's latest partial loss and its latest gradient dotted with every gradient."""
    loss, latest = held[len(held) - 1]
    return np.array(
        [loss, *(np.vdot(latest, held[index][1]) for index in sorted(held))]
    )
