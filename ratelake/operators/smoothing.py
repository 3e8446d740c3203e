"""Exponential smoothing over full time series, implemented as a two-level parallel prefix scan.

Each row applies the affine update `state * decay + gain`. Affine updates compose, so each time
slice reduces to a single update. A scan across slices computes each slice's initial state, and a
scan within each slice computes the state at every row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    min_by,
    row_number,
    when,
)

from ratelake.operators.slices import Slices
from ratelake.workspace import ship_module_with_tasks

ship_module_with_tasks(__name__)


def exponential_smoothing(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    alpha: float,
    slices: Slices,
) -> DataFrame:
    """Add `smoothed` and `previous_smoothed` columns. Rows must be unique per key and time.

    Each series is initialized with its first value; later values use smoothing factor `alpha`.
    Values must be finite. Rows with a null key are dropped.
    """
    slice_keys = [*keys, "_slice"]
    decay = lit(1 - alpha)
    gain = col(value) * alpha
    valid_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    sliced_df = valid_df.withColumn("_slice", slices.index)
    latest_first_window = Window.partitionBy(*slice_keys).orderBy(desc(time_col))
    slice_updates_df = (
        sliced_df.withColumn("_age", row_number().over(latest_first_window) - 1)
        .groupBy(*slice_keys)
        .agg(
            F.min(time_col).alias("_begins"),
            min_by(value, time_col).alias("_first"),
            F.pow(decay, count("*")).alias("_decay"),
            F.sum(gain * F.pow(decay, "_age")).alias("_gain"),
        )
        .withColumn(
            "_begins",
            F.min("_begins").over(Window.partitionBy(*keys).orderBy("_slice")),
        )
    )
    seeds_df = _with_incoming_state(
        slice_updates_df, keys, "_slice", col("_first"), col("_decay"), col("_gain")
    )
    seeded_df = sliced_df.join(
        seeds_df.selectExpr(*slice_keys, "_begins", "_state AS _seed"), slice_keys
    )
    previous_smoothed = when(col(time_col) > col("_begins"), col("_state"))
    return _with_incoming_state(
        seeded_df, slice_keys, time_col, col("_seed"), decay, gain
    ).select(
        *df.columns,
        coalesce(gain + decay * previous_smoothed, value).alias("smoothed"),
        previous_smoothed.alias("previous_smoothed"),
    )


def _with_incoming_state(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    seed: Column,
    decay: Column,
    gain: Column,
) -> DataFrame:
    """Add `_state`, the state before each row's update, initialized to `seed` for each key."""
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    updates_df = df.withColumns(
        {
            "_keep": coalesce(lag(decay).over(key_window), lit(0.0)),
            "_state": coalesce(lag(gain).over(key_window), seed),
        }
    ).sortWithinPartitions(*keys, order_col)
    return updates_df.mapInArrow(_prefix_scan, updates_df.schema).drop("_keep")


def _prefix_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve `state[i] += decay[i] * state[i - 1]` by recursive doubling. Zero decay starts a new key."""
    last_state = 0.0
    for batch in filter(len, batches):
        decay = np.array(batch["_keep"])
        state = np.array(batch["_state"])
        state[0] += decay[0] * last_state
        stride = 1
        while decay[stride:].any():
            state[stride:] += decay[stride:] * state[:-stride]
            decay[stride:] = decay[stride:] * decay[:-stride]
            stride *= 2
        last_state = state[-1]
        state_index = batch.schema.get_field_index("_state")
        yield batch.set_column(
            state_index, batch.schema.field(state_index), pa.array(state)
        )
