"""Skew-resistant, order-dependent operations on groups of any size.

`slices` must split on the first ordering column, and the ordering must be unique within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from ratelake.functions.dates import micros_between
from ratelake.operators.slices import Slices


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Return a shared partition key for slice boundary rows and the slice index for all others."""
    return when(is_boundary, -1).otherwise(col("_slice"))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    slices: Slices,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row per key (null for the first)."""
    lag_struct = struct(*columns)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order)
    is_slice_end = lead("_slice").over(slice_window).isNull()
    return (
        df.withColumn("_slice", slices.index)
        .withColumns(
            {"previous": lag(lag_struct).over(slice_window), "_closes": is_slice_end}
        )
        .withColumn(
            "_lane", _boundary_partition_key(isnull("previous") | col("_closes"))
        )
        .withColumn(
            "previous", coalesce("previous", lag(lag_struct).over(boundary_window))
        )
        .drop("_slice", "_closes", "_lane")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    slices: Slices,
) -> DataFrame:
    """Add the cumulative sum (`running`) and overall sum (`total`) of `weight` per key.

    A weight of 1 produces row numbers. Keys must not be null.
    """
    slice_keys = [*keys, "_slice"]
    sliced_df = df.withColumn("_slice", slices.index)
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *slice_keys,
            (
                F.sum("_weight").over(_cumulative_window(key_window)) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(unbounded_window).alias("total"),
        )
    )
    return (
        sliced_df.join(offsets_df, slice_keys)
        .withColumn(
            "running",
            col("_offset") + F.sum(weight).over(_cumulative_window(slice_window)),
        )
        .drop("_slice", "_offset")
    )


def constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    slices: Slices,
) -> DataFrame:
    """Collapse consecutive rows with equal `value_cols` into runs per key (gaps and islands).

    Returns the keys and values with `started_at`, `ended_at` and the row count, `length`.
    """
    state = struct(*value_cols)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    slice_runs_df = (
        df.withColumn("_slice", slices.index)
        .withColumns(
            {
                "_changes": ~state.eqNullSafe(lag(state).over(slice_window)),
                "_closes": lead("_slice").over(slice_window).isNull(),
            }
        )
        .withColumn(
            "_stretch", count_if("_changes").over(_cumulative_window(slice_window))
        )
        .groupBy(*keys, "_slice", "_stretch", *value_cols)
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            count("*").alias("length"),
            bool_or("_closes").alias("_closes"),
        )
    )
    is_slice_start = col("_stretch") == 1
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy("started_at")
    continues_run = is_slice_start & state.eqNullSafe(lag(state).over(boundary_window))
    return (
        slice_runs_df.withColumn(
            "_lane", _boundary_partition_key(is_slice_start | col("_closes"))
        )
        .withColumn("_changes", ~continues_run)
        .withColumn(
            "_run", count_if("_changes").over(_cumulative_window(boundary_window))
        )
        .groupBy(*keys, "_lane", "_run", *value_cols)
        .agg(*_span_aggregates(["length"]))
        .drop("_lane", "_run")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_micros: int, counts: Sequence[str]
) -> DataFrame:
    """Merge each key's spans (`started_at`, `ended_at`) that overlap or are within `max_gap_micros`.

    The `counts` columns are summed. All spans of a key are processed in one task, so pre-aggregate
    events to roughly one span per day.
    """
    key_window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_breaks", micros_between(max_previous_end, "started_at") > max_gap_micros
        )
        .withColumn("_run", count_if("_breaks").over(key_window))
        .groupBy(*keys, "_run")
        .agg(*_span_aggregates(counts))
        .drop("_run")
    )


def _span_aggregates(counts: Sequence[str]) -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in counts),
    ]
