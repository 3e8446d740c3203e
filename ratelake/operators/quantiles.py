"""Exact quantiles. Spark's `percentile` holds all distinct values of a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from ratelake.operators.sequences import with_running_total
from ratelake.operators.slices import Slices


def _cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value: str, slices: Slices
) -> DataFrame:
    histogram = df.groupBy(*keys, value).agg(count("*").alias("_copies"))
    return with_running_total(histogram, keys, [value], col("_copies"), slices)


def _value_at_rank(value: str, rank: Column) -> Column:
    """Return an aggregate that selects the value at a 1-based `rank` in a cumulative histogram."""
    return F.min(when(col("running") >= rank, col(value)))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    slices: Slices,
) -> DataFrame:
    """Return linearly interpolated quantiles of `value` per key, one column per named quantile."""

    def interpolate(quantile: float) -> Column:
        rank = (col("total") - 1) * quantile + 1
        lower = _value_at_rank(value, floor(rank))
        upper = _value_at_rank(value, ceil(rank))
        return lower + (upper - lower) * F.max(rank % 1)

    return (
        _cumulative_histogram(df, keys, value, slices)
        .groupBy(*keys)
        .agg(
            *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
        )
    )


def lower_medians(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str, slices: Slices
) -> DataFrame:
    """Return each key's lower median, the value at rank ceil(n / 2) in ascending order."""
    median = _value_at_rank(value, ceil(col("total") / 2))
    return (
        _cumulative_histogram(df, keys, value, slices)
        .groupBy(*keys)
        .agg(median.alias(output_col))
    )


def lower_median(value: str) -> Column:
    """Aggregate a SQL expression to its lower median, for small groups bounded by a date range."""
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")
