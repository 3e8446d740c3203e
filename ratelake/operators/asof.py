"""As-of joins that match each row to the latest record for its key at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    last,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
)

from ratelake.operators.balance import lookup_join
from ratelake.operators.slices import Slices


def asof_join(
    df: DataFrame,
    records: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    slices: Slices,
) -> DataFrame:
    """Add `latest`, the key's maximum (`time_col`, `value_cols`) struct as of each row's time.

    Both sides are unioned and sorted by time within each slice, which avoids a pairwise join and
    preserves parallelism with few keys. Each slice is seeded with the last preceding record. Ties
    may be broken by any column of `df`.
    """
    deduplicated = (
        records.groupBy(key, time_col)
        .agg(F.max(struct(time_col, *value_cols)).alias("latest"))
        .withColumn("_slice", slices.first_index)
    )
    next_slice = lead("_slice", 1, slices.count).over(
        Window.partitionBy(key).orderBy("_slice")
    )
    forward_filled = (
        deduplicated.groupBy(key, "_slice")
        .agg(F.max(time_col).alias(time_col), F.max("latest").alias("latest"))
        .withColumn("_until", next_slice)
        .withColumn("_slice", explode(sequence(col("_slice") + 1, "_until")))
        .drop("_until")
    )
    probes = df.withColumns({"_slice": slices.index, "_is_probe": lit(True)})
    window = (
        Window.partitionBy(key, "_slice")
        .orderBy(time_col, asc_nulls_first("_is_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        probes.unionByName(
            deduplicated.unionByName(forward_filled), allowMissingColumns=True
        )
        .withColumn("latest", last("latest", ignorenulls=True).over(window))
        .filter("_is_probe")
        .drop("_slice", "_is_probe")
    )


def forward_fill_days(
    records: DataFrame,
    keys: Sequence[str],
    observed: str,
    day: str,
    end_date: Column | None = None,
) -> DataFrame:
    """Forward-fill each record to every `day` from its `observed` date until the key's next record.

    A key's last record is filled through `end_date` if given, and otherwise covers only its own
    day. Records must be unique per key and date, so each window has at most one row per day.
    """
    next_observed = lead(observed).over(Window.partitionBy(*keys).orderBy(observed))
    default_end = observed if end_date is None else greatest(end_date, observed)
    return (
        records.withColumn("_until", coalesce(date_sub(next_observed, 1), default_end))
        .withColumn(day, explode(_days_between(observed, "_until")))
        .withColumn(day, date_from_unix_date(day))
        .drop("_until")
    )


def _days_between(start_col: str, end_col: str) -> Column:
    return sequence(unix_date(start_col), unix_date(end_col))


def daily_asof_join(
    df: DataFrame,
    records: DataFrame,
    key: str,
    day: str,
    observed: str,
    end_date: Column,
    spread_by: str,
) -> DataFrame:
    """Left-join each row to its key's latest record observed on or before the row's `day`.

    Intended for low-cardinality keys with at most one record per day, such as official rates.
    Records are forward-filled through `end_date`, the last day in `df`, which reduces the as-of
    join to an equi-join.
    """
    daily_records = forward_fill_days(records, [key], observed, day, end_date)
    return lookup_join(df, daily_records, [key, day], spread_by, "left")
