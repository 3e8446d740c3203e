"""Per-key deduplication and top-N selection, with rows pruned before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from ratelake.functions import ColumnOrName


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of the row that sorts last for each key, with nulls lowest.

    Additional `aggregates` are computed over all rows of the key in the same pass.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_latest"), *agg_exprs
    )
    return grouped.select(*keys, "_latest.*", *aggregates)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_col`.

    Spark applies the `row_number` limit within each input partition first, so a hot key shuffles
    at most `n` rows per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key when sorted by `order_by`, preserving all columns."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
