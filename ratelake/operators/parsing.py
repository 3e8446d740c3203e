"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_parsed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters and joins can use without recomputing them.

    Predicate pushdown inlines projected expressions into filters, so a regex can run three or
    four times per row. Wrapping the expressions in a generator prevents this.
    """
    parsed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(parsed)))
