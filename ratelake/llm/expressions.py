"""Shared column expressions for text and spans."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
    translate,
    zip_with,
)

from ratelake.functions import ColumnOrName


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, so lambdas do not recompute it per element."""
    return get(transform(array(value), lambda x: func(x)), 0)


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of `start` and exclusive `end`.

    Starts and ends are sorted independently. A gap occurs where a start exceeds the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        lower, upper = bounds["starts"], bounds["ends"]
        return zip_with(
            F.filter(lower, lambda start, i: (i == 0) | (start > get(upper, i - 1))),
            F.filter(
                upper, lambda end, i: coalesce(get(lower, i + 1) > end, lit(True))
            ),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = struct(sort_array(starts).alias("starts"), sort_array(ends).alias("ends"))
    return bind(bounds, merge_sorted)


def total_length(spans: ColumnOrName) -> Column:
    """Return the sum of the span lengths."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
