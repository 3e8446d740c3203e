"""Reshape arrays extracted from a page. These expressions work per row and need no shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    reverse,
    struct,
    transform,
)


def drop_first(array: Column) -> Column:
    """Drop an array's first element, such as a header."""
    return F.slice(array, 2, array_size(array))


def have_equal_lengths(*arrays: Column) -> Column:
    """Return whether all arrays have the same length and can be zipped without truncation."""
    sizes = [array_size(array) for array in arrays]
    return least(*sizes) == greatest(*sizes)


def zip_columns(**arrays: Column) -> Column:
    """Zip arrays into structs with the given field names, truncating to the shortest array."""
    padded = arrays_zip(*(array.alias(name) for name, array in arrays.items()))
    return F.slice(padded, 1, least(*(array_size(array) for array in arrays.values())))


def unpivot_tiers(rows: Column, tiers: Sequence[Callable[[Column], Column]]) -> Column:
    """Unpivot each table row into one element per tier, ordered by row and then by tier."""
    return flatten(transform(rows, lambda row: F.array(*(tier(row) for tier in tiers))))


def pivot_sides(
    keys: Column, values: Column, bases: Sequence[str], suffixes: Mapping[str, str]
) -> Column:
    """Pivot parallel arrays with keys such as `usd_com` into one struct per base, in base order.

    Each struct has `base` and one field per entry of `suffixes`. Duplicate keys use the last
    value, and missing keys return null.
    """

    def get_last_value(key: Column) -> Column:
        reverse_position = array_position(reverse(keys), key).cast("int")
        return get(values, array_size(keys) - reverse_position)

    def build_quote_struct(base: Column) -> Column:
        side_fields = (
            get_last_value(concat(base, lit(suffix))).alias(side)
            for side, suffix in suffixes.items()
        )
        return struct(base.alias("base"), *side_fields)

    return transform(lit(list(bases)), build_quote_struct)
