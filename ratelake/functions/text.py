"""Normalize labels and the Unicode whitespace in web pages. Spark's `trim` only strips spaces."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    replace,
    transform,
)

from ratelake.functions import ColumnOrName

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
OPTIONAL_SPACE = f"[{WHITE_SPACE}]*+"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: ColumnOrName) -> Column:
    """Strip and lowercase a name for matching against rules and labels."""
    return lower(strip(text))


def remove(text: ColumnOrName, symbol: str) -> Column:
    """Remove all occurrences of a literal symbol."""
    return replace(text, lit(symbol))


def normalize_label(
    text_nodes: ColumnOrName, mode: Literal["whole", "tight", "spaced"]
) -> Column:
    """Join the text pieces of an element. For the pieces of `<b>30</b>  días`:

    - `whole` concatenates and then strips: `30  días`;
    - `tight` strips each piece and concatenates: `30días`;
    - `spaced` strips each piece and puts one space between the non-empty ones: `30 días`.
    """
    if mode == "whole":
        return strip(array_join(text_nodes, ""))
    if mode == "tight":
        return array_join(transform(text_nodes, strip), "")
    if mode == "spaced":
        return array_join(array_remove(transform(text_nodes, strip), ""), " ")
    raise ValueError(f"Unknown text mode: {mode!r}")
