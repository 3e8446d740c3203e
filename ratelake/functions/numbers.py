"""Parse percentages, prices and currency pairs in the formats that institutions publish."""

import math
import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    get,
    lit,
    regexp_extract,
    regexp_like,
    replace,
    struct,
    when,
)

from ratelake.functions import ColumnOrName
from ratelake.functions.text import OPTIONAL_SPACE, remove

# Patterns for a decimal number, a percentage in free text, a price, and "1 USD = 18.4 MXN".
DECIMAL = r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"
PERCENTAGE = rf"(?<![0-9.])([0-9.]++){OPTIONAL_SPACE}%"
PRICE = r"[-+]?[0-9]+(?:[.,][0-9]+)?"
PAIR = OPTIONAL_SPACE.join(["1", "([A-Z]{3})", "=", "([0-9.]++)", "([A-Z]{3})"])

# Match digits with any number of separators; parsing them requires the site's `Separators`.
SEPARATED_PRICE = r"[-+]?[0-9]++(?:[.,][0-9]++)*+"
SEPARATED_PERCENTAGE = rf"(?<![0-9.,])([0-9.,]++){OPTIONAL_SPACE}%"


class Separators(NamedTuple):
    """The decimal and thousands separators used by a site."""

    decimal: str
    thousands: str


DECIMAL_POINT = Separators(decimal=".", thousands=",")
DECIMAL_COMMA = Separators(decimal=",", thousands=".")


def _to_finite_double(digits: Column) -> Column:
    # Unlike CASE WHEN, a single-element array evaluates the input's regex only once.
    value = array(digits.try_cast("double"))
    return get(array_remove(array_remove(value, math.inf), -math.inf), 0)


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal or return null. A plain cast would accept `7d`, `NaN` and `inf`."""
    anchored_pattern = rf"\A{OPTIONAL_SPACE}({DECIMAL}){OPTIONAL_SPACE}\z"
    return _to_finite_double(regexp_extract(text, anchored_pattern, 1))


def strip_percent(text: ColumnOrName) -> Column:
    """Parse a percentage such as `8.5%` as 8.5."""
    return to_number(remove(text, "%"))


def strip_money(text: ColumnOrName) -> Column:
    """Parse an amount such as `$ 17.40` as 17.4. Values containing a comma return null."""
    return to_number(remove(text, "$"))


def has_percent(text: ColumnOrName) -> Column:
    """Return whether the text contains a percentage pattern, even if its number is invalid."""
    return regexp_like(text, lit(PERCENTAGE))


def find_percent(text: ColumnOrName, separators: Separators | None = None) -> Column:
    """Extract the first percentage from free text.

    Without `separators`, commas are not part of the number, so `7,5%` returns 5.
    """
    if separators:
        return _parse_with_separators(
            regexp_extract(text, SEPARATED_PERCENTAGE, 1), separators
        )
    return _to_finite_double(regexp_extract(text, PERCENTAGE, 1))


def find_price(text: ColumnOrName, separators: Separators | None = None) -> Column:
    """Extract the first price from free text, ignoring `$`.

    Without `separators`, at most one separator is matched and commas are removed, so `18,50`
    returns 1850 and `1,234.56` returns 1234. With `separators`, any other format returns null.
    """
    cleaned_text = remove(text, "$")
    if separators:
        return _parse_with_separators(
            regexp_extract(cleaned_text, SEPARATED_PRICE, 0), separators
        )
    return _to_finite_double(remove(regexp_extract(cleaned_text, PRICE, 0), ","))


def _parse_with_separators(token: Column, separators: Separators) -> Column:
    decimal, thousands = map(re.escape, separators)
    pattern = rf"\A[-+]?(?:[0-9]{{1,3}}(?:{thousands}[0-9]{{3}})++|[0-9]++)(?:{decimal}[0-9]++)?\z"
    digits = remove(regexp_extract(token, pattern, 0), separators.thousands)
    return _to_finite_double(replace(digits, lit(separators.decimal), lit(".")))


def find_pair(text: ColumnOrName) -> Column:
    """Extract the first quote like `1 USD = 18.43 MXN` as a struct of `base`, `rate` and `quote`.

    The struct is null if there is no match, and `rate` is null if the number is invalid.
    """
    pair = struct(
        regexp_extract(text, PAIR, 1).alias("base"),
        _to_finite_double(regexp_extract(text, PAIR, 2)).alias("rate"),
        regexp_extract(text, PAIR, 3).alias("quote"),
    )
    return when(regexp_like(text, lit(PAIR)), pair)
