"""HTML layout definitions for extracting rates from institutions' pages.

A layout pairs selectors with a parser. A site with a supported structure but different class
names only needs a new `Layout` with its own selectors and one of the parsers here.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    struct,
    transform,
    upper,
    when,
)

from ratelake.functions import numbers
from ratelake.functions.arrays import (
    have_equal_lengths,
    pivot_sides,
    unpivot_tiers,
    drop_first,
    zip_columns,
)
from ratelake.functions.text import normalize_label
from ratelake.sources.html import Part, Selector

# Row schema shared by all layouts. Fields that a layout does not use are null.
ROW_FIELDS = {
    "label": "string",
    "rate_text": "string",
    "rate": "double",
    "compra": "double",
    "venta": "double",
}

# Label separator between the source and the product name, for each rate column of a chart.
CHART_TIERS = {"standard": " - ", "premium": " Plus y Platino - "}

# The currencies of attribute-keyed boards, and the key suffixes of their buy and sell prices.
BOARD_CURRENCIES = ("usd", "euro", "libra", "yen")
BOARD_SIDES = {"compra": "_com", "venta": "_ven"}


class ParseResult(NamedTuple):
    """The result of parsing a page. NaN in a row marks a malformed number that fails the page."""

    has_container: Column
    rows: Column
    has_shape: Column | bool = True


class Layout(NamedTuple):
    """A page layout: the HTML elements to select and the function that parses them."""

    name: str
    part: Part
    read: Callable[[Column], ParseResult]


def _row_struct(**values: Column) -> Column:
    fields = (
        (
            values[name].alias(name)
            if name in values
            else expr(f"{data_type}(NULL) AS {name}")
        )
        for name, data_type in ROW_FIELDS.items()
    )
    return struct(*fields)


def _nan_if_null(number: Column) -> Column:
    return coalesce(number, lit(math.nan))


def _full_text(element: Column) -> Column:
    return normalize_label(element["pieces"], "whole")


def _compact_text(element: Column) -> Column:
    return normalize_label(element["pieces"], "tight")


def extract_column_chart(component: Column) -> ParseResult:
    """Parse a product name column and one rate column per customer tier, keeping rates as text."""
    chart = component["chart"]
    columns = chart["columns"]
    arrays = {
        "name": drop_first(get(columns, 0)["titles"]),
        **{
            tier: get(columns, index)["rates"]
            for index, tier in enumerate(CHART_TIERS, 1)
        },
    }

    def make_tier_parser(tier: str) -> Callable[[Column], Column]:
        return lambda row: _row_struct(
            label=concat("source", lit(CHART_TIERS[tier]), _full_text(row["name"])),
            rate_text=_full_text(row[tier]),
        )

    return ParseResult(
        has_container=chart.isNotNull(),
        has_shape=(array_size(columns) == len(arrays))
        & have_equal_lengths(*arrays.values()),
        rows=unpivot_tiers(
            zip_columns(**arrays), [make_tier_parser(tier) for tier in CHART_TIERS]
        ),
    )


def extract_yield_cards(cards: Column) -> ParseResult:
    """Extract one row per product card, skipping cards without a title or a numeric rate."""

    def parse_card(card: Column) -> Column:
        title = card["title"]
        title_text = normalize_label(title["pieces"], "spaced")
        return _row_struct(
            label=concat_ws(" ", title_text, _compact_text(title["subtitle"])),
            rate=numbers.strip_percent(_compact_text(card["rate"])),
        )

    titled_cards = F.filter(cards, lambda card: card["title"].isNotNull())
    rows = F.filter(
        transform(titled_cards, parse_card), lambda row: row["rate"].isNotNull()
    )
    return ParseResult(has_container=array_size(cards) > 0, rows=rows)


def extract_term_rows(lines: Column) -> ParseResult:
    """Extract each term's yield from free text, skipping lines without a term or a percentage."""

    def is_offer(line: Column) -> Column:
        return line["term"].isNotNull() & numbers.has_percent(
            _compact_text(line["offer"])
        )

    def parse_offer(line: Column) -> Column:
        rate = numbers.find_percent(_compact_text(line["offer"]))
        return _row_struct(label=_compact_text(line["term"]), rate=_nan_if_null(rate))

    rows = transform(F.filter(lines, is_offer), parse_offer)
    return ParseResult(has_container=array_size(lines) > 0, rows=rows)


def extract_attr_quotes(prices: Column) -> ParseResult:
    """Parse prices keyed by an attribute such as `usd_com`, skipping currencies with no price."""
    quotes = pivot_sides(prices["key"], prices, BOARD_CURRENCIES, BOARD_SIDES)

    def parse_quote(quote: Column) -> Column:
        text_by_side = {side: _full_text(quote[side]) for side in BOARD_SIDES}
        price_by_side = {
            side: when(text != "", _nan_if_null(numbers.to_number(text)))
            for side, text in text_by_side.items()
        }
        return _row_struct(label=upper(quote["base"]), **price_by_side)

    def has_price(row: Column) -> Column:
        return coalesce(row["compra"], row["venta"]).isNotNull()

    rows = F.filter(transform(quotes, parse_quote), has_price)
    return ParseResult(has_container=array_size(prices) > 0, rows=rows)


def extract_transposed_table(table: Column) -> ParseResult:
    """Parse a table with currency headers and buy and sell rows of alternating labels and prices."""
    table_rows = table["body"]["lines"]

    def get_price_cells(row_index: int) -> Column:
        return F.filter(
            get(table_rows, row_index)["cells"], lambda _, index: index % 2 == 1
        )

    def parse_quote(quote: Column) -> Column:
        price_by_side = {
            side: _nan_if_null(numbers.strip_money(_compact_text(quote[side])))
            for side in BOARD_SIDES
        }
        return _row_struct(label=_compact_text(quote["currency"]), **price_by_side)

    quotes = zip_columns(
        currency=table["currencies"],
        compra=get_price_cells(0),
        venta=get_price_cells(1),
    )
    return ParseResult(
        has_container=table.isNotNull(),
        has_shape=array_size(table_rows).eqNullSafe(2),
        rows=transform(quotes, parse_quote),
    )


def extract_quote_cards(cards: Column) -> ParseResult:
    """Extract the currency and up to two prices from each card. Unparseable prices become null."""

    def is_quote(card: Column) -> Column:
        return card["currency"].isNotNull() & (array_size(card["prices"]) > 0)

    def parse_quote(card: Column) -> Column:
        buy, sell = (
            numbers.find_price(_compact_text(get(card["prices"], index)))
            for index in (0, 1)
        )
        return _row_struct(
            label=_compact_text(card["currency"]), compra=buy, venta=sell
        )

    rows = transform(F.filter(cards, is_quote), parse_quote)
    return ParseResult(has_container=array_size(cards) > 0, rows=rows)


def extract_pair_quote(button: Column) -> ParseResult:
    """Parse a converter quote such as `1 USD = 18.43 MXN` into a row labelled `USD/MXN`."""

    def build_pair_row(pair: Column) -> Column:
        label = concat_ws("/", pair["base"], pair["quote"])
        return _row_struct(label=label, rate=_nan_if_null(pair["rate"]))

    pairs = array_compact(array(numbers.find_pair(_compact_text(button))))
    return ParseResult(
        has_container=button.isNotNull(), rows=transform(pairs, build_pair_row)
    )


def _with_classes(tag: str, classes: str) -> Selector:
    return Selector(tag, "class", "has_words", classes)


def _class_is(tag: str, classes: str) -> Selector:
    return Selector(tag, "class", "equals", classes)


def _class_contains(tag: str, substring: str) -> Selector:
    return Selector(tag, "class", "contains", substring)


# Selectors for the HTML elements that contain each site's rates.

_CHART_COLUMNS = Part(
    "columns",
    _with_classes("div", "long-detail"),
    axis="child",
    parts=(
        Part("titles", _with_classes("div", "is-title"), text=True),
        Part("rates", _with_classes("div", "is-chart-details"), text=True),
    ),
)
_CHART = Part(
    "chart",
    _class_is("div", "chart-wrapper is-desktop is-3-col"),
    (_CHART_COLUMNS,),
    first=True,
)
COLUMN_CHART = Layout(
    "column_chart",
    Part(
        "component", _with_classes("div", "layout508_component"), (_CHART,), first=True
    ),
    extract_column_chart,
)

_CARD_TITLE = Part(
    "title",
    _class_contains("p", "MobileYieldBox__StyledRowTitle"),
    first=True,
    text=True,
    parts=(
        Part("subtitle", Selector("p"), axis="later_sibling", first=True, text=True),
    ),
)
_CARD_RATE = Part(
    "rate",
    _class_contains("span", "MobileYieldBox__StyledRowPercentage"),
    first=True,
    text=True,
)
YIELD_CARDS = Layout(
    "yield_cards",
    Part(
        "cards",
        _class_contains("div", "MobileYieldBox__StyledBox"),
        (_CARD_TITLE, _CARD_RATE),
    ),
    extract_yield_cards,
)

TERM_ROWS = Layout(
    "term_rows",
    Part(
        "lines",
        _class_contains("div", "flex justify-between border-b"),
        parts=(
            Part("term", _class_contains("div", "md:w-1/4"), first=True, text=True),
            Part("offer", _class_contains("div", "md:w-3/4"), first=True, text=True),
        ),
    ),
    extract_term_rows,
)

ATTR_QUOTES = Layout(
    "attr_quotes",
    Part("prices", Selector("p", "ndivisa"), text=True, keyed=True),
    extract_attr_quotes,
)

_TABLE_ROWS = Part("lines", Selector("tr"), (Part("cells", Selector("td"), text=True),))
TRANSPOSED_TABLE = Layout(
    "transposed_table",
    Part(
        "table",
        _class_is("table", "table c-lightergray table-bordered"),
        first=True,
        parts=(
            Part("currencies", _with_classes("td", "c-orange"), text=True),
            Part("body", Selector("tbody"), (_TABLE_ROWS,), first=True),
        ),
    ),
    extract_transposed_table,
)

CARD_PRICES = Part("prices", _with_classes("span", "precio-c"), text=True)
QUOTE_CARDS = Layout(
    "quote_cards",
    Part(
        "cards",
        _with_classes("div", "col col-sm-6 col-md-6 col-lg text-center border-disable"),
        parts=(
            Part(
                "currency",
                _with_classes("span", "precio-indi-2"),
                first=True,
                text=True,
            ),
            CARD_PRICES,
        ),
    ),
    extract_quote_cards,
)

_RATE_BUTTON = Selector("button", "aria-describedby", "equals", "rateLabel")
PAIR_QUOTE = Layout(
    "pair_quote",
    Part("button", _RATE_BUTTON, first=True, text=True),
    extract_pair_quote,
)

YIELD_LAYOUTS = (COLUMN_CHART, YIELD_CARDS, TERM_ROWS)

# Maps each bronze currency feed to the layouts that supply its rows.
QUOTE_FEEDS = {
    "board_quotes": (ATTR_QUOTES, TRANSPOSED_TABLE),
    "pair_quotes": (PAIR_QUOTE,),
}

PAGE_LAYOUTS = (*YIELD_LAYOUTS, ATTR_QUOTES, TRANSPOSED_TABLE, PAIR_QUOTE)

YIELD_LAYOUT_NAMES = tuple(layout.name for layout in YIELD_LAYOUTS)
BILL_LAYOUT_NAME = "series_api"
