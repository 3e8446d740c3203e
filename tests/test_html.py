"""Test element selection on malformed HTML and row extraction for each page layout."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.plans import layouts
from ratelake.plans.extract import extract_pages
from ratelake.sources.html import Page, Part, Selector
from tests import markup
from tests.brute_force.pages import parse_html

PARAGRAPHS = Part("found", Selector("p"), text=True)


def extract_texts(body: str, part: Part = PARAGRAPHS) -> list[list[str]]:
    return [match["pieces"] for match in Page(body).select(part)]


# The malformed HTML in these cases is synthetic.
@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("<P>a<!-- <p>x</p> -->b</p>", [["a", "b"]]),
        ("<p>a<script>if (1<p) '</p>'</SCRIPT >b</p>", [["a", "b"]]),
        ("<div><p>a<p>b</div>c", [["a", "b"], ["b"]]),
        ("<p>a<br>b</br></span>c</p>d", [["a", "b", "c"]]),
        ("<p title='a > b'>1 < 2 &amp; &#x24;3&nbsp;</p>", [["1 < 2 & $3\xa0"]]),
        ("<p/>a<p id=x/>b", [[], ["b"]]),
        ('<p>a<span class="cut', [["a"]]),
        ("<p>a<!-- <p>never closed", [["a"]]),
        ("<p>a<style>p {", [["a"]]),
        ("<p><scripted>a</scripted></p>", [["a"]]),
        (f"<p>&#{'9' * 5000};</p>", [[f"&#{'9' * 5000};"]]),
        ("no markup at all", []),
    ],
    ids=range(12),
)
def test_extracts_text_nodes(body, expected):
    assert extract_texts(body) == expected


@pytest.mark.parametrize(
    ("test", "value", "expected"),
    [
        ("has_words", "b a", ["1", "2", "3"]),
        ("equals", "a b", ["1"]),
        ("contains", "a b", ["1", "3", "4"]),
        ("has_words", "", ["1", "2", "3", "4", "5"]),
    ],
)
def test_class_selector_operators(test, value, expected):
    attributes = ['CLASS=" a\n&#98; "', "class='b a'", 'class="a b c"', 'class="ba bc"']
    attributes += ["class", "id=a"]
    body = "".join(
        f"<p {attribute}>{n}</p>" for n, attribute in enumerate(attributes, 1)
    )
    part = PARAGRAPHS._replace(selector=Selector("p", "class", test, value))
    assert [text_nodes[0] for text_nodes in extract_texts(body, part)] == expected


TOKENS = "<p> </p> <div> </div> <b> </b> <br> <p/> <!--<p>--> <style><p></style> a &lt; <P\tid='>'>"


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*TOKENS.split(" "), " < ", "\xa0"]), max_size=25).map(
        "".join
    )
)
def test_nesting_matches_stdlib_parser(body):
    assert extract_texts(body) == [
        element.pieces for element in parse_html(body).all("p")
    ]


@pytest.mark.parametrize(
    "unit", ["<p>x", "<a b='", "<!--", "<", "<script>", "<i =", "<b>x</b>"]
)
def test_pathological_html_parses_in_linear_time(unit):
    start_time = time.process_time()
    Page(unit * 100_000).select(layouts.PAIR_QUOTE.part)
    assert time.process_time() - start_time < 3


CASES = [
    (
        "column_chart",
        markup.column_chart(["Cuenta"], ["6%"], [" 8.5% "]),
        [("alfa - Cuenta", "6%"), ("alfa Plus y Platino - Cuenta", "8.5%")],
    ),
    ("column_chart", markup.column_chart(["Cuenta"], ["6%"]), "wrong_shape"),
    ("column_chart", markup.column_chart(["Cuenta"], ["6%"], []), "wrong_shape"),
    ("column_chart", markup.column_chart([], [], []), "no_rows"),
    (
        "column_chart",
        markup.column_chart([], [], []).replace("-col", "-col x"),
        "no_container",
    ),
    (
        "yield_cards",
        markup.yield_card("Ahorro<b>Congelado</b>", "7.60%", "<hr><p>28 días</p>")
        + markup.yield_card("Nuevo", "pronto"),
        [("Ahorro Congelado 28 días", 7.6)],
    ),
    (
        "yield_cards",
        f'<div class="MobileYieldBox__StyledBoxes">{markup.yield_card("Turbo", "15%")}</div>',
        [("Turbo", 15.0), ("Turbo", 15.0)],
    ),
    (
        "term_rows",
        markup.term_row("<b>30</b> días", "Hasta 10.5&nbsp;%"),
        [("30días", 10.5)],
    ),
    (
        "term_rows",
        markup.term_row("a", "5%") + markup.term_row("b", "1.2.3%"),
        "bad_number",
    ),
    (
        "attr_quotes",
        markup.keyed_prices(("yen_ven", "0.13"), ("usd_com", "x"), ("usd_com", "17.6"))
        + markup.keyed_prices(("usd_ven", "18.1"), ("euro_com", " "), ("cad_com", "x")),
        [("USD", 17.6, 18.1), ("YEN", 0.13)],
    ),
    ("attr_quotes", markup.keyed_prices(("usd_com", "$21.90")), "bad_number"),
    (
        "transposed_table",
        markup.transposed_table(["Dólar", "Euro"], ["$ 17.40", "junk"], ["$18.90"]),
        [("Dólar", 17.4, 18.9)],
    ),
    ("transposed_table", markup.transposed_table(["Dólar"], ["$17.40"]), "wrong_shape"),
    ("quote_cards", markup.quote_card("Dólar", "$&nbsp;17.55"), [("Dólar", 17.55)]),
    (
        "quote_cards",
        markup.quote_card(None, "1") + markup.quote_card("Euro"),
        "no_rows",
    ),
    (
        "pair_quote",
        markup.pair_button("<i>1 USD</i> = 18.43 MXN"),
        [("USD/MXN", 18.43)],
    ),
    (
        "pair_quote",
        markup.pair_button("") + markup.pair_button("1 USD = 2 MXN"),
        "no_rows",
    ),
    ("pair_quote", "", "no_input"),
    ("pair_quote", " ", "no_container"),
]


def test_each_layout_returns_rows_or_failure_reason(spark):
    pages = [("alfa", layout, body) for layout, body, _ in CASES]
    documents = spark.createDataFrame(
        pages, "source string, layout string, body string"
    )
    results = extract_pages(
        documents, [*layouts.PAGE_LAYOUTS, layouts.QUOTE_CARDS]
    ).collect()
    actual = [
        (
            [tuple(v for v in row if v is not None) for row in page.rows]
            if page.rows
            else page.reason
        )
        for page in results
    ]
    assert actual == [expected for _, _, expected in CASES]


def test_extractor_is_reusable_with_custom_selectors(spark):
    ticker = Part("ticker", Selector("h1", "id", "equals", "fx"), first=True, text=True)
    layout = layouts.Layout("ticker", ticker, layouts.extract_pair_quote)
    pages = [("nuevo", "ticker", "<h1 id=fx>1 EUR = 21.5 MXN</h1>")]
    documents = spark.createDataFrame(
        pages, "source string, layout string, body string"
    )
    assert extract_pages(documents, [layout]).first().rows[0].rate == 21.5
