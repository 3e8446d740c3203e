"""Reference implementation of page extraction that traverses an HTML element tree."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

from tests.brute_force.values import group_rows, get_latest_version, parse_number


class Element:
    def __init__(self, tag: str, attributes: dict, parent: "Element | None") -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.classes = attributes.get("class", "").split()
        self.children: list[Element | str] = []

    def walk(self) -> Iterator["Element | str"]:
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack += node.children[::-1]

    def all(self, tag: str, predicate: Callable = bool) -> list["Element"]:
        return [
            n
            for n in self.walk()
            if isinstance(n, Element) and n.tag == tag and predicate(n)
        ]

    def first(self, tag: str, predicate: Callable = bool) -> "Element | None":
        return next(iter(self.all(tag, predicate)), None)

    @property
    def pieces(self) -> list[str]:
        return [node for node in self.walk() if isinstance(node, str)]

    @property
    def whole(self) -> str:
        return "".join(self.pieces).strip()

    @property
    def tight(self) -> str:
        return "".join(text.strip() for text in self.pieces)


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = self.current = Element("", {}, None)
        self.in_text = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        element = Element(
            tag, {key: value or "" for key, value in attrs[::-1]}, self.current
        )
        self.current.children.append(element)
        self.in_text = False
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.current = element

    def handle_endtag(self, tag: str) -> None:
        self.in_text = False
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_comment(self, data: str) -> None:
        self.in_text = False

    def handle_data(self, data: str) -> None:
        if self.current.tag not in ("script", "style"):
            siblings = self.current.children
            siblings.append((siblings.pop() if self.in_text else "") + data)
            self.in_text = True


def parse_html(body: str | None) -> Element:
    builder = TreeBuilder()
    builder.feed(body or "")
    # close() would emit an unterminated comment or tag as text; in HTML it extends to EOF.
    if not builder.rawdata.startswith("<"):
        builder.close()
    return builder.root


class PageFails(Exception):
    """Raised when page extraction fails, with the reason code as its argument."""


def require(value: object, reason: str) -> object:
    if value is None or value is False or value == []:
        raise PageFails(reason)
    return value


def has_classes(*names: str) -> Callable:
    return lambda element: set(names) <= set(element.classes)


def class_contains(text: str) -> Callable:
    return lambda element: text in " ".join(element.classes)


def class_equals(text: str) -> Callable:
    return lambda element: element.classes == text.split()


def column_chart(root: Element, source: str) -> Iterator[dict]:
    component = require(
        root.first("div", has_classes("layout508_component")), "no_container"
    )
    chart = component.first("div", class_equals("chart-wrapper is-desktop is-3-col"))
    detail_divs = require(chart, "no_container").all("div", has_classes("long-detail"))
    columns = [column for column in detail_divs if column.parent is chart]
    require(len(columns) == 3, "wrong_shape")
    names = columns[0].all("div", has_classes("is-title"))[1:]
    standard_cells, premium_cells = (
        column.all("div", has_classes("is-chart-details")) for column in columns[1:]
    )
    require(len(names) == len(standard_cells) == len(premium_cells), "wrong_shape")
    for name, standard, premium in zip(names, standard_cells, premium_cells):
        yield {
            "producto": f"{source} - {name.whole}",
            "tasa_anual_fija": standard.whole,
        }
        yield {
            "producto": f"{source} Plus y Platino - {name.whole}",
            "tasa_anual_fija": premium.whole,
        }


def yield_cards(root: Element, source: str) -> Iterator[dict]:
    for card in require(
        root.all("div", class_contains("MobileYieldBox__StyledBox")), "no_container"
    ):
        title = card.first("p", class_contains("MobileYieldBox__StyledRowTitle"))
        cell = card.first("span", class_contains("MobileYieldBox__StyledRowPercentage"))
        rate = cell and parse_number(cell.tight.replace("%", ""))
        if title and rate is not None:
            name = " ".join(text.strip() for text in title.pieces if text.strip())
            next_siblings = title.parent.children[
                title.parent.children.index(title) + 1 :
            ]
            paragraphs = [
                node.tight for node in next_siblings if getattr(node, "tag", "") == "p"
            ]
            yield {
                "producto": " ".join([name, *paragraphs[:1]]),
                "tasa_anual_fija": rate,
            }


def term_rows(root: Element, source: str) -> Iterator[dict]:
    for row in require(
        root.all("div", class_contains("flex justify-between border-b")), "no_container"
    ):
        term_cell = row.first("div", class_contains("md:w-1/4"))
        rate_cell = row.first("div", class_contains("md:w-3/4"))
        if (
            match := term_cell
            and rate_cell
            and re.search(r"([0-9.]+)\s*%", rate_cell.tight)
        ):
            yield {
                "producto": term_cell.tight,
                "tasa_anual_fija": require(parse_number(match[1]), "bad_number"),
            }


def attr_quotes(root: Element, source: str) -> Iterator[dict]:
    quote_elements = require(
        root.all("p", lambda p: "ndivisa" in p.attributes), "no_container"
    )
    values = {p.attributes["ndivisa"]: p.whole for p in quote_elements}
    for currency in ("usd", "euro", "libra", "yen"):
        texts = [values.get(f"{currency}_com"), values.get(f"{currency}_ven")]
        buy, sell = (
            require(parse_number(text), "bad_number") if text else None
            for text in texts
        )
        if any(texts):
            yield {"divisa": currency.upper(), "compra": buy, "venta": sell}


def transposed_table(root: Element, source: str) -> Iterator[dict]:
    table = require(
        root.first("table", class_equals("table c-lightergray table-bordered")),
        "no_container",
    )
    rows = require(table.first("tbody"), "wrong_shape").all("tr")
    require(len(rows) == 2, "wrong_shape")
    for name, *cells in zip(
        table.all("td", has_classes("c-orange")), *(row.all("td")[1::2] for row in rows)
    ):
        buy, sell = (
            require(parse_number(cell.tight.replace("$", "")), "bad_number")
            for cell in cells
        )
        yield {"divisa": name.tight, "compra": buy, "venta": sell}


def pair_quote(root: Element, source: str) -> Iterator[dict]:
    button = root.first(
        "button", lambda b: b.attributes.get("aria-describedby") == "rateLabel"
    )
    text = require(button, "no_container").tight
    if match := re.search(r"1\s*([A-Z]{3})\s*=\s*([0-9.]+)\s*([A-Z]{3})", text):
        rate = require(parse_number(match[2]), "bad_number")
        yield {
            "base_currency": match[1],
            "quote_currency": match[3],
            "exchange_rate": rate,
        }


LAYOUT_PARSERS = {
    parser.__name__: parser
    for parser in (
        column_chart,
        yield_cards,
        term_rows,
        attr_quotes,
        transposed_table,
        pair_quote,
    )
}


def extract_page(page: dict) -> tuple[str, list[dict]]:
    try:
        require(page["body"] or None, "no_input")
        rows = require(
            list(
                LAYOUT_PARSERS[page["layout"]](parse_html(page["body"]), page["source"])
            ),
            "no_rows",
        )
    except PageFails as error:
        return error.args[0], []
    return "ok", [
        {**page, **row, "row_seq": position} for position, row in enumerate(rows)
    ]


def extract_all_rows(pages: list[dict], layout: str) -> list[dict]:
    return [
        row
        for page in pages
        if page["layout"] == layout
        for row in extract_page(page)[1]
    ]


def extract_latest_rows(pages: list[dict], layout: str) -> list[dict]:
    dated_pages = [
        page for page in pages if page["layout"] == layout and page["snapshot_date"]
    ]
    return extract_all_rows(
        [
            get_latest_version(group)
            for group in group_rows(dated_pages, "source", "snapshot_date")
        ],
        layout,
    )


def document_status(pages: list[dict], institutions: list[dict]) -> Iterator[dict]:
    pages = [page for page in pages if page["layout"] in LAYOUT_PARSERS]
    sources_with_pages = {page["source"] for page in pages}
    missing_institutions = [
        i
        for i in institutions
        if i["layout"] in LAYOUT_PARSERS and i["source"] not in sources_with_pages
    ]
    for page in pages + [
        {**institution, "doc_id": None, "body": None}
        for institution in missing_institutions
    ]:
        reason, rows = extract_page(page)
        status = {"ok": 200, "bad_number": 500}.get(reason, 404)
        yield {**page, "status": status, "reason": reason, "records": len(rows)}


def layout_drift(pages: list[dict]) -> Iterator[dict]:
    for history in group_rows((page for page in pages if page["body"]), "source"):
        history.sort(key=lambda page: (page["modified_at"], page["path"]))
        class_sets = [
            {
                name
                for node in parse_html(page["body"]).walk()
                for name in getattr(node, "classes", [])
            }
            for page in history
        ]
        for previous_page, page, old, new in zip(
            history, history[1:], class_sets, class_sets[1:]
        ):
            if old != new:
                diff = {"added": sorted(new - old), "removed": sorted(old - new)}
                diff |= {
                    "previous_doc_id": previous_page["doc_id"],
                    "shared": len(old & new),
                }
                yield page | diff


def parse_price_lenient(text: str) -> float | None:
    match = re.search(r"[-+]?[0-9]+([.,][0-9]+)?", text.replace("$", ""))
    return match and float(match[0].replace(",", ""))


def frame_cards(frame: dict) -> list[dict]:
    should_parse = frame["tier"] in (0, 1) or (
        frame["tier"] == 2
        and re.search("divisa|tipo|cambio|exchange|rates|fx", frame["url"].lower())
        and "application/json" not in (frame["content_type"] or "").lower()
        and "<html" in (frame["body"] or "").lower()
    )
    is_card = has_classes(
        "col", "col-sm-6", "col-md-6", "col-lg", "text-center", "border-disable"
    )
    rows = []
    for card in parse_html(frame["body"]).all("div", is_card) if should_parse else []:
        name, spans = card.first("span", has_classes("precio-indi-2")), card.all(
            "span", has_classes("precio-c")
        )
        if name and spans:
            buy, sell, *_ = *(parse_price_lenient(span.tight) for span in spans), None
            quote = {
                "divisa": name.tight,
                "compra": buy,
                "venta": sell,
                "row_seq": len(rows),
            }
            rows.append(frame | quote)
    return rows


def visit_rows(frames: list[dict]) -> Iterator[dict]:
    for capture_frames in group_rows(frames, "capture_id"):
        capture_frames.sort(
            key=lambda frame: (frame["tier"], frame["ordinal"], frame["frame_id"])
        )
        yield from next(filter(None, map(frame_cards, capture_frames)), [])


def fallback_report(frames: list[dict]) -> Iterator[tuple]:
    for group in group_rows(
        ({**f, "day": f["fetched_at"].date()} for f in frames), "source", "day"
    ):
        captures_by_tier = Counter(
            min(
                (frame["tier"] for frame in capture_frames if frame_cards(frame)),
                default=None,
            )
            for capture_frames in group_rows(group, "capture_id")
        )
        counts = (captures_by_tier[tier] for tier in (0, 1, 2, None))
        yield group[0]["source"], group[0]["day"], captures_by_tier.total(), *counts


def parse_price_with_separators(
    text: str, decimal_sep: str, thousands_sep: str
) -> float | None:
    match = re.search(r"([-+]?)([0-9]+([.,][0-9]+)*)", text)
    if not match:
        return None
    integer_part, _, fraction = match[2].partition(decimal_sep)
    head, *groups = integer_part.split(thousands_sep)
    has_valid_grouping = not groups or (
        len(head) <= 3 and all(len(group) == 3 for group in groups)
    )
    if not has_valid_grouping or not (fraction or "0").isdigit():
        return None
    return float(f"{match[1]}{head}{''.join(groups)}.{fraction}")


def comma_prices(frames: list[dict]) -> Iterator[tuple]:
    for frame in frames:
        for position, span in enumerate(
            parse_html(frame["body"]).all("span", has_classes("precio-c"))
        ):
            if "," in (text := span.tight.replace("$", "")):
                parsed_prices = parse_price_with_separators(
                    text, ".", ","
                ), parse_price_with_separators(text, ",", ".")
                row_key = frame["frame_id"], position, frame["source"]
                yield *row_key, text, parse_price_lenient(text), *parsed_prices
