"""Small input tables sampled from short value lists to make ties and edge cases frequent.

All data is synthetic, including the corrupted pages and files.
"""

import csv
import hashlib
import io
import math
import random
from datetime import timedelta

from tests import markup
from tests.support import timestamp_at, day, pair_quote

SOURCES = {
    "alfa": ("column_chart", 2),
    "Ébano": ("yield_cards", 3),
    "cobre": ("term_rows", 4),
    "sin-entidad": ("term_rows", None),
    "central": ("series_api", 1),
    "espejo": ("series_api", 1),
    "tablero": ("attr_quotes", None),
    "tabla": ("transposed_table", None),
    "tarjetas": ("quote_cards", None),
    "par": ("pair_quote", None),
    "callado": ("yield_cards", 9),
    "roto": ("yield_cards", 10),
}

RULES = [
    (2, "column_chart", "cuenta", "platino", False, 0),
    (1, "column_chart", "cuenta", None, True, 0),
    (6, "column_chart", "7", "platino", False, 7),
    (5, "column_chart", "7", None, False, 7),
    (9, "column_chart", "90", None, False, 90),
    (15, "yield_cards", "turbo", None, True, 0),
    (18, "yield_cards", "28", None, False, 59),
    (21, "term_rows", "sin plazo", None, False, 0),
    (23, "term_rows", "90", None, False, 90),
    (27, "series_api", "SF60634", None, False, 90),
    (26, "series_api", "SF60633", None, True, 28),
    (28, "series_api", "SF60635", None, False, 90),
]

LABELS = {"dólar": "USD", "usd": "USD", "euro": "EUR", "yen": "JPY", "cad": "CAD"}

NAMES = [
    *(
        "Cuenta",
        " CUENTA Platino\xa0",
        "270 días",
        "<b>90</b> días",
        "Turbo",
        "Sin plazo",
        "",
    ),
    *(
        'Meta "año", 28\r\ndías',
        "N/A",
        "Otro ⭐",
        "a &lt; b &amp; c < d",
        "7<!-- x --> d\\",
    ),
]
NUMBERS = [
    "7.1",
    "7.10",
    " 8.25\xa0",
    ".5",
    "7.",
    "1e1",
    "+3",
    "0.0005",
    "15",
    "199.99",
]
NON_NUMBERS = [
    "",
    "N/E",
    "7,5",
    "7d",
    "NaN",
    "inf",
    "1.2.3",
    "1e999",
    "٧",
    "0",
    "-1.5",
    "200",
]
NOISE = [
    "",
    "<!DOCTYPE html><HTML><p>abierto<br><p>otro<img src='a>b' CLASS=logo>",
    "<html><body class='  tema\toscuro '></i>",
]


def product_rules() -> list[dict]:
    column_names = (
        "product_id",
        "layout",
        "needle",
        "extra_needle",
        "is_default",
        "term_days",
    )
    return [
        dict(zip(column_names, rule), priority=priority)
        for priority, rule in enumerate(RULES)
    ][::-1]


def institutions() -> list[dict]:
    return [
        {
            "source": source,
            "layout": layout,
            "entity_id": entity_id,
            "source_url": "https://a.example",
        }
        for source, (layout, entity_id) in SOURCES.items()
    ]


def currency_labels() -> list[dict]:
    return [
        {"label": label, "currency": currency} for label, currency in LABELS.items()
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "institutions": institutions(),
        "product_rules": product_rules(),
        "currency_labels": currency_labels(),
        "page_snapshots": [_random_page(rng, index) for index in range(420)],
        "capture_frames": [_frame(rng, index) for index in range(250)],
        "series_payloads": [_random_payload(rng, index) for index in range(360)],
        "bronze_files": [_random_bronze_file(rng, index) for index in range(200)],
        "lake_objects": list(
            {
                o["path"]: o for o in (_random_storage_object(rng) for _ in range(400))
            }.values()
        ),
        "silver_rates": [_random_silver_row(rng) for _ in range(900)],
        "gold_rates": [_random_gold_row(rng) for _ in range(1200)]
        + _make_shared_rate_sheets(),
        "bank_quotes": [_random_bank_quote(rng) for _ in range(900)],
        "pair_quotes": [_random_pair_quote(rng) for _ in range(700)]
        + _make_long_conversion_chain(),
    }


def _random_number_text(rng: random.Random) -> str:
    return rng.choice(NUMBERS if rng.random() < 0.85 else NON_NUMBERS)


def _random_list(rng: random.Random, make_item, most: int = 4) -> list:
    return [make_item() for _ in range(rng.randint(0, most))]


def _random_page_content(rng: random.Random, layout: str) -> str:
    size = rng.randint(0, 3)

    def make_row(template: str) -> list[str]:
        return [
            template.format(_random_number_text(rng))
            for _ in range(size + (rng.random() < 0.1))
        ]

    row_indices = range(rng.choice([2, 2, 2, 2, 2, 1, 3]))
    subtitles = [
        "",
        "<hr><p> 28 <i>días</i></p><p>b</p>",
        "<div><p>inner</p></div>",
        "<p> </p>",
    ]
    keys = [
        "usd_com",
        "usd_ven",
        "euro_com",
        "yen_ven",
        "USD_com",
        "cad_com",
        "",
        "libra_ven",
    ]
    pairs = [
        "1 USD = {} MXN",
        "<b>11EUR</b>\xa0=\u2009{}USD",
        "1 usd = {} mxn",
        "1 JPY = 3,{} COP",
    ]
    prices = [
        "$&nbsp;17.55",
        "18,50",
        "-$1,234.56",
        "1.234,5 / 2",
        "N/D",
        "a, b",
        "1,23,4",
        ".5",
    ]
    builders = {
        "column_chart": lambda: markup.column_chart(
            rng.choices(NAMES, k=size),
            *(make_row(rng.choice(["{}%", "{}"])) for _ in row_indices),
        ),
        "yield_cards": lambda: markup.yield_card(
            rng.choice(NAMES),
            f"{_random_number_text(rng)}<sup>%</sup>",
            rng.choice(subtitles),
        ),
        "term_rows": lambda: markup.term_row(
            rng.choice(NAMES), f"Hasta {_random_number_text(rng)}&nbsp;% 4%"
        ),
        "attr_quotes": lambda: markup.keyed_prices(
            *_random_list(rng, lambda: (rng.choice(keys), _random_number_text(rng)))
        ),
        "transposed_table": lambda: markup.transposed_table(
            rng.choices(NAMES, k=3), *(make_row("$ {}") for _ in row_indices)
        ),
        "pair_quote": lambda: markup.pair_button(
            rng.choice(pairs).format(_random_number_text(rng))
        ),
        "quote_cards": lambda: markup.quote_card(
            rng.choice([None, *NAMES]), *rng.choices(prices, k=size)
        ),
    }
    return builders[layout]()


def _random_page_body(rng: random.Random, layout: str) -> str | None:
    ignored_templates = [
        "",
        "<script>let a = '{}'</script>",
        "<!-- {} -->",
        "<STYLE>{}</style>",
    ]
    ignored_html = rng.choice(ignored_templates).format(
        _random_page_content(rng, layout).replace("<!-- x -->", "")
    )
    body = (
        rng.choice(NOISE)
        + ignored_html
        + "".join(_random_list(rng, lambda: _random_page_content(rng, layout)))
    )
    body_variants = [
        *[body] * 10,
        body.replace("</div>", "", 2),
        body.replace("</p>", ""),
        body.replace("<div", "<DIV").replace("class=", "CLASS = "),
        body.replace("is-desktop is-3-col", "is-desktop\n   is-3-col"),
        body.replace("-bordered", "-plain").replace("ndivisa", "data-key"),
        body[
            : max(body.rfind("</span>"), body.rfind("</div>"), body.rfind("</td>"), 0)
        ],
        None,
    ]
    return rng.choice(body_variants)


def _random_page(rng: random.Random, doc_id: int) -> dict:
    source = rng.choice(
        ["alfa", "Ébano", "cobre", "sin-entidad", "tablero", "tabla", "par"]
    )
    layout = (
        SOURCES[source][0]
        if rng.random() < 0.9
        else rng.choice(["term_rows", "quote_cards"])
    )
    source = source if rng.random() < 0.95 else "desconocido"
    snapshot_date = rng.choice([None, *map(day, range(12))])
    return {
        "doc_id": doc_id,
        "source": source,
        "layout": layout,
        "path": f"html/{source}/{snapshot_date or 'x'}/{doc_id}.html"
        + rng.choice(["", ".gz"]),
        "snapshot_date": snapshot_date,
        "modified_at": timestamp_at(rng.randrange(5) * 20),
        "fetched_at": timestamp_at(rng.randrange(6) * 12)
        - timedelta(microseconds=rng.randrange(2)),
        "source_url": rng.choice(["https://a.example/?q=1,2", ""]),
        "body": _random_page_body(rng, layout),
    }


def _frame(rng: random.Random, index: int) -> dict:
    return {
        "frame_id": 1000 - index,
        "capture_id": rng.choice([0, rng.randrange(60), rng.randrange(60)]),
        "source": rng.choice(["tarjetas", "otra"]),
        "fetched_at": timestamp_at(rng.choice([0, 23.99, 24])),
        "source_url": "https://a.example",
        "tier": rng.choice([0, 1, 2, 2, 2, 3]),
        "ordinal": rng.randrange(3),
        "url": rng.choice(
            ["https://a.example/PROTOTIPO", "https://a.example/fx", "about:blank"]
        ),
        "content_type": rng.choice(
            [None, "text/html", "text/html", "Application/JSON; x"]
        ),
        "body": _random_page_body(rng, "quote_cards"),
    }


def _random_day_first_date(rng: random.Random) -> str | None:
    valid_date = day(rng.randrange(-2, 3))
    edge_cases = [
        "31/02/2025",
        "2025-06-01",
        " 1/6/2025",
        "1/6/25",
        "1/1/0000",
        "11/09/2025",
        "",
        None,
    ]
    return rng.choice(
        [
            f"{valid_date:%d/%m/%Y}",
            f"{valid_date.day}/{valid_date.month}/2025",
            rng.choice(edge_cases),
        ]
    )


def _random_payload(rng: random.Random, payload_id: int) -> dict:
    run_id = payload_id // 4
    feed = ["cetes", "fx_daily", "fx_month"][run_id % 3]
    requested_series = ["SF43718", "SF46410", "SF46407", "SF46406"][payload_id % 4]

    def make_series() -> tuple:
        items = [
            (
                _random_day_first_date(rng),
                rng.choice([None, *[_random_number_text(rng)] * 9]),
            )
            for _ in range(4)
        ]
        serie_id = rng.choice(["SF60633", "SF60634", "sf60633", "SF00000", None, ""])
        return serie_id, rng.choice([*[items] * 14, [], None])

    body = markup.series_response(make_series(), *_random_list(rng, make_series, 2))
    invalid_bodies = [
        None,
        "",
        body[:-1],
        body + "}",
        "<html>",
        '{"error":{}}',
        '{"bmx":{"series":[]}}',
    ]
    return {
        "payload_id": payload_id,
        "run_id": run_id if rng.random() < 0.95 else 2,
        "source": rng.choice(["central", "espejo", "desconocido"]),
        "feed": feed,
        "serie_id": (
            None
            if feed == "cetes"
            else rng.choice([*[requested_series] * 20, "SF1", None])
        ),
        "fetched_at": timestamp_at(rng.randrange(6) * 12),
        "source_url": "https://a.example",
        "body": body if rng.random() < 0.88 else rng.choice(invalid_bodies),
    }


def _random_iso_timestamp(rng: random.Random) -> str | None:
    edge_cases = [
        "2025-06-01 01:00:00",
        "2025-06-01T24:00:00",
        "2025-06-31T01:00:00",
        "NaT",
        "",
        None,
    ]
    edge_cases += [
        "2025-06-01T01:00:00.1234567",
        "2025-06-01T01:00:00Z",
        "2025-06-01T01:00:00\n",
    ]
    valid_ts = f"{day(rng.randrange(4))}T{rng.choice(['00:00:00', '00:00:00.0', '23:59:59.999999'])}"
    return rng.choice(
        [valid_ts, valid_ts, valid_ts, "2025-03-09T02:30:00", rng.choice(edge_cases)]
    )


def _random_path_date(rng: random.Random) -> str:
    valid_date = day(rng.randrange(6))
    edge_cases = [
        "2025-02-30/2025-06-01",
        "latest",
        "0000-01-01",
        f"20250699_000000/{valid_date}",
    ]
    return rng.choice(
        [
            str(valid_date),
            str(valid_date),
            f"c_{valid_date:%Y%m%d}_996100",
            rng.choice(edge_cases),
        ]
    )


def _random_bronze_file(rng: random.Random, file_id: int) -> dict:
    field_generators = {
        "producto": lambda: rng.choice([*NAMES, " ", "null", '"', "\n\n"]),
        "tasa_anual_fija": lambda: _random_number_text(rng) + rng.choice(["", "%"]),
        "fetched_at": lambda: _random_iso_timestamp(rng),
        "serie_id": lambda: rng.choice(["SF60633", "SF60634", " SF60633", "SF1", ""]),
        "fecha": lambda: _random_day_first_date(rng),
        "tasa": lambda: _random_number_text(rng),
        "Titulo": lambda: "x",
    }
    header = rng.sample([*field_generators, "producto"], rng.choice([8, 8, 7]))
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    records = _random_list(
        rng, lambda: [*(field_generators[name]() for name in header), "surplus"], 8
    )
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerows(
        [header, *(record[: rng.choice([9, 8, 8, 3, 1])] for record in records)]
    )
    content = rng.choice(["", "\ufeff", "\ufeff\n"]) + buffer.getvalue()
    source = rng.choice([*list(SOURCES)[:7], "desconocido"])
    return {
        "file_id": file_id,
        "source": source,
        "path": f"{source}/{_random_path_date(rng)}/{rng.choice(['data', 'Data'])}.csv",
        "modified_at": timestamp_at(rng.randrange(3))
        + timedelta(microseconds=rng.choice([0, 120])),
        "content": rng.choice(
            [*[content] * 8, content.removesuffix(line_ending), "", None]
        ),
    }


def _random_storage_object(rng: random.Random) -> dict:
    prefix = (
        rng.choice(["html/", "silver/", "", "", "HTML/"])
        + rng.choice(list(SOURCES)[:5])
        + "/"
    )
    path = (
        prefix
        + _random_path_date(rng)
        + rng.choice(["/data.csv", "/data.csv", "/old_data.csv"])
    )
    return {
        "path": rng.choice([*[path] * 30, "html", "silver/", "20250230_000000"]),
        "prefix": prefix,
        "size": rng.choice([0, 1, 500, 500]),
        "modified_at": timestamp_at(rng.randrange(4) * 24),
    }


def _random_silver_row(rng: random.Random) -> dict:
    def sample_value(typical_values: list, edge_cases: list) -> object:
        return rng.choice(typical_values if rng.random() < 0.88 else edge_cases)

    source = sample_value(
        ["alfa", "central", "espejo"], ["desconocido", "cobre", "roto"]
    )
    offset = rng.randrange(3 if source == "cobre" else 6)
    invalid_dates = [
        None,
        "",
        "2025-6-1",
        "2025-02-30",
        "0000-01-01",
        "2025-06-01 ",
        "2025-06-01\n",
    ]
    invalid_rates = [None, 0.0, 200.0, -1.0, math.nan, math.inf, -math.inf]
    rate = sample_value([7.1, 8.5, 15.0, 0.0005, 0.001, 2.5e-7, 199.99], invalid_rates)
    return {
        "source": source,
        "snapshot_date": day(offset),
        "date": sample_value([str(day(n)) for n in (-3, 0, 1, 2, 5)], invalid_dates),
        "entity__id": sample_value([1, 1, 2, -4, 2**40], [None]),
        "product__id": sample_value([1, 26, 999], [None, 1, 1]),
        "rate": 0.0 if source == "roto" or offset == 1 else rate,
        "ingestion_ts": _random_iso_timestamp(rng),
        "source_file": rng.choice([None, "", "a.csv", "Z.csv", "é.csv"]),
    }


def _make_fact_row(
    offset: int, entity_id: int, product_id: int, rate: float, **changes: object
) -> dict:
    hash_input = f"{day(offset)}||{entity_id}||{product_id}||{rate}"
    return {
        "date": day(offset),
        "entity_id": entity_id,
        "product_id": product_id,
        "rate": rate,
        "business_hash": hashlib.sha256(hash_input.encode()).hexdigest(),
        "dt": str(day(max(offset, -6))),
        **changes,
    }


def _random_gold_row(rng: random.Random) -> dict:
    product_id = rng.choice([1, 1, 2, 9, 18, 26, 27, 999])
    offset = (
        rng.randrange(-20, 3, 4) if product_id in (26, 27) else rng.randrange(-40, 3)
    )
    return _make_fact_row(
        offset,
        rng.choice([1, 1, 2, -4, 2**40]),
        product_id,
        rng.choice([*[7.1, 7.1, 7.1, 8.5, 7.25, 14.2, 3.55] * 3, 71.0, 0.0005]),
        ingestion_ts=rng.choice([None, timestamp_at(0), timestamp_at(24)]),
        source_file=rng.choice([None, "", "a.csv", "é.csv"]),
        dt=str(day(rng.randrange(-2, 3))),
    )


def _make_shared_rate_sheets() -> list[dict]:
    """Build entities chained pairwise by shared rate sheets, plus near matches that must not link."""
    linked_entity_ids = [57, 51, 56, 52, 55, 53, 54]
    sheets = [
        (-n, entity_id, 5)
        for n in range(6)
        for entity_id in linked_entity_ids[n : n + 2]
    ]
    sheets += [(-10, 60, 4), (-10, 61, 4), (0, 62, 6), (-11, 63, 5)]
    return [
        _make_fact_row(offset, entity_id, product_id, 5.0 + product_id / 4)
        for offset, entity_id, num_products in sheets
        for product_id in (1, 2, 5, 6, 9, 15)[:num_products]
    ]


def _random_bank_quote(rng: random.Random) -> dict:
    source = rng.choice(["tablero", "tablero", "tabla", "Ébano", "Zeta", "quieto"])
    edge_cases = [None, 0.0, -1.0, math.nan, math.inf, 1850.0, 9.25, 37.0]
    labels = ["Dólar", " USD\xa0", "DÓLAR", "euro", "cad", "Do\u0301lar", "", None]
    sampled_prices = [
        rng.choice(edge_cases if rng.random() < 0.12 else typical_values)
        for typical_values in ([17.5, 17.5, 18.5], [18.5, 18.5, 18.0])
    ]
    compra, venta = (17.5, 18.5) if source == "quieto" else sampled_prices
    return {
        "source": source,
        "divisa": rng.choice(labels),
        "compra": compra,
        "venta": venta,
        "fetched_at": timestamp_at(
            rng.choice([-96, -72, 0, 0.5, 1, 24, 48, 72.001, 96, 144, 168, 300])
        ),
        "source_url": rng.choice(["https://a.example", "https://b.example"]),
    }


def _random_pair_quote(rng: random.Random) -> dict:
    currencies = ["USD", "USD", "MXN", "MXN", "EUR", "JPY", "AAA", "ZZZ", "CAD", "NOK"]
    base, quote = ("USD", "MXN") if rng.random() < 0.3 else rng.choices(currencies, k=2)
    source = rng.choice(["par", "par", "par", "otro", "raro"])
    hours = rng.choice([-30, -1, 0, 0.5, 0.999, 1, 24, 48, 49, 120])
    return pair_quote(
        hours, rng.choice([0.0, 0.05, 1.1, 18.0, 18.25, 198.0]), base, quote, source
    )


def _make_long_conversion_chain() -> list[dict]:
    conversion_path = ["MXN", *(f"Q{letter}Q" for letter in "JIHGFEDCBA")]
    pairs = [*zip(conversion_path, conversion_path[1:]), ("XXA", "XXB")]
    return [pair_quote(0, 1.5, base, quote, "cadena") for base, quote in pairs]
