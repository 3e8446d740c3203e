"""Builders for synthetic HTML pages and API responses in the supported layouts."""

import json
from collections.abc import Sequence


def column_chart(names: Sequence[str], *tiers: Sequence[str]) -> str:
    titles = "".join(
        f'<div class="cell is-title">{name}</div>' for name in ["Plazo", *names]
    )
    rates = [
        "".join(f'<div class="is-chart-details">{r}</div>' for r in tier)
        for tier in tiers
    ]
    columns = "".join(
        f'<div class="long-detail">{cells}</div>' for cells in [titles, *rates]
    )
    return (
        '<div class="v2 layout508_component">'
        f'<div class="chart-wrapper is-desktop is-3-col">{columns}</div></div>'
    )


def yield_card(title: str, rate: str, after_title: str = "") -> str:
    return (
        '<div class="MobileYieldBox__StyledBox-a1">'
        f'<p class="MobileYieldBox__StyledRowTitle-b2">{title}</p>{after_title}'
        f'<span class="MobileYieldBox__StyledRowPercentage-c3">{rate}</span></div>'
    )


def term_row(term: str, offer: str) -> str:
    return (
        '<div class="flex justify-between border-b py-2">'
        f'<div class="md:w-1/4">{term}</div><div class="md:w-3/4">{offer}</div></div>'
    )


def keyed_prices(*entries: tuple[str, str]) -> str:
    return "".join(
        f'<p class="precio" ndivisa="{key}">{value}</p>' for key, value in entries
    )


def transposed_table(currencies: Sequence[str], *price_rows: Sequence[str]) -> str:
    header = "".join(f'<td class="c-orange">{currency}</td>' for currency in currencies)
    body = "".join(
        "<tr>" + "".join(f"<td>Precio</td><td>{price}</td>" for price in row) + "</tr>"
        for row in price_rows
    )
    return (
        '<table class="table c-lightergray table-bordered">'
        f"<thead><tr>{header}</tr></thead><tbody>{body}</tbody></table>"
    )


def quote_card(currency: str | None, *prices: str) -> str:
    label = "" if currency is None else f'<span class="precio-indi-2">{currency}</span>'
    spans = "".join(f'<span class="precio-c">{price}</span>' for price in prices)
    classes = "text-center col col-sm-6 col-md-6 col-lg border-disable extra"
    return f'<div class="{classes}">{label}{spans}</div>'


def pair_button(text: str) -> str:
    return f"<button aria-describedby='rateLabel'>{text}</button>"


def series_response(
    *series: tuple[str | None, Sequence[tuple[str | None, str | None]] | None]
) -> str:
    def build_observations(
        items: Sequence[tuple[str | None, str | None]] | None,
    ) -> list[dict] | None:
        return items and [
            {"dato": value, "nota": "x", "fecha": date} for date, value in items
        ]

    series_records = [
        {
            "idSerie": series_id,
            "titulo": f' "{series_id}", día\n',
            "datos": build_observations(items),
        }
        for series_id, items in series
    ]
    return json.dumps({"bmx": {"series": series_records}})
