"""Row-by-row reference implementation of the bronze, silver and end-to-end fact tables."""

import csv
import hashlib
import io
import json
import re
from collections.abc import Iterator
from decimal import Decimal

from pandas._libs.parsers import STR_NA_VALUES

from tests.brute_force import pages
from tests.brute_force.values import (
    parse_day_first_date,
    parse_iso_timestamp_date,
    group_rows,
    get_latest_version,
    parse_number,
    parse_date,
)
from tests.support import load_rows

YIELD_LAYOUTS = ("column_chart", "yield_cards", "term_rows")
FIELDS = (
    "producto tasa_anual_fija serie_id titulo fecha tasa fetched_at source_url".split()
)


def records(file: dict) -> list[dict]:
    text = (file["content"] or "").removeprefix("\ufeff")
    header, *lines = [
        line for line in csv.reader(io.StringIO(text, newline="")) if line
    ] or [[]]

    def get_field(line: list[str], name: str) -> str | None:
        value = line[header.index(name)] if name in header[: len(line)] else ""
        return None if value in STR_NA_VALUES else value

    return [
        {
            **file,
            "row_seq": position,
            **{name: get_field(line, name) for name in FIELDS},
        }
        for position, line in enumerate(lines)
    ]


class BronzeTables:
    """The bronze files in a data directory, with their institution and product rule lookups."""

    def __init__(self, data_dir: str, strict: bool = False) -> None:
        self.data_dir, self.strict = data_dir, strict
        self.rules = sorted(
            load_rows(data_dir, "product_rules"), key=lambda r: r["priority"]
        )
        self.institutions = {
            row["source"]: row for row in load_rows(data_dir, "institutions")
        }
        self.files = [
            self.institutions[file["source"]] | file
            for file in load_rows(data_dir, "bronze_files")
            if file["source"] in self.institutions
        ]

    def product(self, layout: str, name: str) -> tuple[int | None, bool]:
        def name_contains(substring: str) -> bool:
            if self.strict and re.fullmatch("[0-9]+", substring):
                return bool(re.search(f"(?<![0-9]){substring}(?![0-9])", name))
            return substring in name

        rules = [rule for rule in self.rules if rule["layout"] == layout]
        for rule in rules:
            if name_contains(rule["needle"]) and name_contains(
                rule["extra_needle"] or ""
            ):
                return rule["product_id"], True
        defaults = (
            rule["product_id"]
            for rule in rules
            if rule["is_default"] and not self.strict
        )
        return next(defaults, None), False

    def product_and_rate(self, record: dict) -> tuple[int | None, float | None]:
        if record["layout"] == "series_api":
            series_rules = [
                rule for rule in self.rules if rule["layout"] == "series_api"
            ]
            product_ids = (
                rule["product_id"]
                for rule in series_rules
                if rule["needle"] == record["serie_id"]
            )
            return next(product_ids, None), parse_number(record["tasa"])
        name = record["producto"]
        rate_text = record["tasa_anual_fija"] or ""
        product_id = (
            None if name is None else self.product(record["layout"], name.lower())[0]
        )
        is_chart = record["layout"] == "column_chart"
        return product_id, parse_number(
            rate_text.replace("%", "") if is_chart else rate_text
        )

    def source_days(self, layouts: tuple[str, ...]) -> list[list[dict]]:
        dated_files = []
        for file in (file for file in self.files if file["layout"] in layouts):
            is_series = file["layout"] == "series_api"
            match = re.search(
                r"(\d{8})_\d{6}" if is_series else r"(\d{4}-\d\d-\d\d)", file["path"]
            )
            if snapshot_date := match and parse_date(
                match[1].replace("-", ""), r"\d{8}", "%Y%m%d"
            ):
                dated_files.append({**file, "snapshot_date": snapshot_date})
        return group_rows(dated_files, "source", "snapshot_date")

    def silver(self, layouts: tuple[str, ...]) -> Iterator[dict]:
        for versions in self.source_days(layouts):
            for row in records(get_latest_version(versions)):
                product_id, rate = self.product_and_rate(row)
                is_series = row["layout"] == "series_api"
                rate_date = (
                    parse_day_first_date(row["fecha"])
                    if is_series
                    else parse_iso_timestamp_date(row["fetched_at"])
                )
                yield row | {
                    "date": rate_date and rate_date.isoformat(),
                    "entity__id": row["entity_id"],
                    "product__id": product_id,
                    "rate": rate,
                    "ingestion_ts": f"{row['modified_at']:%Y-%m-%dT%H:%M:%S.%f}",
                    "source_file": row["path"],
                }

    def yield_facts(self) -> dict[tuple, dict]:
        valid_rows = [
            row
            for row in self.silver(YIELD_LAYOUTS)
            if None
            not in (row["date"], row["entity__id"], row["product__id"], row["rate"])
            and 0 < row["rate"] < 200
        ]
        valid_rows.sort(
            key=lambda row: (row["ingestion_ts"], row["source_file"], row["row_seq"])
        )
        key_columns = ("snapshot_date", "date", "entity__id", "product__id")
        return {
            tuple(str(row[column]) for column in key_columns): row for row in valid_rows
        }

    def run_summary(self) -> Iterator[dict]:
        for versions in self.source_days((*YIELD_LAYOUTS, "series_api")):
            file = get_latest_version(versions)
            output_path = f"silver/{file['source']}/{file['snapshot_date']}/fact_rates_staging.parquet"
            counts = {"versions": len(versions), "records": len(records(file))}
            yield {**file, **counts, "output_path": output_path}

    def named_records(self) -> Iterator[dict]:
        for file in (file for file in self.files if file["layout"] in YIELD_LAYOUTS):
            for row in (row for row in records(file) if row["producto"] is not None):
                name = row["producto"].strip().lower()
                product_id, matched = self.product(file["layout"], name)
                yield {
                    **row,
                    "name": name,
                    "product_id": product_id,
                    "matched": matched,
                }

    def product_names(self) -> Iterator[dict]:
        for rows in group_rows(self.named_records(), "layout", "name"):
            yield rows[0] | {
                "records": len(rows),
                "sources": len({row["source"] for row in rows}),
                "first_seen": min(row["modified_at"] for row in rows),
            }

    def collisions(self) -> Iterator[dict]:
        for rows in group_rows(self.named_records(), "file_id", "product_id"):
            names = sorted({row["name"] for row in rows})
            last_row = rows[-1]
            if len(names) > 1 and last_row["product_id"] is not None:
                last_row_fields = {
                    "last_name": last_row["name"],
                    "last_by_default": not last_row["matched"],
                }
                yield {
                    **last_row,
                    **last_row_fields,
                    "names": names,
                    "records": len(rows),
                }

    def _page_rows(self) -> Iterator[dict]:
        snapshots = load_rows(self.data_dir, "page_snapshots")
        for row in (
            row
            for layout in YIELD_LAYOUTS
            for row in pages.extract_latest_rows(snapshots, layout)
        ):
            yield row | {
                "producto": (
                    None if row["producto"] in STR_NA_VALUES else row["producto"]
                ),
                "tasa_anual_fija": str(row["tasa_anual_fija"]),
                "dt": str(row["snapshot_date"]),
                "date": row["fetched_at"].date(),
                "source_file": row["path"],
            }

    def _bill_rows(self) -> Iterator[dict]:
        payloads = [
            {**payload, "dt": str(payload["fetched_at"].date()), "items": observations}
            for payload in load_rows(self.data_dir, "series_payloads")
            if payload["feed"] == "cetes"
            and (observations := _parse_observations(payload["body"]))
        ]
        for versions in group_rows(payloads, "source", "dt"):
            latest = max(
                versions,
                key=lambda payload: (payload["fetched_at"], payload["payload_id"]),
            )
            for position, (serie_id, observation) in enumerate(latest["items"]):
                yield latest | {
                    "layout": "series_api",
                    "serie_id": serie_id,
                    "tasa": observation.get("dato"),
                    "date": parse_day_first_date(observation.get("fecha")),
                    "source_file": f"payload/{latest['payload_id']}",
                    "row_seq": position,
                }

    def facts_from_raw(self) -> Iterator[dict]:
        valid_rows = []
        for row in [*self._page_rows(), *self._bill_rows()]:
            product_id, rate = self.product_and_rate(row)
            entity_id = self.institutions.get(row["source"], {}).get("entity_id")
            if (
                None not in (row["date"], entity_id, product_id, rate)
                and 0 < rate < 200
            ):
                hash_input = (
                    f"{row['date']}||{entity_id}||{product_id}||{_format_rate(rate)}"
                )
                fact = {"entity_id": entity_id, "product_id": product_id, "rate": rate}
                fact["business_hash"] = hashlib.sha256(hash_input.encode()).hexdigest()
                valid_rows.append({**row, **fact, "ingestion_ts": row["fetched_at"]})
        for versions in group_rows(valid_rows, "dt", "date", "entity_id", "product_id"):
            yield max(
                versions,
                key=lambda r: (r["ingestion_ts"], r["source_file"], r["row_seq"]),
            )


def _parse_observations(body: str | None) -> list[tuple[str | None, dict]]:
    try:
        series_list = (json.loads(body or "").get("bmx") or {}).get("series") or []
    except ValueError:
        return []
    return [
        (series.get("idSerie"), observation)
        for series in series_list
        for observation in series.get("datos") or []
    ]


def _format_rate(rate: float) -> str:
    if rate >= 0.001:
        return repr(rate)
    mantissa, exponent = f"{Decimal(repr(rate)):E}".split("E")
    return f"{float(mantissa)}E{exponent}"
