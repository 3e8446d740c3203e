"""Pure-Python helpers for parsing numbers and dates and grouping rows."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime


def parse_number(text: str | None) -> float | None:
    text = (text or "").strip()
    if not set(text) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_date(text: str | None, pattern: str, date_format: str) -> date | None:
    if not re.fullmatch(pattern, text or "", re.ASCII):
        return None
    try:
        return datetime.strptime(text.split(".")[0], date_format).date()
    except ValueError:
        return None


def parse_day_first_date(text: str | None) -> date | None:
    return parse_date(text, r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")


def parse_iso_timestamp_date(text: str | None) -> date | None:
    return parse_date(
        text, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", "%Y-%m-%dT%H:%M:%S"
    )


def group_rows(rows: Iterable[dict], *keys: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return list(groups.values())


def get_latest_version(versions: list[dict]) -> dict:
    sorted_by_tiebreaker = sorted(
        versions, key=lambda row: (row["path"], -row.get("file_id", 0))
    )
    return max(sorted_by_tiebreaker, key=lambda row: row["modified_at"])
