"""Parse and build object keys, which are paths relative to the lake root."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    split,
    substring_index,
    translate,
    when,
)

from ratelake.functions import ColumnOrName, as_column
from ratelake.functions.dates import format_iso_time

# Supported snapshot date formats in paths: 2025-11-08 and 20251108_021016.
DATE_PATTERNS = {
    "dashed": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "stamped": r"[0-9]{8}_[0-9]{6}",
}

# Output key templates by layer, formatted with the source and date.
OUTPUT_KEYS = {
    "bronze": "%s/%s/data.csv",
    "silver": "silver/%s/%s/fact_rates_staging.parquet",
}


def key_date_style(path: ColumnOrName) -> Column:
    """Return the name of the date pattern in a path. `dashed` takes precedence if both match."""
    return coalesce(
        *(
            when(regexp_like(path, lit(pattern)), style)
            for style, pattern in DATE_PATTERNS.items()
        )
    )


def key_date(
    path: ColumnOrName, style: Literal["dashed", "stamped"] | None = None
) -> Column:
    """Parse the snapshot date from the first match in a path, detecting the style by default.

    Return null if that match is not a valid date; later matches are never used as a fallback.
    """
    if style is None:
        is_dashed = regexp_like(path, lit(DATE_PATTERNS["dashed"]))
        return when(is_dashed, key_date(path, "dashed")).otherwise(
            key_date(path, "stamped")
        )
    date_str = regexp_extract(path, DATE_PATTERNS[style], 0)
    if style == "stamped":
        date_str = regexp_replace(date_str, "(....)(..)(..)_.*", "$1-$2-$3")
    without_year_zero = regexp_replace(date_str, r"\A0000.*", "")
    return without_year_zero.try_cast("date")


def key_layer(path: ColumnOrName) -> Column:
    """Return a path's layer: raw for `html/`, silver for `silver/`, and bronze otherwise."""
    prefix = substring_index(path, "/", 1)
    return (
        when(prefix == "html", "raw")
        .when(prefix == "silver", "silver")
        .otherwise("bronze")
    )


def key_source(path: ColumnOrName) -> Column:
    """Return a path's source directory: the first segment in bronze, the second in other layers."""
    return get(split(path, "/", 3), (key_layer(path) != "bronze").cast("int"))


def output_key(
    source: ColumnOrName, day: ColumnOrName, layer: Literal["bronze", "silver"]
) -> Column:
    """Build the output object key for a source, date and layer."""
    return format_string(OUTPUT_KEYS[layer], source, as_column(day).cast("string"))


def timestamped_key(name: ColumnOrName, time: ColumnOrName) -> Column:
    """Build a run's CSV file name as `<name>_<yyyymmdd_hhmmss>.csv`."""
    timestamp_str = translate(
        substring_index(format_iso_time(time), ".", 1), "T-:", "_"
    )
    return format_string("%s_%s.csv", name, timestamp_str)
