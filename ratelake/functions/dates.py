"""Strict date and timestamp handling. Spark's casts alone would accept `2025` or `2025-1-2 x`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

from ratelake.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DAY = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_ISO_TIME = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_DAY_FIRST = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})\z"


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    value = as_column(text)
    return when(value.rlike(pattern), value)


def iso_day(text: ColumnOrName) -> Column:
    """Parse a `yyyy-mm-dd` date, or return null if invalid."""
    return _null_unless_matches(text, rf"{_ISO_DAY}\z").try_cast("date")


def day_first(text: ColumnOrName) -> Column:
    """Parse a day/month/year date such as `6/1/2025` or `06/01/2025`, or return null if invalid."""
    # Other formats match the second regex alternative and become "--", which casts to null.
    return regexp_replace(text, rf"{_DAY_FIRST}|(?s:.+)", "$3-$2-$1").try_cast("date")


def iso_time(text: ColumnOrName) -> Column:
    """Parse `yyyy-mm-ddTHH:MM:SS[.ffffff]` as a UTC timestamp, or return null if invalid."""
    return concat(
        _null_unless_matches(text, rf"{_ISO_DAY}{_ISO_TIME}\z"), lit("Z")
    ).try_cast("timestamp")


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (_floor_micros(time, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def utc_hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(time, MICROS_PER_HOUR))


def utc_hour_of_day(time: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return _extract_time_field(time, MICROS_PER_HOUR, within=MICROS_PER_DAY)


def format_iso_time(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-mm-ddTHH:MM:SS.ffffff` in UTC."""
    time_part = format_string(
        "T%02d:%02d:%02d.%06d",
        utc_hour_of_day(time),
        _extract_time_field(time, MICROS_PER_MINUTE, within=MICROS_PER_HOUR),
        _extract_time_field(time, MICROS_PER_SECOND, within=MICROS_PER_MINUTE),
        _extract_time_field(time, 1, within=MICROS_PER_SECOND),
    )
    return concat(utc_day(time).cast("string"), time_part)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed microseconds. Unlike timestamp subtraction, this is unaffected by DST."""
    return unix_micros(end) - unix_micros(start)


def _floor_micros(time: ColumnOrName, unit: int) -> Column:
    micros = unix_micros(time)
    return micros - pmod(micros, lit(unit))


def _extract_time_field(time: ColumnOrName, unit: int, within: int) -> Column:
    return floor(pmod(unix_micros(time), lit(within)) / unit).cast("int")
