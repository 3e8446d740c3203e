"""Helpers for the `yyyy-mm-dd` date strings used by jobs. One entry per day keeps lists small."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratelake.functions import ColumnOrName, as_column
from ratelake.functions.dates import utc_day


def collect_distinct_strings(df: DataFrame, column: str) -> list[str]:
    """Collect a low-cardinality date or bucket column as sorted, distinct, non-null strings."""
    values = df.select(column).distinct().dropna().select(col(column).cast("string"))
    return sorted(value for (value,) in values.collect())


def filter_by_dates(
    df: DataFrame, date_col: ColumnOrName, days: Iterable[str] | None
) -> DataFrame:
    """Filter to rows whose date is in `days` (`yyyy-mm-dd`). None disables the filter."""
    if days is None:
        return df
    return df.filter(
        as_column(date_col).isin([date.fromisoformat(day) for day in days])
    )


def filter_by_utc_dates(
    df: DataFrame, time_col: str, days: Iterable[str] | None
) -> DataFrame:
    """Filter to rows whose `time_col` falls on one of the UTC `days`. None disables the filter.

    Also applies a timestamp range predicate, since only that can be pushed down to the scan.
    """
    if days is None:
        return df
    days = sorted(days)
    if days:
        first, last = (
            datetime.fromisoformat(days[i]).replace(tzinfo=UTC) for i in (0, -1)
        )
        df = df.filter(
            (col(time_col) >= first) & (col(time_col) < last + timedelta(days=1))
        )
    return filter_by_dates(df, utc_day(time_col), days)
