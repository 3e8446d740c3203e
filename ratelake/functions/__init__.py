"""Column expressions for cleaning text, numbers, dates and paths.

All use built-in Spark expressions. Invalid input returns null instead of raising, regardless of
ANSI mode. Dates and timestamps use UTC, regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, returning an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value
