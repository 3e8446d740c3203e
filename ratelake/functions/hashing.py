"""Hash expressions for auditing facts and bucketing rows."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, sha2, xxhash64

from ratelake.functions import ColumnOrName


def audit_hash(*columns: str) -> Column:
    """Return the hex SHA-256 of the columns joined by `||`, treating nulls as empty strings."""
    string_cols = (coalesce(col(name).cast("string"), lit("")) for name in columns)
    return sha2(concat_ws("||", *string_cols), 256)


def business_hash(
    date: str = "date",
    entity: str = "entity_id",
    product: str = "product_id",
    rate: str = "rate",
) -> Column:
    """Return the hex SHA-256 of `<date>||<entity>||<product>||<rate>`.

    The hash includes the rate, so use it for change detection, not as a key.
    """
    return audit_hash(date, entity, product, rate)


def hash_bucket(num_buckets: int, *columns: ColumnOrName) -> Column:
    """Return a zero-based hash bucket that is deterministic across task retries.

    The result is non-nullable, so joins on it do not add a null check that recomputes the hash.
    """
    return coalesce(pmod(xxhash64(*columns), lit(num_buckets)).cast("int"), lit(0))
