"""A Bloom filter built from DataFrame operations, to avoid shuffling rows with no join match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from ratelake.llm.sharing import stored

SLOTS = 1 << 22

# Above this many keys, the false positive rate is about 50% or higher.
MAX_USEFUL_KEYS = 32 * SLOTS


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


class BloomFilter:
    """Matches every row whose `key` occurs in `keys`, plus a few false positives.

    The filter is broadcast as at most `slots` rows of two integers, regardless of the key count.
    Above about ten keys per slot, false positives increase; the downstream join removes them.
    """

    def __init__(self, keys: DataFrame, key: str, slots: int = SLOTS) -> None:
        digest = xxhash64(col(key).try_cast(keys.schema[key].dataType))
        self._slot = pmod(digest, lit(slots))
        self._mask = (
            _bit_mask(digest, 40)
            .bitwiseOR(_bit_mask(digest, 48))
            .bitwiseOR(_bit_mask(digest, 56))
        )
        bitmap = keys.groupBy(self._slot.alias("slot")).agg(
            bit_or(self._mask).alias("bits")
        )
        self._words = stored(bitmap, "sieve")

    def passing(self, rows: DataFrame, also: Column | None = None) -> DataFrame:
        """Return rows whose key may be in the filter or that satisfy the `also` predicate."""
        probed, may_match, temp_cols = self._probe(rows)
        return probed.filter(may_match if also is None else may_match | also).drop(
            *temp_cols
        )

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        probed, may_match, temp_cols = self._probe(rows)
        return probed.filter(~may_match).drop(*temp_cols)

    def _probe(self, rows: DataFrame) -> tuple[DataFrame, Column, tuple[str, str]]:
        slot_col = unique_column_name(rows, "slot")
        bits_col = unique_column_name(rows, "bits")
        bitmap = broadcast(self._words.toDF(slot_col, bits_col))
        may_match = coalesce(bits_col, lit(0)).bitwiseAND(self._mask) == self._mask
        return (
            rows.join(bitmap, self._slot == col(slot_col), "left"),
            may_match,
            (slot_col, bits_col),
        )


def sparse_join(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join (inner, semi, left or anti) wide rows to a lookup table that matches only some of them.

    A Bloom filter limits the shuffle to rows that may match. If `lookup` has too many keys for the
    filter to be selective, all rows are scanned once and shuffled. `lookup` is read more than once,
    so pass a materialized table.
    """
    candidates, unmatched = rows, rows.limit(0)
    if lookup.count() <= MAX_USEFUL_KEYS:
        bloom_filter = BloomFilter(lookup, key)
        candidates = bloom_filter.passing(rows)
        unmatched = bloom_filter.failing(rows)
    joined = candidates.join(lookup, key, how)
    if how in ("inner", "semi"):
        return joined
    return unmatched.unionByName(joined, allowMissingColumns=True)


def _bit_mask(digest: Column, shift: int) -> Column:
    bit_index = shiftrightunsigned(digest, shift).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
