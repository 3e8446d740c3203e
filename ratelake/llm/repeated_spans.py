"""Exact substring deduplication using a distributed suffix sort with hash-based comparisons.

Identical text windows have identical anchors (see `stretches`), so only suffixes that start at an
anchor (about one in 35) need sorting, and only against those with the same anchor.

1. Count anchors by hash. Windows whose anchor occurs only once cannot be duplicates.
2. Range-partition the remaining segments by anchor and position, which spreads even the most
   skewed anchor across many tasks. Each task sorts its suffixes in bounded chunks.
3. Where a group was split, reshuffle its unresolved windows by longer keys, and finally by the
   hash of the full window. By then each chunk has emitted at most one copy of each window.
"""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    octet_length,
    substring,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratelake.llm.corpus import get_document_texts
from ratelake.llm.expressions import bind, merge_spans
from ratelake.llm.sharing import stored
from ratelake.llm.sieve import sparse_join
from ratelake.llm.stretches import ROW_SCHEMA, RepeatFinder

MIN_BYTES = 100
CHUNK_ROWS = 10_000


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_bytes`-long substring that also starts earlier.

    Occurrences are ordered by document id, then by offset. Returns `doc_id`, `n_bytes`, the maximal
    `removed` spans (`start`, exclusive `end`) and the `kept` bytes, which may begin or end
    mid-character. `chunk_rows` bounds memory use and does not affect the result.

    Null text is treated as empty and long text is not truncated. Rows with a null id are dropped,
    duplicate ids count once (`deduplicate_documents`) and other columns are ignored. Empty input
    produces empty output.
    """
    texts = get_document_texts(documents)
    spans = (
        _find_repeated_spans(texts, RepeatFinder(min_bytes, chunk_rows))
        .groupBy("doc_id")
        .agg(merge_spans(collect_list("start"), collect_list("end")).alias("removed"))
    )
    joined = sparse_join(texts, stored(spans, "repeated-spans"), "doc_id", "left")
    removed = coalesce("removed", array())
    return joined.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        bind(col("text").cast("binary"), partial(_remove_spans, removed)).alias("kept"),
    )


def _find_repeated_spans(texts: DataFrame, finder: RepeatFinder) -> DataFrame:
    """Return overlapping spans that together cover exactly the duplicate windows."""
    schema = from_arrow_schema(ROW_SCHEMA)
    sort_cols = ("key", "doc_id", "start")
    joined = texts.join(
        stored(_unique_anchor_starts(texts, finder), "lone-anchors"), "doc_id", "left"
    )
    levels = [stored(joined.mapInArrow(finder.cut, schema), "stretches")]
    for band in (math.isqrt(finder.depths), 1, None):
        pending = levels[-1].where("key IS NOT NULL")
        partitioned = (
            pending.repartitionByRange(*sort_cols)
            if band
            else pending.repartition("key")
        )
        resolve = partial(finder.resolve, band=band)
        resolved = partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
            resolve, schema
        )
        levels.append(stored(resolved, "stretches"))
    return reduce(DataFrame.union, levels).where("key IS NULL")


def _unique_anchor_starts(texts: DataFrame, finder: RepeatFinder) -> DataFrame:
    """Collect, per document, the start offsets of segments whose anchor is globally unique."""
    return (
        texts.mapInArrow(finder.anchors, "doc_id bigint, start int, key bigint")
        .groupBy("key")
        .agg(
            count("*").alias("uses"),
            *(F.min(name).alias(name) for name in ("doc_id", "start")),
        )
        .where("uses = 1")
        # A document's anchors are spread across partitions, so partial aggregation would not help.
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("lone_starts"))
    )


def _remove_spans(spans: Column, content: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(content)))
    # Binary/string casts preserve the bytes, and only strings can be concatenated in one pass.
    gaps = zip_with(
        starts, ends, lambda a, b: substring(content, a + 1, b - a).cast("string")
    )
    return concat_ws("", gaps).cast("binary")
