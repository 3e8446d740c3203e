"""An inverted trigram index, partitioned by document to avoid skewed posting lists."""

from collections.abc import Collection, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    try_element_at,
)

from ratelake.llm import ragged
from ratelake.llm.trigram_query import Term


def build_index(
    documents: DataFrame, include: Collection[bytes] | None = None
) -> DataFrame:
    """Return one row of `postings` per segment of about 2 MB of text, without a shuffle.

    Postings map a trigram, encoded as a big-endian integer, to the ids of the segment's documents
    that contain it. A full index can be stored and queried by future rules. If the queries are
    known, pass their trigrams as `include` to index only those. Rows with a null id are skipped.
    """
    included_codes = (
        None if include is None else [int.from_bytes(trigram) for trigram in include]
    )

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_included = np.full(1 << 24, included_codes is None)
        is_included[included_codes or []] = True
        for block in ragged.iter_text_blocks(batches):
            data, offsets = ragged.unpack(pc.ascii_lower(block["text"]))
            data = data.astype(np.int32)
            codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            positions = np.flatnonzero(is_included.take(codes))
            row_indices = np.searchsorted(offsets, positions, "right") - 1
            entries = codes[positions].astype(np.int64) << 32 | row_indices
            entries = np.unique(entries[positions + 3 <= offsets[row_indices + 1]])
            bounds = ragged.run_bounds(entries >> 32)
            doc_ids = pa.ListArray.from_arrays(
                bounds, block["doc_id"].take(entries & 0xFFFFFFFF)
            )
            trigrams = pa.array(entries[bounds[:-1]] >> 32, pa.int32())
            postings = pa.MapArray.from_arrays([0, len(doc_ids)], trigrams, doc_ids)
            yield pa.record_batch({"postings": postings})

    texts = documents.select(col("doc_id").cast("long"), "text").dropna()
    return texts.mapInArrow(build_postings, "postings map<int, array<bigint>>")


def search_index(index: DataFrame, queries: Mapping[str, Term]) -> DataFrame:
    """Return each matching `doc_id` with the `names` of the queries it matches."""
    doc_ids_by_query = create_map(
        *(
            expr
            for name, query in queries.items()
            for expr in (lit(name), _matching_doc_ids(query))
        )
    )
    query_results = index.select(explode(doc_ids_by_query).alias("name", "doc_ids"))
    matches = query_results.select("name", explode("doc_ids").alias("doc_id"))
    return matches.groupBy("doc_id").agg(collect_set("name").alias("names"))


def _matching_doc_ids(term: Term) -> Column:
    if isinstance(term, bytes):
        return coalesce(try_element_at("postings", lit(int.from_bytes(term))), array())
    merge = array_intersect if term.needs_all else array_union
    return reduce(merge, map(_matching_doc_ids, term.terms))
