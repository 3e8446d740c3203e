"""Pack documents into fixed-size training sequences, splitting only oversized documents."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ratelake.llm import ragged
from ratelake.llm.bin_search import best_fit_decreasing, improve_packing
from ratelake.llm.corpus import get_document_texts
from ratelake.llm.sharing import stored
from ratelake.llm.tokenizing import broadcast_encoder

CHUNKS_PER_POOL = 8_192

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (the zero-based chunk index), `start` in the document, `length`, and
    `ids` as little-endian uint32 values. A null or empty text yields only `eos_id`. Rows with a
    null id are dropped, and the rest are deduplicated by id (`deduplicate_documents`). Other
    columns are ignored.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in ragged.iter_text_blocks(batches):
            ids, offsets = get_encoder().encode(block["text"], eos_id)
            n_chunks = -(-np.diff(offsets) // capacity)
            chunk_idx = ragged.concat_ranges(np.zeros_like(n_chunks), n_chunks)
            bounds = np.append(
                np.repeat(offsets[:-1], n_chunks) + chunk_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(block["doc_id"].to_numpy(), n_chunks),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(bounds),
                    "ids": ragged.pack(ids, bounds),
                }
            )

    return get_document_texts(documents).mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)


def pack_chunks(
    pieces: DataFrame, capacity: int, pool_pieces: int = CHUNKS_PER_POOL
) -> DataFrame:
    """Assign each chunk from `chunk_documents` a `sequence_id` and an `offset` in that sequence.

    Chunks are hash-partitioned into pools of about `pool_pieces`, so each pool reflects the
    corpus's length distribution regardless of source. Pools are packed independently by local
    search, which costs at most one extra partially filled sequence per pool. Ties in length are
    broken by `doc_id` and `piece`, so the result does not depend on input partitioning. Other
    columns are preserved, and empty input returns no rows.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    n_pools = max(1, math.ceil(pieces.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        lengths = pool["length"].to_numpy()
        if lengths.max() > capacity:
            raise ValueError(
                f"A piece of {lengths.max()} tokens exceeds the capacity {capacity}"
            )
        order = np.lexsort([pool["piece"].to_numpy(), pool["doc_id"].to_numpy()])
        sizes = lengths[order].tolist()
        bins = improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)
        sequence_ids = pool["sequence_id"].to_numpy().copy()
        offsets = np.empty_like(lengths)
        for bin_idx, items in enumerate(bins):
            rows = order[sorted(items)]
            sequence_ids[rows] += bin_idx
            offsets[rows] = ragged.lengths_to_offsets(lengths[rows])[:-1]
        packed = pool.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    base_sequence_id = shiftleft(pmod(xxhash64("doc_id", "piece"), lit(n_pools)), 32)
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    pooled = pieces.withColumn("sequence_id", base_sequence_id)
    return pooled.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks' `ids` per `sequence_id`, listing their `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("members"))
    return sequences.select(
        "sequence_id",
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )
