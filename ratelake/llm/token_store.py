"""Store a tokenized corpus as grammar-compressed shards that support random access.

`<path>/shards` is a Parquet table with one row per shard, in ascending `doc_id` order:

- `part`, `offset`, `n_tokens`: partition id, token offset within the partition, and token count
- `first_doc_id`, `last_doc_id`, `doc_ids`, `doc_offsets`: document ids and their token offsets
- `terminals`, `rule_lengths`: little-endian unsigned 32-bit integers
- `rules`, `sequence`: little-endian unsigned symbols of `symbol_bytes` bytes (see `Grammar`)

`<path>/parts` holds each partition's global token offset. It is written last and marks the store
as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from ratelake.llm import ragged
from ratelake.llm.corpus import get_document_texts
from ratelake.llm.grammar import Grammar, compress
from ratelake.llm.tokenizing import TOKEN_ID, broadcast_encoder
from ratelake.operators.balance import broadcast_if_small

SHARD_TEXT_BYTES = 2 << 20

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "symbol_bytes": pa.int32(),
        "terminals": pa.binary(),
        "rules": pa.binary(),
        "rule_lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)

# Rows are large, so check the page size after every row. This lets readers skip to single shards.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the ids to `path`, which must be unused.

    A null or empty text is stored as just `end_id`. Documents are never split across shards, so a
    very long one produces an oversized shard. Rows with a null id are dropped, duplicate ids are
    stored once (`deduplicate_documents`), and other columns are ignored. Empty input produces a
    store with no shards.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for block in ragged.iter_text_blocks(batches, shard_text_bytes):
            ids, doc_offsets = get_encoder().encode(block["text"], end_id)
            doc_ids = block["doc_id"].to_numpy()
            shard = {
                "part": block["part"][0].as_py(),
                "offset": offset,
                "n_tokens": len(ids),
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "doc_offsets": doc_offsets,
            }
            yield pa.RecordBatch.from_pylist(
                [shard | _serialize_grammar(compress(ids))], _SHARD_SCHEMA
            )
            offset += len(ids)

    (
        get_document_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", spark_partition_id())
        .mapInArrow(compress_shards, from_arrow_schema(_SHARD_SCHEMA))
        .write.options(**_PARQUET_OPTIONS)
        .parquet(f"{path}/shards")
    )
    part_sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(
    spark: SparkSession,
    path: str,
    first_id: int = -(1 << 63),
    last_id: int = (1 << 63) - 1,
) -> DataFrame:
    """Decode the documents from `first_id` to `last_id` inclusive, or all documents by default.

    Returns `doc_id`, `start` (the document's global token offset), `n_tokens`, and `ids` as
    little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            doc_ids = np.array(shard["doc_ids"])
            low = doc_ids.searchsorted(first_id)
            high = doc_ids.searchsorted(last_id, "right")
            offsets = np.array(shard["doc_offsets"][low : max(low, high) + 1])
            ids = _deserialize_grammar(shard).decode(offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[low:high],
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ragged.pack(ids, offsets - offsets[0]),
                }
            )

    return (
        _read_shards_with_offsets(spark, path)
        .where((col("last_doc_id") >= first_id) & (col("first_doc_id") <= last_id))
        .mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Decode the token range `[start, stop)`, returning `start` and `ids` per overlapping shard.

    Overlapping shards are identified from their sizes alone, so the scan can skip other grammars.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            low, high = np.clip(
                np.array([start, stop]) - shard["start"], 0, shard["n_tokens"]
            )
            ids = _deserialize_grammar(shard).decode(low, high)
            yield pa.record_batch(
                {"start": [shard["start"] + low], "ids": [ids.tobytes()]}
            )

    shards = _read_shards_with_offsets(spark, path)
    shard_end = col("start") + col("n_tokens")
    overlapping = shards.where(
        greatest("start", lit(start)) < least(shard_end, lit(stop))
    )
    min_id, max_id = overlapping.agg(
        F.min("first_doc_id"), F.max("first_doc_id")
    ).first()
    selected_shards = shards.where(
        col("first_doc_id").between(lit(min_id), lit(max_id))
    )
    return selected_shards.mapInArrow(decode, "start bigint, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    part_offsets = spark.read.schema("part int, part_start bigint").parquet(
        f"{path}/parts"
    )
    shards = _read_shards(spark, path).join(broadcast_if_small(part_offsets), "part")
    return shards.withColumn("start", col("part_start") + col("offset"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _serialize_grammar(grammar: Grammar) -> dict:
    symbol_dtype = grammar.sequence.dtype.newbyteorder("<")
    return {
        "symbol_bytes": symbol_dtype.itemsize,
        "terminals": grammar.terminals.astype(TOKEN_ID).tobytes(),
        "rules": grammar.rules.astype(symbol_dtype).tobytes(),
        "rule_lengths": grammar.rule_lengths.astype("<u4").tobytes(),
        "sequence": grammar.sequence.astype(symbol_dtype).tobytes(),
    }


def _deserialize_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        np.frombuffer(shard["terminals"], TOKEN_ID),
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["rule_lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
    )
