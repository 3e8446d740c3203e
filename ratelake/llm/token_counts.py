"""Exact, shuffle-free token counting using a two-tier pre-token lookup.

The first tier is a broadcast hash table of token counts for the corpus's frequent pre-tokens.
Misses fall back to a per-worker cache and then to the tokenizer. The table is only an optimization
and never affects the counts, so it can be reused for later batches of a corpus.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratelake.llm import ragged
from ratelake.llm.digest_table import ABSENT, DigestTable, compute_digests
from ratelake.llm.sharing import cache_per_worker, stored
from ratelake.llm.tokenizing import broadcast_encoder

TABLE_ENTRIES = 1 << 16
MAX_ENTRY_BYTES = 64
SPLITS_PER_SUMMARY = 64

_SUMMARY = "pre_token binary, weight bigint"
_SUMMARIES_PER_MERGE = 64
_BUFFERED_SUMMARIES = 8


def build_token_count_table(
    documents: DataFrame, tokenizer_file: str, entries: int = TABLE_ENTRIES
) -> DigestTable:
    """Build a lookup table of token counts for up to `entries` frequent pre-tokens in the corpus.

    Each task reduces its texts to a Misra-Gries summary, reading up to about `SPLITS_PER_SUMMARY`
    input splits to limit recomputation after executor loss. A tree merge over materialized
    summaries retains every pre-token that makes up more than 1 / `entries` of the corpus.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ragged.iter_text_blocks(batches):
            pre_tokens, _ = get_encoder().split(block["text"])
            counts = {
                "pre_token": pre_tokens.dictionary,
                "weight": np.bincount(pre_tokens.indices),
            }
            sizes = np.diff(ragged.unpack(pre_tokens.dictionary)[1])
            yield pa.record_batch(counts).filter(pa.array(sizes <= MAX_ENTRY_BYTES))

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, lengths = get_encoder().look_up(
                batch["pre_token"].to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch({"pre_token": batch["pre_token"], "length": lengths})

    texts = documents.select("text")
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(texts.rdd.getNumPartitions() / SPLITS_PER_SUMMARY)
    )
    summaries = texts.coalesce(num_partitions).mapInArrow(
        lambda batches: _misra_gries_summary(count_pre_tokens(batches), entries),
        _SUMMARY,
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _SUMMARIES_PER_MERGE)
        summaries = stored(summaries, "pre-token-summaries").coalesce(num_partitions)
        summaries = summaries.mapInArrow(
            partial(_misra_gries_summary, entries=entries), _SUMMARY
        )
    frequent = summaries.mapInArrow(
        compute_lengths, "pre_token binary, length bigint"
    ).toArrow()
    table = DigestTable(len(frequent))
    table.put(
        compute_digests(frequent["pre_token"].to_numpy()), frequent["length"].to_numpy()
    )
    return table


def count_tokens(
    documents: DataFrame, tokenizer_file: str, table: DigestTable | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, without adding special tokens.

    `table` must come from `build_token_count_table` with the same tokenizer, and is built from
    `documents` by default. Null text is treated as empty and long text is not truncated. Every row
    gets its own result, including rows with null or duplicate ids. Other columns are ignored, and
    empty input produces empty output.
    """
    spark = documents.sparkSession
    table = table or build_token_count_table(documents, tokenizer_file)
    get_table = cache_per_worker(spark, lambda: table)
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in ragged.iter_text_blocks(batches):
            pre_tokens, bounds = get_encoder().split(block["text"])
            unique_pre_tokens = pre_tokens.dictionary.to_numpy(zero_copy_only=False)
            lengths = get_table().get(compute_digests(unique_pre_tokens))
            is_miss = lengths == ABSENT
            lengths[is_miss] = get_encoder().look_up(unique_pre_tokens[is_miss])[2]
            token_offsets = ragged.lengths_to_offsets(
                lengths.take(pre_tokens.indices.to_numpy())
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": np.diff(ragged.unpack(block["text"])[1]),
                    "n_tokens": np.diff(token_offsets[bounds]),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _misra_gries_summary(
    counts: Iterable[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    """Reduce weighted pre-tokens to a summary of at most `entries` rows using bounded memory."""
    buffer = []
    for batch in counts:
        buffer.append(batch)
        if sum(map(len, buffer)) > _BUFFERED_SUMMARIES * entries:
            buffer = _merge(buffer, entries)
    if buffer:
        yield from _merge(buffer, entries)


def _merge(counts: list[pa.RecordBatch], entries: int) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(counts).group_by("pre_token", use_threads=False)
    totals = grouped.aggregate([("weight", "sum")])
    weights = totals["weight_sum"].to_numpy()
    if len(weights) > entries:
        weights = weights - np.partition(weights, -entries - 1)[-entries - 1]
    summary = pa.table({"pre_token": totals["pre_token"], "weight": weights})
    return summary.filter(pa.array(weights > 0)).to_batches()
