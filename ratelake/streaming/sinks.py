"""Sinks that write micro-batches to lake tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ratelake.sources.lake_table import LakeTable
from ratelake.workspace import cached

Transform = Callable[[DataFrame], DataFrame]


def for_each_batch(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `handler` with each micro-batch and an idempotency key that is stable across replays."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}-{batch_id}")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        on_batch
    )


def upsert_aggregates(
    stream: DataFrame,
    table: LakeTable,
    checkpoint: str,
    aggregate: Transform,
    merge: Transform,
) -> DataStreamWriter:
    """Incrementally maintain an aggregate of the entire stream in `table`.

    `aggregate` reduces a batch to rows in the table's schema. `merge` combines those with the
    existing rows in the affected partitions. A replayed batch is not merged again.
    """

    def merge_batch(batch: DataFrame, batch_key: str) -> None:
        with cached(aggregate(batch)) as updates:
            table.update(
                updates,
                lambda existing: merge(existing.unionByName(updates)),
                once=batch_key,
            )

    return for_each_batch(stream, checkpoint, merge_batch)


def append_to_log(
    log: LakeTable,
    rows: DataFrame,
    merge: Transform,
    batch_key: str,
    compact_every: int,
) -> None:
    """Append a batch to a merge-on-read table. `merge` must ignore duplicate rows.

    Append cost depends only on the batch size. The log is compacted every `compact_every` batches.
    """
    log.append(rows)
    if (int(batch_key.rpartition("-")[2]) + 1) % compact_every == 0:
        log.update(log.partitions(), merge)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
