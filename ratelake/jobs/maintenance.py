"""Repairing a fact table that already exists. Every job here can be stopped and started again."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratelake import files
from ratelake.operators.days import collect_distinct_strings, filter_by_dates
from ratelake.plans import facts
from ratelake.sources.catalog import TableName, register_table
from ratelake.sources.lake_table import LakeTable
from ratelake.workspace import materialize


def reload_gold(
    silver: DataFrame,
    gold: LakeTable,
    checkpoint_path: str,
    table_name: TableName | None = None,
    max_days: int | None = None,
    days_per_step: int = 31,
) -> list[str]:
    """Overwrite daily fact partitions from `silver`, oldest first, and return the days processed.

    A day is checkpointed only after it is written and registered, so a restart skips completed
    days and reprocesses partially written ones. `max_days` limits the run to fit a maintenance
    window; the next run with the same `checkpoint_path` resumes where it stopped.
    """
    spark = gold.spark
    completed_days = set(files.list_names(spark, checkpoint_path))
    pending_days = [
        day
        for day in collect_distinct_strings(silver, "snapshot_date")
        if day not in completed_days
    ]
    days_to_load = pending_days[:max_days]
    for offset in range(0, len(days_to_load), days_per_step):
        batch_days = days_to_load[offset : offset + days_per_step]
        gold.replace(
            facts.build_facts(filter_by_dates(silver, "snapshot_date", batch_days)),
            batch_days,
        )
        if table_name:
            register_table(gold, table_name, batch_days)
        for day in batch_days:
            files.write_text_file(spark, f"{checkpoint_path}/{day}")
    return days_to_load


def compact(gold: LakeTable, days: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate the partitions for `days` (default: all) by business key.

    Only partitions with duplicates are rewritten, and the result is fully materialized before any
    is overwritten. Returns each retained fact with its count of dropped duplicates in `removed`.
    """
    gold.recover()
    compacted = materialize(facts.compact_facts(gold.read(days)))
    if days_with_duplicates := collect_distinct_strings(
        compacted.filter("removed > 0"), "dt"
    ):
        gold.update(
            days_with_duplicates,
            lambda _: compacted.filter(compacted.dt.isin(days_with_duplicates)),
        )
    return compacted
