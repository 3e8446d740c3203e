"""Skew and parallelism helpers: size-checked broadcasts, salting and repartitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, explode, lit, sequence

from ratelake.functions import ColumnOrName
from ratelake.functions.hashing import hash_bucket

# Lookup tables are narrow, so this many rows take only a few megabytes.
MAX_BROADCAST_ROWS = 50_000

MAX_SUMMARY_COPIES = 1_024
SMALL_FILE_SPLITS_PER_TASK = 32

AggregateSpec = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_if_small(lookup: DataFrame) -> DataFrame | None:
    """Return a local copy of a narrow lookup table, or None if it has too many rows to broadcast.

    The rows collected for the size check are reused, so a small lookup is computed only once.
    """
    arrow_table = lookup.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_BROADCAST_ROWS:
        return None
    return lookup.sparkSession.createDataFrame(arrow_table, lookup.schema)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Mark a lookup for broadcast if it is small. Larger lookups fall back to a shuffle join."""
    local_lookup = collect_if_small(lookup)
    return lookup if local_lookup is None else broadcast(local_lookup)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup of unbounded size, using a broadcast if small and salting otherwise."""
    local_lookup = collect_if_small(lookup)
    if local_lookup is None:
        return spread_join(rows, lookup, keys, spread_by, how)
    return rows.join(broadcast(local_lookup), list(keys), how)


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join (inner, left or semi) of possibly skewed rows with a lookup of any size.

    Rows are salted by `spread_by`. Each lookup row is replicated only for the salts that occur
    with its key, so hot keys are distributed across tasks without replicating rare keys needlessly.
    """
    salted_keys = [*keys, "_salt"]
    salted = rows.withColumn(
        "_salt", hash_bucket(shuffle_partitions(rows.sparkSession), spread_by)
    )
    replicated = salted.select(*salted_keys).distinct().join(lookup, list(keys))
    return salted.join(replicated, salted_keys, how).drop("_salt")


def summary_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Join rows to a summary of a few large groups, such as one group per currency and day.

    Each summary row is replicated for every salt, which distributes a group across many tasks
    without scanning `rows` a second time.
    """
    num_salts = min(shuffle_partitions(rows.sparkSession), MAX_SUMMARY_COPIES)
    replicated = summary.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted = rows.withColumn("_salt", hash_bucket(num_salts, spread_by))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def ensure_min_partitions(documents: DataFrame) -> DataFrame:
    """Repartition a batch scan that has fewer partitions than the cluster has cores.

    Markup compresses tenfold, so even a few splits can be costly to parse. Large scans are
    returned unchanged.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    if documents.isStreaming or documents.rdd.getNumPartitions() >= cores:
        return documents
    return documents.repartition(cores)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of small files while keeping enough partitions to use every core.

    Spark counts every file as at least 4 MB, so a task gets only a few dozen of them. Processing
    those costs less than the task's Python startup overhead.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(2 * cores, df.rdd.getNumPartitions() // SMALL_FILE_SPLITS_PER_TASK)
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    Each aggregate pairs a function that can merge its own partial results (`sum`, `min`, `max`,
    `bit_or`) with an input column. Groups are salted by `spread_by`, so the window processes only
    one partial aggregate per salt. Keys must not be null.
    """
    salted_keys = [*keys, "_salt"]
    salted = rows.withColumn(
        "_salt", hash_bucket(shuffle_partitions(rows.sparkSession), spread_by)
    )
    partial_aggs = salted.groupBy(*salted_keys).agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, salted_keys).drop("_salt")
