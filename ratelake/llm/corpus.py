"""Read corpus tables and deduplicate documents by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from ratelake import files
from ratelake.llm.expressions import or_empty
from ratelake.llm.sharing import stored
from ratelake.llm.sieve import BloomFilter
from ratelake.sources.tables import table_path

_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`.

    Text processing is CPU-intensive, so a table too small for one split per core is repartitioned.
    """
    path = table_path(data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(cores)
        if files.size(spark, path) < cores * _MIN_SPLIT_BYTES
        else df
    )


def deduplicate_documents(df: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that refer to documents by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest text is kept, with
    a hash of the row as the tiebreaker. Only ids are shuffled to detect duplicates.
    """
    df = df.filter(col("doc_id").isNotNull())
    duplicate_ids = stored(
        df.groupBy("doc_id").count().filter("count > 1"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return df
    bloom_filter = BloomFilter(duplicate_ids, "doc_id")
    candidates = bloom_filter.passing(df).select(struct("*").alias("row"))
    sort_key = struct("row.text", xxhash64(to_json("row")))
    deduplicated = candidates.groupBy("row.doc_id").agg(
        max_by("row", sort_key).alias("row")
    )
    return bloom_filter.failing(df).union(deduplicated.select("row.*"))


def get_document_texts(df: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, deduplicated by id, with null text replaced by an empty string."""
    texts = df.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
    return deduplicate_documents(texts)


def hash_fraction(*columns: str) -> Column:
    """Hash values uniformly to [0, 1), for sampling that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
