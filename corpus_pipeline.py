"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory. Its output
is checkpointed to Parquet, so executor loss recomputes at most one stage. All stages but the last
preserve their input columns, regardless of name. Empty input produces empty output, and long
texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from ratelake.llm.corpus import read_corpus_table
from ratelake.llm.decontamination import drop_contaminated
from ratelake.llm.language_id import identify_language, train_dictionaries
from ratelake.llm.near_duplicates import drop_near_duplicates
from ratelake.llm.packing import chunk_documents, pack_chunks
from ratelake.llm.queries import END_ID, SEQUENCE_TOKENS, TRAINING_TOKENIZER
from ratelake.llm.secret_scan import scan_secrets
from ratelake.llm.sharing import stored
from ratelake.llm.sieve import unique_column_name
from ratelake.llm.tokenizing import tokenizer_path


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail language identification, using dictionaries trained on `lang`.

    Null texts and texts without letters are dropped. A null `lang` or id is allowed, and duplicate
    rows get the same result. If no row has a `lang`, no language is known and all are dropped.
    """
    return docs.filter(
        ~identify_language(spark, "text", train_dictionaries(docs))["rejected"]
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.8 similarity on five-word shingles).

    Texts without words are kept. Null ids are dropped, and rows are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with `benchmark` passages.

    Texts without words are kept. Null ids are dropped, and only one row per id is evaluated.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`. All rows and nulls are preserved."""
    secrets_col = unique_column_name(docs, "secrets")
    redacted = col(secrets_col)["redacted"]
    changes = {"text": redacted, "n_chars": length(redacted)}
    updated = {
        name: coalesce(new, name)
        for name, new in changes.items()
        if name in docs.columns
    }
    return scan_secrets(docs, output=secrets_col).withColumns(updated).drop(secrets_col)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids` and its position in a training sequence.

    A null text yields only the end token. Null ids are dropped, and duplicate ids are packed once.
    """
    chunks = chunk_documents(
        docs, tokenizer_path(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
