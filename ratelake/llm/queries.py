"""Corpus queries that run each operator with its production settings.

Each function takes `(spark, data_dir)`, where `data_dir` holds the corpus tables. Large outputs,
such as token ids and texts, are returned as checksums so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from ratelake.llm.corpus import read_corpus_table
from ratelake.llm.decontamination import find_contamination
from ratelake.llm.expressions import total_length
from ratelake.llm.language_id import identify_language, train_dictionaries
from ratelake.llm.minhash import Similarity
from ratelake.llm.near_duplicates import find_near_duplicates
from ratelake.llm.packing import chunk_documents, pack_chunks
from ratelake.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_document_statistics,
)
from ratelake.llm.repeated_spans import remove_repeats
from ratelake.llm.secret_scan import BASE_RULES, scan_secrets
from ratelake.llm.sharing import stored
from ratelake.llm.token_counts import count_tokens
from ratelake.llm.token_store import read_documents, write_token_store
from ratelake.llm.tokenizing import tokenizer_path
from ratelake.llm.url_filter import apply_url_rules
from ratelake.workspace import new_folder_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_TOKENS = 4_096
TOKEN_LIMIT = 1_024
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a grammar-compressed token store and read each document back."""
    path = new_folder_path(spark, "token-store")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_store(documents, path, tokenizer_path(TRAINING_TOKENIZER), END_ID)
    return read_documents(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the documents and pack the chunks into sequences of at most 4,096 tokens."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        documents, tokenizer_path(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 1,024 tokens."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the ids out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = identify_language(
        spark, "text", train_dictionaries(documents.filter(~held_out))
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 13-grams and the items matched, per document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and apply quality rules learned from the labelled documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    stats = stored(compute_document_statistics(documents), "text-statistics")
    rules = learn_quality_rules(stats, read_corpus_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(stats, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and a match count for each of the three base rules."""
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets.spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets.spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose sets of four-word shingles have a similarity of at least 0.8."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, Similarity(shingle_words=4))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and summarize the result per document."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in `URL_RULES`, defaulting to allow."""
    rules = spark.createDataFrame(
        list(URL_RULES), "verdict string, host string, path string"
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
