"""Quality filtering using two fixed rules and a decision list learned from labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, greatest, inline_outer, lit, when

from ratelake.llm.corpus import hash_fraction
from ratelake.llm.decision_list import DecisionList, learn_decision_list
from ratelake.llm.sharing import stored
from ratelake.llm.text_statistics import text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_EXAMPLES = 50_000

# Maps each ratio feature to its (numerator, denominator) columns.
_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the `text_statistics` of every row.

    Null texts are treated as empty, and long texts are not truncated. Each input row produces one
    output row, even if its id is null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    return documents.select("doc_id", inline_outer(array(text_statistics("text"))))


def learn_quality_rules(
    stats: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Train a decision list that predicts `quality` 1 from document statistics.

    Up to `max_examples` are sampled by hash from the documents that pass the fixed rules. Null
    labels and ids with conflicting labels are ignored. With no examples, the decision list keeps
    every document.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    valid_labels = mean_labels.filter("quality IN (0, 1)")
    examples = stored(
        stats.filter(~_fails_base_rules()).distinct().join(valid_labels, "doc_id"),
        "examples",
    )
    sample_key = hash_fraction(*examples.columns)
    features = _features()
    sampled = examples.filter(sample_key * examples.count() < max_examples).orderBy(
        sample_key
    )
    rows = sampled.limit(max_examples).select("quality", *features.values()).collect()
    quality, *feature_values = np.array(rows, float).reshape(-1, len(features) + 1).T
    return learn_decision_list(dict(zip(features, feature_values)), quality == 1)


def apply_quality_rules(stats: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `base_failed`, `kept` and the matching learned `rule` to the document statistics.

    Documents with fewer than 20 words, or more than 30% of their words in repeated passages, are
    rejected before any learned rule is evaluated.
    """
    base_failed = _fails_base_rules()
    features = _features()
    return stats.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.verdict(features),
            "rule": when(~base_failed, rules.reason(features)),
        }
    )


def _fails_base_rules() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _features() -> dict[str, Column]:
    ratios = {
        name: col(num) / greatest(den, lit(1)) for name, (num, den) in _RATIOS.items()
    }
    return ratios | {"n_words": col("n_words")}
