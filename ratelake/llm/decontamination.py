"""Benchmark contamination detection using a prefix-filtered set similarity join on DataFrames.

A window is `window_words` consecutive words of a benchmark item, or the whole item if it is
shorter, represented as a set of positional word shingles. A document span that contains `needed`
of a window's `n` shingles must contain at least one of any `n - needed + 1` of them. The join
therefore uses only a prefix of that size, made of the shingles that are rarest in the corpus.
Each match gives a candidate alignment of the window, which is checked against length and position
bounds and then verified by comparing the actual words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from ratelake.llm.corpus import deduplicate_documents, get_document_texts
from ratelake.llm.expressions import ascii_lower, merge_spans, or_empty, total_length
from ratelake.llm.sharing import stored
from ratelake.llm.sieve import BloomFilter, sparse_join
from ratelake.operators.balance import spread_join

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a benchmark window and flagging a document as contaminated.

    A window matches when at least `containment_percent` of its shingles appear at their expected
    offsets; 100 requires an exact match. A document is contaminated when matched windows cover at
    least `hit_percent` of its words.
    """

    window_words: int = 13
    shingle_words: int = 4
    containment_percent: int = 100
    hit_percent: int = 5


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Find overlaps between each document's `text` and the `text` of each benchmark `item_id`.

    Returns `doc_id`, `n_words`, the matched word `spans` (zero-based `start`, exclusive `end`),
    `n_hit`, the sorted `item_ids` of the matched items, and `contaminated`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null
    texts have no words, and long texts are not truncated. Items with a null id produce matches but
    are omitted from `item_ids`, and duplicate items are listed once. Documents with a null id are
    dropped, and the rest are deduplicated by id (`deduplicate_documents`). Other columns are
    ignored. Empty `documents` returns no rows, and an empty benchmark produces no matches.
    """
    texts = get_document_texts(documents)
    item_windows = stored(_item_windows(benchmark, rule), "benchmark-windows")
    shingles = _window_shingles(item_windows, rule)
    widths = sorted(row.width for row in shingles.select("width").distinct().collect())
    doc_shingles = _document_shingles(texts, widths or [rule.shingle_words])
    prefixes = stored(
        _select_rarest_shingles(shingles, doc_shingles), "window-prefixes"
    )

    # Also keep each document's first position to avoid a second scan for its word count.
    is_first = coalesce("position", lit(0)) == 0
    probes = BloomFilter(prefixes, "shingle").passing(doc_shingles, also=is_first)
    probes = stored(_with_context(probes, rule), "prefix-meetings")
    word_counts = probes.filter(is_first).select("doc_id", "n_words").distinct()
    candidates = spread_join(probes, prefixes, ["shingle"], "doc_id")
    matches = stored(_verify_candidates(candidates), "occurrences")

    spans = merge_spans(collect_list("start"), collect_list("end"))
    matched_spans = matches.groupBy("doc_id").agg(spans.alias("spans"))
    items_by_doc = spread_join(matches, item_windows, ["window"], "doc_id").groupBy(
        "doc_id"
    )
    item_ids = items_by_doc.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    meets_threshold = 100 * col("n_hit") >= rule.hit_percent * col("n_words")
    return (
        word_counts.join(matched_spans.join(item_ids, "doc_id"), "doc_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .withColumn("n_hit", total_length("spans"))
        .withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    documents = deduplicate_documents(documents)
    flagged = (
        find_contamination(documents, benchmark, rule)
        .filter("contaminated")
        .select("doc_id")
    )
    return sparse_join(documents, stored(flagged, "contaminated"), "doc_id", "anti")


def _words(text: str) -> Column:
    return regexp_extract_all(ascii_lower(or_empty(text)), lit(WORD), 0)


def _hash_shingle(words_col: str, position_col: str, width: int) -> Column:
    """Hash up to `width` words. Positions past the end are null, which the hash skips."""
    return xxhash64(*(get(words_col, col(position_col) + i) for i in range(width)))


def _item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        "size(words) > 0"
    )
    last_start = greatest(size("words") - rule.window_words + 1, lit(1))
    starts = items.withColumn("start", explode(sequence(lit(1), last_start)))
    window = F.slice("words", col("start"), rule.window_words)
    return starts.select("item_id", window.alias("window")).distinct()


def _window_shingles(item_windows: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the shingles of each distinct window, with their `offset` in the window."""
    return (
        item_windows.select("window")
        .distinct()
        .withColumn("width", least(size("window"), lit(rule.shingle_words)))
        .withColumn("n_shingles", size("window") - col("width") + 1)
        .withColumn("needed", ceil(col("n_shingles") * rule.containment_percent / 100))
        .withColumn("offset", explode(sequence(lit(0), col("n_shingles") - 1)))
        .withColumn("shingle", _hash_shingle("window", "offset", rule.shingle_words))
    )


def _document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one shingle per width and position, keeping a placeholder for texts with no words."""
    words = texts.select("doc_id", _words("text").alias("words"))
    positions = words.select("*", posexplode_outer("words").alias("position", "word"))
    shingles = [_hash_shingle("words", "position", width) for width in widths]
    shingle = shingles[0] if len(shingles) == 1 else explode(array(*shingles))
    return positions.withColumn("shingle", shingle)


def _select_rarest_shingles(shingles: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Select each window's prefix, ranking its shingles by ascending corpus frequency.

    Shingles missing from the corpus rank first and count toward the prefix length, but are dropped
    because they cannot match in the join.
    """
    grouped = (
        BloomFilter(shingles, "shingle")
        .passing(doc_shingles.select("shingle"))
        .groupBy("shingle")
    )
    by_frequency = Window.partitionBy("window").orderBy("count", "shingle", "offset")
    return (
        shingles.join(stored(grouped.count(), "shingle-counts"), "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= n_shingles - needed + 1 AND count > 0")
    )


def _with_context(probes: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Replace `words` with the slice that covers every window containing the probe position."""
    start = greatest(col("position") - rule.window_words + 1, lit(0))
    return probes.select(
        "doc_id",
        "position",
        "shingle",
        size("words").cast("long").alias("n_words"),
        start.alias("context_start"),
        F.slice("words", start + 1, col("position") - start + rule.window_words).alias(
            "context"
        ),
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the `window`, `start` and `end` of candidates that meet the containment threshold."""
    start = col("position") - col("offset")
    end = start + size("window")
    in_bounds = (
        (col("n_words") >= size("window")) & (start >= 0) & (end <= col("n_words"))
    )

    def shingle_matches(offset: Column) -> Column:
        doc_words = F.slice(
            "context", start - col("context_start") + offset + 1, col("width")
        )
        return doc_words == F.slice("window", offset + 1, col("width"))

    n_matches = size(F.filter(sequence(lit(0), col("n_shingles") - 1), shingle_matches))
    return candidates.filter(when(in_bounds, n_matches >= col("needed"))).select(
        "doc_id", "window", start.alias("start"), end.alias("end")
    )
