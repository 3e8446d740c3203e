"""Counts that describe a text's quality, computed within its row by built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ratelake.functions import ColumnOrName
from ratelake.llm.expressions import bind, merge_spans, or_empty, total_length

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of counts over a whole text. A null text counts as empty.

    - `n_words`, `n_distinct_words`, `word_chars`: words between ASCII white space, and their size
    - `n_symbols`, `n_capitals`, `n_letters`: characters in `SYMBOLS`, upper case, and all letters
    - `n_lines`, `n_dup_lines`: lines with a word, and those of them that equal an earlier line
    - `n_repeat_words`: words in runs of eight that the text has twice or more, the first included
    """
    return bind(
        or_empty(text),
        lambda whole: bind(_split_text(whole), lambda p: _compute_counts(whole, p)),
    )


def _split_text(text: Column) -> Column:
    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return struct(words.alias("words"), lines.alias("lines"))


def _compute_counts(text: Column, parts: Column) -> Column:
    def characters(kind: str) -> Column:
        return length(regexp_replace(text, f"[^{kind}]+", ""))

    words, lines = parts["words"], parts["lines"]
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": characters(SYMBOLS),
        "n_capitals": characters(r"\p{Lu}"),
        "n_letters": characters(r"\p{L}"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind(_word_ngrams(words), _count_repeated_words),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _word_ngrams(words: Column) -> Column:
    firsts = array_repeat(lit(0), size(words) - REPEAT_WINDOW + 1)
    return transform(
        firsts, lambda _, i: concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words under repeated windows, which are neighbours once windows are sorted."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            before = get(ordered, i - 1)
            after = get(ordered, i + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return F.filter(ordered, has_twin)["start"]

    def covered(starts: Column) -> Column:
        return total_length(
            merge_spans(starts, transform(starts, lambda i: i + REPEAT_WINDOW))
        )

    entries = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    any_repeat = size(array_distinct(windows)) < size(windows)
    starts = bind(sort_array(entries), repeated_starts)
    return when(any_repeat, bind(starts, covered)).otherwise(0)
