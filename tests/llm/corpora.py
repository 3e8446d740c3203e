"""Small test corpora. All texts and credentials in them are synthetic."""

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ra", "te", "vo", "zi", "ba", "du", "fe", "go"],
    "bb": [
        "sch",
        "ung",
        "keit",
        "ber",
        "öl",
        "pf",
        "ach",
        "ein",
        "tz",
        "ü",
        "ich",
        "st",
    ],
    "cc": ["да", "ни", "ко", "ст", "ве", "жу", "пр", "ль", "мы", "ще", "го", "ря"],
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Return random words in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` random words with placeholders unique to the seed and position."""
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


PASSAGE = generate_text(1, 40)
LONG_TEXT = f"{generate_text(2, 150_000)}\n{PASSAGE} password = madeUpValue123"

EDGE_CASE_ROWS = [
    (-5, PASSAGE, "aa"),
    (1, None, "aa"),
    (2, "", None),
    (3, " \n\t ", "aa"),
    (4, PASSAGE, "aa"),
    (4, PASSAGE, "aa"),
    (5, generate_text(3, 30), "aa"),
    (5, None, None),
    (None, generate_text(4, 30, "bb"), "bb"),
    (6, "ÀÉ ΣΑΣ 中文 🙂 é\x00 <|endoftext|>  it's\r\n\r\n12.5%", None),
    (7, "12345 !!!", "bb"),
    (8, generate_text(5, 300, "bb"), "bb"),
    (2**62, LONG_TEXT, "aa"),
]

# Expected texts after dropping null IDs and deduplicating, for operators that need one row per ID.
EDGE_CASE_TEXTS = {
    doc_id: max(
        text or "" for other_id, text, _ in EDGE_CASE_ROWS if other_id == doc_id
    )
    for doc_id, _, _ in EDGE_CASE_ROWS
    if doc_id is not None
}

CONFLICTING_COLUMN_NAMES = (
    "row slot bits _slot count key start length ids kept score rejected component signature words "
    "position shingle secrets names part sequence_id offset n_words quality _salt rank"
).split()


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Return `EDGE_CASE_ROWS` with the full documents schema plus `CONFLICTING_COLUMN_NAMES`."""
    df = spark.createDataFrame(
        EDGE_CASE_ROWS, "doc_id bigint, text string, lang string"
    )
    metadata_columns = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    conflicting_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, create_map(lit("extra"), lit(1))
    )
    return df.withColumns(metadata_columns | conflicting_columns)


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a DataFrame from a mapping of `doc_id` to text, with rows in random order."""
    rows = random.Random(0).sample(list(texts.items()), len(texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect `columns` into a dict keyed by `doc_id`, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values) == len(rows)
    return values
