"""Language identification that selects the language whose dictionary compresses a text best.

Each language has a zstandard raw-content dictionary of its most common words. Texts are
compressed in short chunks, because back-references in a long text would outweigh the dictionary.
"""

import string
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    lit,
    octet_length,
    row_number,
    sort_array,
    split,
    struct,
)

from ratelake.functions import ColumnOrName
from ratelake.llm.corpus import hash_fraction
from ratelake.llm.sharing import cache_per_worker

UNDETERMINED = "und"
SAMPLE_TEXTS = 2_000
DICTIONARY_BYTES = 1 << 15
MAX_LANGUAGES = 1_024
MIN_MARGIN = 0.005

_CHUNK_BYTES = 2_048
_LETTER = r"\p{L}"
_ASCII_NON_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_BLANK_OUT = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))


def train_dictionaries(
    labelled: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Train a dictionary of at most `dictionary_bytes` for each `lang` from the labelled `text`.

    Up to `sample_texts` distinct, untruncated texts per language are sampled by hash. Rows with a
    null `lang` or no letters are ignored, so the result may be empty. Raises `ValueError` if there
    are more than `MAX_LANGUAGES` distinct labels.
    """

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array(_normalize_texts(texts), pa.string())

    words = explode(array_distinct(split(normalize("text"), " "))).alias("word")
    counts = (
        _sample_per_language(labelled, sample_texts)
        .select("lang", words)
        .groupBy("lang", "word")
        .count()
    )
    entry_bytes = octet_length("word") + 1
    by_frequency = Window.partitionBy("lang").orderBy(
        desc("count"), entry_bytes, "word"
    )
    cumulative = counts.withColumn("end", F.sum(entry_bytes).over(by_frequency))
    # Put the most common words last, where back-references to them are shortest.
    entries = sort_array(collect_list(struct("end", "word")), asc=False)["word"]
    contents = (
        cumulative.filter(col("end") <= dictionary_bytes).groupBy("lang").agg(entries)
    )
    return {
        lang: " ".join(["", *words]).encode()
        for lang, words in sorted(contents.collect())
    }


def identify_language(
    spark: SparkSession,
    text: ColumnOrName,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Classify each full text and return a struct of `lang`, `score` and `rejected`.

    The score is the margin: the fraction of bytes the best dictionary saves over the second best,
    or over an empty dictionary if there is only one. A text scoring below `min_margin` keeps its
    predicted language but is rejected. Ties are broken alphabetically. If the text is null or has
    no letters, or there are no dictionaries, the result is `und` with score 0 and is rejected.
    Rows are classified independently, so duplicates and other columns have no effect.
    """
    languages = sorted(dictionaries)
    contents = [
        *(dictionaries[lang] for lang in languages),
        *[b""] * (2 - len(languages)),
    ]
    get_compressors = cache_per_worker(spark, partial(_build_compressors, contents))

    @arrow_udf("lang string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        sizes = np.ones((len(texts), len(contents)), np.int64)
        for row, text in enumerate(_normalize_texts(texts)):
            chunks = [
                text[i : i + _CHUNK_BYTES] for i in range(0, len(text), _CHUNK_BYTES)
            ]
            if chunks:
                sizes[row] = [
                    sum(map(len, map(c.compress, chunks))) for c in get_compressors()
                ]
        has_letters = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        is_scorable = has_letters.to_numpy(zero_copy_only=False) & bool(languages)
        best_idx = sizes[:, : max(len(languages), 1)].argmin(axis=1)
        margins = (
            1 - sizes[np.arange(len(texts)), best_idx] / np.sort(sizes)[:, 1]
        ) * is_scorable
        langs = pa.array([UNDETERMINED, *languages]).take((best_idx + 1) * is_scorable)
        rejected = ~is_scorable | (margins < min_margin)
        return pa.StructArray.from_arrays(
            [langs, margins, rejected], ["lang", "score", "rejected"]
        )

    return classify(text)


def _sample_per_language(labelled: DataFrame, sample_texts: int) -> DataFrame:
    """Sample up to `sample_texts` per language, downsampling before the shuffle to avoid skew."""
    valid = labelled.select("lang", "text").dropna().filter(col("text").rlike(_LETTER))
    counts = (
        valid.groupBy("lang").agg(approx_count_distinct("text")).take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not counts:
        return valid
    fractions = create_map(
        *(lit(x) for lang, n in counts for x in (lang, sample_texts / n))
    )
    sampled = valid.filter(hash_fraction("text") < fractions[col("lang")]).distinct()
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction("text"), "text")
    )
    return sampled.withColumn("rank", rank).filter(col("rank") <= sample_texts)


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    """Normalize texts to lowercase words, removing language-neutral ASCII digits and symbols."""
    for text in pc.utf8_lower(texts).cast(pa.large_binary()):
        yield b" ".join((text.as_py() or b"").translate(_BLANK_OUT).split())


def _build_compressors(contents: list[bytes]) -> list[zstandard.ZstdCompressor]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_CHUNK_BYTES,
        dict_size=max(map(len, contents)),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    compressors = []
    for content in contents:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
        )
    return compressors
