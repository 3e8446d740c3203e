"""Secret detection and redaction, using a trigram index to select candidate rules per document."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    when,
)

from ratelake.llm.sharing import stored
from ratelake.llm.sieve import sparse_join
from ratelake.llm.trigram_index import build_index, search_index
from ratelake.llm.trigram_query import trigram_query, trigrams_of

REDACTED = "[REDACTED]"

Span = tuple[str, int, int]
Offsets = tuple[int, int]


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that treats capture `group` as a secret if it is at least `min_length` long.

    Matches are leftmost and non-overlapping. The reported span is the group, or the full match if
    `whole_match` is set. Only the group is redacted.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def find(self, text: str) -> Iterator[tuple[Span, Offsets]]:
        """Yield each secret's span and redaction offsets, in code points with exclusive ends."""
        span_group = 0 if self.whole_match else self.group
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield (self.kind, *match.span(span_group)), (start, end)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)",
        1,
        32,
    ),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +([\w.~+/=-]+)", 1, 16),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@\[]+)@", 1, 4),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add a struct column `output` with the secret `spans` and `redacted` form of each full text.

    Each rule runs only on documents that match its trigram query in `index`. The index is built
    here unless a materialized `build_index` result for the same documents is passed. Rules with no
    required trigrams scan every document. Rule kinds must be unique.

    Spans have `kind`, `start` and exclusive `end` in code points, sorted by start and then by rule
    order. `redacted` is null when there are no spans, including for null or empty text. Rows with
    duplicate ids each get their own result, and rows with a null id are checked against all rules.
    An existing `output` column is replaced and other columns are preserved. Empty input produces
    empty output.
    """
    documents = documents.drop(output)
    queries = {
        rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))
    }
    unindexed_kinds = lit([rule.kind for rule in rules if rule.kind not in queries])
    if not queries:
        return documents.withColumn(output, _verify_secrets(unindexed_kinds, rules))
    if index is None:
        index = build_index(documents, set().union(*map(trigrams_of, queries.values())))
    candidates = stored(
        search_index(index, queries).toDF("doc_id", output), "secret-candidates"
    )
    candidate_kinds = when(isnull("doc_id"), lit(list(queries))).otherwise(col(output))
    kinds = concat(coalesce(candidate_kinds, array()), unindexed_kinds)
    joined = sparse_join(documents, candidates, "doc_id", "left")
    return joined.withColumn(output, _verify_secrets(kinds, rules))


def _verify_secrets(kinds: Column, rules: Sequence[SecretRule]) -> Column:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    @arrow_udf(
        "spans array<struct<kind: string, start: int, end: int>>, redacted string"
    )
    def verify(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        results = []
        for value, row_kinds in zip(texts, kinds.to_pylist()):
            text = value.as_py() or ""
            matches = [
                m for rule in rules if rule.kind in row_kinds for m in rule.find(text)
            ]
            spans = sorted((span for span, _ in matches), key=lambda span: span[1])
            ranges = sorted(offsets for _, offsets in matches)
            results.append((spans, _redact(text, ranges) if matches else None))
        return pa.array(
            results, pa.struct({"spans": pa.list_(span_type), "redacted": pa.string()})
        )

    return verify("text", kinds.cast("array<string>"))


def _redact(text: str, ranges: list[Offsets]) -> str:
    """Replace each run of overlapping or adjacent ranges with a single redaction marker."""
    parts, position = [], 0
    for start, end in ranges:
        if start > position or not parts:
            parts.append(text[position:start])
        position = max(position, end)
    return REDACTED.join([*parts, text[position:]])
