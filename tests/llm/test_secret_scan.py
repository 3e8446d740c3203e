"""Test that the indexed secret scan matches a full scan. All test credentials are fake."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.llm import queries
from ratelake.llm.secret_scan import RULES, SecretRule, scan_secrets
from ratelake.llm.trigram_index import build_index, search_index
from ratelake.llm.trigram_query import Query, trigram_query
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
)

HEX = "0123456789abcdef" * 2
PATTERNS = [
    *(rule.pattern for rule in RULES),
    *r"ab(cd)?ef abc|de (abc)*def (abc){2,}d a[bcé]d[^x]efg (?i:ab)C(?!x)d x(ab|c+)yz\b".split(),
]


def satisfies_term(text, term):
    if term is None or isinstance(term, bytes):
        return (term or b"") in text.encode().lower()
    return (all if term.needs_all else any)(
        satisfies_term(text, subterm) for subterm in term.terms
    )


def test_query_contains_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+") == Query(True, (b"aki", b"kia"))
    assert trigram_query("abc.*(def|ghi)") == Query(
        True, (b"abc", Query(False, (b"def", b"ghi")))
    )
    assert not any(map(trigram_query, ["[0-9a-f]{32,}", "abc|d", "(abc)?"]))
    assert [rule.kind for rule in RULES if not trigram_query(rule.pattern)] == ["hex"]


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=15, deadline=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    match_strategy = st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)
    assert satisfies_term(data.draw(match_strategy), trigram_query(pattern))


def test_postings_are_intersected_within_documents(spark):
    texts = {1: "xxAKIAxx", 2: "aki", 3: "kia aki", 4: "ak", 5: "ia", 6: None}
    index_df = build_index(
        make_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    candidates_df = search_index(
        index_df, {"key": trigram_query("AKIA"), "none": trigram_query("zzz")}
    )
    assert collect_by_doc_id(candidates_df, "names") == {1: (["key"],), 3: (["key"],)}


def test_spans_and_redaction(spark):
    texts = {
        1: f'🙂 API_KEY" : "{HEX}" end',
        2: f"token=1234567 AKIA{'X' * 11} {HEX[1:]} to\N{KELVIN SIGN}en=12345678",
        3: f"AKIA{'X' * 12} https://user:made-up@example.org",
        4: "token=token: abcdefghij",
    }
    assert collect_by_doc_id(
        scan_secrets(make_documents_df(spark, texts)), "secrets.*"
    ) == {
        1: ([("assign", 2, 46), ("hex", 14, 46)], '🙂 API_KEY" : "[REDACTED]" end'),
        2: ([], None),
        3: (
            [("access", 0, 16), ("url_password", 30, 37)],
            "[REDACTED] https://user:[REDACTED]@example.org",
        ),
        4: ([], None),
    }


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = {
        1: f"🙂 Token = '{HEX}' AKIA{'X' * 12}SECRET:madeUp12",
        2: "password=1234567",
    }
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:43,hex:11:43,access:45:67,assign:61:76"
    result_df = queries.document_secrets(spark, str(tmp_path))
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == {
        1: (
            2,
            1,
            1,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ),
        2: (0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    }


@pytest.mark.parametrize("pattern", [r"pin \d{4}", r"\w{3} \d{4}"])
def test_persisted_index_supports_new_rule(spark, tmp_path, pattern):
    documents_df = make_documents_df(spark, {1: "my pin 1234", 2: "a pin cushion"})
    build_index(documents_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    scanned_df = scan_secrets(documents_df, [SecretRule("pin", pattern)], index_df)
    assert collect_by_doc_id(scanned_df, "secrets.spans") == {
        1: ([("pin", 3, 11)],),
        2: ([],),
    }


def test_edge_case_rows(spark, odd):
    extra_rows = [(None, "secret=madeUp12"), (4, "passwd:madeUp34")]
    extra_df = spark.createDataFrame(extra_rows, "doc_id bigint, text string")
    scanned_df = scan_secrets(odd.unionByName(extra_df, allowMissingColumns=True))
    assert sorted(scanned_df.columns) == sorted(odd.columns)
    rows = scanned_df.select("doc_id", "secrets.spans").collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS + extra_rows
    )
    assert Counter((row.doc_id, *row.spans) for row in rows if row.spans) == Counter(
        [
            (None, ("assign", 0, 15)),
            (4, ("assign", 0, 15)),
            (2**62, ("assign", len(LONG_TEXT) - 25, len(LONG_TEXT))),
        ]
    )


def test_empty_input(odd):
    assert scan_secrets(odd.limit(0)).isEmpty()


def test_document_secrets_query_on_sample_data(spark, sample_dir, sample_texts):
    reference_rules = {
        "assign": (RULES[0].pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    expected = {}
    for doc_id, text in sample_texts.items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in reference_rules.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )
        counts = (sum(span[0] == kind for span in spans) for kind in reference_rules)
        expected[doc_id] = (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    result_df = queries.document_secrets(spark, sample_dir)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == expected
    assert any(row[0] for row in expected.values())
