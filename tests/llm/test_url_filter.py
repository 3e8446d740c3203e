"""Test the URL filter against a brute-force evaluation of every rule on every URL."""

import itertools
import re
from collections import Counter

import pytest

from ratelake.llm.queries import URL_RULES
from ratelake.llm.url_filter import apply_url_rules
from ratelake.operators import balance
from tests.llm.brute_force import ascii_lower

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "https://example.com",
    "https://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a?b#c",
    "https://a.www.example.com/en/",
    "https://badexample.com/en/",
    "https://example.com/EN/",
    "https://example.com/en",
    "https://example.com:80/en/",
    "https://É.example.com/en/\n://x",
    "https://example.com./en/",
    "://..net/es/",
    "file:///net/fr/",
    f"https://{'a.' * 50_000}net/fr/{'b/' * 50_000}",
]


def compute_expected_rows(pages, rules):
    row_counts = Counter()
    for page_id, url in pages:
        url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
        )
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        row_counts[page_id, host, path, rule, verdict] += 1
    return row_counts


def run_url_filter(spark, pages, rules, **options):
    pages_df = spark.createDataFrame(pages, "page_id bigint, url string")
    conflicting_columns_df = pages_df.selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS digest", "4 AS rules"
    )
    rules = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    return Counter(apply_url_rules(conflicting_columns_df, rules, **options).collect())


def test_edge_case_rows(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        *[(None, "http://x.net/es/1"), (5, EDGE_CASE_URLS[5]), (0, None)] * 2,
    ]
    assert run_url_filter(spark, pages, URL_RULES) == compute_expected_rows(
        pages, URL_RULES
    )


@pytest.mark.parametrize("broadcast_rows", [0, 50_000])
def test_colliding_prefixes_and_tied_rules(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(balance, "MAX_BROADCAST_ROWS", broadcast_rows)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abc", repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y", "/y/"]
    host_paths = list(itertools.product(hosts, paths))
    rules = [("allow", *pair) for pair in host_paths[::5]] + [
        ("block", *pair) for pair in host_paths[::3]
    ]
    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(host_paths)
    ]
    assert run_url_filter(
        spark, pages, rules * 2, prefix_bytes=1
    ) == compute_expected_rows(pages, rules)


def test_nulls_in_rules(spark):
    rules = [("block", "ORG", None), ("allow", None, "/"), (None, "a.org", "/")]
    assert run_url_filter(spark, [(1, "http://a.org/x")], rules) == {
        (1, "a.org", "/x", "org", "block"): 1
    }


def test_empty_pages_or_rules(spark):
    assert not run_url_filter(spark, [], URL_RULES)
    actual = run_url_filter(spark, [(1, "http://a.org/")], [], default="block")
    assert actual == {(1, "a.org", "/", None, "block"): 1}
