"""DuckDB SQL reference implementations of two corpus queries.

The other queries are tested against plain Python, a round trip or held-out labels.
"""

import string


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_LOWER_TEXT = _ascii_lower("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""WITH
docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
item_starts AS (SELECT *, unnest(range(len(words) - size + 1)) AS start FROM items WHERE size > 0),
windows AS (SELECT item_id, words[start + 1 : start + size] AS phrase FROM item_starts),
doc_starts AS (
    SELECT *, unnest(range(len(words) - size + 1)) AS start
    FROM docs, (SELECT DISTINCT size FROM item_starts)),
stretches AS (SELECT doc_id, start, size, words[start + 1 : start + size] phrase FROM doc_starts),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

_HOST = _ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")

URL_VERDICTS = f"""WITH
rules(verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')),
urls AS (
    SELECT page_id, {_HOST} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1"""
