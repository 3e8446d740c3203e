"""Apply any number of allow and block rules to pages by joining on hashed URL expressions.

Each URL is expanded into all combinations of host suffix (at label boundaries) and path prefix,
limited to the lengths that occur in the rules. Expressions are joined to rules on the first four
bytes of their SHA-256 hash, and each candidate match is verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    left,
    lit,
    posexplode_outer,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from ratelake.llm.expressions import ascii_lower, bind, or_empty
from ratelake.operators.balance import lookup_join

PREFIX_BYTES = 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Match each `url` against rules with `host`, `path` and `verdict` ("allow" or "block").

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, then the longer host, then "block". Returns `page_id`, `host`
    (ASCII-lowercased), `path`, the matching `rule` (host plus path) and its `verdict`. Unmatched
    pages get a null `rule` and the `default` verdict.

    A URL that is null or lacks "://" has an empty host and path. A null rule path matches every
    path, and rules without a host or verdict are ignored. Returns one row per input row, even for
    null or duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    rules = rules.select(
        ascii_lower("host").alias("host"), or_empty("path").alias("path"), "verdict"
    ).filter("host != '' AND verdict IS NOT NULL")
    size_aggs = collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    label_counts, path_lengths = rules.agg(*size_aggs).first()
    urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(or_empty("url"), _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(or_empty("url"), _HOST_AND_PATH, 2).alias("path"),
    )
    digests = posexplode_outer(_expression_digests(label_counts, path_lengths))
    expressions = urls.select("*", digests.alias("place", "digest")).withColumns(
        {
            "prefix": _hash_prefix(prefix_bytes),
            "spread": xxhash64("page_id", "host", "path"),
        }
    )
    candidates = lookup_join(
        expressions,
        _group_rules_by_prefix(rules, prefix_bytes),
        ["prefix"],
        "spread",
        "left",
    )
    matching_rules = F.filter("rules", lambda rule: rule["digest"] == col("digest"))
    best_matches = candidates.groupBy("page_id", "host", "path").agg(
        F.max(array_max(matching_rules["precedence"])).alias("winner"),
        count_if(coalesce("place", lit(0)) == 0).alias("copies"),
    )
    return best_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _digest(host: Column, path: Column) -> Column:
    # Hosts never contain "/", so it is an unambiguous separator.
    return unhex(sha2(concat_ws("/", host, path), 256))


def _hash_prefix(prefix_bytes: int) -> Column:
    return substring("digest", 1, prefix_bytes)


def _expression_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return bind(
            max_size,
            lambda m: F.filter(lit(sizes).cast("array<int>"), lambda n: n <= m),
        )

    def hash_expressions(label_count: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -label_count
        )
        lengths = filter_sizes(path_lengths, F.length("path"))
        return transform(
            lengths, lambda length: _digest(host_suffix, left("path", length))
        )

    return flatten(
        transform(
            filter_sizes(label_counts, size(split("host", r"\."))), hash_expressions
        )
    )


def _group_rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Collect the distinct `rules` for each hash prefix, each with its full digest."""
    name = concat("host", "path").alias("rule")
    precedence = struct(F.length(name), F.length("host"), "verdict", name).alias(
        "precedence"
    )
    hashed_rules = rules.withColumn("digest", _digest(col("host"), col("path")))
    return hashed_rules.groupBy(_hash_prefix(prefix_bytes).alias("prefix")).agg(
        collect_set(struct("digest", precedence)).alias("rules")
    )
