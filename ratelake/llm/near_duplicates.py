"""Near-duplicate document clustering using an inverted index on MinHash signature coordinates.

Documents with identical shingle sets are deduplicated to one representative, which is indexed by
each (coordinate, value) pair of its signature. Two documents that collide in `min_matches`
coordinates must share one of their `coordinates - min_matches + 1` shortest posting lists, so only
that prefix is merged. Longer lists are skipped, and their collisions are counted by comparing the
two signatures. Pairs that reach the threshold are verified against their full shingle sets.

Posting lists are never expanded into all pairs. Members are first compared with their list's hub
(the member with the most collisions), which connects a group of duplicates in linear time. Members
still outside the hub's component then probe the rest of the list, in bounded-size tiles that emit
only edges connecting different components. Joins on lists, hubs and shingles read materialized
tables on both sides, so that adaptive query execution can split skewed keys.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ratelake.llm.corpus import deduplicate_documents, get_document_texts
from ratelake.llm.minhash import Similarity
from ratelake.llm.sharing import stored
from ratelake.llm.sieve import sparse_join
from ratelake.operators.balance import spread_join
from ratelake.operators.components import connected_components

# Up to this many candidate pairs per posting, direct comparison is cheaper than further pruning.
CHEAP_PAIRS_PER_POSTING = 512
TILE_SIDE_VALUES = 1 << 17
LINKS_PER_TASK = 500_000


def find_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and that document is `kept`.
    Null, empty and blank texts never match, and long texts are not truncated. Rows with a null id
    are dropped, and the rest are deduplicated by id (`deduplicate_documents`). Other columns are
    ignored, and empty input returns no rows.
    """
    texts = get_document_texts(documents)
    sketches = stored(similarity.sketch(texts), "sketches")
    by_set = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    deduped = stored(by_set.agg(F.min("doc_id").alias("doc_id")), "originals")
    prefixes = stored(
        deduped.join(_select_prefix_postings(deduped, similarity), "doc_id"), "prefixes"
    )
    members = stored(
        sparse_join(texts, prefixes, "doc_id", "inner"), "posted-documents"
    )
    components = _PostingListMerge(members, similarity).run()
    clusters = deduped.join(components, col("doc_id") == col("node"), "left").select(
        "fingerprint", coalesce("component", "doc_id").alias("component")
    )
    component = coalesce("component", "doc_id")
    return spread_join(sketches, clusters, ["fingerprint"], "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one document per `find_near_duplicates` cluster, preserving all columns."""
    documents = deduplicate_documents(documents)
    duplicate_ids = (
        find_near_duplicates(documents, similarity).filter("NOT kept").select("doc_id")
    )
    return sparse_join(documents, stored(duplicate_ids, "copies"), "doc_id", "anti")


def _select_prefix_postings(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's shortest shared posting lists and its total collision count."""
    exploded = sketches.select(
        "doc_id", posexplode("signature").alias("coordinate", "value")
    )
    postings = exploded.select("doc_id", xxhash64("coordinate", "value").alias("term"))
    shared_terms = stored(
        postings.groupBy("term").count().filter("count > 1"), "list-lengths"
    )
    sorted_lists = (
        postings.join(shared_terms, "term")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("count", "term"))).alias("lists"),
            F.sum(col("count") - 1).alias("collisions"),
        )
    )
    prefix_length = size("lists") - similarity.min_matches + 1
    prefix = F.slice("lists.term", 1, prefix_length).alias("prefix")
    return sorted_lists.filter(prefix_length > 0).select("doc_id", "collisions", prefix)


class _PostingListMerge:
    """Finds near-duplicate edges, tracking only posting lists that span multiple components."""

    def __init__(self, members: DataFrame, similarity: Similarity) -> None:
        self._members = members
        self._similarity = similarity
        self._components = members.selectExpr(
            "doc_id AS node", "doc_id AS component"
        ).limit(0)
        self._reopen(
            members.selectExpr("*", "explode(prefix) AS term", "doc_id AS component")
        )

    def run(self) -> DataFrame:
        """Return the `component` of every `node` that is connected to a node with a smaller id."""
        prev_open_pairs = math.inf
        while True:
            self._merge(self._hub_links())
            self._retire_hubs()
            if not self._is_crowded() or 2 * self._open_pairs > prev_open_pairs:
                break
            prev_open_pairs = self._open_pairs
        if self._is_crowded():
            self._drop_unreachable()
        if self._open_pairs:
            self._merge(self._remaining_links())
        return self._components

    def _is_crowded(self) -> bool:
        return self._open_pairs > CHEAP_PAIRS_PER_POSTING * self._open_postings

    def _reopen(self, postings: DataFrame) -> None:
        """Keep lists spanning multiple components and pick each hub by highest collision count."""
        postings = postings.select(
            "term", "doc_id", "component", "n_shingles", "collisions"
        )
        hub_sort_key = struct(-col("collisions"), "n_shingles", "doc_id", "component")
        list_stats = postings.groupBy("term").agg(
            count("*").alias("length"),
            F.min("n_shingles").alias("smallest"),
            F.min(hub_sort_key)["doc_id"].alias("hub"),
            F.min(hub_sort_key)["component"].alias("hub_component"),
            (F.min("component") < F.max("component")).alias("is_open"),
        )
        open_lists = stored(list_stats.filter("is_open"), "open-lists")
        self._postings = stored(postings.join(open_lists, "term"), "open-postings")
        self._open_postings, self._open_pairs = self._postings.selectExpr(
            "count(*)",
            "coalesce(sum(double(length)) FILTER (WHERE component != hub_component), 0)",
        ).first()

    def _retire_hubs(self) -> None:
        """Remove each fully compared hub from its posting list and refresh the component ids."""
        merged = self._components.toDF("doc_id", "merged")
        postings = self._postings.filter("doc_id != hub").join(merged, "doc_id", "left")
        self._reopen(postings.withColumn("component", coalesce("merged", "doc_id")))

    def _drop_unreachable(self) -> None:
        """Prune documents that share too few shingles with all other components combined.

        This removes documents that share little besides boilerplate from long posting lists.
        """
        candidates = self._postings.select("doc_id", "component").distinct()
        sets = stored(
            self._similarity.shingles(self._members.join(candidates, "doc_id")), "sets"
        )
        shingles = sets.select(
            "doc_id", "component", explode("shingles").alias("shingle")
        )
        is_shared = (F.min("component") < F.max("component")).alias("crosses")
        shared = stored(
            shingles.groupBy("shingle").agg(is_shared).filter("crosses"), "crossing"
        )
        shared_counts = shingles.join(shared, "shingle").groupBy("doc_id").count()
        min_union_size = expr("n_shingles - count + greatest(count, smallest)")
        can_match = 100 * col("count") >= self._similarity.min_percent * min_union_size
        self._reopen(self._postings.join(shared_counts, "doc_id").filter(can_match))

    def _hub_links(self) -> DataFrame:
        """Return member-to-hub edges that pass the signature filter and exact verification."""
        candidates = self._postings.filter("component != hub_component")
        pairs = candidates.selectExpr("doc_id AS node", "hub AS peer").distinct()
        for side in ("node", "peer"):
            details = self._members.select("doc_id", "signature", "text")
            pairs = pairs.join(
                details.toDF(side, f"{side}_signature", f"{side}_text"), side
            )
        match_flags = zip_with("node_signature", "peer_signature", lambda a, b: a == b)
        n_matches = size(array_remove(match_flags, False))
        return self._similarity.confirm(
            pairs.filter(n_matches >= self._similarity.min_matches)
        )

    def _remaining_links(self) -> DataFrame:
        """Compare members outside their hub's component with that hub's lists, tile by tile."""
        members = self._postings.selectExpr(
            "hub",
            "doc_id",
            "component",
            "n_shingles",
            "component != hub_component AS outside",
        ).distinct()
        n_values = col("n_shingles") + self._similarity.coordinates
        tile_fraction = least(n_values / TILE_SIDE_VALUES, lit(1))
        grids = members.groupBy("hub").agg(
            ceil(F.sum(when(col("outside"), tile_fraction))).alias("rows"),
            ceil(F.sum(tile_fraction)).alias("columns"),
        )
        # Replicate each member across one column of its hub's grid (build side). Members outside
        # the hub's component are also replicated across one row (probe side).
        tile_assignments = """inline(concat(
            transform(sequence(0, rows - 1), n -> named_struct(
                'probing', false, 'row', n, 'column', pmod(xxhash64(doc_id), columns))),
            transform(if(outside, sequence(0, columns - 1), array()), n -> named_struct(
                'probing', true, 'row', pmod(xxhash64(doc_id), rows), 'column', n))))"""
        tiled = (
            members.join(stored(grids, "tile-grids"), "hub")
            .join(self._members, "doc_id")
            .selectExpr("hub", "component", "signature", "text", tile_assignments)
        )
        return self._similarity.link_tiles(tiled.groupBy("hub", "row", "column"))

    def _merge(self, edges: DataFrame) -> None:
        edges = stored(edges, "links").union(self._components)
        if n_partitions := math.ceil(edges.count() / LINKS_PER_TASK):
            self._components = connected_components(edges.coalesce(n_partitions))
