"""Test that sliced and salted operators match naive implementations for any slice boundaries."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from ratelake.operators import asof, balance, quantiles, sequences
from ratelake.operators.components import connected_components
from ratelake.operators.latest import dedup_latest
from ratelake.operators.slices import Slices
from ratelake.operators.smoothing import exponential_smoothing
from ratelake.plans.conversions import cross_rates_to_peso
from ratelake.queries.currencies_sql import CROSS_RATES_TO_PESO
from ratelake.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, timestamp_at, day

SCHEMA = "key string, time timestamp, value double"


@pytest.fixture(scope="module")
def histories():
    """Return time-ordered rows for a hot key, a sparse key and a single-row key."""
    rng = random.Random(1)
    hours_by_key = {
        "hot": range(400),
        "sparse": sorted(rng.sample(range(400), 9)),
        "single": [200],
    }
    return {
        key: [
            (key, timestamp_at(hour), rng.choice([1.0, 1.0, 1.0, 1.0, 2.5, 40.0]))
            for hour in hours
        ]
        for key, hours in hours_by_key.items()
    }


@pytest.fixture(scope="module")
def events(spark, histories):
    rows = list(itertools.chain(*histories.values()))
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(params=[[], [200], range(-3, 403, 3), range(400)], ids=str)
def slices(request):
    return Slices(
        unix_micros("time"),
        tuple(timestamp_at(h).timestamp() * 1e6 for h in request.param),
    )


def test_slices_balance_hot_key_despite_timestamp_outliers(spark):
    df = spark.range(16_000).selectExpr(
        "timestamp_seconds(if(id = 0, -6e10, id * id)) AS time"
    )
    slices = Slices.of_times(df, "time")
    sizes = dict(df.groupBy(slices.index).count().collect())
    assert sorted(sizes) == list(range(slices.count))
    assert max(sizes.values()) <= 1.6 * 16_000 / slices.count


def test_secondary_sort_key_splits_skewed_value_across_slices(spark):
    df = spark.range(16_000).selectExpr("if(id % 3 = 0, 500, id % 1000) AS value", "id")
    slices = Slices.of_values(df, col("value"), col("id"))
    slice_indices = [
        row[0] for row in df.orderBy("value", "id").select(slices.index).collect()
    ]
    assert slice_indices == sorted(slice_indices)
    assert (
        max(map(slice_indices.count, range(slices.count)))
        <= 2.2 * 16_000 / slices.count
    )


def test_empty_input_has_one_slice(events):
    assert Slices.of_times(events.limit(0), "time").count == 1


def test_with_previous(events, histories, slices):
    expected = [
        (*row, previous and previous[1:])
        for history in histories.values()
        for previous, row in zip([None, *history], history)
    ]
    result = sequences.with_previous(
        events, ["key"], ["time"], ["time", "value"], slices
    )
    assert_rows(result, expected)


def test_with_running_total(events, histories, slices):
    expected = [
        (*row, sum(other[2] for other in history), running_total)
        for history in histories.values()
        for row, running_total in zip(
            history, itertools.accumulate(row[2] for row in history)
        )
    ]
    result = sequences.with_running_total(
        events, ["key"], ["time"], col("value"), slices
    )
    assert_rows(result, expected)


def test_constant_runs(events, histories, slices):
    runs = [
        list(run)
        for history in histories.values()
        for _, run in itertools.groupby(history, key=lambda row: row[2])
    ]
    expected = [(run[0][0], run[0][2], run[0][1], run[-1][1], len(run)) for run in runs]
    assert_rows(
        sequences.constant_runs(events, ["key"], "time", ["value"], slices), expected
    )


@pytest.mark.parametrize("weight", [0.2, 0.001])
def test_smoothing_preserves_state_across_slices_and_batches(
    events, histories, slices, settings, weight
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    expected = []
    for history in histories.values():
        level = None
        for row in history:
            prev_level = level
            level = (
                row[2]
                if prev_level is None
                else weight * row[2] + (1 - weight) * prev_level
            )
            expected.append((*row, level, prev_level))
    assert_rows(
        exponential_smoothing(events, ["key"], "time", "value", weight, slices),
        expected,
    )


def test_asof_join(spark, events, histories, slices):
    probes = [
        (key, timestamp_at(hour))
        for key in [*histories, "other"]
        for hour in range(-5, 420, 5)
    ]

    def get_latest_asof(key, time):
        return max(
            (row[1:] for row in histories.get(key, []) if row[1] <= time), default=None
        )

    left_df = spark.createDataFrame(probes, "key string, time timestamp")
    events_with_ties = events.union(events.withColumn("value", lit(0.0)))
    result = asof.asof_join(left_df, events_with_ties, "key", "time", ["value"], slices)
    assert_rows(result, [(*probe, get_latest_asof(*probe)) for probe in probes])


def test_asof_join_splits_identical_timestamps_across_slices(spark, events, histories):
    left_df = spark.range(300).select(
        "id", lit("hot").alias("key"), lit(timestamp_at(7)).alias("time")
    )
    slices = Slices.of_values(left_df, unix_micros("time"), F.hash("id"))
    assert left_df.select(slices.index).distinct().count() == slices.count
    result = asof.asof_join(left_df, events, "key", "time", ["value"], slices)
    assert_rows(result.select("latest.*"), [histories["hot"][7][1:]] * 300)


def test_daily_asof_join_has_unbounded_lookback(spark):
    left_df = spark.createDataFrame(
        [("a", day(n)) for n in (-901, 0, 1, 9)], "key string, day date"
    )
    right_df = spark.createDataFrame(
        [("a", day(n)) for n in (-900, 1, 12)], "key string, seen date"
    )
    result = asof.daily_asof_join(
        left_df, right_df, "key", "day", "seen", lit(day(9)), "day"
    )
    expected = {-901: None, 0: day(-900), 1: day(1), 9: day(1)}
    assert_rows(
        result,
        [("a", day(offset), last_seen) for offset, last_seen in expected.items()],
    )


@pytest.mark.parametrize("cuts", [(), (10.0,), tuple(map(float, range(20)))])
def test_exact_quantiles(spark, cuts):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(40) / 2 for _ in range(size)]
        for size in (1, 2, 3, 4, 7, 300)
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "key int, value double")
    slices = Slices(col("value"), cuts)
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "most": 1.0}
    assert_rows(
        quantiles.exact_quantiles(df, ["key"], "value", probabilities, slices),
        [
            (key, *np.quantile(group, [*probabilities.values()]).tolist())
            for key, group in groups.items()
        ],
    )
    medians = [(key, statistics.median_low(values)) for key, values in groups.items()]
    assert_rows(
        quantiles.lower_medians(df, ["key"], "value", "median", slices), medians
    )
    assert_rows(df.groupBy("key").agg(quantiles.lower_median("value")), medians)


def test_merge_spans_combines_nested_and_adjacent_spans(spark):
    spans = [
        ("a", timestamp_at(start), timestamp_at(end), 1)
        for start, end in [(0, 50), (1, 2), (51, 52), (54, 54)]
    ]
    df = spark.createDataFrame(
        spans, "k string, started_at timestamp, ended_at timestamp, n int"
    )
    merged = sequences.merge_spans(
        df, ["k"], max_gap_micros=3_600_000_000, counts=["n"]
    )
    assert_rows(
        merged,
        [
            ("a", timestamp_at(0), timestamp_at(52), 3),
            ("a", timestamp_at(54), timestamp_at(54), 1),
        ],
    )


def test_dedup_latest_keeps_keys_with_all_null_sort_columns(spark):
    df = spark.createDataFrame(
        [("a", None, 9.0), ("a", timestamp_at(0), 1.0), ("b", None, None)], SCHEMA
    )
    result = dedup_latest(df, ["key"], ["time", "value"], rows_seen=count("*"))
    assert_rows(result, [("a", timestamp_at(0), 1.0, 2), ("b", None, None, 1)])


def test_salted_aggregates_and_joins(events, histories):
    expected = [
        (*row, len(history)) for history in histories.values() for row in history
    ]
    assert_rows(
        balance.with_group_aggregates(events, ["key"], "time", n=(F.sum, lit(1))),
        expected,
    )
    counts_df = events.groupBy("key").count()
    assert_rows(balance.summary_join(events, counts_df, ["key"], "time"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("max_broadcast_rows", [0, 100], ids=["spread", "broadcast"])
def test_lookup_join_matches_standard_join(
    spark, events, monkeypatch, how, max_broadcast_rows
):
    monkeypatch.setattr(balance, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("absent", 3), (None, 4)], ["key", "n"]
    )
    df = events.replace("single", None)
    joined = balance.lookup_join(df, lookup, ["key"], "time", how)
    assert_rows(joined, df.join(lookup, "key", how))


@pytest.mark.parametrize(("size", "is_broadcast"), [(0, True), (5, True), (6, False)])
def test_only_small_lookups_are_broadcast(
    spark, capsys, monkeypatch, size, is_broadcast
):
    monkeypatch.setattr(balance, "MAX_BROADCAST_ROWS", 5)
    lookup = balance.broadcast_if_small(spark.range(size))
    lookup.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert lookup.count() == size


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    path_nodes = random.Random(4).sample(range(-50, 150), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2**62, leaf) for leaf in range(500, 600)),
        (999, 999),
    ]
    result = connected_components(spark.createDataFrame(edges, "node long, peer long"))
    star_component = [(node, 500) for node in [*range(501, 600), 2**62]]
    assert_rows(result, [(node, -50) for node in range(-49, 150)] + star_component)


def test_connected_components_of_empty_graph(spark):
    assert connected_components(
        spark.createDataFrame([], "node long, peer long")
    ).isEmpty()


def test_cross_rates_match_sql_for_large_currency_graphs(spark, awkward_dir):
    result = cross_rates_to_peso(
        read_table(spark, awkward_dir, "pair_quotes"), max_links_in_row=8
    )
    assert_matches_sql(result, awkward_dir, CROSS_RATES_TO_PESO)
