"""Test building, reloading, compacting and merging the fact table."""

import math

import pytest

from ratelake.jobs import gold, maintenance, marts
from ratelake.plans.facts import (
    LOAD_KEY,
    RateBounds,
    build_facts,
    filter_rejected_rates,
    filter_valid_rates,
)
from ratelake.schemas import GOLD_RATES
from ratelake.sources.lake import gold_table, rejects_table
from ratelake.sources.tables import read_table, read_tables, table_path
from tests.support import (
    assert_rows,
    timestamp_at,
    list_data_files,
    day,
    make_df,
    make_silver_row,
    stop_while_publishing,
    write_tables,
)

SINGLE_DAY_ROWS = [
    make_silver_row(rate=8.0),
    make_silver_row(rate=8.5, ingestion_ts="2025-06-01T02:00:00"),
    make_silver_row(rate=200.0, ingestion_ts="2025-06-01T03:00:00"),
    make_silver_row(rate=9.0, ingestion_ts=None),
    make_silver_row(entity__id=3, rate=15.0, ingestion_ts="junk"),
    make_silver_row(entity__id=1, date="2025-05-29", rate=7.1),
    make_silver_row(date="junk", entity__id=None),
    make_silver_row(entity__id=None),
    make_silver_row(product__id=None),
    make_silver_row(rate=None),
    make_silver_row(rate=math.nan),
]


@pytest.fixture
def silver_path(tmp_path):
    data_dir = write_tables(
        tmp_path, silver_rates=[*SINGLE_DAY_ROWS, make_silver_row(1)]
    )
    return table_path(data_dir, "silver_rates")


@pytest.fixture
def loaded(spark, lake, awkward_dir):
    """Return a fact table containing duplicates from append-mode reruns."""
    table = gold_table(spark, lake.gold_path)
    table.append(read_table(spark, awkward_dir, "gold_rates"))
    return table


def test_build_gold_day_writes_facts_and_rejects_and_registers_table(
    spark, silver_path, lake, name
):
    facts = gold.build_gold_day(spark, silver_path, lake.gold_path, name, day(0))
    assert facts.dtypes == [
        (field.name, field.dataType.simpleString()) for field in GOLD_RATES
    ]
    assert_rows(
        facts.select("date", "entity_id", "rate", "ingestion_ts"),
        [
            (day(0), 2, 8.5, timestamp_at(2)),
            (day(0), 3, 15.0, None),
            (day(-3), 1, 7.1, timestamp_at(1)),
        ],
    )
    reject_counts = (
        rejects_table(spark, lake.gold_path).read().groupBy("reject_reason").count()
    )
    null_counts = [
        (f"NULL_{column}", 1) for column in ("date", "entity_id", "product_id", "rate")
    ]
    assert_rows(reject_counts, [*null_counts, ("rate_out_of_range", 2)])
    assert spark.catalog.getTable(str(name)).tableType == "EXTERNAL"


def test_rerun_overwrites_partition_unless_in_append_mode(
    spark, silver_path, lake, name
):
    counts = [
        gold.build_gold_day(
            spark, silver_path, lake.gold_path, name, day(offset), mode
        ).count()
        for offset, mode in [
            (1, "replace"),
            (0, "replace"),
            (0, "append"),
            (0, "replace"),
        ]
    ]
    assert counts == [1, 3, 6, 3]
    assert spark.table(str(name)).count() == 4


def test_build_gold_day_raises_on_missing_silver_data(spark, silver_path, lake, name):
    with pytest.raises(FileNotFoundError, match="2025-06-09"):
        gold.build_gold_day(spark, silver_path, lake.gold_path, name, day(8))


def test_build_gold_day_reads_legacy_per_source_directories(
    spark, tmp_path, lake, name
):
    for source, entity_id, id_type in [("alfa", 2, "bigint"), ("central", 1, "double")]:
        df = make_df(spark, "silver_rates", [make_silver_row(entity__id=entity_id)])
        legacy_df = df.withColumn("product__id", df.product__id.cast(id_type))
        legacy_df.drop("source", "snapshot_date").write.parquet(
            f"{tmp_path}/old/{source}/{day(0)}"
        )
    facts = gold.build_gold_day(
        spark, f"{tmp_path}/old", lake.gold_path, name, day(0), legacy_silver=True
    )
    assert_rows(facts.select("entity_id", "product_id"), [(2, 1), (1, 1)])


def test_backfill_removes_stale_facts_and_rejects(spark, lake, name):
    initial = [make_silver_row(0), make_silver_row(1, rate=0.0), make_silver_row(2)]
    corrected = [make_silver_row(0, rate=0.0), make_silver_row(1)]
    for rows in (initial, corrected):
        facts = gold.backfill_gold(
            make_df(spark, "silver_rates", rows), lake.gold_path, name
        )
    assert_rows(facts.select("dt"), [("2025-06-02",), ("2025-06-03",)])
    assert_rows(
        rejects_table(spark, lake.gold_path).read().select("dt"), [("2025-06-01",)]
    )
    assert gold.write_quarantine(
        make_df(spark, "silver_rates", initial[:1]), lake.gold_path
    ).isEmpty()


@pytest.mark.parametrize("bounds", [RateBounds(0, 200), RateBounds(7.1, 15)])
def test_every_row_is_either_valid_or_rejected(spark, awkward_dir, bounds):
    silver = read_table(spark, awkward_dir, "silver_rates")
    valid = filter_valid_rates(silver, bounds)
    rejected = filter_rejected_rates(silver, bounds)
    combined = valid.unionByName(rejected, allowMissingColumns=True)
    assert_rows(combined.selectExpr("source", "raw_date AS date", "rate"), silver)


def test_facts_do_not_depend_on_duplicates_or_partitioning(spark, awkward_dir):
    silver = read_table(spark, awkward_dir, "silver_rates")
    assert_rows(build_facts(silver.union(silver).repartition(7)), build_facts(silver))


def test_reload_resumes_from_checkpoint_after_crash(
    spark, loaded, awkward_dir, tmp_path, name
):
    silver, initial_gold = read_tables(spark, awkward_dir, "silver_rates", "gold_rates")
    checkpoint = str(tmp_path / "progress")
    with stop_while_publishing(after=1):
        maintenance.reload_gold(silver, loaded, checkpoint, name, days_per_step=2)
    committed_files = list_data_files(loaded.folder(str(day(0))))

    assert maintenance.reload_gold(silver, loaded, checkpoint, name, max_days=1) == [
        str(day(2))
    ]
    assert len(maintenance.reload_gold(silver, loaded, checkpoint, name)) == 3
    assert maintenance.reload_gold(silver, loaded, checkpoint, name) == []
    assert list_data_files(loaded.folder(str(day(0)))) == committed_files
    expected = initial_gold.filter(initial_gold.dt < str(day(0))).union(
        build_facts(silver)
    )
    assert_rows(spark.table(str(name)), expected)


def test_compaction_recovers_from_crash_and_is_idempotent(spark, loaded, awkward_dir):
    keys = read_table(spark, awkward_dir, "gold_rates").select(*LOAD_KEY)
    with stop_while_publishing():
        maintenance.compact(loaded)
    maintenance.compact(loaded)
    assert_rows(keys.distinct(), loaded.read())
    files_before = list_data_files(loaded.path)
    assert maintenance.compact(loaded).filter("removed > 0").isEmpty()
    assert list_data_files(loaded.path) == files_before


def test_history_keeps_all_facts_after_interrupted_compaction(loaded, tmp_path):
    expected = marts.write_rate_history(
        loaded.read(), str(tmp_path / "before")
    ).collect()
    with stop_while_publishing():
        maintenance.compact(loaded)
    assert_rows(
        marts.write_rate_history(loaded.read(), str(tmp_path / "after")), expected
    )


def test_repeated_upsert_writes_no_data_files(spark, awkward_dir, tmp_path):
    silver, facts = read_tables(spark, awkward_dir, "silver_rates", "gold_rates")
    target = marts.current_rates_table(spark, str(tmp_path))
    marts.seed_current_rates(facts, target)
    merged = marts.upsert_rates(silver, target)
    assert_rows(target.read(), merged)
    files_before = list_data_files(target.path)
    assert_rows(
        marts.upsert_rates(silver, target).select("action").distinct(), [("kept",)]
    )
    assert list_data_files(target.path) == files_before


def test_history_table_is_fully_overwritten(spark, awkward_dir, tmp_path):
    facts = read_table(spark, awkward_dir, "gold_rates")
    assert (
        marts.write_rate_history(facts, str(tmp_path))
        .filter("valid_to IS NOT NULL")
        .count()
        > 0
    )
    assert (
        marts.write_rate_history(facts.filter("entity_id = 63"), str(tmp_path)).count()
        == 5
    )
