"""Test that lake tables overwrite only the targeted data and recover from interrupted writes."""

import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from ratelake import workspace
from ratelake.schemas import BIGINT, DATE, STRING, columns
from ratelake.sources.catalog import register_table
from ratelake.sources.lake_table import (
    CSV,
    CSV_WITH_BOM,
    PARQUET,
    LakeTable,
    IncompleteWriteError,
)
from tests.support import assert_rows, day, list_data_files, stop_while_publishing

SCHEMA = columns(source=STRING, day=DATE, n=BIGINT)
STORED_ROWS = [("a", day(0), 1), ("b", day(0), 2), ("a", day(1), 3), ("a", day(2), 4)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture(params=[PARQUET, CSV_WITH_BOM], ids=["parquet", "csv"])
def table(spark, tmp_path, rows, request):
    table = LakeTable(
        spark, str(tmp_path / "table"), SCHEMA, "day", ["source"], request.param
    )
    table.append(rows(*STORED_ROWS))
    return table


def add_ten(stored):
    return stored.withColumn("n", stored.n + 10)


def test_missing_table_reads_as_empty_dataframe(spark, tmp_path):
    df = LakeTable(spark, str(tmp_path / "none"), SCHEMA, "day").read()
    assert (df.schema, df.count()) == (SCHEMA, 0)


def test_replace_overwrites_only_specified_partitions(table, rows):
    files_before = list_data_files(table.folder(str(day(2))))
    table.replace(rows(("c", day(0), 9)), [str(day(0)), str(day(1)), str(day(7))])
    assert_rows(table.read(), [("c", day(0), 9), ("a", day(2), 4)])
    assert list_data_files(table.folder(str(day(2)))) == files_before


def test_refresh_rewrites_only_changed_partitions(table, rows):
    days = [str(day(n)) for n in range(5)]
    files_before = list_data_files(table.folder(str(day(0))))
    expected = [
        STORED_ROWS[1],
        STORED_ROWS[0],
        STORED_ROWS[2],
        STORED_ROWS[2],
        (None, day(3), None),
    ]
    table.refresh(rows(*expected), days)
    assert_rows(table.read(), expected)
    assert list_data_files(table.folder(str(day(0)))) == files_before


def test_interrupted_refresh_completes_on_rerun(table, rows):
    updates_df = rows(("c", day(0), 9))
    days = [str(day(0))]
    with stop_while_publishing():
        table.refresh(updates_df, days)
    table.refresh(updates_df, days)
    assert_rows(table.read(), [("c", day(0), 9), *STORED_ROWS[2:]])


def test_replace_groups_preserves_other_groups(table, rows):
    groups = rows(("a", day(0), 0), ("a", day(1), 0), ("a", day(5), 0)).drop("n")
    table.replace_groups(rows(("a", day(0), 7), ("a", day(5), 8)), groups)
    assert_rows(
        table.read(),
        [("a", day(0), 7), STORED_ROWS[1], STORED_ROWS[3], ("a", day(5), 8)],
    )


def test_append_new_treats_nulls_as_equal(table, rows):
    for _ in range(2):
        table.append_new(rows(("a", day(0), 9), (None, day(0), 5)), ["source"])
    assert_rows(table.read(), [*STORED_ROWS, (None, day(0), 5)])


def test_update_is_idempotent_per_batch_id(table):
    for batch_id in ("first", "first", "second"):
        table.update([str(day(1))], add_ten, once=batch_id)
    assert_rows(table.read([str(day(1))]), [("a", day(1), 23)])


def test_interrupted_update_is_applied_exactly_once(table):
    with stop_while_publishing():
        table.update([str(day(0)), str(day(1))], add_ten, once="batch")
    assert_rows(table.read().select("n"), [(11,), (12,), (13,), (4,)])
    table.update([str(day(0)), str(day(1))], add_ten, once="batch")
    assert_rows(table.read().select("n"), [(11,), (12,), (13,), (4,)])


def test_recovery_requires_no_external_state(table, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(
        workspace, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    with stop_while_publishing():
        table.update([str(day(0))], add_ten)
    table.append(rows(("z", day(3), 5)))
    assert not (tmp_path / "shared").exists() and not table.interrupted()
    assert_rows(table.read().select("n"), [(11,), (12,), (3,), (4,), (5,)])


def test_reading_incomplete_partition_raises_until_rewritten(table, rows):
    with stop_while_publishing():
        table.replace(rows(("c", day(0), 9)), [str(day(0))])
    table.replace(rows(STORED_ROWS[2]), [str(day(1))])
    with pytest.raises(IncompleteWriteError, match=str(day(0))):
        table.read()
    assert_rows(table.read([str(day(1))]), [STORED_ROWS[2]])
    table.replace(rows(("c", day(0), 9)), [str(day(0))])
    assert_rows(table.read(), [("c", day(0), 9), *STORED_ROWS[2:]])


def test_exchange_rewrites_only_changed_partitions(table, rows):
    files_before = list_data_files(table.folder(str(day(1))))
    table.exchange(
        table.read().filter("source = 'a'"), rows((None, day(0), 7), STORED_ROWS[2])
    )
    assert_rows(table.read(), [(None, day(0), 7), *STORED_ROWS[1:3]])
    assert list_data_files(table.folder(str(day(1)))) == files_before


@pytest.mark.parametrize("file_format", [CSV, CSV_WITH_BOM], ids=["plain", "bom"])
def test_csv_tables_round_trip_arbitrary_strings(spark, tmp_path, rows, file_format):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("a,\"'\r\n\t \\#\0é⭐", k=rng.randrange(5)))
        for _ in range(1500)
    ]
    texts += [None, "null", "source", "x" * 10**6]
    expected = [(text, day(0), n) for n, text in enumerate(texts)]
    table = LakeTable(spark, str(tmp_path), SCHEMA, "day", file_format=file_format)
    table.append(rows(*expected))
    assert_rows(table.read(), expected)
    for path in list_data_files(table.path):
        assert path.read_bytes().startswith(
            f"{file_format.header_prefix}source,n\n".encode()
        )


def test_register_table_adds_partitions_and_rejects_conflicting_location(
    spark, tmp_path, rows, name
):
    table = LakeTable(spark, str(tmp_path / "it's here"), SCHEMA, "day")
    table.append(rows(*STORED_ROWS[:3]))
    register_table(table, name)
    table.append(rows(STORED_ROWS[3]))
    assert spark.table(str(name)).count() == 3
    for _ in range(2):
        register_table(table, name, [str(day(2))])
        assert_rows(spark.table(str(name)), table.read())
    with pytest.raises(ValueError, match="already exists"):
        register_table(replace(table, path=str(tmp_path / "elsewhere")), name)


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_success(spark):
    with workspace.scratch_folder(spark, "test") as scratch_dir:
        assert workspace.materialize(spark.range(3), scratch_dir).count() == 3
    assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch_dir).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
