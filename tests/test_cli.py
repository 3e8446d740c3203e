"""End-to-end CLI tests, from landing files to registered tables."""

import gzip
from pathlib import Path

import pytest

from ratelake.cli import COMMANDS, main
from tests import markup
from tests.support import assert_rows, make_bank_quote, make_bronze_file, write_tables


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"ratelake {command}" in capsys.readouterr().out


def test_loads_landing_csv_files_into_fact_table(
    spark, lake, name, awkward_dir, tmp_path, capsys
):
    bronze_file = make_bronze_file(1, "alfa", "Cuenta", "7 días")
    (tmp_path / "in" / bronze_file["path"]).parent.mkdir(parents=True)
    (tmp_path / "in" / bronze_file["path"]).write_text(bronze_file["content"])
    main(
        [
            "clean",
            "--data",
            awkward_dir,
            "--lake",
            lake.root,
            "--landing",
            f"{tmp_path}/in",
        ]
    )
    target_args = ["--gold-path", lake.gold_path, "--database", name.database]
    common_args = ["--silver-path", lake.silver.path, *target_args]
    main(["backfill", *common_args])
    main(["reload", *common_args, "--progress", f"{tmp_path}/progress"])
    main(["build-gold", *common_args, "--run-day", "2025-06-01", "--mode", "append"])
    main(["compact", *target_args, "--days", "2025-06-01"])
    main(["marts", "--lake", lake.root, "--days", "2025-06-01"])
    main(["marts", "--lake", lake.root])
    assert "Removed 2 rows" in capsys.readouterr().out
    assert_rows(
        spark.table(str(name)).select("product_id", "rate"), [(1, 8.5), (5, 8.5)]
    )
    assert spark.read.parquet(f"{lake.root}/rate_history").count() == 2


def test_scrapes_landing_pages_into_bronze(lake, awkward_dir, tmp_path):
    pages_dir = tmp_path / "in/html/par/2025-06-01"
    pages_dir.mkdir(parents=True)
    (pages_dir / "a.html.gz").write_bytes(
        gzip.compress(markup.pair_button("1USD=18MXN").encode())
    )
    main(
        [
            "scrape",
            "--data",
            awkward_dir,
            "--lake",
            lake.root,
            "--landing",
            f"{tmp_path}/in",
        ]
    )
    quotes_df = lake.bronze_feed("pair_quotes").read()
    assert_rows(quotes_df.select("source", "exchange_rate"), [("par", 18.0)])


def test_conform_quotes_processes_scraped_captures(lake, awkward_dir):
    common_args = ["--data", awkward_dir, "--lake", lake.root]
    main(["scrape-captures", *common_args])
    main(["conform-quotes", *common_args, "--scraped", "--days", "2025-06-02"])
    (rejected_count,) = lake.rejected_quotes.read().selectExpr("sum(copies)").first()
    assert (
        rejected_count == lake.bronze_feed("card_quotes").read(["2025-06-02"]).count()
    )


def test_loads_official_rates_for_date_range(lake, awkward_dir):
    date_range_args = ["--start", "2025-05-31", "--end", "2025-05-31"]
    main(
        [
            "load-series",
            "fx_month",
            "--data",
            awkward_dir,
            "--lake",
            lake.root,
            *date_range_args,
        ]
    )
    loaded_dates_df = lake.bronze_feed("fx_month").read().select("fecha").distinct()
    assert_rows(loaded_dates_df, [("31/05/2025",), ("31/5/2025",)])


def test_publishes_and_fetches_single_date_partition(
    spark, lake, awkward_dir, tmp_path
):
    main(
        ["publish", "--data", awkward_dir, "--lake", lake.root, "--days", "2025-06-01"]
    )
    main(
        [
            "fetch",
            "central",
            "2025-06-01",
            "--lake",
            lake.root,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert (
        lake.published_files.partitions() == lake.silver.partitions() == ["2025-06-01"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").first().path.startswith("central/cetes/")
    )


def test_build_fx_gold_registers_single_date_partition_idempotently(
    spark, lake, name, awkward_dir
):
    common_args = [
        "--data",
        awkward_dir,
        "--lake",
        lake.root,
        "--database",
        name.database,
    ]
    for _ in range(2):
        main(["build-fx-gold", *common_args, "--days", "2025-06-01"])
    facts_df = spark.table(f"{name.database}.fact_fx_rates")
    assert 0 < facts_df.count() == facts_df.dropDuplicates(["business_hash"]).count()
    assert lake.fx_facts.partitions() == ["2025-06-01"]
    reasons_df = lake.fx_rejects.read().select("reject_reason").distinct()
    assert_rows(reasons_df, [("NULL_rate",), ("rate_out_of_range",)])


def test_stream_processes_one_micro_batch_per_file_and_terminates(
    spark, lake, tmp_path
):
    for hours in (0, 48, 24):
        data_dir = write_tables(tmp_path / "data", bank_quotes=[make_bank_quote(hours)])
    main(
        [
            "stream",
            "sessions",
            "--data",
            data_dir,
            "--lake",
            lake.root,
            "--max-files",
            "1",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{lake.root}/live/sessions").select("quotes"), [(3,)]
    )
    assert Path(lake.root, "checkpoints/sessions/commits/2").exists()


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "source_freshness",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").filter("source = 'roto'").first().state
        == "invalid"
    )


def test_inventory_lists_directory(spark, tmp_path, capsys):
    (tmp_path / "alfa_20250601_120000.csv").write_text("producto")
    main(["inventory", str(tmp_path)])
    assert "stamped" in capsys.readouterr().out
