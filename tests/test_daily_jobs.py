"""Test the output and idempotency of the daily, publish and restate jobs."""

from collections import defaultdict
from datetime import UTC, datetime

import pytest

from ratelake.cli import main
from ratelake.jobs import daily, publish
from ratelake.jobs.clean import clean_bill_files, clean_yield_files
from ratelake.jobs.raw_to_gold import run_gold_stage
from ratelake.jobs.restate import restate_facts
from ratelake.plans.facts import LOAD_KEY
from ratelake.plans.quality import audit_business_hash
from ratelake.queries import ingestion, ingestion_sql
from ratelake.sources.lake import gold_table, rejects_table
from ratelake.sources.tables import read_tables
from tests import awkward_tables, markup
from tests.brute_force import bronze, pages
from tests.brute_force.values import group_rows
from tests.support import (
    assert_rows,
    make_bronze_file,
    list_data_files,
    day,
    make_df,
    load_rows,
    make_page,
    run_sql,
    stop_while_publishing,
    write_tables,
)

LOOKUP_TABLES = ("institutions", "product_rules")


def compute_expected_results(data_dir: str) -> dict[tuple, set]:
    """Return the row identifiers expected from a full load of data_dir, keyed by (job, day)."""
    snapshots = load_rows(data_dir, "page_snapshots")
    results = defaultdict(set)
    rows_by_job = {
        "scrape_quote_cards": pages.visit_rows(load_rows(data_dir, "capture_frames")),
        "load_bill_series": run_sql(data_dir, ingestion_sql.LOAD_BILL_SERIES),
        "load_fx_series_daily": run_sql(data_dir, ingestion_sql.LOAD_FX_SERIES_DAILY),
    }
    for layout in set(pages.LAYOUT_PARSERS).difference(bronze.YIELD_LAYOUTS):
        rows_by_job[f"scrape_{layout}"] = pages.extract_all_rows(snapshots, layout)
    for job, rows in rows_by_job.items():
        for row in rows:
            results[job, str(row["fetched_at"].date())].add(repr(row))
    for layout in bronze.YIELD_LAYOUTS:
        for row in pages.extract_latest_rows(snapshots, layout):
            results[f"scrape_{layout}", str(row["snapshot_date"])].add(repr(row))
    for row in bronze.BronzeTables(data_dir).facts_from_raw():
        fact_key = row["business_hash"], row["ingestion_ts"], row["source_file"]
        results["run_raw_to_gold", row["dt"]].add(fact_key)
    return results


def test_daily_increment_reports_row_count_changes(spark, sample_dir, tmp_path):
    cutoff = datetime(2025, 9, 14, 9, tzinfo=UTC)

    def load_before_cutoff(table, key_col, ts_col):
        documents = group_rows(load_rows(sample_dir, table), key_col)
        return [
            r
            for rows in documents
            if max(row[ts_col] for row in rows) < cutoff
            for r in rows
        ]

    baseline_dir = write_tables(
        tmp_path,
        page_snapshots=load_before_cutoff("page_snapshots", "doc_id", "modified_at"),
        capture_frames=load_before_cutoff("capture_frames", "capture_id", "fetched_at"),
        series_payloads=load_before_cutoff(
            "series_payloads", "payload_id", "fetched_at"
        ),
        bronze_files=[],
        **{table: load_rows(sample_dir, table) for table in LOOKUP_TABLES},
    )
    old = compute_expected_results(baseline_dir)
    new = compute_expected_results(sample_dir)
    expected = [
        (
            *key,
            *map(len, (old[key], new[key], new[key] - old[key], old[key] - new[key])),
        )
        for key in old.keys() | new.keys()
    ]
    report = ingestion.run_daily_increment(spark, sample_dir, cutoff)
    assert_rows(report.withColumn("day", report.day.cast("string")), expected)
    assert any(removed for *_, removed in expected)


def test_daily_runs_process_each_document_exactly_once(spark, lake, name, tmp_path):
    def run_daily(*new_pages):
        write_tables(tmp_path, page_snapshots=new_pages)
        return daily.run_increment(str(tmp_path), lake, name)

    def make_term_page(doc_id, rate, **overrides):
        return make_page(doc_id, markup.term_row("90 días", f"{rate}%"), **overrides)

    lookups = {table: getattr(awkward_tables, table)() for table in LOOKUP_TABLES}
    write_tables(tmp_path, capture_frames=[], series_payloads=[], **lookups)
    assert (
        run_daily(make_term_page(2, 5), make_term_page(30, 6, snapshot_date=day(1)))
        == 2
    )
    first_day_files = {
        path for path in list_data_files(lake.root) if str(day(0)) in path.parent.name
    }
    with stop_while_publishing(after=1):
        run_daily(
            make_term_page(1, 9),
            make_page(31, "<p>En mantenimiento", snapshot_date=day(1)),
        )
    assert run_daily() == 2
    assert_rows(spark.table(str(name)).select("dt", "rate"), [(str(day(0)), 5.0)])
    all_files = list_data_files(lake.root)
    assert first_day_files < all_files
    main(
        [
            "daily",
            "--data",
            str(tmp_path),
            "--lake",
            lake.root,
            "--database",
            name.database,
        ]
    )
    assert list_data_files(lake.root) == all_files


def test_published_files_match_reference_implementation(spark, data_dir, tmp_path):
    rendered = ingestion.render_bronze_files(spark, data_dir).toArrow().to_pylist()
    latest_files = [
        max(versions, key=lambda file: (file["modified_at"], file["file_id"]))
        for versions in group_rows(rendered, "path")
    ]
    lookups = {table: load_rows(data_dir, table) for table in LOOKUP_TABLES}
    tables = bronze.BronzeTables(
        write_tables(tmp_path, bronze_files=latest_files, **lookups)
    )
    silver_by_path = {
        rows[0]["path"]: (
            "silver/{source}/{snapshot_date}/fact_rates_staging.parquet".format(
                **rows[0]
            ),
            *([row[column] for row in rows] for column in ("product__id", "rate")),
        )
        for rows in group_rows(
            tables.silver((*bronze.YIELD_LAYOUTS, "series_api")), "path"
        )
    }
    expected = [
        (
            file["path"],
            file["source"],
            len(file["content"].encode()),
            len(bronze.records(file)),
        )
        + silver_by_path.get(file["path"], (None,) * 3)
        for file in latest_files
    ]
    assert_rows(ingestion.publish_source_files(spark, data_dir).drop("day"), expected)


def test_publish_and_fetch_are_scoped_to_source_and_day(
    spark, lake, awkward_dir, capsys
):
    def publish_bronze(*files):
        files_df = make_df(spark, "bronze_files", files).selectExpr(
            "*", "date(split(path, '/')[1]) day"
        )
        publish.publish_files(
            files_df, *read_tables(spark, awkward_dir, *LOOKUP_TABLES), lake
        )

    latest_file = make_bronze_file(4, "alfa", "90")
    next_day_file = make_bronze_file(3, "alfa", "7") | {
        "path": "alfa/2025-06-02/data.csv"
    }
    publish_bronze(latest_file, make_bronze_file(2, "cobre", "90"), next_day_file)
    files_before = list_data_files(lake.published_files.path)
    publish_bronze(latest_file, make_bronze_file(1, "alfa", "Cuenta"))
    assert list_data_files(lake.published_files.path) == files_before

    fetched = publish.fetch_source_day(lake, "alfa", str(day(0)))
    assert_rows(fetched.drop("day"), [latest_file])
    assert_rows(publish.fetch_file(lake, latest_file["path"]), fetched)
    assert_rows(
        publish.fetch_silver(lake, "cobre", str(day(0))).select("product__id"), [(23,)]
    )
    fetched.explain("formatted")
    assert "EqualTo(source,alfa)" in capsys.readouterr().out
    assert all(f"day={day(0)}" in path for path in fetched.inputFiles())
    with pytest.raises(FileNotFoundError, match="cobre on 2025-06-02"):
        publish.fetch_source_day(lake, "cobre", str(day(1)))


def test_restate_corrects_yields_idempotently_and_preserves_bills(
    spark, lake, name, data_dir
):
    def select_with_string_keys(df, *columns):
        return df.select(
            *(df[key_col].cast("string") for key_col in LOAD_KEY), *columns
        )

    tables = read_tables(spark, data_dir, "bronze_files", *LOOKUP_TABLES)
    for clean in clean_yield_files, clean_bill_files:
        clean(*tables, lake)
    run_gold_stage(lake, name)
    gold = gold_table(spark, lake.gold_path)
    rejects = rejects_table(spark, lake.gold_path)
    bills = gold.read().filter("product_id >= 26").collect()
    reject_count = rejects.read().count()

    old, new = (
        bronze.BronzeTables(data_dir, strict).yield_facts() for strict in (False, True)
    )
    expected = []
    for key in old.keys() | new.keys():
        versions = old.get(key, {}), new.get(key, {})
        values = [
            version.get(column)
            for column in ("rate", "producto")
            for version in versions
        ]
        if values[0] != values[1]:
            action = (
                "corrected"
                if all(versions)
                else "withdrawn" if versions[0] else "added"
            )
            expected.append((*key, action, *values))
    report = restate_facts(*tables, lake)
    assert expected
    assert_rows(
        select_with_string_keys(report, *report.columns[len(LOAD_KEY) :]), expected
    )
    assert_rows(
        select_with_string_keys(
            gold.read().filter("product_id < 26"), "rate", "source_file"
        ),
        [(*key, row["rate"], row["source_file"]) for key, row in new.items()],
    )
    assert_rows(gold.read().filter("product_id >= 26"), bills)
    assert (
        audit_business_hash(gold.read()).isEmpty()
        and rejects.read().count() > reject_count
    )
    files_before = list_data_files(lake.gold_path), list_data_files(lake.silver.path)
    main(
        [
            "restate",
            "--data",
            data_dir,
            "--lake",
            lake.root,
            "--database",
            name.database,
        ]
    )
    assert (
        list_data_files(lake.gold_path),
        list_data_files(lake.silver.path),
    ) == files_before
    assert spark.read.parquet(f"{lake.root}/reports/restated_facts").count() == len(
        expected
    )

    restated_rows = gold.read().collect()
    run_gold_stage(lake, name)
    assert_rows(gold.read(), restated_rows)
