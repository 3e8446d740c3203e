"""Test the readers for CSV text, JSON payloads, landing zone files and mixed-schema silver data."""

import csv
import gzip
import io
import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratelake.plans.inventory import latest_snapshot, snapshot_inventory
from ratelake.plans.products import classify_product
from ratelake.queries import ingestion
from ratelake.sources import file_tree, landing
from ratelake.sources.csv_text import parse_csv_records
from ratelake.sources.legacy_silver import read_silver_days
from ratelake.sources.series_json import parse_payloads
from tests import awkward_tables, markup
from tests.brute_force import bronze, pages
from tests.support import assert_rows, day, make_df, load_rows


def test_csv_text_round_trips_any_field(spark):
    rng = random.Random(5)
    records = [
        [
            "x" + "".join(rng.choices('a,"\r\n \\é⭐', k=rng.randrange(6)))
            for _ in range(2)
        ]
        for _ in range(400)
    ]
    records += [[text[::-1] for text in record] for record in records] + [
        ['",\n' * 200_000, "z"]
    ]
    content = io.StringIO()
    csv.writer(content).writerows([["a", "b"], *records])
    files = spark.createDataFrame([(content.getvalue(),)], "content string")
    assert_rows(
        parse_csv_records(files, ["a", "b"]),
        [(n, *record) for n, record in enumerate(records)],
    )


def test_csv_columns_resolve_to_first_matching_header(spark):
    content = '\ufeff\r\n"b",a,b, c\n1,"N/A",3,4,5\n\n 2\n""\nlone\rreturn,n/a '
    files = spark.createDataFrame(
        [(content,), ("a,b",), ("",), (None,)], "content string"
    )
    expected = [
        (0, None, "1"),
        (1, None, " 2"),
        (2, None, None),
        (3, "n/a ", "lone\rreturn"),
    ]
    assert_rows(
        parse_csv_records(files, ["a", "b", "c"]), [(*row, None) for row in expected]
    )


def test_rendered_bronze_files_round_trip_extracted_rows(spark, awkward_dir):
    rendered = [
        row.asDict()
        for row in ingestion.render_bronze_files(spark, awkward_dir).collect()
    ]
    records = [record for file in rendered for record in bronze.records(file)]

    def normalize_na(value):
        return None if str(value) in bronze.STR_NA_VALUES else value

    snapshots = load_rows(awkward_dir, "page_snapshots")
    yields = [
        row
        for layout in bronze.YIELD_LAYOUTS
        for row in pages.extract_latest_rows(snapshots, layout)
    ]
    bills = ingestion.load_bill_series(spark, awkward_dir).collect()
    expected = [
        (
            f"{r['source']}/{r['snapshot_date']}/data.csv",
            r["row_seq"],
            normalize_na(r["producto"]),
            None,
        )
        for r in yields
    ] + [
        (
            f"{r.source}/cetes/{r.source}_cetes_{r.fetched_at:%Y%m%d_%H%M%S}.csv",
            r.row_seq,
        )
        + (r.titulo, r.tasa)
        for r in bills
    ]
    actual = [
        (
            r["path"],
            r["row_seq"],
            r["producto"] or r["titulo"],
            r["tasa"] and float(r["tasa"]),
        )
        for r in records
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        r["fetched_at"] == f"{r['modified_at']:%Y-%m-%dT%H:%M:%S.%f}" for r in records
    )
    assert all(
        f["content"].startswith("\ufeff") == ("cetes" in f["path"]) for f in rendered
    )
    assert len({file["file_id"] for file in rendered}) == len(rendered)


def test_parse_payloads_rejects_malformed_json(spark):
    valid = markup.series_response(("SF1", [("1/6/2025", "7.1")]))
    # Synthetic malformed payloads.
    invalid = [
        valid + "x",
        valid + "]",
        valid + valid,
        f"{valid},{valid}",
        valid.replace('"', "'"),
        " ",
    ]
    invalid += [valid[:size] for size in range(1, len(valid))]
    invalid += [valid[start:] for start in range(1, len(valid))]
    invalid += ["1,2]", valid + ',{"_end":true}] junk', valid + ',{"_end":""}]']
    invalid += ['{"a": NaN}', '{"a": [1,]}', "", None]
    without_series = ["null", "[]", f"[{valid}]", "12", "{}", '{"bmx": null}']
    bodies = [valid, f"\n{valid}\n", *without_series, *invalid]
    parsed = parse_payloads(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    assert [(row.is_json, row.series is not None) for row in parsed.collect()] == [
        *[(True, True)] * 2,
        *[(True, False)] * len(without_series),
        *[(False, False)] * len(invalid),
    ]


def test_product_rules(spark):
    expected = [
        ("column_chart", "alfa - cuenta", 1, True),
        ("column_chart", "alfa plus y platino - 270 días", 6, True),
        ("column_chart", "alfa plus y platino - 14 días", 1, False),
        ("column_chart", None, None, False),
        ("term_rows", "cuenta", None, False),
        ("series_api", "SF60633", 26, True),
        ("series_api", "SF606334", None, False),
        ("unknown", "cuenta", None, False),
    ]
    names = spark.createDataFrame(
        [row[:2] for row in expected], "layout string, name string"
    )
    rules = make_df(spark, "product_rules", awkward_tables.product_rules())
    assert_rows(classify_product(names, rules), expected)


@pytest.fixture
def landed(tmp_path):
    """Write landing files under a root whose name contains a date, a space and URL syntax."""
    root = tmp_path / "2020-01-01 a+b%20é"
    contents = {
        "html/alfa/2025-06-01/a b+c%.html": "\ufeffuno\r\ndos\n".encode(),
        "html/par/latest/deep/ñ.html.gz": gzip.compress("⭐\n".encode()),
        "html/nadie/2025-06-01/a.html": b"caf\xe9",
        "alfa/2025-06-02/data.csv": b"producto\nCuenta\n",
        "alfa/2025-06-01/data.csv": b"producto\nTarde\n",
    }
    for mtime, (path, content) in enumerate(contents.items(), 1_750_000_000):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
        os.utime(root / path, (mtime, mtime))
    return str(root)


def test_read_snapshots_returns_full_content_and_relative_paths(spark, landed):
    assert_rows(
        landing.read_snapshots(spark, landed, "*.html*").drop("modified_at"),
        [
            (
                "html/alfa/2025-06-01/a b+c%.html",
                "alfa",
                day(0),
                False,
                "\ufeffuno\r\ndos\n",
            ),
            ("html/par/latest/deep/ñ.html.gz", "par", None, True, "⭐\n"),
            ("html/nadie/2025-06-01/a.html", "nadie", day(0), False, "caf\ufffd"),
        ],
    )


@pytest.mark.parametrize("read", [landing.read_snapshots, landing.list_objects])
def test_executor_file_listing_matches_spark_listing(
    spark, tmp_path, monkeypatch, read
):
    visible = [
        "top.html",
        "a/b/c/d/deep.html",
        "_day=1/x.html",
        *(f"a/{n}.html" for n in range(60)),
    ]
    hidden = [
        "_SUCCESS",
        ".x.html",
        "_tmp/x.html",
        "a/.old/x.html",
        "a/x.html._COPYING_",
    ]
    for path in visible + hidden:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    (tmp_path / "a/empty.html").touch()
    (tmp_path / "vacant").mkdir()
    monkeypatch.setattr(file_tree, "BATCH_ENTRIES", 7)
    monkeypatch.setattr(file_tree, "BATCH_BYTES", 20)
    files_df = read(spark, str(tmp_path))
    assert not [path for path in files_df.inputFiles() if path.endswith(".html")]
    rows = sorted(files_df.collect())
    assert [row.path for row in rows] == sorted(visible)
    assert read(spark, str(tmp_path / "vacant")).isEmpty()
    monkeypatch.setattr(landing, "arrow_uri", lambda spark, root: None)
    assert sorted(read(spark, str(tmp_path)).collect()) == rows


def test_corrupt_gzip_does_not_affect_other_files(spark, tmp_path):
    # Simulate corruption with a truncated file and an uncompressed file.
    compressed = gzip.compress(b"<p>" * 99)
    for name, content in {
        "whole": compressed,
        "cut": compressed[:-9],
        "plain": b"<p>",
    }.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    sizes = landing.read_snapshots(spark, str(tmp_path)).selectExpr(
        "path", "length(body)"
    )
    assert_rows(sizes, [("whole.gz", 297), ("cut.gz", None), ("plain.gz", None)])


def test_landing_files_are_read_as_input_tables(spark, landed):
    institutions = make_df(spark, "institutions", awkward_tables.institutions())
    snapshots = landing.read_landed_pages(spark, landed, institutions).select(
        "source", "layout"
    )
    assert_rows(snapshots, [("alfa", "column_chart"), ("par", "pair_quote")])
    files = landing.read_landed_csv(spark, landed).select("source", "content")
    assert_rows(files, [("alfa", "producto\nCuenta\n"), ("alfa", "producto\nTarde\n")])


def test_builds_inventory_from_object_listing(spark, landed):
    objects = landing.list_objects(spark, landed)
    assert_rows(
        snapshot_inventory(objects).groupBy("layer").count(),
        [("raw", 3), ("bronze", 2)],
    )
    latest = latest_snapshot(objects).select("prefix", "snapshot_date", "objects")
    counts = {"alfa/": 2, "html/alfa/": 1, "html/nadie/": 1}
    assert_rows(latest, [(prefix, day(0), count) for prefix, count in counts.items()])


def test_reads_silver_files_with_mixed_id_types(spark, tmp_path):
    ids_by_folder = {
        "alfa/2025-06-01": [1, 2**60],
        "central/2025-06-01": [26.0, None, math.nan, 0.5],
    }
    for folder, ids in (ids_by_folder | {"alfa/2025-06-02": [3]}).items():
        (tmp_path / folder).mkdir(parents=True)
        pq.write_table(
            pa.table({"product__id": ids}), tmp_path / folder / "rates.parquet"
        )
    silver = read_silver_days(spark, str(tmp_path), [day(0)])
    assert_rows(
        silver.select("source", "snapshot_date", "product__id", "stored_as"),
        [("alfa", day(0), product, "bigint") for product in (1, 2**60)]
        + [
            ("central", day(0), product, "double") for product in (26, None, None, None)
        ],
    )
    assert read_silver_days(spark, str(tmp_path)).count() == 7
    with pytest.raises(FileNotFoundError, match="2025-06-03"):
        read_silver_days(spark, str(tmp_path), [day(1), day(2)])


def test_legacy_silver_scans_only_requested_day_with_native_reader(
    spark, tmp_path, capsys
):
    root = tmp_path / "a [b] {c}%20"
    for folder in ("alfa/2025-06-01", "alfa/2025-06-02"):
        (root / folder).mkdir(parents=True)
    pq.write_table(
        pa.table({"rate": [1.0, 9.0]}), root / "alfa/2025-06-01/rates.parquet"
    )
    # This file is deliberately corrupt, so the test fails if the reader opens it.
    (root / "alfa/2025-06-02/rates.parquet").write_text("no footer")
    silver = read_silver_days(spark, str(root), [day(0)]).filter("rate > 5")
    assert_rows(silver.select("source", "rate"), [("alfa", 9.0)])
    silver.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThan(rate,5.0)" in plan
        and "binaryFile" not in plan
        and "Arrow" not in plan
    )
