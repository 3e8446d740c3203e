"""Helpers for building small test tables and comparing results regardless of row order."""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ratelake.schemas import INPUT_TABLES
from ratelake.sources.lake_table import LakeTable


def day(offset: int = 0) -> date:
    """Return the date `offset` days after 2025-06-01."""
    return date(2025, 6, 1) + timedelta(days=offset)


def timestamp_at(hours: float = 0) -> datetime:
    """Return the timestamp `hours` hours after midnight UTC on 2025-06-01."""
    return datetime(2025, 6, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_silver_row(offset: int = 0, **changes: object) -> dict:
    """Build a valid silver row with `day(offset)` as both its snapshot date and record date."""
    return {
        "source": "alfa",
        "snapshot_date": day(offset),
        "date": str(day(offset)),
        "entity__id": 2,
        "product__id": 1,
        "rate": 8.0,
        "ingestion_ts": f"{day(offset)}T01:00:00",
        "source_file": "a.csv",
        **changes,
    }


def make_page(page_id: int, body: str | None, **changes: object) -> dict:
    """Build a page row for 2025-06-01, modified and fetched `page_id` hours after midnight."""
    return {
        "doc_id": page_id,
        "source": "cobre",
        "layout": "term_rows",
        "path": f"html/cobre/2025-06-01/{page_id}.html",
        "snapshot_date": day(0),
        "modified_at": timestamp_at(page_id),
        "fetched_at": timestamp_at(page_id),
        "source_url": "https://a.example",
        "body": body,
        **changes,
    }


def make_bronze_file(file_id: int, source: str, *products: str) -> dict:
    """Build a bronze yield file row for 2025-06-01, modified `file_id` hours after midnight."""
    records = "".join(f"{product},8.5,2025-06-01T01:00:00\n" for product in products)
    return {
        "file_id": file_id,
        "source": source,
        "path": f"{source}/2025-06-01/data.csv",
        "modified_at": timestamp_at(file_id),
        "content": f"producto,tasa_anual_fija,fetched_at\n{records}",
    }


def make_bank_quote(hours: float, **changes: object) -> dict:
    """Build a valid USD bank quote."""
    metadata = {
        "source": "tabla",
        "fetched_at": timestamp_at(hours),
        "source_url": "https://a.example",
    }
    return {**metadata, "divisa": "USD", "compra": 17.0, "venta": 20.0, **changes}


def pair_quote(
    hours: float,
    rate: float,
    base: str = "USD",
    quote: str = "MXN",
    source: str = "par",
) -> dict:
    """Build a mid-market quote for a currency pair."""
    metadata = {
        "source": source,
        "fetched_at": timestamp_at(hours),
        "source_url": "https://a.example",
    }
    return {
        **metadata,
        "base_currency": base,
        "quote_currency": quote,
        "exchange_rate": rate,
    }


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table]))


def make_df(spark: SparkSession, table: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), INPUT_TABLES[table])


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each named input table in a data directory."""
    for table, rows in tables.items():
        table_dir = folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def load_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def list_data_files(folder: str) -> set[Path]:
    """List the Spark part files under a directory. Each write produces new file names."""
    return set(Path(folder).rglob("part-*"))


@contextmanager
def stop_while_publishing(after: int = 0) -> Iterator[None]:
    """Allow `after` overwrites, then fail between deleting the old rows and writing the new ones."""
    original_overwrite = LakeTable._overwrite
    call_counter = itertools.count()

    def overwrite_with_failure(
        table: LakeTable, df: DataFrame, existing_partitions: Sequence[str]
    ) -> None:
        if next(call_counter) < after:
            return original_overwrite(table, df, existing_partitions)
        original_overwrite(table, df.limit(0), existing_partitions[:1])
        raise OSError("stopped by the test")

    with patch.object(LakeTable, "_overwrite", overwrite_with_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the input tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        result = connection.sql(sql)
        columns = list(result.columns)
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names and rows match a DuckDB query result, which must be non-empty."""
    expected = run_sql(data_dir, sql)
    assert expected, "the data does not exercise this query"
    assert actual.columns == list(expected[0])
    assert_rows(actual, expected)


def assert_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence | Mapping]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    if isinstance(expected, DataFrame):
        expected = expected.select(*actual.columns).collect()
    columns = actual.columns
    expected_values = (
        [row[name] for name in columns] if isinstance(row, Mapping) else row
        for row in expected
    )
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_row_sort_key)
        for rows in (actual.collect(), expected_values)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{columns}\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [f"{value:.7e}" for value in row if isinstance(value, float)]


def _is_close(found: object, sought: object) -> bool:
    if isinstance(found, tuple) and isinstance(sought, tuple):
        return len(found) == len(sought) and all(map(_is_close, found, sought))
    if isinstance(found, float) and isinstance(sought, float):
        both_nan = math.isnan(found) and math.isnan(sought)
        return both_nan or math.isclose(found, sought, rel_tol=1e-9, abs_tol=1e-9)
    return found == sought
