"""Paths, schemas and storage formats of the tables in each lake layer."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratelake.operators.days import filter_by_dates
from ratelake.schemas import (
    BANK_QUOTES,
    BIGINT,
    BRONZE_FILES,
    DATE,
    DOUBLE,
    FX_FACTS,
    FX_REJECTS,
    GOLD_RATES,
    INT,
    REJECTS,
    SILVER,
    STRING,
    TIMESTAMP,
    columns,
)
from ratelake.sources.lake_table import CSV, CSV_WITH_BOM, ZSTD_PARQUET, LakeTable
from ratelake.workspace import materialize

BRONZE_YIELDS = columns(
    producto=STRING,
    tasa_anual_fija=STRING,
    fetched_at=TIMESTAMP,
    source_url=STRING,
    source=STRING,
    layout=STRING,
    doc_id=BIGINT,
    path=STRING,
    row_seq=INT,
    snapshot_date=DATE,
)

_PROVENANCE_FIELDS = {"fetched_at": TIMESTAMP, "source_url": STRING, "source": STRING}
_PRICE_FIELDS = {"divisa": STRING, "compra": DOUBLE, "venta": DOUBLE}
_FX_SERIES = columns(
    divisa=STRING,
    fecha=STRING,
    valor=DOUBLE,
    **_PROVENANCE_FIELDS,
    run_id=BIGINT,
    payload_id=BIGINT,
    row_seq=INT,
)

# Append-only bronze feeds. Each is partitioned by `fetch_date`, the date of `fetched_at`.
BRONZE_FEEDS = {
    "board_quotes": columns(
        **_PRICE_FIELDS, **_PROVENANCE_FIELDS, doc_id=BIGINT, row_seq=INT
    ),
    "card_quotes": columns(
        **_PRICE_FIELDS,
        **_PROVENANCE_FIELDS,
        capture_id=BIGINT,
        frame_id=BIGINT,
        tier=INT,
        row_seq=INT,
    ),
    "pair_quotes": columns(
        base_currency=STRING,
        quote_currency=STRING,
        exchange_rate=DOUBLE,
        **_PROVENANCE_FIELDS,
        doc_id=BIGINT,
    ),
    "cetes": columns(
        serie_id=STRING,
        titulo=STRING,
        fecha=STRING,
        tasa=DOUBLE,
        **_PROVENANCE_FIELDS,
        payload_id=BIGINT,
        row_seq=INT,
    ),
    "fx_daily": _FX_SERIES,
    "fx_month": _FX_SERIES,
}

ARCHIVE = columns(
    kind=STRING,
    item_id=BIGINT,
    source=STRING,
    address=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
    archive_date=DATE,
)

CHECKED_QUOTES = columns(
    source=STRING,
    fetched_at=TIMESTAMP,
    **_PRICE_FIELDS,
    currency=STRING,
    verdict=STRING,
    copies=BIGINT,
    day=DATE,
)


def silver_table(spark: SparkSession, silver_path: str) -> LakeTable:
    """Return the table of unvalidated rates with entity and product ids, by snapshot date."""
    return LakeTable(spark, silver_path, SILVER, "snapshot_date", ("source", "row_seq"))


def read_silver(
    spark: SparkSession, silver_path: str, dates: Sequence[str] | None = None
) -> DataFrame:
    """Read partitioned or unpartitioned silver data, optionally filtered by snapshot date."""
    table = silver_table(spark, silver_path)
    if table.partitions():
        return table.read(dates)
    return filter_by_dates(
        spark.read.schema(SILVER).parquet(silver_path), "snapshot_date", dates
    )


def gold_table(spark: SparkSession, gold_path: str) -> LakeTable:
    """Return the fact table, partitioned by load date."""
    sort_columns = ("entity_id", "product_id")
    return LakeTable(
        spark, f"{gold_path.rstrip('/')}/fact_rates", GOLD_RATES, "dt", sort_columns
    )


def rejects_table(spark: SparkSession, gold_path: str) -> LakeTable:
    """Return the quarantine table for silver rows rejected from the fact table, by load date."""
    return LakeTable(
        spark, f"{gold_path.rstrip('/')}/rejected_rates", REJECTS, "dt", ("source",)
    )


@dataclass(frozen=True)
class Lake:
    """The catalog of tables under one root directory."""

    spark: SparkSession
    root: str

    @property
    def archive(self) -> LakeTable:
        """Every captured page and frame, compressed."""
        path = f"{self.root}/archive"
        sort_columns = ("source", "fetched_at")
        return LakeTable(
            self.spark, path, ARCHIVE, "archive_date", sort_columns, ZSTD_PARQUET
        )

    @property
    def bronze_yields(self) -> LakeTable:
        """Rows from the latest yield page per source and date, stored as CSV."""
        path = f"{self.root}/bronze/yields"
        sort_columns = ("source", "row_seq")
        return LakeTable(
            self.spark, path, BRONZE_YIELDS, "snapshot_date", sort_columns, CSV
        )

    @property
    def scraped_days(self) -> LakeTable:
        """Each (source, date) with a yield page, including failed pages with no bronze rows."""
        schema = columns(source=STRING, snapshot_date=DATE)
        return LakeTable(
            self.spark, f"{self.root}/bronze/yield_days", schema, "snapshot_date"
        )

    @property
    def published_files(self) -> LakeTable:
        """One CSV file per row, so one source and date can be fetched without parsing others."""
        schema = StructType([*BRONZE_FILES, *columns(day=DATE)])
        return LakeTable(
            self.spark, f"{self.root}/bronze/files", schema, "day", ("source", "path")
        )

    @property
    def processed(self) -> LakeTable:
        """The pages, captures and API responses processed by daily runs, by arrival date."""
        schema = columns(kind=STRING, item_id=BIGINT, layout=STRING, day=DATE)
        return LakeTable(
            self.spark, f"{self.root}/processed", schema, "day", ("kind", "item_id")
        )

    def bronze_feed(self, name: str) -> LakeTable:
        """Return a `BRONZE_FEEDS` table, stored as CSV with the BOM that spreadsheets expect."""
        schema = StructType([*BRONZE_FEEDS[name], *columns(fetch_date=DATE)])
        path = f"{self.root}/bronze/{name}"
        sort_columns = [
            column
            for column in ("source", "fetched_at", "row_seq")
            if column in schema.names
        ]
        return LakeTable(
            self.spark, path, schema, "fetch_date", sort_columns, CSV_WITH_BOM
        )

    def scraped_bank_quotes(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read all bronze bank quotes as `bank_quotes`, optionally filtered by fetch date."""
        board_quotes, card_quotes = (
            self.bronze_feed(feed).read(dates).select(*BANK_QUOTES.names)
            for feed in ("board_quotes", "card_quotes")
        )
        return board_quotes.unionByName(card_quotes)

    @property
    def silver(self) -> LakeTable:
        """Staged rates with entity and product ids, not yet validated."""
        return silver_table(self.spark, f"{self.root}/silver")

    @property
    def gold_path(self) -> str:
        """The directory that holds the fact and quarantine tables."""
        return f"{self.root}/gold"

    @property
    def fx_facts(self) -> LakeTable:
        """One exchange rate per date, source, kind and currency pair."""
        sort_columns = ("base_currency", "source")
        return LakeTable(
            self.spark,
            f"{self.gold_path}/fact_fx_rates",
            FX_FACTS,
            "date",
            sort_columns,
        )

    @property
    def fx_rejects(self) -> LakeTable:
        """Exchange rates that are missing or out of bounds, with the rejection reason."""
        path = f"{self.gold_path}/rejected_fx_rates"
        return LakeTable(self.spark, path, FX_REJECTS, "date", ("source",))

    @property
    def quotes(self) -> LakeTable:
        """Bank quotes that passed validation."""
        sort_columns = ("currency", "source")
        return LakeTable(
            self.spark, f"{self.root}/quotes", CHECKED_QUOTES, "day", sort_columns
        )

    @property
    def rejected_quotes(self) -> LakeTable:
        """Bank quotes that failed validation, with the reason in `verdict`."""
        path = f"{self.root}/rejected_quotes"
        return LakeTable(self.spark, path, CHECKED_QUOTES, "day", ("source",))

    def write_report(self, name: str, report: DataFrame) -> DataFrame:
        """Write a report to a new run directory and return the materialized DataFrame."""
        run_id = f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        return materialize(
            report.hint("rebalance"), f"{self.root}/reports/{name}/run={run_id}"
        )
