"""Explicit schemas for the input tables and staged rates. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


INSTITUTIONS = columns(
    source=STRING, entity_id=BIGINT, layout=STRING, source_url=STRING
)

PRODUCT_RULES = columns(
    product_id=BIGINT,
    layout=STRING,
    priority=INT,
    needle=STRING,
    extra_needle=STRING,
    is_default=BOOLEAN,
    term_days=INT,
)

CURRENCY_LABELS = columns(label=STRING, currency=STRING)

PAGE_SNAPSHOTS = columns(
    doc_id=BIGINT,
    source=STRING,
    layout=STRING,
    path=STRING,
    snapshot_date=DATE,
    modified_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
    source_url=STRING,
    body=STRING,
)

CAPTURE_FRAMES = columns(
    frame_id=BIGINT,
    capture_id=BIGINT,
    source=STRING,
    fetched_at=TIMESTAMP,
    source_url=STRING,
    tier=INT,
    ordinal=INT,
    url=STRING,
    content_type=STRING,
    body=STRING,
)

SERIES_PAYLOADS = columns(
    payload_id=BIGINT,
    run_id=BIGINT,
    source=STRING,
    feed=STRING,
    serie_id=STRING,
    fetched_at=TIMESTAMP,
    source_url=STRING,
    body=STRING,
)

BRONZE_FILES = columns(
    file_id=BIGINT, source=STRING, path=STRING, modified_at=TIMESTAMP, content=STRING
)

LAKE_OBJECTS = columns(path=STRING, prefix=STRING, size=BIGINT, modified_at=TIMESTAMP)

SILVER_RATES = columns(
    source=STRING,
    snapshot_date=DATE,
    date=STRING,
    entity__id=BIGINT,
    product__id=BIGINT,
    rate=DOUBLE,
    ingestion_ts=STRING,
    source_file=STRING,
)

GOLD_RATES = columns(
    date=DATE,
    entity_id=BIGINT,
    product_id=BIGINT,
    rate=DOUBLE,
    ingestion_ts=TIMESTAMP,
    source_file=STRING,
    business_hash=STRING,
    dt=STRING,
)

BANK_QUOTES = columns(
    source=STRING,
    divisa=STRING,
    compra=DOUBLE,
    venta=DOUBLE,
    fetched_at=TIMESTAMP,
    source_url=STRING,
)

PAIR_QUOTES = columns(
    source=STRING,
    base_currency=STRING,
    quote_currency=STRING,
    exchange_rate=DOUBLE,
    source_url=STRING,
    fetched_at=TIMESTAMP,
)

INPUT_TABLES = {
    "institutions": INSTITUTIONS,
    "product_rules": PRODUCT_RULES,
    "currency_labels": CURRENCY_LABELS,
    "page_snapshots": PAGE_SNAPSHOTS,
    "capture_frames": CAPTURE_FRAMES,
    "series_payloads": SERIES_PAYLOADS,
    "bronze_files": BRONZE_FILES,
    "lake_objects": LAKE_OBJECTS,
    "silver_rates": SILVER_RATES,
    "gold_rates": GOLD_RATES,
    "bank_quotes": BANK_QUOTES,
    "pair_quotes": PAIR_QUOTES,
}

# Silver schema written by the cleaning jobs. `row_seq` is null for files that lack the column.
SILVER = columns(
    source=STRING,
    snapshot_date=DATE,
    row_seq=INT,
    date=STRING,
    entity__id=BIGINT,
    product__id=BIGINT,
    rate=DOUBLE,
    ingestion_ts=STRING,
    source_file=STRING,
)

# Typed silver rows that failed validation.
REJECTS = columns(
    source=STRING,
    dt=STRING,
    raw_date=STRING,
    date=DATE,
    entity_id=BIGINT,
    product_id=BIGINT,
    rate=DOUBLE,
    ingestion_ts=TIMESTAMP,
    source_file=STRING,
    reject_reason=STRING,
)

# Common exchange rate schema for all feeds, in quote currency per unit of base currency.
FX_RATES = columns(
    date=DATE,
    source=STRING,
    kind=STRING,
    base_currency=STRING,
    quote_currency=STRING,
    rate=DOUBLE,
    fetched_at=TIMESTAMP,
)
FX_FACTS = StructType([*FX_RATES, *columns(business_hash=STRING)])
FX_REJECTS = StructType([*FX_RATES, *columns(reject_reason=STRING)])
