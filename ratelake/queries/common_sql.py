"""Shared fragments of the DuckDB reference SQL that the tests compare query results against.

The SQL favours readability over scalability and shares no code with the Spark implementation.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or null if invalid."""
    value = f"TRY_CAST({trim_sql(expr)} AS DOUBLE)"
    pattern = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
    is_number = (
        f"regexp_full_match({trim_sql(expr)}, '{pattern}') AND isfinite({value})"
    )
    return f"if({is_number}, {value}, NULL)"


def parse_date_sql(
    expr: str, pattern: str = r"\d{4}-\d\d-\d\d", date_format: str = "%Y-%m-%d"
) -> str:
    """Build SQL that parses a string as a date in the years 1 to 9999, or null if invalid."""
    parsed = f"try_strptime({expr}, '{date_format}')::DATE"
    return f"if(regexp_full_match({expr}, '{pattern}') AND year({parsed}) >= 1, {parsed}, NULL)"


def dedup_sql(keys: str, *order_by: str) -> str:
    """Build a QUALIFY clause keeping the first row per key by `order_by` descending, nulls last."""
    order_clause = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    return (
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_clause}) = 1"
    )


def dedup_by_recency_sql(keys: str) -> str:
    """Build a QUALIFY clause keeping the most recently ingested row per key."""
    return dedup_sql(keys, "ingestion_ts", "source_file", "rate")


TYPED_SILVER = rf"""typed AS (
    SELECT source, snapshot_date, snapshot_date::VARCHAR AS dt, s.date AS raw_date,
           {parse_date_sql("s.date")} AS date, entity__id AS entity_id, product__id AS product_id, rate,
           if(regexp_full_match(s.ingestion_ts,
                                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
                  AND s.ingestion_ts >= '0001',
              TRY_CAST(s.ingestion_ts AS TIMESTAMP), NULL) AS ingestion_ts,
           source_file
    FROM silver_rates s),
checked AS (
    SELECT *, CASE WHEN date IS NULL THEN 'NULL_date'
                   WHEN entity_id IS NULL THEN 'NULL_entity_id'
                   WHEN product_id IS NULL THEN 'NULL_product_id'
                   WHEN rate IS NULL THEN 'NULL_rate'
                   WHEN isnan(rate) OR rate <= 0 OR rate >= 200 THEN 'rate_out_of_range'
              END AS reject_reason
    FROM typed),
valid AS (SELECT * FROM checked WHERE reject_reason IS NULL)"""

GOLD = """gold AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingestion_ts)) AS ingestion_ts) FROM gold_rates)"""

CURRENT_FACTS = f"""facts AS (
    SELECT date, entity_id, product_id, rate FROM gold_rates
    {dedup_by_recency_sql("date, entity_id, product_id")})"""

DEPOSITS = f"""{CURRENT_FACTS},
deposits AS (
    SELECT facts.*, term_days FROM facts JOIN product_rules USING (product_id)
    WHERE layout != 'series_api')"""

_DIGITS = "ltrim(replace(split_part(rate::VARCHAR, 'e', 1), '.', ''), '0')"
RATE_TEXT = f"""if(
    rate >= 0.001,
    rate::VARCHAR,
    left({_DIGITS}, 1) || '.' || coalesce(nullif(substr({_DIGITS}, 2), ''), '0')
        || 'E' || split_part(printf('%.14e', rate), 'e', 2)::INT)"""
BUSINESS_HASH = f"sha256(concat_ws('||', date, entity_id, product_id, {RATE_TEXT}))"

ALL_FACTS = f"""WITH {TYPED_SILVER},
winners AS (SELECT * FROM valid {dedup_by_recency_sql("dt, date, entity_id, product_id")})
SELECT date, entity_id, product_id, rate, ingestion_ts, source_file,
       {BUSINESS_HASH} AS business_hash, dt
FROM winners"""

BANKS = """banks AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM bank_quotes)"""

USABLE_QUOTES = f"""{BANKS},
usable AS (
    SELECT source, currency, fetched_at, fetched_at::DATE AS day, compra, venta
    FROM banks JOIN currency_labels ON label = lower({trim_sql("divisa")})
    WHERE isfinite(compra) AND isfinite(venta) AND compra > 0 AND compra <= venta)"""

POSITIVE_PAIRS = """positive AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM pair_quotes
    WHERE exchange_rate > 0),
pairs AS (SELECT *, fetched_at::DATE AS day FROM positive WHERE base_currency != quote_currency)"""

FX_CURRENCIES = """currencies(serie_id, currency) AS (
    VALUES ('SF43718', 'USD'), ('SF46410', 'EUR'), ('SF46407', 'GBP'), ('SF46406', 'JPY'))"""

_PAYLOAD_JSON_SCHEMA = """{"bmx": {"series": [
    {"idSerie": "VARCHAR", "titulo": "VARCHAR", "datos": [{"fecha": "VARCHAR", "dato": "VARCHAR"}]}
]}}"""
_OBSERVATION_DATE = parse_date_sql("item.fecha", r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")
OBSERVATIONS = f"""answers AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           from_json(if(json_valid(body), body, NULL), '{_PAYLOAD_JSON_SCHEMA}').bmx.series AS series
    FROM series_payloads),
each_series AS (
    SELECT *, unnest(series) AS one, generate_subscripts(series, 1) AS series_no FROM answers),
each_item AS (
    SELECT *, unnest(one.datos) AS item, generate_subscripts(one.datos, 1) AS item_no
    FROM each_series),
observations AS (
    SELECT payload_id, run_id, source, feed, serie_id, fetched_at, source_url, series_no,
           (row_number() OVER (PARTITION BY payload_id ORDER BY series_no, item_no) - 1)::INT
               AS row_seq,
           one.idSerie AS body_serie_id, one.titulo AS titulo, item.fecha AS fecha,
           {_OBSERVATION_DATE} AS date, {parse_decimal_sql("item.dato")} AS value
    FROM each_item)"""
