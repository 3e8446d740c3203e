"""DuckDB reference SQL that computes the fact-table queries' expected results from input tables."""

from ratelake.queries.common_sql import (
    ALL_FACTS,
    BUSINESS_HASH,
    CURRENT_FACTS,
    GOLD,
    TYPED_SILVER,
    dedup_sql,
    dedup_by_recency_sql,
)

_KEY = "date, entity_id, product_id"
_LOAD_KEY = f"dt, {_KEY}"

BACKFILL_FACT_RATES = ALL_FACTS

BUILD_FACT_RATES = (
    f"{ALL_FACTS} WHERE snapshot_date = (SELECT max(snapshot_date) FROM typed)"
)

# Input rows for the approximate profiling queries.
VALID_SILVER = f"WITH {TYPED_SILVER} SELECT * FROM valid"

QUARANTINE_REJECTS = f"""WITH {TYPED_SILVER}
SELECT * EXCLUDE (snapshot_date) FROM checked WHERE reject_reason IS NOT NULL"""

UPSERT_CURRENT_RATES = f"""WITH {TYPED_SILVER}, {GOLD},
contenders AS (
    SELECT date, entity_id, product_id, rate, ingestion_ts, source_file, true AS is_stored
    FROM gold {dedup_by_recency_sql(_KEY)}
    UNION ALL
    SELECT date, entity_id, product_id, rate, ingestion_ts, source_file, false FROM valid),
winners AS (
    SELECT *, max(rate) FILTER (is_stored) OVER (PARTITION BY date, entity_id, product_id)
                  AS previous_rate
    FROM contenders
    {dedup_sql(_KEY, "ingestion_ts", "source_file", "rate", "is_stored")})
SELECT date, entity_id, product_id, rate, ingestion_ts, source_file,
       CASE WHEN is_stored THEN 'kept' WHEN previous_rate IS NULL THEN 'inserted'
            WHEN rate = previous_rate THEN 'confirmed' ELSE 'updated' END AS action,
       previous_rate
FROM winners"""

COMPACT_GOLD = f"""WITH {GOLD}
SELECT *, count(*) OVER (PARTITION BY {_LOAD_KEY}) - 1 AS removed FROM gold
{dedup_sql(_LOAD_KEY, "ingestion_ts", "source_file", "rate", "business_hash")}"""

REGISTER_GOLD_PARTITIONS = """
SELECT dt, count(*) AS records, count(DISTINCT entity_id) AS entities,
       min(date) AS first_date, max(date) AS last_date
FROM gold_rates GROUP BY dt"""

CURRENT_RATES = f"""WITH {GOLD}
SELECT date, entity_id, product_id, rate, ingestion_ts, source_file, dt,
       min(dt) OVER fact AS first_dt, count(*) OVER fact AS loads,
       count(DISTINCT rate) OVER fact AS versions
FROM gold WINDOW fact AS (PARTITION BY date, entity_id, product_id)
{dedup_sql(_KEY, "ingestion_ts", "source_file", "rate", "dt")}"""

SILVER_QUALITY_REPORT = f"""WITH {TYPED_SILVER}
SELECT source, snapshot_date, count(*) AS records,
       count(*) FILTER (reject_reason = 'NULL_date') AS null_date,
       count(*) FILTER (reject_reason = 'NULL_entity_id') AS null_entity,
       count(*) FILTER (reject_reason = 'NULL_product_id') AS null_product,
       count(*) FILTER (reject_reason = 'NULL_rate') AS null_rate,
       count(*) FILTER (reject_reason = 'rate_out_of_range') AS out_of_range,
       count(DISTINCT (date, entity_id, product_id)) FILTER (reject_reason IS NULL) AS kept,
       count(*) FILTER (reject_reason IS NULL) - kept AS superseded,
       count(*) FILTER (ingestion_ts::DATE > snapshot_date) AS late
FROM checked GROUP BY source, snapshot_date"""

AUDIT_BUSINESS_HASH = f"""
WITH hashed AS (SELECT *, {BUSINESS_HASH} AS expected_hash FROM gold_rates)
SELECT dt, date, entity_id, product_id, rate, business_hash, expected_hash, count(*) AS copies
FROM hashed WHERE business_hash != expected_hash GROUP BY ALL"""

RECONCILE_SILVER_GOLD = f"""WITH {TYPED_SILVER},
staged AS (SELECT {_LOAD_KEY}, rate AS silver_rate FROM valid {dedup_by_recency_sql(_LOAD_KEY)}),
loaded AS (SELECT {_LOAD_KEY}, rate AS gold_rate FROM gold_rates {dedup_by_recency_sql(_LOAD_KEY)})
SELECT {_LOAD_KEY}, silver_rate, gold_rate,
       CASE WHEN gold_rate IS NULL THEN 'missing_in_gold'
            WHEN silver_rate IS NULL THEN 'missing_in_silver' ELSE 'rate_differs' END AS finding
FROM staged FULL JOIN loaded USING ({_LOAD_KEY})
WHERE silver_rate IS DISTINCT FROM gold_rate
  AND dt IN (SELECT dt FROM typed INTERSECT SELECT dt FROM gold_rates)"""

SOURCE_FRESHNESS = f"""WITH {TYPED_SILVER}
SELECT i.source, i.entity_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       ((SELECT max(snapshot_date) FROM typed) - max(snapshot_date))::INT AS days_behind,
       count(DISTINCT snapshot_date) AS days_delivered,
       CASE WHEN max(snapshot_date) = (SELECT max(snapshot_date) FROM typed) THEN 'fresh'
            WHEN max(snapshot_date) IS NOT NULL THEN 'stale'
            WHEN i.source IN (SELECT source FROM typed) THEN 'invalid' ELSE 'silent' END AS state
FROM institutions i LEFT JOIN valid v ON v.source = i.source
WHERE i.entity_id IS NOT NULL GROUP BY i.source, i.entity_id"""

COVERAGE_GAPS = f"""WITH {CURRENT_FACTS},
steps AS (
    SELECT *, lag(date) OVER (PARTITION BY entity_id, product_id ORDER BY date) AS earlier
    FROM facts)
SELECT entity_id, product_id, earlier + 1 AS gap_start, date - 1 AS gap_end,
       (date - earlier - 1)::INT AS days_missing
FROM steps LEFT JOIN product_rules USING (product_id)
WHERE date - earlier > if(layout = 'series_api', 7, 1)"""

RATE_OUTLIERS = f"""WITH {CURRENT_FACTS},
centred AS (
    SELECT *, quantile_disc(rate, 0.5) OVER series AS median_rate FROM facts
    WINDOW series AS (PARTITION BY entity_id, product_id) QUALIFY count(*) OVER series >= 5),
scaled AS (
    SELECT *, quantile_disc(abs(rate - median_rate), 0.5) OVER (PARTITION BY entity_id, product_id)
                  AS mad
    FROM centred)
SELECT *, abs(rate - median_rate) / (1.4826 * greatest(mad, 0.1)) AS score
FROM scaled WHERE score > 3.5"""
