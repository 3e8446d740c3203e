"""DuckDB reference SQL for the ingestion queries, run against the input tables.

Queries that parse HTML or CSV have no reference SQL; they are tested against plain Python.
"""

from ratelake.queries.common_sql import (
    FX_CURRENCIES,
    OBSERVATIONS,
    dedup_sql,
    parse_date_sql,
)

LOAD_BILL_SERIES = f"""WITH {OBSERVATIONS}
SELECT payload_id, row_seq, source, body_serie_id AS serie_id, titulo, fecha, value AS tasa,
       fetched_at, source_url
FROM observations WHERE feed = 'cetes'"""

_FX_ROWS = f"""WITH {OBSERVATIONS}, {FX_CURRENCIES}
SELECT payload_id, row_seq, run_id, source, currency AS divisa, fecha, value AS valor, fetched_at,
       source_url
FROM observations JOIN currencies USING (serie_id) WHERE series_no = 1"""

LOAD_FX_SERIES_DAILY = (
    f"{_FX_ROWS} AND feed = 'fx_daily' AND date = fetched_at::DATE - 1"
)

LOAD_FX_SERIES_MONTH_TO_DATE = f"""{_FX_ROWS} AND feed = 'fx_month'
  AND date BETWEEN date_trunc('month', fetched_at)::DATE AND fetched_at::DATE
  AND run_id IN (
      SELECT run_id FROM answers JOIN currencies USING (serie_id) WHERE feed = 'fx_month'
      GROUP BY run_id
      HAVING count(DISTINCT currency) = 4 AND min(coalesce(len(series[1].datos), 0)) > 0)"""

PAYLOAD_STATUS = f"""WITH {OBSERVATIONS},
counted AS (
    SELECT payload_id, count(*) AS found FROM observations
    WHERE feed = 'cetes' OR series_no = 1 GROUP BY payload_id),
outcomes AS (
    SELECT *, CASE WHEN coalesce(body, '') = '' THEN 'no_input'
                   WHEN NOT json_valid(body) THEN 'bad_json'
                   WHEN coalesce(len(series), 0) = 0 THEN 'no_container'
                   WHEN found IS NULL THEN 'no_rows' ELSE 'ok' END AS reason
    FROM answers LEFT JOIN counted USING (payload_id))
SELECT payload_id, run_id, source, feed,
       CASE reason WHEN 'ok' THEN 200 WHEN 'bad_json' THEN 500 ELSE 404 END AS status,
       reason, coalesce(found, 0) AS observations,
       CASE count(found) OVER run WHEN count(*) OVER run THEN 'complete'
                                  WHEN 0 THEN 'failed' ELSE 'partial' END AS run_state
FROM outcomes WINDOW run AS (PARTITION BY run_id)"""

_PUBLISHED = f"""{OBSERVATIONS},
published AS (
    SELECT source, body_serie_id AS serie_id, date, value, payload_id, fetched_at, row_seq
    FROM observations WHERE body_serie_id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL)"""

LATEST_OBSERVATION = f"""WITH {_PUBLISHED}
SELECT * EXCLUDE (row_seq) FROM published WHERE date <= DATE '2025-09-10'
{dedup_sql("source, serie_id", "date", "fetched_at", "payload_id", "row_seq")}"""

SERIES_REVISIONS = f"""WITH {_PUBLISHED}
SELECT source, serie_id, date,
       first(value ORDER BY fetched_at, payload_id, row_seq) AS initial_value,
       last(value ORDER BY fetched_at, payload_id, row_seq) AS final_value,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT value) AS versions, count(DISTINCT payload_id) AS payloads
FROM published GROUP BY source, serie_id, date HAVING versions > 1"""

MIRROR_DISAGREEMENTS = f"""WITH {_PUBLISHED},
held AS (
    SELECT * FROM published
    {dedup_sql("source, serie_id, date", "fetched_at", "payload_id", "row_seq")}),
backed AS (SELECT *, count(*) OVER (PARTITION BY serie_id, date, value) AS backers FROM held)
SELECT source, serie_id, date, value, fetched_at,
       first(value) OVER ballot AS consensus, first(backers) OVER ballot AS agreeing,
       count(*) OVER (PARTITION BY serie_id, date) AS sources
FROM backed
WINDOW ballot AS (PARTITION BY serie_id, date ORDER BY backers DESC, fetched_at DESC, value DESC)
QUALIFY value != consensus"""

ARCHIVE_SNAPSHOTS = """WITH items AS (
    SELECT 'page' AS kind, doc_id AS item_id, source, snapshot_date,
           make_timestamp(epoch_us(fetched_at)) AS fetched_at, body
    FROM page_snapshots
    UNION ALL
    SELECT 'frame', frame_id, source, NULL, make_timestamp(epoch_us(fetched_at)), body
    FROM capture_frames)
SELECT kind, item_id, source, coalesce(snapshot_date, fetched_at::DATE) AS archive_date, fetched_at,
       strlen(body) AS n_bytes, sha256(body) AS body_sha256
FROM items"""

FILTER_RATE_RESPONSES = """
SELECT frame_id, capture_id, source, url, content_type,
       row_number() OVER (PARTITION BY capture_id ORDER BY ordinal, frame_id)::INT AS try_order,
       length(body) AS n_chars
FROM capture_frames
WHERE tier = 2 AND regexp_matches(lower(url), 'divisa|tipo|cambio|exchange|rates|fx')
  AND NOT contains(lower(coalesce(content_type, '')), 'application/json')
  AND contains(lower(body), '<html')"""

_STAMPED_DAY = parse_date_sql("left(stamped, 8)", r"\d{8}", "%Y%m%d")
_OBJECTS = rf"""patterns AS (
    SELECT * REPLACE (make_timestamp(epoch_us(modified_at)) AS modified_at),
           string_split(path, '/') AS pieces,
           regexp_extract(path, '\d{{4}}-\d\d-\d\d') AS dashed,
           regexp_extract(path, '\d{{8}}_\d{{6}}') AS stamped
    FROM lake_objects),
listed AS (
    SELECT *, CASE pieces[1] WHEN 'html' THEN 'raw' WHEN 'silver' THEN 'silver' ELSE 'bronze' END
                  AS layer,
           if(pieces[1] IN ('html', 'silver'), pieces[2], pieces[1]) AS source,
           CASE WHEN dashed != '' THEN 'dashed' WHEN stamped != '' THEN 'stamped' END AS date_style,
           if(dashed != '', {parse_date_sql("dashed")}, {_STAMPED_DAY}) AS snapshot_date
    FROM patterns)"""

SNAPSHOT_INVENTORY = f"""WITH {_OBJECTS}
SELECT path, layer, source, size, modified_at, snapshot_date, date_style,
       (modified_at::DATE - snapshot_date)::INT AS lag_days
FROM listed"""

LATEST_SNAPSHOT = f"""WITH {_OBJECTS}
SELECT prefix, path, snapshot_date, size, modified_at,
       count(*) OVER (PARTITION BY prefix) AS objects
FROM listed
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY modified_at DESC, path) = 1
    AND snapshot_date IS NOT NULL"""

LAKE_BACKLOG = f"""WITH {_OBJECTS}
SELECT source, snapshot_date,
       max(modified_at) FILTER (layer = 'raw') AS raw_at,
       max(modified_at) FILTER (layer = 'bronze') AS bronze_at,
       max(modified_at) FILTER (layer = 'silver') AS silver_at,
       CASE WHEN raw_at IS NOT NULL AND (bronze_at IS NULL OR bronze_at < raw_at)
                THEN 'needs_scrape'
            WHEN bronze_at IS NOT NULL AND (silver_at IS NULL OR silver_at < bronze_at)
                THEN 'needs_clean'
            WHEN raw_at IS NULL THEN 'orphan' ELSE 'done' END AS state
FROM listed JOIN institutions USING (source)
WHERE size > 0 AND layout IN ('column_chart', 'yield_cards', 'term_rows')
  AND date_style = 'dashed' AND snapshot_date IS NOT NULL
  AND (layer != 'bronze' OR ends_with(path, '/data.csv'))
GROUP BY source, snapshot_date"""
