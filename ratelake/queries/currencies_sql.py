"""DuckDB reference SQL that computes the currency reports' expected results from input tables."""

from ratelake.queries.common_sql import (
    BANKS,
    FX_CURRENCIES,
    OBSERVATIONS,
    POSITIVE_PAIRS,
    RATE_TEXT,
    USABLE_QUOTES,
    dedup_sql,
    trim_sql,
)
from ratelake.queries.ingestion_sql import (
    LOAD_FX_SERIES_DAILY,
    LOAD_FX_SERIES_MONTH_TO_DATE,
)

_CLOSING = f"""{USABLE_QUOTES},
closing AS (
    SELECT * FROM usable
    {dedup_sql("source, currency, day", "fetched_at", "compra", "venta")})"""

_VISITS = f"""{USABLE_QUOTES},
visited AS (
    SELECT * FROM usable {dedup_sql("source, currency, fetched_at", "compra", "venta")})"""

_LINK = "source, day, least(base_currency, quote_currency), greatest(base_currency, quote_currency)"
_CONVERSIONS = f"""{POSITIVE_PAIRS},
links AS (
    SELECT * FROM pairs {dedup_sql(_LINK, "fetched_at", "base_currency", "exchange_rate")}),
conversions AS (
    SELECT source, day, unnest([base_currency, quote_currency]) AS paid,
           unnest([quote_currency, base_currency]) AS received,
           unnest([exchange_rate, 1 / exchange_rate]) AS rate
    FROM links)"""

CONFORM_BANK_QUOTES = f"""WITH {BANKS}
SELECT source, fetched_at, divisa, compra, venta, currency,
       CASE WHEN currency IS NULL THEN 'unknown_currency'
            WHEN compra IS NULL AND venta IS NULL THEN 'no_price'
            WHEN compra <= 0 OR venta <= 0 OR NOT isfinite(compra) OR NOT isfinite(venta)
                THEN 'bad_price'
            WHEN compra IS NULL OR venta IS NULL THEN 'one_sided'
            WHEN compra > venta THEN 'crossed' ELSE 'ok' END AS verdict,
       count(*) AS copies
FROM banks LEFT JOIN currency_labels ON label = lower({trim_sql("divisa")}) GROUP BY ALL"""

DAILY_QUOTE_SPREADS = f"""WITH {USABLE_QUOTES},
spreads AS (SELECT DISTINCT *, (venta - compra) / ((venta + compra) / 2) AS spread FROM usable)
SELECT source, currency, day, count(*) AS quotes, min(spread) AS min_spread,
       max(spread) AS max_spread, avg(spread) AS mean_spread
FROM spreads GROUP BY source, currency, day"""

BEST_BANK_QUOTES = f"""WITH {_CLOSING},
competing AS (
    SELECT *, quantile_disc(venta, 0.5) OVER (PARTITION BY currency, day) AS median_venta
    FROM closing QUALIFY venta BETWEEN median_venta / 2 AND median_venta * 2)
SELECT currency, day, count(*) AS banks, median_venta,
       max(compra) AS best_compra, first(source ORDER BY compra DESC, source) AS buy_source,
       min(venta) AS best_venta, first(source ORDER BY venta, source) AS sell_source
FROM competing GROUP BY currency, day, median_venta"""

MARKUP_OVER_FIXING = f"""WITH {_CLOSING}, {OBSERVATIONS}, {FX_CURRENCIES},
fixings AS (
    SELECT currency AS fixed, date AS fixing_date, value AS fixing
    FROM observations JOIN currencies USING (serie_id)
    WHERE series_no = 1 AND date IS NOT NULL AND value > 0
    {dedup_sql("currency, date", "fetched_at", "payload_id", "value")})
SELECT source, currency, day, compra, venta, fixing_date, fixing,
       compra / fixing AS buy_ratio, venta / fixing AS sell_ratio
FROM closing ASOF LEFT JOIN fixings ON fixed = currency AND day >= fixing_date
WHERE currency IN (SELECT currency FROM currencies)"""

QUOTE_VS_MID_MARKET = f"""WITH {_VISITS}, {POSITIVE_PAIRS}
SELECT v.source, currency, v.fetched_at, compra, venta, p.fetched_at AS mid_at,
       exchange_rate AS mid, compra / mid AS buy_ratio, venta / mid AS sell_ratio
FROM visited v LEFT JOIN positive p
  ON base_currency = currency AND quote_currency = 'MXN'
 AND p.fetched_at BETWEEN v.fetched_at - INTERVAL 24 HOUR AND v.fetched_at
{dedup_sql("v.source, currency, v.fetched_at", "p.fetched_at", "exchange_rate")}"""

FROZEN_QUOTE_RUNS = f"""WITH {_VISITS},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY source, currency ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY source, currency, compra, venta ORDER BY fetched_at)
                  AS island
    FROM visited)
SELECT source, currency, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, compra, venta,
       count(*) AS visits
FROM islands GROUP BY source, currency, compra, venta, island
HAVING ended_at >= started_at + INTERVAL 48 HOUR"""

_PAIR_SERIES = "source, base_currency, quote_currency"
PAIR_VOLATILITY = f"""WITH {POSITIVE_PAIRS},
closes AS (
    SELECT * FROM pairs {dedup_sql(f"{_PAIR_SERIES}, day", "fetched_at", "exchange_rate")}),
moves AS (
    SELECT {_PAIR_SERIES}, date_trunc('month', later.day)::DATE AS month,
           ln(later.exchange_rate / earlier.exchange_rate) AS change
    FROM closes later JOIN closes earlier USING ({_PAIR_SERIES}) WHERE earlier.day = later.day - 1)
SELECT {_PAIR_SERIES}, month, count(*) AS n_returns, sqrt(avg(change * change)) AS volatility,
       max(abs(change)) AS largest_move
FROM moves GROUP BY ALL"""

SMOOTHED_PAIR_RATES = f"""WITH {POSITIVE_PAIRS},
points AS (
    SELECT {_PAIR_SERIES}, fetched_at, max(exchange_rate) AS exchange_rate FROM pairs GROUP BY ALL),
levels AS (
    SELECT *, list_reduce(
                  list(exchange_rate) OVER (PARTITION BY {_PAIR_SERIES} ORDER BY fetched_at),
                  lambda so_far, rate: 0.2 * rate + 0.8 * so_far) AS smoothed
    FROM points)
SELECT *, exchange_rate / lag(smoothed) OVER (PARTITION BY {_PAIR_SERIES} ORDER BY fetched_at)
              AS jump
FROM levels"""

TRIANGULAR_GAPS = f"""WITH {_CONVERSIONS}
SELECT source, day, a.paid AS currency_a, b.paid AS currency_b, c.paid AS currency_c,
       a.rate * b.rate * c.rate AS round_trip
FROM conversions a JOIN conversions b USING (source, day) JOIN conversions c USING (source, day)
WHERE a.received = b.paid AND b.received = c.paid AND c.received = a.paid
  AND a.paid < b.paid AND b.paid < c.paid"""

CROSS_RATES_TO_PESO = f"""WITH RECURSIVE {_CONVERSIONS},
routes(source, day, currency, hops, via, pesos) USING KEY (source, day, currency) AS (
    SELECT DISTINCT source, day, 'MXN', 0, NULL::VARCHAR, 1::DOUBLE FROM conversions
    UNION ALL
    SELECT c.source, c.day, paid, min(hops) + 1, min(received), arg_min(rate * pesos, received)
    FROM conversions c JOIN routes r
      ON r.source = c.source AND r.day = c.day AND r.currency = received
    ANTI JOIN recurring.routes known
      ON known.source = c.source AND known.day = c.day AND known.currency = paid
    GROUP BY c.source, c.day, paid)
SELECT source, day, currency, hops, via, pesos
FROM (SELECT DISTINCT source, day, paid AS currency FROM conversions WHERE paid != 'MXN')
LEFT JOIN routes USING (source, day, currency)"""

_FX_KEY = "date, source, kind, base_currency, quote_currency"
BUILD_FACT_FX_RATES = f"""WITH
sides AS (SELECT * FROM ({CONFORM_BANK_QUOTES}) WHERE verdict IN ('ok', 'one_sided')),
candidates({_FX_KEY}, rate, fetched_at) AS (
    SELECT fetched_at::DATE, source, 'buy', currency, 'MXN', compra, fetched_at FROM sides
    UNION ALL
    SELECT fetched_at::DATE, source, 'sell', currency, 'MXN', venta, fetched_at FROM sides
    UNION ALL
    SELECT time::DATE, source, 'mid', base_currency, quote_currency, exchange_rate, time
    FROM (SELECT *, make_timestamp(epoch_us(fetched_at)) AS time FROM pair_quotes)
    WHERE base_currency != quote_currency
    UNION ALL
    SELECT strptime(fecha, '%d/%m/%Y')::DATE, source, 'official', divisa, 'MXN', valor, fetched_at
    FROM (({LOAD_FX_SERIES_DAILY}) UNION ALL ({LOAD_FX_SERIES_MONTH_TO_DATE}))),
winners AS (
    SELECT * FROM candidates WHERE rate > 0 AND rate < 200
    {dedup_sql(_FX_KEY, "fetched_at", "rate")})
SELECT *, sha256(concat_ws('||', {_FX_KEY}, {RATE_TEXT})) AS business_hash FROM winners"""
