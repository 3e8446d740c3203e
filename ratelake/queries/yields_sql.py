"""DuckDB reference SQL for the yield reports, run against the input tables."""

from ratelake.queries.common_sql import CURRENT_FACTS, DEPOSITS

RATE_HISTORY_INTERVALS = f"""WITH {CURRENT_FACTS},
starts AS (
    SELECT entity_id, product_id, date AS valid_from, rate,
           lag(rate) OVER (PARTITION BY entity_id, product_id ORDER BY date) AS previous_rate
    FROM facts QUALIFY rate IS DISTINCT FROM previous_rate),
spans AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY entity_id, product_id ORDER BY valid_from)
                  AS valid_to
    FROM starts)
SELECT entity_id, product_id, valid_from, valid_to, max(date) AS last_seen, spans.rate,
       previous_rate, count(*) AS days_seen
FROM spans JOIN facts USING (entity_id, product_id)
WHERE date >= valid_from AND (valid_to IS NULL OR date < valid_to) GROUP BY ALL"""

DAILY_RATES_FILLED = f"""WITH {CURRENT_FACTS},
calendar AS (
    SELECT entity_id, product_id,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM facts GROUP BY entity_id, product_id)
SELECT c.entity_id, c.product_id, day, rate, date AS observed_on, (day - date)::INT AS age_days
FROM calendar c ASOF JOIN facts f
  ON c.entity_id = f.entity_id AND c.product_id = f.product_id AND day >= date"""

ROLLING_RATE_STATS = f"""WITH {CURRENT_FACTS}
SELECT f.date, entity_id, product_id, f.rate, count(*) AS days_30, avg(past.rate) AS mean_30,
       min(past.rate) AS min_30, max(past.rate) AS max_30,
       f.rate - max(past.rate) FILTER (past.date = f.date - 7) AS change_7
FROM facts f JOIN facts past USING (entity_id, product_id)
WHERE past.date BETWEEN f.date - 29 AND f.date GROUP BY f.date, entity_id, product_id, f.rate"""

MONTHLY_RATE_ROLLUP = f"""WITH {CURRENT_FACTS},
monthly AS (SELECT *, date_trunc('month', date)::DATE AS month FROM facts)
SELECT ['entity_product', 'entity', 'product', 'month'][grouping(entity_id, product_id) + 1]
           AS level,
       month, entity_id, product_id, count(*) AS facts, min(rate) AS min_rate,
       max(rate) AS max_rate, avg(rate) AS mean_rate
FROM monthly GROUP BY month, CUBE (entity_id, product_id)"""

BEST_YIELDS_BY_TERM = f"""WITH {DEPOSITS},
best AS (
    SELECT * FROM deposits QUALIFY 1 = row_number() OVER (
        PARTITION BY date, term_days, entity_id ORDER BY rate DESC, product_id))
SELECT date, term_days,
       row_number() OVER (PARTITION BY date, term_days ORDER BY rate DESC, entity_id)::INT AS place,
       entity_id, product_id, rate, count(*) OVER (PARTITION BY date, term_days) AS offers
FROM best QUALIFY place <= 5"""

MARKET_YIELD_CURVE = f"""WITH {DEPOSITS}
SELECT date, term_days, count(*) AS offers, count(DISTINCT entity_id) AS entities,
       quantile_cont(rate, 0.25) AS q1, quantile_cont(rate, 0.5) AS median_rate,
       quantile_cont(rate, 0.75) AS q3
FROM deposits GROUP BY date, term_days"""

_TIERS = f"""{DEPOSITS},
tiers AS (
    SELECT date, entity_id, d.term_days, extra_needle IS NOT NULL AS is_premium, max(rate) AS rate
    FROM deposits d JOIN product_rules USING (product_id) GROUP BY ALL)"""

PREMIUM_TIER_UPLIFT = f"""WITH {_TIERS}
SELECT entity_id, term_days, date_trunc('month', date)::DATE AS month, count(*) AS days,
       quantile_disc(high.rate - low.rate, 0.5) AS median_uplift,
       count(*) FILTER (high.rate <= low.rate) AS days_without_uplift
FROM tiers low JOIN tiers high USING (date, entity_id, term_days)
WHERE high.is_premium AND NOT low.is_premium GROUP BY ALL"""

TERM_INVERSIONS = f"""WITH {_TIERS}
SELECT date, entity_id, if(is_premium, 'premium', 'standard') AS tier,
       longer.term_days, longer.rate,
       first(shorter.term_days ORDER BY shorter.rate DESC, shorter.term_days) AS shorter_term_days,
       max(shorter.rate) AS shorter_rate
FROM tiers longer JOIN tiers shorter USING (date, entity_id, is_premium)
WHERE shorter.term_days < longer.term_days AND shorter.rate > longer.rate
GROUP BY ALL"""

AUCTIONS = """auctions AS (
    SELECT product_id AS bill, date AS bill_date, arg_min(rate, entity_id) AS bill_rate
    FROM facts GROUP BY product_id, date)"""

SPREAD_OVER_BILLS = f"""WITH {DEPOSITS}, {AUCTIONS},
paired AS (
    SELECT *, (SELECT b.product_id FROM product_rules b WHERE b.layout = 'series_api'
               ORDER BY abs(b.term_days - d.term_days), b.term_days, b.product_id LIMIT 1)
                  AS bill_product_id
    FROM deposits d)
SELECT date, entity_id, product_id, rate, bill_product_id, bill_date, bill_rate,
       rate - bill_rate AS spread
FROM paired ASOF LEFT JOIN auctions ON bill = bill_product_id AND date >= bill_date"""

SHARED_RATE_SHEET_GROUPS = f"""WITH RECURSIVE {CURRENT_FACTS},
sheets AS (
    SELECT date, entity_id, list((product_id, rate) ORDER BY product_id) AS sheet
    FROM facts GROUP BY date, entity_id HAVING count(*) >= 5),
links AS (
    SELECT DISTINCT a.entity_id AS near, b.entity_id AS far
    FROM sheets a JOIN sheets b USING (date, sheet)),
reach(entity_id, member) AS (
    SELECT DISTINCT entity_id, entity_id FROM gold_rates
    UNION
    SELECT entity_id, far FROM reach JOIN links ON near = member)
SELECT entity_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY entity_id"""
