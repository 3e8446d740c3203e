"""DuckDB reference SQL for models with a closed-form solution, run against the input tables."""

from ratelake.queries.common_sql import DEPOSITS
from ratelake.queries.yields_sql import AUCTIONS

FIT_BILL_PASS_THROUGH = f"""WITH {DEPOSITS}, {AUCTIONS},
benchmark AS (
    SELECT * FROM auctions WHERE bill = (
        SELECT product_id FROM product_rules WHERE layout = 'series_api'
        ORDER BY term_days, product_id LIMIT 1)),
plausible AS (
    SELECT *, quantile_disc(rate, 0.5) OVER (PARTITION BY entity_id, product_id) AS usual
    FROM deposits QUALIFY rate BETWEEN usual / 2 AND usual * 2)
SELECT entity_id, product_id, count(*) AS n, regr_slope(rate, bill_rate) AS slope,
       regr_intercept(rate, bill_rate) AS intercept
FROM plausible ASOF JOIN benchmark ON date >= bill_date
GROUP BY entity_id, product_id HAVING count(*) >= 10 AND count(DISTINCT bill_rate) >= 2"""

# Columns of `cluster_institutions` and `forecast_weekly_rates` that can be checked exactly.

PRICING_PROFILES = f"""WITH {DEPOSITS}
SELECT entity_id, quantile_disc(rate, 0.5) FILTER (term_days = 0) AS base_rate,
       quantile_disc(rate, 0.5) FILTER (term_days >= 90) - base_rate AS term_premium
FROM deposits GROUP BY entity_id HAVING term_premium IS NOT NULL"""

RATES_TO_FORECAST = f"""WITH {DEPOSITS}
SELECT entity_id, product_id, later.date, later.rate, earlier.rate AS last_rate
FROM deposits later JOIN deposits earlier USING (entity_id, product_id)
WHERE earlier.date = later.date - 7 AND later.date >= DATE '2025-05-23'"""
