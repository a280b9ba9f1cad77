"""DuckDB reference queries for the return analysis jobs. The chart query omits the title."""

from itertools import combinations, product

from tillbook.jobs.common_sql import CLEANING_CTES, round_money, rate

_COUNTS = f"count(*) AS order_count, sum(returned)::BIGINT AS returned_orders, {rate()} AS return_rate_pct"
_COLUMNS = ("rating", "returned", "discount_pct", "quantity")

RETURN_RATE_BY_PAYMENT = f"""
WITH {CLEANING_CTES} SELECT payment_method, {_COUNTS}, sum(returned) / count(*) AS return_share FROM kept GROUP BY 1"""

COD_HYPOTHESIS = f"""
WITH rates AS ({RETURN_RATE_BY_PAYMENT}),
rival AS (FROM rates WHERE payment_method <> 'COD' ORDER BY return_rate_pct DESC, payment_method LIMIT 1)
SELECT *, CASE cod_rate > other_rate WHEN true THEN 'Confirmed' WHEN false THEN 'Rejected' END AS verdict
FROM (SELECT (SELECT return_rate_pct FROM rates WHERE payment_method = 'COD') AS cod_rate,
             (SELECT payment_method FROM rival) AS other_method, (SELECT return_rate_pct FROM rival) AS other_rate)"""

RATE_CHART_SERIES = f"""
WITH rates AS ({RETURN_RATE_BY_PAYMENT})
SELECT payment_method, row_number() OVER (ORDER BY return_rate_pct DESC, payment_method)::INTEGER AS position,
       return_rate_pct, printf('%.1f%%', return_rate_pct) AS bar_label, payment_method = 'COD' AS highlighted,
       (SELECT return_rate_pct FROM rates WHERE payment_method = 'COD')
           / (SELECT nullif(return_rate_pct, 0) FROM rates WHERE payment_method = 'CARD') AS cod_to_card_ratio
FROM rates"""

SEGMENT_RETURN_RATES = f"""
WITH {CLEANING_CTES} SELECT payment_method, city_tier, {_COUNTS} FROM kept WHERE name IS NOT NULL GROUP BY 1, 2"""

COD_TIER_DRILLDOWN = f"""
SELECT * EXCLUDE (payment_method),
       {rate("sum(returned_orders) OVER ()", "sum(order_count) OVER ()")} AS blended_rate_pct
FROM ({SEGMENT_RETURN_RATES}) WHERE payment_method = 'COD'"""

HIGHEST_RISK_SEGMENT = f"""
SELECT * FROM ({SEGMENT_RETURN_RATES}) ORDER BY return_rate_pct DESC, payment_method, city_tier LIMIT 1"""

RETURNS_CUBE = f"""
WITH {CLEANING_CTES}
SELECT category, payment_method, city_tier, count(*) AS order_count, {rate()} AS return_rate_pct,
       {round_money("sum(order_value)")} AS revenue, {round_money("sum(if(returned = 1, order_value, 0))")} AS returned_revenue
FROM kept WHERE name IS NOT NULL AND category IS NOT NULL
GROUP BY CUBE (category, payment_method, city_tier) HAVING count(*) > 0"""

CORRELATION_MATRIX = f"""
WITH {CLEANING_CTES},
filled AS (
    SELECT coalesce(rating, median(rating) OVER ()) AS rating, returned, coalesce(discount_pct, 0) AS discount_pct,
           quantity
    FROM kept
)
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, nullif(corr({a}, {b}), 'NaN') AS r FROM filled"
    for a, b in product(_COLUMNS, repeat=2)
)

CORRELATION_BANDS = f"""
SELECT *, CASE WHEN abs(r) >= 0.7 THEN 'strong' WHEN abs(r) >= 0.4 THEN 'moderate'
               WHEN abs(r) >= 0.2 THEN 'weak' WHEN r IS NOT NULL THEN 'negligible' END AS band,
       printf('%+.3f', r) AS r_text
FROM ({CORRELATION_MATRIX})
WHERE list_position({list(_COLUMNS)}, column_a) < list_position({list(_COLUMNS)}, column_b)"""

DISCOUNT_HYPOTHESIS = f"""
WITH {CLEANING_CTES}
SELECT count(*) AS order_count, nullif(corr(coalesce(discount_pct, 0), returned), 'NaN') AS r,
       CASE WHEN abs(r) < 0.2 THEN 'Busted' WHEN r IS NOT NULL THEN 'Supported' END AS verdict
FROM kept"""

CORRELATIONS_BY_PRODUCT = f"WITH {CLEANING_CTES}\n" + " UNION ALL ".join(f"""
SELECT product_id, '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b})::BIGINT AS pair_count,
       if(abs(corr({a}, {b})) < 1e-9, 0, nullif(corr({a}, {b}), 'NaN')) AS r
FROM kept GROUP BY product_id""" for a, b in combinations(_COLUMNS, 2))
