"""DuckDB reference queries for the cleaning jobs. Queries for the notes cover everything except the generated text."""

from tillbook.jobs.common_sql import CLEANING_CTES, round_money

CLEAN_ORDERS = f"""
WITH {CLEANING_CTES}
SELECT order_id, customer_id, product_id, order_date, quantity, coalesce(discount_pct, 0) AS discount_pct,
       payment_method, coalesce(rating, (SELECT median(rating) FROM kept)) AS rating, returned,
       product_name, category, price, name, city, city_tier, signup_date, acquisition_source,
       order_value::DOUBLE AS order_value, is_outlier, year_month
FROM kept"""

DUPLICATE_FLAGS = f"""
WITH {CLEANING_CTES}
SELECT order_id, payment_method, first_order_id, submit_number, submit_number > 1 AS is_duplicate FROM submits"""

DUPLICATE_AUDIT = f"""
WITH {CLEANING_CTES}
SELECT order_id, customer_id, product_id, order_date, quantity, discount_pct, payment_method, rating, returned,
       first_order_id AS kept_order_id, order_value::DOUBLE AS order_value
FROM submits WHERE submit_number > 1"""

REVENUE_RECONCILIATION = f"""
WITH {CLEANING_CTES},
sums AS (
    SELECT count(*) AS raw_orders, count(*) FILTER (submit_number = 1) AS cleaned_orders,
           count(*) FILTER (submit_number > 1) AS dropped_orders, coalesce(sum(order_value), 0) AS raw,
           coalesce(sum(order_value) FILTER (submit_number = 1), 0) AS cleaned,
           coalesce(sum(order_value) FILTER (submit_number > 1), 0) AS dropped
    FROM submits
)
SELECT raw_orders, cleaned_orders, dropped_orders, {round_money("raw")} AS raw_revenue,
       {round_money("cleaned")} AS cleaned_revenue, {round_money("dropped")} AS dropped_revenue,
       {round_money("if(abs(cleaned) % 0.02 = 0.005, cleaned - sign(cleaned) * 0.005, cleaned)")} AS cleaned_half_even,
       (round(raw, 2) - round(cleaned, 2))::DOUBLE AS delta, raw = cleaned + dropped AS reconciled
FROM sums"""

RECONCILIATION_NOTE_FACTS = f"""
SELECT format('INR {{:,.2f}}', raw_revenue) AS raw_text, format('INR {{:,.2f}}', cleaned_revenue) AS cleaned_text,
       format('INR {{:,.2f}}', dropped_revenue) AS dropped_text, format('INR {{:,.2f}}', delta) AS delta_text,
       dropped_orders,
       (SELECT coalesce(array_to_string(min(order_id, 5), ', '), '') FROM ({DUPLICATE_AUDIT})) AS first_dropped_ids
FROM ({REVENUE_RECONCILIATION})"""

RATING_FILL_BY_PRODUCT = f"""
WITH {CLEANING_CTES},
medians AS (SELECT *, median(rating) OVER (PARTITION BY product_id) AS own, median(rating) OVER () AS overall FROM kept)
SELECT order_id, product_id, coalesce(rating, own, overall) AS filled_rating,
       CASE WHEN rating IS NOT NULL THEN 'given' WHEN own IS NOT NULL THEN 'product'
            WHEN overall IS NOT NULL THEN 'global' ELSE 'none' END AS source
FROM medians"""

QUANTITY_FENCES = f"""
WITH {CLEANING_CTES}
SELECT (SELECT count(*) FROM kept) AS kept_orders, q1, q3, q3 - q1 AS iqr, lower_fence, upper_fence,
       (SELECT count(*) FROM kept WHERE is_outlier) AS outlier_orders
FROM fences"""

OUTLIER_ORDERS = f"""
WITH {CLEANING_CTES}
SELECT order_id, order_date, quantity, if(quantity > (SELECT q3 FROM fences), 'high', 'low') AS side,
       order_value::DOUBLE AS order_value
FROM kept WHERE is_outlier"""

OUTLIER_NOTE_FACTS = f"""
WITH {CLEANING_CTES},
apparent AS (SELECT year_month FROM kept GROUP BY 1 ORDER BY round(coalesce(sum(order_value), 0), 2) DESC, 1 LIMIT 1),
genuine AS (
    SELECT year_month FROM kept WHERE NOT is_outlier
    GROUP BY 1 ORDER BY round(coalesce(sum(order_value), 0), 2) DESC, 1 LIMIT 1
)
SELECT (FROM apparent) AS apparent_month, (FROM genuine) AS true_month, count(*) AS outlier_orders,
       coalesce(array_to_string(
           list(concat_ws(':', order_id, quantity, order_date) ORDER BY quantity DESC, order_id)[1:2], ', '), '')
           AS largest_orders
FROM kept WHERE is_outlier AND year_month = (FROM apparent)"""

_VALUE_FENCES = """
quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high"""

_AMOUNTS = "amounts AS (SELECT category, order_value::DECIMAL(34,8) AS amount FROM kept WHERE category IS NOT NULL)"

VALUE_OUTLIERS_BY_CATEGORY = f"""
WITH {CLEANING_CTES}, {_AMOUNTS}, limits AS (SELECT category, {_VALUE_FENCES} FROM amounts GROUP BY category)
SELECT category, count(*) AS order_count, q1::DOUBLE AS q1, q3::DOUBLE AS q3,
       low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence,
       count(*) FILTER (amount NOT BETWEEN low AND high) AS outlier_orders,
       {round_money("coalesce(sum(amount) FILTER (amount NOT BETWEEN low AND high), 0)")} AS outlier_revenue
FROM amounts JOIN limits USING (category) GROUP BY ALL"""

ITERATIVE_OUTLIER_TRIM = f"""
WITH RECURSIVE {CLEANING_CTES}, {_AMOUNTS},
remains AS (
    SELECT category, 0 AS rounds, count(*) AS all_rows, count(*) AS n, min(amount) AS smallest, max(amount) AS largest
    FROM amounts GROUP BY category
    UNION ALL
    SELECT category, rounds + 1, all_rows, count(*), min(amount), max(amount)
    FROM (SELECT category, rounds, all_rows, n, smallest, largest, {_VALUE_FENCES}
          FROM remains JOIN amounts USING (category) WHERE amount BETWEEN smallest AND largest
          GROUP BY category, rounds, all_rows, n, smallest, largest)
    JOIN amounts USING (category)
    WHERE amount BETWEEN smallest AND largest AND amount BETWEEN low AND high
    GROUP BY category, rounds, all_rows, n HAVING count(*) < n
),
settled AS (SELECT * FROM remains QUALIFY rounds = max(rounds) OVER (PARTITION BY category))
SELECT category, rounds, all_rows - n AS removed_orders, n AS remaining_orders,
       low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence
FROM (SELECT category, rounds, all_rows, n, {_VALUE_FENCES}
      FROM settled JOIN amounts USING (category) WHERE amount BETWEEN smallest AND largest
      GROUP BY category, rounds, all_rows, n)"""
