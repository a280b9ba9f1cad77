"""DuckDB reference queries for the store jobs."""

from tillbook.jobs.common_sql import (
    COLUMN_RULES,
    build_cleaning_ctes,
    is_invalid_value,
    round_money,
    get_required_columns,
    cast_columns,
)


def _rejection_reason(table: str) -> str:
    is_missing = " OR ".join(
        f"{column} IS NULL" for column in get_required_columns(table)
    )
    is_invalid = " OR ".join(
        is_invalid_value(table, column) for column in COLUMN_RULES[table]
    )
    return f"CASE WHEN {is_missing} THEN 'missing' WHEN {is_invalid} THEN 'unfit' END"


def _build_load_ctes(table: str, is_orphan: str = "false") -> str:
    primary_key = next(iter(COLUMN_RULES[table]))
    return f"""
judged_{table} AS (
    SELECT *, coalesce(fault, if(row_id = min(row_id) OVER (PARTITION BY {primary_key}, fault), 'loaded', 'repeated')) AS fate
    FROM (SELECT *, coalesce({_rejection_reason(table)}, CASE WHEN {is_orphan} THEN 'orphan' END) AS fault FROM staged_{table})
),
stored_{table} AS (SELECT {cast_columns(table)} FROM judged_{table} WHERE fate = 'loaded')"""


_IS_ORPHAN = """customer_id NOT IN (SELECT customer_id FROM stored_customers)
    OR product_id NOT IN (SELECT product_id FROM stored_products)"""

LOADING = f"{_build_load_ctes('customers')}, {_build_load_ctes('products')}, {_build_load_ctes('orders', _IS_ORPHAN)}"

_FATES = ", ".join(
    f"count(*) FILTER (fate = '{status}') AS {status}_rows"
    for status in ("loaded", "missing", "unfit", "orphan", "repeated")
)

STORE_LOAD = f"WITH {LOADING}\n" + " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS offered_rows, {_FATES},
       (SELECT count(*) FROM stored_orders WHERE '{table}' = 'orders' AND rating IS NULL) AS null_ratings,
       (SELECT count(*) FROM stored_orders WHERE '{table}' = 'orders' AND discount_pct IS NULL) AS null_discounts
FROM judged_{table}""" for table in COLUMN_RULES)

LOYALTY_TIER_MIGRATION = (
    "SELECT *, if(city_tier = 1, 'Gold', 'Silver') AS loyalty_tier FROM shop_customers"
)

ORDERS_APPEND = """
SELECT order_id, outcome, if(outcome = 'inserted', offered_method, payment_method) AS payment_method, rating,
       if(outcome = 'inserted', 0, returned) AS returned
FROM (
    SELECT DISTINCT order_id, payment_method AS offered_method,
           CASE WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'present'
                WHEN customer_id IS NULL OR product_id IS NULL OR quantity IS NULL OR payment_method IS NULL
                    THEN 'missing'
                WHEN customer_id IN (SELECT customer_id FROM shop_customers)
                    AND product_id IN (SELECT product_id FROM shop_products) THEN 'inserted'
                ELSE 'orphan' END AS outcome
    FROM order_feed)
LEFT JOIN shop_orders USING (order_id)"""

_ALL_ORDERS = """
all_orders AS (
    SELECT *, false AS from_feed FROM shop_orders
    UNION ALL
    SELECT DISTINCT * EXCLUDE (placed_at, received_at), NULL, 0, true
    FROM order_feed ANTI JOIN shop_orders USING (order_id)
)"""

CHANGES = """
changes AS (
    SELECT order_id, count(DISTINCT update_id) AS update_count, max(changed_at) AS last_changed_at,
           last(rating ORDER BY changed_at, update_id) FILTER (rating IS NOT NULL) AS new_rating,
           last(returned ORDER BY changed_at, update_id) FILTER (returned IS NOT NULL) AS new_returned
    FROM order_updates GROUP BY order_id
)"""

ORDERS_UPSERT = f"""
WITH {_ALL_ORDERS}, {CHANGES}
SELECT order_id, customer_id, product_id, order_date, quantity, discount_pct, payment_method,
       coalesce(new_rating, o.rating) AS rating, coalesce(new_returned, o.returned) AS returned,
       CASE WHEN from_feed THEN 'inserted'
            WHEN coalesce(new_rating, o.rating) IS DISTINCT FROM o.rating OR new_returned <> o.returned THEN 'updated'
            ELSE 'unchanged' END AS action
FROM all_orders o LEFT JOIN changes USING (order_id)"""

CUSTOMERS_UPSERT = f"""
WITH delivered AS (
    SELECT {cast_columns("customers")}
    FROM (FROM staged_customers WHERE {_rejection_reason("customers")} IS NULL
          QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id))
),
merged AS (FROM delivered UNION ALL FROM shop_customers ANTI JOIN delivered USING (customer_id))
SELECT merged.*, if(merged.city_tier = 1, 'Gold', 'Silver') AS loyalty_tier,
       CASE WHEN earlier.name IS NULL THEN 'inserted'
            WHEN earlier = merged THEN 'unchanged' ELSE 'updated' END AS action
FROM merged LEFT JOIN shop_customers earlier ON earlier.customer_id = merged.customer_id"""

INCREMENTAL_MONTHLY_REFRESH = f"""
WITH {_ALL_ORDERS}, {build_cleaning_ctes(orders="all_orders")}
SELECT year_month, count(*) AS kept_orders, {round_money("coalesce(sum(order_value), 0)")} AS revenue,
       {round_money("coalesce(sum(order_value) FILTER (NOT is_outlier), 0)")} AS corrected_revenue
FROM kept GROUP BY year_month"""


def _build_cleaned_orders_query(orders: str) -> str:
    return f"""(
    WITH {build_cleaning_ctes(orders)}
    SELECT order_id, payment_method, coalesce(discount_pct, 0) AS discount_pct,
           coalesce(rating::DOUBLE, (SELECT quantile_cont(rating, 0.5) FROM kept)) AS rating, returned, city_tier,
           order_value::DOUBLE AS order_value, is_outlier, year_month
    FROM kept
)"""


CLEANED_ORDERS_REFRESH = f"""
WITH {_ALL_ORDERS}, {CHANGES},
final_orders AS (
    SELECT o.* REPLACE (coalesce(new_rating, rating) AS rating, coalesce(new_returned, returned) AS returned)
    FROM all_orders o LEFT JOIN changes USING (order_id)
    WHERE NOT from_feed OR order_id IN (SELECT order_id FROM ({ORDERS_APPEND}) WHERE outcome = 'inserted')
),
earlier AS {_build_cleaned_orders_query("shop_orders")}, later AS {_build_cleaned_orders_query("final_orders")}
SELECT coalesce(later.order_id, earlier.order_id) AS order_id,
       CASE WHEN earlier.order_id IS NULL THEN 'added' WHEN later.order_id IS NULL THEN 'removed'
            WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS action,
       later.* EXCLUDE (order_id)
FROM earlier FULL JOIN later ON earlier.order_id = later.order_id"""
