"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from tillbook.jobs.common_sql import (
    CLEANING_CTES,
    NORMALISED_PAYMENT_METHOD,
    ORDER_VALUE_EXPR,
    round_money,
    rate,
)
from tillbook.jobs.narration_sql import CHECKED_TEXTS_CTES, UTC_REPLY_DAY
from tillbook.jobs.store_sql import CHANGES

_FEED = f"""
feed AS (
    SELECT DISTINCT * REPLACE ({NORMALISED_PAYMENT_METHOD} AS payment_method), received_at > placed_at + INTERVAL 24 HOURS AS is_late
    FROM order_feed
)"""

STREAM_ORDER_INGEST = f"""
WITH {_FEED}
SELECT order_id, order_date,
       CASE WHEN customer_id IS NULL OR product_id IS NULL OR quantity IS NULL OR payment_method IS NULL THEN 'missing'
            WHEN name IS NULL OR price IS NULL THEN 'orphan' ELSE 'accepted' END AS status,
       payment_method, CASE WHEN status = 'accepted' THEN {ORDER_VALUE_EXPR}::DOUBLE END AS order_value, is_late
FROM feed LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_products USING (product_id)"""

STREAM_DOUBLE_SUBMITS = f"""
WITH {_FEED}
SELECT min(order_id) AS first_order_id, count(*) AS submits,
       min(placed_at) AS first_placed_at, max(placed_at) AS last_placed_at
FROM feed GROUP BY customer_id, product_id, order_date, quantity, discount_pct, payment_method HAVING count(*) > 1"""

STREAM_DAILY_REVENUE = f"""
WITH {_FEED}
SELECT make_timestamp(epoch_us(placed_at))::DATE AS placed_day, category,
       count(*) FILTER (NOT is_late) AS order_count, {round_money(f"sum(if(is_late, 0, {ORDER_VALUE_EXPR}))")} AS revenue,
       count(*) FILTER (is_late) AS late_orders, {round_money(f"sum(if(is_late, {ORDER_VALUE_EXPR}, 0))")} AS late_revenue
FROM feed JOIN shop_products USING (product_id) WHERE quantity IS NOT NULL GROUP BY 1, 2"""

STREAM_BULK_ORDER_ALERTS = f"""
WITH {_FEED}, {CLEANING_CTES}
SELECT order_id, customer_id, quantity, placed_at, lower_fence, upper_fence
FROM feed JOIN fences ON quantity NOT BETWEEN lower_fence AND upper_fence"""

STREAM_RETURN_RATES = f"""
WITH {_FEED},
outcomes AS (
    SELECT payment_method, city_tier, EXISTS (
        FROM order_updates u WHERE u.order_id = feed.order_id AND u.returned = 1
        AND changed_at BETWEEN placed_at AND placed_at + INTERVAL 720 HOURS)::INTEGER AS returned
    FROM feed JOIN shop_customers USING (customer_id) WHERE payment_method IS NOT NULL
)
SELECT payment_method, city_tier, count(*) AS order_count, sum(returned)::BIGINT AS returned_orders,
       {rate()} AS return_rate_pct
FROM outcomes GROUP BY 1, 2"""

STREAM_ORDER_UPDATES = f"""
WITH {CHANGES}
SELECT order_id, coalesce(new_rating, rating) AS rating, coalesce(new_returned, returned) AS returned,
       update_count, last_changed_at
FROM shop_orders JOIN changes USING (order_id)"""

STREAM_FIGURE_CHECKS = f"""
WITH {CHECKED_TEXTS_CTES}
SELECT {UTC_REPLY_DAY} AS reply_day, count(*) AS checked_texts, count(*) FILTER (list_bool_and(hits)) AS passed_texts
FROM checked GROUP BY 1"""
