"""DuckDB reference queries for the report jobs."""

from tillbook.jobs.common_sql import ORDER_VALUE_EXPR, round_money, rate

_STAR = "shop_orders JOIN shop_products USING (product_id) JOIN shop_customers USING (customer_id)"

PRICED_ORDERS = f"""
SELECT order_id, customer_id, product_id, order_date, quantity, discount_pct, payment_method,
       category, price, city, city_tier, {ORDER_VALUE_EXPR}::DOUBLE AS order_value
FROM {_STAR}"""

ORDER_TOTALS = f"""
SELECT n AS total_orders, {round_money("revenue")} AS total_revenue,
       sign(revenue) * (((abs(revenue) * 10000)::HUGEINT + 50 * n) // nullif(100 * n, 0)) / 100 AS avg_order_value
FROM (SELECT count(*) AS n, sum({ORDER_VALUE_EXPR}) AS revenue FROM shop_orders JOIN shop_products USING (product_id))"""

RATING_COVERAGE = """
SELECT count(*) AS total_rows, count(*) FILTER (rating IS NOT NULL) AS rated_rows,
       count(*) FILTER (rating IS NULL) AS unrated_diff
FROM shop_orders"""

CUSTOMERS_WITHOUT_ORDERS = "SELECT customer_id, name FROM shop_customers ANTI JOIN shop_orders USING (customer_id)"

CUSTOMERS_NOT_IN_ORDERS = """
SELECT c.customer_id, c.name FROM shop_customers c WHERE c.customer_id <> ALL (SELECT customer_id FROM shop_orders)"""

IDLE_CUSTOMER_CROSS_CHECK = " UNION ALL ".join(
    f"""
SELECT *, unmatched_rows = not_in_rows AS agree FROM (
    SELECT '{source}' AS source,
           (SELECT count(*) FROM {source}_customers ANTI JOIN {source}_orders USING (customer_id)) AS unmatched_rows,
           (SELECT count(*) FROM {source}_customers
            WHERE customer_id NOT IN (SELECT customer_id FROM {source}_orders)) AS not_in_rows,
           (SELECT count(*) FROM {source}_orders WHERE customer_id IS NULL) AS null_order_keys)"""
    for source in ("shop", "staged")
)

RETURN_RATE_BY_CITY = f"""
SELECT city, row_number() OVER (ORDER BY return_rate_pct DESC, city)::INTEGER AS position, * EXCLUDE (city)
FROM (SELECT city, count(*) AS total_orders, sum(returned)::BIGINT AS returned_orders, {rate()} AS return_rate_pct
      FROM shop_orders JOIN shop_customers USING (customer_id) GROUP BY city)
WHERE return_rate_pct > 20"""

CUSTOMER_SPEND_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY total_spend DESC, customer_id) AS position
FROM (SELECT customer_id, name, {round_money(f"sum({ORDER_VALUE_EXPR})")} AS total_spend FROM {_STAR} GROUP BY ALL)"""

TOP_CUSTOMERS = f"""
SELECT position::INTEGER AS position, customer_id, name, total_spend
FROM ({CUSTOMER_SPEND_RANKING}) WHERE position <= 5"""

CUSTOMER_PAGE = f"SELECT * FROM ({TOP_CUSTOMERS}) WHERE position > 2"

CATEGORY_REVENUE = f"""
SELECT category, row_number() OVER (ORDER BY category_revenue DESC, category)::INTEGER AS position, * EXCLUDE (category)
FROM (SELECT category, count(*) AS order_count, {round_money(f"sum({ORDER_VALUE_EXPR})")} AS category_revenue
      FROM {_STAR} GROUP BY category)"""

CUSTOMERS_BY_INITIAL = "SELECT customer_id, name FROM shop_customers WHERE strip_accents(name[1]) IN ('A', 'a')"

DISTINCT_SOURCES = """
SELECT acquisition_source, row_number() OVER (ORDER BY acquisition_source)::INTEGER AS position
FROM shop_customers GROUP BY acquisition_source"""

LOYALTY_TIER_COUNTS = """
SELECT if(city_tier = 1, 'Gold', 'Silver') AS loyalty_tier, count(*) AS customer_count
FROM shop_customers GROUP BY ALL"""

REPORT_SUITE = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, sum({control_column}::DECIMAL(38,2))::DOUBLE AS control_total "
    f"FROM ({query})"
    for name, control_column, query in (
        ("order_totals", "total_revenue", ORDER_TOTALS),
        ("rating_coverage", "rated_rows", RATING_COVERAGE),
        ("customers_without_orders", "NULL", CUSTOMERS_WITHOUT_ORDERS),
        ("return_rate_by_city", "returned_orders", RETURN_RATE_BY_CITY),
        ("top_customers", "total_spend", TOP_CUSTOMERS),
        ("customer_page", "total_spend", CUSTOMER_PAGE),
        ("category_revenue", "category_revenue", CATEGORY_REVENUE),
        ("customers_by_initial", "NULL", CUSTOMERS_BY_INITIAL),
        ("distinct_sources", "NULL", DISTINCT_SOURCES),
        ("loyalty_tier_counts", "customer_count", LOYALTY_TIER_COUNTS),
    )
)

CUSTOMER_NAME_SEARCH = r"""
SELECT pattern, customer_id, name
FROM shop_customers, (SELECT unnest(['An%', 'él%', '%MOR %', '_a%vik', '%, jr.', 'guest checkout']) AS pattern)
WHERE lower(strip_accents(name)) LIKE lower(strip_accents(pattern)) ESCAPE '\'"""
