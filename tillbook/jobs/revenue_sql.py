"""DuckDB reference queries for the revenue analysis jobs."""

from tillbook.jobs.common_sql import CLEANING_CTES, round_money, rate

MONTHLY_REVENUE = f"""
WITH {CLEANING_CTES}
SELECT year_month, count(*) AS order_count, count(*) FILTER (is_outlier) AS outlier_orders,
       {round_money("sum(coalesce(order_value, 0))")} AS revenue,
       {round_money("sum(coalesce(order_value, 0)) FILTER (NOT is_outlier)")} AS corrected_revenue
FROM kept GROUP BY year_month"""

PEAK_MONTHS = f"""
WITH months AS ({MONTHLY_REVENUE}),
genuine AS (FROM months ORDER BY corrected_revenue DESC NULLS LAST, year_month LIMIT 1)
SELECT year_month AS apparent_month, revenue AS apparent_revenue, coalesce(corrected_revenue, 0) AS corrected_revenue,
       (SELECT year_month FROM genuine) AS true_month, (SELECT corrected_revenue FROM genuine) AS true_revenue,
       year_month <> (SELECT year_month FROM genuine) AS peak_moved
FROM months ORDER BY revenue DESC, year_month LIMIT 1"""

TREND_CHART_DATA = f"""
SELECT *, CASE WHEN is_peak THEN format('Peak: INR {{:,}}', round(revenue)::BIGINT) END AS peak_label
FROM (SELECT year_month, corrected_revenue AS revenue,
             row_number() OVER (ORDER BY corrected_revenue DESC, year_month) = 1 AS is_peak
      FROM ({MONTHLY_REVENUE}) WHERE corrected_revenue IS NOT NULL)"""

TOP_CUSTOMERS_BY_CITY = f"""
WITH {CLEANING_CTES},
spend AS (
    SELECT city, customer_id, name, {round_money("sum(order_value)")} AS total_spend
    FROM kept WHERE name IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY total_spend DESC, customer_id)::INTEGER AS position,
       customer_id, name, total_spend
FROM spend QUALIFY position <= 5"""

ACQUISITION_COHORTS = f"""
WITH {CLEANING_CTES}
SELECT c.acquisition_source, strftime(c.signup_date, '%Y-%m') AS signup_month,
       count(DISTINCT customer_id) AS customer_count, count(*) FILTER (order_id IS NULL) AS idle_customers,
       count(order_id) AS order_count, {round_money("coalesce(sum(order_value), 0)")} AS revenue, {rate()} AS return_rate_pct
FROM shop_customers c LEFT JOIN kept USING (customer_id) GROUP BY 1, 2"""
