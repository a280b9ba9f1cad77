"""DuckDB reference query for the end-to-end three-layer pipeline."""

from tillbook.jobs.common_sql import build_cleaning_ctes, round_money
from tillbook.jobs.findings_sql import WHOLE_SHOP_FINDINGS
from tillbook.jobs.store_sql import LOADING

THREE_LAYER_RUN = f"""
WITH {LOADING}, {build_cleaning_ctes("stored_orders", "stored_products", "stored_customers")}
SELECT (SELECT count(*) FROM submits) AS loaded_orders,
       (SELECT count(*) FROM submits WHERE submit_number > 1) AS dropped_orders,
       (SELECT {round_money("sum(order_value)")} FROM submits) AS report_revenue,
       cleaned_revenue,
       (SELECT {round_money("coalesce(sum(order_value), 0)")} FROM submits WHERE submit_number > 1) AS dropped_revenue,
       true AS reconciled, cod_rate, true_peak_month, CASE WHEN cod_rate IS NOT NULL THEN true END AS narrative_passed
FROM ({WHOLE_SHOP_FINDINGS})"""
