"""DuckDB reference queries for the findings jobs."""

from tillbook.jobs.common_sql import CLEANING_CTES, rate


def build_slice_findings_query(key: str, slices_query: str) -> str:
    """Build the findings query for each `slice` in `slices_query`. Requires the CTEs from `build_cleaning_ctes`."""
    method_rates = ", ".join(
        f"(SELECT {rate()} FROM kept WHERE {key} = slices.slice AND payment_method = '{method}') "
        f"AS {method.lower()}_rate"
        for method in ("COD", "CARD", "UPI")
    )
    return f"""
WITH slices AS ({slices_query}),
totals AS (
    SELECT {key} AS slice, round(sum(order_value) FILTER (submit_number = 1), 2) AS cleaned,
           round(sum(order_value), 2) AS raw
    FROM submits GROUP BY 1
),
segments AS (
    SELECT {key} AS slice, payment_method, city_tier, {rate()} AS pct
    FROM kept WHERE payment_method IS NOT NULL AND city_tier IS NOT NULL AND returned IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY slice ORDER BY pct DESC, payment_method, city_tier) = 1
),
months AS (
    SELECT {key} AS slice, year_month, round(sum(coalesce(order_value, 0)), 2) AS revenue,
           round(sum(coalesce(order_value, 0)) FILTER (NOT is_outlier), 2) AS corrected
    FROM kept WHERE year_month IS NOT NULL GROUP BY 1, 2
),
apparent AS (FROM months QUALIFY row_number() OVER (PARTITION BY slice ORDER BY revenue DESC, year_month) = 1),
genuine AS (
    FROM months WHERE corrected IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slice ORDER BY corrected DESC, year_month) = 1
)
SELECT slices.slice, coalesce(cleaned, 0)::DOUBLE AS cleaned_revenue, coalesce(raw, 0)::DOUBLE AS raw_revenue,
       coalesce(raw - cleaned, 0)::DOUBLE AS delta, {method_rates},
       segments.payment_method AS segment_method, segments.city_tier AS segment_tier, pct AS segment_rate,
       genuine.year_month AS true_peak_month, genuine.corrected::DOUBLE AS true_peak_revenue,
       apparent.year_month AS inflated_month, apparent.revenue::DOUBLE AS apparent_revenue,
       coalesce(apparent.corrected, 0 * apparent.revenue)::DOUBLE AS corrected_revenue
FROM slices LEFT JOIN totals USING (slice) LEFT JOIN segments USING (slice)
LEFT JOIN apparent USING (slice) LEFT JOIN genuine USING (slice)"""


def _build_findings_query(key: str) -> str:
    slices_query = (
        f"SELECT DISTINCT {key} AS slice FROM submits WHERE {key} IS NOT NULL"
    )
    return f"WITH {CLEANING_CTES} SELECT * RENAME (slice AS {key}) FROM ({build_slice_findings_query(key, slices_query)})"


WHOLE_SHOP_FINDINGS = "SELECT * EXCLUDE (slice) FROM ({})".format(
    build_slice_findings_query("'shop'", "SELECT 'shop' AS slice")
)

FINDINGS_EXPORT = f"WITH {CLEANING_CTES} {WHOLE_SHOP_FINDINGS}"

FINDINGS_BY_CITY = _build_findings_query("city")

FINDINGS_BY_CATEGORY = _build_findings_query("category")


def _extract_json_field(path: str, sql_type: str = "DOUBLE") -> str:
    json_types = {
        "DOUBLE": "'DOUBLE', 'BIGINT', 'UBIGINT'",
        "INTEGER": "'BIGINT', 'UBIGINT'",
        "VARCHAR": "'VARCHAR'",
    }
    has_expected_type = f"json_type(doc, '$.{path}') IN ({json_types[sql_type]})"
    return f"CASE WHEN {has_expected_type} THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"


DOCUMENTS = f"""
fields AS (
    SELECT report_id, json_type(doc) = 'OBJECT' AS is_object,
           {_extract_json_field("cleaned_total_revenue_inr")} AS cleaned_revenue,
           {_extract_json_field("raw_total_revenue_inr")} AS raw_revenue,
           {_extract_json_field("duplicate_reconciliation_delta_inr")} AS delta,
           {_extract_json_field("return_rate_by_payment.COD")} AS cod_rate,
           {_extract_json_field("return_rate_by_payment.CARD")} AS card_rate,
           {_extract_json_field("return_rate_by_payment.UPI")} AS upi_rate,
           {_extract_json_field("highest_risk_segment.payment_method", "VARCHAR")} AS segment_method,
           {_extract_json_field("highest_risk_segment.city_tier", "INTEGER")} AS segment_tier,
           {_extract_json_field("highest_risk_segment.return_rate_pct")} AS segment_rate,
           {_extract_json_field("true_peak_month.month", "VARCHAR")} AS true_peak_month,
           {_extract_json_field("true_peak_month.revenue_inr")} AS true_peak_revenue,
           {_extract_json_field("outlier_inflated_month.month", "VARCHAR")} AS inflated_month,
           {_extract_json_field("outlier_inflated_month.apparent_revenue_inr")} AS apparent_revenue,
           {_extract_json_field("outlier_inflated_month.corrected_revenue_inr")} AS corrected_revenue,
           CASE WHEN list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(doc, '$.return_rate_by_payment.*'))
                THEN try_cast(doc -> '$.return_rate_by_payment' AS MAP(VARCHAR, DOUBLE)) END AS rates
    FROM (SELECT report_id, try_cast(findings_json AS JSON) AS doc FROM findings_docs)
),
complete AS (
    SELECT * EXCLUDE (is_object) FROM fields
    WHERE COLUMNS(* EXCLUDE (card_rate, upi_rate)) IS NOT NULL
      AND regexp_full_match(COLUMNS('_month$'), '[0-9]{{4}}-(0[1-9]|1[0-2])') AND COLUMNS('_month$') >= '0001'
)"""

FINDINGS_READ = f"""
WITH {DOCUMENTS}
SELECT report_id,
       CASE WHEN complete.rates IS NOT NULL THEN 'complete'
            WHEN is_object THEN 'incomplete' ELSE 'corrupt' END AS status,
       complete.* EXCLUDE (report_id, rates), cardinality(complete.rates)::INTEGER AS method_count
FROM fields LEFT JOIN complete USING (report_id)"""
