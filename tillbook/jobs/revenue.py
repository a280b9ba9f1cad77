"""Jobs that analyse revenue by month, customer and cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.common import resolve_output_folder, cast_decimals_to_double
from tillbook.plans import charts, reports, revenue
from tillbook.plans.cleaning import deduplicate_orders, quantity_fences
from tillbook.sources.folders import checkpoint_reliably, publish
from tillbook.sources.inputs import read_shop


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cleaned revenue per month, with and without bulk orders."""
    return cast_decimals_to_double(_compute_monthly_revenue(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak revenue month before and after excluding bulk orders (quantity outliers)."""
    return cast_decimals_to_double(
        revenue.find_peak_months(_compute_monthly_revenue(spark, data_dir))
    )


def trend_chart_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly revenue excluding outliers, with its peak labelled, to `charts/revenue_trend`."""
    chart = cast_decimals_to_double(
        charts.build_trend_chart(_compute_monthly_revenue(spark, data_dir))
    )
    return publish(
        chart, f"{resolve_output_folder(spark, output_dir)}/charts/revenue_trend"
    )


def _compute_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = read_shop(spark, data_dir)
    monthly_aggregates = checkpoint_reliably(
        revenue.build_month_cells(shop, deduplicate_orders(shop.orders))
    )
    return revenue.monthly_revenue(
        monthly_aggregates, quantity_fences(monthly_aggregates)
    )


def top_customers_by_city(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """List each city's top customers by spend, after deduplicating orders."""
    shop = read_shop(spark, data_dir)
    activity = reports.customer_activity(
        shop.with_value(deduplicate_orders(shop.orders), how="inner")
    )
    spend = reports.customer_spend(shop.customers, activity, "city")
    return cast_decimals_to_double(reports.top_spenders_by(spend, "city", limit))


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts, revenue and return rates by acquisition source and signup month."""
    return cast_decimals_to_double(
        revenue.acquisition_cohorts(read_shop(spark, data_dir))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyer count for each category, per month and overall."""
    return revenue.estimate_distinct_buyers(read_shop(spark, data_dir))
