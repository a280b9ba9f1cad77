"""Jobs that analyse returns on cleaned orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.common import (
    resolve_output_folder,
    cast_decimals_to_double,
    format_small_ranking,
)
from tillbook.plans import charts, returns
from tillbook.plans.cleaning import deduplicate_orders
from tillbook.sources.folders import publish
from tillbook.sources.inputs import read_shop, read_table


def return_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate for each payment method."""
    rates = returns.return_rates_by_method(read_table(spark, data_dir, "shop_orders"))
    return cast_decimals_to_double(rates).withColumn(
        "return_share", F.col("returned_orders") / F.col("order_count")
    )


def cod_hypothesis(
    spark: SparkSession, data_dir: str, method: str = "COD"
) -> DataFrame:
    """Test whether one payment method has a higher return rate than all others."""
    rates = returns.return_rates_by_method(read_table(spark, data_dir, "shop_orders"))
    return cast_decimals_to_double(returns.check_method_hypothesis(rates, method))


def rate_chart_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data for the return rate bar chart to `charts/return_rates`."""
    chart = charts.build_rate_chart(
        returns.return_rates_by_method(read_table(spark, data_dir, "shop_orders"))
    )
    return publish(
        format_small_ranking(chart),
        f"{resolve_output_folder(spark, output_dir)}/charts/return_rates",
    )


def segment_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates by payment method and city tier."""
    return cast_decimals_to_double(
        returns.return_rates(
            returns.build_segment_cells(read_shop(spark, data_dir)), returns.SEGMENT
        )
    )


def cod_tier_drilldown(
    spark: SparkSession, data_dir: str, method: str = "COD"
) -> DataFrame:
    """Break down one payment method's return rate by city tier."""
    return cast_decimals_to_double(
        returns.tier_drilldown(
            returns.build_segment_cells(read_shop(spark, data_dir)), method
        )
    )


def highest_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segment (payment method and city tier) with the highest return rate."""
    return cast_decimals_to_double(
        returns.find_riskiest_segment(
            returns.build_segment_cells(read_shop(spark, data_dir))
        )
    )


def returns_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns and returned revenue by category, payment method and city tier, with all subtotals."""
    return cast_decimals_to_double(returns.returns_cube(read_shop(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between rating, returned, discount and quantity."""
    return returns.correlation_matrix(
        deduplicate_orders(read_table(spark, data_dir, "shop_orders"))
    )


def correlation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each pairwise correlation as negligible, weak, moderate or strong."""
    return returns.correlation_bands(correlation_matrix(spark, data_dir))


def discount_hypothesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether discounts are correlated with returns."""
    return returns.discount_hypothesis(
        deduplicate_orders(read_table(spark, data_dir, "shop_orders"))
    )


def correlations_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rating, returned, discount and quantity per product, excluding nulls pairwise."""
    return returns.observed_correlations(
        deduplicate_orders(read_table(spark, data_dir, "shop_orders")), ["product_id"]
    )
