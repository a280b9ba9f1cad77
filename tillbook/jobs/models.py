"""Jobs that fit a model to the cleaned orders. Results are deterministic across runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.common import cast_decimals_to_double
from tillbook.models import customers, forecast, orders, return_odds
from tillbook.sources.inputs import read_shop, read_table

HOLD_OUT_FROM = date(2026, 4, 1)
FORECAST_FROM = date(2026, 6, 3)


def return_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how cash on delivery, city tier and discount each change the odds of a return."""
    return return_odds.fit_return_odds(read_shop(spark, data_dir))


def return_risk_scores(
    spark: SparkSession, data_dir: str, scored_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Score recent orders by return probability, so that high-risk orders can be confirmed first."""
    return orders.predict_return_risk(read_shop(spark, data_dir), scored_from)


def rating_prediction(
    spark: SparkSession, data_dir: str, tested_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict missing ratings from order, product and customer features."""
    return orders.predict_ratings(
        read_table(spark, data_dir, "shop_orders"), tested_from
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment customers by order frequency, spend and returns."""
    return customers.customer_segments(read_shop(spark, data_dir), segments)


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM, days: int = 28
) -> DataFrame:
    """Forecast each category's daily revenue, excluding bulk orders."""
    return cast_decimals_to_double(
        forecast.forecast_category_revenue(read_shop(spark, data_dir), first_day, days)
    )
