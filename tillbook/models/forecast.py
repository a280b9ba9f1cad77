"""Short-term forecast of non-bulk demand: each category's recent level, scaled by shop-wide weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.plans.cleaning import deduplicate_orders, quantity_fences
from tillbook.plans.summary import roll_up, summarise
from tillbook.shop import Shop
from tillbook.sources.folders import checkpoint_reliably

# Use whole weeks to weight weekdays equally. The level shifts through the year, while the weekly pattern is stable.
LEVEL_DAYS = 6 * 7
SEASONALITY_DAYS = 52 * 7


def forecast_category_revenue(
    shop: Shop, start_date: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily non-bulk revenue per category. The forecast uses data before `start_date`."""
    priced_orders = shop.with_value(
        deduplicate_orders(shop.orders), "category", how="left"
    )
    summary = checkpoint_reliably(
        summarise(priced_orders, "category", "order_date", "quantity")
    )
    non_bulk = summary.filter(
        F.col("category").isNotNull()
        & ~quantity_fences(summary).is_outlier(F.col("quantity"))
    )

    age_days = F.datediff(F.lit(start_date), "order_date")
    days_on_sale = F.greatest(F.least(F.max(age_days), F.lit(LEVEL_DAYS)), F.lit(1))
    level = (
        total(F.when(age_days.between(1, LEVEL_DAYS), F.col("revenue"))).cast("double")
        / days_on_sale
    )
    horizon = F.sequence(F.lit(start_date), F.lit(start_date + timedelta(days - 1)))
    baseline = (
        non_bulk.groupBy("category")
        .agg(level.alias("level"))
        .withColumn("order_date", F.explode(horizon))
    )

    forecast = F.col("level") * _weekday_factor(
        non_bulk.filter(age_days.between(1, SEASONALITY_DAYS))
    )
    actuals = roll_up(non_bulk.filter(age_days <= 0), "category", "order_date")
    return baseline.join(actuals, ["category", "order_date"], "left").select(
        "category",
        F.col("order_date").alias("forecast_day"),
        F.coalesce("revenue", F.lit(0)).alias("actual_revenue"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"),
    )


def _weekday_factor(history: DataFrame) -> Column:
    """Return the seasonal index for the weekday of `order_date`, or 1 if any weekday lacks positive revenue."""
    sales = dict(
        history.groupBy(F.weekday("order_date")).agg(F.sum("revenue")).collect()
    )
    if len(sales) < 7 or min(sales.values()) <= 0:
        return F.lit(1.0)
    return F.lit(
        [float(7 * sales[weekday] / sum(sales.values())) for weekday in range(7)]
    )[F.weekday("order_date")]
