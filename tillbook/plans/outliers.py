"""Outlier detection: bulk quantities across the shop, and extreme order values within a category or month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, year_month
from tillbook.functions.money import round_money, total
from tillbook.operators.fences import Fences
from tillbook.operators.quantiles import approximate_fences
from tillbook.operators.ranked_values import RankedValues
from tillbook.plans.cleaning import (
    deduplicate_orders,
    build_histogram,
    kept_orders,
    quantity_fences,
)
from tillbook.shop import Shop
from tillbook.sources.folders import checkpoint_reliably


def compute_quantity_fences(orders: DataFrame) -> Fences:
    """Deduplicate raw orders and compute their quantity outlier fences."""
    return quantity_fences(build_histogram(deduplicate_orders(orders), "quantity"))


def quantity_summary(orders: DataFrame) -> DataFrame:
    """Return one row with the quantity quartiles, IQR and fences, and the deduplicated order and outlier counts."""
    histogram = checkpoint_reliably(
        build_histogram(deduplicate_orders(orders), "quantity")
    )
    fences = quantity_fences(histogram)
    return histogram.agg(
        total("order_count").alias("kept_orders"),
        fences.column("q1"),
        fences.column("q3"),
        (fences.column("q3") - fences.column("q1")).alias("iqr"),
        fences.column("lower_fence"),
        fences.column("upper_fence"),
        total(F.when(fences.is_outlier(F.col("quantity")), F.col("order_count"))).alias(
            "outlier_orders"
        ),
    )


def find_bulk_orders(shop: Shop, fences: Fences) -> DataFrame:
    """Return deduplicated orders whose quantity is outside the fences.

    Duplicates share a quantity, so the filter can be pushed down ahead of deduplication.
    """
    quantity = F.col("quantity")
    outliers = kept_orders(shop.orders.filter(fences.is_outlier(quantity)))
    side = F.when(quantity < fences.column("lower_fence"), "low").otherwise("high")
    return shop.with_value(outliers, how="left").select(
        "order_id", "order_date", "quantity", side.alias("side"), "order_value"
    )


def summarise_value_outliers(shop: Shop) -> DataFrame:
    """Compute exact order value fences per category, with the count and revenue of outlier orders."""
    renames = {
        "row_count": "order_count",
        "outlier_rows": "outlier_orders",
        "outlier_sum": "outlier_revenue",
    }
    return (
        _rank_values_by_category(shop)
        .outliers()
        .withColumn("outlier_sum", round_money("outlier_sum"))
        .withColumnsRenamed(renames)
    )


def trim_value_outliers(shop: Shop) -> DataFrame:
    """Iteratively trim outliers per category until none remain, since large outliers can mask smaller ones."""
    renames = {"removed_rows": "removed_orders", "remaining_rows": "remaining_orders"}
    return _rank_values_by_category(shop).trimmed().withColumnsRenamed(renames)


def _rank_values_by_category(shop: Shop) -> RankedValues:
    priced = shop.with_value(deduplicate_orders(shop.orders), "category", how="inner")
    return RankedValues(priced, "category", "order_value")


def approximate_value_fences(shop: Shop) -> DataFrame:
    """Compute approximate order value quartiles and fences per month."""
    priced = shop.with_value(deduplicate_orders(shop.orders), how="inner")
    return approximate_fences(
        priced, [month_start("order_date").alias("month")], "order_value"
    ).select(
        year_month("month").alias("year_month"),
        F.col("row_count").alias("order_count"),
        "q1",
        F.col("median").alias("median_value"),
        "q3",
        "lower_fence",
        "upper_fence",
    )
