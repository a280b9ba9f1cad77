"""Customer segmentation by order frequency, spend and return rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.kmeans import cluster
from tillbook.plans.cleaning import deduplicate_orders
from tillbook.plans.summary import summarise
from tillbook.shop import Shop
from tillbook.sources.folders import spooled


def customer_segments(shop: Shop, segments: int = 5) -> DataFrame:
    """Assign a `segment` to each known customer who ordered a known product. Higher segments order more often."""
    customer_totals = summarise(
        shop.with_value(deduplicate_orders(shop.orders), how="inner"), "customer_id"
    )
    profiles = spooled(
        customer_totals.join(shop.customers, "customer_id", "left_semi").select(
            "customer_id",
            "order_count",
            F.col("revenue").cast("double").alias("total_spend"),
            F.try_divide("returned_orders", "decided_orders").alias("return_share"),
        )
    )
    # Order count and spend are long-tailed; log-transform them so a few large accounts do not dominate the segments.
    features = [
        F.log1p("order_count"),
        F.log1p(F.greatest("total_spend", F.lit(0.0))),
        F.col("return_share"),
    ]
    return profiles.withColumn("segment", cluster(profiles, features, segments))
