"""Streaming tables built on the checkout feed of new orders. Rows with the same `order_id` are duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.functions.dates import MICROS_PER_HOUR, micros_between, utc_day
from tillbook.functions.money import round_money
from tillbook.operators.fences import Fences
from tillbook.operators.joins import union_tables
from tillbook.plans.cleaning import NATURAL_KEY, normalise_payment_methods
from tillbook.plans.merges import FEED_COLUMNS, with_refusal
from tillbook.shop import Shop
from tillbook.sources.versioned import BatchLog
from tillbook.streaming.live import (
    StreamingTable,
    RunningTotals,
    deduplicate_stream,
    staged,
)

LATE_AFTER_HOURS = 24


def is_late() -> Column:
    """Flag late-arriving orders using the row's own timestamps, so the result is independent of processing time."""
    return (
        micros_between("placed_at", "received_at") > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )


def order_ingest(feed: DataFrame, shop: Shop, output_dir: str) -> StreamingTable:
    """Deduplicate, normalise and validate incoming orders.

    Valid orders are priced and written to `accepted`; invalid orders go to `quarantine` with a rejection reason.
    """
    spark = feed.sparkSession
    base_schema = f"{feed.schema.toDDL()}, status string, is_late boolean"
    accepted = BatchLog(
        spark, f"{output_dir}/accepted", f"{base_schema}, order_value decimal(29,4)"
    )
    quarantine = BatchLog(spark, f"{output_dir}/quarantine", base_schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_shop = Shop(
            shop.customers, shop.products, staged(spark, batch_df, output_dir)
        )
        status = F.coalesce("reason", F.lit("accepted"))
        validated = with_refusal(
            normalise_payment_methods(batch_shop.orders), batch_shop
        ).withColumns({"status": status, "is_late": is_late()})
        is_valid = F.col("reason").isNull()
        run_concurrently(
            spark,
            lambda: accepted.write(
                batch_shop.with_value(validated.filter(is_valid), how="inner"), batch_id
            ),
            lambda: quarantine.write(validated.filter(~is_valid), batch_id),
        )

    def read() -> DataFrame:
        orders = union_tables([accepted.read(), quarantine.read()])
        return orders.select(
            "order_id",
            "order_date",
            "status",
            "payment_method",
            "order_value",
            "is_late",
        )

    return StreamingTable(deduplicate_stream(feed), write_batch, read, output_dir)


def double_submits(feed: DataFrame, output_dir: str) -> StreamingTable:
    """Detect orders submitted under multiple IDs, regardless of the time between submissions."""
    key_columns = [name for name in NATURAL_KEY if name in FEED_COLUMNS]
    duplicate_groups = (
        normalise_payment_methods(deduplicate_stream(feed.drop("received_at")))
        .groupBy(*key_columns)
        .agg(
            F.min("order_id").alias("first_order_id"),
            F.count("*").alias("submits"),
            F.min("placed_at").alias("first_placed_at"),
            F.max("placed_at").alias("last_placed_at"),
        )
        .filter(F.col("submits") > 1)
    )
    log = BatchLog(feed.sparkSession, f"{output_dir}/groups", duplicate_groups.schema)
    return StreamingTable(
        duplicate_groups,
        log.write,
        lambda: log.latest(key_columns).drop(*key_columns),
        output_dir,
    )


def daily_revenue(feed: DataFrame, shop: Shop, output_dir: str) -> StreamingTable:
    """Aggregate order counts and revenue by UTC day and category.

    Late-arriving orders are totalled in separate columns and attributed to the day they were placed.
    """
    spark = feed.sparkSession
    totals = RunningTotals(
        spark,
        f"{output_dir}/daily_totals",
        "placed_day date, category string, order_count bigint, revenue decimal(38,4), "
        "late_orders bigint, late_revenue decimal(38,4)",
        keys=["placed_day", "category"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_shop = Shop(
            shop.customers, shop.products, staged(spark, batch_df, output_dir)
        )
        is_late_order = F.col("is_late")
        order_value = F.col("order_value")
        increments = {
            "order_count": (~is_late_order).cast("long"),
            "revenue": F.when(~is_late_order, order_value).otherwise(0),
            "late_orders": is_late_order.cast("long"),
            "late_revenue": F.when(is_late_order, order_value).otherwise(0),
        }
        totals.add(
            batch_shop.with_value(
                batch_shop.orders, "category", how="inner"
            ).withColumns(increments),
            batch_id,
        )

    def read() -> DataFrame:
        return totals.read().withColumns(
            {name: round_money(name) for name in ("revenue", "late_revenue")}
        )

    orders = feed.dropna(subset=["quantity", "product_id"]).select(
        "order_id",
        "product_id",
        "quantity",
        "discount_pct",
        utc_day("placed_at").alias("placed_day"),
        is_late().alias("is_late"),
    )
    return StreamingTable(deduplicate_stream(orders), write_batch, read, output_dir)


def bulk_order_alerts(
    feed: DataFrame, bounds: Fences, output_dir: str
) -> StreamingTable:
    """Emit one alert per order with an outlier quantity. Only outliers are kept in the state store."""
    outliers = feed.filter(bounds.is_outlier(F.col("quantity"))).select(
        "order_id", "customer_id", "quantity", "placed_at"
    )
    alerts = deduplicate_stream(outliers).select(
        "*", bounds.column("lower_fence"), bounds.column("upper_fence")
    )
    log = BatchLog(feed.sparkSession, f"{output_dir}/alerts", alerts.schema)
    return StreamingTable(
        alerts, log.write, lambda: log.read().drop("batch_id"), output_dir
    )
