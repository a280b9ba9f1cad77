"""Streaming tables for rating and return updates, which may arrive late, duplicated, or before their order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import explode_records
from tillbook.functions.dates import MICROS_PER_DAY, periods_since_epoch
from tillbook.functions.money import rate_pct
from tillbook.operators.joins import lookup, union_tables
from tillbook.plans.cleaning import normalise_payment_methods
from tillbook.plans.merges import apply_changes, latest_changes
from tillbook.plans.returns import SEGMENT
from tillbook.sources.patched import PatchedTable
from tillbook.streaming.live import (
    StreamingTable,
    RunningTotals,
    deduplicate_stream,
    staged,
)


class UpdatedOrders:
    """An orders table where each micro-batch scans only its order ID range and upserts only the affected rows."""

    def __init__(self, orders: DataFrame, output_dir: str):
        self.columns = orders.columns
        audit_columns = {
            "update_count": F.lit(0).cast("long"),
            "last_changed_at": F.lit(None).cast("timestamp"),
        }
        self.table = PatchedTable(
            orders.withColumns(audit_columns), f"{output_dir}/orders", "order_id"
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert the orders in `changes`. Each row aggregates all updates to an order, so replays are idempotent."""
        affected_orders = self.table.rows_for(changes).select(*self.columns)
        self.table.upsert(apply_changes(affected_orders.join(changes, "order_id")))

    def changed(self) -> DataFrame:
        """Return the current state of orders with at least one update."""
        return self.table.read().filter(F.col("update_count") > 0)

    def current(self) -> DataFrame:
        """Return the current state of all orders."""
        return self.table.read().select(*self.columns)


def order_updates(
    updates: DataFrame, orders: DataFrame, output_dir: str
) -> StreamingTable:
    """Merge updates into a stored copy of the orders, keeping the latest change by event time, not arrival time."""
    orders_table = UpdatedOrders(orders, output_dir)
    changes = (
        deduplicate_stream(updates)
        .groupBy("order_id")
        .agg(
            *latest_changes(),
            F.count("*").alias("update_count"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_table.merge(staged(orders.sparkSession, batch_df, output_dir))

    def read() -> DataFrame:
        return orders_table.changed().select(
            "order_id", "rating", "returned", "update_count", "last_changed_at"
        )

    return StreamingTable(changes, write_batch, read, output_dir)


def return_rates(
    feed: DataFrame,
    updates: DataFrame,
    customers: DataFrame,
    output_dir: str,
    return_days: int = 30,
) -> StreamingTable:
    """Compute return rates by payment method and city tier.

    Only returns reported within `return_days` of the order are counted.
    """
    spark = feed.sparkSession
    totals = RunningTotals(
        spark,
        f"{output_dir}/segment_totals",
        "payment_method string, city_tier int, order_count bigint, returned_orders bigint",
        keys=SEGMENT,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        city_tiers = customers.select("customer_id", "city_tier")
        events = lookup(
            staged(spark, batch_df, output_dir), city_tiers, "customer_id", "inner"
        )
        is_return = F.col("event") == "returned"
        increments = {
            "order_count": (~is_return).cast("long"),
            "returned_orders": is_return.cast("long"),
        }
        totals.add(events.withColumns(increments), batch_id)

    def read() -> DataFrame:
        return totals.read().withColumn(
            "return_rate_pct", rate_pct(F.col("returned_orders"), F.col("order_count"))
        )

    # An order's events are re-emitted whenever its aggregate is updated, so deduplicate to avoid double counting.
    return StreamingTable(
        deduplicate_stream(_order_events(feed, updates, return_days * MICROS_PER_DAY)),
        write_batch,
        read,
        output_dir,
    )


def _order_events(feed: DataFrame, updates: DataFrame, window_micros: int) -> DataFrame:
    """Emit the `placed` and `returned` events for each order affected by a micro-batch.

    A stream-stream join would keep every update in state and send all rows for a hot key to one task. Instead,
    event time is bucketed into periods the length of the return window. An order's window spans the end of its
    own period and the start of the next, so only the last return in its own period and the first in the next
    are needed. Min and max need no deduplication state and are partially aggregated before the shuffle.
    """
    orders = normalise_payment_methods(
        feed.dropna(subset=["payment_method", "customer_id"])
    ).select(
        "order_id",
        periods_since_epoch("placed_at", window_micros).alias("period"),
        F.unix_micros("placed_at").alias("placed"),
        "customer_id",
        "payment_method",
    )
    period = periods_since_epoch("changed_at", window_micros)
    changed_micros = F.unix_micros("changed_at")
    null_long = F.lit(None).cast("long")
    returns = updates.filter(F.col("returned") == 1).select(
        "order_id",
        explode_records(
            [
                {
                    "period": period,
                    "in_own_period": changed_micros,
                    "in_next_period": null_long,
                },
                {
                    "period": period - 1,
                    "in_own_period": null_long,
                    "in_next_period": changed_micros,
                },
            ]
        ),
    )
    placed_micros = F.min("placed")
    is_returned = (F.max("in_own_period") >= placed_micros) | (
        F.min("in_next_period") <= placed_micros + window_micros
    )
    events = F.array_compact(
        F.array(
            F.when(placed_micros.isNotNull(), "placed"), F.when(is_returned, "returned")
        )
    )
    return (
        union_tables([orders, returns])
        .groupBy("order_id", "period")
        .agg(
            *(F.min(name).alias(name) for name in ("customer_id", "payment_method")),
            events.alias("events"),
        )
        .select(
            "order_id",
            "customer_id",
            "payment_method",
            F.explode("events").alias("event"),
        )
    )
