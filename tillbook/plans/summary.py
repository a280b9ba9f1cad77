"""Additive summaries of cleaned orders.

Deduplication shuffles the whole orders table, so it should run once per job. An analysis therefore
pre-aggregates the orders into a small summary table and reuses it for each rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total

MEASURES = (
    "order_count",
    "dropped_orders",
    "decided_orders",
    "returned_orders",
    "revenue",
    "dropped_revenue",
)


def summarise(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the output of `deduplicate_orders`, `kept_orders` or `flag_duplicates` to one row per key.

    `order_count`, `returned_orders` and `revenue` exclude duplicates, and `decided_orders` counts non-duplicate
    orders with a known return status. Revenue measures are unrounded and included only if `order_value` is present.
    """
    is_retained = ~F.col("is_duplicate")
    dropped_count = F.col("dropped")
    returned = F.when(is_retained, F.col("returned"))
    measures = {
        "order_count": F.count_if(is_retained),
        "dropped_orders": total(dropped_count),
        "decided_orders": F.count(returned),
        "returned_orders": total(returned),
    }
    if "order_value" in orders.columns:
        value = F.col("order_value")
        measures["revenue"] = total(F.when(is_retained, value))
        measures["dropped_revenue"] = total(
            F.when(dropped_count > 0, value * dropped_count)
        )
    return orders.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def roll_up(summary_df: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate a summary to the coarser grain given by `keys`."""
    return summary_df.groupBy(*keys).agg(
        *(total(name).alias(name) for name in MEASURES if name in summary_df.columns)
    )
