"""A materialised monthly revenue table, refreshed incrementally from batches of new and late-arriving orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.functions.columns import all_of
from tillbook.operators.joins import (
    anti_join_batch,
    semi_join_batch,
    in_batch_range,
    union_tables,
)
from tillbook.plans.cleaning import (
    NATURAL_KEY,
    deduplicate_orders,
    duplicate_flag_columns,
    normalise_payment_methods,
    quantity_fences,
)
from tillbook.plans.merges import CHANGEABLE, in_batches, with_defaults
from tillbook.plans.revenue import build_month_cells, monthly_revenue
from tillbook.schema import ORDERS
from tillbook.shop import Shop
from tillbook.sources.folders import freeing_scratch, spooled
from tillbook.sources.versioned import BatchLog, SnapshotTable

_CELLS = "month date, quantity int, order_count bigint, revenue decimal(38,4)"


class MonthlyRevenueTable:
    """Cleaned monthly revenue for the shop's orders and all subsequently applied batches.

    A batch can shift the outlier fences and so change the corrected revenue of every month. Revenue is
    therefore stored by month and quantity, and monthly totals are derived from that small aggregate after each batch.
    A batch is committed only when the monthly table is replaced; partial writes from an interrupted run are overwritten.
    """

    def __init__(self, shop: Shop, base_path: str):
        spark = shop.orders.sparkSession
        self.shop = shop
        self.months = SnapshotTable(spark, f"{base_path}/months")
        self.cells = BatchLog(spark, f"{base_path}/cells", _CELLS)
        self.applied = BatchLog(
            spark, f"{base_path}/applied_orders", shop.orders.schema
        )

    def build(self) -> None:
        """Write the initial snapshot from the shop's orders, unless one already exists."""
        if self.months.version() == 0:
            self._commit(deduplicate_orders(self.shop.orders))

    def catch_up(self, feed: DataFrame, num_batches: int = 2) -> None:
        """Apply feed orders with new ids, in batches covering equal intervals of `received_at`.

        Progress is tracked by the log of applied orders rather than a watermark, so late data is never dropped.
        The shop's orders are searched once for all batches.
        """
        with freeing_scratch(feed.sparkSession):
            _, pending = run_concurrently(
                feed.sparkSession, self.build, lambda: self._pending(feed)
            )
            if not pending.isEmpty():
                for batch in in_batches(pending, "received_at", num_batches):
                    self._add(batch)

    def read(self) -> DataFrame:
        return self.months.read()

    def _pending(self, feed: DataFrame) -> DataFrame:
        """Return distinct feed orders with new ids, flagging duplicates of the shop's orders in `has_twin`.

        Scans are limited to the feed's id and date ranges. Feed orders are unrated and not returned, so only
        stored orders in that state can match on the natural key.
        """
        existing_orders = union_tables([self.shop.orders, self._applied()]).filter(
            in_batch_range(feed, "order_id")
        )
        incoming_orders = feed.dropna(subset="order_id").drop("placed_at").distinct()
        new_orders = spooled(
            normalise_payment_methods(
                with_defaults(
                    anti_join_batch(incoming_orders, existing_orders, ["order_id"])
                )
            )
        )
        has_default_values = all_of(
            F.col(name).eqNullSafe(ORDERS.field(name).default) for name in CHANGEABLE
        )
        match_candidates = deduplicate_orders(
            self.shop.orders.filter(
                has_default_values & in_batch_range(new_orders, "order_date")
            )
        )
        duplicates = semi_join_batch(
            new_orders,
            semi_join_batch(
                match_candidates, new_orders, NATURAL_KEY, nulls_equal=True
            ),
            NATURAL_KEY,
            nulls_equal=True,
        )
        return spooled(
            new_orders.join(
                duplicates.select("order_id", F.lit(True).alias("has_twin")),
                "order_id",
                "left",
            )
        )

    def _applied(self) -> DataFrame:
        return self.applied.read().filter(F.col("batch_id") < self.months.version())

    def _add(self, batch: DataFrame) -> None:
        applied_keys = (
            self._applied()
            .filter(in_batch_range(batch, "order_date"))
            .select(*NATURAL_KEY)
            .distinct()
        )
        candidate_keys = (
            batch.filter(F.isnull("has_twin")).select(*NATURAL_KEY).distinct()
        )
        self.applied.write(
            batch.sortWithinPartitions("order_date"), self.months.version()
        )
        self._commit(
            anti_join_batch(
                candidate_keys, applied_keys, NATURAL_KEY, nulls_equal=True
            ).withColumns(duplicate_flag_columns(F.lit(False)))
        )

    def _commit(self, deduped_orders: DataFrame) -> None:
        self.cells.write(
            build_month_cells(self.shop, deduped_orders), batch_id=self.months.version()
        )
        cells = self.cells.read()
        self.months.replace(
            monthly_revenue(cells, quantity_fences(cells)).select(
                "year_month",
                F.col("order_count").alias("kept_orders"),
                "revenue",
                F.coalesce("corrected_revenue", F.lit(0)).alias("corrected_revenue"),
            )
        )
