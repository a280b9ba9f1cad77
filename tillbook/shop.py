"""The star schema used by reports and analyses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.functions.money import order_value
from tillbook.operators.groups import Dimension
from tillbook.operators.joins import lookup


@dataclass(frozen=True, eq=False)
class Shop:
    """The raw orders fact table and its two dimensions, loaded from Parquet exports, the store or CSV files.

    Each dimension has one row per key. An order may reference a missing customer or product:
    `how="left"` keeps unmatched orders with null dimension columns, and `how="inner"` drops them.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    def customer_columns(self, *columns: str, how: str) -> Dimension:
        """Return a customer dimension to join during deduplication, avoiding a second shuffle of the orders."""
        return Dimension(
            self.customers.select("customer_id", *columns), "customer_id", how
        )

    def with_customer(self, df: DataFrame, *columns: str, how: str) -> DataFrame:
        """Join customer columns onto a DataFrame derived from the orders."""
        return lookup(
            df, *self.customer_columns(*columns, how=how), keys_like=self.orders
        )

    def with_product(self, df: DataFrame, *columns: str, how: str) -> DataFrame:
        """Join product columns onto a DataFrame derived from the orders."""
        products = self.products.select("product_id", *columns)
        return lookup(df, products, "product_id", how, keys_like=self.orders)

    def with_value(self, df: DataFrame, *columns: str, how: str) -> DataFrame:
        """Join product columns and `price` onto orders and compute the unrounded `order_value`."""
        return self.with_product(df, *columns, "price", how=how).withColumn(
            "order_value", order_value()
        )
