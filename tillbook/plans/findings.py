"""Findings: the key metrics a narrative can cite, for the whole shop or per group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import round_money, rate_pct, total
from tillbook.operators.fences import Fences
from tillbook.operators.joins import merge_summaries
from tillbook.plans.cleaning import deduplicate_orders, with_customer
from tillbook.plans.returns import SEGMENT, find_riskiest_segment
from tillbook.plans.revenue import monthly_revenue, find_peak_months
from tillbook.plans.summary import summarise
from tillbook.shop import Shop
from tillbook.sources.folders import checkpoint_reliably

# The payment methods whose return rates are part of the findings.
REPORTED_METHODS = ("COD", "CARD", "UPI")


def build_shop_cells(shop: Shop, by: Sequence[str] = ()) -> DataFrame:
    """Run `build_findings_cells` on a shop's raw orders, deduplicating and joining customers in a single shuffle."""
    customers = shop.customer_columns(
        *_missing_dimension_columns(shop.orders, shop.customers, *by, "city_tier"),
        how="left",
    )
    return build_findings_cells(shop, deduplicate_orders(shop.orders, customers), by)


def build_findings_cells(
    shop: Shop, orders: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate deduplicated or flagged orders into the checkpointed summary that all findings derive from.

    `by` may contain order, product or customer columns.
    """
    if customer_columns := _missing_dimension_columns(
        orders, shop.customers, *by, "city_tier"
    ):
        orders = with_customer(shop, orders, *customer_columns)
    return build_cells_from_enriched(
        shop.with_value(
            orders,
            *_missing_dimension_columns(orders, shop.products.drop("price"), *by),
            how="left",
        ),
        by,
    )


def _missing_dimension_columns(
    orders: DataFrame, dimension: DataFrame, *required_columns: str
) -> list[str]:
    return [
        name
        for name in dimension.columns
        if name in required_columns and name not in orders.columns
    ]


def build_cells_from_enriched(
    enriched_orders: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the same summary as `build_findings_cells` from orders that are already enriched.

    The orders must have `order_value` and, on non-duplicate rows, `city_tier`.
    """
    group_keys = dict.fromkeys([*by, *SEGMENT, "quantity"])
    return checkpoint_reliably(
        summarise(
            enriched_orders, *group_keys, month_start("order_date").alias("month")
        )
    )


def findings(cells: DataFrame, fences: Fences, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of findings per group, or exactly one row if `by` is empty.

    A metric with no underlying orders is null. Orders with a null in any `by` column are excluded.
    """
    if by:
        cells = cells.dropna(subset=list(by))
    segment = find_riskiest_segment(cells, by).select(
        *by,
        F.col("payment_method").alias("segment_method"),
        F.col("city_tier").alias("segment_tier"),
        F.col("return_rate_pct").alias("segment_rate"),
    )
    peaks = find_peak_months(monthly_revenue(cells, fences, by), by).select(
        *by,
        F.col("true_month").alias("true_peak_month"),
        F.col("true_revenue").alias("true_peak_revenue"),
        F.col("apparent_month").alias("inflated_month"),
        "apparent_revenue",
        "corrected_revenue",
    )
    return merge_summaries([_totals_and_rates(cells, by), segment, peaks], by)


def _totals_and_rates(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    def compute_return_rate(method: str) -> Column:
        matches_method = F.col("payment_method") == method
        returned_count, known_status_count = (
            F.sum(F.when(matches_method, F.col(name)))
            for name in ("returned_orders", "decided_orders")
        )
        return rate_pct(returned_count, known_status_count)

    cleaned_revenue = round_money(total("revenue"))
    raw_revenue = round_money(total("revenue") + total("dropped_revenue"))
    rates = F.create_map(
        *chain.from_iterable(
            (F.lit(method), compute_return_rate(method)) for method in REPORTED_METHODS
        )
    )
    return cells.groupBy(*by).agg(
        cleaned_revenue.alias("cleaned_revenue"),
        raw_revenue.alias("raw_revenue"),
        (raw_revenue - cleaned_revenue).alias("delta"),
        rates.alias("rates"),
    )


def method_rate(method: str) -> Column:
    """Extract a payment method's entry from the findings' `rates` map, as a column such as `cod_rate`."""
    return F.try_element_at("rates", F.lit(method)).alias(f"{method.lower()}_rate")


def with_rate_columns(df: DataFrame) -> DataFrame:
    """Flatten the `rates` map into one column per reported method."""
    rates_index = df.columns.index("rates")
    return df.select(
        *df.columns[:rates_index],
        *map(method_rate, REPORTED_METHODS),
        *df.columns[rates_index + 1 :],
    )
