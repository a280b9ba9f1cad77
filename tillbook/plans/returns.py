"""Returns analysis: return rates by segment, correlations and hypothesis checks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import round_money, rate_pct, total
from tillbook.functions.text import format_signed
from tillbook.operators.correlation import correlate, correlate_weighted, strength_band
from tillbook.operators.ranking import max_by_score
from tillbook.plans.cleaning import (
    deduplicate_orders,
    impute_missing_values,
    build_histogram,
    median_rating,
)
from tillbook.plans.summary import roll_up, summarise
from tillbook.shop import Shop
from tillbook.sources.folders import checkpoint_reliably

SEGMENT = ("payment_method", "city_tier")
CORRELATED_COLUMNS = ("rating", "returned", "discount_pct", "quantity")

# Correlations closer to 0 than this are floating-point noise.
_EPSILON = 1e-9


def return_rate() -> Column:
    """Compute the return rate of a summary row as a percentage."""
    return rate_pct(F.col("returned_orders"), F.col("decided_orders")).alias(
        "return_rate_pct"
    )


def return_rates(
    cells: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute order counts and the return rate per key within each `by` group, excluding rows with null `keys`."""
    groups = roll_up(cells.dropna(subset=list(keys)), *by, *keys)
    return groups.select(*by, *keys, "order_count", "returned_orders", return_rate())


def return_rates_by_method(orders: DataFrame) -> DataFrame:
    """Compute the return rate per payment method over deduplicated orders."""
    return return_rates(
        summarise(deduplicate_orders(orders), "payment_method"), ["payment_method"]
    )


def build_segment_cells(shop: Shop) -> DataFrame:
    """Aggregate deduplicated orders with a matching customer by payment method and city tier."""
    return summarise(
        deduplicate_orders(
            shop.orders, shop.customer_columns("city_tier", how="inner")
        ),
        *SEGMENT,
    )


def method_return_rate(method: str) -> Column:
    """Build an aggregate expression that selects one payment method's return rate, or null if it has no orders."""
    return F.max(F.when(F.col("payment_method") == method, F.col("return_rate_pct")))


def check_method_hypothesis(rates: DataFrame, method: str = "COD") -> DataFrame:
    """Check whether `method` has a strictly higher rounded return rate than all others. This is not a significance test."""
    other_rate = F.when(F.col("payment_method") != method, F.col("return_rate_pct"))
    is_highest = method_return_rate(method) > F.max(other_rate)
    return rates.agg(
        method_return_rate(method).alias(f"{method.lower()}_rate"),
        max_by_score("payment_method", other_rate, "payment_method").alias(
            "other_method"
        ),
        F.max(other_rate).alias("other_rate"),
        F.when(is_highest, "Confirmed").when(~is_highest, "Rejected").alias("verdict"),
    )


def tier_drilldown(cells: DataFrame, method: str = "COD") -> DataFrame:
    """Break down a payment method's return rate by city tier, with the blended rate for comparison."""
    method_cells = cells.filter(F.col("payment_method") == method).dropna(
        subset="city_tier"
    )
    tiers = checkpoint_reliably(roll_up(method_cells, "city_tier"))
    blended_rate = roll_up(tiers).select(return_rate()).scalar()
    return tiers.select(
        "city_tier",
        "order_count",
        "returned_orders",
        return_rate(),
        blended_rate.alias("blended_rate_pct"),
    )


def find_riskiest_segment(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the method and tier with the highest rounded return rate per group, with no minimum sample size."""
    segments = return_rates(cells, SEGMENT, by)
    segment = F.struct(*segments.columns[len(by) :])
    riskiest = segments.groupBy(*by).agg(
        max_by_score(segment, F.col("return_rate_pct"), *SEGMENT).alias("segment")
    )
    return riskiest.filter(F.col("segment").isNotNull()).select(*by, "segment.*")


def returns_cube(shop: Shop) -> DataFrame:
    """Compute return rate, revenue and returned revenue for every grouping set of category, method and tier.

    Orders are pre-aggregated so that the cube does not expand each order into eight rows.
    """
    deduped_orders = deduplicate_orders(
        shop.orders, shop.customer_columns("city_tier", how="inner")
    )
    cells = summarise(
        shop.with_value(deduped_orders, "category", how="inner"),
        "category",
        *SEGMENT,
        "returned",
    )
    return cells.cube("category", *SEGMENT).agg(
        F.sum("order_count").alias("order_count"),
        rate_pct(F.sum("returned_orders"), F.sum("decided_orders")).alias(
            "return_rate_pct"
        ),
        round_money(F.sum("revenue")).alias("revenue"),
        round_money(total(F.when(F.col("returned") == 1, F.col("revenue")))).alias(
            "returned_revenue"
        ),
    )


def correlation_matrix(deduped_orders: DataFrame) -> DataFrame:
    """Compute Pearson's `r` for every ordered pair of rating, returned, discount and quantity, after imputation."""
    histogram = checkpoint_reliably(
        build_histogram(deduped_orders, *CORRELATED_COLUMNS)
    )
    pairs = list(product(CORRELATED_COLUMNS, repeat=2))
    return correlate_weighted(
        impute_missing_values(histogram, median_rating(histogram)), pairs, "order_count"
    ).drop("pair_count")


def correlation_bands(matrix: DataFrame) -> DataFrame:
    """Return each pair of distinct columns once, with a strength label and `r` formatted as signed text."""
    columns = F.lit(list(CORRELATED_COLUMNS))
    r = F.col("r")
    pairs = matrix.filter(
        F.array_position(columns, F.col("column_a"))
        < F.array_position(columns, F.col("column_b"))
    )
    return pairs.withColumns({"band": strength_band(r), "r_text": format_signed(r, 3)})


def discount_hypothesis(deduped_orders: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Check whether discounts correlate with returns. The verdict uses `abs(r)`; the sign of `r` gives the direction."""
    histogram = build_histogram(
        deduped_orders.fillna({"discount_pct": 0}), "discount_pct", "returned"
    )
    is_negligible = F.abs("r") < threshold
    verdict = F.when(is_negligible, "Busted").when(~is_negligible, "Supported")
    return correlate_weighted(
        histogram, [("discount_pct", "returned")], "order_count"
    ).select(F.col("pair_count").alias("order_count"), "r", verdict.alias("verdict"))


def observed_correlations(deduped_orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations per group from observed values only, without imputation."""
    correlations = correlate(
        deduped_orders, list(combinations(CORRELATED_COLUMNS, 2)), by
    )
    return correlations.withColumn(
        "r", F.when(F.abs("r") < _EPSILON, 0.0).otherwise(F.col("r"))
    )
