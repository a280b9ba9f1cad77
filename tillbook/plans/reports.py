"""The shop's standard reports, computed on raw orders including duplicates and bulk orders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import evaluate_once, make_struct
from tillbook.functions.money import (
    charged_percent,
    round_money,
    percent_of_price,
    rate_pct,
    rounded_ratio,
    total,
)
from tillbook.functions.text import (
    folded,
    fold_text_column,
    matches_wildcards,
    starts_with_letter,
)
from tillbook.operators.joins import union_tables
from tillbook.operators.ranking import paginate, top_per_group, with_position
from tillbook.session import ship_library_to_workers
from tillbook.shop import Shop


def compute_raw_totals(shop: Shop) -> DataFrame:
    """Return one row with the count and unrounded `revenue` of orders that match a product.

    Revenue is null if no orders match.
    """
    product_totals = shop.orders.groupBy("product_id").agg(
        F.count("*").alias("orders"), F.sum(charged_percent()).alias("percent")
    )
    return product_totals.join(shop.products, "product_id").agg(
        total("orders").alias("total_orders"),
        F.sum(percent_of_price(F.col("percent"))).alias("revenue"),
    )


def order_totals(shop: Shop) -> DataFrame:
    """Compute the order count, revenue and average order value."""
    return compute_raw_totals(shop).select(
        "total_orders",
        round_money("revenue").alias("total_revenue"),
        rounded_ratio(F.col("revenue"), F.col("total_orders"), 2).alias(
            "avg_order_value"
        ),
    )


def rating_coverage(orders: DataFrame) -> DataFrame:
    """Count orders with and without a rating."""
    row_count = F.count("*")
    rated_count = F.count("rating")
    return orders.agg(
        row_count.alias("total_rows"),
        rated_count.alias("rated_rows"),
        (row_count - rated_count).alias("unrated_diff"),
    )


def customer_activity(orders: DataFrame) -> DataFrame:
    """Count orders per customer, and sum `returned` and `order_value` if those columns are present.

    Reports join customers to this aggregate rather than to the orders, so hot keys cannot skew the join.
    """
    sums = [
        F.sum(name).alias(name)
        for name in ("returned", "order_value")
        if name in orders.columns
    ]
    return orders.groupBy("customer_id").agg(F.count("*").alias("orders"), *sums)


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers with no orders, using an anti join."""
    buyer_ids = orders.select("customer_id").distinct()
    return customers.join(buyer_ids, "customer_id", "left_anti").select(
        "customer_id", "name"
    )


def customers_not_in_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers with no orders under SQL `NOT IN` semantics: no rows if any order has a null `customer_id`.

    Spark's own `NOT IN` broadcasts all order keys regardless of size, so the semantics are implemented explicitly.
    """
    counts = orders.agg(
        make_struct(rows=F.count("*"), keys=F.count("customer_id"))
    ).scalar()
    row_count = F.col("counts.rows")
    non_null_key_count = F.col("counts.keys")
    satisfies_not_in = (
        F.col("customer_id").isNotNull()
        & F.col("orders").isNull()
        & (non_null_key_count == row_count)
    )
    joined = customers.join(
        customer_activity(orders.select("customer_id")), "customer_id", "left"
    )
    return (
        joined.withColumn("counts", counts)
        .filter(satisfies_not_in | (row_count == 0))
        .select("customer_id", "name")
    )


def count_customers_without_orders(
    customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row counting customer rows with no orders under both anti join and `NOT IN` semantics."""
    tables = {"customers": customers, "orders": orders}
    tagged_keys = union_tables(
        df.select("customer_id", F.lit(1).alias(name)) for name, df in tables.items()
    )
    key_counts = tagged_keys.groupBy("customer_id").agg(
        total("customers").alias("customers"), total("orders").alias("orders")
    )
    is_null_key = F.col("customer_id").isNull()
    has_no_orders = F.col("orders") == 0
    unmatched_count = total(F.when(is_null_key | has_no_orders, F.col("customers")))
    null_key_count = total(F.when(is_null_key, F.col("orders")))
    not_in_count = (
        F.when(total("orders") == 0, total("customers"))
        .when(null_key_count > 0, 0)
        .otherwise(total(F.when(~is_null_key & has_no_orders, F.col("customers"))))
    )
    return key_counts.agg(
        unmatched_count.alias("unmatched_rows"),
        not_in_count.alias("not_in_rows"),
        null_key_count.alias("null_order_keys"),
        (unmatched_count == not_in_count).alias("agree"),
    )


def return_rate_by_city(
    customers: DataFrame, activity: DataFrame, above_pct: float = 20
) -> DataFrame:
    """Rank the cities whose rounded return rate exceeds `above_pct`, highest rate first."""
    cities = (
        activity.join(customers, "customer_id")
        .groupBy("city")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("returned").alias("returned_orders"),
        )
        .withColumn(
            "return_rate_pct", rate_pct(F.col("returned_orders"), F.col("total_orders"))
        )
        .filter(F.col("return_rate_pct") > above_pct)
    )
    return with_position(cities, [F.desc("return_rate_pct"), "city"]).select(
        "city", "position", *cities.columns[1:]
    )


def customer_spend(
    customers: DataFrame, activity: DataFrame, *columns: str
) -> DataFrame:
    """Return the `name`, requested columns and rounded `total_spend` of each customer with a priced order."""
    buyers = activity.dropna(subset="order_value").join(customers, "customer_id")
    return buyers.select(
        "customer_id", "name", *columns, round_money("order_value").alias("total_spend")
    )


def _spend_sort_order() -> list[Column]:
    """Order by descending spend, breaking ties by id so that pages are deterministic and never overlap."""
    return [F.desc("total_spend"), F.asc("customer_id")]


def spend_page(spend: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """Return one page of the `customer_spend` ranking."""
    return paginate(spend, _spend_sort_order(), limit, offset)


def rank_by_spend(spend: DataFrame) -> DataFrame:
    """Rank all `customer_spend` rows by descending spend."""
    return with_position(spend, _spend_sort_order())


def top_spenders_by(spend: DataFrame, group_column: str, limit: int) -> DataFrame:
    """Return the top `limit` rows of `customer_spend` within each group."""
    ranked = top_per_group(spend, [group_column], _spend_sort_order(), limit)
    return ranked.select(group_column, "position", "customer_id", "name", "total_spend")


def priced_orders(shop: Shop) -> DataFrame:
    """Inner join orders to customers and products, and add the order value.

    Customers are joined first because that join may shuffle, and order rows are narrowest before pricing.
    """
    orders = shop.orders.drop("rating", "returned")
    orders_with_city = shop.with_customer(orders, "city", "city_tier", how="inner")
    return shop.with_value(orders_with_city, "category", how="inner").select(
        *orders.columns, "category", "price", "city", "city_tier", "order_value"
    )


def category_revenue(shop: Shop) -> DataFrame:
    """Rank categories by revenue from orders with a matching customer."""
    categories = (
        priced_orders(shop)
        .groupBy("category")
        .agg(
            F.count("*").alias("order_count"),
            round_money(F.sum("order_value")).alias("category_revenue"),
        )
    )
    ranked = with_position(categories, [F.desc("category_revenue"), "category"])
    return ranked.select("category", "position", "order_count", "category_revenue")


def customers_by_initial(customers: DataFrame, letter: str = "A") -> DataFrame:
    """Return customers whose name starts with `letter`, ignoring case and accents."""
    return customers.filter(starts_with_letter("name", letter)).select(
        "customer_id", "name"
    )


def find_customers_by_name(customers: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """For each distinct wildcard `pattern`, return customers whose whole name matches, ignoring case and accents.

    All patterns are evaluated in a single scan, and each name is normalised only once.
    """
    ship_library_to_workers(customers.sparkSession)
    names = customers.select(
        "customer_id", "name", evaluate_once(folded=fold_text_column(F.col("name")))
    )
    match_exprs = [
        F.when(matches_wildcards(F.col("folded"), folded(pattern)), pattern)
        for pattern in dict.fromkeys(patterns)
    ]
    matched_patterns = F.array_compact(F.array(*match_exprs).cast("array<string>"))
    return names.select(
        F.explode(matched_patterns).alias("pattern"), "customer_id", "name"
    )


def distinct_sources(customers: DataFrame) -> DataFrame:
    """Return the distinct acquisition sources, numbered in ascending order."""
    return with_position(
        customers.select("acquisition_source").distinct(), ["acquisition_source"]
    )


def loyalty_tier() -> Column:
    """Classify customers in tier 1 cities as Gold, and all others as Silver."""
    return F.when(F.col("city_tier") == 1, "Gold").otherwise("Silver")


def loyalty_tier_counts(customers: DataFrame) -> DataFrame:
    """Count customers per `loyalty_tier`."""
    return customers.groupBy("loyalty_tier").agg(F.count("*").alias("customer_count"))
