"""Report jobs over the store's uncleaned orders, run individually or as a suite."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.jobs.common import (
    resolve_output_folder,
    cast_decimals_to_double,
    format_small_ranking,
)
from tillbook.jobs.store import add_loyalty_tier
from tillbook.operators.joins import union_tables
from tillbook.plans import reports
from tillbook.plans.revenue import ReconciliationError
from tillbook.schema import CUSTOMERS
from tillbook.shop import Shop
from tillbook.sources.folders import publish, spooled
from tillbook.sources.inputs import read_shop, read_table
from tillbook.sources.store import Store

TOP_CUSTOMERS = 5
PAGE_OFFSET, PAGE_SIZE = 2, 3
NAME_PATTERNS = ("An%", "él%", "%MOR %", "_a%vik", "%, jr.", "guest checkout")

# The column summed for each report's control total, which lets consumers detect an incomplete or corrupt copy.
CONTROL_COLUMNS = {
    "order_totals": "total_revenue",
    "rating_coverage": "rated_rows",
    "return_rate_by_city": "returned_orders",
    "top_customers": "total_spend",
    "customer_page": "total_spend",
    "category_revenue": "category_revenue",
    "loyalty_tier_counts": "customer_count",
}


def priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders that have a matching customer and product with category, city and net value."""
    return cast_decimals_to_double(reports.priced_orders(read_shop(spark, data_dir)))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count, total revenue and average order value."""
    return cast_decimals_to_double(reports.order_totals(read_shop(spark, data_dir)))


def rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated and unrated orders."""
    return reports.rating_coverage(read_table(spark, data_dir, "shop_orders"))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers who have never placed an order."""
    shop = read_shop(spark, data_dir)
    return reports.customers_without_orders(shop.customers, shop.orders)


def customers_not_in_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers without orders, using the stricter null semantics of SQL's NOT IN."""
    shop = read_shop(spark, data_dir)
    return reports.customers_not_in_orders(shop.customers, shop.orders)


def idle_customer_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers without orders by anti join and by NOT IN, in the stored and staged tables.

    Null join keys in the staged data make the two counts differ.
    """

    def count_for_source(source: str) -> DataFrame:
        customers, orders = (
            read_table(spark, data_dir, f"{source}_{name}")
            for name in ("customers", "orders")
        )
        return reports.count_customers_without_orders(customers, orders).select(
            F.lit(source).alias("source"), "*"
        )

    return union_tables(map(count_for_source, ("shop", "staged")))


def return_rate_by_city(
    spark: SparkSession, data_dir: str, above_pct: float = 20.0
) -> DataFrame:
    """Rank the cities whose return rate exceeds `above_pct` percent."""
    shop = read_shop(spark, data_dir)
    return format_small_ranking(
        reports.return_rate_by_city(
            shop.customers, reports.customer_activity(shop.orders), above_pct
        )
    )


def top_customers(
    spark: SparkSession, data_dir: str, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """List the top customers by total spend."""
    return customer_page(spark, data_dir, offset=0, limit=limit)


def customer_page(
    spark: SparkSession,
    data_dir: str,
    offset: int = PAGE_OFFSET,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Fetch one page of the spend ranking."""
    return cast_decimals_to_double(
        reports.spend_page(
            _compute_customer_spend(read_shop(spark, data_dir)), limit, offset
        )
    )


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers with orders by spend, so that pagination only needs a filter."""
    return cast_decimals_to_double(
        reports.rank_by_spend(_compute_customer_spend(read_shop(spark, data_dir)))
    )


def _compute_customer_spend(shop: Shop) -> DataFrame:
    return reports.customer_spend(
        shop.customers,
        reports.customer_activity(shop.with_value(shop.orders, how="inner")),
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the product categories by revenue."""
    return format_small_ranking(reports.category_revenue(read_shop(spark, data_dir)))


def customers_by_initial(
    spark: SparkSession, data_dir: str, letter: str = "A"
) -> DataFrame:
    """Find customers by the first letter of their name, ignoring case and accents."""
    return reports.customers_by_initial(
        read_table(spark, data_dir, "shop_customers"), letter
    )


def customer_name_search(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = NAME_PATTERNS
) -> DataFrame:
    """Match full customer names against LIKE patterns, ignoring case and accents."""
    return reports.find_customers_by_name(
        read_table(spark, data_dir, "shop_customers"), patterns
    )


def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct customer acquisition sources."""
    return format_small_ranking(
        reports.distinct_sources(read_table(spark, data_dir, "shop_customers"))
    )


def loyalty_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Gold and Silver customers."""
    customers = read_table(spark, data_dir, "shop_customers")
    return reports.loyalty_tier_counts(
        customers.withColumn("loyalty_tier", reports.loyalty_tier())
    )


def report_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all ten reports under `reports/`, reconcile them, and return their row counts and control totals."""
    return publish_reports(
        read_shop(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def publish_reports(shop: Shop, folder: str) -> DataFrame:
    """Publish the report suite for `shop`. Raises `ReconciliationError` if reports that should match differ."""
    spark = shop.orders.sparkSession
    published: dict[str, DataFrame] = {}

    def write_report(
        name: str, build_report: Callable[..., DataFrame], *args: object
    ) -> None:
        published[name] = publish(build_report(*args), f"{folder}/reports/{name}")

    def write_customer_reports() -> None:
        """Write four customer reports from a single scan of the orders."""
        activity = spooled(
            reports.customer_activity(shop.with_value(shop.orders, how="left"))
        )
        spend = reports.customer_spend(shop.customers, activity)
        run_concurrently(
            spark,
            partial(
                write_report, "top_customers", reports.spend_page, spend, TOP_CUSTOMERS
            ),
            partial(
                write_report,
                "customer_page",
                reports.spend_page,
                spend,
                PAGE_SIZE,
                PAGE_OFFSET,
            ),
            partial(
                write_report,
                "customers_without_orders",
                reports.customers_without_orders,
                shop.customers,
                activity,
            ),
            partial(
                write_report,
                "return_rate_by_city",
                reports.return_rate_by_city,
                shop.customers,
                activity,
            ),
        )

    def write_loyalty_report() -> None:
        store = Store(spark, f"{folder}/report_store")
        store.create(CUSTOMERS)
        store.replace(CUSTOMERS, shop.customers)
        write_report(
            "loyalty_tier_counts", reports.loyalty_tier_counts, add_loyalty_tier(store)
        )

    not_in_customers, *_ = run_concurrently(
        spark,
        partial(spooled, reports.customers_not_in_orders(shop.customers, shop.orders)),
        write_customer_reports,
        write_loyalty_report,
        partial(write_report, "order_totals", reports.order_totals, shop),
        partial(write_report, "rating_coverage", reports.rating_coverage, shop.orders),
        partial(write_report, "category_revenue", reports.category_revenue, shop),
        partial(
            write_report,
            "customers_by_initial",
            reports.customers_by_initial,
            shop.customers,
        ),
        partial(
            write_report, "distinct_sources", reports.distinct_sources, shop.customers
        ),
    )
    expected_page = published["top_customers"].filter(F.col("position") > PAGE_OFFSET)
    _require_same_rows(
        published["customer_page"],
        expected_page,
        "the page and the tail of the top list",
    )
    _require_same_rows(
        published["customers_without_orders"],
        not_in_customers,
        "the two lists of idle customers",
    )
    control_totals = union_tables(
        _compute_control_totals(name, df) for name, df in sorted(published.items())
    )
    return publish(control_totals, f"{folder}/report_controls")


def _compute_control_totals(name: str, rows: DataFrame) -> DataFrame:
    control_total = (
        F.sum(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else F.lit(None)
    )
    return rows.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        control_total.cast("double").alias("control_total"),
    )


def _require_same_rows(left: DataFrame, right: DataFrame, description: str) -> None:
    signed_rows = left.withColumn("side", F.lit(1)).unionByName(
        right.withColumn("side", F.lit(-1))
    )
    if (
        not signed_rows.groupBy(*left.columns)
        .agg(F.sum("side").alias("surplus"))
        .filter("surplus != 0")
        .isEmpty()
    ):
        raise ReconciliationError(f"{description} differ")
