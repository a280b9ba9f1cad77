"""Order cleaning: normalise labels, deduplicate, then impute missing values.

The sequence matters. Duplicate submissions often spell labels differently, so normalisation comes first.
A null discount must not match a discount of 0 during deduplication, so imputation comes last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import year_month
from tillbook.functions.text import normalised_label
from tillbook.operators.fences import Fences
from tillbook.operators.groups import Dimension, aggregate_groups
from tillbook.operators.joins import fits_broadcast, lookup
from tillbook.operators.quantiles import (
    exact_quantiles,
    compute_exact_fences,
    quantiles_by,
)
from tillbook.operators.ranking import number_in_groups
from tillbook.schema import CUSTOMERS, ORDERS, PRODUCTS
from tillbook.shop import Shop
from tillbook.sources.folders import checkpoint_reliably, spooled

# Deduplication key: every column except the order id, with null-safe equality. The date comes first because
# sorts compare only the first key's leading bytes cheaply, and ids share a common prefix.
NATURAL_KEY = (
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "discount_pct",
    "payment_method",
    "rating",
    "returned",
)

_MEDIAN = {"median": 0.5}
_CUSTOMER_ROWS = "customer_rows"


def normalise_payment_methods(orders: DataFrame) -> DataFrame:
    """Normalise each payment method to its canonical spelling."""
    return orders.withColumn("payment_method", normalised_label("payment_method"))


def kept_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the smallest `order_id` and counting the removed duplicates in `dropped`.

    Partial aggregation merges duplicates before the shuffle, so a heavily duplicated order causes no skew.
    """
    return _merge_duplicates(orders, F.min("order_id").alias("order_id"))


def deduplicate_orders(
    orders: DataFrame, customers: Dimension | None = None
) -> DataFrame:
    """Deduplicate like `kept_orders`, but omit `order_id` so Spark can use hash instead of sort aggregation."""
    return _merge_duplicates(orders, customers=customers)


def _merge_duplicates(
    orders: DataFrame, *aggregates: Column, customers: Dimension | None = None
) -> DataFrame:
    duplicate_count = (F.count("*") - 1).alias("dropped")
    deduped_orders = aggregate_groups(
        normalise_payment_methods(orders),
        NATURAL_KEY,
        [duplicate_count, *aggregates],
        customers,
    )
    return deduped_orders.withColumn("is_duplicate", F.lit(False))


def flag_duplicates(orders: DataFrame, customers: Dimension | None = None) -> DataFrame:
    """Normalise every row and add its `submit_number`, its group's `first_order_id` and an `is_duplicate` flag."""
    sort_order = [F.asc_nulls_last("order_id")]
    numbered = number_in_groups(
        normalise_payment_methods(orders),
        NATURAL_KEY,
        sort_order,
        label="order_id",
        dimension=customers,
    )
    renames = {"place": "submit_number", "first_label": "first_order_id"}
    return numbered.withColumns(
        duplicate_flag_columns(F.col("place") > 1)
    ).withColumnsRenamed(renames)


def materialise_duplicate_flags(
    orders: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Materialise `flag_duplicates` for reuse. `first_order_id` is null on retained rows, where it equals `order_id`.

    If `customers` is too large to broadcast, matching rows are stored with each order for `with_customer` to read.
    They are stored as an array, so duplicate customer rows cannot cause an order to be counted twice.
    """
    customer_dimension = None
    if customers is not None and not fits_broadcast(customers):
        customer_rows = F.collect_list(
            F.struct(*customers.drop("customer_id").columns)
        ).alias(_CUSTOMER_ROWS)
        customer_dimension = Dimension(
            customers.groupBy("customer_id").agg(customer_rows), "customer_id", "left"
        )
    duplicate_of = F.when(F.col("is_duplicate"), F.col("first_order_id"))
    return spooled(
        flag_duplicates(orders, customer_dimension).withColumn(
            "first_order_id", duplicate_of
        )
    )


def with_customer(shop: Shop, orders: DataFrame, *columns: str) -> DataFrame:
    """Add customer columns, with nulls for unmatched customers.

    The join is skipped if `materialise_duplicate_flags` already stored the customer rows.
    """
    if _CUSTOMER_ROWS not in orders.columns:
        return shop.with_customer(orders, *columns, how="left")
    exploded = orders.withColumn(_CUSTOMER_ROWS, F.explode_outer(_CUSTOMER_ROWS))
    return exploded.withColumns(
        {name: F.col(_CUSTOMER_ROWS)[name] for name in columns}
    ).drop(_CUSTOMER_ROWS)


def duplicate_flag_columns(is_duplicate: Column) -> dict[str, Column]:
    """Return the flag columns that summaries use to distinguish retained rows from duplicates."""
    return {"is_duplicate": is_duplicate, "dropped": is_duplicate.cast("long")}


def build_histogram(orders: DataFrame, *columns: str) -> DataFrame:
    """Compute the `order_count` per combination of values, which is sufficient for medians and quartiles."""
    return orders.groupBy(*columns).agg(F.count("*").alias("order_count"))


def quantity_fences(histogram: DataFrame) -> Fences:
    """Compute the outlier fences that identify bulk orders, from any table with `quantity` and `order_count`."""
    return compute_exact_fences(histogram, "quantity", "order_count")


def median_rating(histogram: DataFrame) -> Column:
    """Return the median non-null rating as a literal column, from any table with `rating` and `order_count`."""
    return F.lit(
        exact_quantiles(histogram, "rating", "order_count", _MEDIAN)["median"]
    ).cast("double")


def impute_missing_values(df: DataFrame, median: Column) -> DataFrame:
    """Fill null discounts with 0 and null ratings with `median`, casting ratings to double."""
    return df.fillna({"discount_pct": 0}).withColumn(
        "rating", F.coalesce(F.col("rating").cast("double"), median)
    )


def cleaned_orders(shop: Shop, flagged_orders: DataFrame) -> DataFrame:
    """Build the denormalised cleaned table: deduplicate, impute, price, join both dimensions and flag bulk orders.

    `flagged_orders` is read twice, so it should come from `materialise_duplicate_flags`.
    """
    deduped_orders = flagged_orders.filter(~F.col("is_duplicate")).select(
        *ORDERS.columns, *({_CUSTOMER_ROWS} & set(flagged_orders.columns))
    )
    histogram = checkpoint_reliably(
        build_histogram(deduped_orders, "quantity", "rating")
    )
    priced = shop.with_value(
        impute_missing_values(deduped_orders, median_rating(histogram)),
        "product_name",
        "category",
        how="left",
    )
    return with_customer(shop, priced, *CUSTOMERS.columns[1:]).select(
        *ORDERS.columns,
        *PRODUCTS.columns[1:],
        *CUSTOMERS.columns[1:],
        "order_value",
        quantity_fences(histogram).is_outlier(F.col("quantity")).alias("is_outlier"),
        year_month("order_date").alias("year_month"),
    )


def duplicate_audit(shop: Shop, flagged_orders: DataFrame) -> DataFrame:
    """Return the duplicates found by `flag_duplicates`, each with its value and the id of the retained order."""
    priced = shop.with_value(flagged_orders.filter("is_duplicate"), how="left")
    return priced.select(
        *ORDERS.columns, F.col("first_order_id").alias("kept_order_id"), "order_value"
    )


def impute_ratings_by_product(orders: DataFrame) -> DataFrame:
    """Deduplicate orders and fill null ratings with the product median, falling back to the global median.

    The `source` column records where each rating came from.
    """
    deduped_orders = spooled(
        kept_orders(orders).select("order_id", "product_id", "rating")
    )
    histogram = checkpoint_reliably(
        build_histogram(deduped_orders, "product_id", "rating")
    )
    medians = spooled(
        quantiles_by(histogram, "product_id", "rating", "order_count", _MEDIAN)
    )
    candidates = {
        "given": F.col("rating").cast("double"),
        "product": F.col("median"),
        "global": median_rating(histogram),
    }
    source = F.coalesce(
        *(F.when(value.isNotNull(), name) for name, value in candidates.items()),
        F.lit("none"),
    )
    return lookup(deduped_orders, medians, "product_id", "left").select(
        "order_id",
        "product_id",
        F.coalesce(*candidates.values()).alias("filled_rating"),
        source.alias("source"),
    )
