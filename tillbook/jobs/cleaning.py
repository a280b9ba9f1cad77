"""Jobs that clean orders and report on removed duplicates, imputed values and flagged outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.jobs.common import resolve_output_folder, cast_decimals_to_double
from tillbook.narration import notes
from tillbook.operators.joins import union_tables
from tillbook.plans import cleaning, outliers
from tillbook.plans.revenue import reconcile_revenue
from tillbook.plans.summary import summarise
from tillbook.shop import Shop
from tillbook.sources.folders import publish
from tillbook.sources.inputs import read_shop, read_table


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalised `cleaned_orders` table, and the removed duplicates as `duplicate_audit`."""
    shop = read_shop(spark, data_dir)
    flagged = cleaning.materialise_duplicate_flags(shop.orders, shop.customers)
    return cast_decimals_to_double(
        publish_cleaning(shop, flagged, resolve_output_folder(spark, output_dir))
    )


def publish_cleaning(shop: Shop, flagged: DataFrame, folder: str) -> DataFrame:
    """Write both cleaning outputs with exact decimals from materialised duplicate flags. Return the cleaned orders."""
    cleaned_df, _ = run_concurrently(
        flagged.sparkSession,
        lambda: publish(
            cleaning.cleaned_orders(shop, flagged), f"{folder}/cleaned_orders"
        ),
        lambda: publish(
            cleaning.duplicate_audit(shop, flagged), f"{folder}/duplicate_audit"
        ),
    )
    return cleaned_df


def read_cleaning_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union both cleaning outputs as flagged orders, so later stages need not deduplicate or join again."""
    return union_tables(
        spark.read.parquet(f"{folder}/{name}").withColumns(
            cleaning.duplicate_flag_columns(F.lit(is_duplicate))
        )
        for name, is_duplicate in (("cleaned_orders", False), ("duplicate_audit", True))
    )


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each order that duplicates an earlier order under a different ID."""
    flagged = cleaning.flag_duplicates(read_table(spark, data_dir, "shop_orders"))
    return flagged.select(
        "order_id", "payment_method", "first_order_id", "submit_number", "is_duplicate"
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate order with its value and the ID of the retained order."""
    shop = read_shop(spark, data_dir)
    return cast_decimals_to_double(
        cleaning.duplicate_audit(shop, cleaning.flag_duplicates(shop.orders))
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that duplicate orders account for the entire difference between raw and cleaned revenue."""
    shop = read_shop(spark, data_dir)
    summary_df = summarise(
        shop.with_value(cleaning.deduplicate_orders(shop.orders), how="left")
    )
    return cast_decimals_to_double(reconcile_revenue(shop, summary_df))


def reconciliation_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a note explaining the difference between raw and cleaned revenue."""
    return notes.reconciliation_note(read_shop(spark, data_dir))


def rating_fill_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing rating with the product's median rating."""
    return cleaning.impute_ratings_by_product(
        read_table(spark, data_dir, "shop_orders")
    )


def quantity_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR fences used to detect order quantity outliers."""
    return outliers.quantity_summary(read_table(spark, data_dir, "shop_orders"))


def outlier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose quantity is outside the IQR fences."""
    shop = read_shop(spark, data_dir)
    return cast_decimals_to_double(
        outliers.find_bulk_orders(shop, outliers.compute_quantity_fences(shop.orders))
    )


def outlier_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a note explaining how quantity outliers affect the peak revenue month."""
    return notes.outlier_note(read_shop(spark, data_dir))


def value_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's revenue from order value outliers."""
    return cast_decimals_to_double(
        outliers.summarise_value_outliers(read_shop(spark, data_dir))
    )


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim order value outliers per category until none remain, exposing those masked by more extreme values."""
    return cast_decimals_to_double(
        outliers.trim_value_outliers(read_shop(spark, data_dir))
    )


def approx_value_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly order value quartiles and IQR fences with a quantile sketch."""
    return outliers.approximate_value_fences(read_shop(spark, data_dir))
