"""Data profiling and data quality checks for orders before and after cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import explode_records, make_struct
from tillbook.functions.money import total
from tillbook.functions.text import normalised_label
from tillbook.operators.groups import aggregate_groups
from tillbook.operators.joins import merge_summaries, union_tables
from tillbook.plans.cleaning import (
    NATURAL_KEY,
    deduplicate_orders,
    impute_missing_values,
    build_histogram,
    median_rating,
    normalise_payment_methods,
    quantity_fences,
)
from tillbook.schema import ORDERS
from tillbook.sources.folders import checkpoint_reliably

# Expected cleaning metrics for a small, well-formed export.
DEFAULT_EXPECTATIONS = {
    "raw_payment_spellings": 7,
    "payment_methods": 3,
    "rating_median": 3,
    "quantity_q1": 1,
    "quantity_q3": 2,
    "duplicate_orders": 5,
    "nulls_after_fill": 0,
}


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named table."""
    return union_tables(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def null_profile(orders: DataFrame) -> DataFrame:
    """Count nulls per order column as loaded, after deduplication and after imputation, in a single pass."""
    aggregates = [
        F.count("*").alias("submits"),
        F.count_if(F.col("has_no_id")).alias("null_ids"),
    ]
    deduped_orders = aggregate_groups(
        normalise_payment_methods(orders).withColumn("has_no_id", F.isnull("order_id")),
        NATURAL_KEY,
        aggregates,
    )
    submission_count = F.col("submits")

    def count_nulls(name: str) -> Column:
        null_count = (
            F.col("null_ids")
            if name == "order_id"
            else F.when(F.col(name).isNull(), submission_count)
        )
        deduped_nulls = F.count_if(null_count == submission_count)
        is_imputed = (
            F.count("rating") > 0 if name == "rating" else F.lit(name == "discount_pct")
        )
        remaining_nulls = F.when(is_imputed, 0).otherwise(deduped_nulls)
        return make_struct(
            column_name=name,
            raw_nulls=total(null_count),
            kept_nulls=deduped_nulls,
            remaining_nulls=remaining_nulls,
        )

    return deduped_orders.agg(
        F.array(*map(count_nulls, ORDERS.columns)).alias("columns")
    ).select(F.inline("columns"))


def label_counts(orders: DataFrame, label: str = "payment_method") -> DataFrame:
    """Count occurrences of each non-null value of a label column at the `raw` and `normalised` stages."""
    raw_counts = checkpoint_reliably(
        build_histogram(orders.dropna(subset=label), label)
    )
    normalised_counts = raw_counts.groupBy(normalised_label(label).alias(label)).agg(
        F.sum("order_count").alias("order_count")
    )
    return union_tables(
        counts.select(
            F.lit(stage).alias("stage"),
            "*",
            counts.agg(F.count("*")).scalar().alias("distinct_values"),
        )
        for stage, counts in (("raw", raw_counts), ("normalised", normalised_counts))
    )


def cleaning_metrics(orders: DataFrame) -> DataFrame:
    """Return one row of data quality metrics for the cleaning steps."""
    raw_labels = orders.select("payment_method").distinct()
    histogram = checkpoint_reliably(
        deduplicate_orders(orders)
        .groupBy("quantity", "discount_pct", "rating")
        .agg(F.count("*").alias("order_count"), F.sum("dropped").alias("dropped"))
    )
    nulls_per_row = F.col("discount_pct").isNull().cast("int") + F.col(
        "rating"
    ).isNull().cast("int")
    median = median_rating(histogram)
    fences = quantity_fences(histogram)
    label_metrics = raw_labels.agg(
        F.count("payment_method").alias("raw_payment_spellings"),
        F.count_distinct(normalised_label("payment_method")).alias("payment_methods"),
    )
    value_metrics = impute_missing_values(histogram, median).agg(
        median.alias("rating_median"),
        fences.column("q1").alias("quantity_q1"),
        fences.column("q3").alias("quantity_q3"),
        total("dropped").alias("duplicate_orders"),
        total(nulls_per_row * F.col("order_count")).alias("nulls_after_fill"),
    )
    return merge_summaries([label_metrics, value_metrics])


def check_expectations(metrics: DataFrame, expected: Mapping[str, float]) -> DataFrame:
    """Compare the columns of a one-row table with their expected values. A null metric fails."""
    comparison = metrics.select(
        explode_records(
            {
                "metric": name,
                "expected": float(value),
                "actual": F.col(name).cast("double"),
            }
            for name, value in expected.items()
        )
    )
    return comparison.withColumn(
        "result", F.when(F.col("actual") == F.col("expected"), "PASS").otherwise("FAIL")
    )
