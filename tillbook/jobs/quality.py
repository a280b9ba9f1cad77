"""Read-only data quality jobs for incoming data and store tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import constraints
from tillbook.operators.joins import union_tables
from tillbook.operators.ranking import paginate
from tillbook.plans import profiling
from tillbook.schema import ORDERS, STORE_TABLES, TableSpec
from tillbook.sources import csv_files
from tillbook.sources.folders import spooled
from tillbook.sources.inputs import read_staged_tables, read_table, table_path


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the staged tables."""
    return _check_staged_tables(spark, data_dir, constraints.key_violations)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the staged tables."""
    return _check_staged_tables(spark, data_dir, constraints.null_violations)


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged values that violate the store schema's length or type constraints."""
    return _check_staged_tables(spark, data_dir, constraints.type_violations)


def _check_staged_tables(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    return union_tables(
        check(df, spec).select(F.lit(f"staged_{spec.name}").alias("table_name"), "*")
        for spec, df in read_staged_tables(spark, data_dir).items()
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged orders whose customer or product is missing from the staged parent tables."""
    staged_tables = read_staged_tables(spark, data_dir)
    return constraints.foreign_key_violations(
        staged_tables[ORDERS], ORDERS, staged_tables
    )


def store_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a store load: list each staged row that would be rejected and the reason, without modifying the store."""
    staged_tables = read_staged_tables(spark, data_dir)
    checked_tables = {
        parent: spooled(constraints.screen(staged_tables[parent], parent, {}))
        for parent in ORDERS.parents
    }
    valid_parents = {
        parent: df.filter(F.isnull("reason")) for parent, df in checked_tables.items()
    }
    checked_tables[ORDERS] = constraints.screen(
        staged_tables[ORDERS], ORDERS, valid_parents
    )
    return union_tables(
        df.select(
            F.lit(spec.name).alias("table_name"),
            "row_id",
            F.col(spec.key).alias("key_value"),
            "reason",
        )
        for spec, df in checked_tables.items()
    ).dropna(subset="reason")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's columns, inferred types and null counts to show schema drift."""
    return csv_files.infer_columns(read_table(spark, data_dir, "csv_lines"))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected CSV lines by file and reason, with the first line id so that the sender can fix them."""
    lines = read_table(spark, data_dir, "csv_lines")
    parsed = union_tables(
        csv_files.parse_typed_lines(csv_files.filter_table_lines(lines, spec), spec)
        for spec in STORE_TABLES
    )
    counts = parsed.groupBy("file_name", "reason").agg(
        F.count("reason").alias("rejected_lines"),
        F.min("line_id").alias("first_line_id"),
    )
    return counts.filter(F.col("rejected_lines") > 0)


def returned_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per order file where `returned` is valid, null, invalid, or defaulted because the column is absent."""
    lines = csv_files.filter_table_lines(
        read_table(spark, data_dir, "csv_lines"), ORDERS
    )
    usage = csv_files.summarise_default_usage(lines, ORDERS.field("returned"))
    return usage.withColumnRenamed("default_valued_rows", "not_returned_rows")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the three store tables directly from their Parquet files."""
    names = [f"shop_{spec.name}" for spec in STORE_TABLES]
    return profiling.table_shapes(
        {name: spark.read.parquet(table_path(data_dir, name)) for name in names}
    )


def preview_orders(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the first `limit` raw orders by `order_id`."""
    return paginate(read_table(spark, data_dir, "shop_orders"), ["order_id"], limit)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per order column in the raw data, after deduplication and after imputation."""
    return profiling.null_profile(read_table(spark, data_dir, "shop_orders"))


def payment_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per payment method value before and after normalisation."""
    return profiling.label_counts(read_table(spark, data_dir, "shop_orders"))


def expectation_checks(
    spark: SparkSession,
    data_dir: str,
    expected: Mapping[str, float] = profiling.DEFAULT_EXPECTATIONS,
) -> DataFrame:
    """Compare each cleaning metric with its expected value and mark it PASS or FAIL."""
    metrics = profiling.cleaning_metrics(read_table(spark, data_dir, "shop_orders"))
    return profiling.check_expectations(metrics, expected)
