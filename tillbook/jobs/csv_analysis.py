"""End-to-end analysis job that reads directly from CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.functions.money import total
from tillbook.jobs.cleaning import publish_cleaning
from tillbook.jobs.common import (
    resolve_output_folder,
    cast_decimals_to_double,
    format_small_ranking,
)
from tillbook.jobs.findings import publish_findings
from tillbook.operators.joins import merge_summaries
from tillbook.plans import charts, returns
from tillbook.plans.cleaning import quantity_fences, materialise_duplicate_flags
from tillbook.plans.findings import build_findings_cells, with_rate_columns
from tillbook.plans.revenue import monthly_revenue
from tillbook.schema import ORDERS, STORE_TABLES, TableSpec
from tillbook.shop import Shop
from tillbook.sources import csv_files, folders


def analyse_csv_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis on the CSV folders `customers`, `products` and `orders`, bypassing the store."""
    return analyse_csv_lines(
        csv_files.read_lines(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def analyse_csv_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Run the full analysis on a DataFrame of raw CSV lines.

    Writes the parsed and rejected lines, both cleaning outputs, the analysis tables, the chart series and the
    findings. Returns the findings with the counts of accepted, deduplicated and outlier orders.
    """
    spark = lines.sparkSession
    shop = accepted_shop(lines, folder)
    flagged_df = materialise_duplicate_flags(
        shop.orders.drop("line_id"), shop.customers
    )
    summary_df = build_findings_cells(shop, flagged_df)
    fences = quantity_fences(summary_df)

    deduplicated_df = flagged_df.filter(~F.col("is_duplicate"))
    return_rates_df = returns.return_rates(summary_df, ["payment_method"])
    monthly_revenue_df = monthly_revenue(summary_df, fences)
    table_builders = {
        "analysis/return_rates": lambda: return_rates_df,
        "analysis/segments": lambda: returns.return_rates(summary_df, returns.SEGMENT),
        "analysis/cod_hypothesis": lambda: returns.check_method_hypothesis(
            return_rates_df
        ),
        "analysis/correlations": lambda: returns.correlation_bands(
            returns.correlation_matrix(deduplicated_df)
        ),
        "analysis/discount_hypothesis": lambda: returns.discount_hypothesis(
            deduplicated_df
        ),
        "analysis/monthly_revenue": lambda: monthly_revenue_df,
        "charts/return_rates": lambda: format_small_ranking(
            charts.build_rate_chart(return_rates_df)
        ),
        "charts/revenue_trend": lambda: charts.build_trend_chart(monthly_revenue_df),
    }

    def write_table(name: str) -> DataFrame:
        return folders.publish(
            cast_decimals_to_double(table_builders[name]()), f"{folder}/{name}"
        )

    findings_df, *_ = run_concurrently(
        spark,
        partial(publish_findings, shop, summary_df, folder),
        partial(publish_cleaning, shop, flagged_df, folder),
        *(partial(write_table, name) for name in table_builders),
    )
    counts_df = summary_df.agg(
        total(F.col("order_count") + F.col("dropped_orders")).alias("accepted_orders"),
        total("order_count").alias("kept_orders"),
        total(F.when(fences.is_outlier(F.col("quantity")), F.col("order_count"))).alias(
            "outlier_orders"
        ),
    )
    return merge_summaries([counts_df, with_rate_columns(findings_df)])


def accepted_shop(lines: DataFrame, folder: str) -> Shop:
    """Load CSV lines into a `Shop` for analysis, enforcing only column types. Orders keep their `line_id`."""
    load_actions = (
        partial(_load_csv_table, lines, spec, folder) for spec in STORE_TABLES
    )
    return Shop(*run_concurrently(lines.sparkSession, *load_actions))


def _load_csv_table(lines: DataFrame, spec: TableSpec, folder: str) -> DataFrame:
    """Load a table's accepted rows. Dimension tables keep only the first row per key to prevent join fan-out."""
    accepted_df = csv_files.load(
        csv_files.filter_table_lines(lines, spec), spec, f"{folder}/lines/{spec.name}"
    ).accepted
    if spec is ORDERS:
        return accepted_df.select(*spec.columns, "line_id")
    first_row = F.min_by(F.struct(*spec.columns), "line_id")
    return folders.spooled(
        accepted_df.dropna(subset=spec.key)
        .groupBy(spec.key)
        .agg(first_row.alias("row"))
        .select("row.*")
    )
