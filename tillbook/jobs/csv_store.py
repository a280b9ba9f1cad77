"""Jobs that load the store directly from CSV files and reconcile its revenue with the analysis layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.jobs.common import resolve_output_folder, cast_decimals_to_double
from tillbook.jobs.csv_analysis import accepted_shop
from tillbook.jobs.reports import publish_reports
from tillbook.jobs.store import load_counts, load_store
from tillbook.operators.constraints import REFUSAL_REASONS
from tillbook.operators.joins import merge_summaries, union_tables
from tillbook.plans.revenue import build_revenue_bridge
from tillbook.schema import ORDERS, STORE_TABLES, TableSpec
from tillbook.shop import Shop
from tillbook.sources import csv_files, folders


def load_csv_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the store from the CSV folders `customers`, `products` and `orders`, and write its reports.

    Lines are ordered by file name, then by position in the file. Rejected lines go to `quarantine/` with their
    file name and rejection reason. The result accounts for every line, and includes the default counts, null
    counts and revenue of the loaded orders.
    """
    folder = resolve_output_folder(spark, output_dir)
    staged_tables = _parse_staged_tables(csv_files.read_lines(spark, data_dir))
    store, rejected_by_table = load_store(staged_tables, folder)
    publish_reports(Shop(*map(store.read, STORE_TABLES)), folder)

    def get_load_counts(spec: TableSpec) -> DataFrame:
        return load_counts(
            spec,
            staged_tables[spec],
            store.read(spec),
            rejected_by_table[spec],
            ("malformed", *REFUSAL_REASONS),
        )

    # Stored rows do not record whether a default was applied, so derive the count as staged minus rejected.
    defaulted_counts = [
        df.agg(F.count_if("defaulted")).scalar()
        for df in (staged_tables[ORDERS], rejected_by_table[ORDERS])
    ]
    revenue_df = spark.read.parquet(f"{folder}/reports/order_totals").select(
        "total_revenue"
    )
    order_summary_df = merge_summaries(
        [get_load_counts(ORDERS), revenue_df]
    ).withColumn("defaulted_rows", defaulted_counts[0] - defaulted_counts[1])
    summary_df = union_tables(
        [*map(get_load_counts, ORDERS.parents), order_summary_df]
    ).fillna({"defaulted_rows": 0})
    trailing_columns = (
        "defaulted_rows",
        "null_ratings",
        "null_discounts",
        "total_revenue",
    )
    return cast_decimals_to_double(
        summary_df.select(
            *summary_df.drop(*trailing_columns).columns, *trailing_columns
        )
    )


def reconcile_csv_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile stored and cleaned revenue by month, loading both layers from the same CSV folders.

    The store rejects lines that the analysis accepts, retains duplicates that the analysis drops, and may take a
    product's price from a different line. The result is also written to `layer_reconciliation/`.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = csv_files.read_lines(spark, data_dir)
    (store, rejected_by_table), analysis_shop = run_concurrently(
        spark,
        lambda: load_store(_parse_staged_tables(lines), folder),
        partial(accepted_shop, lines, folder),
    )
    stored_shop = Shop(*map(store.read, STORE_TABLES))
    rejected_line_ids_df = rejected_by_table[ORDERS].select(
        F.col("row_id").alias("line_id")
    )
    revenue_bridge_df = build_revenue_bridge(
        stored_shop,
        analysis_shop,
        analysis_shop.orders.join(rejected_line_ids_df, "line_id", "left_semi"),
    )
    return cast_decimals_to_double(
        folders.publish(revenue_bridge_df, f"{folder}/layer_reconciliation")
    )


def _parse_staged_tables(lines: DataFrame) -> dict[TableSpec, DataFrame]:
    """Parse each table's lines once into materialised staging rows. Only malformed rows keep their raw line."""

    def stage_table(spec: TableSpec) -> DataFrame:
        parsed_df = csv_files.parse_lines_as_text(
            csv_files.filter_table_lines(lines, spec), spec
        ).withColumnRenamed("line_id", "row_id")
        return folders.spooled(
            parsed_df.withColumn(
                "line", F.when(F.col("fault").isNotNull(), F.col("line"))
            )
        )

    return dict(
        zip(
            STORE_TABLES,
            run_concurrently(
                lines.sparkSession,
                *(partial(stage_table, spec) for spec in STORE_TABLES),
            ),
        )
    )
