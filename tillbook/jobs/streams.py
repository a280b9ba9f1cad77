"""Streaming jobs. Each processes all available data and stops; a rerun on the same output folder resumes from there.

To run one continuously, build its table from `tillbook.streaming` and call `start(every="1 minute")`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.common import resolve_output_folder, cast_decimals_to_double
from tillbook.plans.outliers import compute_quantity_fences
from tillbook.sources.findings_json import get_complete_findings
from tillbook.sources.folders import spooled
from tillbook.sources.inputs import read_shop, read_table, stream_table
from tillbook.streaming import orders, replies, updates


def stream_order_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, normalise and price incoming orders, and write each to a table exactly once."""
    order_stream = stream_table(spark, data_dir, "order_feed")
    folder = f"{resolve_output_folder(spark, output_dir)}/order_ingest"
    return cast_decimals_to_double(
        orders.order_ingest(order_stream, read_shop(spark, data_dir), folder).catch_up()
    )


def stream_double_submits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect duplicate orders resubmitted under a new order ID."""
    order_stream = stream_table(spark, data_dir, "order_feed")
    return orders.double_submits(
        order_stream, f"{resolve_output_folder(spark, output_dir)}/double_submits"
    ).catch_up()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate revenue by day and category, with late-arriving orders in separate columns."""
    order_stream = stream_table(spark, data_dir, "order_feed")
    folder = f"{resolve_output_folder(spark, output_dir)}/daily_revenue"
    return cast_decimals_to_double(
        orders.daily_revenue(
            order_stream, read_shop(spark, data_dir), folder
        ).catch_up()
    )


def stream_bulk_order_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming order whose quantity is an outlier relative to the stored orders."""
    order_stream = stream_table(spark, data_dir, "order_feed")
    fences = compute_quantity_fences(read_table(spark, data_dir, "shop_orders"))
    return orders.bulk_order_alerts(
        order_stream,
        fences,
        f"{resolve_output_folder(spark, output_dir)}/bulk_order_alerts",
    ).catch_up()


def stream_return_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming returns to incoming orders to maintain return rates by payment method and city tier."""
    order_stream, update_stream = (
        stream_table(spark, data_dir, name) for name in ("order_feed", "order_updates")
    )
    customers = read_table(spark, data_dir, "shop_customers")
    folder = f"{resolve_output_folder(spark, output_dir)}/return_rates"
    return cast_decimals_to_double(
        updates.return_rates(order_stream, update_stream, customers, folder).catch_up()
    )


def stream_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply rating and return updates to the stored orders, handling out-of-order events."""
    update_stream = stream_table(spark, data_dir, "order_updates")
    folder = f"{resolve_output_folder(spark, output_dir)}/order_updates"
    return updates.order_updates(
        update_stream, read_table(spark, data_dir, "shop_orders"), folder
    ).catch_up()


def stream_figure_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the figures in incoming model replies and count passing replies per day."""
    reply_stream = stream_table(spark, data_dir, "model_replies")
    backlog = read_table(spark, data_dir, "model_replies")
    findings = spooled(
        get_complete_findings(read_table(spark, data_dir, "findings_docs"))
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/figure_checks"
    return replies.figure_checks(reply_stream, findings, backlog, folder).catch_up()
