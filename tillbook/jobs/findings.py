"""Jobs that write and read findings documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.common import resolve_output_folder
from tillbook.plans.cleaning import quantity_fences
from tillbook.plans.findings import findings, build_shop_cells, with_rate_columns
from tillbook.plans.revenue import reconcile_revenue, require_reconciled
from tillbook.shop import Shop
from tillbook.sources.findings_json import LAYOUT, parse_documents, write_findings
from tillbook.sources.inputs import read_shop, read_table


def findings_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the shop's findings from raw orders, write them to `findings/`, and return them as one flat row."""
    shop = read_shop(spark, data_dir)
    cells = build_shop_cells(shop)
    return with_rate_columns(
        publish_findings(shop, cells, resolve_output_folder(spark, output_dir))
    )


def publish_findings(shop: Shop, cells: DataFrame, folder: str) -> DataFrame:
    """Write a shop's findings and read them back. Nothing is written unless its revenue reconciles."""
    require_reconciled(reconcile_revenue(shop, cells))
    return write_findings(findings(cells, quantity_fences(cells)), f"{folder}/findings")


def findings_by_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one findings document per city to `findings_by_city/`."""
    return _compute_findings_by(
        "city", read_shop(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def findings_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one findings document per product category to `findings_by_category/`."""
    return _compute_findings_by(
        "category", read_shop(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def _compute_findings_by(key: str, shop: Shop, folder: str) -> DataFrame:
    return with_rate_columns(publish_slices(build_shop_cells(shop, [key]), key, folder))


def publish_slices(cells: DataFrame, key: str, folder: str) -> DataFrame:
    """Write the findings for each value of `key` and read them back. Bulk-order thresholds are computed shop-wide."""
    return write_findings(
        findings(cells, quantity_fences(cells), [key]),
        f"{folder}/findings_by_{key}",
        [key],
    )


def findings_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the documents in `findings_docs` and classify each as complete, incomplete or corrupt."""
    documents = parse_documents(read_table(spark, data_dir, "findings_docs"))
    method_count = F.array_size(F.map_keys("rates")).alias("method_count")
    return with_rate_columns(
        documents.select("report_id", "status", *LAYOUT, method_count)
    )
