"""Restartable end-to-end pipeline across the store, analysis and narration layers."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import round_money, total
from tillbook.jobs.cleaning import publish_cleaning, read_cleaning_outputs
from tillbook.jobs.common import resolve_output_folder, cast_decimals_to_double
from tillbook.jobs.findings import publish_findings
from tillbook.jobs.reports import publish_reports
from tillbook.jobs.store import store_load
from tillbook.narration.figures import needles, with_figure_checks
from tillbook.narration.templates import with_narrative
from tillbook.operators.joins import merge_summaries
from tillbook.plans.cleaning import materialise_duplicate_flags
from tillbook.plans.findings import method_rate, build_cells_from_enriched
from tillbook.plans.reports import compute_raw_totals
from tillbook.schema import STORE_TABLES
from tillbook.shop import Shop
from tillbook.sources import folders
from tillbook.sources.findings_json import is_complete, read_findings, drop_null_rates
from tillbook.sources.inputs import table_path
from tillbook.sources.store import Store
from tillbook.sources.text_files import read_texts, write_texts


def three_layer_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the load, report, clean, export and narrate stages on the staged data, then reconcile their outputs.

    A rerun with the same input and output folder resumes from the first incomplete stage.
    """
    run = ThreeLayerRun(spark, data_dir, resolve_output_folder(spark, output_dir))
    run.resume()
    return cast_decimals_to_double(run.summary())


class ThreeLayerRun:
    """A pipeline run whose stages exchange data only through persisted outputs."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder

    def resume(self) -> None:
        """Run each stage that has no completion marker, creating the marker after the stage's last write."""
        marker_folder = self._attempt_folder()
        completed_stages = folders.list_names(self.spark, marker_folder)
        for stage in (
            self.load,
            self.report,
            self.clean,
            self.export_findings,
            self.narrate,
        ):
            if stage.__name__ not in completed_stages:
                stage()
                folders.write_marker(self.spark, f"{marker_folder}/{stage.__name__}")

    def load(self) -> None:
        counts = store_load(self.spark, self.data_dir, self.folder)
        folders.publish(counts, f"{self.folder}/load_counts")

    def report(self) -> None:
        publish_reports(self._shop, self.folder)

    def clean(self) -> None:
        publish_cleaning(
            self._shop,
            materialise_duplicate_flags(self._shop.orders, self._shop.customers),
            self.folder,
        )

    def export_findings(self) -> None:
        publish_findings(
            self._shop,
            build_cells_from_enriched(read_cleaning_outputs(self.spark, self.folder)),
            self.folder,
        )

    def narrate(self) -> None:
        narratives = with_narrative(self._findings()).select(
            F.lit("offline").alias("route"), "narrative"
        )
        write_texts(narratives, f"{self.folder}/narrative")

    def summary(self) -> DataFrame:
        """Return a single-row summary that reconciles the metrics persisted by each layer."""
        order_totals, cleaned_orders, duplicate_audit = (
            self.spark.read.parquet(f"{self.folder}/{name}")
            for name in ("reports/order_totals", "cleaned_orders", "duplicate_audit")
        )
        shop = self._shop
        metrics = merge_summaries(
            [
                shop.orders.agg(F.count("*").alias("loaded_orders")),
                compute_raw_totals(shop).select(
                    F.coalesce("revenue", F.lit(0)).alias("stored_value")
                ),
                order_totals.select(F.col("total_revenue").alias("report_revenue")),
                cleaned_orders.agg(total("order_value").alias("cleaned_value")),
                duplicate_audit.agg(
                    F.count("*").alias("dropped_orders"),
                    total("order_value").alias("dropped_value"),
                ),
                self._findings(),
                read_texts(self.spark, f"{self.folder}/narrative", "route string"),
            ]
        )
        report_matches_store = F.coalesce("report_revenue", F.lit(0)) == round_money(
            "stored_value"
        )
        cleaned_plus_dropped = F.col("cleaned_value") + F.col("dropped_value")
        return with_figure_checks(metrics.select("*", needles())).select(
            "loaded_orders",
            "dropped_orders",
            "report_revenue",
            "cleaned_revenue",
            round_money("dropped_value").alias("dropped_revenue"),
            (
                report_matches_store & (F.col("stored_value") == cleaned_plus_dropped)
            ).alias("reconciled"),
            method_rate("COD"),
            "true_peak_month",
            F.when(is_complete(), F.col("all_passed")).alias("narrative_passed"),
        )

    @cached_property
    def _shop(self) -> Shop:
        """The store tables written by the load stage, opened once and reused by downstream stages."""
        store = Store(self.spark, f"{self.folder}/store")
        for spec in STORE_TABLES:
            store.create(spec)
        return Shop(*map(store.read, STORE_TABLES))

    def _findings(self) -> DataFrame:
        return drop_null_rates(read_findings(self.spark, f"{self.folder}/findings"))

    def _attempt_folder(self) -> str:
        """Return the completion marker folder for the current input, creating it if needed.

        If the input fingerprint differs from the latest attempt's, a new attempt starts from the load stage.
        """
        fingerprints = [
            folders.get_path_fingerprint(
                self.spark, table_path(self.data_dir, f"staged_{spec.name}")
            )
            for spec in STORE_TABLES
        ]
        input_hash = hashlib.sha256("\n".join(fingerprints).encode()).hexdigest()[:16]
        attempts = sorted(folders.list_names(self.spark, f"{self.folder}/_progress"))
        attempt_id = (
            attempts[-1]
            if attempts and attempts[-1].endswith(input_hash)
            else f"{len(attempts):06d}-{input_hash}"
        )
        folders.make_folder(self.spark, f"{self.folder}/_progress/{attempt_id}")
        return f"{self.folder}/_progress/{attempt_id}"
