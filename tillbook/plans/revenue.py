"""Cleaned revenue: reconciliation against raw revenue, and breakdowns by month, cohort and category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import make_struct
from tillbook.functions.dates import month_start, year_month
from tillbook.functions.money import round_money, rate_pct, total
from tillbook.operators.fences import Fences
from tillbook.operators.joins import merge_summaries, union_tables
from tillbook.operators.ranking import max_by_score
from tillbook.plans.cleaning import deduplicate_orders
from tillbook.plans.reports import compute_raw_totals
from tillbook.plans.summary import roll_up, summarise
from tillbook.shop import Shop


class ReconciliationError(RuntimeError):
    """Raised when totals fail to reconcile, making downstream outputs unreliable."""


def reconcile_revenue(shop: Shop, summary_df: DataFrame) -> DataFrame:
    """Return one row reconciling the cleaned and dropped revenue in `summary_df` with raw revenue.

    Raw revenue is aggregated directly from the raw orders, so `reconciled` is an independent check. It compares
    unrounded sums; `delta` subtracts the rounded totals as reported and may differ from dropped revenue by 0.01 INR.
    """
    raw_totals = compute_raw_totals(shop).select(
        F.coalesce("revenue", F.lit(0)).alias("raw_revenue")
    )
    raw = F.col("raw_revenue")
    cleaned = F.col("revenue")
    dropped = F.col("dropped_revenue")
    return merge_summaries([raw_totals, roll_up(summary_df)]).select(
        (F.col("order_count") + F.col("dropped_orders")).alias("raw_orders"),
        F.col("order_count").alias("cleaned_orders"),
        "dropped_orders",
        round_money(raw).alias("raw_revenue"),
        round_money(cleaned).alias("cleaned_revenue"),
        round_money(dropped).alias("dropped_revenue"),
        F.bround(cleaned, 2).alias("cleaned_half_even"),
        (round_money(raw) - round_money(cleaned)).alias("delta"),
        (raw == cleaned + dropped).alias("reconciled"),
    )


def require_reconciled(reconciliation_df: DataFrame) -> None:
    """Raise `ReconciliationError` unless the result of `reconcile_revenue` is reconciled."""
    row = reconciliation_df.first()
    if not row.reconciled:
        raise ReconciliationError(
            f"raw revenue is not cleaned plus dropped revenue: {row}"
        )


def build_revenue_bridge(
    stored: Shop, analysed: Shop, rejected_orders: DataFrame
) -> DataFrame:
    """Build a monthly bridge from stored revenue to the cleaned revenue of an analysis of the same delivery.

    Stored orders are repriced at the analysis's prices, orders rejected by the store are added, and duplicates
    are subtracted. Each component is aggregated separately, so `reconciled` is an independent check.
    """
    value, one = F.col("order_value"), F.lit(1)

    def aggregate_by_month(
        pricing_shop: Shop, orders: DataFrame, **measures: Column
    ) -> DataFrame:
        month = F.coalesce(year_month("order_date"), F.lit("unknown")).alias(
            "year_month"
        )
        agg_exprs = [total(measure).alias(name) for name, measure in measures.items()]
        return (
            pricing_shop.with_value(orders, how="left").groupBy(month).agg(*agg_exprs)
        )

    dedup_measures = {
        "duplicate_orders": F.col("dropped"),
        "duplicate": value * F.col("dropped"),
        "cleaned": value,
    }
    components = [
        aggregate_by_month(stored, stored.orders, store_orders=one, store=value),
        aggregate_by_month(analysed, stored.orders, revalued=value),
        aggregate_by_month(
            analysed, rejected_orders, refused_orders=one, refused=value
        ),
        aggregate_by_month(
            analysed,
            deduplicate_orders(analysed.orders),
            cleaned_orders=one,
            **dedup_measures,
        ),
    ]
    repricing_delta = total("revalued") - total("store")
    expected_revenue = (
        total("store") + repricing_delta + total("refused") - total("duplicate")
    )

    def build_component_totals(name: str) -> list[Column]:
        return [
            total(f"{name}_orders").alias(f"{name}_orders"),
            round_money(total(name)).alias(f"{name}_revenue"),
        ]

    return (
        union_tables(components)
        .groupBy("year_month")
        .agg(
            *build_component_totals("store"),
            round_money(repricing_delta).alias("repriced_revenue"),
            *build_component_totals("refused"),
            *build_component_totals("duplicate"),
            *build_component_totals("cleaned"),
            (expected_revenue == total("cleaned")).alias("reconciled"),
        )
    )


def build_month_cells(shop: Shop, deduplicated_orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders by month and quantity, so bulk orders can be excluded later using any outlier bounds."""
    return summarise(
        shop.with_value(deduplicated_orders, how="left"),
        month_start("order_date").alias("month"),
        "quantity",
    )


def monthly_revenue(
    summary_df: DataFrame, fences: Fences, by: Sequence[str] = ()
) -> DataFrame:
    """Return monthly revenue with and without bulk orders; the latter is null if a month has only bulk orders."""
    is_outlier = fences.is_outlier(F.col("quantity"))
    return (
        summary_df.dropna(subset="month")
        .groupBy(*by, year_month("month").alias("year_month"))
        .agg(
            F.sum("order_count").alias("order_count"),
            total(F.when(is_outlier, F.col("order_count"))).alias("outlier_orders"),
            round_money(F.sum("revenue")).alias("revenue"),
            round_money(F.sum(F.when(~is_outlier, F.col("revenue")))).alias(
                "corrected_revenue"
            ),
        )
    )


def find_peak_months(monthly_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's peak revenue month with and without bulk orders. Ties resolve to the earliest month."""
    month = F.col("year_month")
    revenue = F.col("revenue")
    corrected = F.col("corrected_revenue")
    apparent_peak = make_struct(
        apparent_month=month,
        apparent_revenue=revenue,
        corrected_revenue=F.coalesce(corrected, F.lit(0)),
    )
    true_peak = make_struct(true_month=month, true_revenue=corrected)
    return (
        monthly_df.groupBy(*by)
        .agg(
            max_by_score(apparent_peak, revenue, month).alias("apparent"),
            max_by_score(true_peak, corrected, month).alias("genuine"),
        )
        .filter(F.col("apparent").isNotNull())
        .select(*by, "apparent.*", "genuine.*")
        .withColumn("peak_moved", F.col("apparent_month") != F.col("true_month"))
    )


def acquisition_cohorts(shop: Shop) -> DataFrame:
    """Aggregate customers without orders, cleaned revenue and return rate by acquisition source and signup month."""
    customer_summary = summarise(
        shop.with_value(deduplicate_orders(shop.orders), how="left"), "customer_id"
    )
    return (
        shop.customers.join(customer_summary, "customer_id", "left")
        .groupBy("acquisition_source", year_month("signup_date").alias("signup_month"))
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(F.col("order_count").isNull()).alias("idle_customers"),
            total("order_count").alias("order_count"),
            round_money(total("revenue")).alias("revenue"),
            rate_pct(F.sum("returned_orders"), F.sum("decided_orders")).alias(
                "return_rate_pct"
            ),
        )
    )


def estimate_distinct_buyers(shop: Shop, relative_error: float = 0.02) -> DataFrame:
    """Estimate distinct customers per category and month, and per category across all months (period `all`)."""
    orders = shop.with_product(shop.orders, "category", how="inner").withColumn(
        "month", month_start("order_date")
    )
    counts = orders.groupingSets(
        [["category", "month"], ["category"]], "category", "month"
    ).agg(
        F.grouping("month").alias("is_history"),
        F.count("*").alias("order_count"),
        F.approx_count_distinct("customer_id", relative_error).alias("buyers"),
    )
    period = F.when(F.col("is_history") == 1, "all").otherwise(year_month("month"))
    return counts.select("category", period.alias("period"), "order_count", "buyers")
