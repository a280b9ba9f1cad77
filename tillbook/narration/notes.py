"""Short notes explaining the duplicate and outlier adjustments to revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label, year_month
from tillbook.functions.text import fill_template, money_text
from tillbook.operators.joins import merge_summaries
from tillbook.operators.ranking import paginate
from tillbook.plans.cleaning import deduplicate_orders, flag_duplicates, quantity_fences
from tillbook.plans.outliers import find_bulk_orders
from tillbook.plans.revenue import (
    build_month_cells,
    monthly_revenue,
    find_peak_months,
    reconcile_revenue,
)
from tillbook.plans.summary import summarise
from tillbook.shop import Shop
from tillbook.sources.folders import checkpoint_reliably

RECONCILIATION_NOTE = (
    "The order book adds up to {raw_text} as recorded and to {cleaned_text} after cleaning, a gap of {delta_text}.",
    "Double submits removed: {dropped_orders}, together worth {dropped_text}.",
    "The first of them: {listed}.",
    "Imputation changed no revenue: a missing discount already counted as zero, and ratings are not priced.",
)

OUTLIER_NOTE = (
    "With every order counted, {apparent_label} ({apparent_month}) leads with {apparent_text}.",
    "Bulk orders in that month: {outlier_orders}; without them it is worth {corrected_text}.",
    "The largest, as id:quantity:date: {listed}.",
    "They have distorted the peak, which really lies in {true_label} ({moved_month}) at {true_text}.",
    "So {true_label} ({same_month}) is also the true peak, at {true_text}.",
)


def reconciliation_note(shop: Shop, max_listed_ids: int = 5) -> DataFrame:
    """Return a single row with a note reconciling raw and cleaned revenue."""
    flagged_orders = flag_duplicates(shop.orders)
    totals = reconcile_revenue(
        shop, summarise(shop.with_value(flagged_orders, how="left"))
    )
    first_duplicates = paginate(
        flagged_orders.filter("is_duplicate").select("order_id"),
        ["order_id"],
        max_listed_ids,
    )
    summary = merge_summaries(
        [
            totals,
            first_duplicates.agg(
                _list_page_items(F.col("order_id")).alias("first_dropped_ids")
            ),
        ]
    ).select(
        *(
            money_text(F.col(f"{kind}_revenue")).alias(f"{kind}_text")
            for kind in ("raw", "cleaned", "dropped")
        ),
        money_text(F.col("delta")).alias("delta_text"),
        "dropped_orders",
        "first_dropped_ids",
    )
    return summary.withColumn(
        "note",
        _render_note(
            RECONCILIATION_NOTE, listed=F.nullif("first_dropped_ids", F.lit(""))
        ),
    )


def outlier_note(shop: Shop, max_listed_orders: int = 2) -> DataFrame:
    """Return a single row with a note giving the bulk orders in the apparent peak month and the true peak month."""
    month_cells = checkpoint_reliably(
        build_month_cells(shop, deduplicate_orders(shop.orders))
    )
    fences = quantity_fences(month_cells)
    peaks = checkpoint_reliably(find_peak_months(monthly_revenue(month_cells, fences)))
    bulk_orders = find_bulk_orders(shop, fences).filter(
        year_month("order_date") == peaks.select("apparent_month").scalar()
    )
    largest_orders = paginate(
        bulk_orders, [F.desc("quantity"), "order_id"], max_listed_orders
    )
    summary = merge_summaries(
        [
            peaks,
            bulk_orders.agg(F.count("order_id").alias("outlier_orders")),
            largest_orders.agg(
                _list_page_items(
                    F.concat_ws(":", "order_id", "quantity", "order_date")
                ).alias("largest_orders")
            ),
        ]
    )
    note = _render_note(
        OUTLIER_NOTE,
        **{
            f"{kind}_label": month_label(F.col(f"{kind}_month"))
            for kind in ("apparent", "true")
        },
        **{
            f"{kind}_text": money_text(F.col(f"{kind}_revenue"))
            for kind in ("apparent", "corrected", "true")
        },
        listed=F.nullif("largest_orders", F.lit("")),
        moved_month=F.when(F.col("peak_moved"), F.col("true_month")),
        same_month=F.when(~F.col("peak_moved"), F.col("true_month")),
    )
    return summary.select(
        "apparent_month",
        "true_month",
        "outlier_orders",
        "largest_orders",
        note.alias("note"),
    )


def _list_page_items(item: Column) -> Column:
    """Aggregate items into a comma-separated string in position order. Expects the bounded output of `paginate`."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("position", item.alias("item")))).item,
        ", ",
    )


def _render_note(templates: tuple[str, ...], **substitutions: Column) -> Column:
    """Render and join the sentence templates, skipping any with a null placeholder value."""
    return F.concat_ws(
        " ", *(fill_template(template, **substitutions) for template in templates)
    )
