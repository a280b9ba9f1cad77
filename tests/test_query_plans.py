"""Tests for the physical plan properties that let a job scale to 1000x the data."""

import re

import pytest

from tillbook.cli import discover_jobs
from tillbook.plans.cleaning import deduplicate_orders
from tillbook.sources.inputs import read_table


@pytest.fixture
def plan(spark, small_data, capsys):
    def explain(job_name):
        discover_jobs()[job_name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "priced_orders",
        "customers_not_in_orders",
        "idle_customer_cross_check",
        "foreign_key_violations",
        "revenue_reconciliation",
        "returns_cube",
        "acquisition_cohorts",
        "offline_narratives",
        "figure_checks",
        "csv_schema_inference",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(plan, as_if_large, name):
    assert not re.search("Broadcast|Cartesian|Python|InPandas|InArrow", plan(name))


def test_scans_prune_unused_columns(plan):
    assert (
        "ReadSchema: struct<product_id:string,quantity:int,discount_pct:int>"
        in plan("order_totals")
    )
    assert "ReadSchema: struct<rating:int>" in plan("rating_coverage")


def test_bulk_order_filter_is_pushed_down(plan):
    assert re.search(r"PushedFilters: .*GreaterThan\(quantity", plan("outlier_orders"))


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("customer_page")
    assert re.search(r"row_number\(\), 5, Partial", plan("top_customers_by_city"))


def test_summaries_deduplicate_with_hash_aggregation_before_shuffle(plan):
    assert not re.search("Sort|Window", plan("return_rate_by_payment"))


def test_orders_bucketed_by_key_subset_are_deduplicated_without_shuffle(
    spark, small_data, tmp_path, capsys
):
    orders = read_table(spark, small_data, "shop_orders")
    orders.write.bucketBy(4, "order_date", "product_id").saveAsTable(
        "bucketed_orders", path=str(tmp_path)
    )
    deduplicate_orders(spark.table("bucketed_orders")).explain()
    assert "Exchange" not in capsys.readouterr().out
