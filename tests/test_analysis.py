"""Test the cleaning and analysis jobs on the small shop dataset against hand-calculated values."""

import json
from decimal import Decimal

import pytest

from tests.odd_shop import ORDERS, BASE_TABLES
from tests.support import collect_sorted, write_tables
from tillbook.jobs import cleaning, findings, quality, reports, returns
from tillbook.plans.cleaning import deduplicate_orders
from tillbook.plans.findings import build_findings_cells
from tillbook.plans.revenue import ReconciliationError
from tillbook.sources.inputs import read_shop


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **BASE_TABLES)


def read_written_documents(output_dir):
    return [
        json.loads(line)
        for path in output_dir.glob("part-*")
        for line in path.read_text().splitlines()
    ]


def test_cleaning_writes_both_tables_and_overwrites_on_rerun(spark, shop_dir, tmp_path):
    cleaning.clean_orders(spark, shop_dir, str(tmp_path))
    cleaned = {
        row.order_id: row
        for row in cleaning.clean_orders(spark, shop_dir, str(tmp_path)).collect()
    }

    assert sorted(cleaned) == ["R1", "R2", "R3", "R4", "R5", "R6", "R7"]
    assert (cleaned["R3"].rating, cleaned["R3"].discount_pct) == (2.5, 0)
    assert [order_id for order_id, row in cleaned.items() if row.is_outlier] == ["R2"]
    audit_df = spark.read.parquet(str(tmp_path / "duplicate_audit"))
    assert collect_sorted(
        audit_df.select("order_id", "kept_order_id", "order_value")
    ) == [("R8", "R3", Decimal(400))]


def test_reconciliation_reports_both_rounding_modes(spark, shop_dir):
    reconciliation_df = cleaning.revenue_reconciliation(spark, shop_dir)
    assert collect_sorted(reconciliation_df) == [
        (8, 7, 1, 9353.27, 8953.27, 400, 8953.26, 400, True)
    ]


def test_findings_export_writes_nested_json_and_overwrites_on_rerun(
    spark, shop_dir, tmp_path
):
    for _ in range(2):
        findings.findings_export(spark, shop_dir, str(tmp_path))
    assert read_written_documents(tmp_path / "findings") == [
        {
            "cleaned_total_revenue_inr": 8953.27,
            "raw_total_revenue_inr": 9353.27,
            "duplicate_reconciliation_delta_inr": 400,
            "return_rate_by_payment": {"COD": 66.7, "CARD": 50, "UPI": 0},
            "highest_risk_segment": {
                "payment_method": "COD",
                "city_tier": 2,
                "return_rate_pct": 66.7,
            },
            "true_peak_month": {"month": "2024-02", "revenue_inr": 505.03},
            "outlier_inflated_month": {
                "month": "2024-01",
                "apparent_revenue_inr": 8018.09,
                "corrected_revenue_inr": 18.09,
            },
        }
    ]


def test_findings_by_city_writes_missing_values_as_explicit_nulls(
    spark, shop_dir, tmp_path
):
    findings.findings_by_city(spark, shop_dir, str(tmp_path))
    rates = {
        doc["city"]: doc["return_rate_by_payment"]
        for doc in read_written_documents(tmp_path / "findings_by_city")
    }
    assert rates["Northport"] == {"COD": None, "CARD": 50, "UPI": 0}


def test_findings_are_not_written_when_reconciliation_fails(spark, shop_dir, tmp_path):
    shop = read_shop(spark, shop_dir)
    incomplete_cells = build_findings_cells(
        shop, deduplicate_orders(shop.orders.filter("order_id != 'R1'"))
    )
    with pytest.raises(ReconciliationError):
        findings.publish_findings(shop, incomplete_cells, str(tmp_path))
    assert not (tmp_path / "findings").exists()


def test_reconciliation_note_contains_expected_facts(spark, shop_dir):
    note = cleaning.reconciliation_note(spark, shop_dir).first().note
    assert all(
        fact in note
        for fact in (
            "INR 9,353.27",
            "INR 8,953.27",
            "INR 400.00",
            "R8",
            "changed no revenue",
        )
    )


def test_outlier_note_reports_distortion_only_when_bulk_orders_change_peak_month(
    spark, shop_dir, tmp_path
):
    distorted_note = cleaning.outlier_note(spark, shop_dir).first().note
    assert all(
        fact in distorted_note
        for fact in (
            "distorted",
            "R2:40:2024-01-20",
            "2024-02",
            "INR 8,018.09",
            "INR 505.03",
        )
    )

    no_bulk_dir = write_tables(
        tmp_path,
        **BASE_TABLES | {"shop_orders": [row for row in ORDERS if row[0] != "R2"]}
    )
    undistorted_note = cleaning.outlier_note(spark, no_bulk_dir).first().note
    assert "distort" not in undistorted_note and "2024-02" in undistorted_note


def test_chart_title_includes_comparison_only_when_available(spark, shop_dir, tmp_path):
    title = returns.rate_chart_data(spark, shop_dir).first().title
    assert title == "66.7% of COD orders come back, about 1 times the CARD rate"
    cod_only_dir = write_tables(tmp_path, shop_orders=ORDERS[1:2])
    assert (
        returns.rate_chart_data(spark, cod_only_dir).first().title
        == "100.0% of COD orders come back"
    )


def test_targets_and_thresholds_are_configurable(spark, shop_dir):
    assert collect_sorted(returns.cod_hypothesis(spark, shop_dir, method="CARD")) == [
        (50.0, "COD", 66.7, "Rejected")
    ]
    assert collect_sorted(
        returns.cod_tier_drilldown(spark, shop_dir, method="CARD")
    ) == [(1, 2, 1, 50.0, 50.0)]
    assert collect_sorted(
        reports.return_rate_by_city(spark, shop_dir, above_pct=33.3)
    ) == [("Southvale", 1, 5, 3, 60.0)]
    assert collect_sorted(
        reports.customers_by_initial(spark, shop_dir, letter="b")
    ) == [("K3", "Bela")]
    assert collect_sorted(
        reports.customer_page(spark, shop_dir, offset=1, limit=1)
    ) == [(2, "K3", "Bela", 500.0)]
    checks_df = quality.expectation_checks(
        spark, shop_dir, expected={"rating_median": 2.5, "duplicate_orders": 0}
    )
    assert collect_sorted(checks_df) == [
        ("duplicate_orders", 0, 1, "FAIL"),
        ("rating_median", 2.5, 2.5, "PASS"),
    ]


def test_report_suite_is_idempotent_and_raises_on_failed_reconciliation(
    spark, shop_dir, tmp_path, monkeypatch
):
    first_run = collect_sorted(reports.report_suite(spark, shop_dir, str(tmp_path)))
    assert (
        collect_sorted(reports.report_suite(spark, shop_dir, str(tmp_path)))
        == first_run
    )
    completed = sorted(path.parent.name for path in tmp_path.glob("reports/*/_SUCCESS"))
    assert completed == [report for report, _, _ in first_run] and len(completed) == 10

    monkeypatch.setattr(
        reports.reports,
        "customers_not_in_orders",
        lambda df, _: df.select("customer_id", "name"),
    )
    with pytest.raises(ReconciliationError):
        reports.report_suite(spark, shop_dir, str(tmp_path))
