"""Test job outputs against expected rows computed by hand from the sample data, independently of any SQL."""

from datetime import date

import pytest

from tests.odd_shop import EDGE_CASE_TABLES, BASE_TABLES
from tests.support import collect_sorted, write_tables
from tillbook.cli import discover_jobs

# Job name -> (input tables, filter selecting the rows to check, expected rows, expected total row count).
EXAMPLES = {
    "primary_key_violations": (
        EDGE_CASE_TABLES,
        "true",
        [
            ("staged_customers", "K1", "repeated", 2, 2, 1),
            ("staged_customers", "K2", "repeated", 2, 2, 3),
            ("staged_customers", None, "null", 2, 1, 5),
            ("staged_products", "X1", "repeated", 2, 1, 1),
            ("staged_orders", "R1", "repeated", 3, 3, 1),
            ("staged_orders", None, "null", 1, 1, 9),
        ],
        6,
    ),
    "not_null_violations": (
        EDGE_CASE_TABLES,
        "null_rows > 0 OR column_name = 'price'",
        [
            ("staged_customers", "customer_id", 2, 10, 5),
            ("staged_customers", "acquisition_source", 1, 10, 8),
            ("staged_products", "price", 0, 6, None),
            ("staged_orders", "order_id", 1, 9, 9),
            ("staged_orders", "customer_id", 1, 9, 6),
            ("staged_orders", "returned", 1, 9, 9),
        ],
        17,
    ),
    "foreign_key_violations": (
        EDGE_CASE_TABLES,
        "true",
        [(6, "product_id", "R4", "X9"), (7, "customer_id", "R5", "k1")],
        2,
    ),
    "type_violations": (
        EDGE_CASE_TABLES,
        "row_id IN (6, 8, 10)",
        [
            ("staged_customers", 8, "name", "too_long", "x" * 51),
            ("staged_customers", 8, "city_tier", "not_int", "2147483648"),
            ("staged_customers", 8, "signup_date", "not_date", "2023-02-29"),
            ("staged_customers", 10, "city_tier", "not_int", " 1"),
            ("staged_customers", 10, "signup_date", "not_date", "2023-1-5"),
            ("staged_products", 6, "price", "not_decimal", "100000000"),
            ("staged_orders", 6, "discount_pct", "not_int", ""),
            ("staged_orders", 8, "payment_method", "too_long", "UPI        "),
            ("staged_orders", 8, "rating", "not_int", "NULL"),
        ],
        14,
    ),
    "store_refusals": (
        EDGE_CASE_TABLES,
        "row_id <= 5",
        [
            ("customers", 1, "K1", "unfit"),
            ("customers", 4, "K2", "repeated"),
            ("customers", 5, None, "missing"),
            ("products", 2, "X1", "repeated"),
            ("products", 4, "X3", "unfit"),
            ("products", 5, "X4", "unfit"),
            ("orders", 1, "R1", "orphan"),
            ("orders", 3, "R1", "repeated"),
        ],
        17,
    ),
    "null_profile": (
        BASE_TABLES,
        "raw_nulls > 0",
        [("discount_pct", 2, 1, 0), ("rating", 2, 1, 0)],
        9,
    ),
    "returned_default": (
        EDGE_CASE_TABLES,
        "file_name <> 'orders/empty_header.csv'",
        [
            ("orders/a.csv", True, 7, 0, 4, 1, 2, 1),
            ("orders/no_returned.csv", False, 2, 2, 0, 0, 0, 2),
            ("orders/header_only.csv", True, 0, 0, 0, 0, 0, 0),
            ("orders/broken_header.csv", False, 0, 0, 0, 0, 0, 0),
        ],
        5,
    ),
    "csv_schema_inference": (
        EDGE_CASE_TABLES,
        "column_name IN ('city_tier', 'price', 'returned')",
        [
            ("customers/b.csv", 1, "city_tier", "text", 4, 1),
            ("customers/a b+c%20.csv", 2, "city_tier", "integer", 2, 0),
            ("products/a.csv", 4, "price", "number", 2, 1),
            ("orders/a.csv", 9, "returned", "text", 7, 1),
            ("orders/header_only.csv", 2, "returned", "unknown", 0, 0),
        ],
        30,
    ),
    "idle_customer_cross_check": (
        EDGE_CASE_TABLES,
        "true",
        [("shop", 2, 2, 0, True), ("staged", 4, 0, 1, False)],
        2,
    ),
    "category_revenue": (
        BASE_TABLES,
        "true",
        [("Hair", 1, 5, 9300.0), ("Bath", 2, 3, 53.27)],
        2,
    ),
    "returns_cube": (
        BASE_TABLES,
        "category IS NULL AND city_tier IS NULL",
        [
            (None, None, None, 7, 42.9, 8953.27, 8405.03),
            (None, "CARD", None, 2, 50.0, 23.12, 5.03),
            (None, "COD", None, 3, 66.7, 8800.0, 8400.0),
            (None, "UPI", None, 2, 0.0, 130.15, 0.0),
        ],
        22,
    ),
    "acquisition_cohorts": (
        BASE_TABLES,
        "true",
        [
            ("Ad", "2023-11", 1, 0, 3, 53.27, 33.3),
            ("Organic", "2023-11", 1, 0, 2, 8400.0, 100.0),
            ("Ad", "2023-12", 1, 0, 2, 500.0, 0.0),
            ("Social", "2023-12", 1, 1, 0, 0.0, None),
        ],
        4,
    ),
    "findings_by_category": (
        BASE_TABLES,
        "true",
        [
            (
                "Bath",
                53.27,
                53.27,
                0.0,
                None,
                50.0,
                0.0,
                "CARD",
                1,
                50.0,
                "2024-03",
                30.15,
                "2024-03",
                30.15,
                30.15,
            ),
            (
                "Hair",
                8900.0,
                9300.0,
                400.0,
                66.7,
                None,
                0.0,
                "COD",
                2,
                66.7,
                "2024-02",
                500.0,
                "2024-01",
                8000.0,
                0.0,
            ),
        ],
        2,
    ),
    "model_usage_by_day": (
        EDGE_CASE_TABLES,
        "true",
        [
            (date(2026, 10, 14), 1, 1, 0, 1, 5, "odd status"),
            (date(2026, 10, 15), 2, 1, 2, 0, 500, None),
            (date(2026, 10, 16), 4, 3, 2, 2, 2147483648, "busy"),
            (date(2026, 10, 17), 1, 1, 0, 1, 7, None),
        ],
        4,
    ),
    "stream_return_rates": (
        EDGE_CASE_TABLES,
        "true",
        [("COD", 1, 4, 1, 25.0), ("COD", 2, 1, 1, 100.0), ("CARD", 2, 1, 0, 0.0)],
        3,
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    tables, condition, expected_rows, expected_count = EXAMPLES[name]
    result_df = spark.createDataFrame(
        discover_jobs()[name](spark, write_tables(tmp_path, **tables)).toArrow()
    )
    assert collect_sorted(result_df.filter(condition)) == sorted(
        expected_rows, key=repr
    )
    assert result_df.count() == expected_count


def test_name_search_ignores_only_case_and_accents(spark, tmp_path):
    names = [
        "Ana",
        "A\N{COMBINING ACUTE ACCENT}NGEL",
        " Ana",
        "Élodie",
        "a\nb",
        "a.b",
        "a😀b",
        "50%",
        "50x",
        "한",
        "x\\",
    ]
    customers = [
        (f"K{i}", name, "Northport", 1, date(2024, 1, 1), "Ad")
        for i, name in enumerate(names)
    ]
    expected_matches = {
        "An%": names[:2],
        "e\N{COMBINING GRAVE ACCENT}l%": ["Élodie"],
        "a_b": ["a\nb", "a.b", "a😀b"],
        "a.\\b": ["a.b"],
        "50\\%": ["50%"],
        "\N{HANGUL CHOSEONG HIEUH}__": ["한"],
        "x\\": ["x\\"],
        "an": [],
    }
    result_df = discover_jobs()["customer_name_search"](
        spark,
        write_tables(tmp_path, shop_customers=customers),
        [*expected_matches, "An%"],
    )
    expected_rows = [
        (pattern, name)
        for pattern, matches in expected_matches.items()
        for name in matches
    ]
    assert collect_sorted(result_df.select("pattern", "name")) == sorted(
        expected_rows, key=repr
    )
