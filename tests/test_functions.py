from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from tillbook.functions import dates, money, parsing, text
from tillbook.schema import ORDERS, PRODUCTS


def apply_to_values(spark, data_type, column_fn, values):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def assert_cases(spark, data_type, column_fn, cases):
    assert (
        dict(zip(cases, apply_to_values(spark, data_type, column_fn, cases))) == cases
    )


def test_order_value_is_exact_for_boundary_inputs(spark):
    rows = [
        (3, None, Decimal("10.05")),
        (1, 33, Decimal("0.01")),
        (-(2**31), -(2**31), Decimal("99999999.99")),
    ]
    orders_df = make_df(
        spark, rows, "quantity int, discount_pct int, price decimal(10,2)"
    )
    with localcontext(prec=50):
        expected = [
            quantity * price * (100 - (discount or 0)) / 100
            for quantity, discount, price in rows
        ]
    assert [
        row[0] for row in orders_df.select(money.order_value()).collect()
    ] == expected


def test_rates_round_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (16, 80, 2000, 7)
        for numerator in range(-20, 21)
    ]
    counts_df = make_df(spark, [*pairs, (1, 0)], "part long, whole long")
    rates_df = counts_df.select(money.rate_pct(F.col("part"), F.col("whole")))
    expected = [
        (Decimal(100 * numerator) / denominator).quantize(Decimal("0.1"), ROUND_HALF_UP)
        for numerator, denominator in pairs
    ]
    assert [row[0] for row in rates_df.collect()] == [*expected, None]


def test_rounded_ratio_avoids_double_rounding(spark):
    cases = {Decimal("4999.9999"): Decimal("0.00"), Decimal("5000"): Decimal("0.01")}
    assert_cases(
        spark,
        "decimal(38,4)",
        lambda x: money.rounded_ratio(x, F.lit(1_000_000), 2),
        cases,
    )


def test_normalised_label_trims_only_surrounding_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    cases = {
        f"{text.WHITE_SPACE}c od{text.WHITE_SPACE}": "C OD",
        "\t": "",
        f"upi{zero_width}": f"UPI{zero_width}",
    }
    assert_cases(spark, "string", text.normalised_label, cases)


def test_starts_with_letter_ignores_only_case_and_accents(spark):
    matches = ["Ana", "ana", "Ána", "a\N{COMBINING MACRON}", "\N{ANGSTROM SIGN}", "ặ"]
    non_matches = [
        " Ana",
        "",
        "Æsa",
        "\N{CYRILLIC CAPITAL LETTER A}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "ª",
        "Bea",
    ]
    cases = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    assert_cases(spark, "string", lambda x: text.starts_with_letter(x, "A"), cases)
    with pytest.raises(ValueError):
        text.starts_with_letter("name", "An")


def test_number_formatting_follows_project_conventions(spark):
    assert_cases(
        spark,
        "double",
        text.money_text,
        {1234567.8: "INR 1,234,567.80", 0.0: "INR 0.00", None: None},
    )
    assert_cases(spark, "double", text.rate_text, {7.0: "7.0%", 12.34: "12.34%"})
    assert_cases(
        spark,
        "double",
        text.short_number,
        {12.3: "12.3", 100.0: "100", 0.0: "0", -0.05: "-0.05", 1e9: "1000000000"},
    )
    assert_cases(
        spark,
        "double",
        lambda x: text.format_signed(x, 3),
        {0.25: "+0.250", -0.0001: "-0.000", None: None},
    )


def test_fill_template_propagates_nulls(spark):
    assert_cases(
        spark,
        "int",
        lambda x: text.fill_template("{{tier {tier}}}", tier=x),
        {2: "{tier 2}", None: None},
    )


def test_date_functions_ignore_session_time_zone(spark):
    assert_cases(
        spark,
        "string",
        dates.month_label,
        {"2022-05": "May 2022", "1500-01": "January 1500", None: None},
    )
    month_cases = {
        "2022-12": True,
        "2022-13": False,
        "2022-1": False,
        "2022-01\n": False,
    }
    assert_cases(spark, "string", dates.is_year_month, month_cases)
    timestamp_cases = {
        datetime(2026, 7, 1, tzinfo=UTC): date(2026, 7, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_cases(spark, "timestamp", dates.utc_day, timestamp_cases)


@pytest.mark.parametrize(
    ("field", "accepted", "refused"),
    [
        (
            ORDERS.field("quantity"),
            {"+2": 2, "-0": 0, "0" * 30 + "7": 7, "-2147483648": -(2**31)},
            [
                "",
                " 1",
                "1\n",
                "1.0",
                "1e3",
                "2147483648",
                "+",
                "\N{ARABIC-INDIC DIGIT ONE}",
            ],
        ),
        (
            ORDERS.field("order_date"),
            {
                "2024-02-29": date(2024, 2, 29),
                "1582-10-10": date(1582, 10, 10),
                "9999-12-31": date.max,
            },
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02",
                "0000-01-01",
                "2024-02-29 ",
                "2024-02-29T00",
            ],
        ),
        (
            PRODUCTS.field("price"),
            {"-99999999.99": Decimal("-99999999.99"), "+7.5": Decimal("7.50")},
            ["1.", ".5", "1.005", "123456789", "1,5", "1e2"],
        ),
    ],
)
def test_parse_field_accepts_only_declared_format(spark, field, accepted, refused):
    assert_cases(
        spark,
        "string",
        lambda x: parsing.parse_field(x, field),
        accepted | dict.fromkeys(refused),
    )
