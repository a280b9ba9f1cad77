"""A shop dataset small enough to verify by hand, with edge cases that the table schemas allow.

All data is synthetic, including the customers, the model replies and the deliberately malformed text.
"""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

CUSTOMERS = [
    ("K1", "Asha", "Northport", 1, date(2023, 11, 5), "Ad"),
    ("K2", "amir", "Southvale", 2, date(2023, 11, 9), "Organic"),
    ("K3", "Bela", "Southvale", 2, date(2023, 12, 1), "Ad"),
    ("K4", "Chen", "Northport", 1, date(2023, 12, 11), "Social"),
]

PRODUCTS = [
    ("X1", "Soap, mild", "Bath", Decimal("10.05")),
    ("X2", "Comb", "Hair", Decimal("200.00")),
]

# R8 is a duplicate of R3, and R2 is a bulk order that makes January look like the peak month.
ORDERS = [
    ("R1", "K1", "X1", date(2024, 1, 3), 2, 10, "card", 2, 0),
    ("R2", "K2", "X2", date(2024, 1, 20), 40, 0, "COD", 1, 1),
    ("R3", "K2", "X2", date(2024, 2, 2), 2, None, "cod", None, 1),
    ("R4", "K3", "X2", date(2024, 2, 14), 1, 50, "UPI", 3, 0),
    ("R5", "K1", "X1", date(2024, 2, 20), 1, 50, "Card", 5, 1),
    ("R6", "K3", "X2", date(2024, 3, 1), 2, 0, "COD", 2, 0),
    ("R7", "K1", "X1", date(2024, 3, 9), 3, 0, "UPI", 4, 0),
    ("R8", "K2", "X2", date(2024, 2, 2), 2, None, " COD ", None, 1),
]

BASE_TABLES = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
}

EDGE_CASE_CUSTOMERS = [
    (
        "K5",
        "\N{LATIN CAPITAL LETTER A WITH RING ABOVE}sa",
        "NORTHPORT",
        3,
        date(2024, 1, 1),
        "ad",
    ),
    ("K6", "A\N{COMBINING ACUTE ACCENT}ngel", "Bulkton ", 0, date(2024, 1, 31), ""),
    ("k1", " Ana", "", -1, date(1999, 12, 31), "Ad "),
    ("", "", "Northport", 1, date(2024, 2, 29), "Ad"),
]

EDGE_CASE_PRODUCTS = [
    ("X3", "Sample", "bath", Decimal("0.00")),
    ("X4", "Voucher", "", Decimal("-5.55")),
]

EDGE_CASE_ORDERS = [
    ("R0", "K2", "X2", date(2024, 2, 2), 2, None, "\tCod\N{NO-BREAK SPACE}", None, 1),
    ("R10", "K2", "X2", date(2024, 2, 2), 2, 0, "COD", None, 1),
    ("R11", "nobody", "X1", date(2024, 3, 31), 1, 100, "\N{IDEOGRAPHIC SPACE}", 0, 0),
    ("R12", "K5", "nothing", date(2024, 5, 1), 1, 5, "U PI", None, 1),
    ("R13", "K5", "nothing", date(2024, 5, 1), 1, 5, "u pi\r\n", None, 1),
    ("R14", "K6", "X1", date(2024, 7, 7), 2147483647, 150, "WALLET", 9, 0),
    ("R15", "K1", "X4", date(2024, 3, 1), -7, -20, "CARD", 4, 0),
    ("R16", "", "X3", date(2026, 6, 10), 2, 33, "", 3, 1),
    ("r17", "K3", "X4", date(2026, 4, 1), 3, 15, "upi", None, 0),
]

STAGED_CUSTOMERS = [
    (1, "K1", "Asha", "Northport", "one", "2023-11-05", "Ad"),
    (2, "K1", "Asha", "Eastgate", "+02", "2023-11-05", "Ad"),
    (3, "K2", "amir", "Elsewhere", "1", "2023-11-09", "Organic"),
    (4, "K2", "amir", "Southvale", "2", "2023-11-09", "Organic"),
    (5, None, "Nameless", "Northport", "1", "2023-11-09", "Ad"),
    (6, None, "Nameless", "Northport", "1", "2023-11-09", "Ad"),
    (7, "", "\N{GRINNING FACE}" * 50, "", "-2147483648", "0001-01-01", ""),
    (8, "K9", "x" * 51, "Northport", "2147483648", "2023-02-29", None),
    (9, "K8", "Dana", "Northport", "1\n", "0000-01-01", "Ad"),
    (10, "K7", "Eli", "Northport", " 1", "2023-1-5", "Ad"),
]

STAGED_PRODUCTS = [
    (1, "X1", "Soap", "Bath", "10.05"),
    (2, "X1", "Soap", "Bath", "10.05"),
    (3, "X2", "Comb", "Hair", "+99999999.9"),
    (4, "X3", "Brush", "Hair", "1.234"),
    (5, "X4", "Clip", "Hair", ".5"),
    (6, "X5", "Band", "Hair", "100000000"),
]

STAGED_ORDERS = [
    (1, "R1", "K9", "X1", "2024-01-03", "1", None, "COD", None, "0"),
    (2, "R1", "K1", "X1", "2024-01-03", "2", "10", "cod ", None, "1"),
    (3, "R1", "K2", "X1", "2024-01-03", "2", "10", "COD", "4", "1"),
    (4, "R2", "K1", "X1", "2024-01-03", "+2", "010", "COD", None, "1"),
    (5, "R3", "", "X2", "2024-02-29", "-1", None, "", "5", "0"),
    (6, "R4", None, "X9", "2024-02-29", "1", "", "UPI", "5", "0"),
    (7, "R5", "k1", "X3", "2024-02-29", "1", "0", "UPI", "5", "0"),
    (8, "R6", "K1", "X1", "2024-02-29", "1", "0", "UPI        ", "NULL", "0"),
    (9, None, "K1", "X1", "2024-02-29", "1", "0", "UPI", "3", None),
]

CSV_FILES = {
    "customers/b.csv": [
        "city_tier,customer_id,name,city,signup_date,acquisition_source,note",
        '2,K1," Zoë ""Z"", Jr",Northport,2023-11-05,NA,"a,b"',
        "1,K1,Second,Northport,2023-11-05,Ad,",
        "x,K2,Bad tier,Northport,2023-11-05,Ad,",
        "N/A,,No key,Northport,,Ad,",
    ],
    "customers/a b+c%20.csv": ["customer_id,city_tier", "K1,3", "K2,1"],
    "customers/names only.csv": ["name,name", "Ana,Other", "name,name"],
    "products/a.csv": [
        '"product_id","product_name","category","price"',
        '"X1","Soap, ""mild""","Bath","10.05"',
        '"X2","""","NULL",""',
        'X3,5" nail,Tools,1',
        '"X4","Cut off',
        '"X5" ,Gap,Tools,1',
    ],
    "orders/a.csv": [
        "order_id,customer_id,product_id,order_date,quantity,discount_pct,payment_method,rating,returned",
        "R1,K1,X1,2024-01-03,2,10,cod,NULL,1",
        "R1,K1,X1,2024-01-03,2,10,cod,NULL,1",
        ",K1,X1,2024-01-03,2,10,COD\r,,1",
        "",
        " ",
        "order_id,customer_id,product_id,order_date,quantity,discount_pct,payment_method,rating,returned",
        "R2,K2,X1,,3,,UPI,4,",
        "R3,,X2,2024-02-01,,,,4,-0",
        "R4,K2,X1,2024-02-01,1.5,,CARD,4,no",
        "R5,K2,X1,2024-02-01,1,,CARD,4,0,surplus",
    ],
    "orders/no_returned.csv": [
        "quantity,product_id,payment_method,customer_id",
        "1,X1,WALLET,K2",
        "90,X1,CARD,K2",
    ],
    "orders/header_only.csv": ["order_id,returned"],
    "orders/empty_header.csv": ["", "R9"],
    "orders/broken_header.csv": ['order_id,"returned', "R9,1"],
}

CSV_LINES = [
    (number, name, line)
    for number, (name, line) in enumerate(
        ((name, line) for name, lines in CSV_FILES.items() for line in lines), -3
    )
]


def make_timestamp(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a UTC timestamp offset from a base date shortly before DST ends in the test session's time zone."""
    return datetime(2026, 10, 15, tzinfo=UTC) + timedelta(days=days, **timedelta_kwargs)


ORDER_FEED = [
    (
        "R1",
        "K9",
        "X1",
        date(2024, 1, 3),
        5,
        None,
        "upi",
        make_timestamp(),
        make_timestamp(),
    ),
    (
        "F1",
        "K1",
        "X1",
        date(2026, 10, 15),
        2,
        None,
        " cod",
        make_timestamp(),
        make_timestamp(1),
    ),
    (
        "F2",
        "K1",
        "X1",
        date(2026, 10, 15),
        2,
        None,
        "COD\t",
        make_timestamp(seconds=-1),
        make_timestamp(1),
    ),
    (
        "F3",
        "K1",
        "X1",
        date(2026, 10, 15),
        2,
        0,
        "COD",
        make_timestamp(),
        make_timestamp(2),
    ),
    (
        "F4",
        "K3",
        "X2",
        date(2024, 3, 1),
        2,
        0,
        "cod",
        make_timestamp(3),
        make_timestamp(3),
    ),
    (
        "F5",
        None,
        "X1",
        date(2026, 11, 1),
        None,
        None,
        None,
        make_timestamp(17),
        make_timestamp(18),
    ),
    (
        "F6",
        None,
        "X1",
        date(2026, 11, 1),
        None,
        None,
        None,
        make_timestamp(17),
        make_timestamp(90),
    ),
    (
        "F7",
        "K2",
        "X9",
        date.min,
        500,
        5,
        "Card",
        make_timestamp(47),
        make_timestamp(47),
    ),
    (
        "F0",
        "K1",
        "X1",
        date(2026, 10, 15),
        2,
        None,
        "Cod",
        make_timestamp(0.5),
        make_timestamp(80),
    ),
    (
        "F1",
        "K1",
        "X1",
        date(2026, 10, 15),
        2,
        None,
        " cod",
        make_timestamp(),
        make_timestamp(1),
    ),
    (
        "F7",
        "K2",
        "X9",
        date.min,
        500,
        5,
        "Card",
        make_timestamp(47),
        make_timestamp(47),
    ),
]

ORDER_UPDATES = [
    (9, "R1", 5, None, make_timestamp(2)),
    (8, "R1", 1, 1, make_timestamp(2)),
    (7, "R1", None, 0, make_timestamp(3)),
    (6, "R2", 1, None, make_timestamp(1)),
    (5, "R3", None, None, make_timestamp(1)),
    (4, "F1", None, 1, make_timestamp(30)),
    (3, "F2", None, 1, make_timestamp(30)),
    (2, "F3", 3, 1, make_timestamp(seconds=-1)),
    (1, "F4", None, 1, make_timestamp(3)),
    (10, "F4", None, 1, make_timestamp(4)),
    (11, "F4", None, 0, make_timestamp(5)),
    (12, "gone", 2, 1, make_timestamp(5)),
    (9, "R1", 5, None, make_timestamp(2)),
]

FINDINGS_DOCUMENT = {
    "cleaned_total_revenue_inr": 1234567.8,
    "raw_total_revenue_inr": 1234667.8,
    "duplicate_reconciliation_delta_inr": 100,
    "return_rate_by_payment": {"UPI": 7, "COD": 31.5, "CARD": 7.0},
    "highest_risk_segment": {
        "payment_method": "COD",
        "city_tier": 2,
        "return_rate_pct": 40.0,
    },
    "true_peak_month": {"month": "2022-05", "revenue_inr": 20000.05},
    "outlier_inflated_month": {
        "month": "2021-12",
        "apparent_revenue_inr": 30000.5,
        "corrected_revenue_inr": 0,
    },
}


def document(**overrides: object) -> str:
    return json.dumps(FINDINGS_DOCUMENT | overrides)


FINDINGS_DOCS = [
    (1, "plain", json.dumps(FINDINGS_DOCUMENT, indent=2)),
    (
        2,
        None,
        document(
            return_rate_by_payment={"COD": 0},
            true_peak_month={"month": "2021-12", "revenue_inr": -9.5},
        ),
    ),
    (
        3,
        "extra",
        document(
            remarks=[{"deep": [1, None]}], cleaned_total_revenue_inr=123456789012.25
        ),
    ),
    (4, "quoted number", document(raw_total_revenue_inr="12")),
    (5, "cut off", document()[:-1]),
    (6, "missing", None),
]

FULL_NARRATIVE = (
    "## situation\r\nSales were INR 12,34,567.80, after 100 was taken off.\n"
    "**Complication** COD 31.5%, tier 02 at 40.00%.\n Resolution: May 2022 made 20,000.05 \N{GRINNING FACE}\n"
)

MODEL_REPLIES = [
    (1, 1, "success", FULL_NARRATIVE, 500, None, make_timestamp()),
    (1, 1, "success", FULL_NARRATIVE, 500, None, make_timestamp()),
    (
        2,
        1,
        "success",
        "Situational\rResolution 131.55, 1.2.3 and 7.\x1e\x1bs\x1b",
        None,
        None,
        make_timestamp(),
    ),
    (
        3,
        1,
        "Success",
        "Resolution\nResolution",
        5,
        "odd status",
        make_timestamp(seconds=-1),
    ),
    (4, 2, "success", "", 0, "empty", make_timestamp(1)),
    (5, 2, "error", "December: -9.5 and 0", None, "busy", make_timestamp(1)),
    (6, 3, "success", " \n", 1, "ignored", make_timestamp(1)),
    (7, 4, "success", FULL_NARRATIVE, 2147483647, None, make_timestamp(1)),
    (8, 99, "success", None, 7, None, make_timestamp(2)),
]

EDGE_CASE_TABLES = {
    "shop_customers": CUSTOMERS + EDGE_CASE_CUSTOMERS,
    "shop_products": PRODUCTS + EDGE_CASE_PRODUCTS,
    "shop_orders": ORDERS + EDGE_CASE_ORDERS,
    "staged_customers": STAGED_CUSTOMERS,
    "staged_products": STAGED_PRODUCTS,
    "staged_orders": STAGED_ORDERS,
    "csv_lines": CSV_LINES,
    "order_feed": ORDER_FEED,
    "order_updates": ORDER_UPDATES,
    "findings_docs": FINDINGS_DOCS,
    "model_replies": MODEL_REPLIES,
}
