"""SQL fragments shared by the `*_sql` modules.

Those modules define each job's expected output as a DuckDB reference query over views named after the input
tables. The queries are not designed to scale and the library never runs them; tests compare job output to them.
"""

NORMALISED_PAYMENT_METHOD = r"upper(regexp_replace(payment_method, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))"

ORDER_VALUE_EXPR = "(quantity::DECIMAL(20,0) * (100 - coalesce(discount_pct, 0)::BIGINT) * price * 0.01)"


def round_money(amount: str) -> str:
    return f"round({amount}, 2)::DOUBLE"


def rate(part: str = "sum(returned)", whole: str = "count(returned)") -> str:
    """Build SQL for a percentage to one decimal place, using integer arithmetic as DuckDB divides in floating point."""
    return f"(sign({part}) * ((2000 * abs({part}) + {whole}) // nullif(2 * {whole}, 0)) / 10)::DOUBLE"


def build_cleaning_ctes(
    orders: str = "shop_orders",
    products: str = "shop_products",
    customers: str = "shop_customers",
) -> str:
    """Build the CTEs `submits` (all orders, numbered and priced), `fences` (IQR fences) and `kept` (deduplicated)."""
    return f"""
submits AS (
    SELECT *, {ORDER_VALUE_EXPR} AS order_value, strftime(order_date, '%Y-%m') AS year_month,
           row_number() OVER same_order AS submit_number, first_value(order_id) OVER same_order AS first_order_id
    FROM (SELECT * REPLACE ({NORMALISED_PAYMENT_METHOD} AS payment_method) FROM {orders})
    LEFT JOIN {products} USING (product_id)
    LEFT JOIN {customers} USING (customer_id)
    WINDOW same_order AS (
        PARTITION BY customer_id, product_id, order_date, quantity, discount_pct, payment_method, rating, returned
        ORDER BY order_id)
),
fences AS (
    SELECT quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM submits WHERE submit_number = 1
),
kept AS (
    SELECT *, coalesce(quantity NOT BETWEEN (SELECT lower_fence FROM fences) AND (SELECT upper_fence FROM fences),
                       false) AS is_outlier
    FROM submits WHERE submit_number = 1
)"""


CLEANING_CTES = build_cleaning_ctes()


def as_int(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INTEGER) END)"


def as_date(text: str) -> str:
    format_check = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"(CASE WHEN {format_check} THEN try_cast({text} AS DATE) END)"


def as_price(text: str) -> str:
    format_check = f"regexp_full_match({text}, '[+-]?[0-9]{{1,8}}([.][0-9]{{1,2}})?')"
    return f"(CASE WHEN {format_check} THEN try_cast({text} AS DECIMAL(10,2)) END)"


# Maps each store column to its maximum length, or to the function that builds its cast from a string.
COLUMN_RULES = {
    "customers": {
        "customer_id": 10,
        "name": 50,
        "city": 50,
        "city_tier": as_int,
        "signup_date": as_date,
        "acquisition_source": 20,
    },
    "products": {
        "product_id": 10,
        "product_name": 100,
        "category": 30,
        "price": as_price,
    },
    "orders": {
        "order_id": 10,
        "customer_id": 10,
        "product_id": 10,
        "order_date": as_date,
        "quantity": as_int,
        "discount_pct": as_int,
        "payment_method": 10,
        "rating": as_int,
        "returned": as_int,
    },
}


def get_required_columns(table: str) -> list[str]:
    return [
        column
        for column in COLUMN_RULES[table]
        if column not in ("discount_pct", "rating")
    ]


def is_invalid_value(table: str, column: str) -> str:
    rule = COLUMN_RULES[table][column]
    invalid_condition = (
        f"length({column}) > {rule}"
        if isinstance(rule, int)
        else f"{rule(column)} IS NULL"
    )
    return f"({column} IS NOT NULL AND {invalid_condition})"


def cast_columns(table: str) -> str:
    rules = COLUMN_RULES[table].items()
    return ", ".join(
        column if isinstance(rule, int) else f"{rule(column)} AS {column}"
        for column, rule in rules
    )


CSV_RECORDS = """
split_lines AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
    FROM csv_lines
),
headers AS (SELECT file_name, fields AS header FROM split_lines WHERE is_header),
records AS (
    SELECT file_name, line_id, header,
           list_transform(fields, lambda f: CASE WHEN f NOT IN ('', 'NULL', 'NA', 'N/A') THEN f END) AS fields
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header AND len(fields) = len(header)
)"""
