"""DuckDB reference queries for the data quality jobs."""

from tillbook.jobs.common_sql import (
    CLEANING_CTES,
    CSV_RECORDS,
    COLUMN_RULES,
    NORMALISED_PAYMENT_METHOD,
    as_date,
    as_int,
    as_price,
    is_invalid_value,
    get_required_columns,
)
from tillbook.jobs.store_sql import LOADING

_PROBLEMS = {as_int: "not_int", as_date: "not_date", as_price: "not_decimal"}

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
SELECT 'staged_{table}' AS table_name, {next(iter(columns))} AS key_value,
       if(key_value IS NULL, 'null', 'repeated') AS problem, count(*) AS row_count,
       count(DISTINCT [{", ".join(columns)}]) AS variant_count, min(row_id) AS first_row_id
FROM staged_{table} GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1"""
    for table, columns in COLUMN_RULES.items()
)

NOT_NULL_VIOLATIONS = " UNION ALL ".join(
    f"""
SELECT 'staged_{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_rows,
       count(*) AS total_rows, min(row_id) FILTER ({column} IS NULL) AS first_row_id
FROM staged_{table}"""
    for table in COLUMN_RULES
    for column in get_required_columns(table)
)

TYPE_VIOLATIONS = " UNION ALL ".join(
    f"""
SELECT 'staged_{table}' AS table_name, row_id, '{column}' AS column_name,
       '{_PROBLEMS.get(rule, "too_long")}' AS problem, {column} AS value
FROM staged_{table} WHERE {is_invalid_value(table, column)}"""
    for table, columns in COLUMN_RULES.items()
    for column, rule in columns.items()
)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
SELECT row_id, '{key}' AS column_name, order_id, {key} AS missing_value
FROM staged_orders ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL"""
    for key, parent in (
        ("customer_id", "staged_customers"),
        ("product_id", "staged_products"),
    )
)

STORE_REFUSALS = f"WITH {LOADING}\n" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, row_id, {next(iter(columns))} AS key_value, fate AS reason
FROM judged_{table} WHERE fate <> 'loaded'""" for table, columns in COLUMN_RULES.items()
)

CSV_SCHEMA_INFERENCE = f"""
WITH {CSV_RECORDS},
named AS (
    SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1)::INTEGER AS position FROM headers
),
cells AS (SELECT named.*, line_id, fields[position] AS cell FROM named LEFT JOIN records USING (file_name))
SELECT file_name, position, column_name,
       CASE WHEN count(cell) = 0 THEN 'unknown'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+([.][0-9]+)?')) THEN 'number'
            ELSE 'text' END AS inferred_type,
       count(line_id) AS record_count, count(line_id) - count(cell) AS null_count
FROM cells GROUP BY 1, 2, 3"""


def build_raw_csv_query(table: str) -> str:
    """Build a query that selects a table's well-formed CSV records as strings, using the schema's column names."""
    columns = ", ".join(
        f"fields[list_position(header, '{column}')] AS {column}"
        for column in COLUMN_RULES[table]
    )
    return f"SELECT file_name, line_id, {columns} FROM records WHERE starts_with(file_name, '{table}/')"


def first_csv_type_error(table: str) -> str:
    """Return SQL for the first type error (column and reason) in a `build_raw_csv_query` row, or null if none."""
    rules = [
        (column, rule)
        for column, rule in COLUMN_RULES[table].items()
        if rule in _PROBLEMS
    ]
    cases = " ".join(
        f"WHEN {is_invalid_value(table, column)} THEN '{column} {_PROBLEMS[rule]}'"
        for column, rule in rules
    )
    return f"CASE {cases} END"


_MISFITS = " UNION ALL ".join(
    f"SELECT file_name, line_id, {first_csv_type_error(t)} FROM ({build_raw_csv_query(t)})"
    for t in COLUMN_RULES
)

CSV_REJECTED_LINES = f"""
WITH {CSV_RECORDS},
judged AS (
    SELECT file_name, line_id,
           CASE WHEN header IS NULL THEN 'invalid_header' WHEN fields IS NULL THEN 'broken_quoting'
                WHEN len(fields) <> len(header) THEN 'field_count' END AS reason
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header AND line <> '' AND regexp_matches(file_name, '^(customers|products|orders)/')
    UNION ALL {_MISFITS}
)
SELECT file_name, reason, count(*) AS rejected_lines, min(line_id) AS first_line_id
FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2"""

RETURNED_DEFAULT = f"""
WITH {CSV_RECORDS},
cells AS (
    SELECT file_name, line_id, coalesce(list_contains(headers.header, 'returned'), false) AS has_column,
           fields[list_position(headers.header, 'returned')] AS cell
    FROM headers LEFT JOIN records USING (file_name) WHERE starts_with(file_name, 'orders/')
)
SELECT file_name, has_column, count(line_id) AS record_count, count(line_id) FILTER (NOT has_column) AS defaulted_rows,
       count({as_int("cell")}) AS given_rows, count(line_id) FILTER (has_column AND cell IS NULL) AS null_rows,
       count(cell) - given_rows AS unfit_rows,
       defaulted_rows + count(*) FILTER ({as_int("cell")} = 0) AS not_returned_rows
FROM cells GROUP BY 1, 2"""

TABLE_SHAPES = " UNION ALL ".join(f"""
SELECT 'shop_{table}' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE shop_{table}))::INTEGER AS column_count
FROM shop_{table}""" for table in COLUMN_RULES)

PREVIEW_ORDERS = """
SELECT row_number() OVER (ORDER BY order_id)::INTEGER AS position, * FROM shop_orders QUALIFY position <= 5"""

NULL_PROFILE = f"""
WITH {CLEANING_CTES},
filled AS (
    SELECT * REPLACE (coalesce(discount_pct, 0) AS discount_pct, coalesce(rating, median(rating) OVER ()) AS rating)
    FROM kept
)
""" + " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, (SELECT count(*) FROM shop_orders WHERE {column} IS NULL) AS raw_nulls,
       (SELECT count(*) FROM kept WHERE {column} IS NULL) AS kept_nulls,
       (SELECT count(*) FROM filled WHERE {column} IS NULL) AS remaining_nulls"""
    for column in COLUMN_RULES["orders"]
)

PAYMENT_VALUE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{stage}' AS stage, {label} AS payment_method, count(*) AS order_count, count(*) OVER () AS distinct_values
FROM shop_orders GROUP BY 2"""
    for stage, label in (
        ("raw", "payment_method"),
        ("normalised", NORMALISED_PAYMENT_METHOD),
    )
)

EXPECTATION_CHECKS = f"""
WITH {CLEANING_CTES}
SELECT metric, expected::DOUBLE AS expected, actual::DOUBLE AS actual, if(actual = expected, 'PASS', 'FAIL') AS result
FROM (VALUES
    ('raw_payment_spellings', 7, (SELECT count(DISTINCT payment_method) FROM shop_orders)),
    ('payment_methods', 3, (SELECT count(DISTINCT payment_method) FROM kept)),
    ('rating_median', 3, (SELECT median(rating) FROM kept)),
    ('quantity_q1', 1, (SELECT q1 FROM fences)),
    ('quantity_q3', 2, (SELECT q3 FROM fences)),
    ('duplicate_orders', 5, (SELECT count(*) FROM submits WHERE submit_number > 1)),
    ('nulls_after_fill', 0, (SELECT if(count(rating) = 0, count(*), 0) FROM kept))
) AS checks(metric, expected, actual)"""
