"""Readers for the input tables in a data folder, each a Parquet file or folder named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import STORE_TABLES, TableSpec
from tillbook.shop import Shop

BATCH_BYTES_SETTING = "spark.tillbook.stream.batchBytes"
DEFAULT_BATCH_BYTES = 16 * 1024**3


def _typed_schema(spec: TableSpec) -> str:
    return ", ".join(f"{field.name} {field.stored_type}" for field in spec.fields)


def _staging_schema(spec: TableSpec) -> str:
    return ", ".join(["row_id bigint", *(f"{name} string" for name in spec.columns)])


INPUT_SCHEMAS = {
    **{f"shop_{spec.name}": _typed_schema(spec) for spec in STORE_TABLES},
    **{f"staged_{spec.name}": _staging_schema(spec) for spec in STORE_TABLES},
    "csv_lines": "line_id bigint, file_name string, line string",
    "order_feed": (
        "order_id string, customer_id string, product_id string, order_date date, quantity int, "
        "discount_pct int, payment_method string, placed_at timestamp, received_at timestamp"
    ),
    "order_updates": "update_id bigint, order_id string, rating int, returned int, changed_at timestamp",
    "findings_docs": "report_id bigint, title string, findings_json string",
    "model_replies": (
        "reply_id bigint, report_id bigint, status string, narrative string, tokens int, message string, "
        "replied_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in micro-batches of bounded size."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A file stream requires a folder or a glob. The braces make the path a glob that also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read the typed tables exported from the store."""
    return Shop(
        *(read_table(spark, data_dir, f"shop_{spec.name}") for spec in STORE_TABLES)
    )


def read_staged_tables(
    spark: SparkSession, data_dir: str
) -> dict[TableSpec, DataFrame]:
    """Read the staging tables, whose data columns are all strings and whose `row_id` gives the arrival order."""
    return {
        spec: read_table(spark, data_dir, f"staged_{spec.name}")
        for spec in STORE_TABLES
    }
