"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import math
import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.session import create_local_session
from tillbook.sources import folders
from tillbook.sources.inputs import INPUT_SCHEMAS, table_path


class Stop(Exception):
    """Raised to simulate a job being killed."""


def fail_before_marker(monkeypatch, path_suffix):
    """Make the job fail once, after it writes its data but before it writes the marker file."""
    write_marker = folders.write_marker

    def write_marker_or_fail(spark, path):
        if path.endswith(path_suffix):
            monkeypatch.setattr(folders, "write_marker", write_marker)
            raise Stop
        write_marker(spark, path)

    monkeypatch.setattr(folders, "write_marker", write_marker_or_fail)


def start_session(base_dir: Path) -> SparkSession:
    """Start a session in a time zone far from UTC and with DST, since results must not depend on the time zone."""
    spark = create_local_session(
        cores=8,
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def list_scratch_names(spark: SparkSession) -> set[str]:
    return set(folders.list_names(spark, folders.get_checkpoint_folder(spark)))


def require_generated_data(name: str) -> str:
    """Return the path of a dataset under `TEST_DATA_DIR`, or skip the test if that variable is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    actual: pa.Table, query: str, data_dir: str, free_text_columns: tuple[str, ...] = ()
) -> None:
    """Assert `actual` matches the query result within float tolerance, ignoring row order and free-text columns."""
    expected = run_sql(query, data_dir)
    assert [
        name for name in actual.column_names if name not in free_text_columns
    ] == expected.column_names
    actual_rows = _sorted_rows(actual.select(expected.column_names))
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    columns = [
        [v.timestamp() if isinstance(v, datetime) else v for v in c.to_pylist()]
        for c in table.columns
    ]
    return sorted(zip(*columns), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-14, abs_tol=1e-11)
    return type(got) is type(wanted) and got == wanted
