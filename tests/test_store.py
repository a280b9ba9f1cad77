"""Tests for reruns and failure recovery of stored tables."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.odd_shop import EDGE_CASE_TABLES, STAGED_ORDERS, make_timestamp
from tests.support import (
    Stop,
    assert_matches_sql,
    fail_before_marker,
    collect_sorted,
    write_tables,
)
from tillbook.jobs import three_layers, three_layers_sql
from tillbook.sources.inputs import read_table
from tillbook.sources.versioned import SnapshotTable


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


def test_failed_replace_keeps_previous_version_and_storage_stays_bounded(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    for _ in range(4):
        table.replace(table.read().select((F.col("id") + 1).alias("id")))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert collect_sorted(table.read()) == [(4,)]
    assert len(list(tmp_path.glob("slot-*"))) == SnapshotTable.SLOTS


def make_range_df(spark, start, end, value):
    return spark.range(start, end, numPartitions=1).withColumn("value", F.lit(value))


def test_three_layer_run_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    source = write_tables(tmp_path / "in", **EDGE_CASE_TABLES)
    output = tmp_path / "out"

    def run_and_check():
        result = three_layers.three_layer_run(spark, source, str(output))
        assert_matches_sql(result.toArrow(), three_layers_sql.THREE_LAYER_RUN, source)

    fail_before_marker(monkeypatch, "/clean")
    with pytest.raises(Stop):
        three_layers.three_layer_run(spark, source, str(output))
    report_files, uncommitted_files = (
        set((output / name).rglob("part-*")) for name in ("reports", "cleaned_orders")
    )
    run_and_check()
    assert set((output / "reports").rglob("part-*")) == report_files
    assert uncommitted_files.isdisjoint((output / "cleaned_orders").rglob("part-*"))

    write_tables(
        tmp_path / "in", **EDGE_CASE_TABLES | {"staged_orders": STAGED_ORDERS[4:]}
    )
    run_and_check()
