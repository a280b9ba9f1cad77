"""Tests for shuffle contents and task counts when tables are too large to broadcast or fit in memory."""

import re
from datetime import date, timedelta
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.odd_shop import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, collect_sorted, write_tables
from tillbook.cli import discover_jobs
from tillbook.jobs import (
    cleaning_sql,
    findings_sql,
    quality_sql,
    reports_sql,
    returns_sql,
    store_sql,
    streams_sql,
)
from tillbook.models.additive import IDENTITY, LOG_ODDS, Effect, fit
from tillbook.operators.groups import Dimension, aggregate_groups
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import number_in_groups
from tillbook.operators.skew import TASK_BYTES_SETTING, estimate_task_count

SQL_MODULES = (
    cleaning_sql,
    findings_sql,
    quality_sql,
    reports_sql,
    returns_sql,
    store_sql,
    streams_sql,
)
EXCHANGE_PATTERN = re.compile(
    r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((.*), (\d+)\)"
)


class Shuffle(NamedTuple):
    columns: set[str]
    keys: set[str]
    partitions: int


@pytest.fixture
def shuffles(spark, monkeypatch, capsys):
    """Return a function that runs a job, checks it against any reference SQL and lists its shuffles.

    The list covers intermediate actions as well as the final result.
    """

    def patch_with_explain(cls, method_name, get_df):
        original_action = getattr(cls, method_name)

        def explain_and_run(self, *args, **kwargs):
            get_df(self).explain("formatted")
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, explain_and_run)

    def parse_columns(text):
        return set(re.findall(r"(\w+)#\d+", text))

    def run(job, data_dir):
        result = discover_jobs()[job](spark, data_dir)
        result.explain("formatted")
        for statement in filter(
            None, (getattr(module, job.upper(), None) for module in SQL_MODULES)
        ):
            assert_matches_sql(result.toArrow(), statement, data_dir)
        exchanges = EXCHANGE_PATTERN.findall(capsys.readouterr().out)
        return [
            Shuffle(parse_columns(columns), parse_columns(keys), int(count))
            for columns, keys, count in exchanges
        ]

    for name in ("parquet", "saveAsTable"):
        patch_with_explain(DataFrameWriter, name, lambda writer: writer._df)
    for name in ("checkpoint", "first"):
        patch_with_explain(type(spark.range(0)), name, lambda df: df)
    return run


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def many_orders(spark, tmp_path_factory):
    def make_order(n):
        day = date(2026, 1, 1) + timedelta(n % 101)
        method = ("COD", " cod", "UPI")[n % 3]
        return (
            f"K{n % 997}",
            f"X{n % 7}",
            day,
            1 + n % 2 if n % 499 else 50,
            n % 4,
            method,
            n % 6 or None,
            n % 5 // 4,
        )

    orders = [(f"R{n}", *make_order(n % 19_000)) for n in range(20_000)]
    return write_tables(tmp_path_factory.mktemp("many"), shop_orders=orders)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_grouped_dimension_join_matches_plain_join_with_hot_null_and_duplicate_keys(
    spark, as_if_large, how
):
    row_id = F.col("id")
    keys = ["key", "item"]
    size = F.count("*").alias("size")
    key = F.when(row_id % 4 < 2, 0).when(row_id % 40 != 2, row_id % 5_000)
    df = spark.range(40_000).withColumns(
        {"key": key, "item": F.when(row_id % 4 > 0, row_id % 1_000)}
    )
    details = spark.range(4_000).select(
        (row_id % 3_000).alias("key"), row_id.alias("detail")
    )
    dimension = Dimension(details, "key", how)

    aggregated_df = df.groupBy(*keys).agg(size).join(*dimension)
    assert collect_sorted(
        aggregate_groups(df, keys, [size], dimension)
    ) == collect_sorted(aggregated_df)
    numbered_df = number_in_groups(df, keys, ["id"], "id").join(*dimension)
    assert collect_sorted(
        number_in_groups(df, keys, ["id"], "id", dimension=dimension)
    ) == collect_sorted(numbered_df)


def test_large_lookup_task_count_scales_with_row_count(spark, as_if_large, settings):
    settings({TASK_BYTES_SETTING: "32000"})
    joined_df = lookup(spark.range(40_000), spark.range(0, 40_000, 2), "id", "inner")
    assert joined_df.rdd.getNumPartitions() > 15
    assert joined_df.count() == 20_000


@pytest.mark.parametrize(
    "job",
    [
        "stream_order_updates",
    ],
)
def test_stored_orders_bucket_count_scales_with_row_count(
    shuffles, odd_data, settings, job
):
    settings({TASK_BYTES_SETTING: "300"})
    first_write = shuffles(job, odd_data)[0]
    assert first_write.keys == {"order_id"} and first_write.partitions > 4


@pytest.mark.parametrize(
    "job",
    [
        "clean_orders",
        "findings_by_category",
        "returns_cube",
        "findings_export",
        "findings_to_narratives",
    ],
)
def test_order_deduplication_and_customer_join_share_one_shuffle(
    shuffles, odd_data, as_if_large, job
):
    order_shuffles = [
        shuffle
        for shuffle in shuffles(job, odd_data)
        if "payment_method" in shuffle.columns
    ]
    assert sum("customer_id" in shuffle.keys for shuffle in order_shuffles) == 1


def test_orders_are_joined_to_customers_before_pricing(shuffles, odd_data, as_if_large):
    customer_shuffles = [
        shuffle
        for shuffle in shuffles("priced_orders", odd_data)
        if "customer_id" in shuffle.keys
    ]
    assert customer_shuffles and not any(
        shuffle.columns & {"category", "price", "order_value"}
        for shuffle in customer_shuffles
    )


@pytest.mark.parametrize(
    "job",
    [
        "rating_fill_by_product",
        "rating_prediction",
        "cod_hypothesis",
        "discount_hypothesis",
        "outlier_orders",
        "quantity_fences",
        "rate_chart_data",
        "return_rate_by_payment",
        "null_profile",
    ],
)
def test_deduplication_task_count_scales_with_row_count(
    shuffles, many_orders, as_if_large, settings, job
):
    settings({TASK_BYTES_SETTING: "200000"})
    assert (
        max(
            shuffle.partitions
            for shuffle in shuffles(job, many_orders)
            if "order_date" in shuffle.keys
        )
        > 8
    )


@pytest.mark.parametrize(
    ("needed", "tasks"), [(1, 1), (200, 200), (201, 200), (800, 200), (801, 801)]
)
def test_task_size_grows_at_most_4x_to_stay_within_bypass_merge_threshold(
    spark, settings, needed, tasks
):
    settings({TASK_BYTES_SETTING: "16"})
    assert estimate_task_count(spark.range(0), needed) == tasks


@pytest.mark.parametrize(
    "job",
    [
        "rating_fill_by_product",
        "stream_order_updates",
        "findings_export",
        "rating_prediction",
        "cod_hypothesis",
        "discount_hypothesis",
        "outlier_orders",
        "quantity_fences",
        "rate_chart_data",
        "return_rate_by_payment",
    ],
)
def test_large_order_shuffles_stay_within_bypass_merge_threshold(
    shuffles, many_orders, as_if_large, settings, job
):
    settings({TASK_BYTES_SETTING: "7000"})
    assert max(shuffle.partitions for shuffle in shuffles(job, many_orders)) == 200


@pytest.mark.parametrize("link", [IDENTITY, LOG_ODDS])
def test_only_high_cardinality_effects_are_repartitioned_and_fit_is_unchanged(
    spark, settings, monkeypatch, link
):
    row_id = F.col("id")
    customer = F.when(row_id % 2 == 0, 0).when(row_id % 50 != 1, row_id % 20_000)
    training_df = spark.range(40_000).withColumns(
        {"tier": row_id % 3, "customer": customer}
    )
    target = (row_id % 7 < 2).cast("double")
    effects = [Effect(("tier",), 2), Effect(("customer",), 4)]
    expected = [
        collect_sorted(table)
        for _, table in fit(training_df, target, effects, link).tables
    ]

    task_counts = []
    original_write = DataFrameWriter.parquet

    def record_task_count(writer, path):
        task_counts.append(writer._df.rdd.getNumPartitions())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_task_count)
    settings({TASK_BYTES_SETTING: "96000"})
    assert [
        collect_sorted(table)
        for _, table in fit(training_df, target, effects, link).tables
    ] == expected
    tier_tasks, customer_tasks = task_counts
    assert tier_tasks <= 4 and customer_tasks > 15
