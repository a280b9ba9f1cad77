"""Tests that streaming results match batch results regardless of batch boundaries, arrival order and failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import EDGE_CASE_TABLES, ORDER_FEED
from tests.support import (
    Stop,
    make_arrow_table,
    assert_matches_sql,
    collect_sorted,
    write_tables,
)
from tillbook.jobs import streams, streams_sql
from tillbook.sources.inputs import (
    BATCH_BYTES_SETTING,
    INPUT_SCHEMAS,
    read_table,
    stream_table,
)
from tillbook.streaming import live, orders

STREAMED_TABLES = ("order_feed", "order_updates", "model_replies")
JOBS = [
    name
    for name in vars(streams)
    if name.startswith("stream_") and hasattr(streams_sql, name.upper())
]


@pytest.fixture(scope="module")
def whole_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), **EDGE_CASE_TABLES)


def write_input_batch(folder, batch_index, num_batches):
    """Write one batch of randomly ordered rows for each streamed table, and any missing static tables in full."""
    folder.mkdir(exist_ok=True)
    for name, rows in EDGE_CASE_TABLES.items():
        path = folder / f"{name}.parquet"
        if name in STREAMED_TABLES:
            path.mkdir(exist_ok=True)
            rows = random.Random(3).sample(rows, len(rows))[batch_index::num_batches]
            path = path / f"part-{batch_index}.parquet"
        if not path.exists():
            pq.write_table(make_arrow_table(rows, INPUT_SCHEMAS[name]), path)


def fail_before_commit(monkeypatch):
    """Make streams fail after writing a micro-batch but before committing it, which forces a replay."""
    original_start = live.StreamingTable.start

    def start_with_failure(table):
        def store_and_fail(batch, batch_id):
            table.store(batch, batch_id)
            raise Stop

        return original_start(
            live.StreamingTable(table.changes, store_and_fail, table.read, table.folder)
        )

    monkeypatch.setattr(live.StreamingTable, "start", start_with_failure)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_with_out_of_order_input_and_replay(
    spark, whole_dir, tmp_path, name
):
    def run():
        return getattr(streams, name)(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    write_input_batch(tmp_path / "in", 0, 3)
    run()
    write_input_batch(tmp_path / "in", 1, 3)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        fail_before_commit(monkeypatch)
        run()
    write_input_batch(tmp_path / "in", 2, 3)
    assert_matches_sql(run().toArrow(), getattr(streams_sql, name.upper()), whole_dir)


def test_stream_processes_backlog_in_micro_batches_with_rocksdb_state_store(
    spark, tmp_path, settings
):
    settings({BATCH_BYTES_SETTING: "1"})
    for batch_index in range(2):
        write_input_batch(tmp_path / "in", batch_index, 2)
    table = orders.double_submits(
        stream_table(spark, str(tmp_path / "in"), "order_feed"), str(tmp_path)
    )
    query = table.start(every="50 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    assert len(batches) == 2 and sum(
        progress.numInputRows for progress in batches
    ) == len(ORDER_FEED)
    assert any(
        metric.startswith("rocksdb")
        for metric in batches[0].stateOperators[0].customMetrics
    )
    assert collect_sorted(table.read().select("first_order_id", "submits")) == [
        ("F0", 3),
        ("F5", 2),
    ]
    assert all(spark.conf.get(name, None) is None for name in live.STREAM_SETTINGS)
