"""Utilities for writing streaming queries to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.sources.folders import publish
from tillbook.sources.versioned import SnapshotTable

# Defaults, applied only if not already set on the session.
STREAM_SETTINGS = {
    # Keep state on disk, and checkpoint changelogs rather than full snapshots.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained aggregations because rows could be emitted twice or dropped by a watermark.
    # Neither applies here: `deduplicate_stream` emits each row once, and there are no watermarks.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True, eq=False)
class StreamingTable:
    """A change stream with callbacks to write each micro-batch and read the resulting table.

    On restart, Spark replays the last micro-batch with the same batch ID, so `store` must be idempotent.
    """

    changes: DataFrame
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    folder: str

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        `every` is a trigger interval such as `1 minute`. If omitted, the query processes available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, _default_settings(self.changes.sparkSession):
            return writer.start(checkpointLocation=f"{self.folder}/_checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the resulting table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


@contextmanager
def _default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults. A query copies the session config, so they are only needed at startup."""
    defaults = dict(STREAM_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens its own state store, and the default of 200 is too many for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would send all duplicates of a row to one task; partial aggregation combines them before
    the shuffle. In a stream, `current_timestamp` is the batch timestamp, even on replay, so a row is new
    if its minimum and maximum batch timestamps are equal.
    """
    batch_time = F.col("_batch_time")
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def staged(spark: SparkSession, batch_df: DataFrame, output_dir: str) -> DataFrame:
    """Materialise a micro-batch to Parquet and read it back in the given session.

    The result can be reused without accessing the state store again, gives the planner size statistics,
    and can be joined with adaptive query execution (AQE), which is disabled in stateful queries.
    """
    publish(batch_df, f"{output_dir}/current_batch")
    return spark.read.schema(batch_df.schema).parquet(f"{output_dir}/current_batch")


class RunningTotals:
    """A small snapshot table of running totals per key, updated exactly once per micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.table = SnapshotTable(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.keys = keys

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the totals. Batch n commits version n + 1, which is used to detect replays."""
        if self.table.version() > batch_id:
            # Write to the noop sink, because the state store is only updated when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        combined = self.read().unionByName(batch_df.select(*self.schema.names))
        sums = [
            F.sum(f.name).cast(f.dataType).alias(f.name)
            for f in self.schema
            if f.name not in self.keys
        ]
        self.table.replace(combined.groupBy(*self.keys).agg(*sums))

    def read(self) -> DataFrame:
        return self.table.read(self.schema)
