"""Directory layouts for fault-tolerant overwrites and appends on plain Parquet."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.sources import folders

T = TypeVar("T")


class SnapshotTable:
    """A versioned table that is fully overwritten, with the previous snapshot readable until the next commits.

    Versions rotate through a fixed number of slot directories to bound storage. A version is committed
    only once its marker file exists. Concurrent writers are not supported.
    """

    SLOTS = 3

    def __init__(self, spark: SparkSession, path: str, num_slots: int = SLOTS):
        self.spark = spark
        self.folder = path
        self.slots = num_slots

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Streams commit once per micro-batch, so this binary searches the markers instead of listing them.
        """

        def is_uncommitted(version: int) -> bool:
            return not folders.exists(self.spark, self._marker(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def location(self, version: int) -> str:
        return f"{self.folder}/slot-{version % self.slots}"

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot. If a schema is given, a table with no commits reads as empty."""
        version = self.version()
        if schema is None:
            return self.spark.read.parquet(self.location(version))
        if version == 0:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(self.location(version))

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit `df` as the next snapshot and read it back. `df` may derive from the current snapshot."""
        return self.commit(lambda path: folders.publish(df, path))

    def commit(self, write_fn: Callable[[str], T]) -> T:
        """Call `write_fn` with the next version's path and commit that version only if the call succeeds."""
        version = self.version() + 1
        result = write_fn(self.location(version))
        folders.write_marker(self.spark, self._marker(version))
        return result

    def _marker(self, version: int) -> str:
        return f"{self.folder}/_versions/{version}"


class BatchLog:
    """A log table partitioned by `batch_id`. Rewriting a batch overwrites only its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folders.make_folder(spark, path)

    def next_batch_id(self) -> int:
        """Return the highest existing batch ID plus one, or 0 if there are no partitions."""
        partitions = [
            name
            for name in folders.list_names(self.spark, self.folder)
            if name.startswith("batch_id=")
        ]
        return max(
            (int(name.removeprefix("batch_id=")) + 1 for name in partitions), default=0
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and read it back."""
        return folders.publish(
            df.select(*self.schema.names), f"{self.folder}/batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all rows, including the `batch_id` partition column."""
        schema = StructType([*self.schema.fields, StructField("batch_id", LongType())])
        return self.spark.read.schema(schema).parquet(self.folder)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, treating the table as a changelog."""
        values = F.struct(*(name for name in self.schema.names if name not in keys))
        return (
            self.read()
            .groupBy(*keys)
            .agg(F.max_by(values, "batch_id").alias("row"))
            .select(*keys, "row.*")
        )
