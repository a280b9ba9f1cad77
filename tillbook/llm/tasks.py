"""Runs NumPy code on bounded-size chunks inside Spark tasks, and materialises intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import lengths_to_offsets, is_run_start
from tillbook.session import ship_library_to_workers
from tillbook.sources.folders import spooled

Columns = Mapping[str, object]

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition with `mapInArrow`, casting the named columns it yields to `schema`."""
    ship_library_to_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values: object, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [to_array(columns[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows. The input must have a binary `text` column."""
    return map_partitions(
        df, lambda batches: map(func, text_chunks(batches, chunk_bytes)), schema
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks that exceed `chunk_bytes` of text by at most their last row."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )[:-1]
        split_points = np.flatnonzero(is_run_start(offsets // chunk_bytes))
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, truncating its lineage so that executor loss does not force recomputation."""
    with freeing_shuffles(df.sparkSession):
        return spooled(df)
