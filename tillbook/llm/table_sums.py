"""Sums fixed-shape tables, such as hashed counters or weight updates, across any number of Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.tasks import Columns, freeing_shuffles, map_partitions

_MIN_SLICES = 64
_SLICE_SCHEMA = "slice int, rows binary, cells binary"


def sum_partition_tables(
    df: DataFrame,
    build_table: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `build_table` to each partition and return the element-wise float32 sum of the results.

    Only non-zero rows are shuffled. They are aggregated by slice on the executors, so the driver collects at
    most one table's worth of data regardless of the number of partitions.
    """
    n_slices = max(
        _MIN_SLICES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def map_to_slices(
        source: DataFrame, table_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
    ) -> DataFrame:
        return map_partitions(
            source,
            lambda batches: [_serialise_slices(table_fn(batches), n_slices)],
            _SLICE_SCHEMA,
        )

    slice_sums = map_to_slices(
        map_to_slices(df, build_table).repartition("slice"),
        partial(_sum_slices, shape=shape),
    )
    with freeing_shuffles(df.sparkSession):
        return _sum_slices(slice_sums.toArrow().to_batches(), shape)


def _serialise_slices(table: np.ndarray, n_slices: int) -> Columns:
    nonzero_rows = np.flatnonzero(table.any(axis=1))
    slice_ids, starts = np.unique(
        nonzero_rows * n_slices // len(table), return_index=True
    )
    rows_by_slice = np.split(nonzero_rows, starts)[1:]
    return {
        "slice": slice_ids,
        "rows": [row_idx.astype(np.int32).tobytes() for row_idx in rows_by_slice],
        "cells": [
            table[row_idx].astype(np.float32).tobytes() for row_idx in rows_by_slice
        ],
    }


def _sum_slices(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    table = np.zeros(shape, np.float32)
    for batch in batches:
        for rows, cells in zip(batch["rows"], batch["cells"]):
            values = np.frombuffer(cells.as_buffer(), np.float32).reshape(-1, shape[1])
            table[np.frombuffer(rows.as_buffer(), np.int32)] += values
    return table
