"""Stores a model's arrays in a Parquet directory, so that one application can train it and others score with it.

Each row holds one array in NumPy's `.npy` format. Nothing is pickled, so loading cannot execute arbitrary code.
"""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def save_arrays(
    spark: SparkSession, path: str, **parts: Mapping[str, np.ndarray | int]
) -> None:
    """Write the named arrays of all model parts to a single Parquet file under `path`, which must not exist yet."""
    rows = [
        {"part": part, "name": name, "npy": _to_npy_bytes(values)}
        for part, arrays in parts.items()
        for name, values in arrays.items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, dict[str, np.ndarray]]:
    """Load the arrays written by `save_arrays`, keyed by part and name.

    The amount of data collected to the driver depends on the model's settings, not on the corpus size.
    """
    parts = {}
    for row in spark.read.parquet(path).collect():
        parts.setdefault(row.part, {})[row.name] = np.load(
            io.BytesIO(row.npy), allow_pickle=False
        )
    return parts


def _to_npy_bytes(values: np.ndarray | int) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
