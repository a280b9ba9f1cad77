"""Sample-based hot key detection and task count estimation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_RATE = 0.01
MIN_HOT_ROWS = 5_000
MAX_HOT_KEYS = 1_000
SLICES_PER_PARTITION = 8
MAX_SLICE_ROWS = 100_000

TASK_BYTES_SETTING = "spark.tillbook.taskBytes"
DEFAULT_TASK_BYTES = 128 * 1024**2
# Approximate in-memory size of a number or short string in a row being sorted or hashed.
_BYTES_PER_VALUE = 16
# Up to this many partitions, Spark writes shuffle output without first buffering each task's rows in memory.
_UNBUFFERED_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_DEFAULT_UNBUFFERED = 200
_MAX_TASK_STRETCH = 4

_SAMPLE_CACHE: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


class _Sample(NamedTuple):
    hot: dict[int, int]
    row_count: int


def fingerprint(keys: Sequence[str]) -> Column:
    """Hash key columns of any type, including nulls. Collisions are harmless: colliding keys are split together."""
    return F.xxhash64(*keys)


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of slices to split its rows into.

    A slice is a fraction of the average shuffle partition size. Only the most frequent keys are returned; any key
    beyond that cap holds under 0.1% of the rows and is processed normally. The counts come from a sample, so they
    may guide partitioning but must never affect results. Samples are cached per DataFrame and key columns.
    """
    return _get_cached_sample(df, keys).hot


def estimate_row_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the row count from the same sample that `detect_hot_keys` uses."""
    return _get_cached_sample(df, keys).row_count


def estimate_task_count(df: DataFrame, row_count: int) -> int:
    """Estimate the number of tasks needed to sort or hash `row_count` rows of `df` in memory.

    File sizes underestimate the memory required tenfold. Above the bypass merge threshold, each map task buffers
    and then spills its entire input split, so tasks may grow to `_MAX_TASK_STRETCH` times their target size
    if that keeps the count within the threshold.
    """
    conf = df.sparkSession.conf
    task_bytes = int(conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    bypass_threshold = int(conf.get(_UNBUFFERED_SETTING, str(_DEFAULT_UNBUFFERED)))
    num_tasks = max(
        math.ceil(row_count * len(df.columns) * _BYTES_PER_VALUE / task_bytes), 1
    )
    return (
        min(num_tasks, bypass_threshold)
        if num_tasks <= _MAX_TASK_STRETCH * bypass_threshold
        else num_tasks
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_cached_sample(df: DataFrame, keys: Sequence[str]) -> _Sample:
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df)
    cache = _SAMPLE_CACHE.setdefault(df, {})
    cache_key = (num_slices, *keys)
    if cache_key not in cache:
        cache[cache_key] = _take_sample(df, keys, num_slices)
    return cache[cache_key]


def _take_sample(df: DataFrame, keys: Sequence[str], num_slices: int) -> _Sample:
    min_sample_count = MIN_HOT_ROWS * SAMPLE_RATE
    sample = (
        df.select(*keys)
        .sample(fraction=SAMPLE_RATE, seed=0)
        .select(fingerprint(keys).alias("key"))
    )
    frequent_keys = (
        sample.rollup("key").count().filter(F.col("count") > min_sample_count)
    )
    key_counts = dict(
        frequent_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    sample_size = key_counts.pop(None, 0)
    slice_size = max(
        min(sample_size / num_slices, MAX_SLICE_ROWS * SAMPLE_RATE), min_sample_count
    )
    hot_keys = {
        key: math.ceil(count / slice_size)
        for key, count in key_counts.items()
        if count > slice_size
    }
    return _Sample(hot_keys, round(sample_size / SAMPLE_RATE))
