"""Process many small groups, such as each order's submissions, with a single shuffle and bounded task sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tillbook.operators.joins import fits_broadcast, lookup, salt_join_sides
from tillbook.operators.skew import (
    fingerprint,
    detect_hot_keys,
    estimate_row_count,
    get_shuffle_partitions,
    estimate_task_count,
)

GroupTransform = Callable[[DataFrame, Sequence[str]], DataFrame]


class Dimension(NamedTuple):
    """A dimension table to join with `lookup` on one of the grouping columns."""

    rows: DataFrame
    key: str
    how: str


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    dimension: Dimension | None = None,
) -> DataFrame:
    """Aggregate to one row per group, optimised for nearly unique keys.

    Partial aggregation does not reduce the shuffle for such keys, and makes each task hold its entire input split.
    For large tables, only hot groups are therefore aggregated before the shuffle.
    """

    def aggregate(subset_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return subset_df.groupBy(*group_cols).agg(*agg_exprs)

    if fits_broadcast(df):
        return _join_dimension(aggregate(df, keys), dimension)
    return transform_groups(df, keys, aggregate, aggregate, dimension)


def transform_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: GroupTransform,
    hot_transform: GroupTransform,
    dimension: Dimension | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` to regular groups and `hot_transform` to those too large for one task, then join any dimension.

    Each transform takes a DataFrame and its grouping columns, and must preserve those columns. If the dimension is
    too large to broadcast, rows are partitioned by the join key and a per-group salt, so the join reuses that shuffle.
    """
    sample_source = df if keys_like is None else keys_like
    hot_keys = detect_hot_keys(sample_source, keys)
    num_tasks = estimate_task_count(df, estimate_row_count(sample_source, keys))
    is_hot = fingerprint(keys).isin(list(hot_keys))
    regular_df = df.filter(~is_hot) if hot_keys else df
    if dimension is None or fits_broadcast(dimension.rows):
        result = _join_dimension(
            transform(_repartition_if_needed(regular_df, keys, num_tasks), keys),
            dimension,
        )
    else:
        *sides, join_keys = salt_join_sides(
            regular_df,
            dimension.rows,
            dimension.key,
            detect_hot_keys(sample_source, [dimension.key]),
            keys,
        )
        fact_df, dim_df = (
            side.repartition(max(num_tasks, get_shuffle_partitions(df)), *join_keys)
            for side in sides
        )
        result = (
            transform(fact_df, [*keys, *join_keys[1:]])
            .join(dim_df, join_keys, dimension.how)
            .drop(*join_keys[1:])
        )
    return (
        result.unionByName(
            _join_dimension(hot_transform(df.filter(is_hot), keys), dimension)
        )
        if hot_keys
        else result
    )


def _repartition_if_needed(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by `keys`, unless Spark already provides enough partitions or bucketing co-locates each group."""
    if num_partitions <= min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    ):
        return df
    needs_shuffle = (
        "Exchange"
        in df.groupBy(*keys).count()._jdf.queryExecution().executedPlan().toString()
    )
    return df.repartition(num_partitions, *keys) if needs_shuffle else df


def _join_dimension(df: DataFrame, dimension: Dimension | None) -> DataFrame:
    return df if dimension is None else lookup(df, *dimension)
