"""Ranking and row numbering that avoid sorting an entire table or hot group in a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_of
from tillbook.operators.groups import Dimension, transform_groups
from tillbook.sources.folders import checkpoint_reliably

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_INDEX_BITS = 33

MAX_ROWS_PER_TASK = 100_000


def with_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `position`, a global 1-based row number in the given order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes of the
    preceding partitions. The checkpoint fixes the range boundaries, which Spark would otherwise resample.
    """
    indexed_df = checkpoint_reliably(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _INDEX_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return indexed_df.withColumn(
        "position", offset + F.col("_id") % (1 << _INDEX_BITS)
    ).drop("_id")


def paginate(
    rows: DataFrame, order: Sequence[Column | str], limit: int, offset: int = 0
) -> DataFrame:
    """Return up to `limit` rows after skipping `offset`, with their global `position` as the first column.

    Each task emits only its top `offset + limit` rows. If that is too many for a single task,
    the page is filtered from a full distributed ranking instead.
    """
    if offset + limit > MAX_ROWS_PER_TASK:
        ranked_df = with_position(rows, order).filter(
            F.col("position").between(offset + 1, offset + limit)
        )
        return ranked_df.select(F.col("position").cast("int"), *rows.columns)
    top_df = rows.orderBy(*order).limit(offset + limit)
    position = F.row_number().over(Window.orderBy(*order))
    return top_df.select(position.alias("position"), "*").filter(
        F.col("position") > offset
    )


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows per group with their `position`. Spark limits each group before the shuffle."""
    if not group_cols:
        return paginate(rows, order, limit)
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def max_by_score(
    value: Column | str, score: Column, *tie_breakers: Column | str
) -> Column:
    """Aggregate to the `value` with the highest non-null score, resolving ties by ascending `tie_breakers`."""
    return F.min_by(value, F.when(score.isNotNull(), F.struct(-score, *tie_breakers)))


def number_in_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    label: str,
    keys_like: DataFrame | None = None,
    dimension: Dimension | None = None,
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, and the group's `first_label`. Null keys compare equal.

    Regular groups use a window function. A window would put each hot group in a single task, so those are
    range-sorted across the cluster instead. Pass `keys_like` to sample hot keys from a table that is cheaper to scan.
    If given, `dimension` is joined to the numbered rows, reusing the window's shuffle.
    """
    transforms = (
        partial(transform, order=order, label=label)
        for transform in (_number_by_window, _number_by_ranges)
    )
    return transform_groups(rows, keys, *transforms, dimension, keys_like)


def _number_by_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], label: str
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {
            "place": F.row_number().over(window).cast("long"),
            "first_label": F.first(label).over(window),
        }
    )


def _number_by_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], label: str
) -> DataFrame:
    ranked_df = with_position(rows, [*keys, *order])
    group_starts = ranked_df.groupBy(
        *(F.col(key).alias(f"_{key}") for key in keys)
    ).agg(
        F.min("position").alias("_start"),
        F.min_by(label, "position").alias("first_label"),
    )
    # Safe to broadcast: `group_starts` has one row per hot group, and `detect_hot_keys` caps their number.
    same_group = all_of(F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys)
    row_number = F.col("position") - F.col("_start") + 1
    return ranked_df.join(F.broadcast(group_starts), same_group).select(
        *rows.columns, row_number.alias("place"), "first_label"
    )
