"""Skew-aware joins that minimise shuffling of large tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import all_of
from tillbook.operators.skew import (
    fingerprint,
    detect_hot_keys,
    estimate_row_count,
    get_shuffle_partitions,
    estimate_task_count,
)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is close for file scans but far too high for joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension with one row per key. Supports `inner`, `left`, `left_semi` and `left_anti`.

    Spark broadcasts the dimension if it is small enough. Otherwise the fact rows for each hot key, such as a
    shared guest account, are salted across several tasks, and only those keys' dimension rows are replicated.
    The salt is a row hash rather than a random number, so partitioning is deterministic across task retries.

    Hot keys are sampled from `keys_like` if given, which should be cheaper to scan than `fact_df` and have a similar
    key distribution. The same sample determines whether the join needs more partitions than the session default.
    """
    if fits_broadcast(dim_df):
        return fact_df.join(dim_df, key, how)
    sample_source = fact_df if keys_like is None else keys_like
    num_tasks = estimate_task_count(fact_df, estimate_row_count(sample_source, [key]))
    fact_df, dim_df, join_keys = salt_join_sides(
        fact_df, dim_df, key, detect_hot_keys(sample_source, [key]), fact_df.columns
    )
    if num_tasks > get_shuffle_partitions(fact_df) and not fits_broadcast(fact_df):
        fact_df = fact_df.repartition(num_tasks, *join_keys)
        dim_df = dim_df.repartition(num_tasks, *join_keys)
    return fact_df.join(dim_df, join_keys, how).drop(*join_keys[1:])


def salt_join_sides(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    hot_keys: Mapping[int, int],
    salt_source_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys and return both sides plus the join columns: the key, followed by the salt if there is one."""
    if not hot_keys:
        return fact_df, dim_df, [key]
    num_salts_by_key = F.create_map(
        *(
            F.lit(number).cast("long")
            for number in chain.from_iterable(hot_keys.items())
        )
    )
    key_hash = fingerprint([key])
    num_salts = F.when(key_hash.isin(*hot_keys), num_salts_by_key[key_hash]).otherwise(
        1
    )
    salted_fact_df = fact_df.withColumn(
        "_salt",
        F.when(
            num_salts > 1, F.pmod(F.xxhash64(*salt_source_cols), num_salts)
        ).otherwise(0),
    )
    replicated_dim_df = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_fact_df, replicated_dim_df, [key, "_salt"]


def in_batch_range(batch: DataFrame, column: str) -> Column:
    """Build a pushdown-friendly predicate for values between the batch's minimum and maximum.

    IDs and dates increase over time, so for a recent batch the scan can skip historical row groups.
    """
    bounds = batch.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return F.col(column).between(
        *(F.lit(bound).cast(batch.schema[column].dataType) for bound in bounds)
    )


def semi_join_batch(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], nulls_equal: bool = False
) -> DataFrame:
    """Return the rows of a large table whose keys occur in the batch."""
    return _filter_join(table, batch, keys, "left_semi", nulls_equal)


def anti_join_batch(
    batch: DataFrame, table: DataFrame, keys: Sequence[str], nulls_equal: bool = False
) -> DataFrame:
    """Return the batch rows whose keys are not yet in a large table. Assumes the batch has no hot keys.

    An anti join can broadcast only its right side. Filtering the table to the batch's keys first avoids
    shuffling it when the batch is small.
    """
    existing_keys = semi_join_batch(table.select(*keys), batch, keys, nulls_equal)
    return _filter_join(batch, existing_keys, keys, "left_anti", nulls_equal)


def _filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_equal: bool
) -> DataFrame:
    right_keys = right.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    key_pairs = [(F.col(key), F.col(f"_other_{key}")) for key in keys]
    return left.join(
        right_keys,
        all_of(a.eqNullSafe(b) if nulls_equal else a == b for a, b in key_pairs),
        how,
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def merge_summaries(
    summaries: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries that have at most one row per key into one wide row per key, in a single shuffle.

    Without keys the result is exactly one row, with nulls for any empty summary.
    """
    combined_df = union_tables(summaries)
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in combined_df.columns
        if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*agg_exprs)
