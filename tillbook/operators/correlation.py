"""Pearson correlation of many column pairs in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import clamp, explode_records, make_struct
from tillbook.operators.joins import union_tables

# Exclusive upper bounds on |r| for the conventional correlation strength labels.
STRENGTH_BANDS = ((0.2, "negligible"), (0.4, "weak"), (0.7, "moderate"))
STRONGEST_BAND = "strong"


def correlate(
    df: DataFrame, pairs: Sequence[tuple[str, str]], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `pair_count` and `r` per group and column pair, using rows where both columns are non-null.

    `r` is null when a column is constant, where Spark's built-in `corr` would raise in ANSI mode.
    """
    pair_stats = [
        make_struct(
            column_a=a,
            column_b=b,
            pair_count=F.regr_count(a, b),
            r=_pearson(F.regr_sxy(a, b), F.regr_sxx(a, b), F.regr_syy(a, b)),
        )
        for a, b in pairs
    ]
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*pair_stats).alias("pairs"))
        .select(*group_cols, F.inline("pairs"))
    )


def correlate_weighted(
    histogram: DataFrame, pairs: Sequence[tuple[str, str]], weight_col: str
) -> DataFrame:
    """Compute frequency-weighted Pearson correlations for integer or half-integer values.

    Each row represents `weight_col` observations. The sums are exact decimals, so the result does not depend on
    row order, and `r` is exactly 1 for a column paired with itself and exactly 0 for uncorrelated columns.
    """
    # Doubling converts half-integers to integers without changing r.
    doubled = {
        name: (F.col(name).cast("double") * 2).cast("decimal(10,0)")
        for pair in pairs
        for name in pair
    }
    # A placeholder row with null values keeps every pair in the result when the histogram is empty.
    placeholder_df = histogram.sparkSession.range(1).toDF(weight_col)
    points = union_tables([histogram, placeholder_df]).select(
        weight_col,
        explode_records(
            {"column_a": a, "column_b": b, "x": doubled[a], "y": doubled[b]}
            for a, b in pairs
        ),
    )
    x, y = F.col("x"), F.col("y")
    w = F.when(x.isNotNull() & y.isNotNull(), F.col(weight_col)).otherwise(0)

    def compute_scaled_comoment(u: Column, v: Column) -> Column:
        n = F.sum(w)
        sum_uv = F.sum(w * u * v)
        sum_u = F.sum(w * u)
        sum_v = F.sum(w * v)
        exact = F.try_subtract(F.try_multiply(n, sum_uv), F.try_multiply(sum_u, sum_v))
        overflow_fallback = n.cast("double") * sum_uv - sum_u.cast("double") * sum_v
        return F.coalesce(exact.cast("double"), overflow_fallback)

    moments = points.groupBy("column_a", "column_b").agg(
        F.sum(w).alias("pair_count"),
        compute_scaled_comoment(x, y).alias("xy"),
        compute_scaled_comoment(x, x).alias("xx"),
        compute_scaled_comoment(y, y).alias("yy"),
    )
    return moments.withColumn(
        "r", _pearson(F.col("xy"), F.col("xx"), F.col("yy"))
    ).drop("xy", "xx", "yy")


def _pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    return clamp(F.try_divide(sxy, F.sqrt(sxx * syy)), -1.0, 1.0)


def strength_band(r: Column) -> Column:
    """Return the strength label for a correlation coefficient, or null if it is undefined."""
    bands = [
        F.when(F.abs(r) < upper_bound, label) for upper_bound, label in STRENGTH_BANDS
    ]
    return F.coalesce(*bands, F.when(r.isNotNull(), STRONGEST_BAND))
