"""Exact and approximate quantiles. Exact quantiles interpolate linearly between sorted values.

Exact quantiles are computed from histograms in which each row represents `weight` observations. Spark's exact
percentile keeps a counter per distinct value in one task, so it is used only after checking for low cardinality,
as with counts and scores. Otherwise `RankedValues` computes the same result across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.fences import IQR_MULTIPLIER, QUARTILES, Fences, with_fences
from tillbook.operators.ranked_values import RankedValues

MAX_VALUES_PER_TASK = 100_000


def exact_quantiles(
    histogram: DataFrame, value: str, weight: str, probabilities: Mapping[str, float]
) -> dict:
    """Return a column's named quantiles as floats. Each is None if the column has no non-null values."""
    value_counts = histogram.groupBy(value).agg(F.sum(weight).alias(weight))
    capped_summary = value_counts.limit(MAX_VALUES_PER_TASK + 1).agg(
        F.count("*"), *_percentiles(value, weight, probabilities)
    )
    distinct_count, *quantiles = capped_summary.first()
    if distinct_count > MAX_VALUES_PER_TASK:
        _, *quantiles = _distributed_quantiles(
            value_counts.withColumn("_all", F.lit(0)),
            "_all",
            value,
            weight,
            probabilities,
        ).first()
    return dict(zip(probabilities, quantiles))


def quantiles_by(
    histogram: DataFrame,
    group: str,
    value: str,
    weight: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles for each group that has non-null values."""
    if histogram.select(value).distinct().count() > MAX_VALUES_PER_TASK:
        return _distributed_quantiles(histogram, group, value, weight, probabilities)
    return (
        histogram.dropna(subset=[group, value])
        .groupBy(group)
        .agg(*_percentiles(value, weight, probabilities))
    )


def _percentiles(
    value: str, weight: str, probabilities: Mapping[str, float]
) -> list[Column]:
    return [
        F.percentile(value, probability, F.col(weight)).alias(name)
        for name, probability in probabilities.items()
    ]


def _distributed_quantiles(
    rows: DataFrame,
    group: str,
    value: str,
    weight: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    quantiles = RankedValues(rows, group, value, weight).quantiles(probabilities)
    return quantiles.select(
        group, *(F.col(name).cast("double") for name in probabilities)
    )


def compute_exact_fences(
    histogram: DataFrame, value: str, weight: str, multiple: Decimal = IQR_MULTIPLIER
) -> Fences:
    """Compute a column's Tukey fences from its exact quartiles."""
    return Fences.around(
        **exact_quantiles(histogram, value, weight, QUARTILES), multiple=multiple
    )


def approximate_fences(
    rows: DataFrame,
    group_cols: Sequence[Column | str],
    value: str,
    relative_error: float = 0.001,
    multiple: Decimal = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute each group's exact `row_count` and approximate quartiles, `median` and fences.

    The rank error of each quantile is at most `relative_error`.
    """
    sketch = F.percentile_approx(
        F.col(value).cast("double"), [0.25, 0.5, 0.75], round(1 / relative_error)
    )
    summary = rows.groupBy(*group_cols).agg(
        F.count(value).alias("row_count"), sketch.alias("_estimates")
    )
    estimates = {
        name: F.col("_estimates")[index]
        for index, name in enumerate(["q1", "median", "q3"])
    }
    return with_fences(summary.withColumns(estimates).drop("_estimates"), multiple)
