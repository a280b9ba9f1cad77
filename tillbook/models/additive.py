"""An additive model of group effects, fitted by aggregation.

Each effect is one Newton step on the residuals of the earlier effects, shrunk towards 0 for groups with
little data. Coefficients are stored in DataFrames, so there can be one per customer, which would not fit
in a single coefficient vector. Unseen groups contribute 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import clamp
from tillbook.operators.groups import transform_groups
from tillbook.operators.joins import lookup
from tillbook.operators.skew import estimate_task_count
from tillbook.sources.folders import spooled

_FIXED_POINT_SCALE = 2**20
_MAX_STEP = 4.0
# The group count only affects partitioning, so a cheap approximation is enough.
_GROUP_COUNT_ERROR = 0.1


@dataclass(frozen=True)
class Effect:
    """A group effect: its grouping columns, and the total weight at which a coefficient is shrunk by half."""

    columns: tuple[str, ...]
    shrinkage: float

    def group(self) -> Column:
        return F.xxhash64(*self.columns, *map(F.isnull, self.columns))

    def with_group(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_group", self.group())


@dataclass(frozen=True)
class LinkFunction:
    """The inverse link from score to prediction, the row weight at a prediction, and the intercept estimator."""

    predict: Callable[[Column], Column]
    weight: Callable[[Column], Column]
    intercept: Callable[[float, int], float]


LOG_ODDS = LinkFunction(
    predict=lambda score: 1 / (1 + F.exp(-score)),
    weight=lambda probability: probability * (1 - probability),
    intercept=lambda positives, row_count: math.log(
        (positives + 1) / (row_count - positives + 1)
    ),
)
IDENTITY = LinkFunction(
    predict=lambda score: score,
    weight=lambda _: F.lit(1.0),
    intercept=lambda target_sum, row_count: target_sum / (row_count + 1),
)


@dataclass(frozen=True)
class AdditiveModel:
    link: LinkFunction
    intercept: float
    tables: tuple[tuple[Effect, DataFrame], ...] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's `prediction` column, which is never null."""
        scored = df.withColumn("_score", F.lit(self.intercept))
        for effect, table in self.tables:
            joined = lookup(
                effect.with_group(scored),
                table,
                "_group",
                "left",
                keys_like=effect.with_group(df),
            )
            scored = joined.withColumn(
                "_score", F.col("_score") + F.coalesce("_step", F.lit(0.0))
            ).drop("_step")
        return scored.select(
            *df.columns, self.link.predict(F.col("_score")).alias("prediction")
        )


def fit(
    train_df: DataFrame, target: Column, effects: Sequence[Effect], link: LinkFunction
) -> AdditiveModel:
    """Fit the effects in order, with one pass over `train_df` each. Put the highest-cardinality effect last."""
    approx_counts = [
        F.approx_count_distinct(effect.group(), _GROUP_COUNT_ERROR)
        for effect in effects
    ]
    target_sum, row_count, *group_counts = train_df.agg(
        _deterministic_sum(target), F.count("*"), *approx_counts
    ).first()
    model = AdditiveModel(link, link.intercept(target_sum or 0.0, row_count))
    for effect, group_count in zip(effects, group_counts, strict=True):
        table = _fit_effect(model, train_df, target, effect, group_count)
        model = replace(model, tables=(*model.tables, (effect, spooled(table))))
    return model


def _fit_effect(
    model: AdditiveModel,
    train_df: DataFrame,
    target: Column,
    effect: Effect,
    group_count: int,
) -> DataFrame:
    """Compute the Newton step (`_step`) for each of an effect's groups.

    Map-side aggregation holds every group a scan task sees. When there are too many groups for one task, as with
    customers, the rows are shuffled first and only hot keys are pre-aggregated.
    """
    prediction = F.col("prediction")
    residuals = effect.with_group(model.transform(train_df)).select(
        "_group",
        (target - prediction).alias("_residual"),
        model.link.weight(prediction).alias("_weight"),
    )
    step = _deterministic_sum(F.col("_residual")) / (
        _deterministic_sum(F.col("_weight")) + effect.shrinkage
    )

    def aggregate_steps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(clamp(step, -_MAX_STEP, _MAX_STEP).alias("_step"))

    if estimate_task_count(residuals, group_count) == 1:
        return aggregate_steps(residuals, ["_group"])
    return transform_groups(
        residuals,
        ["_group"],
        aggregate_steps,
        aggregate_steps,
        keys_like=effect.with_group(train_df),
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum small values in fixed point so that, unlike a float sum, the result does not depend on row order."""
    return F.sum(F.rint(value * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE
