"""Exact quantiles and outlier fences per group, for columns with too many distinct values to hold in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType

from tillbook.functions.columns import any_of
from tillbook.functions.money import total
from tillbook.operators.fences import IQR_MULTIPLIER, QUARTILES, with_fences
from tillbook.operators.joins import fits_broadcast, lookup
from tillbook.sources.folders import checkpoint_reliably, spooled

# Values are bucketed on a log scale, so each bucket spans 0.1% of its magnitude and the bucket count is bounded.
_BUCKETS_PER_LOG_UNIT = 1024
# Maximum decimal places in a probability for rank * probability to fit in an exact decimal.
_MAX_SHARE_PLACES = 19
_SIDES = ("below", "above")


class RankedValues:
    """The distinct non-null values of each group, materialised with their ranks in sorted order.

    Each value occupies `weight` consecutive ranks starting at the zero-based `first_rank`. Computing quartiles takes
    only four rank lookups, and a trimmed group is a narrower rank range: `span_rows` ranks from `span_start`.
    The input is read once, and even a heavily skewed group is distributed across many tasks.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: str,
        value: str,
        weight: str | None = None,
        multiple: Decimal = IQR_MULTIPLIER,
    ):
        self.group = group
        self.multiple = multiple
        observations = rows.select(group, value, weight or F.lit(1)).toDF(
            group, "value", "weight"
        )
        self.ranked = spooled(_rank(observations.dropna(), group))
        self.whole_spans = spooled(
            self.ranked.groupBy(group).agg(*_rank_span_aggregates())
        )
        self._has_few_groups = fits_broadcast(self.whole_spans)
        self._quartile_search = _build_quantile_search(
            QUARTILES, self.ranked.schema["value"].dataType
        )

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Compute the named quantiles for each group, given probabilities from 0 to 1."""
        search = _build_quantile_search(
            probabilities, self.ranked.schema["value"].dataType
        )
        return self._find(self.whole_spans, search).select(self.group, *probabilities)

    def outliers(self) -> DataFrame:
        """Return `row_count`, quartiles, fences, `outlier_rows` and `outlier_sum` for each group."""
        outlier_weight = F.when(~_is_within_fences(), F.col("weight"))
        return (
            self._beside(self._fences(self.whole_spans))
            .groupBy(
                self.group,
                F.col("span_rows").alias("row_count"),
                *QUARTILES,
                "lower_fence",
                "upper_fence",
            )
            .agg(
                total(outlier_weight).alias("outlier_rows"),
                total(outlier_weight * F.col("value")).alias("outlier_sum"),
            )
        )

    def trimmed(self) -> DataFrame:
        """Iteratively remove outliers from each group, recomputing the fences until no outliers remain.

        Returns `rounds` (iterations that removed rows), `removed_rows`, `remaining_rows` and the final fences.
        """
        spans = self.whole_spans.withColumns(
            {"all_rows": F.col("span_rows"), "rounds": F.lit(0)}
        )
        while True:
            state = checkpoint_reliably(self._trim_once(spans))
            if state.filter("shrank").isEmpty():
                break
            spans = state.select(*spans.columns)
        return state.select(
            self.group,
            "rounds",
            (F.col("all_rows") - F.col("span_rows")).alias("removed_rows"),
            F.col("span_rows").alias("remaining_rows"),
            "lower_fence",
            "upper_fence",
        )

    def _trim_once(self, spans: DataFrame) -> DataFrame:
        in_span = (F.col("first_rank") - F.col("span_start")).between(
            0, F.col("span_rows") - 1
        )
        was_trimmed = F.col("span_rows") < F.col("rows_before")
        return (
            self._beside(self._fences(spans))
            .filter(in_span & _is_within_fences())
            .withColumnRenamed("span_rows", "rows_before")
            .groupBy(
                self.group,
                "all_rows",
                "rounds",
                "rows_before",
                "lower_fence",
                "upper_fence",
            )
            .agg(*_rank_span_aggregates())
            .withColumns(
                {
                    "shrank": was_trimmed,
                    "rounds": F.col("rounds") + was_trimmed.cast("int"),
                }
            )
        )

    def _fences(self, spans: DataFrame) -> DataFrame:
        return with_fences(self._find(spans, self._quartile_search), self.multiple)

    def _find(self, spans: DataFrame, search: _QuantileSearch) -> DataFrame:
        """Add quantiles to each span, aggregating only the values adjacent to each quantile."""
        neighbours = (
            self._beside(spans)
            .filter(search.is_neighbour)
            .groupBy(*spans.columns)
            .agg(*search.neighbours)
        )
        return neighbours.select(*spans.columns, *search.quantiles)

    def _beside(self, group_stats: DataFrame) -> DataFrame:
        """Join the ranked values to a table with one row per group, assumed to be about the size of `whole_spans`."""
        if self._has_few_groups:
            return self.ranked.join(F.broadcast(group_stats), self.group)
        return lookup(self.ranked, group_stats, self.group, "inner")


class _QuantileSearch(NamedTuple):
    """Expressions, reused across passes, that filter, extract and interpolate the values adjacent to each quantile."""

    is_neighbour: Column
    neighbours: list[Column]
    quantiles: list[Column]


def _build_quantile_search(
    probabilities: Mapping[str, float], value_type: DataType
) -> _QuantileSearch:
    rank_conditions, quantiles = {}, []
    for name, probability in probabilities.items():
        exact_probability = Decimal(str(probability))
        scale = min(max(-exact_probability.as_tuple().exponent, 2), _MAX_SHARE_PLACES)
        last_rank = (F.col("span_rows") - 1).cast("decimal(17,0)")
        target_rank = last_rank * F.lit(exact_probability).cast(
            DecimalType(scale + 1, scale)
        )
        for side, neighbour_rank in zip(
            _SIDES, (F.floor(target_rank), F.ceil(target_rank))
        ):
            offset = F.col("span_start") + neighbour_rank - F.col("first_rank")
            rank_conditions[f"{name}_{side}"] = offset.between(0, F.col("weight") - 1)
        result_type = _result_type(value_type, scale)
        is_exact = isinstance(result_type, DecimalType)
        fraction = (target_rank % 1).cast(
            DecimalType(scale, scale) if is_exact else result_type
        )
        lower, upper = (
            F.col(f"{name}_{side}").cast(value_type if is_exact else result_type)
            for side in _SIDES
        )
        quantiles.append(
            (lower + (upper - lower) * fraction).cast(result_type).alias(name)
        )
    neighbours = [
        F.max(F.when(condition, F.col("value"))).alias(name)
        for name, condition in rank_conditions.items()
    ]
    return _QuantileSearch(any_of(rank_conditions.values()), neighbours, quantiles)


def _result_type(value_type: DataType, extra_scale: int) -> DataType:
    """Widen a decimal type by `extra_scale` digits if precision allows. Return double in all other cases."""
    if (
        isinstance(value_type, DecimalType)
        and value_type.precision + extra_scale + 2 <= 38
    ):
        return DecimalType(
            value_type.precision + extra_scale, value_type.scale + extra_scale
        )
    return DoubleType()


def _rank(observations: DataFrame, group: str) -> DataFrame:
    """Compute each distinct value's `first_rank` from running totals within narrow buckets, then across buckets."""
    double_value = F.col("value").cast("double")
    bucket = F.floor(
        F.signum(double_value) * F.log1p(F.abs(double_value)) * _BUCKETS_PER_LOG_UNIT
    )
    distinct_values = observations.groupBy(group, "value").agg(
        F.sum("weight").alias("weight")
    )
    histogram = checkpoint_reliably(distinct_values.withColumn("bucket", bucket))
    bucket_offsets = (
        histogram.groupBy(group, "bucket")
        .agg(F.sum("weight").alias("weight"))
        .select(
            group, "bucket", _preceding_weight([group], "bucket").alias("bucket_start")
        )
    )
    first_rank = F.col("bucket_start") + _preceding_weight([group, "bucket"], "value")
    return histogram.join(bucket_offsets, [group, "bucket"]).select(
        group, "value", "weight", first_rank.alias("first_rank")
    )


def _preceding_weight(partition_cols: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("weight").over(window) - F.col("weight")


def _rank_span_aggregates() -> list[Column]:
    return [F.min("first_rank").alias("span_start"), F.sum("weight").alias("span_rows")]


def _is_within_fences() -> Column:
    return F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))
