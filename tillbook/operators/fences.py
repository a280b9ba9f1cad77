"""Tukey's rule: a value is an outlier if it lies more than 1.5 interquartile ranges outside the quartiles."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IQR_MULTIPLIER = Decimal("1.5")
QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class Fences:
    """The quartiles and Tukey fences of a column. All fields are None if it has no non-null values."""

    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def around(
        cls, q1: float | None, q3: float | None, multiple: Decimal = IQR_MULTIPLIER
    ) -> Fences:
        if q1 is None or q3 is None:
            return cls()
        margin = (q3 - q1) * float(multiple)
        return cls(q1, q3, q1 - margin, q3 + margin)

    def column(self, name: str) -> Column:
        return F.lit(getattr(self, name)).cast("double").alias(name)

    def is_outlier(self, value: Column) -> Column:
        """Return whether a value lies strictly outside the fences. The result is never null."""
        if self.q1 is None:
            return F.lit(False)
        return value.isNotNull() & (
            (value < self.lower_fence) | (value > self.upper_fence)
        )


def with_fences(quartiles: DataFrame, multiple: Decimal = IQR_MULTIPLIER) -> DataFrame:
    """Add `lower_fence` and `upper_fence`, computed from the `q1` and `q3` columns."""
    margin = (F.col("q3") - F.col("q1")) * F.lit(multiple)
    return quartiles.withColumns(
        {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
    )
