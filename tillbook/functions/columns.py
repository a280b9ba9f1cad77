"""Small combinators for column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record, with the record keys as columns."""
    return F.inline(F.array(*(make_struct(**fields) for fields in records)))


def evaluate_once(**expressions: Column) -> Column:
    """Wrap expensive expressions in a single-row generator so that downstream filters do not re-evaluate them."""
    return explode_records([expressions])
