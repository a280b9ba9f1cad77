"""Strict parsing of raw strings into their schema types.

Spark's casts are lenient: they trim whitespace, round extra decimal places and complete partial dates.
The store rejects such values, so each value's format is validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

from tillbook.schema import Field


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegerType):
        return r"[+-]?[0-9]+"
    if isinstance(data_type, DateType):
        return r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(data_type, DecimalType):
        return rf"[+-]?[0-9]{{1,{data_type.precision - data_type.scale}}}(\.[0-9]{{1,{data_type.scale}}})?"
    raise TypeError(f"no text form is declared for {data_type.simpleString()}")


def parse_field(raw_value: Column, field: Field) -> Column:
    """Cast a string to the field's type, or return null if invalid. Text fields pass through with no length check."""
    if field.is_text:
        return raw_value
    return F.when(
        raw_value.rlike(rf"\A{_get_type_pattern(field.data_type)}\z"),
        raw_value.try_cast(field.data_type),
    )


def is_invalid_value(raw_value: Column, field: Field) -> Column:
    """Check whether a string is non-null and either too long for the field or not parseable as its type."""
    is_invalid = (
        F.length(raw_value) > field.data_type.length
        if field.is_text
        else parse_field(raw_value, field).isNull()
    )
    return raw_value.isNotNull() & is_invalid


def invalid_value_reason(field: Field) -> str:
    """Return the reason code for an invalid value of this field, e.g. `too_long` or `not_int`."""
    return (
        "too_long"
        if field.is_text
        else "not_" + field.data_type.simpleString().partition("(")[0]
    )
