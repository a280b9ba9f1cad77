"""Exact decimal arithmetic for money and rates. Amounts are summed first, then rounded half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def charged_percent() -> Column:
    """Return the order value as a percentage of the unit price. Cannot overflow for any 32-bit inputs."""
    percent_per_unit = 100 - F.coalesce(F.col("discount_pct").cast("long"), F.lit(0))
    return (F.col("quantity") * percent_per_unit).cast("decimal(19,0)")


def percent_of_price(percent: Column) -> Column:
    """Return the given percentage of the `price` column, keeping all four decimal places."""
    return percent * F.col("price") * F.lit(Decimal("0.01"))


def order_value() -> Column:
    """Compute quantity x price x (1 - discount), unrounded. A null discount is 0; returned orders keep their value."""
    return percent_of_price(charged_percent()).cast("decimal(29,4)")


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def round_money(amount: Column | str) -> Column:
    """Round an amount to two decimal places (whole paise)."""
    return F.round(amount, 2)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide a decimal and round the exact quotient to `places`. Return null on division by zero.

    Decimal division already rounds its result, so rounding again can cause a double-rounding error near a tie.
    Truncating the quotient after one extra digit avoids this.
    """
    scale_factor = 10 ** (places + 1)
    scaled_numerator = numerator * scale_factor
    truncated_quotient = F.try_divide(
        scaled_numerator - F.try_mod(scaled_numerator, denominator), denominator
    )
    return F.round(truncated_quotient * F.lit(1 / Decimal(scale_factor)), places)


def rate_pct(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded to one decimal place."""
    return rounded_ratio(part.cast("decimal(19,0)") * 100, whole, 1)
