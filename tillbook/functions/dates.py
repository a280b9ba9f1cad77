"""Date and timestamp helpers that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, a cheaper grouping key than a month string."""
    return F.trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Format a date as `YYYY-MM`, which sorts chronologically."""
    return F.date_format(date_col, "yyyy-MM")


def is_year_month(text: Column) -> Column:
    """Check whether a string is a valid `YYYY-MM` month."""
    return text.rlike(r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])\z")


def month_name(month: Column) -> Column:
    """Return the name of a `YYYY-MM` month, e.g. `March` for `2026-03`."""
    return F.date_format(month.try_cast("date"), "MMMM")


def month_label(month: Column) -> Column:
    """Format a `YYYY-MM` month for display, e.g. `March 2026` for `2026-03`."""
    return F.date_format(month.try_cast("date"), "MMMM y")


def periods_since_epoch(instant: Column | str, period_micros: int) -> Column:
    """Return the number of periods of the given length from the Unix epoch to a timestamp, rounded down."""
    epoch_micros = F.unix_micros(instant)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        periods_since_epoch(instant, MICROS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed between two timestamps, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)
