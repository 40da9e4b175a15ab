"""Exact decimal arithmetic on amounts stored as doubles.

Decimal sums are independent of row order, and rounding ties in quotients are detected exactly.
Binary floating point guarantees neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, try_divide

REPORT_DIGITS = 4


def to_decimal(amount: str | Column) -> Column:
    """Cast the amount to a decimal with scale 6."""
    return (col(amount) if isinstance(amount, str) else amount).cast("decimal(22,6)")


def decimal_sum(amount: str | Column) -> Column:
    """Aggregate function: sum the amounts as decimals, returning null if all are null."""
    return F.sum(to_decimal(amount))


def safe_divide(amount: Column, count: Column) -> Column:
    """Divide a decimal or integer by a count to 14 decimal places, returning null if the count is zero."""
    return try_divide(amount.cast("decimal(30,6)"), count)


def round_half_up(value: Column, digits: int = REPORT_DIGITS) -> Column:
    """Round with ties away from zero and cast to double."""
    return F.round(value, digits).cast("double")


def round_half_even(value: Column, digits: int = REPORT_DIGITS) -> Column:
    """Round with ties to even (banker's rounding) and cast to double."""
    return bround(value, digits).cast("double")


def rate(successes: str, trials: str) -> Column:
    """Return the conversion rate rounded for reporting, or null if there are no trials."""
    return round_half_up(safe_divide(col(successes), col(trials)))
