"""Time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

# Durations in microseconds, the precision of a timestamp.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def utc_day(instant: str | Column) -> Column:
    """The date of an instant in UTC."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))
