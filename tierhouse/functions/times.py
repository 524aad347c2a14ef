"""Column expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, lit, make_dt_interval, sequence, when


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or a typed null if the value is ``None``."""
    return expr(
        f"TIMESTAMP_NTZ '{value.isoformat()}'" if value else "NULL::timestamp_ntz"
    )


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return make_dt_interval(hours=lit(hours))


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds between two timestamp columns as an exact decimal."""
    return (col(end) - col(start)).cast("decimal(18,6)")


def last_day_before(end: Column) -> Column:
    """Return the date of the last microsecond before an exclusive end timestamp."""
    return (end - expr("INTERVAL 1 MICROSECOND")).cast("date")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if ``end`` precedes ``start``."""
    return when(start <= end, sequence(start, end))
