"""Calendar arithmetic on timestamps without time zone.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps near DST transitions. These functions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, month, trunc, year

from spokehouse.functions.columns import ColumnOrName, as_column
from spokehouse.schemas import TIME

TimestampLike = str | date


def timestamp_ntz_literal(value: TimestampLike) -> Column:
    """Build a TIMESTAMP_NTZ literal. A zone suffix, as in ``2024-01-01T00:00:00Z``, is ignored."""
    return lit(str(value)).cast(TIME)


def date_of(ts: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(ts).cast("date")


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return day_start(ts) + make_dt_interval(hours=hour(ts))


def day_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the day."""
    return date_of(ts).cast(TIME)


def month_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the month."""
    return trunc(date_of(ts), "month").cast(TIME)


def year_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the year."""
    return trunc(date_of(ts), "year").cast(TIME)


def month_key(ts: ColumnOrName) -> Column:
    """Return the year and month as an integer partition key, such as 202402."""
    return year(ts) * 100 + month(ts)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring day and time."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact wall-clock difference in seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def days(count: int) -> Column:
    """Return an interval of ``count`` days for timestamp arithmetic."""
    return make_dt_interval(days=lit(count))
