"""Row filters. Time filters compare the column directly to allow Parquet predicate pushdown."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_ym_interval

from spokehouse.functions.columns import ColumnOrName, as_column
from spokehouse.functions.times import (
    TimestampLike,
    day_start,
    days,
    month_start,
    timestamp_ntz_literal,
)


def in_time_range(ts: ColumnOrName, start: TimestampLike, end: TimestampLike) -> Column:
    """Return true for timestamps from ``start`` (inclusive) to ``end`` (exclusive)."""
    return _in_half_open_range(
        ts, timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )


def in_date_range(
    ts: ColumnOrName, first_day: TimestampLike, last_day: TimestampLike
) -> Column:
    """Return true for timestamps on any date from ``first_day`` to ``last_day``, inclusive."""
    first = day_start(timestamp_ntz_literal(first_day))
    last = day_start(timestamp_ntz_literal(last_day))
    return _in_half_open_range(ts, first, last + days(1))


def in_month(ts: ColumnOrName, month: TimestampLike) -> Column:
    """Return true for timestamps in the same calendar month as ``month``."""
    start = month_start(timestamp_ntz_literal(month))
    return _in_half_open_range(ts, start, start + make_ym_interval(months=lit(1)))


def equals_number(text: ColumnOrName, number: int | str | Decimal) -> Column:
    """Match strings numerically equal to ``number``: '448', '448.0', '0448' and ' 448' match 448.

    Non-numeric strings return false, whereas a direct numeric comparison would fail the job.
    """
    value = Decimal(number)
    int_part, _, frac_part = format(value, "f").lstrip("-").partition(".")
    int_part = int_part.lstrip("0")
    frac_part = frac_part.rstrip("0")
    sign = "-" if value < 0 else r"\+?" if value > 0 else "[+-]?"
    frac_pattern = rf"\.{frac_part}0*" if frac_part else r"(\.0*)?"
    return as_column(text).rlike(rf"\A *{sign}(?=\.?\d)0*{int_part}{frac_pattern} *\z")


def _in_half_open_range(ts: ColumnOrName, start: Column, end: Column) -> Column:
    return (as_column(ts) >= start) & (as_column(ts) < end)
