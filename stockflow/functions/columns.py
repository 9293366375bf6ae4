"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation. Quantities are widened to 64 bits before any arithmetic: a
row with opening stock 2,147,483,647 and one receipt must give 2,147,483,648,
not wrap or fail.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_key(column: str | Column = "stock_date") -> Column:
    """The calendar day of a timestamp (identity on a date)."""
    return F.to_date(F.col(column) if isinstance(column, str) else column)


def day_start(day: str | dt.date) -> Column:
    """Midnight of ``day`` as a timestamp without zone, as a literal."""
    return F.lit(as_date(day)).cast("timestamp_ntz")


def in_date_range(start: str | dt.date, end: str | dt.date, whole_days: bool = False,
                  column: str = "stock_date") -> Column:
    """Rows whose ``column`` lies in the requested days.

    By default the full timestamp is compared with midnight of both days, so a
    row on the last day with a time past midnight is left out. With
    ``whole_days`` the last day is taken whole (``< end + 1 day``). Both forms
    compare the raw column, so the predicate reaches the Parquet scan or the
    database.
    """
    col = F.col(column)
    lower = col >= day_start(start)
    if whole_days:
        return lower & (col < day_start(as_date(end) + dt.timedelta(days=1)))
    return lower & (col <= day_start(end))


def closing_quantity() -> Column:
    """Opening stock plus receipts minus issues, in 64-bit arithmetic."""
    return (
        F.col("opening_stock").cast("bigint")
        + F.col("receipts").cast("bigint")
        - F.col("issues").cast("bigint")
    )


def closing_value() -> Column:
    """The row's closing quantity times its own unit value, as an exact decimal."""
    return closing_quantity() * F.col("unit_value")


def null_safe_equal(left: Column, right: Column) -> Column:
    """Equality where a null equals only a null."""
    return left.eqNullSafe(right)


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Parse a day given as text, date or timestamp."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
