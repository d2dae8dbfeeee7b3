"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400


def epoch_to_date_text(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds as ``yyyy-MM-dd``."""
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def seconds_of(time: Column, data_type: T.DataType) -> Column:
    """An event time, kept as epoch seconds or as a timestamp, in epoch seconds."""
    if isinstance(data_type, T.TimestampType):
        return F.unix_seconds(time)
    if isinstance(data_type, T.TimestampNTZType):
        return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), time)
    return time


def monday_of(day: Column) -> Column:
    """The Monday that starts the Monday-to-Sunday week of a date."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def in_window(time_col: Column, lo: int | None, hi: int | None, data_type: T.DataType | None = None) -> Column | None:
    """Half-open ``[lo, hi)`` test on an event-time column, or None when unbounded.

    The raw column is compared with constants of its own type so the bounds reach the
    Parquet reader as pushed filters: epoch seconds for numeric columns, timestamps for
    timestamp columns.
    """
    if lo is None and hi is None:
        return None

    def bound(value: int) -> Column:
        if isinstance(data_type, T.TimestampType):
            return F.timestamp_seconds(F.lit(value))
        if isinstance(data_type, T.TimestampNTZType):
            wall = datetime.fromtimestamp(value, tz=timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            return F.expr(f"TIMESTAMP_NTZ '{wall}'")
        return F.lit(value)

    test = None
    if lo is not None:
        test = time_col >= bound(lo)
    if hi is not None:
        upper = time_col < bound(hi)
        test = upper if test is None else test & upper
    return test
