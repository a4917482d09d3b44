"""Helpers for epoch milliseconds and UTC dates, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def start_of_day_ms(day: dt.date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def is_plausible_time(epoch_ms: ColumnOrName) -> Column:
    """Check whether a timestamp is in the years 2000 to 2099, which rules out unset clocks and wrong units."""
    return as_column(epoch_ms).between(
        start_of_day_ms(dt.date(2000, 1, 1)), start_of_day_ms(dt.date(2100, 1, 1)) - 1
    )


def floor_to(epoch_ms: ColumnOrName, window_ms: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``window_ms``."""
    return as_column(epoch_ms) - F.pmod(epoch_ms, F.lit(window_ms))


def utc_day(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(epoch_ms) / DAY_MS).try_cast("int"))


def utc_day_of(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_day(F.unix_millis(timestamp))


def start_of_week(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return F.date_sub(day, F.weekday(day))
