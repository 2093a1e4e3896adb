"""Time bucketing helpers. They use Unix epoch arithmetic, so the session time zone has no effect."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermolake.functions.columns import ColumnOrName, as_column

HOUR_S = 3600
DAY_S = 24 * HOUR_S
MICROS_PER_SECOND = 1_000_000

# The sensor fleet uses UTC+08:00 for calendar days.
LOCAL_OFFSET_S = 8 * HOUR_S


def window_start(time_col: ColumnOrName, size: int) -> Column:
    """Round the integer ``time_col`` down to a multiple of ``size``."""
    if size < 1:
        raise ValueError(f"a window needs a positive size, not {size}")
    time_col = as_column(time_col)
    return time_col - F.pmod(time_col, size)


def window_end(time_col: ColumnOrName, size: int) -> Column:
    """Return the smallest multiple of ``size`` strictly greater than the integer ``time_col``."""
    return window_start(time_col, size) + size


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(window_start(F.unix_seconds(timestamp), HOUR_S))


def local_day(epoch_s: ColumnOrName, utc_offset_s: int = LOCAL_OFFSET_S) -> Column:
    """Return the calendar date of ``epoch_s`` at a fixed UTC offset."""
    epoch_days = F.floor((as_column(epoch_s) + utc_offset_s) / DAY_S)
    return F.date_from_unix_date(epoch_days.cast("int"))


def local_day_start_s(day: datetime.date, utc_offset_s: int = LOCAL_OFFSET_S) -> int:
    """Return the start of ``day`` at a fixed UTC offset, in epoch seconds."""
    return (day - datetime.date(1970, 1, 1)).days * DAY_S - utc_offset_s


def format_interval(seconds: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{seconds} seconds"
