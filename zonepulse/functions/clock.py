"""Helpers for timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``datetime`` literals convert through the session time zone,
which shifts timestamps inside a daylight-saving gap. This module avoids those conversions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    explode,
    expr,
    hour,
    lit,
    pmod,
    sequence,
    substring_index,
    transform,
    unix_date,
    when,
)

from zonepulse.functions.columns import ColumnOrName, as_column
from zonepulse.settings import DateWindow

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_EPOCH = date(1970, 1, 1)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def hours(count: int | Column) -> Column:
    """Return an interval of ``count`` hours."""
    return expr("INTERVAL 1 HOUR") * count


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD[(T| )HH:MM[:SS[.ffffff]]]``, returning null for other formats or invalid timestamps.

    A plain cast would also accept padded strings, single-digit fields and time zone suffixes.
    """
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD``, returning null for other formats or invalid dates."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def from_epoch_nanos(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to ``timestamp_ntz``, rounding down to the microsecond."""
    micros = call_function("div", as_column(nanos) - pmod(nanos, 1000), lit(1000))
    return start_of_day(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * micros


def hour_number(time: ColumnOrName) -> Column:
    """Return whole hours since the epoch. Cheaper than ``truncate_to_hour`` as a grouping key for raw rows."""
    time = as_column(time)
    return unix_date(time.cast("date")).cast("bigint") * 24 + hour(time)


def hour_start(number: ColumnOrName) -> Column:
    """Convert an ``hour_number`` to the timestamp at the start of that hour."""
    return start_of_day(_EPOCH) + hours(as_column(number))


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return hour_start(hour_number(time))


def format_date(time: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD``."""
    return as_column(time).cast("date").cast("string")


def month_label(time: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return substring_index(format_date(time), "-", 2)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference in fractional seconds; negative if ``end`` is before ``start``."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)").cast("double")


def in_window(time: ColumnOrName, window: DateWindow | None) -> Column:
    """Return true for timestamps in ``[start, end)``, or for any non-null timestamp if ``window`` is None."""
    time = as_column(time)
    if window is None:
        return time.isNotNull()
    return (time >= start_of_day(window.start)) & (time < start_of_day(window.end))


def explode_hours(window: DateWindow) -> Column:
    """Generate one row for each hour in the window."""
    first_hour = hour_number(start_of_day(window.start))
    return explode(
        transform(sequence(first_hour, first_hour + (window.hours - 1)), hour_start)
    )
