"""Calendar features and 0/1 event flags for wall-clock timestamps. All flags are 0 for a null timestamp."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    date_sub,
    dayofmonth,
    lit,
    try_element_at,
    weekday,
    when,
)

from zonepulse.functions.columns import ColumnOrName, as_column, flag
from zonepulse.settings import HOLIDAYS

# Start (inclusive) and end (exclusive) hours of the night and event-evening periods.
NIGHT_START, NIGHT_END = 20, 6
EVENING_OUT_START, EVENING_OUT_END = 18, 4

# Days of the month on and just after the two paydays.
PAYDAY_DAYS = (1, 2, 3, 15, 16, 17)

FRIDAY, SATURDAY = 4, 5


def is_weekend(time: ColumnOrName) -> Column:
    """Flag timestamps on a Saturday or Sunday."""
    return flag(weekday(time) >= SATURDAY)


def is_nighttime(time: ColumnOrName) -> Column:
    """Return true from 20:00 (inclusive) to 06:00 (exclusive)."""
    return ~F.hour(time).between(NIGHT_END, NIGHT_START - 1)


def is_night(time: ColumnOrName) -> Column:
    """Return ``is_nighttime`` as a 0/1 flag."""
    return flag(is_nighttime(time))


def evening_date(time: ColumnOrName) -> Column:
    """Return the start date of the timestamp's evening (18:00 until 04:00 the next day), or null outside it."""
    day = as_column(time).cast("date")
    hour = F.hour(time)
    return when(hour >= EVENING_OUT_START, day).when(
        hour < EVENING_OUT_END, date_sub(day, 1)
    )


def _is_evening_of(time: ColumnOrName, month: int, day: int) -> Column:
    evening = evening_date(time)
    return flag((F.month(evening) == month) & (dayofmonth(evening) == day))


def is_friday_night(time: ColumnOrName) -> Column:
    """Flag timestamps from Friday 18:00 until Saturday 04:00."""
    return flag(weekday(evening_date(time)) == FRIDAY)


def is_nye(time: ColumnOrName) -> Column:
    """Flag timestamps from 31 December 18:00 until 1 January 04:00, in any year."""
    return _is_evening_of(time, month=12, day=31)


def is_halloween(time: ColumnOrName) -> Column:
    """Flag timestamps from 31 October 18:00 until 1 November 04:00, in any year."""
    return _is_evening_of(time, month=10, day=31)


def is_payday_window(time: ColumnOrName) -> Column:
    return flag(dayofmonth(time).isin(*PAYDAY_DAYS))


def holiday_name(time: ColumnOrName, holidays: Mapping[date, str] = HOLIDAYS) -> Column:
    """Return the holiday name for the timestamp's date, or an empty string if there is none."""
    if not holidays:
        return lit("")
    holiday_map = create_map(
        *(lit(item) for holiday in holidays.items() for item in holiday)
    )
    return coalesce(try_element_at(holiday_map, as_column(time).cast("date")), lit(""))


def is_holiday(time: ColumnOrName, holidays: Mapping[date, str] = HOLIDAYS) -> Column:
    return flag(holiday_name(time, holidays) != "")


def time_parts(time: ColumnOrName) -> dict[str, Column]:
    """Return the hour of day, weekday (Monday is 0) and weekend flag for ``DataFrame.withColumns``."""
    return {
        "hour_of_day": F.hour(time),
        "day_of_week": weekday(time),
        "is_weekend": is_weekend(time),
    }


def calendar_columns(
    time: ColumnOrName, holidays: Mapping[date, str] = HOLIDAYS
) -> dict[str, Column]:
    """Return all thirteen calendar columns for ``DataFrame.withColumns``."""
    return {
        **time_parts(time),
        "is_night": is_night(time),
        "date": as_column(time).cast("date"),
        "month": F.month(time),
        "day": dayofmonth(time),
        "is_friday_night": is_friday_night(time),
        "holiday_name": holiday_name(time, holidays),
        "is_holiday": is_holiday(time, holidays),
        "is_nye": is_nye(time),
        "is_halloween": is_halloween(time),
        "is_payday_window": is_payday_window(time),
    }
