"""Arithmetic on measures that may be null or NaN."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    isnan,
    lit,
    rank,
    when,
)

from zonepulse.functions.columns import ColumnOrName, all_of, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    value = as_column(value)
    return when(~isnan(value), value)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(as_column(value), lit(0))


def is_positive(value: ColumnOrName) -> Column:
    """Return true for positive values, excluding NaN, which Spark treats as greater than any number."""
    value = as_column(value)
    return (value > 0) & ~isnan(value)


def floor_at_zero(value: ColumnOrName) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < 0, 0.0).otherwise(value)


def cap_at(value: ColumnOrName, cap: Column | float | None) -> Column:
    """Clip values to at most ``cap``. Unlike ``least``, this preserves nulls."""
    value = as_column(value)
    return when(value > cap, cap).otherwise(value)


def exact_share(count: ColumnOrName, fraction: float) -> Column:
    """Multiply a row count by ``fraction`` in decimal arithmetic, so integer results are exact."""
    return as_column(count) * lit(Decimal(str(fraction)))


def per_100_trips(complaints: ColumnOrName, trips: ColumnOrName) -> Column:
    """Return complaints per 100 trips, or null without trips. Multiplying first ensures equal ratios compare equal."""
    trips = as_column(trips)
    return when(trips > 0, zero_if_null(complaints) * 100.0 / trips)


def mean_absolute_error(target: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Compute the mean absolute error across rows, returning null if no row has a forecast."""
    return avg(F.abs(as_column(target) - as_column(forecast)))


def percentile_rank(value_col: str, group_cols: Sequence[str]) -> Column:
    """Return the ascending rank divided by the group size, in (0, 1]. Ties get their average rank.

    Rows with a null value or group key get a null rank. Each group is sorted in a single task, so
    use this only for groups of bounded size; see ``operators.ordering`` for larger groups.
    """
    window = Window.partitionBy(*group_cols).orderBy(asc_nulls_last(value_col))
    min_rank = rank().over(window)
    max_rank = F.count(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_size = F.count(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_rankable = all_of(col(name).isNotNull() for name in (value_col, *group_cols))
    return when(is_rankable, (min_rank + max_rank) / 2 / group_size)
