"""Validate and bucket coordinates as decimal strings to avoid floating-point precision loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    replace,
    rpad,
    substr,
    substring_index,
)

from zonepulse.functions.columns import ColumnOrName, as_column, flag

# Plain decimal strings in [-90, 90] for latitude and [-180, 180] for longitude.
_LATITUDE_PATTERN = r"\A-?0*(?:[1-8]?\d(?:\.\d+)?|90(?:\.0+)?)\z"
_LONGITUDE_PATTERN = r"\A-?0*(?:(?:1[0-7]|[1-9])?\d(?:\.\d+)?|180(?:\.0+)?)\z"

CELL_DECIMALS = 3


def is_valid_location(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return true for in-range coordinates other than (0, 0), the placeholder for an unknown address."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.rlike(_LATITUDE_PATTERN) & longitude.rlike(_LONGITUDE_PATTERN)
    return in_range & (latitude.rlike("[1-9]") | longitude.rlike("[1-9]"))


def grid_cell(degrees: ColumnOrName) -> Column:
    """Convert a valid coordinate to a grid index in thousandths of a degree, rounding down."""
    degrees = as_column(degrees)
    integer_part = substring_index(degrees, ".", 1)
    fractional_part = substr(degrees, length(integer_part) + 2)
    truncated = concat(
        integer_part, rpad(fractional_part, CELL_DECIMALS, "0")
    ).try_cast("int")
    has_remainder = (
        replace(substr(fractional_part, lit(CELL_DECIMALS + 1)), lit("0")) != ""
    )
    return truncated - flag(degrees.startswith("-") & has_remainder)
