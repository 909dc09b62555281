"""Small helpers for referencing and comparing columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def hash_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return a SHA-256 hash of string columns, so they can be compared without shuffling the full values.

    Values are length-prefixed to distinguish nulls, empty strings and text shifted into an adjacent column.
    """
    length_prefixed = (
        concat_ws(":", octet_length(column), column) for column in columns
    )
    return unhex(sha2(concat_ws(",", *length_prefixed), 256))
