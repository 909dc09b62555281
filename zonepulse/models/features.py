"""Target and feature definitions for each model.

These models use features observed in the same hour as the target, so they are for scoring rather
than forecasting; see ``models.forecasts`` for forecasts. The basic trips model also has target
leakage: its target is the ratio of two of its features, revenue and mean amount.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from zonepulse.functions.calendar_flags import calendar_columns, time_parts
from zonepulse.functions.columns import all_of
from zonepulse.functions.measures import zero_if_null
from zonepulse.operators.marts import BASIC_COLUMNS, MART_KEYS, MODELLING_COLUMNS
from zonepulse.operators.splits import split_chronological, split_random
from zonepulse.runtime import checkpoint
from zonepulse.settings import HOLIDAYS


@dataclass(frozen=True)
class ModelSpec:
    """A model's name, target, prediction column and features; ``floored`` clips negative predictions to 0."""

    name: str
    target: str
    prediction: str
    features: tuple[str, ...]
    floored: bool = True


# Ordered features shared by the two main mart models. All are treated as numeric, including zone_id.
_MAIN_FEATURES = (
    "zone_id",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_friday_night",
    "is_holiday",
    "is_nye",
    "is_halloween",
    "is_payday_window",
    "is_night",
    "avg_trip_distance",
    "avg_total_amount",
)
TRIPS = ModelSpec(
    "trips",
    target="trips",
    prediction="pred_trips",
    features=(
        *_MAIN_FEATURES,
        "borough_complaints_total",
        "lag1_trips",
        "lag1_borough_complaints_total",
    ),
)
COMPLAINTS = ModelSpec(
    "complaints",
    target="borough_complaints_total",
    prediction="pred_complaints",
    features=(
        *_MAIN_FEATURES,
        "revenue",
        "trips",
        "lag1_trips",
        "lag1_borough_complaints_total",
    ),
)
MAIN_SPECS = (TRIPS, COMPLAINTS)

# Ordered features shared by the two basic mart models.
_BASIC_FEATURES = (
    "zone_id",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "avg_trip_distance",
    "avg_total_amount",
    "revenue",
)
BASIC_TRIPS = ModelSpec(
    "basic_trips",
    "trips",
    "pred_trips",
    (*_BASIC_FEATURES, "complaints_total"),
    floored=False,
)
BASIC_COMPLAINTS = ModelSpec(
    "basic_complaints",
    "complaints_total",
    "pred_complaints",
    _BASIC_FEATURES,
    floored=False,
)
BASIC_SPECS = (BASIC_TRIPS, BASIC_COMPLAINTS)


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, replacing nulls with 0. Source columns are unchanged."""
    return array(*(zero_if_null(name).cast("double") for name in features))


def used_columns(specs: Iterable[ModelSpec]) -> list[str]:
    """Return the distinct key, feature and target columns used by the models."""
    return list(
        dict.fromkeys(
            name for spec in specs for name in (*MART_KEYS, *spec.features, spec.target)
        )
    )


def is_complete(columns: Iterable[str]) -> Column:
    return all_of(col(name).isNotNull() for name in columns)


def select_complete_rows(inputs: DataFrame, specs: Iterable[ModelSpec]) -> DataFrame:
    """Select the columns used by the models and drop rows with a null in any of them."""
    columns = used_columns(specs)
    return inputs.select(*columns).filter(is_complete(columns))


def build_main_inputs(
    mart: DataFrame, holidays: Mapping[date, str] = HOLIDAYS
) -> DataFrame:
    """Select the main mart's non-weather columns and add calendar features, keeping all rows."""
    return mart.select(*MODELLING_COLUMNS).withColumns(
        calendar_columns("hour", holidays)
    )


def build_basic_inputs(mart: DataFrame) -> DataFrame:
    """Drop basic mart rows with nulls and add hour of day, day of week and a weekend flag."""
    return (
        mart.select(*BASIC_COLUMNS)
        .filter(is_complete(BASIC_COLUMNS))
        .withColumns(time_parts("hour"))
    )


def main_examples(inputs: DataFrame) -> DataFrame:
    """Apply a chronological train/test split to the complete rows from ``build_main_inputs`` and checkpoint them."""
    return checkpoint(split_chronological(select_complete_rows(inputs, MAIN_SPECS)))


def build_basic_examples(inputs: DataFrame) -> DataFrame:
    """Apply a random train/test split to the rows from ``build_basic_inputs`` and checkpoint them."""
    return checkpoint(split_random(select_complete_rows(inputs, BASIC_SPECS)))
