"""One-hour-ahead forecasts that use no observations from the forecast hour or later.

Features come from each series' history: running means by hour of day and hour of week, and the
deviation of recent hours from those means. They are combined by a linear regression, which is
fitted in a single pass over the training data.

Counts are never modified. An isolated spike, such as one caused by duplicate rows, is only
down-weighted in the means and the regression. Sustained level shifts are picked up immediately,
because each forecast is blended with the series' last value according to their recent accuracy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    hour,
    isnotnull,
    lag,
    lead,
    lit,
    try_divide,
    weekday,
)

from zonepulse.functions.calendar_flags import (
    is_halloween,
    is_holiday,
    is_nye,
    is_payday_window,
)
from zonepulse.functions.clock import hours, start_of_day
from zonepulse.functions.measures import floor_at_zero, zero_if_null
from zonepulse.operators.marts import with_weather
from zonepulse.runtime import checkpoint
from zonepulse.settings import HOLIDAYS

# Additive smoothing that stabilises ratios for low-volume series. Counts this small are treated as noise.
_SMOOTHING_COUNT = 5.0

# An hour whose count is this multiple of its larger neighbour gets half the normal weight.
_SPIKE_RATIO = 5.0
# Added to the sum of weights so that a spike does not become the seasonal mean when it is the only observation.
_WEIGHT_EPSILON = 1e-3

# Regression and last value are compared over a trailing week; half the squared error gives 2 ** 8 times the weight.
_TRACK_HOURS, _DECISIVENESS = 168, 8

_RECENT_HOURS = 3
_RIDGE_PENALTY = 1e-4


def forecast_zone_trips(
    dense_zone_hours: DataFrame,
    train_end: date,
    holidays: Mapping[date, str] = HOLIDAYS,
) -> DataFrame:
    """Forecast hourly trips per zone from ``train_end`` onwards."""
    series_df = dense_zone_hours.select("hour", "zone_id", "trips", "trips_1h_ago")
    return _forecast(
        series_df,
        "zone_id",
        "trips",
        "pred_trips",
        train_end,
        _calendar_effects(holidays),
    )


def forecast_borough_complaints(
    dense_complaints: DataFrame,
    hourly_weather: DataFrame,
    train_end: date,
    holidays: Mapping[date, str] = HOLIDAYS,
) -> DataFrame:
    """Forecast hourly complaints per borough from ``train_end`` onwards, assuming each hour's weather is known."""
    effects = [*_calendar_effects(holidays), col("is_rain"), col("is_snow")]
    series_df = with_weather(dense_complaints, hourly_weather)
    forecast_df = _forecast(
        series_df, "borough", "complaints", "pred_complaints", train_end, effects
    )
    return forecast_df.select(*dense_complaints.columns, "pred_complaints")


def _calendar_effects(holidays: Mapping[date, str]) -> list[Column]:
    is_halloween_or_nye = greatest(is_halloween("hour"), is_nye("hour"))
    return [is_holiday("hour", holidays), is_payday_window("hour"), is_halloween_or_nye]


def _forecast(
    df: DataFrame,
    key_col: str,
    target_col: str,
    prediction_col: str,
    train_end: date,
    effects: Sequence[Column],
) -> DataFrame:
    """Forecast each series. ``df`` must have one row per key and hour, with no gaps; ``effects`` scale the baseline."""
    is_history = col("hour") < start_of_day(train_end)
    baseline = col("usual")
    features = [
        *map(col, ("day_hour_mean", "week_hour_mean", "pooled_mean", "previous")),
        baseline * _symmetric_relative_difference("recent", "recent_usual"),
        baseline
        * _symmetric_relative_difference("pooled_recent", "pooled_recent_usual"),
        *(baseline * effect for effect in effects),
    ]
    features_df = _with_pooled_history(
        _with_series_history(df.withColumn("level", col(target_col)), key_col)
    ).select(
        *df.columns,
        "usual",
        "previous",
        "learning_weight",
        isnotnull("week_hour_mean").alias("has_past_week"),
        array(*(zero_if_null(feature).cast("double") for feature in features)).alias(
            "signals"
        ),
    )
    assembled_df = checkpoint(features_df).withColumn(
        "features", array_to_vector(col("signals"))
    )

    # Exclude the last historical hour to avoid leakage: its weight depends on the first forecast hour.
    train_df = assembled_df.filter(
        (col("hour") + hours(1) < start_of_day(train_end)) & col("has_past_week")
    )
    if train_df.filter(col(target_col) != baseline).isEmpty():
        # There is nothing to fit until the training data deviates from the seasonal baseline.
        predictions_df = assembled_df.withColumn("regressed", baseline)
    else:
        regression = LinearRegression(
            labelCol=target_col,
            weightCol="learning_weight",
            predictionCol="regressed",
            solver="normal",
            regParam=_RIDGE_PENALTY,
        )
        predictions_df = regression.fit(train_df).transform(assembled_df)
    blended_pred = _blend_by_past_error(
        floor_at_zero("regressed"), zero_if_null("previous"), key_col, target_col
    )
    return predictions_df.select(
        *df.columns, blended_pred.alias(prediction_col)
    ).filter(~is_history)


def _blend_by_past_error(
    model_pred: Column, last_value: Column, key_col: str, target_col: str
) -> Column:
    """Blend the two forecasts by their trailing squared errors, favouring the regression if there are none."""
    trailing_window = (
        Window.partitionBy(key_col).orderBy("hour").rowsBetween(-_TRACK_HOURS, -1)
    )

    def compute_sse(prediction: Column) -> Column:
        return zero_if_null(
            F.sum((col(target_col) - prediction) ** 2).over(trailing_window)
        )

    odds = (
        (compute_sse(last_value) + 2 * _SMOOTHING_COUNT)
        / (compute_sse(model_pred) + _SMOOTHING_COUNT)
    ) ** _DECISIVENESS
    return model_pred + (last_value - model_pred) / (1 + odds)


def _with_series_history(df: DataFrame, key_col: str) -> DataFrame:
    series_window = Window.partitionBy(key_col).orderBy("hour")
    recent_window = series_window.rowsBetween(-_RECENT_HOURS, -1)

    def compute_running_mean(*season: Column) -> Column:
        """Compute a weighted mean of earlier hours, excluding the previous one, whose weight depends on this hour."""
        frame_end = -1 if season else -2
        window = (
            Window.partitionBy(key_col, *season)
            .orderBy("hour")
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.sum(col("level") * col("weight")).over(window) / (
            F.sum("weight").over(window) + _WEIGHT_EPSILON
        )

    neighbour_max = zero_if_null(
        greatest(lag("level").over(series_window), lead("level").over(series_window))
    )
    return (
        df.withColumn(
            "weight",
            1
            / (
                1
                + (col("level") / (neighbour_max + _SMOOTHING_COUNT) / _SPIKE_RATIO)
                ** 4
            ),
        )
        .withColumn("day_hour_mean", compute_running_mean(hour("hour")))
        .withColumn(
            "week_hour_mean", compute_running_mean(hour("hour"), weekday("hour"))
        )
        .withColumn("usual", coalesce("week_hour_mean", "day_hour_mean", lit(0.0)))
        .select(
            "*",
            compute_running_mean().alias("overall_mean"),
            lag("level").over(series_window).alias("previous"),
            F.sum("level").over(recent_window).alias("recent"),
            F.sum("usual").over(recent_window).alias("recent_usual"),
            F.min("weight")
            .over(series_window.rowsBetween(-_RECENT_HOURS, 0))
            .alias("learning_weight"),
        )
    )


def _with_pooled_history(df: DataFrame) -> DataFrame:
    """Add features pooled across all series. Pooled seasonality, scaled to one series, is less noisy than its own."""

    def sum_by_hour(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("hour"))

    return df.select(
        "*",
        (
            sum_by_hour("usual")
            * try_divide("overall_mean", sum_by_hour("overall_mean"))
        ).alias("pooled_mean"),
        sum_by_hour("recent").alias("pooled_recent"),
        sum_by_hour("recent_usual").alias("pooled_recent_usual"),
    )


def _symmetric_relative_difference(observed: str, baseline: str) -> Column:
    """Return ``observed`` minus ``baseline``, divided by their smoothed mean. The result is between -2 and 2."""
    return (col(observed) - col(baseline)) / (
        (col(observed) + col(baseline)) / 2 + _SMOOTHING_COUNT
    )
