"""Transformations for weather readings from a single location that represents the city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lead, sequence

from zonepulse.functions.clock import hour_number, hours
from zonepulse.functions.columns import flag
from zonepulse.functions.measures import nan_to_null

# Maps mart column names to source feed columns. Units are not converted.
WEATHER_MEASURES = {
    "temp_c": "temperature_2m",
    "precip_mm": "precipitation",
    "snow_mm": "snowfall",
}

# Minimum hourly amount that counts as rain or snow.
WET_THRESHOLD = 0.1

# Round means to this many decimals so that floating-point summation order cannot flip a flag.
MEAN_DECIMALS = 9


def normalize_readings(readings_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Rename columns to their mart names and replace NaN with null. Timestamps are unchanged."""
    return readings_df.select(
        col("time").alias("weather_hour"),
        *(
            nan_to_null(source_col).alias(name)
            for name, source_col in WEATHER_MEASURES.items()
        ),
        col("weathercode").alias("weather_code"),
        *extra_cols,
    )


def with_weather_flags(
    weather_df: DataFrame, threshold: float = WET_THRESHOLD
) -> DataFrame:
    """Add ``is_rain`` and ``is_snow``; both may be 1, and a null amount yields 0."""
    return weather_df.withColumns(
        {
            "is_rain": flag(col("precip_mm") >= threshold),
            "is_snow": flag(col("snow_mm") >= threshold),
        }
    )


def weather_hourly(
    normalized_df: DataFrame, threshold: float = WET_THRESHOLD
) -> DataFrame:
    """Average duplicate readings into one row per timestamp and add the rain and snow flags."""
    means_df = normalized_df.groupBy("weather_hour").agg(
        count("*").alias("readings"),
        *(F.round(avg(name), MEAN_DECIMALS).alias(name) for name in WEATHER_MEASURES),
    )
    return with_weather_flags(means_df, threshold)


def build_temperature_intervals(hourly_df: DataFrame, max_age_hours: int) -> DataFrame:
    """Build temperature validity intervals, with one row for each hour in which a reading could be the latest.

    A temperature is valid from ``known_from`` until ``expires`` (inclusive) or ``replaced``
    (exclusive), so intervals within an hour never overlap.
    """
    first_hour = hour_number("weather_hour")
    hour_window = Window.partitionBy("span_hour").orderBy("known_from")
    return (
        hourly_df.filter(col("weather_hour").isNotNull() & col("temp_c").isNotNull())
        .select(
            explode(sequence(first_hour, first_hour + max_age_hours)).alias(
                "span_hour"
            ),
            col("weather_hour").alias("known_from"),
            (col("weather_hour") + hours(max_age_hours)).alias("expires"),
            "temp_c",
        )
        .withColumn("replaced", lead("known_from").over(hour_window))
    )


def join_latest_temperature(
    df: DataFrame, time_col: str, intervals_df: DataFrame
) -> DataFrame:
    """Add the ``temp_c`` valid at ``time_col`` using an as-of join, implemented as an equi-join on the hour."""
    event_time = col(time_col)
    join_condition = (
        (hour_number(event_time) == col("span_hour"))
        & event_time.between(col("known_from"), col("expires"))
        & (col("replaced").isNull() | (event_time < col("replaced")))
    )
    return df.join(intervals_df, join_condition, "left").select(*df.columns, "temp_c")
