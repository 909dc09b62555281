"""Build the basic and main zone-hour marts from hourly aggregates.

The main mart avoids self-joins, so the raw trips are scanned once. Each window partition holds
either the zones of one hour or the hours of one zone, regardless of trip volume.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, upper, when

from zonepulse.functions.clock import in_window
from zonepulse.functions.measures import per_100_trips, zero_if_null
from zonepulse.operators.complaints import count_complaint_groups_hourly
from zonepulse.operators.trips import TRIP_MEASURES, ZONE_COLUMNS
from zonepulse.operators.weather import WEATHER_MEASURES
from zonepulse.settings import MART_WINDOW, DateWindow

MART_KEYS = ("hour", "zone_id")
BOROUGH_COLUMNS = (
    "borough_complaints_total",
    "borough_trips_total",
    "complaints_per_100_trips",
)
WEATHER_COLUMNS = (*WEATHER_MEASURES, "is_rain", "is_snow")
LAG_COLUMNS = ("lag1_trips", "lag1_borough_complaints_total")

BASIC_COLUMNS = (*MART_KEYS, *TRIP_MEASURES, "complaints_total")
MART_COLUMNS = (
    *MART_KEYS,
    *ZONE_COLUMNS,
    *TRIP_MEASURES,
    *BOROUGH_COLUMNS,
    *WEATHER_COLUMNS,
    *LAG_COLUMNS,
)
MODELLING_COLUMNS = tuple(name for name in MART_COLUMNS if name not in WEATHER_COLUMNS)

# Any mart row affected by new trips or complaints changes in at least one of these columns.
COUNT_COLUMNS = (
    "trips",
    "borough_trips_total",
    "borough_complaints_total",
    *LAG_COLUMNS,
)


def basic_mart(hourly_trips: DataFrame, hourly_complaints: DataFrame) -> DataFrame:
    """Join each zone-hour to that hour's citywide count of complaint groups, with no date filter."""
    group_counts = count_complaint_groups_hourly(hourly_complaints).withColumnRenamed(
        "complaint_hour", "hour"
    )
    joined_df = hourly_trips.withColumnRenamed("pickup_hour", "hour").join(
        group_counts, "hour", "left"
    )
    return joined_df.fillna(0, ["complaints_total"]).select(*BASIC_COLUMNS)


def zone_hours(
    hourly_trips: DataFrame, window: DateWindow | None = MART_WINDOW
) -> DataFrame:
    """Filter hourly trips to the main mart's date window and rename ``pickup_hour`` to ``hour``."""
    return hourly_trips.filter(in_window("pickup_hour", window)).withColumnRenamed(
        "pickup_hour", "hour"
    )


def with_borough_trips(df: DataFrame) -> DataFrame:
    """Add total trips per borough (case-insensitive) and hour, or 0 if the borough is null."""
    total = F.sum("trips").over(Window.partitionBy("hour", upper("borough")))
    return df.withColumn(
        "borough_trips_total", when(col("borough").isNotNull(), total).otherwise(0)
    )


def with_borough_complaints(df: DataFrame, borough_complaints: DataFrame) -> DataFrame:
    """Add total complaints per borough and hour. Case variants are summed first to avoid join fan-out."""
    totals = borough_complaints.groupBy(
        col("complaint_hour").alias("hour"), upper("borough").alias("borough_key")
    ).agg(F.sum("borough_complaints_total").alias("borough_complaints_total"))
    joined_df = df.withColumn("borough_key", upper("borough")).join(
        totals, ["hour", "borough_key"], "left"
    )
    return joined_df.drop("borough_key").fillna(0, ["borough_complaints_total"])


def join_complaints_by_spelling(
    enriched_trips: DataFrame, borough_complaints: DataFrame
) -> DataFrame:
    """Left-join zone-hours to complaint counts: one row per borough case variant, or one with 0 if unmatched."""
    complaints_df = borough_complaints.withColumnRenamed("borough", "complaint_borough")
    join_cond = (col("pickup_hour") == col("complaint_hour")) & (
        upper("borough") == upper("complaint_borough")
    )
    return (
        enriched_trips.join(complaints_df, join_cond, "left")
        .fillna(0, ["borough_complaints_total"])
        .select(
            "pickup_hour",
            "zone_id",
            "complaint_borough",
            "borough",
            "trips",
            "borough_complaints_total",
        )
    )


def with_weather(df: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Add the weather observed at exactly the row's hour. Missing weather defaults to dry and 0 degrees Celsius."""
    weather_df = hourly_weather.select(
        col("weather_hour").alias("hour"), *WEATHER_COLUMNS
    )
    return df.join(weather_df, "hour", "left").withColumns(
        {name: zero_if_null(name) for name in WEATHER_COLUMNS}
    )


def with_zone_lag(df: DataFrame) -> DataFrame:
    """Add the trip count from the zone's previous row, skipping hours without trips."""
    return df.withColumn(
        "lag1_trips", lag("trips").over(Window.partitionBy("zone_id").orderBy("hour"))
    )


def with_borough_lag(
    df: DataFrame, grain: Literal["row", "borough_hour"] = "row"
) -> DataFrame:
    """Add the complaint total from the borough's previous row, ordered by hour and then zone.

    For all but the first zone in an hour, this is the current hour's total. Only the first zones are
    therefore sorted per borough, which avoids skewed tasks for busy boroughs. With ``grain="borough_hour"``,
    every zone gets the previous hour's total, which prevents leakage from the current hour.
    """
    if grain not in ("row", "borough_hour"):
        raise ValueError(f"Unknown grain: {grain}")
    total = col("borough_complaints_total")
    is_first_zone = col("opens_hour")
    lag_col = "lag1_borough_complaints_total"
    borough_hour_window = Window.partitionBy("hour", "borough")
    lag_window = Window.partitionBy(
        "borough", is_first_zone, when(~is_first_zone, col("zone_id"))
    ).orderBy("hour")
    lagged_df = df.withColumn(
        "opens_hour",
        col("zone_id").eqNullSafe(F.min("zone_id").over(borough_hour_window)),
    )
    lagged_df = lagged_df.withColumn(
        lag_col, when(is_first_zone, lag(total).over(lag_window)).otherwise(total)
    )
    if grain == "borough_hour":
        lagged_df = lagged_df.withColumn(
            lag_col, F.max(when(is_first_zone, col(lag_col))).over(borough_hour_window)
        )
    return lagged_df.drop("opens_hour")


def with_complaint_rate(df: DataFrame, borough_complaints: DataFrame) -> DataFrame:
    """Add the borough's complaint total, trip total and complaints per 100 trips."""
    # Repartition by hour once so that all windows within an hour share a single shuffle.
    partitioned_df = with_borough_complaints(df, borough_complaints).repartition("hour")
    return with_borough_trips(partitioned_df).withColumn(
        "complaints_per_100_trips",
        per_100_trips("borough_complaints_total", "borough_trips_total"),
    )


def modelling_mart(
    enriched_trips: DataFrame,
    borough_complaints: DataFrame,
    window: DateWindow | None = MART_WINDOW,
) -> DataFrame:
    """Build the main mart without weather, which no model or score uses. Lags use only rows within ``window``."""
    rates_df = with_complaint_rate(
        zone_hours(enriched_trips, window), borough_complaints
    )
    return with_zone_lag(with_borough_lag(rates_df)).select(*MODELLING_COLUMNS)


def main_mart(
    enriched_trips: DataFrame,
    borough_complaints: DataFrame,
    hourly_weather: DataFrame,
    window: DateWindow = MART_WINDOW,
) -> DataFrame:
    """Build one row per zone-hour that has trips, with borough complaints, complaint rate, weather and lags."""
    return with_weather(
        modelling_mart(enriched_trips, borough_complaints, window), hourly_weather
    ).select(*MART_COLUMNS)


def borough_hours(df: DataFrame, borough_complaints: DataFrame) -> DataFrame:
    """Aggregate zone-hours by hour and upper-cased borough, adding the complaint rate and the previous active hour."""
    totals = (
        df.filter(col("borough").isNotNull())
        .groupBy("hour", upper("borough").alias("borough"))
        .agg(
            count("*").alias("active_zones"),
            F.sum("revenue").alias("revenue"),
            F.sum("trips").alias("borough_trips_total"),
        )
    )
    borough_window = Window.partitionBy("borough").orderBy("hour")
    return with_borough_complaints(totals, borough_complaints).withColumns(
        {
            "complaints_per_100_trips": per_100_trips(
                "borough_complaints_total", "borough_trips_total"
            ),
            "previous_hour": lag("hour").over(borough_window),
            "previous_complaints": lag("borough_complaints_total").over(borough_window),
        }
    )
