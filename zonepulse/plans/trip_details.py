"""Build a trip-level table for drilling down from the hourly mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from zonepulse.functions.clock import hour_number
from zonepulse.operators.trips import (
    PICKUP_TIME,
    filter_by_pickup_time,
    valid_trips,
    with_borough,
)
from zonepulse.operators.weather import (
    join_latest_temperature,
    build_temperature_intervals,
)
from zonepulse.runtime import run_concurrently, materialize
from zonepulse.settings import MART_WINDOW, DateWindow
from zonepulse.sources.warehouse import Warehouse

TRIP_COLUMNS = (PICKUP_TIME, "pulocationid", "dolocationid", "total_amount")
MAX_TEMPERATURE_AGE_HOURS = 3


def build_trip_details(
    trips: DataFrame,
    zones: DataFrame,
    hourly_weather: DataFrame,
    scored_mart: DataFrame,
    warehouse: Warehouse,
    window: DateWindow = MART_WINDOW,
) -> DataFrame:
    """Overwrite ``trip_details`` with valid trips enriched with boroughs, latest temperature and safety score.

    The lookups have only a few rows per hour and are materialized first so the planner knows their
    size. As long as they are small enough to broadcast, the trips are written without a shuffle.
    """
    # All zones in a borough-hour share the same complaint rate, and therefore the same safety score.
    borough_scores = scored_mart.groupBy(
        hour_number("hour").alias("pickup_hour_no"),
        col("borough").alias("pickup_borough"),
    ).agg(F.max("safety_score").alias("safety_score"))
    scores, temperature_intervals = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(borough_scores),
            lambda: materialize(
                build_temperature_intervals(hourly_weather, MAX_TEMPERATURE_AGE_HOURS)
            ),
        ],
    )

    df = valid_trips(filter_by_pickup_time(trips, window)).select(*TRIP_COLUMNS)
    df = with_borough(df, zones, "pulocationid", "pickup_borough")
    df = with_borough(df, zones, "dolocationid", "dropoff_borough")
    details = (
        join_latest_temperature(df, PICKUP_TIME, temperature_intervals)
        .withColumn("pickup_hour_no", hour_number(PICKUP_TIME))
        .join(scores, ["pickup_hour_no", "pickup_borough"], "left")
        .select(
            *TRIP_COLUMNS, "pickup_borough", "dropoff_borough", "temp_c", "safety_score"
        )
        .withColumn("risk_adjusted_amount", col("total_amount") * col("safety_score"))
    )
    return warehouse.trip_details.replace(details)
