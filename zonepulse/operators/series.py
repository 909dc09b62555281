"""Dense hourly time series. Each series has one row per hour of the window, regardless of data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, upper, when

from zonepulse.functions.clock import explode_hours
from zonepulse.operators.marts import MART_KEYS, with_borough_complaints, zone_hours
from zonepulse.settings import MART_WINDOW, DateWindow

CLOCK_LAGS = (1, 24, 168)


def densify_zone_hours(
    hourly_df: DataFrame, zones_df: DataFrame, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Return one row per known zone and hour, with zero-filled gaps, hourly lags and a trailing 24-hour mean."""
    # The lookup is one small file but explodes into a large grid, so repartition it first.
    zone_ids_df = zones_df.select("zone_id").repartition(
        zones_df.sparkSession.sparkContext.defaultParallelism, "zone_id"
    )
    grid_df = zone_ids_df.select(explode_hours(window).alias("hour"), "zone_id")
    observed_df = zone_hours(hourly_df, window).select(*MART_KEYS, "trips", "revenue")
    zone_window = Window.partitionBy("zone_id").orderBy("hour")
    rolling_mean = when(
        row_number().over(zone_window) > 24,
        F.sum("trips").over(zone_window.rowsBetween(-24, -1)) / 24,
    )
    return (
        grid_df.join(observed_df, list(MART_KEYS), "left")
        .fillna(0, ["trips", "revenue"])
        .select(
            "*",
            *(
                F.lag("trips", lag).over(zone_window).alias(f"trips_{lag}h_ago")
                for lag in CLOCK_LAGS
            ),
            rolling_mean.alias("mean_trips_24h"),
        )
    )


def densify_borough_complaints(
    borough_complaints_df: DataFrame,
    zones_df: DataFrame,
    window: DateWindow = MART_WINDOW,
) -> DataFrame:
    """Return hourly complaint counts for every borough in the lookup (upper-cased), filling gaps with 0."""
    boroughs_df = zones_df.select(upper("borough").alias("borough")).dropna().distinct()
    grid_df = boroughs_df.select(explode_hours(window).alias("hour"), "borough")
    counts_df = with_borough_complaints(grid_df, borough_complaints_df)
    return counts_df.withColumnRenamed(
        "borough_complaints_total", "complaints"
    ).withColumn(
        "complaints_1h_ago",
        F.lag("complaints").over(Window.partitionBy("borough").orderBy("hour")),
    )
