"""Reports on weekly seasonality, weather impact and event uplift in borough demand and complaints.

All reports take the output of ``operators.marts.borough_hours``, which counts each hour's complaints once
regardless of the number of active zones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    covar_pop,
    explode,
    get,
    hour,
    lit,
    sequence,
    size,
    stddev_pop,
    try_divide,
    when,
)

from zonepulse.functions.calendar_flags import (
    is_halloween,
    is_holiday,
    is_night,
    is_nye,
    is_payday_window,
)
from zonepulse.functions.clock import explode_hours, hours
from zonepulse.functions.measures import cap_at, per_100_trips
from zonepulse.operators.marts import with_borough_complaints
from zonepulse.runtime import checkpoint
from zonepulse.settings import HOLIDAYS, MART_WINDOW, DateWindow

# Maps each metric name to its borough total column.
TOTALS = {"trips": "borough_trips_total", "complaints": "borough_complaints_total"}


def build_hour_of_week_profile(
    borough_hours: DataFrame, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Build a weekday-by-hour heat map per borough. Mean demand includes calendar hours without trips."""
    weekday_counts = Counter(day.weekday() for day in window.dates)
    calendar_hours = get(
        lit([weekday_counts[weekday] for weekday in range(7)]), "day_of_week"
    ).cast("bigint")
    return (
        borough_hours.groupBy(
            "borough",
            F.weekday("hour").alias("day_of_week"),
            hour("hour").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("active_hours"),
            *(
                F.sum(total_column).alias(metric)
                for metric, total_column in TOTALS.items()
            ),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "borough",
            "day_of_week",
            "hour_of_day",
            "active_hours",
            calendar_hours.alias("calendar_hours"),
            *TOTALS,
            "revenue",
            (col("trips") / calendar_hours).alias("trips_per_hour"),
            per_100_trips("complaints", "trips").alias("complaints_per_100_trips"),
        )
    )


def compute_weather_impact(
    borough_hours: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Compute mean trips and complaints by borough, day/night and weather, with demand lift relative to dry hours."""
    weather_category = (
        when(col("is_snow") == 1, "snow")
        .when(col("is_rain") == 1, "rain")
        .when(col("precip_mm").isNull() | col("snow_mm").isNull(), "unknown")
        .otherwise("dry")
    )
    dry_demand = F.max(when(col("weather") == "dry", col("trips_per_hour")))
    return (
        borough_hours.join(hourly_weather, col("hour") == col("weather_hour"), "left")
        .groupBy(
            "borough",
            is_night("hour").alias("is_night"),
            weather_category.alias("weather"),
        )
        .agg(
            count("*").alias("active_hours"),
            *(
                avg(total_column).alias(f"{metric}_per_hour")
                for metric, total_column in TOTALS.items()
            ),
        )
        .withColumn(
            "demand_lift",
            col("trips_per_hour")
            / dry_demand.over(Window.partitionBy("borough", "is_night")),
        )
    )


def compute_event_uplift(
    borough_hours: DataFrame, holidays: Mapping[date, str] = HOLIDAYS
) -> DataFrame:
    """Compare each event's trips and complaints with non-event hours of the same borough, weekday and hour of day."""
    event_flags = {
        "holiday": is_holiday("hour", holidays),
        "nye": is_nye("hour"),
        "halloween": is_halloween("hour"),
        "payday_window": is_payday_window("hour"),
    }
    events = array_compact(
        array(*(when(flag == 1, name) for name, flag in event_flags.items()))
    )
    hour_of_week_window = Window.partitionBy("borough", F.weekday("hour"), hour("hour"))
    baseline_columns = {
        f"expected_{metric}": avg(when(size("events") == 0, col(total_column))).over(
            hour_of_week_window
        )
        for metric, total_column in TOTALS.items()
    }
    return (
        borough_hours.withColumn("events", events)
        .withColumns(baseline_columns)
        .dropna(subset=list(baseline_columns))
        .withColumn("event_name", explode("events"))
        .groupBy("borough", "event_name")
        .agg(
            count("*").alias("event_hours"),
            *(
                F.sum(total_column).alias(metric)
                for metric, total_column in TOTALS.items()
            ),
            *(F.sum(name).alias(name) for name in baseline_columns),
        )
        .withColumns(
            {
                f"{metric}_lift": try_divide(metric, f"expected_{metric}")
                for metric in TOTALS
            }
        )
    )


def compute_lagged_correlation(
    borough_hours: DataFrame,
    borough_complaints: DataFrame,
    window: DateWindow = MART_WINDOW,
    max_lag: int = 24,
) -> DataFrame:
    """Compute the correlation between hourly trips and complaints ``lag_hours`` later, per borough and lag.

    Missing hours in the window are zero-filled. ``residual_correlation`` is the correlation after subtracting
    each series' mean for the weekday and hour. A correlation is null if either series is constant.
    """
    active_hours_df = checkpoint(
        borough_hours.select("hour", "borough", TOTALS["trips"])
    )
    hour_spine_df = (
        active_hours_df.select("borough")
        .distinct()
        .select(explode_hours(window).alias("hour"), "borough")
    )
    zero_filled_df = with_borough_complaints(
        hour_spine_df.join(active_hours_df, ["hour", "borough"], "left").fillna(0),
        borough_complaints,
    )
    hour_of_week_window = Window.partitionBy("borough", F.weekday("hour"), hour("hour"))

    def build_series(metric: str) -> DataFrame:
        total = col(TOTALS[metric])
        residual = total - avg(total).over(hour_of_week_window)
        return zero_filled_df.select(
            "borough", "hour", total.alias(metric), residual.alias(f"residual_{metric}")
        )

    def pearson_corr(x: str, y: str) -> Column:
        correlation = covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y))
        return when(
            (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)),
            -cap_at(-cap_at(correlation, 1.0), 1.0),
        )

    return (
        build_series("trips")
        .withColumn("lag_hours", explode(sequence(lit(-max_lag), lit(max_lag))))
        .withColumn("hour", col("hour") + hours(col("lag_hours")))
        .join(build_series("complaints"), ["borough", "hour"])
        .groupBy("borough", "lag_hours")
        .agg(
            count("*").alias("pairs"),
            pearson_corr("trips", "complaints").alias("correlation"),
            pearson_corr("residual_trips", "residual_complaints").alias(
                "residual_correlation"
            ),
        )
    )
