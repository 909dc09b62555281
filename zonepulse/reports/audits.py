"""Data quality audits of the marts: dropped rows, double counting and missing data masked by zero defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, upper, when

from zonepulse.functions.clock import explode_hours, in_window, parse_timestamp_ntz
from zonepulse.functions.columns import any_of, hash_columns, sum_where
from zonepulse.functions.measures import is_positive, nan_to_null, zero_if_null
from zonepulse.operators.complaints import VERSION_FIELDS
from zonepulse.operators.relational import union_batches
from zonepulse.operators.trips import PICKUP_TIME, with_borough
from zonepulse.operators.weather import WEATHER_MEASURES
from zonepulse.settings import MART_WINDOW, DateWindow


def reconcile_trips(
    trips: DataFrame, zones: DataFrame, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Total the rows, exact duplicates and amounts per source month and outcome (counted or first exclusion reason).

    Detecting duplicates requires one shuffle on all columns, after map-side partial aggregation.
    """
    outcome = (
        when(~is_positive("trip_distance").eqNullSafe(True), "bad_distance")
        .when(~is_positive("total_amount").eqNullSafe(True), "bad_amount")
        .when(col(PICKUP_TIME).isNull(), "no_pickup_time")
        .when(~in_window(PICKUP_TIME, window), "outside_window")
        .when(col("borough").isNull(), "counted_without_borough")
        .otherwise("counted")
    )
    distinct_trips_df = trips.groupBy(*trips.columns).agg(F.count("*").alias("copies"))
    return (
        with_borough(distinct_trips_df, zones, "pulocationid", "borough")
        .groupBy("source_month", outcome.alias("outcome"))
        .agg(
            F.sum("copies").alias("row_count"),
            (F.sum("copies") - F.count("*")).alias("repeated_rows"),
            zero_if_null(F.sum(nan_to_null("total_amount") * col("copies"))).alias(
                "amount"
            ),
        )
    )


def compute_net_revenue(trips: DataFrame) -> DataFrame:
    """Compute refunded charges, net revenue and unmatched refunds per pickup day and zone.

    A refund cancels one charge with the same times, zones and distance and the opposite amount. Matching uses
    counts instead of pairing individual rows, so a heavily duplicated trip is pre-aggregated before the shuffle.
    """
    is_charge = is_positive("trip_distance") & is_positive("total_amount")
    is_refund = col("total_amount") < 0
    trip_keys = (
        PICKUP_TIME,
        "tpep_dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "trip_distance",
    )
    charge_count = col("charges")
    refund_count = col("refunds")
    matched_count = least("charges", "refunds")

    def sum_amount(count: Column) -> Column:
        return sum_where(count != 0, count * col("amount"))

    return (
        trips.filter(is_charge | is_refund)
        .groupBy(*trip_keys, F.abs("total_amount").alias("amount"))
        .agg(
            count_if(~is_refund).alias("charges"), count_if(is_refund).alias("refunds")
        )
        .groupBy(
            col(PICKUP_TIME).cast("date").alias("pickup_day"),
            col("pulocationid").alias("zone_id"),
        )
        .agg(
            F.sum(charge_count).alias("trips"),
            sum_amount(charge_count).alias("revenue"),
            F.sum(matched_count).alias("refunded_trips"),
            sum_amount(matched_count).alias("refunded_revenue"),
            sum_amount(charge_count - matched_count).alias("net_revenue"),
            F.sum(refund_count - matched_count).alias("unmatched_refunds"),
            sum_amount(matched_count - refund_count).alias("unmatched_amount"),
        )
    )


def audit_complaint_overlap(complaints: DataFrame) -> DataFrame:
    """Measure how much overlapping fetches and duplicate rows inflate the complaint count per creation day.

    Most keys are unique, so nearly every row is shuffled. Fields are compared by hash to keep them out of the shuffle.
    """
    hashed_df = complaints.withColumn("content", hash_columns(VERSION_FIELDS))
    key_stats_df = hashed_df.groupBy(
        parse_timestamp_ntz("created_date").cast("date").alias("created_day"),
        "unique_key",
    ).agg(
        F.count("*").alias("copies"),
        (F.min("source_period") != F.max("source_period")).alias("in_several_periods"),
        (F.min("content") != F.max("content")).alias("changed"),
    )
    return key_stats_df.groupBy("created_day").agg(
        F.sum("copies").alias("landed_rows"),
        F.count("*").alias("distinct_keys"),
        count_if("in_several_periods").alias("keys_in_several_periods"),
        count_if("changed").alias("keys_changed"),
        (F.sum("copies") / F.count("*")).alias("inflation"),
    )


def audit_mart_coverage(
    zone_hours: DataFrame,
    borough_complaints: DataFrame,
    hourly_weather: DataFrame,
    window: DateWindow = MART_WINDOW,
) -> DataFrame:
    """Report trips without a borough, unmatched complaints and missing weather for every hour in the window."""
    borough = upper("borough").alias("borough")
    borough_totals_df = (
        union_batches(
            zone_hours.sparkSession.range(1).select(
                explode_hours(window).alias("hour")
            ),
            zone_hours.select("hour", borough, "trips"),
            borough_complaints.filter(in_window("complaint_hour", window)).select(
                col("complaint_hour").alias("hour"),
                borough,
                col("borough_complaints_total").alias("complaints"),
            ),
        )
        .groupBy("hour", "borough")
        .agg(
            F.count("trips").alias("zones"),
            F.sum("trips").alias("trips"),
            F.sum("complaints").alias("complaints"),
        )
    )
    has_no_borough = col("borough").isNull()
    hourly_totals_df = borough_totals_df.groupBy("hour").agg(
        F.sum("zones").alias("gold_rows"),
        zero_if_null(F.sum("trips")).alias("trips"),
        sum_where(has_no_borough, "trips").alias("trips_without_borough"),
        zero_if_null(F.sum("complaints")).alias("complaints"),
        sum_where(has_no_borough | (col("zones") == 0), "complaints").alias(
            "unmatched_complaints"
        ),
    )
    weather_state = (
        when(col("weather_hour").isNull(), "missing")
        .when(any_of(col(name).isNull() for name in WEATHER_MEASURES), "partial")
        .otherwise("complete")
    )
    joined_df = hourly_totals_df.join(
        hourly_weather, col("hour") == col("weather_hour"), "left"
    )
    return joined_df.select(
        *hourly_totals_df.columns, weather_state.alias("weather_state")
    )
