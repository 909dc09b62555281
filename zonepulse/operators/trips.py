"""Aggregate raw trips to one row per pickup hour and zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from zonepulse.functions.clock import in_window
from zonepulse.functions.measures import is_positive
from zonepulse.operators.relational import aggregate_by_hour
from zonepulse.settings import DateWindow

PICKUP_TIME = "tpep_pickup_datetime"
HOURLY_KEYS = ("pickup_hour", "zone_id")
TRIP_MEASURES = ("trips", "avg_trip_distance", "avg_total_amount", "revenue")
ZONE_COLUMNS = ("borough", "zone_name", "service_zone")


def valid_trips(trips_df: DataFrame) -> DataFrame:
    """Keep trips with a positive distance and total amount, dropping refunds, zeros, nulls and NaN."""
    return trips_df.filter(is_positive("trip_distance") & is_positive("total_amount"))


def filter_by_pickup_time(trips_df: DataFrame, window: DateWindow) -> DataFrame:
    """Filter on the raw pickup time, which allows predicate pushdown to the scan, unlike the derived hour."""
    return trips_df.filter(in_window(PICKUP_TIME, window))


def source_months(trips_df: DataFrame) -> list[str]:
    """Return the distinct months of the trips' source files in ascending order."""
    return sorted(
        row.source_month for row in trips_df.select("source_month").distinct().collect()
    )


def trip_measures() -> list[Column]:
    """Return the aggregate expressions for valid trips, named as in ``TRIP_MEASURES``."""
    return [
        count("*").alias("trips"),
        avg("trip_distance").alias("avg_trip_distance"),
        avg("total_amount").alias("avg_total_amount"),
        F.sum("total_amount").alias("revenue"),
    ]


def aggregate_trips_hourly(trips_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate valid trips by pickup hour and zone; a null hour or zone forms its own group.

    Partial aggregation runs before the shuffle, so high-volume zones do not cause skew.
    Also supports streaming DataFrames.
    """
    pickups_df = valid_trips(trips_df).withColumnsRenamed(
        {PICKUP_TIME: "pickup_hour", "pulocationid": "zone_id"}
    )
    return aggregate_by_hour(
        pickups_df, "pickup_hour", ["zone_id", *extra_keys], trip_measures()
    )


def combine_hourly(partials_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge partial hourly aggregates of disjoint sets of trips, as if they had been aggregated together."""

    def weighted_mean(col_name: str) -> Column:
        return (F.sum(col(col_name) * col("trips")) / F.sum("trips")).alias(col_name)

    return partials_df.groupBy(*HOURLY_KEYS).agg(
        F.sum("trips").alias("trips"),
        weighted_mean("avg_trip_distance"),
        weighted_mean("avg_total_amount"),
        F.sum("revenue").alias("revenue"),
        *extra_aggregates,
    )


def build_zone_dimension(lookup_df: DataFrame) -> DataFrame:
    """Map the zone lookup to the column names used by the marts."""
    return lookup_df.select(
        col("locationid").alias("zone_id"),
        "borough",
        col("zone").alias("zone_name"),
        "service_zone",
    )


def join_zones(hourly_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add borough, zone name and service zone; these are null for zones missing from the lookup."""
    return hourly_df.join(zones_df, "zone_id", "left").select(
        *HOURLY_KEYS, *ZONE_COLUMNS, *TRIP_MEASURES
    )


def with_borough(
    trips_df: DataFrame, zones_df: DataFrame, zone_col: str, output_col: str
) -> DataFrame:
    """Add the borough of ``zone_col`` as ``output_col``, null for unknown zones."""
    boroughs_df = zones_df.select(
        col("zone_id").alias(zone_col), col("borough").alias(output_col)
    )
    return trips_df.join(boroughs_df, zone_col, "left")


def aggregate_trips_by_borough_hour(enriched_df: DataFrame) -> DataFrame:
    """Sum trips by pickup hour and borough, without normalizing borough names."""
    return enriched_df.groupBy("pickup_hour", "borough").agg(
        F.sum("trips").alias("borough_trips_total")
    )
