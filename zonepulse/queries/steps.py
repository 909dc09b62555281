"""Individual ingestion and mart build steps, for tracing the lineage of mart metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepulse.models import features
from zonepulse.operators import complaints, marts, pages, payloads, relational, trips
from zonepulse.operators.marts import MART_KEYS
from zonepulse.queries.hourly import (
    COMPLAINTS_HOURLY_SQL,
    HOUR_CALENDAR_SQL,
    IN_WINDOW_SQL,
    READABLE_COMPLAINTS_SQL,
    TRIPS_HOURLY_ENRICHED_SQL,
)
from zonepulse.queries.ingest import PAGE_RECORDS_SQL, REQUEST_COLUMNS_SQL
from zonepulse.queries.marts import GOLD_FEATURES_SQL, MODELLING_MART_SQL
from zonepulse.queries.views import Views
from zonepulse.settings import MART_WINDOW, DateWindow
from zonepulse.sources.schemas import COMPLAINTS, REQUEST_FIELDS


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive distance and amount, as required by the marts."""
    return trips.valid_trips(Views(spark, data_dir).trips())


def filter_complaint_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetched noise and disorder records with their page ID and position, regardless of date."""
    records_df = pages.explode_page_records(
        pages.parse_pages(Views(spark, data_dir).complaint_pages())
    )
    return pages.filter_by_keywords(records_df).select(
        "page_id", "position", *REQUEST_FIELDS
    )


FILTER_COMPLAINT_KEYWORDS_SQL = f"""
SELECT page_id, (place - 1)::INT AS position, {REQUEST_COLUMNS_SQL}
FROM ({PAGE_RECORDS_SQL}) WHERE outcome <> 'other_type'
"""


def filter_time_range(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Return landed complaints created within the main mart's date window."""
    return complaints.select_mart_complaints(
        complaints.filter_by_created_date(Views(spark, data_dir).complaints(), window)
    )


FILTER_TIME_RANGE_SQL = (
    f"FROM ({READABLE_COMPLAINTS_SQL}) WHERE {IN_WINDOW_SQL.format('created_date')}"
)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed and newly fetched complaints without deduplicating them."""
    views = Views(spark, data_dir)
    fetched_df = pages.extract_valid_records(
        pages.parse_pages(views.complaint_pages())
    ).select("page_id", *COMPLAINTS.names)
    return relational.union_batches(views.complaints(), fetched_df)


UNION_BATCHES_SQL = f"""
FROM complaints
UNION ALL BY NAME
SELECT {REQUEST_COLUMNS_SQL}, start_date || '_to_' || end_date AS source_period, page_id
FROM ({PAGE_RECORDS_SQL}) WHERE outcome = 'kept'
"""


def weather_arrays_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all valid weather payloads into readings, including payloads superseded by later fetches."""
    return payloads.explode_payload_readings(
        payloads.validate_payloads(Views(spark, data_dir).weather_payloads())
    )


def complaint_groups_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct (borough, ZIP code, type) combinations per hour, the basic mart's complaint metric."""
    return complaints.count_complaint_groups_hourly(
        complaints.count_complaints_hourly(Views(spark, data_dir).complaints())
    )


COMPLAINT_GROUPS_HOURLY_SQL = f"""
SELECT complaint_hour, count(*) AS complaints_total FROM ({COMPLAINTS_HOURLY_SQL}) GROUP BY ALL
"""


def trips_borough_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips per pickup hour and borough across all dates."""
    return trips.aggregate_trips_by_borough_hour(
        Views(spark, data_dir).enriched_trips()
    )


TRIPS_BOROUGH_HOURLY_SQL = f"""
SELECT pickup_hour, borough, sum(trips)::BIGINT AS borough_trips_total FROM ({TRIPS_HOURLY_ENRICHED_SQL}) GROUP BY ALL
"""


def join_borough_trips(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Return each mart row's trip count with its borough's total for the same hour."""
    zone_hours_df = marts.with_borough_trips(Views(spark, data_dir).zone_hours(window))
    return zone_hours_df.select(*MART_KEYS, "borough", "trips", "borough_trips_total")


JOIN_BOROUGH_TRIPS_SQL = f"SELECT hour, zone_id, borough, trips, borough_trips_total FROM ({MODELLING_MART_SQL})"


def join_weather(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Join hourly weather to the mart's trip counts. Missing readings default to dry and 0 degrees Celsius."""
    views = Views(spark, data_dir)
    zone_hours_df = marts.zone_hours(views.hourly_trips(window), window).select(
        *MART_KEYS, "trips"
    )
    return marts.with_weather(zone_hours_df, views.hourly_weather())


JOIN_WEATHER_SQL = f"""
SELECT hour, zone_id, trips, temp_c, precip_mm, snow_mm, is_rain, is_snow FROM ({GOLD_FEATURES_SQL})
"""


def lag_zone_trips(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Return each mart row's trip count with the lagged count from its zone's previous row."""
    zone_hours_df = marts.zone_hours(
        Views(spark, data_dir).hourly_trips(window), window
    )
    return marts.with_zone_lag(zone_hours_df.select(*MART_KEYS, "trips"))


LAG_ZONE_TRIPS_SQL = (
    f"SELECT hour, zone_id, trips, lag1_trips FROM ({MODELLING_MART_SQL})"
)


def lag_borough_complaints(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Return the mart's complaint lag, which usually equals the current hour's total, and the previous hour's total."""
    lag_column = "lag1_borough_complaints_total"
    hourly_lag_df = marts.with_borough_lag(
        Views(spark, data_dir).rated_zone_hours(window), grain="borough_hour"
    )
    both_lags_df = marts.with_borough_lag(
        hourly_lag_df.withColumnRenamed(lag_column, "previous_hour_complaints")
    )
    return both_lags_df.select(
        *MART_KEYS,
        "borough",
        "borough_complaints_total",
        lag_column,
        "previous_hour_complaints",
    )


LAG_BOROUGH_COMPLAINTS_SQL = f"""
SELECT hour, zone_id, borough, borough_complaints_total, lag1_borough_complaints_total,
       last_value(borough_complaints_total) OVER (
           PARTITION BY borough ORDER BY hour RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
       ) AS previous_hour_complaints
FROM ({MODELLING_MART_SQL})
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the main models' features and targets from the mart, dropping rows with missing values."""
    inputs_df = features.build_main_inputs(Views(spark, data_dir).modelling_mart())
    return features.select_complete_rows(inputs_df, features.MAIN_SPECS)


DROP_INCOMPLETE_ROWS_SQL = f"""
FROM (
    SELECT {", ".join(features.used_columns(features.MAIN_SPECS))}
    FROM ({MODELLING_MART_SQL}) JOIN ({HOUR_CALENDAR_SQL}) USING (hour)
) WHERE COLUMNS(*) IS NOT NULL
"""
