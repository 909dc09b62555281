"""Hourly aggregations of the source feeds, and the time series and extracts derived directly from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonepulse.functions.calendar_flags import calendar_columns
from zonepulse.operators import complaints, marts, series
from zonepulse.queries.views import Views
from zonepulse.settings import MART_WINDOW, DateWindow

# SQL fragments for parsing strings as wall-clock timestamps, the mart's date window, and the night-hour filter.
WALL_CLOCK_SQL = r"""(CASE
    WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{{1,6}})?)?)?')
    THEN try_cast({0} AS TIMESTAMP) END)"""
CREATED_AT_SQL = WALL_CLOCK_SQL.format("created_date")
IN_WINDOW_SQL = "({0} >= TIMESTAMP '2023-10-01' AND {0} < TIMESTAMP '2024-01-01')"
WINDOW_HOURS_SQL = (
    "unnest(range(TIMESTAMP '2023-10-01', TIMESTAMP '2024-01-01', INTERVAL 1 HOUR))"
)
AT_NIGHT_SQL = "(hour({0}) IN (20, 21, 22, 23, 0, 1, 2, 3, 4, 5))"

# Convert NaN to null. Comparing with NaN is unreliable: DuckDB skips that predicate based on Parquet statistics.
NUMBER_SQL = "if(isnan({0}), NULL, {0})"

VALID_TRIPS_SQL = """
SELECT * FROM taxi_trips
WHERE least(trip_distance, total_amount) > 0 AND NOT (isnan(trip_distance) OR isnan(total_amount))
"""

READABLE_COMPLAINTS_SQL = f"""
SELECT {CREATED_AT_SQL} AS created_date, complaint_type, descriptor, borough, incident_zip, latitude, longitude
FROM complaints WHERE (complaints.created_date IS NULL) = ({CREATED_AT_SQL} IS NULL)
"""

NAMED_READINGS_SQL = f"""
SELECT time AS weather_hour, {NUMBER_SQL.format("temperature_2m")} AS temp_c,
       {NUMBER_SQL.format("precipitation")} AS precip_mm, {NUMBER_SQL.format("snowfall")} AS snow_mm,
       weathercode AS weather_code
FROM weather_readings
"""


def trips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid trips by pickup hour and zone: count, mean distance, mean amount and revenue."""
    return Views(spark, data_dir).hourly_trips()


TRIPS_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) AS pickup_hour, pulocationid AS zone_id, count(*) AS trips,
       sum(trip_distance) / trips AS avg_trip_distance, sum(total_amount) / trips AS avg_total_amount,
       sum(total_amount) AS revenue
FROM ({VALID_TRIPS_SQL}) GROUP BY pickup_hour, zone_id
"""


def trips_hourly_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each zone-hour with its borough, zone name and service zone, keeping unmatched zones."""
    return Views(spark, data_dir).enriched_trips()


TRIPS_HOURLY_ENRICHED_SQL = f"""
SELECT pickup_hour, zone_id, borough, zone AS zone_name, service_zone, hourly.* EXCLUDE (pickup_hour, zone_id)
FROM ({TRIPS_HOURLY_SQL}) hourly LEFT JOIN zone_lookup ON locationid = zone_id
"""


def complaints_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed complaints by hour, borough, ZIP code and type."""
    return complaints.count_complaints_hourly(Views(spark, data_dir).complaints())


COMPLAINTS_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, created_date) AS complaint_hour, borough, incident_zip, complaint_type,
       count(*) AS complaints
FROM ({READABLE_COMPLAINTS_SQL}) GROUP BY ALL
"""


def complaints_borough_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed complaints by hour and borough, without normalizing borough names."""
    return Views(spark, data_dir).borough_complaints()


COMPLAINTS_BOROUGH_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, created_date) AS complaint_hour, borough, count(*) AS borough_complaints_total
FROM ({READABLE_COMPLAINTS_SQL}) GROUP BY ALL
"""


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average weather readings by timestamp and add the rain and snow flags."""
    return Views(spark, data_dir).hourly_weather()


WEATHER_HOURLY_SQL = f"""
SELECT *, coalesce(precip_mm >= 0.1, false)::INT AS is_rain, coalesce(snow_mm >= 0.1, false)::INT AS is_snow
FROM (
    SELECT weather_hour, count(*) AS readings, round(avg(COLUMNS(['temp_c', 'precip_mm', 'snow_mm'])), 9)
    FROM ({NAMED_READINGS_SQL}) GROUP BY weather_hour
)
"""


def join_borough_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join zone-hours to hourly complaint counts, with one row per case variant of the borough name."""
    views = Views(spark, data_dir)
    return marts.join_complaints_by_spelling(
        views.enriched_trips(), views.borough_complaints()
    )


JOIN_BOROUGH_COMPLAINTS_SQL = f"""
SELECT pickup_hour, zone_id, counts.borough AS complaint_borough, zones.borough, trips,
       coalesce(borough_complaints_total, 0) AS borough_complaints_total
FROM ({TRIPS_HOURLY_ENRICHED_SQL}) zones
LEFT JOIN ({COMPLAINTS_BOROUGH_HOURLY_SQL}) counts
    ON complaint_hour = pickup_hour AND upper(counts.borough) = upper(zones.borough)
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add time-of-day, weekday, holiday and event features to each zone-hour."""
    hourly_trips = (
        Views(spark, data_dir).hourly_trips().withColumnRenamed("pickup_hour", "hour")
    )
    return hourly_trips.select("hour", "zone_id", "trips").withColumns(
        calendar_columns("hour")
    )


CALENDAR_FEATURES_SQL = f"""
SELECT hour, zone_id, trips, hour(hour)::INT AS hour_of_day, (isodow(hour) - 1)::INT AS day_of_week,
       (dayname(hour) IN ('Saturday', 'Sunday') IS TRUE)::INT AS is_weekend,
       ({AT_NIGHT_SQL.format("hour")} IS TRUE)::INT AS is_night,
       hour::DATE AS date, month(hour)::INT AS month, day(hour)::INT AS day,
       (strftime(hour, '%u %H') BETWEEN '5 18' AND '6 03' IS TRUE)::INT AS is_friday_night,
       coalesce(holiday, '') AS holiday_name, (holiday IS NOT NULL)::INT AS is_holiday,
       (strftime(hour, '%m-%d %H') NOT BETWEEN '01-01 04' AND '12-31 17' IS TRUE)::INT AS is_nye,
       (strftime(hour, '%m-%d %H') BETWEEN '10-31 18' AND '11-01 03' IS TRUE)::INT AS is_halloween,
       (day(hour) IN (1, 2, 3, 15, 16, 17) IS TRUE)::INT AS is_payday_window
FROM (SELECT pickup_hour AS hour, zone_id, trips FROM ({TRIPS_HOURLY_SQL}))
LEFT JOIN (
    VALUES (DATE '2023-10-09', 'Columbus Day / Indigenous Peoples Day'), (DATE '2023-11-23', 'Thanksgiving Day'),
           (DATE '2023-12-25', 'Christmas Day')
) holidays(holiday_date, holiday) ON holiday_date = hour::DATE
"""

HOUR_CALENDAR_SQL = (
    f"SELECT DISTINCT * EXCLUDE (zone_id, trips) FROM ({CALENDAR_FEATURES_SQL})"
)


def dense_zone_hours(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Build a zero-filled hourly series per known zone over the window, with lags and a trailing 24-hour mean."""
    views = Views(spark, data_dir)
    return series.densify_zone_hours(views.hourly_trips(window), views.zones(), window)


DENSE_ZONE_HOURS_SQL = f"""
SELECT *, lag(trips, 1) OVER history AS trips_1h_ago, lag(trips, 24) OVER history AS trips_24h_ago,
       lag(trips, 168) OVER history AS trips_168h_ago,
       CASE WHEN hour >= TIMESTAMP '2023-10-02'
            THEN avg(trips) OVER (history ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS mean_trips_24h
FROM (
    SELECT pickup_hour AS hour, zone_id, coalesce(trips, 0) AS trips, coalesce(revenue, 0) AS revenue
    FROM (SELECT locationid AS zone_id, {WINDOW_HOURS_SQL} AS pickup_hour FROM zone_lookup)
    LEFT JOIN ({TRIPS_HOURLY_SQL}) USING (pickup_hour, zone_id)
)
WINDOW history AS (PARTITION BY zone_id ORDER BY hour)
"""


def earliest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's earliest complaints, numbered and paginated to simulate a fetch with a row limit."""
    complaints_df = (
        Views(spark, data_dir)
        .complaints()
        .select("source_period", "unique_key", "created_date")
    )
    return complaints.get_earliest_complaints(complaints_df).select(
        "source_period",
        "row_no",
        "page_offset",
        "unique_key",
        col("created_at").alias("created_date"),
    )


EARLIEST_COMPLAINTS_SQL = f"""
SELECT source_period, row_number() OVER (PARTITION BY source_period ORDER BY created_at, unique_key) AS row_no,
       (row_no - 1) // 50000 * 50000 AS page_offset, unique_key, created_at AS created_date
FROM (SELECT source_period, unique_key, {CREATED_AT_SQL} AS created_at FROM complaints)
WHERE created_at IS NOT NULL QUALIFY row_no <= 300000
"""
