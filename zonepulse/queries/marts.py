"""Queries that build, refresh, export and validate the two zone-hour marts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonepulse.operators.marts import MART_COLUMNS, MART_KEYS
from zonepulse.operators.trips import source_months
from zonepulse.plans import marts, quality, trip_months
from zonepulse.plans.chain import ScheduledRun
from zonepulse.queries.hourly import (
    IN_WINDOW_SQL,
    READABLE_COMPLAINTS_SQL,
    TRIPS_HOURLY_ENRICHED_SQL,
    TRIPS_HOURLY_SQL,
    VALID_TRIPS_SQL,
    WEATHER_HOURLY_SQL,
)
from zonepulse.queries.ingest import (
    INGEST_COMPLAINT_PAGES_SQL,
    INGEST_WEATHER_PAYLOADS_SQL,
)
from zonepulse.queries.views import Views
from zonepulse.settings import MART_WINDOW, DateWindow
from zonepulse.sources.csv_files import export_csv, read_csv
from zonepulse.sources.feeds import Feeds
from zonepulse.sources.warehouse import Warehouse

PREVIEW_ROWS = 10_000

ZONE_HOURS_SQL = f"""
SELECT * RENAME (pickup_hour AS hour) FROM ({TRIPS_HOURLY_ENRICHED_SQL}) WHERE {IN_WINDOW_SQL.format("pickup_hour")}
"""

COMPLAINT_TOTALS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, created_date) AS hour, upper(borough) AS borough_key, count(*) AS reported
FROM ({READABLE_COMPLAINTS_SQL}) GROUP BY ALL
"""

MODELLING_MART_SQL = f"""
SELECT *, 100::DOUBLE * borough_complaints_total / nullif(borough_trips_total, 0) AS complaints_per_100_trips,
       lag(trips) OVER zone_rows AS lag1_trips,
       lag(borough_complaints_total) OVER borough_rows AS lag1_borough_complaints_total
FROM (
    SELECT * EXCLUDE (borough_key, reported), coalesce(reported, 0) AS borough_complaints_total,
           sum(trips * (borough IS NOT NULL)::INT) OVER (PARTITION BY hour, borough_key)::BIGINT AS borough_trips_total
    FROM (SELECT *, upper(borough) AS borough_key FROM ({ZONE_HOURS_SQL}))
    LEFT JOIN ({COMPLAINT_TOTALS_SQL}) USING (hour, borough_key)
)
WINDOW zone_rows AS (PARTITION BY zone_id ORDER BY hour),
       borough_rows AS (PARTITION BY borough ORDER BY hour, zone_id NULLS LAST)
"""


def gold_features(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Build the silver layer, the main mart and its CSV export, and return the stored mart."""
    return marts.build_marts(Feeds(spark, data_dir), Warehouse.scratch(spark), window)


GOLD_FEATURES_SQL = f"""
SELECT {", ".join(MART_COLUMNS)}
FROM (
    SELECT mart.*, coalesce(COLUMNS(['temp_c', 'precip_mm', 'snow_mm', 'is_rain', 'is_snow']), 0)
    FROM ({MODELLING_MART_SQL}) mart LEFT JOIN ({WEATHER_HOURLY_SQL}) ON weather_hour = hour
)
"""


def export_gold_csv(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Export the main mart as CSV and read it back as a dashboard would."""
    mart = Views(spark, data_dir).main_mart(window)
    path = Warehouse.scratch(spark).export_folder(marts.GOLD_EXPORT)
    export_csv(mart, path)
    return read_csv(spark, path, mart.schema)


EXPORT_GOLD_CSV_SQL = f"""
SELECT * REPLACE (
    nullif(borough, '') AS borough, nullif(zone_name, '') AS zone_name, nullif(service_zone, '') AS service_zone
) FROM ({GOLD_FEATURES_SQL})
"""


def gold_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic mart, with one citywide complaint metric per hour, and return the stored rows."""
    return marts.build_basic_marts(Feeds(spark, data_dir), Warehouse.scratch(spark))


GOLD_BASIC_SQL = f"""
SELECT * EXCLUDE (kinds), coalesce(kinds, 0) AS complaints_total
FROM (SELECT * RENAME (pickup_hour AS hour) FROM ({TRIPS_HOURLY_SQL}))
LEFT JOIN (
    SELECT time_bucket(INTERVAL 1 HOUR, created_date) AS hour,
           count(DISTINCT [borough, incident_zip, complaint_type]) AS kinds
    FROM ({READABLE_COMPLAINTS_SQL}) GROUP BY ALL
) USING (hour)
"""


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the basic mart in key order, as deterministic input for a smoke test."""
    return Views(spark, data_dir).basic_mart().orderBy(*MART_KEYS).limit(PREVIEW_ROWS)


GOLD_PREVIEW_SQL = f"SELECT * FROM ({GOLD_BASIC_SQL}) ORDER BY hour NULLS FIRST, zone_id NULLS FIRST LIMIT 10000"


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the basic mart and return its data quality report, even if the quality gate fails."""
    table = Warehouse.scratch(spark).gold_basic
    table.replace(Views(spark, data_dir).basic_mart())
    try:
        return quality.run_quality_gate(table)
    except quality.QualityGateError as exc:
        return exc.report


QUALITY_GATE_SQL = f"""
WITH mart AS ({GOLD_BASIC_SQL}),
checks(check_name, column_name, checked_rows, violations, minimum) AS (
    SELECT 'non_negative', 'trips', count(*), count(*) FILTER (trips < 0), min(trips)::DOUBLE FROM mart
    UNION ALL SELECT 'non_negative', 'revenue', count(*), count(*) FILTER (revenue < 0), min(revenue) FROM mart
    UNION ALL SELECT 'non_negative', 'complaints_total', count(*), count(*) FILTER (complaints_total < 0),
                     min(complaints_total) FROM mart
    UNION ALL SELECT 'not_null', 'hour', count(*), count(*) - count(hour), NULL FROM mart
    UNION ALL SELECT 'not_null', 'zone_id', count(*), count(*) - count(zone_id), NULL FROM mart
)
SELECT *, violations = 0 AND (check_name = 'not_null' OR minimum IS NOT NULL) AS passed,
       bool_and(passed) OVER () AS gate_passed
FROM checks
"""


def publish_checked_gold(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Publish the main mart's valid rows, quarantine the invalid ones, and return daily totals for both."""
    warehouse = Warehouse.scratch(spark)
    quality.validate_and_publish(
        warehouse.gold.replace(Views(spark, data_dir).main_mart(window)), warehouse
    )
    return quality.summarize_publication(warehouse)


PUBLISH_CHECKED_GOLD_SQL = f"""
SELECT hour::DATE AS gold_day, count(*) FILTER (passes) AS published_rows,
       count(*) FILTER (NOT passes) AS quarantined_rows,
       coalesce(sum(trips) FILTER (passes), 0)::BIGINT AS published_trips,
       coalesce(sum(trips) FILTER (NOT passes), 0)::BIGINT AS quarantined_trips,
       coalesce(sum(revenue) FILTER (passes), 0) AS published_revenue
FROM (
    SELECT *, zone_id IS NOT NULL AND least(trips, revenue, borough_complaints_total) >= 0 AS passes
    FROM ({MODELLING_MART_SQL})
) GROUP BY gold_day
"""


def merge_trip_months(
    spark: SparkSession, data_dir: str, resent: Sequence[str] = ("2023-11",)
) -> DataFrame:
    """Incrementally merge monthly trip files into the hourly table; replaying the ``resent`` months is idempotent."""
    trips = Feeds(spark, data_dir).trips()
    warehouse = Warehouse.scratch(spark)
    for month in (*source_months(trips), *resent):
        trip_months.merge_trip_months(trips, warehouse, [month])
    return warehouse.merged_trips_hourly.read()


MERGE_TRIP_MONTHS_SQL = f"""
SELECT hourly.*, origins.* EXCLUDE (hour, zone)
FROM ({TRIPS_HOURLY_SQL}) hourly
JOIN (
    SELECT time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) AS hour, pulocationid AS zone,
           min(source_month) AS first_source_month, max(source_month) AS last_source_month,
           count(DISTINCT source_month)::INT AS source_months
    FROM ({VALID_TRIPS_SQL}) GROUP BY ALL
) origins ON hour IS NOT DISTINCT FROM pickup_hour AND zone IS NOT DISTINCT FROM zone_id
"""


@dataclass(frozen=True)
class FeedsAsOf(Feeds):
    """A point-in-time view of the feeds that excludes trip files after ``last_month``."""

    last_month: str

    def trips(self) -> DataFrame:
        return super().trips().filter(col("source_month") <= self.last_month)


def refresh_gold(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Build the mart as of the window's last month, then return the rows upserted for late-arriving trips."""
    warehouse = Warehouse.scratch(spark)
    marts.build_marts(FeedsAsOf(spark, data_dir, window.months[-1]), warehouse, window)
    return marts.refresh_gold(Feeds(spark, data_dir).trips(), warehouse)


REFRESH_GOLD_SQL = f"""
WITH early_trips AS (SELECT * FROM taxi_trips WHERE source_month <= '2023-12'),
earlier AS (WITH taxi_trips AS (FROM early_trips) {MODELLING_MART_SQL})
SELECT later.*, CASE WHEN earlier.trips IS NULL THEN 'insert' ELSE 'update' END AS change_kind
FROM ({GOLD_FEATURES_SQL}) later
LEFT JOIN earlier ON earlier.hour = later.hour AND earlier.zone_id IS NOT DISTINCT FROM later.zone_id
WHERE [later.trips, later.borough_trips_total, later.lag1_trips, later.lag1_borough_complaints_total] IS DISTINCT FROM
      [earlier.trips, earlier.borough_trips_total, earlier.lag1_trips, earlier.lag1_borough_complaints_total]
"""


def raw_to_gold(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Run the pipeline from ingestion through silver, resume it through gold, and return the main mart."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ScheduledRun(feeds, warehouse, "raw_to_gold", window).run(through="silver")
    ScheduledRun(feeds, warehouse, "raw_to_gold", window).run(through="gold")
    return warehouse.gold.read()


RAW_TO_GOLD_SQL = f"""
WITH landed_trips AS (SELECT * FROM taxi_trips WHERE source_month IN ('2023-10', '2023-11', '2023-12'))
FROM (
    WITH taxi_trips AS (FROM landed_trips), complaints AS ({INGEST_COMPLAINT_PAGES_SQL}),
         weather_readings AS ({INGEST_WEATHER_PAYLOADS_SQL})
    {GOLD_FEATURES_SQL}
)
"""


def borough_complaint_rate(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Return trips, complaints and complaint rate per borough-hour, with a complaint lag free of same-hour leakage."""
    return Views(spark, data_dir).borough_hours(window)


BOROUGH_COMPLAINT_RATE_SQL = f"""
SELECT *, lag(hour) OVER history AS previous_hour, lag(borough_complaints_total) OVER history AS previous_complaints
FROM (
    SELECT hour, upper(borough) AS borough, count(*) AS active_zones, sum(revenue) AS revenue,
           borough_trips_total, borough_complaints_total, complaints_per_100_trips
    FROM ({MODELLING_MART_SQL}) WHERE borough IS NOT NULL GROUP BY ALL
)
WINDOW history AS (PARTITION BY borough ORDER BY hour)
"""
