"""Audit queries that reconcile the marts with the source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepulse.queries.hourly import (
    CREATED_AT_SQL,
    IN_WINDOW_SQL,
    NUMBER_SQL,
    WEATHER_HOURLY_SQL,
    WINDOW_HOURS_SQL,
)
from zonepulse.queries.ingest import REQUEST_COLUMNS_SQL
from zonepulse.queries.marts import COMPLAINT_TOTALS_SQL, ZONE_HOURS_SQL
from zonepulse.queries.views import Views
from zonepulse.reports import audits
from zonepulse.settings import MART_WINDOW, DateWindow


def trip_reconciliation(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Report the rows and amounts that the main mart included, dropped or double-counted, per monthly trip file."""
    views = Views(spark, data_dir)
    return audits.reconcile_trips(views.trips(), views.zones(), window)


TRIP_RECONCILIATION_SQL = f"""
SELECT source_month,
       CASE WHEN coalesce({NUMBER_SQL.format("trip_distance")}, 0) <= 0 THEN 'bad_distance'
            WHEN coalesce({NUMBER_SQL.format("total_amount")}, 0) <= 0 THEN 'bad_amount'
            WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup_time'
            WHEN NOT {IN_WINDOW_SQL.format("tpep_pickup_datetime")} THEN 'outside_window'
            WHEN borough IS NULL THEN 'counted_without_borough' ELSE 'counted' END AS outcome,
       count(*) AS row_count, count(*) - count(DISTINCT trip) AS repeated_rows,
       coalesce(sum({NUMBER_SQL.format("total_amount")}), 0) AS amount
FROM taxi_trips trip LEFT JOIN zone_lookup ON locationid = pulocationid GROUP BY ALL
"""


def complaint_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much overlapping fetch periods and duplicate rows inflate the daily complaint counts."""
    return audits.audit_complaint_overlap(Views(spark, data_dir).complaints())


COMPLAINT_OVERLAP_AUDIT_SQL = f"""
SELECT created_day, sum(copies)::BIGINT AS landed_rows, count(*) AS distinct_keys,
       count(*) FILTER (periods > 1) AS keys_in_several_periods, count(*) FILTER (contents > 1) AS keys_changed,
       landed_rows / distinct_keys AS inflation
FROM (
    SELECT {CREATED_AT_SQL}::DATE AS created_day, unique_key, count(*) AS copies,
           count(DISTINCT source_period) AS periods, count(DISTINCT [{REQUEST_COLUMNS_SQL}]) AS contents
    FROM complaints GROUP BY ALL
) GROUP BY created_day
"""


def gold_coverage_audit(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Report the missing and unmatched data masked by the mart's zero defaults, per hour."""
    views = Views(spark, data_dir)
    hourly_inputs = (
        views.zone_hours(window),
        views.borough_complaints(window),
        views.hourly_weather(),
    )
    return audits.audit_mart_coverage(*hourly_inputs, window)


GOLD_COVERAGE_AUDIT_SQL = f"""
WITH mart AS ({ZONE_HOURS_SQL}),
trip_side AS (
    SELECT hour, count(*) AS gold_rows, sum(trips) AS trips,
           sum(trips) FILTER (borough IS NULL) AS trips_without_borough
    FROM mart GROUP BY hour
),
complaint_side AS (
    SELECT hour, sum(reported) AS complaints, sum(reported) FILTER (is_active IS NULL) AS unmatched_complaints
    FROM ({COMPLAINT_TOTALS_SQL})
    LEFT JOIN (SELECT DISTINCT hour, upper(borough) AS borough_key, true AS is_active FROM mart)
        USING (hour, borough_key)
    GROUP BY hour
)
SELECT hour, coalesce(COLUMNS('gold_rows|trips|complaints'), 0)::BIGINT,
       CASE WHEN readings IS NULL THEN 'missing' WHEN temp_c + precip_mm + snow_mm IS NULL THEN 'partial'
            ELSE 'complete' END AS weather_state
FROM (SELECT {WINDOW_HOURS_SQL} AS hour)
LEFT JOIN trip_side USING (hour) LEFT JOIN complaint_side USING (hour)
LEFT JOIN ({WEATHER_HOURLY_SQL}) ON weather_hour = hour
"""


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue net of refunds per day and zone. The marts drop refunds but still count the refunded trips."""
    return audits.compute_net_revenue(Views(spark, data_dir).trips())


MATCH_REFUNDS_SQL = f"""
WITH numbered AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_day, pulocationid AS zone_id, total_amount,
           (tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
            abs(total_amount)) AS trip,
           row_number() OVER (PARTITION BY trip, total_amount > 0) AS nth
    FROM taxi_trips
    WHERE total_amount < 0 OR ({NUMBER_SQL.format("trip_distance")} > 0 AND {NUMBER_SQL.format("total_amount")} > 0)
),
marked AS (SELECT *, total_amount > 0 AS charge, count(*) OVER (PARTITION BY trip, nth) = 2 AS paired FROM numbered)
SELECT pickup_day, zone_id, count(*) FILTER (charge) AS trips, sum(if(charge, total_amount, 0)) AS revenue,
       count(*) FILTER (charge AND paired) AS refunded_trips,
       sum(if(charge AND paired, total_amount, 0)) AS refunded_revenue,
       sum(if(charge AND NOT paired, total_amount, 0)) AS net_revenue,
       count(*) FILTER (NOT charge AND NOT paired) AS unmatched_refunds,
       sum(if(NOT charge AND NOT paired, total_amount, 0)) AS unmatched_amount
FROM marked GROUP BY ALL
"""
