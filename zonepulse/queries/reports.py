"""Dashboard reports on boroughs, zones, night flows and service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepulse.operators.marts import zone_hours
from zonepulse.queries.hourly import (
    AT_NIGHT_SQL,
    CREATED_AT_SQL,
    HOUR_CALENDAR_SQL,
    VALID_TRIPS_SQL,
    WALL_CLOCK_SQL,
    WEATHER_HOURLY_SQL,
    WINDOW_HOURS_SQL,
)
from zonepulse.queries.ingest import LATEST_VERSION_FIRST_SQL
from zonepulse.queries.marts import (
    BOROUGH_COMPLAINT_RATE_SQL,
    COMPLAINT_TOTALS_SQL,
    ZONE_HOURS_SQL,
)
from zonepulse.queries.views import Views
from zonepulse.reports import boroughs, flows, requests, zones
from zonepulse.settings import MART_WINDOW, DateWindow


def revenue_rollup(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Roll up monthly trips and revenue to zone, borough and city level, with the night revenue share."""
    return zones.roll_up_revenue(Views(spark, data_dir).zone_hours(window))


REVENUE_ROLLUP_SQL = f"""
SELECT *, revenue / sum(revenue) OVER (PARTITION BY pickup_month, level) AS city_revenue_share
FROM (
    SELECT pickup_month,
           CASE grouping(borough, zone_id) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'city' END AS level,
           borough, zone_id, sum(trips)::BIGINT AS trips, sum(revenue) AS revenue,
           sum(avg_trip_distance * trips) / sum(trips) AS avg_trip_distance,
           sum(if({AT_NIGHT_SQL.format("hour")}, revenue, 0)) / sum(revenue) AS night_revenue_share
    FROM (SELECT *, strftime(hour, '%Y-%m') AS pickup_month FROM ({ZONE_HOURS_SQL}))
    GROUP BY pickup_month, ROLLUP (borough, zone_id)
)
"""


def hour_of_week_profile(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Aggregate demand, revenue and complaint rate by borough, weekday and hour for a heat map."""
    return boroughs.build_hour_of_week_profile(
        Views(spark, data_dir).borough_hours(window), window
    )


HOUR_OF_WEEK_PROFILE_SQL = f"""
SELECT borough, (isodow(hour) - 1)::INT AS day_of_week, hour(hour)::INT AS hour_of_day, count(*) AS active_hours,
       calendar_hours, sum(borough_trips_total)::BIGINT AS trips, sum(borough_complaints_total)::BIGINT AS complaints,
       sum(revenue) AS revenue, trips / calendar_hours AS trips_per_hour,
       100 * complaints / trips AS complaints_per_100_trips
FROM ({BOROUGH_COMPLAINT_RATE_SQL})
JOIN (
    SELECT strftime(moment, '%u %H') AS week_hour, count(*) AS calendar_hours
    FROM (SELECT {WINDOW_HOURS_SQL} AS moment) GROUP BY ALL
) ON week_hour = strftime(hour, '%u %H')
GROUP BY borough, day_of_week, hour_of_day, calendar_hours
"""


def weather_impact(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Compare each borough's demand and complaints across rain, snow and dry weather, split by day and night."""
    views = Views(spark, data_dir)
    return boroughs.compute_weather_impact(
        views.borough_hours(window), views.hourly_weather()
    )


WEATHER_IMPACT_SQL = f"""
WITH means AS (
    SELECT borough, {AT_NIGHT_SQL.format("hour")}::INT AS is_night,
           CASE WHEN is_snow = 1 THEN 'snow' WHEN is_rain = 1 THEN 'rain'
                WHEN precip_mm + snow_mm IS NULL THEN 'unknown' ELSE 'dry' END AS weather,
           count(*) AS active_hours, avg(borough_trips_total) AS trips_per_hour,
           avg(borough_complaints_total) AS complaints_per_hour
    FROM ({BOROUGH_COMPLAINT_RATE_SQL}) LEFT JOIN ({WEATHER_HOURLY_SQL}) ON weather_hour = hour GROUP BY ALL
)
SELECT means.*, trips_per_hour / dry_demand AS demand_lift
FROM means
LEFT JOIN (SELECT borough, is_night, trips_per_hour AS dry_demand FROM means WHERE weather = 'dry')
    USING (borough, is_night)
"""


def event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uplift in trips and complaints on holidays, New Year's Eve, Halloween and paydays."""
    return boroughs.compute_event_uplift(Views(spark, data_dir).borough_hours())


EVENT_UPLIFT_SQL = f"""
WITH flagged AS (
    FROM ({BOROUGH_COMPLAINT_RATE_SQL})
    JOIN ({HOUR_CALENDAR_SQL}) USING (hour)
),
ordinary AS (
    SELECT borough, day_of_week, hour_of_day, avg(borough_trips_total) AS usual_trips,
           avg(borough_complaints_total) AS usual_complaints
    FROM flagged WHERE is_holiday + is_nye + is_halloween + is_payday_window = 0 GROUP BY ALL
)
SELECT borough, event_flag[4:] AS event_name, count(*) AS event_hours, sum(borough_trips_total)::BIGINT AS trips,
       sum(borough_complaints_total)::BIGINT AS complaints, sum(usual_trips) AS expected_trips,
       sum(usual_complaints) AS expected_complaints, trips / expected_trips AS trips_lift,
       complaints / nullif(expected_complaints, 0) AS complaints_lift
FROM (UNPIVOT flagged ON is_holiday, is_nye, is_halloween, is_payday_window INTO NAME event_flag VALUE is_set)
JOIN ordinary USING (borough, day_of_week, hour_of_day)
WHERE is_set = 1 GROUP BY borough, event_flag
"""


def demand_complaint_correlation(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Compute the lagged correlation of trips and complaints per borough, with and without weekly seasonality."""
    views = Views(spark, data_dir)
    return boroughs.compute_lagged_correlation(
        views.borough_hours(window), views.borough_complaints(window), window
    )


DEMAND_COMPLAINT_CORRELATION_SQL = f"""
WITH active AS ({BOROUGH_COMPLAINT_RATE_SQL}),
series AS (
    SELECT borough, hour, coalesce(borough_trips_total, 0) AS x, coalesce(reported, 0) AS y,
           x - avg(x) OVER same_time AS rest_x, y - avg(y) OVER same_time AS rest_y
    FROM (SELECT borough, {WINDOW_HOURS_SQL} AS hour FROM (SELECT DISTINCT borough FROM active))
    LEFT JOIN active USING (borough, hour)
    LEFT JOIN (SELECT * RENAME (borough_key AS borough) FROM ({COMPLAINT_TOTALS_SQL})) USING (borough, hour)
    WINDOW same_time AS (PARTITION BY borough, dayofweek(hour), hour(hour))
),
leading_side AS (SELECT borough, hour, x, rest_x, unnest(range(-24, 25))::INT AS lag_hours FROM series)
SELECT a.borough, lag_hours, count(*) AS pairs,
       if(min(a.x) < max(a.x) AND min(y) < max(y), corr(a.x, y), NULL) AS correlation,
       if(min(a.rest_x) < max(a.rest_x) AND min(rest_y) < max(rest_y), corr(a.rest_x, rest_y), NULL)
           AS residual_correlation
FROM leading_side a JOIN series b ON a.borough = b.borough AND b.hour = a.hour + to_hours(lag_hours) GROUP BY ALL
"""


def zone_profile_groups(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Cluster zones by daily demand profile to distinguish nightlife zones from commuter zones."""
    return zones.cluster_zone_profiles(
        zone_hours(Views(spark, data_dir).hourly_trips(window), window)
    )


def night_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate night trips, revenue and median duration by pickup and drop-off zone."""
    return flows.aggregate_night_flows(Views(spark, data_dir).trips())


NIGHT_FLOWS_SQL = f"""
SELECT pulocationid, dolocationid, count(*) AS trips, sum(total_amount) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS origin_share,
       median((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7)
           FILTER (tpep_dropoff_datetime > tpep_pickup_datetime) AS median_minutes
FROM ({VALID_TRIPS_SQL})
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND {AT_NIGHT_SQL.format("tpep_pickup_datetime")}
GROUP BY pulocationid, dolocationid
"""


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by where cabs end up in a random walk over the night trip flows."""
    return flows.compute_flow_rank(Views(spark, data_dir).trips())


def top_night_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three night complaint types per ZIP code by distinct request count."""
    return requests.get_top_night_types(Views(spark, data_dir).complaints())


TOP_NIGHT_COMPLAINT_TYPES_SQL = f"""
SELECT incident_zip, row_number() OVER (PARTITION BY incident_zip ORDER BY requests DESC, kind)::INT AS type_rank,
       kind AS complaint_type, requests, requests / sum(requests) OVER (PARTITION BY incident_zip) AS zip_share
FROM (
    SELECT incident_zip, trim(upper(complaint_type), ' ') AS kind, count(DISTINCT unique_key) AS requests
    FROM complaints
    WHERE incident_zip IS NOT NULL AND complaint_type IS NOT NULL AND {AT_NIGHT_SQL.format(CREATED_AT_SQL)}
    GROUP BY ALL
) QUALIFY type_rank <= 3
"""


def complaint_closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to close per agency, split by whether the complaint was created at night."""
    return requests.summarize_closing_times(Views(spark, data_dir).complaints())


COMPLAINT_CLOSING_TIMES_SQL = f"""
SELECT agency, {AT_NIGHT_SQL.format("created_at")}::INT AS is_night, count(*) AS requests,
       count(*) FILTER (closed_date IS NULL) AS still_open,
       count(closed_date) FILTER (coalesce(hours_open < 0, true)) AS bad_closings,
       quantile_cont(hours_open, 0.5) FILTER (hours_open >= 0) AS median_hours,
       quantile_cont(hours_open, 0.9) FILTER (hours_open >= 0) AS p90_hours
FROM (
    SELECT *, {CREATED_AT_SQL} AS created_at,
           (epoch_us({WALL_CLOCK_SQL.format("closed_date")}) - epoch_us(created_at)) / 3.6e9 AS hours_open
    FROM complaints QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY {LATEST_VERSION_FIRST_SQL}) = 1
) WHERE created_at IS NOT NULL GROUP BY ALL
"""


def complaint_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots as connected components of adjacent grid cells with high complaint counts."""
    return requests.find_hotspots(Views(spark, data_dir).complaints())


LOCATED_COMPLAINTS_SQL = r"""
FROM (
    SELECT *, try_cast(latitude AS DECIMAL(34, 30)) AS north, try_cast(longitude AS DECIMAL(34, 30)) AS east
    FROM complaints WHERE regexp_full_match(latitude, '-?\d+(\.\d+)?') AND regexp_full_match(longitude, '-?\d+(\.\d+)?')
) WHERE abs(north) <= 90 AND abs(east) <= 180 AND (north <> 0 OR east <> 0)
"""

COMPLAINT_HOTSPOTS_SQL = f"""
WITH RECURSIVE dense AS (
    SELECT floor(north * 1000)::INT AS cell_y, floor(east * 1000)::INT AS cell_x, count(DISTINCT unique_key) AS requests
    FROM ({LOCATED_COMPLAINTS_SQL}) GROUP BY cell_y, cell_x
    QUALIFY requests * count(*) OVER () >= 2 * sum(requests) OVER ()
),
reaches AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM dense
    UNION
    SELECT reaches.cell_y, reaches.cell_x, dense.cell_y, dense.cell_x
    FROM reaches JOIN dense ON dense.cell_y BETWEEN y - 1 AND y + 1 AND dense.cell_x BETWEEN x - 1 AND x + 1
)
SELECT cell_y, cell_x, requests, root[1] AS hotspot_y, root[2] AS hotspot_x,
       count(*) OVER (PARTITION BY root) AS hotspot_cells,
       sum(requests) OVER (PARTITION BY root)::BIGINT AS hotspot_requests
FROM dense JOIN (SELECT cell_y, cell_x, min([y, x]) AS root FROM reaches GROUP BY ALL) USING (cell_y, cell_x)
"""
