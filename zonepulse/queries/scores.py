"""Model-free demand and safety scores, and the queries derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepulse.operators import scoring
from zonepulse.operators.marts import MART_KEYS, with_zone_lag
from zonepulse.plans.trip_details import build_trip_details
from zonepulse.queries.hourly import (
    AT_NIGHT_SQL,
    IN_WINDOW_SQL,
    VALID_TRIPS_SQL,
    WEATHER_HOURLY_SQL,
)
from zonepulse.queries.marts import MODELLING_MART_SQL
from zonepulse.queries.views import Views
from zonepulse.reports import zones
from zonepulse.settings import MART_WINDOW, DateWindow
from zonepulse.sources.warehouse import Warehouse

# SQL for a column's percentile rank within its borough and hour of day, with tied ranks averaged.
PEER_RANK_SQL = """CASE WHEN borough IS NOT NULL THEN
    (rank() OVER (PARTITION BY borough, hour_of_day ORDER BY {0})
     + (count(*) OVER (PARTITION BY borough, hour_of_day, {0}) - 1) / 2)
    / count(*) OVER (PARTITION BY borough, hour_of_day) END"""


def _with_safety(views: Views, window: DateWindow, *columns: str) -> DataFrame:
    scoring_df = views.scoring_rows(window, "revenue", *columns)
    return scoring.with_safety_score(scoring_df, scoring.RateLimits.of(scoring_df))


def rate_quantiles(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Compute the exact complaint rate cap, median and risk threshold used for scoring."""
    return scoring.compute_rate_quantiles(
        Views(spark, data_dir).rated_zone_hours(window)
    )


RATE_QUANTILES_SQL = f"""
WITH rates AS (SELECT complaints_per_100_trips AS rate FROM ({MODELLING_MART_SQL})),
neighbours AS (
    SELECT percent, (percent * (len(sorted) - 1) % 100) / 100 AS fraction,
           sorted[percent * (len(sorted) - 1) // 100 + 1] AS low,
           sorted[(percent * (len(sorted) - 1) + 99) // 100 + 1] AS high
    FROM (SELECT list(rate ORDER BY rate) AS sorted, unnest([50, 66, 99]) AS percent FROM rates WHERE rate IS NOT NULL)
),
top AS (SELECT low + fraction * (high - low) AS cap FROM neighbours WHERE percent = 99),
capped AS (
    SELECT percent, least(low, (FROM top)) + fraction * (least(high, (FROM top)) - least(low, (FROM top))) AS quantile
    FROM neighbours
)
SELECT count(rate) AS rated_rows, count(*) - count(rate) AS missing_rows,
       count(*) FILTER (rate > (FROM top)) AS capped_rows, (FROM top) AS cap,
       (SELECT quantile FROM capped WHERE percent = 50) AS median_rate,
       (SELECT quantile FROM capped WHERE percent = 66) AS risk_threshold
FROM rates
"""


def safety_score(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Compute each zone-hour's safety score from its complaint rate rank, and its risk-adjusted revenue."""
    scored_df = _with_safety(Views(spark, data_dir), window)
    return scored_df.select(
        *MART_KEYS,
        *scoring.PEER_GROUP_KEYS,
        "revenue",
        scoring.RATE_COLUMN,
        "filled_rate",
        "safety_score",
        "risk_adjusted_revenue",
    )


SAFETY_SCORE_SQL = f"""
WITH limits AS ({RATE_QUANTILES_SQL})
SELECT *, 1 - {PEER_RANK_SQL.format("filled_rate")} AS safety_score,
       greatest(revenue, 0) * safety_score AS risk_adjusted_revenue
FROM (
    SELECT hour, zone_id, borough, hour(hour)::INT AS hour_of_day, revenue, complaints_per_100_trips,
           CASE WHEN complaints_per_100_trips IS NULL THEN (SELECT median_rate FROM limits)
                ELSE least(complaints_per_100_trips, (SELECT cap FROM limits)) END AS filled_rate
    FROM ({MODELLING_MART_SQL})
)
"""


def demand_score(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Compute the percentile rank of each zone-hour's last-value forecast within its borough and hour of day."""
    forecast_df = scoring.with_last_value_forecast(
        with_zone_lag(Views(spark, data_dir).zone_hours(window))
    )
    return scoring.with_demand_score(forecast_df).select(
        *MART_KEYS, *scoring.PEER_GROUP_KEYS, "pred_trips", "demand_score"
    )


DEMAND_SCORE_SQL = f"""
SELECT *, {PEER_RANK_SQL.format("pred_trips")} AS demand_score
FROM (
    SELECT hour, zone_id, borough, hour(hour)::INT AS hour_of_day, coalesce(lag1_trips, 0)::DOUBLE AS pred_trips
    FROM ({MODELLING_MART_SQL})
)
"""


def zone_cluster(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Label each zone-hour as high or low demand and high or low risk."""
    scoring_df = Views(spark, data_dir).scoring_rows(window, "trips")
    limits = scoring.RateLimits.of(scoring_df)
    ranked_df = scoring.with_demand_score(
        scoring.with_last_value_forecast(with_zone_lag(scoring_df))
    )
    labelled_df = scoring.with_zone_cluster(
        scoring.with_filled_rate(ranked_df, limits), limits
    )
    return labelled_df.select(
        *MART_KEYS, "borough", "demand_score", "filled_rate", "zone_cluster"
    )


ZONE_CLUSTER_SQL = f"""
SELECT demand.hour, demand.zone_id, demand.borough, demand_score, filled_rate,
       format('{{}} Demand, {{}} Risk', if(demand_score >= 0.66, 'High', 'Low'),
              if(filled_rate >= (SELECT risk_threshold FROM ({RATE_QUANTILES_SQL})), 'High', 'Low')) AS zone_cluster
FROM ({DEMAND_SCORE_SQL}) demand
JOIN ({SAFETY_SCORE_SQL}) safety ON safety.hour = demand.hour AND safety.zone_id IS NOT DISTINCT FROM demand.zone_id
"""


def zone_cluster_mix(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Summarize the frequency and consecutive-hour runs of each cluster label per zone."""
    return zones.compute_label_distribution(zone_cluster(spark, data_dir, window))


ZONE_CLUSTER_MIX_SQL = f"""
WITH labelled AS (
    SELECT *, (lag(zone_cluster) OVER history = zone_cluster
               AND lag(hour) OVER history = hour - INTERVAL 1 HOUR) AS goes_on
    FROM ({ZONE_CLUSTER_SQL}) WHERE zone_id IS NOT NULL WINDOW history AS (PARTITION BY zone_id ORDER BY hour)
),
spells AS (
    SELECT zone_id, zone_cluster, began, count(*) AS length, count(*) FILTER {AT_NIGHT_SQL.format("hour")} AS nights
    FROM (SELECT *, max(if(goes_on, NULL, hour)) OVER (PARTITION BY zone_id ORDER BY hour) AS began FROM labelled)
    GROUP BY ALL
)
SELECT zone_id, zone_cluster, sum(length)::BIGINT AS labelled_hours,
       sum(length) / sum(sum(length)) OVER (PARTITION BY zone_id) AS hour_share, sum(nights)::BIGINT AS night_hours,
       count(*) AS spells, max(length) AS longest_spell, first(began ORDER BY length DESC, began) AS longest_spell_start
FROM spells GROUP BY zone_id, zone_cluster
"""


def top_night_zones(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Return the top five zones per borough by nighttime risk-adjusted revenue."""
    return zones.get_top_night_zones(
        _with_safety(Views(spark, data_dir), window, "zone_name", "trips")
    )


TOP_NIGHT_ZONES_SQL = f"""
SELECT borough, (row_number() OVER best_first)::INT AS zone_rank, * EXCLUDE (borough)
FROM (
    SELECT borough, zone_id, zone_name, count(*) AS night_hours, sum(trips)::BIGINT AS trips, sum(revenue) AS revenue,
           sum(risk_adjusted_revenue) AS risk_adjusted_revenue, avg(safety_score) AS mean_safety
    FROM ({SAFETY_SCORE_SQL})
    JOIN (SELECT hour, zone_id, zone_name, trips FROM ({MODELLING_MART_SQL})) USING (hour, zone_id)
    WHERE borough IS NOT NULL AND {AT_NIGHT_SQL.format("hour")} GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY borough ORDER BY round(risk_adjusted_revenue, 2) DESC, zone_id)
QUALIFY zone_rank <= 5
"""


def enrich_trips(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Write and return the window's valid trips, enriched with boroughs, latest temperature and safety score."""
    views = Views(spark, data_dir)
    scored_df = _with_safety(views, window)
    warehouse = Warehouse.scratch(spark)
    return build_trip_details(
        views.trips(),
        views.zones(),
        views.hourly_weather(),
        scored_df,
        warehouse,
        window,
    )


ENRICH_TRIPS_SQL = f"""
SELECT tpep_pickup_datetime, pulocationid, dolocationid, total_amount, origin.borough AS pickup_borough,
       destination.borough AS dropoff_borough,
       CASE WHEN tpep_pickup_datetime <= weather_hour + INTERVAL 3 HOUR THEN temp_c END AS temp_c,
       safety_score, total_amount * safety_score AS risk_adjusted_amount
FROM ({VALID_TRIPS_SQL})
ASOF LEFT JOIN (FROM ({WEATHER_HOURLY_SQL}) WHERE temp_c IS NOT NULL) ON tpep_pickup_datetime >= weather_hour
LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup destination ON destination.locationid = dolocationid
LEFT JOIN ({SAFETY_SCORE_SQL}) ON hour = time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) AND zone_id = pulocationid
WHERE {IN_WINDOW_SQL.format("tpep_pickup_datetime")}
"""
