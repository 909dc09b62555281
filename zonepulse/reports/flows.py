"""Origin-destination flow reports for nighttime taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, posexplode, when

from zonepulse.functions.calendar_flags import is_nighttime
from zonepulse.functions.clock import seconds_between
from zonepulse.functions.columns import sum_where
from zonepulse.operators.graphs import compute_pagerank
from zonepulse.operators.ordering import compute_exact_quantiles
from zonepulse.operators.trips import PICKUP_TIME, valid_trips
from zonepulse.runtime import checkpoint

ROUTE_KEYS = ("pulocationid", "dolocationid")


def filter_night_trips(trips: DataFrame) -> DataFrame:
    """Return valid trips that started at night and have non-null pickup and dropoff zones."""
    return valid_trips(trips).filter(
        is_nighttime(PICKUP_TIME)
        & isnotnull("pulocationid")
        & isnotnull("dolocationid")
    )


def _with_origin_share(routes: DataFrame) -> DataFrame:
    return routes.withColumn(
        "origin_share",
        col("trips") / F.sum("trips").over(Window.partitionBy("pulocationid")),
    )


def aggregate_night_flows(trips: DataFrame) -> DataFrame:
    """Compute nighttime trip count, revenue and exact median duration per route, even for heavily skewed routes."""
    pickup_time = col(PICKUP_TIME)
    dropoff_time = col("tpep_dropoff_datetime")
    routes_df = compute_exact_quantiles(
        filter_night_trips(trips).withColumn(
            "minutes",
            when(
                dropoff_time > pickup_time,
                seconds_between(pickup_time, dropoff_time) / 60,
            ),
        ),
        groups=ROUTE_KEYS,
        value="minutes",
        quantiles={"median_minutes": 0.5},
        totals={"trips": count("*"), "revenue": F.sum("total_amount")},
    )
    return _with_origin_share(routes_df).select(
        *ROUTE_KEYS, "trips", "revenue", "origin_share", "median_minutes"
    )


def compute_flow_rank(trips: DataFrame, damping_factor: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank over night routes: its long-run share of visits by a taxi taking consecutive fares."""
    routes_df = checkpoint(
        _with_origin_share(
            filter_night_trips(trips)
            .groupBy(*ROUTE_KEYS)
            .agg(count("*").alias("trips"))
        )
    )
    pagerank_df = compute_pagerank(
        routes_df.select(*ROUTE_KEYS, "origin_share").toDF(
            "origin", "target", "chance"
        ),
        damping_factor,
    )
    is_origin = col("end_no") == 0
    return (
        routes_df.select(
            "trips", posexplode(array(*ROUTE_KEYS)).alias("end_no", "zone_id")
        )
        .groupBy("zone_id")
        .agg(
            sum_where(is_origin, "trips").alias("trips_out"),
            sum_where(~is_origin, "trips").alias("trips_in"),
        )
        .join(
            pagerank_df.select(
                col("node").alias("zone_id"), col("share").alias("flow_share")
            ),
            "zone_id",
        )
    )
