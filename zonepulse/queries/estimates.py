"""Approximate queries with stated error bounds, for datasets too large for exact computation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepulse.queries.views import Views
from zonepulse.reports import estimates
from zonepulse.settings import MART_WINDOW, DateWindow


def approx_rate_quantiles(
    spark: SparkSession, data_dir: str, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Estimate the complaint rate's median, risk threshold and cap, citywide and per borough."""
    return estimates.estimate_rate_quantiles(
        Views(spark, data_dir).rated_zone_hours(window)
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip amount and distance quantiles per zone."""
    return estimates.estimate_trip_quantiles(Views(spark, data_dir).trips())


def approx_distinct_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct request and address counts for each borough by day, by month and overall."""
    return estimates.estimate_distinct_complaints(Views(spark, data_dir).complaints())


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter addresses whose frequent complaints skew a whole borough's safety score."""
    return estimates.estimate_frequent_addresses(Views(spark, data_dir).complaints())
