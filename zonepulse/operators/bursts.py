"""Sessionize complaints by address into runs with at most one hour between consecutive complaints.

A session window would sort all rows for an address in one task, and the data is heavily skewed
towards a few addresses. Complaints in the same clock hour always belong to the same run, so they
are pre-aggregated to one span per hour and only those spans are sorted per address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lead,
    sequence,
    transform,
    when,
)

from zonepulse.functions.clock import truncate_to_hour, hour_number, hour_start, hours
from zonepulse.functions.columns import flag
from zonepulse.functions.coordinates import is_valid_location
from zonepulse.functions.measures import zero_if_null
from zonepulse.operators.complaints import filter_dated_complaints

ADDRESS = ("latitude", "longitude")
SPAN = ("burst_start", "burst_end")
MIN_BURST_REQUESTS = 3
MAX_BROADCAST_HOURS = 250_000


def select_address_events(complaints: DataFrame) -> DataFrame:
    """Select the address, creation time and key of complaints with valid coordinates and a valid timestamp."""
    return filter_dated_complaints(
        complaints.filter(is_valid_location(*ADDRESS))
    ).select(*ADDRESS, "created_at", "unique_key")


def aggregate_hourly_keys(events: DataFrame) -> DataFrame:
    """Deduplicate keys per address and clock hour, keeping each key's first and last event time."""
    return events.groupBy(
        *ADDRESS, truncate_to_hour("created_at").alias("hour"), "unique_key"
    ).agg(
        F.min("created_at").alias("burst_start"), F.max("created_at").alias("burst_end")
    )


def aggregate_hourly_spans(keys: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_hourly_keys`` to a time span and request count per address and clock hour."""
    return (
        keys.groupBy(*ADDRESS, "hour")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            count("unique_key").alias("requests"),
        )
        .drop("hour")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans for the same address that overlap or are at most one hour apart.

    ``requests`` is preserved for unmerged spans and set to null for merged ones. Each run is derived
    from its last span, so tasks need no aggregation memory in addition to the sort.
    """
    address_window = Window.partitionBy(*ADDRESS).orderBy(*SPAN)
    max_prior_end = F.max("burst_end").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_end = greatest("reach", "burst_end")
    is_run_start = flag(col("burst_start") <= col("reach") + hours(1)) == 0
    is_run_end = flag(col("next_start") <= run_end + hours(1)) == 0
    return (
        spans.withColumns(
            {
                "reach": max_prior_end,
                "next_start": lead("burst_start").over(address_window),
            }
        )
        .withColumn(
            "run_start",
            F.max(when(is_run_start, col("burst_start"))).over(address_window),
        )
        .filter(is_run_end)
        .select(
            *ADDRESS,
            col("run_start").alias("burst_start"),
            run_end.alias("burst_end"),
            when(is_run_start, col("requests")).alias("requests"),
        )
    )


def count_covered_hours() -> Column:
    """Return an aggregate expression that sums the number of clock hours each run overlaps."""
    return zero_if_null(
        F.sum(hour_number("burst_end") - hour_number("burst_start") + 1)
    )


def explode_runs_by_hour(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per clock ``hour`` it overlaps, keeping its address and span."""
    exploded_hour = explode(transform(sequence(*map(hour_number, SPAN)), hour_start))
    return runs.select(*ADDRESS, *SPAN, exploded_hour.alias("hour"))


def count_requests(runs: DataFrame, keys: DataFrame, covered_hours: int) -> DataFrame:
    """Count each run's distinct keys from ``aggregate_hourly_keys`` using an equi-join on address and hour.

    The planner estimates one row per run regardless of its duration, so the join needs an explicit hint.
    ``covered_hours``, computed with ``count_covered_hours``, determines whether the runs are broadcast.
    """
    join_strategy = "broadcast" if covered_hours <= MAX_BROADCAST_HOURS else "merge"
    return (
        keys.join(explode_runs_by_hour(runs).hint(join_strategy), [*ADDRESS, "hour"])
        .groupBy(*ADDRESS, *SPAN)
        .agg(count_distinct("unique_key").alias("requests"))
    )
