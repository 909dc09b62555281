"""Live tables built from the stream of trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    isnotnull,
    lit,
    upper,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from zonepulse.functions.clock import month_label
from zonepulse.functions.measures import per_100_trips
from zonepulse.operators.complaints import filter_dated_complaints
from zonepulse.operators.relational import aggregate_by_hour, join_null_safe
from zonepulse.operators.trips import (
    HOURLY_KEYS,
    PICKUP_TIME,
    aggregate_trips_hourly,
    valid_trips,
    with_borough,
)
from zonepulse.runtime import cached
from zonepulse.sources.upserts import upsert
from zonepulse.sources.warehouse import Warehouse
from zonepulse.streaming.batches import append_once, start


def stream_trips_hourly(
    trips: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_trips_hourly`` as the hourly aggregate of all trips read so far."""

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        upsert(warehouse.live_trips_hourly, updates, HOURLY_KEYS)

    return start(
        "trips_hourly",
        aggregate_trips_hourly(trips),
        upsert_batch,
        warehouse,
        interval,
        mode="update",
    )


def stream_borough_rate(
    trips: DataFrame,
    complaints: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_borough_rate``: trips, complaints and their ratio per upper-cased borough and hour.

    The two streams are unioned and aggregated rather than joined, so neither waits for the other and
    no raw rows are held in state.
    """
    pickups = with_borough(valid_trips(trips), zones, "pulocationid", "borough")
    events = (
        pickups.select(PICKUP_TIME, upper("borough"), lit(True))
        .union(
            filter_dated_complaints(complaints).select(
                "created_at", upper("borough"), lit(False)
            )
        )
        .toDF("hour", "borough", "is_trip")
        .filter(isnotnull("hour") & isnotnull("borough"))
    )
    counts = [
        count_if("is_trip").alias("trips"),
        count_if(~col("is_trip")).alias("complaints"),
    ]
    rates = aggregate_by_hour(events, "hour", ["borough"], counts).withColumn(
        "complaints_per_100_trips", per_100_trips("complaints", "trips")
    )

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        upsert(warehouse.live_borough_rate, updates, ["hour", "borough"])

    return start(
        "borough_rate", rates, upsert_batch, warehouse, interval, mode="update"
    )


def monitor_late_trips(
    trips: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each batch's trip counts by timing and its new and revised zone-hour counts to ``live_late_trips``."""
    history_table = warehouse.live_zone_hours_seen

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(aggregate_trips_hourly(batch, "source_month")) as incoming:
            zone_hours = incoming.select(*HOURLY_KEYS, "source_month")
            history = history_table.read(
                history_table.partitions_of(incoming), or_empty=zone_hours.schema
            )
            # Commit the report first so a replayed batch is never reported against its own history rows.
            append_once(
                warehouse.live_late_trips,
                _summarize_revisions(incoming, history),
                batch_id,
            )
            append_once(history_table, zone_hours, batch_id)

    # Prune columns here, since projections inside ``foreachBatch`` cannot be pushed down to the file scan.
    projected = trips.select(
        PICKUP_TIME, "pulocationid", "trip_distance", "total_amount", "source_month"
    )
    return start(
        "late_trips",
        projected.filter(isnotnull(PICKUP_TIME)),
        process_batch,
        warehouse,
        interval,
    )


def build_late_trip_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per monthly file and pickup month, summing counts across batches."""
    metrics = ("trips", "revised_zone_hours", "new_zone_hours")
    batches = warehouse.live_late_trips.read()
    return batches.groupBy("source_month", "pickup_month", "timing").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def _summarize_revisions(incoming: DataFrame, history: DataFrame) -> DataFrame:
    source_month = col("source_month")
    pickup_month = month_label("pickup_hour")
    seen_zone_hours = history.groupBy(*HOURLY_KEYS).agg(
        collect_set("source_month").alias("known_from")
    )
    seen_source_months = coalesce("known_from", array())
    is_first_in_file = ~array_contains(seen_source_months, source_month)
    was_published = exists(seen_source_months, lambda month: month < source_month)
    is_late = pickup_month < source_month
    is_future = pickup_month > source_month
    timing = when(is_late, "late").when(is_future, "future").otherwise("on_time")
    return (
        join_null_safe(incoming, seen_zone_hours, HOURLY_KEYS, "left")
        .groupBy(
            source_month, pickup_month.alias("pickup_month"), timing.alias("timing")
        )
        .agg(
            F.sum("trips").alias("trips"),
            count_if(is_first_in_file & was_published).alias("revised_zone_hours"),
            count_if(is_first_in_file & ~was_published).alias("new_zone_hours"),
        )
    )
