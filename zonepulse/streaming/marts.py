"""The main mart and its predictions, maintained from trip and complaint streams.

Raw rows are read once and aggregated into running hourly totals. A late row can affect other zones
in its borough and the lag features of any later row, so the mart is rebuilt from those totals, which
scale with the date window rather than the raw data volume. Only changed rows are written.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from zonepulse.functions.clock import in_window
from zonepulse.models.boosting import with_predictions
from zonepulse.models.features import build_main_inputs
from zonepulse.operators.complaints import (
    filter_dated_complaints,
    unreadable_complaints,
)
from zonepulse.operators.marts import (
    COUNT_COLUMNS,
    MART_COLUMNS,
    MART_KEYS,
    modelling_mart,
    with_weather,
)
from zonepulse.operators.relational import aggregate_by_hour, union_batches
from zonepulse.operators.trips import (
    HOURLY_KEYS,
    PICKUP_TIME,
    TRIP_MEASURES,
    join_zones,
    filter_by_pickup_time,
    trip_measures,
    aggregate_trips_hourly,
    valid_trips,
)
from zonepulse.plans.predictions import PREDICTION_COLUMNS, load_models
from zonepulse.runtime import materialize
from zonepulse.settings import HOLIDAYS, MART_WINDOW, DateWindow
from zonepulse.sources.table import Table
from zonepulse.sources.upserts import get_pending_changes, upsert
from zonepulse.sources.warehouse import Warehouse
from zonepulse.streaming.batches import append_once, start

_TOTAL_KEYS = ("hour", "is_trip", "zone_id", "borough")


def aggregate_running_totals(
    trips: DataFrame,
    complaints: DataFrame,
    window: DateWindow | None,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate both streams together: trip measures per hour and zone, complaints per hour and borough."""
    trip_events = valid_trips(trips).select(
        lit(True).alias("is_trip"),
        col(PICKUP_TIME).alias("hour"),
        col("pulocationid").alias("zone_id"),
        "trip_distance",
        "total_amount",
        "source_month",
    )
    complaint_events = filter_dated_complaints(complaints).select(
        lit(False).alias("is_trip"), col("created_at").alias("hour"), "borough"
    )
    events = union_batches(trip_events, complaint_events).filter(
        in_window("hour", window)
    )
    return aggregate_by_hour(
        events, "hour", _TOTAL_KEYS[1:], [*trip_measures(), *extra_aggs]
    )


def upsert_totals_and_build_mart(
    totals: Table, updates: DataFrame, zones: DataFrame, window: DateWindow | None
) -> DataFrame:
    """Upsert ``aggregate_running_totals`` updates and build the mart (without weather) from all totals."""
    upsert(totals, updates, _TOTAL_KEYS)
    all_totals = totals.read()
    is_trip = col("is_trip")
    hourly_trips = all_totals.filter(is_trip).select(
        col("hour").alias("pickup_hour"), "zone_id", *TRIP_MEASURES
    )
    complaints = all_totals.filter(~is_trip).select(
        col("hour").alias("complaint_hour"),
        "borough",
        col("trips").alias("borough_complaints_total"),
    )
    return modelling_mart(join_zones(hourly_trips, zones), complaints, window)


def stream_gold(
    trips: DataFrame,
    complaints: DataFrame,
    zones: DataFrame,
    hourly_weather: DataFrame,
    warehouse: Warehouse,
    window: DateWindow = MART_WINDOW,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain ``live_gold`` as the main mart over all rows read so far.

    A second query quarantines complaints with unparseable timestamps in ``live_unreadable_complaints``.
    """

    def update_mart(updates: DataFrame, _batch_id: int) -> None:
        mart = upsert_totals_and_build_mart(
            warehouse.live_gold_totals, updates, zones, window
        )
        changes = get_pending_changes(
            warehouse.live_gold, mart, MART_KEYS, COUNT_COLUMNS
        )
        upsert(
            warehouse.live_gold,
            with_weather(changes, hourly_weather).select(*MART_COLUMNS),
            MART_KEYS,
        )

    def quarantine(rejected: DataFrame, batch_id: int) -> None:
        append_once(warehouse.live_unreadable_complaints, rejected, batch_id)

    return [
        start(
            "gold",
            aggregate_running_totals(trips, complaints, window),
            update_mart,
            warehouse,
            interval,
            mode="update",
        ),
        start(
            "unreadable_complaints",
            unreadable_complaints(complaints),
            quarantine,
            warehouse,
            interval,
        ),
    ]


def stream_predictions(
    trips: DataFrame,
    borough_complaints: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    window: DateWindow,
    holidays: Mapping[date, str] = HOLIDAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_predictions`` using the saved models, scoring a zone-hour whenever its features change.

    If the models were retrained since the query last started, the first batch rescores all zone-hours.
    """
    models = load_models(warehouse)
    model_metadata = {
        "models": [model.ensemble.uid for model in models if model.ensemble]
    }
    complaints = materialize(
        borough_complaints.filter(in_window("complaint_hour", window))
    )
    totals = warehouse.live_scoring_totals
    table = warehouse.live_predictions

    def predict(rows: DataFrame) -> DataFrame:
        columns = dict.fromkeys(PREDICTION_COLUMNS + COUNT_COLUMNS)
        return with_predictions(build_main_inputs(rows, holidays), models).select(
            *columns
        )

    def score_batch(updates: DataFrame, _batch_id: int) -> None:
        upsert(totals, updates, HOURLY_KEYS)
        mart = modelling_mart(join_zones(totals.read(), zones), complaints, window)
        if table.notes() == model_metadata:
            upsert(
                table,
                predict(get_pending_changes(table, mart, MART_KEYS, COUNT_COLUMNS)),
                MART_KEYS,
            )
        else:
            table.replace(predict(mart), model_metadata)

    return start(
        "predictions",
        aggregate_trips_hourly(filter_by_pickup_time(trips, window)),
        score_batch,
        warehouse,
        interval,
        mode="update",
    )
