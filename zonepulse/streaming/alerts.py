"""Alerts for dispatchers whenever a zone's live demand and risk label changes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    isnotnull,
    last_day,
    lit,
    max_by,
    row_number,
)
from pyspark.sql.streaming import StreamingQuery

from zonepulse.models.boosting import DEFAULT_BOOSTING_PARAMS, Boosting, fit
from zonepulse.models.features import TRIPS, main_examples, build_main_inputs
from zonepulse.operators.scoring import (
    RateLimits,
    with_last_value_forecast,
    with_scores,
)
from zonepulse.operators.splits import train_rows
from zonepulse.runtime import cached
from zonepulse.settings import HOLIDAYS, DateWindow
from zonepulse.sources.schemas import INTEGER, TEXT, struct_of
from zonepulse.sources.warehouse import Warehouse
from zonepulse.streaming.batches import append_once, is_batch_committed, start
from zonepulse.streaming.marts import (
    aggregate_running_totals,
    upsert_totals_and_build_mart,
)

LIVE_TRIPS = replace(TRIPS, name="live_trips")

_ALERT_COLUMNS = (
    "zone_id",
    "borough",
    "zone_name",
    "hour",
    "previous_cluster",
    "zone_cluster",
)
_EVIDENCE_COLUMNS = ("pred_trips", "demand_score", "filled_rate")
_ANNOUNCED_LABELS_SCHEMA = struct_of(
    batch_id=INTEGER, zone_id=INTEGER, zone_cluster=TEXT
)


def stream_label_alerts(
    trips: DataFrame,
    complaints: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    window: DateWindow | None = None,
    holidays: Mapping[date, str] = HOLIDAYS,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``live_alerts`` each zone whose label has changed since its last alert.

    Every batch retrains the dashboard's demand model and recomputes ranks and rate thresholds on all rows so far,
    or those within ``window``, so labels match batch scoring. Choose an ``interval`` long enough for training.

    A zone's live label comes from its latest hour with trips; its first label has no ``previous_cluster``. Hours
    after the month of the latest trip file are clock errors. They count in the mart but do not trigger alerts yet.
    """
    alerts = warehouse.live_alerts
    totals = warehouse.live_alert_totals

    def emit_alerts(updates: DataFrame, batch_id: int) -> None:
        mart = upsert_totals_and_build_mart(totals, updates, zones, window)
        if is_batch_committed(alerts, batch_id):
            return
        ((cutoff_date,),) = totals.read().agg(F.max("delivered_through")).collect()
        with cached(build_main_inputs(mart, holidays)) as inputs:
            model = fit(train_rows(main_examples(inputs)), LIVE_TRIPS, boosting)
            model.save(warehouse.spark, warehouse.model_folder(LIVE_TRIPS.name))
            predictions = (
                model.predict(inputs)
                if model.train_rows
                else with_last_value_forecast(inputs)
            )
            limits = RateLimits.of(inputs)
            live_scores = with_scores(predictions, limits).filter(
                col("date") <= (cutoff_date or date.max)
            )
            changes = _detect_label_changes(
                live_scores, alerts.read(or_empty=_ANNOUNCED_LABELS_SCHEMA)
            )
            new_alerts = changes.select(
                lit(batch_id).cast("bigint").alias("batch_id"),
                *_ALERT_COLUMNS,
                *_EVIDENCE_COLUMNS,
                lit(limits.risk_threshold).cast("double").alias("risk_threshold"),
                lit(model.train_rows).cast("bigint").alias("model_train_rows"),
            )
            append_once(alerts, new_alerts, batch_id)

    month_end = last_day(concat("source_month", lit("-01")).try_cast("date"))
    totals_stream = aggregate_running_totals(
        trips, complaints, window, F.max(month_end).alias("delivered_through")
    )
    return start(
        "label_alerts", totals_stream, emit_alerts, warehouse, interval, mode="update"
    )


def _detect_label_changes(scored: DataFrame, alert_history: DataFrame) -> DataFrame:
    newest_first = Window.partitionBy("zone_id").orderBy(desc("hour"))
    last_labels = alert_history.groupBy("zone_id").agg(
        max_by("zone_cluster", "batch_id").alias("previous_cluster")
    )
    return (
        scored.filter(isnotnull("zone_id"))
        .withColumn("age", row_number().over(newest_first))
        .filter(col("age") == 1)
        .join(last_labels, "zone_id", "left")
        .filter(~col("zone_cluster").eqNullSafe(col("previous_cluster")))
    )
