"""The latest weather reading per hour, maintained from revised responses that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from zonepulse.functions.columns import any_of
from zonepulse.operators.payloads import (
    validate_payloads,
    is_accepted,
    explode_payload_readings,
)
from zonepulse.operators.weather import WEATHER_MEASURES, normalize_readings
from zonepulse.runtime import cached, run_concurrently
from zonepulse.sources.upserts import upsert
from zonepulse.sources.warehouse import Warehouse
from zonepulse.streaming.batches import append_once, start

# Sort keys for picking the latest reading of an hour, in order of precedence.
_RECENCY_COLUMNS = ("fetched_at", "payload_id", "reading_index")
_VALUE_COLUMNS = (*WEATHER_MEASURES, "weather_code")


def stream_latest_weather(
    payloads: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_weather``, quarantining rejected responses in ``live_rejected_payloads`` with a reason.

    Readings whose measures are all null, such as the trailing entries of a recent fetch, never overwrite stored ones.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as validated:
            rejected = validated.filter(~is_accepted()).select(
                *payloads.columns, "status"
            )
            quarantine = partial(
                append_once, warehouse.live_rejected_payloads, rejected, batch_id
            )
            # Upserting the latest reading is idempotent, so a replayed batch needs no commit check.
            upsert_readings = partial(
                upsert,
                warehouse.live_weather,
                _get_latest_readings(_extract_valid_readings(validated)),
                ["weather_hour"],
                _get_latest_readings,
            )
            run_concurrently(warehouse.spark, [upsert_readings, quarantine])

    validated_payloads = validate_payloads(payloads).withColumn(
        "body", when(~is_accepted(), col("body"))
    )
    return start(
        "latest_weather", validated_payloads, process_batch, warehouse, interval
    )


def read_latest_weather(warehouse: Warehouse) -> DataFrame:
    """Return the stored readings with their source payload ID and fetch time."""
    return warehouse.live_weather.read().select(
        "weather_hour", *_VALUE_COLUMNS, "payload_id", "fetched_at"
    )


def _extract_valid_readings(validated: DataFrame) -> DataFrame:
    has_measure = any_of(isnotnull(name) for name in WEATHER_MEASURES)
    return normalize_readings(
        explode_payload_readings(validated), *_RECENCY_COLUMNS
    ).filter(isnotnull("weather_hour") & has_measure)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    latest_reading = max_by(
        struct(*_VALUE_COLUMNS, *_RECENCY_COLUMNS), struct(*_RECENCY_COLUMNS)
    )
    return (
        readings.groupBy("weather_hour")
        .agg(latest_reading.alias("newest"))
        .select("weather_hour", "newest.*")
    )
