"""Build the silver tables and both gold marts in full, or refresh the main mart incrementally from new trips."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from zonepulse.functions.measures import zero_if_null
from zonepulse.operators.complaints import (
    count_complaints_hourly,
    select_mart_complaints,
    roll_up_to_boroughs,
    unreadable_complaints,
)
from zonepulse.operators.marts import COUNT_COLUMNS, MART_KEYS, basic_mart, main_mart
from zonepulse.operators.relational import (
    get_changed_rows,
    join_null_safe,
    union_batches,
)
from zonepulse.operators.trips import (
    combine_hourly,
    join_zones,
    aggregate_trips_hourly,
    build_zone_dimension,
)
from zonepulse.operators.weather import normalize_readings, weather_hourly
from zonepulse.runtime import checkpoint, run_concurrently
from zonepulse.settings import MART_WINDOW, DateWindow
from zonepulse.sources.csv_files import export_csv
from zonepulse.sources.upserts import delete, upsert
from zonepulse.sources.warehouse import Warehouse

GOLD_EXPORT = "gold_hourly_features"
BASIC_EXPORT = "gold_hourly_basic"

# Maps each silver table to its (time column, event count column).
SILVER_TABLES = {
    "silver_taxi_hourly": ("pickup_hour", "trips"),
    "silver_taxi_hourly_enriched": ("pickup_hour", "trips"),
    "silver_311_hourly": ("complaint_hour", "complaints"),
    "silver_311_borough_hourly": ("complaint_hour", "borough_complaints_total"),
    "silver_zone_lookup": (None, None),
    "silver_weather_hourly": ("weather_hour", None),
}


class RawInputs(Protocol):
    """Interface for reading the four mart inputs, implemented by ``Feeds`` and ``RawFiles``."""

    def trips(self) -> DataFrame: ...

    def complaints(self) -> DataFrame: ...

    def weather_readings(self) -> DataFrame: ...

    def zone_lookup(self) -> DataFrame: ...


def screen_complaints(complaints: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with complaints whose creation time is unparseable and return the rest."""
    warehouse.unreadable_complaints.replace(unreadable_complaints(complaints))
    return select_mart_complaints(complaints)


def build_silver(inputs: RawInputs, warehouse: Warehouse) -> None:
    """Overwrite the six silver tables and the quarantine table of complaints with unparseable timestamps.

    All inputs are opened first, so a missing one fails the job before any table changes.
    """
    trips, complaints, readings, lookup = run_concurrently(
        warehouse.spark,
        [inputs.trips, inputs.complaints, inputs.weather_readings, inputs.zone_lookup],
    )
    zones = build_zone_dimension(lookup)

    def write_trips() -> None:
        _write_month_totals(trips, warehouse)
        _combine_month_totals(warehouse, zones)

    def write_complaints() -> None:
        hourly = warehouse.silver_311_hourly.replace(
            count_complaints_hourly(complaints)
        )
        warehouse.silver_311_borough_hourly.replace(roll_up_to_boroughs(hourly))

    writes: list[Callable[[], object]] = [
        write_trips,
        write_complaints,
        partial(screen_complaints, complaints, warehouse),
        lambda: warehouse.silver_zone_lookup.replace(zones),
        lambda: warehouse.silver_weather_hourly.replace(normalize_readings(readings)),
    ]
    run_concurrently(warehouse.spark, writes)


def summarize_silver(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct hour count and event total of each silver table."""
    null_count = lit(None).cast("bigint")
    return union_batches(
        *(
            getattr(warehouse, name)
            .read()
            .agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                (count_distinct(time_col) if time_col else null_count).alias(
                    "distinct_hours"
                ),
                (zero_if_null(F.sum(count_col)) if count_col else null_count).alias(
                    "event_total"
                ),
            )
            for name, (time_col, count_col) in SILVER_TABLES.items()
        )
    )


def build_gold(warehouse: Warehouse, window: DateWindow = MART_WINDOW) -> DataFrame:
    """Rebuild the main mart and its CSV export from the silver tables and return the stored rows."""
    mart = build_mart_from_silver(
        warehouse.silver_taxi_hourly_enriched.read(window.months), warehouse, window
    )
    stored = warehouse.gold.replace(mart, notes={"window": window.bounds})
    export_csv(stored, warehouse.export_folder(GOLD_EXPORT))
    return stored


def build_marts(
    inputs: RawInputs, warehouse: Warehouse, window: DateWindow = MART_WINDOW
) -> DataFrame:
    """Build the silver tables, the main mart and its CSV export from raw inputs."""
    build_silver(inputs, warehouse)
    return build_gold(warehouse, window)


def build_basic_marts(inputs: RawInputs, warehouse: Warehouse) -> DataFrame:
    """Build the hourly trip and complaint tables, the basic mart and its export from trips and complaints only."""
    trips = inputs.trips()
    complaints = inputs.complaints()

    def write_trips() -> DataFrame:
        _write_month_totals(trips, warehouse)
        return _combine_month_totals(warehouse)

    hourly_trips, hourly_complaints, _ = run_concurrently(
        warehouse.spark,
        [
            write_trips,
            lambda: warehouse.silver_311_hourly.replace(
                count_complaints_hourly(complaints)
            ),
            partial(screen_complaints, complaints, warehouse),
        ],
    )
    stored = warehouse.gold_basic.replace(basic_mart(hourly_trips, hourly_complaints))
    export_csv(stored, warehouse.export_folder(BASIC_EXPORT))
    return stored


def refresh_gold(trips: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the main mart from new months in ``trips`` and raw partitions changed since the last run.

    Returns the changed mart rows with a ``change_kind`` of insert, update or delete; only a reissued file can
    cause deletes. Trips from other files are not read. Each month's totals are overwritten and gold is diffed
    against the mart recomputed from the totals, so an interrupted refresh is safe to rerun.
    """
    stored = warehouse.gold.read()
    window = DateWindow(*map(date.fromisoformat, warehouse.gold.notes()["window"]))
    totals = warehouse.silver_month_totals
    raw_versions = warehouse.raw_trips.versions()
    last_versions = totals.notes().get("landed", {})
    reissued = [
        month
        for month in {*raw_versions, *last_versions}
        if raw_versions.get(month) != last_versions.get(month)
    ]
    pending = trips.filter(~col("source_month").isin([*totals.partitions(), *reissued]))
    if reissued:
        pending = union_batches(pending, warehouse.raw_trips.read(reissued))
    totals.replace_partitions(
        aggregate_trips_hourly(pending, "source_month"),
        emptied=reissued,
        notes={"landed": raw_versions},
    )
    _combine_month_totals(warehouse, warehouse.silver_zone_lookup.read())

    mart = build_mart_from_silver(
        warehouse.silver_taxi_hourly_enriched.read(window.months), warehouse, window
    )
    changes = checkpoint(
        get_changed_rows(
            mart, stored, MART_KEYS, COUNT_COLUMNS, ("avg_trip_distance", "revenue")
        )
    )
    deletes = join_null_safe(stored, mart.select(*MART_KEYS), MART_KEYS, "left_anti")
    upsert(warehouse.gold, changes.drop("change_kind"), MART_KEYS)
    delete(warehouse.gold, deletes, MART_KEYS)
    export_csv(warehouse.gold.read(), warehouse.export_folder(GOLD_EXPORT))
    return changes.unionByName(deletes.withColumn("change_kind", lit("delete")))


def _write_month_totals(trips: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the hourly totals per source month, recording raw partition versions to detect later reissues."""
    metadata = {"landed": warehouse.raw_trips.versions()}
    warehouse.silver_month_totals.replace(
        aggregate_trips_hourly(trips, "source_month"), metadata
    )


def _combine_month_totals(
    warehouse: Warehouse, zones: DataFrame | None = None
) -> DataFrame:
    """Rebuild and return hourly trips from the per-month totals. With ``zones``, also rebuild the enriched table."""
    hourly = combine_hourly(warehouse.silver_month_totals.read())
    writes = [partial(warehouse.silver_taxi_hourly.replace, hourly)]
    if zones is not None:
        writes.append(
            partial(
                warehouse.silver_taxi_hourly_enriched.replace, join_zones(hourly, zones)
            )
        )
    return run_concurrently(warehouse.spark, writes)[0]


def build_mart_from_silver(
    enriched_trips: DataFrame, warehouse: Warehouse, window: DateWindow
) -> DataFrame:
    weather = weather_hourly(warehouse.silver_weather_hourly.read())
    return main_mart(
        enriched_trips, warehouse.silver_311_borough_hourly.read(), weather, window
    )
