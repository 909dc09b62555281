"""Incrementally merge monthly files into an hourly trip table, with support for replacing a merged file.

Each file's hourly totals are stored in a separate table. When a file arrives or is reissued, the
affected pickup months are recomputed from those totals. Raw rows from other files are not read,
and nothing is subtracted, so an extreme value in a replaced file leaves no floating-point error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from zonepulse.functions.columns import any_of
from zonepulse.operators.trips import combine_hourly, aggregate_trips_hourly
from zonepulse.sources.warehouse import Warehouse


def merge_trip_months(
    trips: DataFrame,
    warehouse: Warehouse,
    months: Sequence[str],
    overwrite: bool = False,
) -> list[str]:
    """Merge the given source months of ``trips`` into ``merged_trips_hourly`` and return the months processed.

    Previously merged months are skipped, or replaced if ``overwrite`` is set.
    """
    hourly = warehouse.merged_trips_hourly
    totals = warehouse.trip_month_totals
    merged_months = hourly.notes().get("source_months", [])
    pending = [month for month in months if overwrite or month not in merged_months]
    if not pending:
        return []
    totals.replace_partitions(
        aggregate_trips_hourly(
            trips.filter(col("source_month").isin(pending)), "source_month"
        ),
        emptied=pending,
    )

    affected_hours = totals.read(pending).select("pickup_hour")
    if reissued := [month for month in pending if month in merged_months]:
        # The hourly table still identifies the hours the old files contributed to, even if a previous run failed here.
        in_range = (
            lit(month).between(col("first_source_month"), col("last_source_month"))
            for month in reissued
        )
        affected_hours = affected_hours.union(
            hourly.read().filter(any_of(in_range)).select("pickup_hour")
        )
    affected_partitions = list(hourly.partitions_of(affected_hours))

    source_months = sorted({*merged_months, *pending})
    recomputed = combine_hourly(
        totals.read(source_months).filter(
            hourly.partition_label().isin(affected_partitions)
        ),
        F.min("source_month").alias("first_source_month"),
        F.max("source_month").alias("last_source_month"),
        count("*").cast("int").alias("source_months"),
    )
    hourly.replace_partitions(
        recomputed, emptied=affected_partitions, notes={"source_months": source_months}
    )
    return pending


def reload_trip_month(
    reissued_trips: DataFrame, warehouse: Warehouse, month: str
) -> None:
    """Overwrite a month with its reissued file, first in the raw table and then in the hourly table."""
    warehouse.raw_trips.replace_partitions(
        reissued_trips.withColumn("source_month", lit(month)), emptied=[month]
    )
    merge_trip_months(
        warehouse.raw_trips.read([month]), warehouse, [month], overwrite=True
    )
