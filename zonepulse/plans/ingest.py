"""Ingest fetched data (monthly trip files, complaint pages, weather responses) into the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from zonepulse.operators import pages as page_ops
from zonepulse.operators import payloads as payload_ops
from zonepulse.operators.relational import create_summary_df
from zonepulse.operators.trips import PICKUP_TIME
from zonepulse.runtime import cached, run_concurrently
from zonepulse.settings import COMPLAINT_KEYWORDS
from zonepulse.sources import schemas
from zonepulse.sources.storage import MissingInputError
from zonepulse.sources.table import Table
from zonepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MonthSource = Callable[[str], DataFrame]
Period = tuple[str, str]


@dataclass(frozen=True)
class MonthLoadResult:
    """Result of loading one month. ``error`` is a ``MissingInputError`` if the source has no data for it."""

    source_month: str
    status: Literal["loaded", "skipped", "failed"]
    error: Exception | None = None


def land_trip_months(
    source: MonthSource,
    warehouse: Warehouse,
    year: int,
    months: Iterable[int],
    overwrite: bool = False,
) -> list[MonthLoadResult]:
    """Load the given months of a year, skipping those already loaded unless ``overwrite`` is set.

    ``source`` returns the rows for a month, e.g. ``Feeds.trip_month`` or ``RawFiles.trip_month``.
    A month counts as loaded only once all its rows are committed. Schemas are merged across months;
    a column type conflict fails that month. A failed month does not affect the others.
    """
    requested_months = sorted(
        {date(year, month, 1).isoformat()[:7] for month in months}
    )
    tasks = [
        partial(land_trip_month, source, warehouse.raw_trips, month, overwrite)
        for month in requested_months
    ]
    return run_concurrently(warehouse.spark, tasks)


def land_trip_month(
    source: MonthSource, store: Table, month: str, overwrite: bool = False
) -> MonthLoadResult:
    """Load a single month, given as ``YYYY-MM``. See ``land_trip_months``."""
    if not overwrite and month in store.partitions():
        return MonthLoadResult(month, "skipped")
    try:
        if not store.replace_partitions(
            source(month).withColumn("source_month", lit(month))
        ):
            raise MissingInputError(f"The source has no trips for {month}")
    except Exception as error:
        log.error("Trips of %s were not loaded: %s", month, error)
        return MonthLoadResult(month, "failed", error)
    return MonthLoadResult(month, "loaded")


def build_trip_month_report(
    warehouse: Warehouse, results: Sequence[MonthLoadResult]
) -> DataFrame:
    """Return each month's load status with its stored row count and pickup time range."""
    statuses = [(result.source_month, result.status) for result in results]
    month_stats = (
        warehouse.raw_trips.read(
            [month for month, _ in statuses], or_empty=schemas.TRIPS
        )
        .groupBy("source_month")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
        )
    )
    status_df = create_summary_df(
        warehouse.spark, statuses, "source_month string, status string"
    )
    return status_df.join(month_stats, "source_month", "left").fillna(
        0, ["stored_rows"]
    )


def land_complaint_pages(
    pages: DataFrame,
    warehouse: Warehouse,
    periods: Sequence[Period] | None = None,
    keywords: Sequence[str] = COMPLAINT_KEYWORDS,
) -> list[str]:
    """Write records matching ``keywords`` for the given periods (default: all) and return the periods written.

    Other periods, and periods with no matching records, are left unchanged. Unparseable pages are
    recorded in ``rejected_pages``. Each page is parsed once, and records are not shuffled.
    """
    pages = _filter_by_periods(
        pages, page_ops.page_period(), page_ops.PERIOD_SEPARATOR, periods
    )
    with cached(page_ops.parse_for_landing(pages)) as parsed:
        records = page_ops.extract_valid_records(parsed, keywords).select(
            *schemas.COMPLAINTS.names
        )
        written_periods = warehouse.raw_complaints.replace_partitions(records)
        _upsert_rejects(
            warehouse.rejected_pages,
            page_ops.get_unparseable_pages(parsed),
            pages.select("page_id"),
        )
    return written_periods


def land_weather_payloads(
    payloads: DataFrame, warehouse: Warehouse, periods: Sequence[Period] | None = None
) -> list[str]:
    """Write the latest valid fetch for each given period (default: all) and return the periods written.

    Stale and rejected fetches never overwrite landed data. Rejected fetches are recorded with
    their rejection reason in ``rejected_payloads``.
    """
    payloads = _filter_by_periods(
        payloads, payload_ops.payload_period(), payload_ops.PERIOD_SEPARATOR, periods
    )
    with cached(
        payload_ops.drop_superseded(payload_ops.validate_payloads(payloads))
    ) as current_fetches:
        rejected = current_fetches.filter(~payload_ops.is_accepted()).drop("hourly")
        _upsert_rejects(
            warehouse.rejected_payloads, rejected, payloads.select("payload_id")
        )
        # With many small partitions, opening files dominates the cost, so spread the writes across all cores.
        parallelism = warehouse.spark.sparkContext.defaultParallelism
        pending = _drop_stale_fetches(
            current_fetches, warehouse.raw_weather
        ).repartition(parallelism, "source_period")
        return warehouse.raw_weather.replace_partitions(
            payload_ops.explode_payload_readings(pending)
        )


def _drop_stale_fetches(fetches: DataFrame, store: Table) -> DataFrame:
    """Drop fetches that are older than the one already landed for the same period."""
    if not store.exists():
        return fetches
    version = struct("fetched_at", "payload_id")
    landed = (
        store.read()
        .select(col("source_period").alias("landed_period"), version.alias("landed"))
        .distinct()
    )
    is_stale = (col("source_period") == col("landed_period")) & (
        version < col("landed")
    )
    return fetches.join(landed, is_stale, "left_anti")


def _filter_by_periods(
    df: DataFrame, period_col: Column, separator: str, periods: Sequence[Period] | None
) -> DataFrame:
    if periods is None:
        return df
    for start, end in periods:
        if _parse_date(end) < _parse_date(start):
            raise ValueError(f"The period from {start} to {end} ends before it starts")
    return df.filter(period_col.isin([separator.join(period) for period in periods]))


def _parse_date(text: str) -> date:
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        parsed = None
    if parsed is None or parsed.isoformat() != text:
        raise ValueError(f"'{text}' is not a date written YYYY-MM-DD")
    return parsed


def _upsert_rejects(
    table: Table, rejected: DataFrame, processed_ids: DataFrame
) -> None:
    """Replace the rejection records for ``processed_ids`` with ``rejected``, preserving all other records."""
    retained = table.read(or_empty=rejected.schema).join(
        processed_ids, processed_ids.columns, "left_anti"
    )
    if count := table.replace(retained.unionByName(rejected)).count():
        log.warning("%d rejected responses are listed in %s", count, table.path)
