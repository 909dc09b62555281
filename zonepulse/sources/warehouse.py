"""Warehouse layout: the locations of all job outputs under a single root directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, left, length, pmod, xxhash64

from zonepulse.functions.clock import month_label
from zonepulse.runtime import new_scratch_path
from zonepulse.settings import DateWindow
from zonepulse.sources.table import Table

REQUEST_BUCKETS = 256
REQUEST_BLOCK_DIGITS = 5


def request_bucket(key: str) -> Column:
    """Hash request IDs into buckets by prefix, so a fetch of recent, nearby IDs affects few buckets."""
    key_prefix = left(col(key), length(key) - REQUEST_BLOCK_DIGITS)
    return pmod(xxhash64(key_prefix), REQUEST_BUCKETS).cast("string")


def _table(
    name: str,
    by: str | None = None,
    label: Callable[[str], Column] = month_label,
    rebalance: bool = True,
) -> cached_property[Table]:
    """Declare a warehouse table, optionally partitioned by the ``label`` transform of column ``by``."""
    return cached_property(
        lambda self: Table(
            self.spark, f"{self.root}/{name}", label(by) if by else None, rebalance
        )
    )


class Warehouse:
    """Provides access to the tables, exports, models and job state under ``root``."""

    raw_trips = _table("raw/trips", by="source_month", label=col, rebalance=False)
    raw_complaints = _table(
        "raw/complaints", by="source_period", label=col, rebalance=False
    )
    raw_weather = _table("raw/weather", by="source_period", label=col, rebalance=False)

    rejected_pages = _table("quarantine/complaint_pages")
    rejected_payloads = _table("quarantine/weather_payloads")
    unreadable_complaints = _table("quarantine/complaints")
    quarantined_gold = _table("quarantine/gold_hourly_features")

    silver_month_totals = _table(
        "silver/month_totals", by="source_month", label=col, rebalance=False
    )
    silver_taxi_hourly = _table("silver/silver_taxi_hourly", by="pickup_hour")
    silver_taxi_hourly_enriched = _table(
        "silver/silver_taxi_hourly_enriched", by="pickup_hour"
    )
    silver_311_hourly = _table("silver/silver_311_hourly")
    silver_311_borough_hourly = _table("silver/silver_311_borough_hourly")
    silver_zone_lookup = _table("silver/silver_zone_lookup")
    silver_weather_hourly = _table("silver/silver_weather_hourly")

    trip_month_totals = _table("merged/trip_month_totals", by="source_month", label=col)
    merged_trips_hourly = _table("merged/trips_hourly", by="pickup_hour")
    current_requests = _table(
        "merged/requests", by="unique_key", label=request_bucket, rebalance=False
    )
    merged_pages = _table("merged/pages", by="merge_no", label=col)

    gold = _table("gold/gold_hourly_features", by="hour")
    gold_basic = _table("gold/gold_hourly_basic")
    published_gold = _table(
        "gold/published_hourly_features", by="hour", rebalance=False
    )
    trip_details = _table(
        "gold/trip_details", by="tpep_pickup_datetime", rebalance=False
    )
    predictions = _table("gold/predictions", by="hour")

    live_trips_hourly = _table("live/trips_hourly", by="pickup_hour")
    live_borough_rate = _table("live/borough_rate", by="hour")
    live_weather = _table("live/weather", by="weather_hour")
    live_rejected_payloads = _table("live/rejected_payloads")
    live_page_counts = _table("live/page_counts", by="complaint_hour")
    live_page_keys = _table("live/page_keys", by="complaint_hour")
    live_rejected_pages = _table("live/rejected_pages")
    live_late_trips = _table("live/late_trips")
    live_zone_hours_seen = _table("live/zone_hours_seen", by="pickup_hour")
    live_sightings = _table("live/address_sightings", by="hour")
    live_runs = _table("live/address_runs", by="burst_end")
    live_bursts = _table("live/bursts", by="burst_end")
    live_gold_totals = _table("live/gold_totals", by="hour")
    live_gold = _table("live/gold_hourly_features", by="hour")
    live_unreadable_complaints = _table("live/unreadable_complaints")
    live_scoring_totals = _table("live/scoring_totals", by="pickup_hour")
    live_predictions = _table("live/predictions", by="hour")
    live_alert_totals = _table("live/alert_totals", by="hour")
    live_alerts = _table("live/label_alerts")

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory for a one-off run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def table_names(cls) -> list[str]:
        return [
            name
            for name, member in vars(cls).items()
            if isinstance(member, cached_property)
        ]

    def create_views(self) -> list[str]:
        """Register a snapshot of each existing table as a temp view named after its attribute, and return the names."""
        existing_tables = [
            name for name in self.table_names() if getattr(self, name).exists()
        ]
        for name in existing_tables:
            getattr(self, name).read().createOrReplaceTempView(name)
        return existing_tables

    def window_gold(self, window: DateWindow) -> Table:
        """Return the main mart table for a date window other than the one stored in ``gold``."""
        return Table(
            self.spark,
            f"{self.root}/gold/windows/{'_'.join(window.bounds)}",
            month_label("hour"),
        )

    def report(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/reports/{name}")

    def export_folder(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def model_folder(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def run_folder(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def stream_folder(self, name: str) -> str:
        return f"{self.root}/streams/{name}"
