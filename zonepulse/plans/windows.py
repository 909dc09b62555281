"""Build a mart per date window and generate reports from stored tables without reading raw data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonepulse.functions.clock import in_window
from zonepulse.models.features import (
    MAIN_SPECS,
    select_complete_rows,
    main_examples,
    build_main_inputs,
)
from zonepulse.operators import scoring
from zonepulse.operators.marts import borough_hours
from zonepulse.operators.splits import train_rows
from zonepulse.operators.weather import weather_hourly
from zonepulse.plans.marts import build_mart_from_silver
from zonepulse.reports import audits, boroughs, changes, zones
from zonepulse.settings import MART_WINDOW, DateWindow
from zonepulse.sources.csv_files import export_csv
from zonepulse.sources.warehouse import Warehouse


def write_window_mart(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Write the main mart for one window from the silver tables, leaving other windows unchanged."""
    enriched_trips = warehouse.silver_taxi_hourly_enriched.read(window.months)
    return warehouse.window_gold(window).replace(
        build_mart_from_silver(enriched_trips, warehouse, window)
    )


def read_window_mart(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Read the main gold table if it covers exactly ``window``, otherwise the per-window table. Raise if missing."""
    is_main_window = warehouse.gold.notes().get("window") == window.bounds
    return (warehouse.gold if is_main_window else warehouse.window_gold(window)).read()


@dataclass(frozen=True)
class StoredReports:
    """Reports for ``window``, one per method. Comparisons use ``base``, the training window, as the baseline."""

    warehouse: Warehouse
    window: DateWindow = MART_WINDOW
    base: DateWindow = MART_WINDOW

    def revenue_rollup(self) -> DataFrame:
        return zones.roll_up_revenue(self._mart())

    def top_night_zones(self) -> DataFrame:
        return zones.get_top_night_zones(self._scored())

    def zone_cluster_mix(self) -> DataFrame:
        return zones.compute_label_distribution(self._scored())

    def zone_profile_groups(self) -> DataFrame:
        return zones.cluster_zone_profiles(self._mart())

    def hour_of_week_profile(self) -> DataFrame:
        return boroughs.build_hour_of_week_profile(self._borough_hours(), self.window)

    def weather_impact(self) -> DataFrame:
        return boroughs.compute_weather_impact(self._borough_hours(), self._weather())

    def event_uplift(self) -> DataFrame:
        return boroughs.compute_event_uplift(self._borough_hours())

    def demand_complaint_correlation(self) -> DataFrame:
        return boroughs.compute_lagged_correlation(
            self._borough_hours(), self._complaints(), self.window
        )

    def gold_coverage_audit(self) -> DataFrame:
        trips = self._mart().select("hour", "zone_id", "borough", "trips", "revenue")
        return audits.audit_mart_coverage(
            trips, self._complaints(), self._weather(), self.window
        )

    def zone_changes(self) -> DataFrame:
        predictions = self.warehouse.predictions.read(self.window.months).filter(
            in_window("hour", self.window)
        )
        base_mart = read_window_mart(self.warehouse, self.base)
        return changes.zone_changes(
            base_mart, self._scored(), predictions, self.base, self.window
        )

    def feature_drift(self) -> DataFrame:
        train_df = train_rows(
            main_examples(
                build_main_inputs(read_window_mart(self.warehouse, self.base))
            )
        )
        return changes.feature_drift(
            train_df, select_complete_rows(build_main_inputs(self._mart()), MAIN_SPECS)
        )

    def _mart(self) -> DataFrame:
        return read_window_mart(self.warehouse, self.window)

    def _scored(self) -> DataFrame:
        mart = self._mart()
        return scoring.with_scores(
            scoring.with_last_value_forecast(mart), scoring.RateLimits.of(mart)
        )

    def _complaints(self) -> DataFrame:
        return self.warehouse.silver_311_borough_hourly.read().filter(
            in_window("complaint_hour", self.window)
        )

    def _borough_hours(self) -> DataFrame:
        return borough_hours(self._mart(), self._complaints())

    def _weather(self) -> DataFrame:
        return weather_hourly(self.warehouse.silver_weather_hourly.read())


REPORT_NAMES = tuple(
    name
    for name, member in vars(StoredReports).items()
    if callable(member) and name[0] != "_"
)


def publish_report(reports: StoredReports, name: str) -> DataFrame:
    """Write the named report (one of ``REPORT_NAMES``) for its window, export it as CSV and return the stored rows."""
    table_name = "_".join([name, *reports.window.bounds])
    stored = reports.warehouse.report(table_name).replace(getattr(reports, name)())
    export_csv(stored, reports.warehouse.export_folder(table_name))
    return stored
