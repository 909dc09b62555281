"""Lazy silver and gold DataFrames over a data directory, for queries that do not write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonepulse.models import features
from zonepulse.operators import complaints, marts, scoring, trips, weather
from zonepulse.runtime import checkpoint
from zonepulse.settings import MART_WINDOW, DateWindow
from zonepulse.sources.feeds import Feeds


class Views(Feeds):
    """Views derived from the source feeds. Each reads only the feeds it needs and scans them once."""

    def zones(self) -> DataFrame:
        return trips.build_zone_dimension(self.zone_lookup())

    def hourly_trips(self, window: DateWindow | None = None) -> DataFrame:
        return trips.aggregate_trips_hourly(
            trips.filter_by_pickup_time(self.trips(), window)
            if window
            else self.trips()
        )

    def enriched_trips(self, window: DateWindow | None = None) -> DataFrame:
        return trips.join_zones(self.hourly_trips(window), self.zones())

    def borough_complaints(self, window: DateWindow | None = None) -> DataFrame:
        complaints_df = self.complaints()
        return complaints.count_complaints_by_borough_hour(
            complaints.filter_by_created_date(complaints_df, window)
            if window
            else complaints_df
        )

    def hourly_weather(self) -> DataFrame:
        return weather.weather_hourly(
            weather.normalize_readings(self.weather_readings())
        )

    def zone_hours(self, window: DateWindow = MART_WINDOW) -> DataFrame:
        """Return the main mart's rows with only the trip and zone columns."""
        return marts.zone_hours(self.enriched_trips(window), window)

    def borough_hours(self, window: DateWindow = MART_WINDOW) -> DataFrame:
        return marts.borough_hours(
            self.zone_hours(window), self.borough_complaints(window)
        )

    def rated_zone_hours(self, window: DateWindow = MART_WINDOW) -> DataFrame:
        return marts.with_complaint_rate(
            self.zone_hours(window), self.borough_complaints(window)
        )

    def scoring_rows(self, window: DateWindow, *columns: str) -> DataFrame:
        """Return the mart keys, borough, complaint rate and ``columns``, checkpointed since scoring reads them twice."""
        return checkpoint(
            self.rated_zone_hours(window).select(
                *marts.MART_KEYS, "borough", scoring.RATE_COLUMN, *columns
            )
        )

    def modelling_mart(self, window: DateWindow = MART_WINDOW) -> DataFrame:
        return marts.modelling_mart(
            self.enriched_trips(window), self.borough_complaints(window), window
        )

    def main_mart(self, window: DateWindow = MART_WINDOW) -> DataFrame:
        hourly_inputs = (
            self.enriched_trips(window),
            self.borough_complaints(window),
            self.hourly_weather(),
        )
        return marts.main_mart(*hourly_inputs, window)

    def main_examples(self) -> DataFrame:
        """Return the main mart's complete rows with their features and time-based split."""
        return features.main_examples(features.build_main_inputs(self.modelling_mart()))

    def basic_mart(self) -> DataFrame:
        return marts.basic_mart(
            self.hourly_trips(), complaints.count_complaints_hourly(self.complaints())
        )
