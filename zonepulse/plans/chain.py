"""Resumable end-to-end scheduled pipeline, from fetched files and responses to the scored export."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone
from functools import cache, partial
from itertools import groupby
from threading import Lock

from pyspark.sql import DataFrame

from zonepulse.models.boosting import DEFAULT_BOOSTING_PARAMS, Boosting
from zonepulse.models.features import (
    COMPLAINTS,
    TRIPS,
    ModelSpec,
    main_examples,
    build_main_inputs,
)
from zonepulse.plans import ingest, marts, predictions
from zonepulse.runtime import run_concurrently
from zonepulse.settings import HOLIDAYS, MART_WINDOW, DateWindow
from zonepulse.sources.feeds import Feeds
from zonepulse.sources.raw_files import RawFiles
from zonepulse.sources.storage import Journal, MissingInputError
from zonepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Groups run sequentially. Stages within a group do not read each other's outputs and run concurrently.
STAGE_GROUPS = (
    ("trips", "complaints", "weather"),
    ("silver",),
    ("gold",),
    ("trips_model", "complaints_model"),
    ("scores",),
)
STAGES = tuple(stage for stage_group in STAGE_GROUPS for stage in stage_group)


@dataclass(frozen=True)
class LandedInputs:
    """Mart inputs read from the warehouse's raw tables, with the zone lookup read from ``source``."""

    source: marts.RawInputs
    warehouse: Warehouse

    def trips(self) -> DataFrame:
        return self.warehouse.raw_trips.read()

    def complaints(self) -> DataFrame:
        return self.warehouse.raw_complaints.read()

    def weather_readings(self) -> DataFrame:
        return self.warehouse.raw_weather.read()

    def zone_lookup(self) -> DataFrame:
        return self.source.zone_lookup()


@dataclass(frozen=True)
class ScheduledRun:
    """A single pipeline run. Restarting with the same ``run_id`` reruns only incomplete stages.

    ``trip_months`` (``YYYY-MM``) lists the monthly files to ingest and defaults to the window's months. If one
    is not yet published, downstream stages run on the available months, but the trips stage remains incomplete.
    """

    feeds: Feeds | RawFiles
    warehouse: Warehouse
    run_id: str
    window: DateWindow = MART_WINDOW
    trip_months: Sequence[str] | None = None
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS
    holidays: Mapping[date, str] = field(default_factory=HOLIDAYS.copy)

    def run(self, through: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including ``through``, and return their names.

        A stage is marked complete only after all its outputs are written, and is invalidated when the ingested
        months or the settings it depends on change. After an error, no later stage group starts.
        """
        actions, executed_stages = self._actions(), []
        folder = self.warehouse.run_folder(self.run_id)
        journals = {
            stage: Journal(self.warehouse.spark, f"{folder}/{stage}")
            for stage in STAGES[: STAGES.index(through) + 1]
        }

        def should_run(stage: str) -> bool:
            is_current = (journals[stage].latest() or {}).get("basis") == self._basis(
                stage
            )
            return not is_current or (stage == "trips" and bool(self.missing_months()))

        def run_stage(stage: str) -> None:
            log.info("Run %s: starting the %s stage", self.run_id, stage)
            actions[stage]()
            journal_entry = {
                "finished_at": datetime.now(timezone.utc).isoformat(),
                "basis": self._basis(stage),
            }
            journals[stage].add(journal_entry, after=journals[stage].latest())

        for stage_group in STAGE_GROUPS:
            pending_stages = [
                stage
                for stage in stage_group
                if stage in journals and should_run(stage)
            ]
            run_concurrently(
                self.warehouse.spark,
                [partial(run_stage, stage) for stage in pending_stages],
            )
            executed_stages += pending_stages
        return executed_stages

    def missing_months(self) -> list[str]:
        """Return the requested trip months missing from the raw table. The run is incomplete while any remain."""
        return sorted(
            set(self.trip_months or self.window.months)
            - set(self.warehouse.raw_trips.partitions())
        )

    def _basis(self, stage: str) -> dict[str, object]:
        """Return a stage's input versions and settings. Each entry applies from the first stage that uses it onward."""
        dependencies = {
            "silver": self.warehouse.raw_trips.versions(),
            "gold": self.window.bounds,
            "trips_model": [
                asdict(self.boosting),
                {day.isoformat(): name for day, name in self.holidays.items()},
            ],
        }
        return {
            first_stage: value
            for first_stage, value in dependencies.items()
            if STAGES.index(first_stage) <= STAGES.index(stage)
        }

    def _actions(self) -> dict[str, Callable[[], object]]:
        feeds, warehouse = self.feeds, self.warehouse
        get_examples = cache(
            lambda: main_examples(
                build_main_inputs(warehouse.gold.read(), self.holidays)
            )
        )
        examples_lock = Lock()

        def train(spec: ModelSpec) -> None:
            with examples_lock:
                examples = get_examples()
            predictions.train_model(spec, examples, warehouse, self.boosting)

        return {
            "trips": self._land_trips,
            "complaints": lambda: ingest.land_complaint_pages(
                feeds.complaint_pages(), warehouse
            ),
            "weather": lambda: ingest.land_weather_payloads(
                feeds.weather_payloads(), warehouse
            ),
            "silver": lambda: marts.build_silver(
                LandedInputs(feeds, warehouse), warehouse
            ),
            "gold": lambda: marts.build_gold(warehouse, self.window),
            "trips_model": partial(train, TRIPS),
            "complaints_model": partial(train, COMPLAINTS),
            "scores": lambda: predictions.export_scores(
                warehouse, predictions.load_models(warehouse), self.holidays
            ),
        }

    def _land_trips(self) -> None:
        """Ingest the requested trip months. Unpublished months are only reported; any other error fails the stage."""
        read_month = self.feeds.trip_month
        requested_months = sorted(
            tuple(map(int, month.split("-")))
            for month in self.trip_months or self.window.months
        )
        results = [
            result
            for year, months in groupby(
                requested_months, key=lambda year_month: year_month[0]
            )
            for result in ingest.land_trip_months(
                read_month, self.warehouse, year, [month for _, month in months]
            )
        ]
        for result in results:
            if result.error and not isinstance(result.error, MissingInputError):
                raise result.error
        if not self.warehouse.raw_trips.exists():
            raise MissingInputError(
                f"The input 'trips' has no files in {self.feeds.folder}"
            )
