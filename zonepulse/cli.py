"""Run the jobs, streams and queries from a shell, a scheduler or ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonepulse.models.boosting import DEFAULT_BOOSTING_PARAMS, Boosting
from zonepulse.operators.complaints import (
    count_complaints_by_borough_hour,
    filter_by_created_date,
)
from zonepulse.operators.marts import modelling_mart
from zonepulse.operators.quality import BASIC_RULES, MAIN_RULES, Rules
from zonepulse.operators.trips import (
    join_zones,
    filter_by_pickup_time,
    source_months,
    aggregate_trips_hourly,
    build_zone_dimension,
)
from zonepulse.operators.weather import normalize_readings, weather_hourly
from zonepulse.plans import (
    chain,
    ingest,
    marts,
    predictions,
    quality,
    requests,
    trip_months,
    windows,
)
from zonepulse.queries.catalog import get_named_queries, get_windowed_queries
from zonepulse.runtime import create_spark_session
from zonepulse.settings import HOLIDAYS, MART_WINDOW, DateWindow
from zonepulse.sources.csv_files import export_csv
from zonepulse.sources.feeds import Feeds
from zonepulse.sources.raw_files import RawFiles
from zonepulse.sources.storage import MissingInputError
from zonepulse.sources.warehouse import Warehouse
from zonepulse.streaming.alerts import stream_label_alerts
from zonepulse.streaming.batches import Arrivals, await_queries
from zonepulse.streaming.complaints import stream_bursts, stream_page_counts
from zonepulse.streaming.marts import stream_gold, stream_predictions
from zonepulse.streaming.trips import (
    stream_borough_rate,
    stream_trips_hourly,
    monitor_late_trips,
)
from zonepulse.streaming.weather import stream_latest_weather

log = logging.getLogger(__name__)

STREAMS = (
    "trips-hourly",
    "borough-rate",
    "late-trips",
    "page-counts",
    "bursts",
    "weather",
    "gold",
    "predictions",
    "alerts",
)


def land_trips(args: Namespace, warehouse: Warehouse) -> int:
    """Load monthly trip files into the raw store, skipping months already loaded."""
    source = _build_source(args, warehouse).trip_month
    results = ingest.land_trip_months(
        source, warehouse, args.year, args.months, args.overwrite
    )
    ingest.build_trip_month_report(warehouse, results).orderBy("source_month").show()
    return int(any(result.status == "failed" for result in results))


def land_complaints(args: Namespace, warehouse: Warehouse) -> None:
    """Load noise and disorder requests from fetched complaint pages into the raw store."""
    pages = _build_source(args, warehouse).complaint_pages()
    ingest.land_complaint_pages(pages, warehouse, args.period)


def land_weather(args: Namespace, warehouse: Warehouse) -> None:
    """Validate fetched weather responses and land them as hourly rows."""
    ingest.land_weather_payloads(
        _build_source(args, warehouse).weather_payloads(), warehouse, args.period
    )


def build_marts(args: Namespace, warehouse: Warehouse) -> None:
    """Rebuild the six silver tables, the main mart and its CSV export."""
    marts.build_marts(
        _build_inputs(args, warehouse), warehouse, _resolve_window(args.window)
    )


def build_basic(args: Namespace, warehouse: Warehouse) -> None:
    """Rebuild the basic mart and its CSV export from trips and complaints only."""
    marts.build_basic_marts(_build_inputs(args, warehouse), warehouse)


def refresh_gold(args: Namespace, warehouse: Warehouse) -> None:
    """Refresh the stored main mart with new and reissued trip files."""
    marts.refresh_gold(_build_inputs(args, warehouse).trips(), warehouse).groupBy(
        "change_kind"
    ).count().show()


def merge_trips(args: Namespace, warehouse: Warehouse) -> None:
    """Merge new trip files into the merged hourly table."""
    trips = _build_inputs(args, warehouse).trips()
    log.info(
        "Merged the months %s",
        trip_months.merge_trip_months(trips, warehouse, source_months(trips)),
    )


def reload_trips(args: Namespace, warehouse: Warehouse) -> None:
    """Replace one reissued trip file in the raw store and in the merged hourly table."""
    reissued_trips = _build_source(args, warehouse).trip_month(args.month)
    if reissued_trips.isEmpty():
        raise MissingInputError(f"The source has no trips for {args.month}")
    trip_months.reload_trip_month(reissued_trips, warehouse, args.month)


def merge_requests(args: Namespace, warehouse: Warehouse) -> None:
    """Upsert fetched complaint pages into the current requests table, initializing it from landed periods if needed."""
    feeds = _build_source(args, warehouse)
    if not warehouse.current_requests.exists():
        requests.initialize_requests(feeds.complaints(), warehouse)
    requests.merge_request_pages(feeds.complaint_pages(), warehouse)


def check(args: Namespace, warehouse: Warehouse) -> None:
    """Check a stored mart for negative measures and null keys, and fail if it has any."""
    table, defaults = (
        (warehouse.gold, MAIN_RULES)
        if args.mart == "main"
        else (warehouse.gold_basic, BASIC_RULES)
    )
    rules = Rules(
        tuple(args.non_negative or defaults.non_negative),
        tuple(args.not_null or defaults.not_null),
    )
    quality.run_quality_gate(table, rules).show()


def publish(_args: Namespace, warehouse: Warehouse) -> None:
    """Publish the main mart's valid rows and quarantine the invalid ones."""
    quality.validate_and_publish(warehouse.gold.read(), warehouse)


def train(args: Namespace, warehouse: Warehouse) -> None:
    """Train both models on the main mart, and export every zone-hour with predictions and scores."""
    predictions.train_and_score(
        warehouse, Boosting(trees=args.trees), _resolve_holidays(args)
    )


def train_basic(args: Namespace, warehouse: Warehouse) -> None:
    """Train both models on the basic mart and export its predictions."""
    predictions.train_and_predict_basic(warehouse, Boosting(trees=args.trees))


def score(args: Namespace, warehouse: Warehouse) -> None:
    """Score the zone-hours in a date window from raw inputs, using the saved models."""
    inputs = _build_inputs(args, warehouse)
    window = _resolve_window(args.window)
    enriched = join_zones(
        aggregate_trips_hourly(filter_by_pickup_time(inputs.trips(), window)),
        build_zone_dimension(inputs.zone_lookup()),
    )
    mart = modelling_mart(
        enriched, _aggregate_borough_complaints(inputs, window), window
    )
    predictions.score_with_saved_models(mart, warehouse, _resolve_holidays(args))


def store_window(args: Namespace, warehouse: Warehouse) -> None:
    """Build the main mart for another date window from the silver tables and write it alongside existing marts."""
    windows.write_window_mart(warehouse, _resolve_window(args.window))


def score_window(args: Namespace, warehouse: Warehouse) -> None:
    """Score the zone-hours in a stored mart using the saved models."""
    mart = windows.read_window_mart(warehouse, _resolve_window(args.window))
    predictions.score_with_saved_models(mart, warehouse, _resolve_holidays(args))


def report(args: Namespace, warehouse: Warehouse) -> None:
    """Store and export a report on a stored mart, without reading raw rows."""
    reports = windows.StoredReports(
        warehouse, _resolve_window(args.window), _resolve_window(args.base)
    )
    windows.publish_report(reports, args.report).show(truncate=False)


def run(args: Namespace, warehouse: Warehouse) -> None:
    """Run or resume the full pipeline, from fetched feeds to the scored export. Fails if a trip month is missing."""
    feeds = _build_source(args, warehouse)
    window = _resolve_window(args.window)
    options = {
        "boosting": Boosting(trees=args.trees),
        "holidays": _resolve_holidays(args),
    }
    scheduled_run = chain.ScheduledRun(feeds, warehouse, args.run_id, window, **options)
    scheduled_run.run(args.through)
    if missing := scheduled_run.missing_months():
        raise MissingInputError(
            f"The results lack the trips of {', '.join(missing)}; resume the run once they arrive"
        )


def stream(args: Namespace, warehouse: Warehouse) -> None:
    """Run a streaming job that updates a live table from files arriving in the inbox directory."""
    inputs = _build_inputs(args, warehouse)
    window = _resolve_window(args.window)
    holidays = _resolve_holidays(args)
    options = {"warehouse": warehouse, "interval": args.interval}
    feed_streams = Arrivals(warehouse.spark, args.inbox, args.files_per_batch)
    trips = feed_streams.trips
    complaints = feed_streams.complaints

    def load_zones() -> DataFrame:
        return build_zone_dimension(inputs.zone_lookup())

    def load_weather() -> DataFrame:
        return weather_hourly(normalize_readings(inputs.weather_readings()))

    jobs = {
        "trips-hourly": lambda: stream_trips_hourly(trips(), **options),
        "borough-rate": lambda: stream_borough_rate(
            trips(), complaints(), load_zones(), **options
        ),
        "late-trips": lambda: monitor_late_trips(trips(), **options),
        "page-counts": lambda: stream_page_counts(
            feed_streams.complaint_pages(), **options
        ),
        "bursts": lambda: stream_bursts(complaints(), **options),
        "weather": lambda: stream_latest_weather(
            feed_streams.weather_payloads(), **options
        ),
        "gold": lambda: stream_gold(
            trips(),
            complaints(),
            load_zones(),
            load_weather(),
            window=window,
            **options,
        ),
        "predictions": lambda: stream_predictions(
            trips(),
            _aggregate_borough_complaints(inputs, window),
            load_zones(),
            window=window,
            holidays=holidays,
            **options,
        ),
        "alerts": lambda: stream_label_alerts(
            trips(),
            complaints(),
            load_zones(),
            window=window if args.window else None,
            holidays=holidays,
            **options,
        ),
    }
    await_queries(jobs[args.job]())


def query(args: Namespace, warehouse: Warehouse) -> int:
    """Run a named query on feeds or downloaded files, and preview or export the result."""
    if args.window and args.name not in get_windowed_queries():
        log.error(
            "%s takes no window; these queries do: %s",
            args.name,
            ", ".join(sorted(get_windowed_queries())),
        )
        return 1
    options = {"window": _resolve_window(args.window)} if args.window else {}
    result = get_named_queries()[args.name](warehouse.spark, args.data, **options)
    if args.export:
        export_csv(result, warehouse.export_folder(args.name))
    else:
        result.show(truncate=False)
    return 0


def compact(args: Namespace, warehouse: Warehouse) -> None:
    """Compact the small files that a stream has appended to a table. Stop that stream first."""
    getattr(warehouse, args.table).compact()


def superseded(_args: Namespace, warehouse: Warehouse) -> None:
    """List the table folders that hold no current rows, for a retention job to remove."""
    for name in Warehouse.table_names():
        for folder in getattr(warehouse, name).superseded_folders():
            print(folder)


def _build_source(args: Namespace, warehouse: Warehouse) -> Feeds | RawFiles:
    return (RawFiles if args.files else Feeds)(warehouse.spark, args.data)


def _build_inputs(args: Namespace, warehouse: Warehouse) -> marts.RawInputs:
    source = _build_source(args, warehouse)
    return chain.LandedInputs(source, warehouse) if args.landed else source


def _aggregate_borough_complaints(
    inputs: marts.RawInputs, window: DateWindow
) -> DataFrame:
    return count_complaints_by_borough_hour(
        filter_by_created_date(inputs.complaints(), window)
    )


def _resolve_window(dates: Sequence[date] | None) -> DateWindow:
    return DateWindow(*dates) if dates else MART_WINDOW


def _resolve_holidays(args: Namespace) -> Mapping[date, str]:
    return (
        {date.fromisoformat(day): name for day, name in args.holiday}
        if args.holiday
        else HOLIDAYS
    )


_DATE_RANGE_KWARGS = {
    "nargs": 2,
    "type": date.fromisoformat,
    "metavar": ("START", "END"),
}
_OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "folder of the tables, exports and models",
    },
    "--conf": {
        "nargs": 2,
        "action": "append",
        "metavar": ("KEY", "VALUE"),
        "help": "a Spark setting; repeatable",
    },
    "--data": {"required": True, "help": "folder of the feeds"},
    "--files": {
        "action": "store_true",
        "help": "the data folder holds downloaded files and not feeds",
    },
    "--landed": {
        "action": "store_true",
        "help": "read trips, complaints and weather from the raw stores",
    },
    "--window": {
        **_DATE_RANGE_KWARGS,
        "help": "dates of the mart, the end excluded; alerts have no default",
    },
    "--base": {
        **_DATE_RANGE_KWARGS,
        "help": "dates of the stored mart to compare with",
    },
    "--period": {
        "nargs": 2,
        "action": "append",
        "metavar": ("START", "END"),
        "help": "repeatable; default: all",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "load months again even if they are complete",
    },
    "--trees": {"type": int, "default": DEFAULT_BOOSTING_PARAMS.trees},
    "--holiday": {
        "nargs": 2,
        "action": "append",
        "metavar": ("DATE", "NAME"),
        "help": "repeatable",
    },
    "--mart": {"choices": ("basic", "main"), "default": "basic"},
    "--non-negative": {"nargs": "+", "metavar": "COLUMN"},
    "--not-null": {"nargs": "+", "metavar": "COLUMN"},
    "--through": {
        "choices": chain.STAGES,
        "default": chain.STAGES[-1],
        "help": "last stage to run",
    },
    "--inbox": {
        "required": True,
        "help": "folder with one subfolder of arriving files per feed",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--files-per-batch": {"type": int},
    "--export": {
        "action": "store_true",
        "help": "write CSV to the warehouse's exports",
    },
    "year": {"type": int},
    "months": {"type": int, "nargs": "+", "choices": range(1, 13), "metavar": "month"},
    "month": {"help": "YYYY-MM"},
    "run_id": {"help": "name of the run; give it again to resume"},
    "table": {
        "choices": Warehouse.table_names(),
        "metavar": "table",
        "help": "one of %(choices)s",
    },
    "report": {
        "choices": windows.REPORT_NAMES,
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "job": {"choices": STREAMS},
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
}

_SOURCE_OPTIONS = ("--data", "--files")
_INPUT_OPTIONS = (*_SOURCE_OPTIONS, "--landed")
_COMMANDS = {
    land_trips: (*_SOURCE_OPTIONS, "--overwrite", "year", "months"),
    land_complaints: (*_SOURCE_OPTIONS, "--period"),
    land_weather: (*_SOURCE_OPTIONS, "--period"),
    build_marts: (*_INPUT_OPTIONS, "--window"),
    build_basic: _INPUT_OPTIONS,
    refresh_gold: _INPUT_OPTIONS,
    merge_trips: _INPUT_OPTIONS,
    reload_trips: (*_SOURCE_OPTIONS, "month"),
    merge_requests: _SOURCE_OPTIONS,
    check: ("--mart", "--non-negative", "--not-null"),
    publish: (),
    train: ("--trees", "--holiday"),
    train_basic: ("--trees",),
    score: (*_INPUT_OPTIONS, "--window", "--holiday"),
    store_window: ("--window",),
    score_window: ("--window", "--holiday"),
    report: ("--window", "--base", "report"),
    run: (*_SOURCE_OPTIONS, "--window", "--trees", "--holiday", "--through", "run_id"),
    stream: (
        *_INPUT_OPTIONS,
        "--inbox",
        "--window",
        "--holiday",
        "--interval",
        "--files-per-batch",
        "job",
    ),
    query: ("--data", "--window", "--export", "name"),
    compact: ("table",),
    superseded: (),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="zonepulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        for option in ("--warehouse", "--conf", *options):
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 for a missing input, a failed month or a failed check."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonepulse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_spark_session(
        settings=dict(args.conf or ())
    )
    try:
        return args.command(args, Warehouse(spark, args.warehouse)) or 0
    except (MissingInputError, quality.QualityGateError) as error:
        log.error("%s", error)
        return 1
