"""Test streaming output after each micro-batch, covering late data, duplicates and mid-batch failures."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.odd_feeds import make_edge_case_rows
from tests.rows import (
    parse_datetime,
    make_complaint,
    append_feed_file,
    make_df,
    make_complaint_page,
    make_weather_payload,
    make_complaint_record,
    stop_before_commit,
    make_trip,
    values,
    make_weather_body,
    write_feeds,
)
from zonepulse.models.boosting import Boosting
from zonepulse.models.features import MAIN_SPECS
from zonepulse.operators import bursts
from zonepulse.plans import predictions
from zonepulse.queries.hourly import TRIPS_HOURLY_SQL
from zonepulse.queries.marts import GOLD_FEATURES_SQL
from zonepulse.queries.views import Views
from zonepulse.settings import DateWindow
from zonepulse.sources.table import Table
from zonepulse.streaming import alerts, complaints, marts, trips, weather
from zonepulse.streaming.batches import Arrivals, await_queries

ZONES = [
    (1, "North", "Docks", "Core"),
    (2, "North", "Park", "Core"),
    (3, "South", "Hill", "Outer"),
]
ZONE_SCHEMA = "zone_id bigint, borough string, zone_name string, service_zone string"


class Inbox(Arrivals):
    def put(self, **rows_by_feed):
        return [
            append_feed_file(Path(self.folder), feed, feed_rows)
            for feed, feed_rows in rows_by_feed.items()
        ]


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


def test_hourly_trips_are_counted_exactly_once_regardless_of_file_age(
    inbox, warehouse, odd_dir
):
    def run_stream():
        await_queries(
            trips.stream_trips_hourly(
                replace(inbox, files_per_batch=1).trips(), warehouse
            )
        )

    rows = make_edge_case_rows()["taxi_trips"]
    inbox.put(taxi_trips=rows[0::3])
    run_stream()
    inbox.put(taxi_trips=rows[1::3])
    (backdated_file,) = inbox.put(taxi_trips=rows[2::3])
    os.utime(backdated_file, (86_400, 86_400))
    with stop_before_commit(warehouse.live_trips_hourly):
        run_stream()
    run_stream()
    assert_same_rows(
        warehouse.live_trips_hourly.read(), run_sql(TRIPS_HOURLY_SQL, odd_dir)
    )


def test_stream_with_trigger_interval_keeps_ingesting_new_files(
    inbox, warehouse, tmp_path
):
    inbox.put(taxi_trips=[make_trip("2023-10-06 20:00")])
    query = trips.stream_trips_hourly(
        inbox.trips(), warehouse, interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        staged_file = append_feed_file(
            tmp_path, "taxi_trips", [make_trip("2023-10-06 20:30")]
        )
        staged_file.rename(Path(inbox.folder, "taxi_trips", staged_file.name))
        # The first call may return based on a file listing that started before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.live_trips_hourly.read(), "trips") == [2]


def test_borough_rate_updates_when_either_stream_receives_data(spark, inbox, warehouse):
    def run_stream():
        zones_df = make_df(spark, ZONES, ZONE_SCHEMA)
        await_queries(
            trips.stream_borough_rate(
                inbox.trips(), inbox.complaints(), zones_df, warehouse
            )
        )
        return values(warehouse.live_borough_rate.read())

    hour = parse_datetime("2023-10-06 20:00")
    inbox.put(
        taxi_trips=[],
        complaints=[
            make_complaint("1", "2023-10-06T20:30", borough="north"),
            make_complaint("2", None),
        ],
    )
    assert run_stream() == [(hour, "NORTH", 0, 1, None)]
    inbox.put(
        taxi_trips=[make_trip("2023-10-06 20:05", zone) for zone in (1, 2, 3, 99)]
    )
    assert run_stream() == [(hour, "NORTH", 2, 1, 50.0), (hour, "SOUTH", 1, 0, 0.0)]


def test_late_trips_are_reported_once_across_part_files(inbox, warehouse):
    def run_stream():
        await_queries(trips.monitor_late_trips(inbox.trips(), warehouse))

    inbox.put(
        taxi_trips=[
            make_trip("2023-10-06 20:00", None),
            make_trip("2023-11-02 08:00", month="2023-10"),
        ]
    )
    run_stream()
    late_trips = [
        make_trip("2023-10-06 20:30", zone, month="2023-11") for zone in (None, 2)
    ]
    inbox.put(
        taxi_trips=[
            *late_trips,
            make_trip("2023-11-02 08:10"),
            make_trip(None, month="2023-11"),
        ]
    )
    with stop_before_commit(warehouse.live_zone_hours_seen):
        run_stream()
    run_stream()
    inbox.put(taxi_trips=late_trips)
    run_stream()
    assert values(trips.build_late_trip_report(warehouse)) == [
        ("2023-10", "2023-10", "on_time", 1, 0, 1),
        ("2023-10", "2023-11", "future", 1, 0, 1),
        ("2023-11", "2023-10", "late", 4, 1, 1),
        ("2023-11", "2023-11", "on_time", 1, 1, 0),
    ]


def test_retried_pages_increment_only_delivery_count(inbox, warehouse):
    def run_stream():
        await_queries(complaints.stream_page_counts(inbox.complaint_pages(), warehouse))

    records = [
        make_complaint_record("1", "2023-10-06T20:10"),
        make_complaint_record("1", "2023-10-06T20:50", borough="north"),
    ]
    records += [
        make_complaint_record("1", "2023-10-06T20:10", borough=None),
        make_complaint_record(None, "2023-10-06T20:10"),
    ]
    inbox.put(
        complaint_pages=[make_complaint_page(1, records), make_complaint_page(2, "[{")]
    )
    with stop_before_commit(warehouse.live_page_keys):
        run_stream()
    run_stream()
    inbox.put(
        complaint_pages=[
            make_complaint_page(
                3, [*records, make_complaint_record("2", "2023-10-06T20:00")]
            )
        ]
    )
    run_stream()
    counts_df = warehouse.live_page_counts.read()
    assert values(counts_df, "borough", "complaints", "deliveries") == [
        (None, 1, 2),
        ("NORTH", 2, 5),
    ]
    assert values(warehouse.live_rejected_pages.read(), "page_id", "body") == [
        (2, "[{")
    ]


def test_late_complaint_merges_bursts_across_month_boundary(inbox, warehouse):
    def write_complaints(*rows):
        inbox.put(
            complaints=[
                make_complaint(key, time, latitude="33.2", longitude="-41.6")
                for key, time in rows
            ]
        )

    def run_stream():
        await_queries(complaints.stream_bursts(inbox.complaints(), warehouse))
        return values(
            warehouse.live_bursts.read(), "burst_start", "burst_end", "requests"
        )

    old_burst = (parse_datetime("2023-09-01"), parse_datetime("2023-09-01"), 3)
    burst_start = parse_datetime("2023-10-31 22:00")
    burst_end = parse_datetime("2023-11-01 01:30")
    write_complaints(
        *[(key, "2023-09-01") for key in "xyz"],
        ("a", "2023-10-31T22:00"),
        ("b", "2023-10-31T23:00"),
    )
    write_complaints(
        ("c", "2023-10-31T23:30"), ("a", "2023-11-01T01:30"), ("d", "2023-11-01T01:30")
    )
    write_complaints(("e", "2023-11-01T02:30:00.001"))
    assert run_stream() == [
        old_burst,
        (burst_start, parse_datetime("2023-10-31 23:30"), 3),
    ]

    write_complaints(("b", "2023-11-01T00:30"))
    with stop_before_commit(warehouse.live_bursts):
        run_stream()
    assert run_stream() == [old_burst, (burst_start, burst_end, 4)]

    existing_files = {
        *warehouse.live_runs.read().inputFiles(),
        *warehouse.live_bursts.read().inputFiles(),
    }
    write_complaints(("f", "2023-01-05T10:00"))
    assert run_stream() == [old_burst, (burst_start, burst_end, 4)]
    assert existing_files < {
        *warehouse.live_runs.read().inputFiles(),
        *warehouse.live_bursts.read().inputFiles(),
    }


@pytest.mark.parametrize("broadcast_limit", [0, bursts.MAX_BROADCAST_HOURS])
def test_bursts_match_brute_force_in_any_arrival_order(
    inbox, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(bursts, "MAX_BROADCAST_HOURS", broadcast_limit)
    rng = Random(broadcast_limit)
    times = [
        parse_datetime("2023-10-30") + timedelta(minutes=20 * step)
        for step in range(300)
    ]
    rows = [
        (rng.choice("11123"), rng.choice(times), str(rng.randrange(40)))
        for _ in range(400)
    ]
    for batch_rows in (rows[:250], rows[250:251], rows[240:]):
        inbox.put(
            complaints=[
                make_complaint(key, str(time), latitude=lat, longitude="9")
                for lat, time, key in batch_rows
            ]
        )
    await_queries(
        complaints.stream_bursts(
            replace(inbox, files_per_batch=1).complaints(), warehouse
        )
    )

    sessions = []
    for latitude, time, key in sorted(rows):
        if (
            not sessions
            or sessions[-1]["latitude"] != latitude
            or time - sessions[-1]["end"] > timedelta(hours=1)
        ):
            sessions.append({"latitude": latitude, "start": time, "keys": set()})
        sessions[-1]["end"] = time
        sessions[-1]["keys"].add(key)
    expected = [
        (
            session["latitude"],
            "9",
            session["start"],
            session["end"],
            len(session["keys"]),
        )
        for session in sessions
    ]
    assert values(warehouse.live_bursts.read()) == [
        session for session in expected if session[-1] >= 3
    ]


@pytest.fixture(
    params=[0, bursts.MAX_BROADCAST_HOURS], ids=["large_batches", "small_batches"]
)
def bursts_after(request, inbox, warehouse, monkeypatch):
    """Return a helper that streams synthetic (key, time, latitude) complaints and returns the stored bursts."""
    monkeypatch.setattr(bursts, "MAX_BROADCAST_HOURS", request.param)

    def run_stream(*rows):
        if rows:
            inbox.put(
                complaints=[
                    make_complaint(key, time, latitude=lat, longitude="9")
                    for key, time, lat in rows
                ]
            )
        await_queries(complaints.stream_bursts(inbox.complaints(), warehouse))
        return values(
            warehouse.live_bursts.read(),
            "latitude",
            "burst_start",
            "burst_end",
            "requests",
        )

    return run_stream


def test_complaint_batch_does_not_read_its_own_output(
    bursts_after, warehouse, monkeypatch
):
    bursts_after(
        ("a", "2023-10-06T20:00", "1"),
        ("b", "2023-10-06T20:30", "1"),
        ("c", "2023-10-06T20:30", "2"),
    )
    event_files, session_files = (
        table.read().inputFiles()
        for table in (warehouse.live_sightings, warehouse.live_runs)
    )
    original_read, files_read = Table.read, []

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        files_read.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    assert bursts_after(("d", "2023-10-06T21:15", "1")) == [
        ("1", parse_datetime("2023-10-06 20:00"), parse_datetime("2023-10-06 21:15"), 3)
    ]
    session_scan_count = 2 if bursts.MAX_BROADCAST_HOURS else 1
    assert sorted(files_read) == sorted(
        event_files
        + session_files * session_scan_count
        + original_read(warehouse.live_bursts).inputFiles()
    )


def test_extending_burst_from_previous_month_preserves_other_bursts(bursts_after):
    earlier_rows = [(key, "2023-10-05T10:00", lat) for key in "xyz" for lat in "123"]
    bursts_after(
        *earlier_rows,
        ("a", "2023-10-31T23:30", "1"),
        ("b", "2023-11-01T00:20", "1"),
        ("c", "2023-11-01T01:10", "1"),
    )
    unchanged_bursts = [
        (lat, parse_datetime("2023-10-05 10:00"), parse_datetime("2023-10-05 10:00"), 3)
        for lat in "123"
    ]
    extended_burst = (
        "1",
        parse_datetime("2023-10-31 23:30"),
        parse_datetime("2023-11-01 02:00"),
        4,
    )
    assert bursts_after(
        ("d", "2023-11-01T02:00", "1"), ("e", "2023-11-02", "2")
    ) == sorted([*unchanged_bursts, extended_burst])


@pytest.mark.parametrize("table", ["live_runs", "live_bursts", "live_sightings"])
def test_burst_extends_into_next_month_after_failure_at_any_commit(
    bursts_after, warehouse, table
):
    burst_start = parse_datetime("2023-10-31 23:30")
    assert bursts_after(*[(key, "2023-10-31T23:30", "1") for key in "abc"]) == [
        ("1", burst_start, burst_start, 3)
    ]
    with stop_before_commit(getattr(warehouse, table)):
        bursts_after(("a", "2023-11-01T00:10", "1"), ("d", "2023-11-01T00:30", "1"))
    assert bursts_after() == [("1", burst_start, parse_datetime("2023-11-01 00:30"), 4)]
    assert bursts_after(("e", "2023-11-01T01:30", "1")) == [
        ("1", burst_start, parse_datetime("2023-11-01 01:30"), 5)
    ]


def test_duplicate_and_null_keys_extend_burst_without_adding_requests(
    bursts_after, warehouse
):
    invalid_rows = [
        ("u", None, "1"),
        ("v", "pending", "1"),
        ("w", "2023-10-06T20:00", None),
        ("x", "2023-10-06", ""),
    ]
    assert bursts_after(*invalid_rows) == []
    rows = [(key, "2023-10-06T20:00", "1") for key in ("a", "a", "", None)] + [
        (None, "2023-10-06T20:00", "2")
    ]
    assert bursts_after(*rows, ("a", "2023-10-06T20:40", "1")) == []
    assert values(warehouse.live_runs.read(), "latitude", "requests") == [
        ("1", 2),
        ("2", 0),
    ]
    expected = [
        ("1", parse_datetime("2023-10-06 20:00"), parse_datetime("2023-10-06 22:40"), 3)
    ]
    assert (
        bursts_after(
            *rows, (None, "2023-10-06T21:40", "1"), ("b", "2023-10-06T22:40", "1")
        )
        == expected
    )
    assert bursts_after(*invalid_rows) == expected


def test_stale_weather_payload_does_not_overwrite_newer_readings(inbox, warehouse):
    def run_stream():
        await_queries(
            weather.stream_latest_weather(inbox.weather_payloads(), warehouse)
        )

    times = ["2023-10-06T20:00", "2023-10-06T20:00", "2023-10-06T21:00"]
    latest_body = make_weather_body(
        times,
        temperature_2m=[1.0, 2.0, None],
        precipitation=[0, 0, None],
        snowfall=[0, 0, None],
    )
    inbox.put(weather_payloads=[make_weather_payload(1, latest_body)])
    run_stream()
    inbox.put(
        weather_payloads=[
            make_weather_payload(
                2, make_weather_body(times, 9.0), fetched="2023-10-07 00:00"
            ),
            make_weather_payload(3, "{}"),
        ]
    )
    with stop_before_commit(warehouse.live_weather):
        run_stream()
    run_stream()
    assert values(weather.read_latest_weather(warehouse), "temp_c", "payload_id") == [
        (2.0, 1),
        (9.0, 2),
    ]
    assert values(
        warehouse.live_rejected_payloads.read(), "payload_id", "status", "body"
    ) == [(3, "no_data", "{}")]


def test_live_mart_matches_full_rebuild_after_each_batch(
    spark, inbox, warehouse, odd_dir, tmp_path
):
    views = Views(spark, odd_dir)
    rows_by_feed = make_edge_case_rows()

    def run_stream():
        streams = inbox.trips(), inbox.complaints()
        await_queries(
            marts.stream_gold(
                *streams, views.zones(), views.hourly_weather(), warehouse
            )
        )

    first_batch = {
        "taxi_trips": rows_by_feed["taxi_trips"][:300],
        "complaints": rows_by_feed["complaints"][:200],
    }
    inbox.put(**first_batch)
    run_stream()
    assert_same_rows(
        warehouse.live_gold.read(),
        run_sql(
            GOLD_FEATURES_SQL, write_feeds(tmp_path, **{**rows_by_feed, **first_batch})
        ),
    )

    inbox.put(taxi_trips=rows_by_feed["taxi_trips"][300:])
    with stop_before_commit(warehouse.live_gold):
        run_stream()
    run_stream()
    inbox.put(complaints=rows_by_feed["complaints"][200:])
    run_stream()
    assert_same_rows(warehouse.live_gold.read(), run_sql(GOLD_FEATURES_SQL, odd_dir))
    valid_count = sum(values(views.borough_complaints(), "borough_complaints_total"))
    assert (
        warehouse.live_unreadable_complaints.read().count()
        == len(rows_by_feed["complaints"]) - valid_count
    )


def test_final_live_predictions_match_batch_scoring_with_latest_models(
    spark, inbox, warehouse, odd_dir
):
    views = Views(spark, odd_dir)
    window = DateWindow(date(2023, 12, 1), date(2024, 2, 1))
    rows = make_edge_case_rows()["taxi_trips"]
    for num_trees, batch_rows in [
        (1, rows[:700]),
        (3, rows[700:720]),
        (None, rows[720:]),
    ]:
        if num_trees:
            predictions.train_models(
                MAIN_SPECS, views.main_examples(), warehouse, Boosting(trees=num_trees)
            )
        inbox.put(taxi_trips=batch_rows)
        trip_stream = inbox.trips()
        await_queries(
            marts.stream_predictions(
                trip_stream,
                views.borough_complaints(),
                views.zones(),
                warehouse,
                window,
            )
        )
    expected_df = predictions.score_with_saved_models(
        views.modelling_mart(window), warehouse
    )
    assert_same_rows(
        warehouse.live_predictions.read().select(*expected_df.columns), expected_df
    )


def test_alerts_are_emitted_only_for_changed_labels(spark, inbox, warehouse):
    def run_stream():
        streams = (inbox.trips(), inbox.complaints())
        zones_df = make_df(spark, ZONES, ZONE_SCHEMA)
        await_queries(
            alerts.stream_label_alerts(
                *streams, zones_df, warehouse, boosting=Boosting(trees=1)
            )
        )

    days = ["2023-10-05", "2023-10-06", "2023-10-07"]
    inbox.put(
        taxi_trips=[
            make_trip(f"{day} 22:00", zone) for day in days for zone in (1, 1, 1, 2, 3)
        ],
        complaints=[
            make_complaint("1", f"{day}T22:10", borough="SOUTH") for day in days
        ],
    )
    run_stream()
    inbox.put(complaints=[make_complaint("2", "2023-10-07T22:20")] * 8)
    with stop_before_commit(warehouse.live_alerts):
        run_stream()
    run_stream()
    assert values(
        warehouse.live_alerts.read(),
        "batch_id",
        "zone_id",
        "previous_cluster",
        "zone_cluster",
    ) == [
        (0, 1, None, "High Demand, Low Risk"),
        (0, 2, None, "Low Demand, Low Risk"),
        (0, 3, None, "High Demand, High Risk"),
        (1, 1, "High Demand, Low Risk", "High Demand, High Risk"),
        (1, 2, "Low Demand, Low Risk", "Low Demand, High Risk"),
    ]

    inbox.put(
        taxi_trips=[make_trip("2023-10-08 22:00", zone) for zone in (1, 1, 1, 2, 3)]
    )
    run_stream()
    train_sizes_df = (
        warehouse.live_alerts.read().select("batch_id", "model_train_rows").distinct()
    )
    assert values(train_sizes_df) == [(0, 4), (1, 4), (2, 7)]


def test_live_labels_advance_to_new_months_and_match_batch_scoring(
    spark, inbox, warehouse, tmp_path
):
    rng, boosting = Random(2), Boosting(trees=2)
    future_dated_trip = make_trip("2031-05-01 22:00", 1, month="2023-12")
    ingested_rows = {"taxi_trips": [], "complaints": []}
    for month, outlier_trips in (("2023-12", [future_dated_trip]), ("2024-01", [])):
        nights = [f"{month}-{day:02} 22:00" for day in range(1, 8)]
        busiest_zone = 1 if outlier_trips else 2
        batch_rows = {
            "taxi_trips": outlier_trips
            + [
                make_trip(night, zone)
                for night in nights
                for zone in (1, 2, 3, *[busiest_zone] * 5)
            ],
            "complaints": [
                make_complaint(
                    "1", rng.choice(nights), borough=ZONES[2 * busiest_zone - 2][1]
                )
                for _ in range(30)
            ],
        }
        ingested_rows = {
            feed: ingested_rows[feed] + batch_rows[feed] for feed in batch_rows
        }
        inbox.put(**batch_rows)
        streams = (inbox.trips(), inbox.complaints())
        zones_df = make_df(spark, ZONES, ZONE_SCHEMA)
        await_queries(
            alerts.stream_label_alerts(*streams, zones_df, warehouse, boosting=boosting)
        )

    alert_rows = values(
        warehouse.live_alerts.read(), "batch_id", "hour", "zone_id", "zone_cluster"
    )
    assert {row[:2] for row in alert_rows if row[2] == 1} == {
        (0, parse_datetime("2023-12-07 22:00")),
        (1, parse_datetime(nights[-1])),
    }
    warehouse.gold.replace(
        Views(
            spark, write_feeds(tmp_path, **ingested_rows, zone_lookup=ZONES)
        ).main_mart(DateWindow(date.min, date.max))
    )
    scored_rows = values(
        predictions.train_and_score(warehouse, boosting),
        "hour",
        "zone_id",
        "zone_cluster",
    )
    assert dict(row[2:] for row in alert_rows) == dict(
        row[1:] for row in scored_rows if row[0] == parse_datetime(nights[-1])
    )
