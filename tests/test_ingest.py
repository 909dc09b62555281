"""Tests for ingestion and merge jobs: idempotency, error handling and recovery from interrupted runs."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest
from pyarrow import parquet
from pyspark.sql.functions import udf

from tests.compare import assert_same_rows
from tests.rows import (
    make_arrow_table,
    parse_datetime,
    make_complaint,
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
from zonepulse.operators.payloads import validate_payloads
from zonepulse.operators.trips import aggregate_trips_hourly
from zonepulse.plans import ingest, requests, trip_months
from zonepulse.plans.chain import ScheduledRun
from zonepulse.settings import DateWindow
from zonepulse.sources import schemas
from zonepulse.sources.feeds import Feeds
from zonepulse.sources.raw_files import RawFiles

NOVEMBER = ("2023-11-01", "2023-12-01")
TIMES = ["2023-10-06T20:00", "2023-10-06T21:00"]


def test_trip_ingestion_is_idempotent_and_isolates_failed_months(
    spark, tmp_path, warehouse
):
    for month in ("2023-10", "2023-11"):
        table = make_arrow_table(
            [make_trip("2003-01-01 00:00"), make_trip(None, month="x", total=-1.0)],
            schemas.TRIPS,
        )
        parquet.write_table(table, tmp_path / f"yellow_tripdata_{month}.parquet")
    # Intentionally corrupt Parquet file.
    (tmp_path / "yellow_tripdata_2023-09.parquet").write_text(
        "cut off during the download"
    )
    source = RawFiles(spark, str(tmp_path)).trip_month

    def ingest_months(months, **options):
        return [
            result.status
            for result in ingest.land_trip_months(
                source, warehouse, 2023, months, **options
            )
        ]

    assert ingest_months([10]) == ["loaded"]
    october_files = warehouse.raw_trips.read().inputFiles()
    with patch.object(
        warehouse.raw_trips, "_commit", side_effect=OSError("stopped by the test")
    ):
        assert ingest_months([11]) == ["failed"]
    assert ingest_months([8, 9, 10, 11]) == ["failed", "failed", "skipped", "loaded"]
    assert ingest_months([10, 11]) == ["skipped", "skipped"]
    assert ingest_months([11], overwrite=True) == ["loaded"]
    assert (
        values(warehouse.raw_trips.read(), "source_month")
        == ["2023-10"] * 2 + ["2023-11"] * 2
    )
    assert warehouse.raw_trips.read(["2023-10"]).inputFiles() == october_files


@pytest.mark.parametrize("order", [(10, 11), (11, 10)])
def test_raw_trips_supports_schema_evolution(spark, tmp_path, warehouse, order):
    base = make_arrow_table(
        [make_trip("2023-10-06 20:00", tip_amount=2.0)], schemas.TRIPS
    ).drop_columns("source_month")
    tables_by_month = {
        "2023-10": base.append_column("airport_fee", [[1.25]]).append_column(
            "Cab No.", [["7"]]
        ),
        "2023-11": base.append_column("Airport_fee", [[1.75]]).drop_columns(
            "tip_amount"
        ),
        "2023-12": base.append_column("airport_fee", [["waived"]]),
    }
    for month, table in tables_by_month.items():
        parquet.write_table(table, tmp_path / f"yellow_tripdata_{month}.parquet")
    source = RawFiles(spark, str(tmp_path)).trip_month
    *_, rejected = (
        ingest.land_trip_months(source, warehouse, 2023, [month])[0]
        for month in (*order, 12)
    )
    stored = values(
        warehouse.raw_trips.read(),
        "source_month",
        "tip_amount",
        "airport_fee",
        "`cab no.`",
    )
    assert stored == [("2023-10", 2.0, 1.25, "7"), ("2023-11", None, 1.75, None)]
    assert rejected.status == "failed" and "airport_fee" in str(rejected.error)


def test_each_page_is_read_once_for_both_records_and_rejects(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda body: read_count.add(1) or body)
    # The second page body is intentionally malformed.
    pages = [
        make_complaint_page(1, [make_complaint_record("1", "2023-10-02")]),
        make_complaint_page(2, '[{"unique_key":"2"}],null]} <html>Busy'),
    ]
    pages_df = make_df(spark, pages, schemas.COMPLAINT_PAGES).withColumn(
        "body", counting_udf("body")
    )
    ingest.land_complaint_pages(pages_df, warehouse)
    assert (read_count.value, values(warehouse.rejected_pages.read(), "page_id")) == (
        2,
        [2],
    )


def test_complaint_rerun_overwrites_only_requested_periods(spark, warehouse):
    def ingest_pages(pages, periods=None):
        return ingest.land_complaint_pages(
            make_df(spark, pages, schemas.COMPLAINT_PAGES), warehouse, periods
        )

    edge_cases = [
        make_complaint_record("on start", "2023-10-01"),
        make_complaint_record("on end", "2023-11-01"),
    ]
    edge_cases += [make_complaint_record("other type", "2023-10-02", "Pothole")]
    ingest_pages(
        [
            make_complaint_page(1, edge_cases),
            make_complaint_page(
                2, [make_complaint_record("old", "2023-11-02")], *NOVEMBER
            ),
            make_complaint_page(3, "[{"),
            make_complaint_page(4, None, *NOVEMBER),
        ]
    )
    assert values(warehouse.rejected_pages.read(), "page_id") == [3, 4]

    rerun_pages = [
        make_complaint_page(
            4,
            [
                make_complaint_record("later", "2023-11-04"),
                make_complaint_record("new", "2023-11-03"),
            ],
            *NOVEMBER,
        ),
        make_complaint_page(5, edge_cases * 2),
    ]
    assert ingest_pages(rerun_pages, [NOVEMBER]) == ["2023-11-01_to_2023-12-01"]
    assert ingest_pages([make_complaint_page(6, edge_cases[1:])]) == []
    assert values(warehouse.raw_complaints.read(), "unique_key") == [
        "later",
        "new",
        "on start",
    ]
    assert values(warehouse.rejected_pages.read(), "page_id") == [3]


def test_weather_validation_reports_first_failed_check(spark):
    # These responses are intentionally malformed.
    cases = [
        (
            make_weather_payload(0, None, start="2023-10-6"),
            ("bad_period", None, None, None),
        ),
        (
            make_weather_payload(1, make_weather_body(TIMES) + " x"),
            ("unreadable", None, None, None),
        ),
        (
            make_weather_payload(2, make_weather_body(TIMES, math.nan)),
            ("unreadable", None, None, None),
        ),
        (make_weather_payload(3, '{"error":true}'), ("no_data", 0, 0, 0)),
        (
            make_weather_payload(4, make_weather_body(TIMES, time={"first": TIMES})),
            ("no_data", 0, 0, 2),
        ),
        (
            make_weather_payload(5, make_weather_body(TIMES, "warm", snowfall=None)),
            ("uneven", 2, 0, 2),
        ),
        (
            make_weather_payload(6, make_weather_body(TIMES, "NaN")),
            ("bad_value", 2, 2, 2),
        ),
        (
            make_weather_payload(7, make_weather_body(TIMES, True)),
            ("bad_value", 2, 2, 2),
        ),
        (
            make_weather_payload(8, make_weather_body(TIMES, weathercode=[1, 2.5])),
            ("bad_value", 2, 2, 2),
        ),
        (
            make_weather_payload(9, make_weather_body([20231006])),
            ("bad_value", 1, 1, 1),
        ),
        (
            make_weather_payload(
                10, make_weather_body([None, "2023-10-06"], None, snowfall=[0, 1e-3])
            ),
            ("ok", 2, 2, 2),
        ),
        (
            make_weather_payload(11, make_weather_body(TIMES) + ",null]} <html>Busy"),
            ("unreadable", None, None, None),
        ),
    ]
    validated_df = validate_payloads(
        make_df(spark, [row for row, _ in cases], schemas.WEATHER_PAYLOADS)
    )
    actual = values(
        validated_df, "payload_id", "status", "time_count", "shortest", "longest"
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_latest_valid_weather_payload_overwrites_its_period(spark, warehouse):
    def ingest_payloads(payloads, periods=None):
        return ingest.land_weather_payloads(
            make_df(spark, payloads, schemas.WEATHER_PAYLOADS), warehouse, periods
        )

    ingest_payloads(
        [
            make_weather_payload(1, make_weather_body(TIMES[:1], 1.0)),
            make_weather_payload(
                2, make_weather_body(TIMES[:1], 2.0), end="2023-10-07"
            ),
        ]
    )
    new_payloads = [
        make_weather_payload(3, make_weather_body(TIMES, 3.0)),
        make_weather_payload(4, make_weather_body(TIMES, 4.0)),
        make_weather_payload(
            5, make_weather_body(TIMES, 5.0), fetched="2023-10-07 00:00"
        ),
        make_weather_payload(6, "{}", fetched="2023-12-01 00:00"),
        make_weather_payload(7, make_weather_body(TIMES, 7.0), end="2023-10-07"),
    ]
    assert ingest_payloads(new_payloads, [("2023-10-06", "2023-10-06")]) == [
        "2023-10-06_2023-10-06"
    ]
    assert ingest_payloads(new_payloads[:1]) == []
    assert values(warehouse.raw_weather.read(), "temperature_2m", "reading_index") == [
        (2.0, 0),
        (4.0, 0),
        (4.0, 1),
    ]
    assert values(warehouse.rejected_payloads.read(), "payload_id", "status") == [
        (6, "no_data")
    ]


@pytest.mark.parametrize(
    "period", [("20231006", "2023-10-07"), ("2023-10-06", "2023-02-30"), NOVEMBER[::-1]]
)
def test_rejects_invalid_requested_periods(spark, warehouse, period):
    with pytest.raises(ValueError, match="YYYY-MM-DD|ends before"):
        ingest.land_weather_payloads(
            make_df(spark, [], schemas.WEATHER_PAYLOADS), warehouse, [period]
        )


def test_month_merge_is_order_independent_and_idempotent(spark, odd_dir, warehouse):
    trips = Feeds(spark, odd_dir).trips()
    trip_months.merge_trip_months(trips, warehouse, ["2024-01", "2023-10"])
    with stop_before_commit(warehouse.merged_trips_hourly):
        trip_months.merge_trip_months(trips, warehouse, ["2023-11"])
    assert trip_months.merge_trip_months(
        trips, warehouse, ["2023-10", "2023-12", "2023-09"]
    ) == ["2023-12", "2023-09"]
    assert trip_months.merge_trip_months(trips, warehouse, ["2023-11"]) == ["2023-11"]
    assert trip_months.merge_trip_months(trips, warehouse, ["2023-11"]) == []
    expected = aggregate_trips_hourly(trips)
    assert_same_rows(
        warehouse.merged_trips_hourly.read().select(*expected.columns), expected
    )


def test_month_reload_replaces_old_rows_in_raw_and_merged_tables(spark, warehouse):
    original_trips = [
        make_trip("2023-10-06 20:00", distance=0.1),
        make_trip("2023-10-06 20:10", distance=math.inf, total=1e20, month="2023-11"),
        make_trip("2003-01-01 00:00", month="2023-11"),
        make_trip(None, month="2023-11"),
    ]
    months = warehouse.raw_trips.replace_partitions(
        make_df(spark, original_trips, schemas.TRIPS)
    )
    trip_months.merge_trip_months(warehouse.raw_trips.read(), warehouse, months)
    october_files = warehouse.raw_trips.read(["2023-10"]).inputFiles()

    corrected_df = make_df(spark, [make_trip("2023-11-02 08:00")], schemas.TRIPS)
    with stop_before_commit(warehouse.merged_trips_hourly):
        trip_months.reload_trip_month(corrected_df, warehouse, "2023-11")
    assert values(warehouse.merged_trips_hourly.read(), "trips") == [1, 1, 2]
    for _ in range(2):
        trip_months.reload_trip_month(corrected_df, warehouse, "2023-11")
        assert values(
            warehouse.merged_trips_hourly.read(),
            "pickup_hour",
            "trips",
            "avg_trip_distance",
            "revenue",
        ) == [
            (parse_datetime("2023-10-06 20:00"), 1, 0.1, 10.0),
            (parse_datetime("2023-11-02 08:00"), 1, 1.0, 10.0),
        ]
    assert (
        warehouse.raw_trips.read().count(),
        warehouse.raw_trips.read(["2023-10"]).inputFiles(),
    ) == (2, october_files)


def test_page_merge_is_idempotent_and_keeps_latest_version(spark, warehouse):
    def merge_pages(*pages):
        requests.merge_request_pages(
            make_df(spark, pages, schemas.COMPLAINT_PAGES), warehouse
        )

    def read_requests():
        return values(
            requests.current_requests(warehouse),
            "unique_key",
            "agency",
            "origin",
            "versions",
        )

    initial_complaints = [
        make_complaint("1", "pending", period="b", agency="latest period"),
        make_complaint("1", "2023-10-02", period="a", closed_date="2023-10-09"),
        make_complaint("7000000002", "2023-10-02", agency="landed"),
    ]
    requests.initialize_requests(
        make_df(spark, initial_complaints, schemas.COMPLAINTS), warehouse
    )
    newer_page = make_complaint_page(
        9,
        [
            make_complaint_record("7000000002", "2023-10-02", agency="first"),
            make_complaint_record("7000000002", "2023-10-02"),
        ],
    )
    older_page = make_complaint_page(
        5,
        [
            make_complaint_record(key, "2023-10-02", agency="older")
            for key in ("7000000002", "3", None)
        ],
    )
    with stop_before_commit(warehouse.current_requests):
        merge_pages(older_page)
    assert read_requests() == [
        ("1", "latest period", "landed", 2),
        ("7000000002", "landed", "landed", 1),
    ]

    merge_pages(newer_page)
    merge_pages(older_page, newer_page)
    merge_pages(older_page, newer_page)
    assert read_requests() == [
        ("1", "latest period", "landed", 2),
        ("3", "older", "page", 1),
        ("7000000002", None, "page", 4),
    ]


def test_run_aborts_on_failure_and_resumes_from_failed_stage(spark, odd_dir, warehouse):
    window = DateWindow(date(2023, 12, 1), date(2024, 2, 1))
    run = ScheduledRun(Feeds(spark, odd_dir), warehouse, "nightly", window)
    with stop_before_commit(warehouse.raw_weather):
        run.run(through="gold")
    assert not warehouse.silver_taxi_hourly.exists()
    assert run.run(through="gold") == ["weather", "silver", "gold"]
    assert run.run(through="gold") == []
    assert (
        warehouse.raw_trips.partitions()
        == warehouse.gold.partitions()
        == ["2023-12", "2024-01"]
    )


def test_resume_propagates_late_arriving_month_and_window_change_to_gold(
    spark, tmp_path, warehouse
):
    trips = [make_trip("2023-10-06 20:00"), make_trip("2023-11-06 20:00")]
    window = DateWindow(date(2023, 10, 1), date(2023, 12, 1))
    run = ScheduledRun(
        Feeds(spark, write_feeds(tmp_path / "old", taxi_trips=trips[:1])),
        warehouse,
        "nightly",
        window,
    )
    run.run(through="gold")
    assert (run.run(through="gold"), run.missing_months()) == (["trips"], ["2023-11"])

    run = replace(
        run, feeds=Feeds(spark, write_feeds(tmp_path / "late", taxi_trips=trips))
    )
    assert (run.run(through="gold"), run.missing_months()) == (
        ["trips", "silver", "gold"],
        [],
    )
    assert warehouse.gold.partitions() == ["2023-10", "2023-11"]
    assert replace(run, window=replace(window, start=date(2023, 11, 1))).run(
        through="gold"
    ) == ["gold"]
    assert warehouse.gold.partitions() == ["2023-11"]
