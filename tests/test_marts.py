"""Tests for the main and basic marts against hand-computed values, and for the jobs that write them."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    parse_datetime,
    make_complaint,
    make_df,
    make_weather_reading,
    stop_before_commit,
    make_trip,
    values,
    write_feeds,
    make_zone,
)
from zonepulse.operators import marts as mart_ops
from zonepulse.operators.quality import Rules
from zonepulse.plans import marts, quality, trip_months
from zonepulse.plans.chain import LandedInputs
from zonepulse.queries.marts import FeedsAsOf
from zonepulse.queries.views import Views
from zonepulse.settings import DateWindow
from zonepulse.sources import schemas
from zonepulse.sources.raw_files import RawFiles
from zonepulse.sources.storage import MissingInputError
from zonepulse.sources.warehouse import Warehouse

EIGHT = parse_datetime("2023-10-06 20:00")
ELEVEN = parse_datetime("2023-10-06 23:00")


@pytest.fixture
def views(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path / "feeds",
        taxi_trips=[
            make_trip("2023-09-30 23:30"),
            make_trip("2023-10-06 20:05", 1, 2.0, 10.0),
            make_trip("2023-10-06 20:55", 1, 4.0, 30.0, month="2023-11"),
            make_trip("2023-10-06 20:10", 2, 1.0, 8.0),
            make_trip("2023-10-06 20:20", 2, 3.0, 12.0),
            make_trip("2023-10-06 20:30", 3, 0.0, 9.0),
            make_trip("2023-10-06 20:40", 3, 5.0, -9.0),
            make_trip("2023-10-06 20:45", 99, 6.0, 25.0, month="2023-11"),
            make_trip("2023-10-06 23:00", 1, 1.0, 7.0),
            make_trip("2024-01-01 00:00"),
        ],
        complaints=[
            *[make_complaint("1", "2023-10-06T20:10", incident_zip="00101")] * 3,
            make_complaint(
                "2",
                "2023-10-06T20:20",
                "Disorderly Youth",
                "north",
                incident_zip="00102",
            ),
            make_complaint("3", "2023-10-06T20:30", "Noise - Vehicle", "SOUTH"),
            make_complaint("4", "pending"),
        ],
        weather_readings=[
            make_weather_reading("2023-10-06 20:00", 10.0),
            make_weather_reading("2023-10-06 20:00", 12.0, rain=0.5),
        ],
        zone_lookup=[
            make_zone(1, "North"),
            make_zone(2, "North"),
            make_zone(3, "South"),
        ],
    )
    return Views(spark, data_dir)


def read_csv_export(warehouse, name) -> list[dict]:
    files = Path(warehouse.export_folder(name)).glob("*.csv")
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]


def test_main_mart_matches_hand_computed_values(views, warehouse):
    gold = marts.build_marts(views, warehouse)
    assert values(gold.drop("zone_name", "service_zone")) == [
        (
            EIGHT,
            1,
            "North",
            2,
            3.0,
            20.0,
            40.0,
            4,
            4,
            100.0,
            11.0,
            0.25,
            0.0,
            1,
            0,
            None,
            None,
        ),
        (
            EIGHT,
            2,
            "North",
            2,
            2.0,
            10.0,
            20.0,
            4,
            4,
            100.0,
            11.0,
            0.25,
            0.0,
            1,
            0,
            None,
            4,
        ),
        (
            EIGHT,
            99,
            None,
            1,
            6.0,
            25.0,
            25.0,
            0,
            0,
            None,
            11.0,
            0.25,
            0.0,
            1,
            0,
            None,
            None,
        ),
        (ELEVEN, 1, "North", 1, 1.0, 7.0, 7.0, 0, 1, 0.0, 0.0, 0.0, 0.0, 0, 0, 2, 4),
    ]
    assert values(warehouse.unreadable_complaints.read(), "unique_key") == ["4"]
    assert values(marts.summarize_silver(warehouse)) == [
        ("silver_311_borough_hourly", 3, 1, 5),
        ("silver_311_hourly", 3, 1, 5),
        ("silver_taxi_hourly", 6, 4, 8),
        ("silver_taxi_hourly_enriched", 6, 4, 8),
        ("silver_weather_hourly", 2, 1, None),
        ("silver_zone_lookup", 3, None, None),
    ]


def test_borough_hour_lag_does_not_leak_current_hour(views):
    lagged = mart_ops.with_borough_lag(views.rated_zone_hours(), grain="borough_hour")
    expected = [(EIGHT, 1, None), (EIGHT, 2, None), (EIGHT, 99, None), (ELEVEN, 1, 4)]
    assert (
        values(lagged, "hour", "zone_id", "lag1_borough_complaints_total") == expected
    )


def test_basic_mart_counts_complaint_groups_on_all_dates(views, warehouse):
    gold = marts.build_basic_marts(views, warehouse)
    assert [row[2] for row in values(gold, "hour", "zone_id", "complaints_total")] == [
        0,
        3,
        3,
        3,
        0,
        0,
    ]
    assert len(read_csv_export(warehouse, marts.BASIC_EXPORT)) == 6


def test_rebuild_overwrites_tables_and_export(views, warehouse):
    marts.build_marts(views, warehouse)
    gold = marts.build_marts(
        views, warehouse, DateWindow(date(2024, 1, 1), date(2024, 1, 2))
    )
    (row,) = read_csv_export(warehouse, marts.GOLD_EXPORT)
    assert list(row) == gold.columns and (row["hour"], row["lag1_trips"]) == (
        "2024-01-01 00:00:00",
        "",
    )
    assert (gold.count(), warehouse.silver_taxi_hourly.read().count()) == (1, 6)


def test_missing_input_is_reported_before_any_table_is_written(spark, views, warehouse):
    files = RawFiles(
        spark,
        views.folder,
        "taxi_trips*.parquet",
        "complaints*.parquet",
        "weather_readings*.parquet",
    )
    with pytest.raises(MissingInputError, match="zone lookup.*taxi_zone_lookup.csv"):
        marts.build_silver(files, warehouse)
    assert not Path(warehouse.root).exists()


def test_refresh_reports_changes_and_recovers_from_failed_commit(
    spark, views, warehouse
):
    marts.build_marts(FeedsAsOf(spark, views.folder, "2023-10"), warehouse)
    with stop_before_commit(warehouse.gold):
        marts.refresh_gold(views.trips(), warehouse)
    assert warehouse.gold.read().count() == 3

    changes = marts.refresh_gold(views.trips(), warehouse)
    expected = [
        (EIGHT, 1, "update"),
        (EIGHT, 2, "update"),
        (EIGHT, 99, "insert"),
        (ELEVEN, 1, "update"),
    ]
    assert values(changes, "hour", "zone_id", "change_kind") == expected
    assert marts.refresh_gold(views.trips(), warehouse).isEmpty()
    assert_same_rows(warehouse.gold.read(), views.main_mart())
    assert_same_rows(
        warehouse.silver_taxi_hourly_enriched.read(), views.enriched_trips()
    )
    assert len(read_csv_export(warehouse, marts.GOLD_EXPORT)) == 4


def test_refresh_after_month_reload_matches_full_rebuild(spark, views, warehouse):
    warehouse.raw_trips.replace(views.trips())
    warehouse.raw_complaints.replace(views.complaints())
    warehouse.raw_weather.replace(views.weather_readings())
    inputs = LandedInputs(views, warehouse)
    marts.build_marts(inputs, warehouse)

    corrected_trips = [
        make_trip("2023-10-06 20:55", 1, 4.0, 31.0),
        make_trip("2023-11-02 08:00", 3),
    ]
    trip_months.reload_trip_month(
        make_df(spark, corrected_trips, schemas.TRIPS), warehouse, "2023-11"
    )
    changes = marts.refresh_gold(inputs.trips(), warehouse)
    assert values(changes, "zone_id", "change_kind") == [
        (1, "update"),
        (3, "insert"),
        (99, "delete"),
    ]
    assert_same_rows(
        warehouse.gold.read(), marts.build_marts(inputs, Warehouse.scratch(spark))
    )


QUALITY_CHECK_SCHEMA = "hour timestamp_ntz, zone_id bigint, trips bigint, revenue double, complaints_total bigint"
GOOD = (EIGHT, 1, 2, 0.0, 0)
BAD = (EIGHT, None, 1, -3.0, 0)


def test_quality_gate_reports_failed_columns(spark, warehouse):
    table = warehouse.gold_basic
    table.replace(make_df(spark, [GOOD, BAD], QUALITY_CHECK_SCHEMA))
    with pytest.raises(
        quality.QualityGateError,
        match=r"on revenue \(non_negative\), zone_id \(not_null\)$",
    ):
        quality.run_quality_gate(table)
    assert values(
        quality.run_quality_gate(table, Rules(("trips",), ("hour",))), "gate_passed"
    ) == [True, True]


def test_empty_mart_fails_quality_gate(spark, warehouse):
    warehouse.gold_basic.replace(make_df(spark, [], QUALITY_CHECK_SCHEMA))
    with pytest.raises(
        quality.QualityGateError, match="trips.*revenue.*complaints_total"
    ):
        quality.run_quality_gate(warehouse.gold_basic)


def test_publish_quarantines_invalid_rows_and_overwrites_both_outputs(spark, warehouse):
    rules = Rules(("trips", "revenue"))
    quality.validate_and_publish(
        make_df(spark, [GOOD, BAD], QUALITY_CHECK_SCHEMA), warehouse, rules
    )
    assert values(warehouse.quarantined_gold.read()) == [(*BAD, ["revenue", "zone_id"])]
    quality.validate_and_publish(
        make_df(spark, [GOOD], QUALITY_CHECK_SCHEMA), warehouse, rules
    )
    assert values(warehouse.published_gold.read()) == [GOOD]
    assert warehouse.quarantined_gold.read().isEmpty()
