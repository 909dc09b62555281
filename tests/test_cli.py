"""Test CLI commands, their outputs and their exit codes."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyarrow import parquet

from tests.rows import (
    make_arrow_table,
    make_complaint,
    append_feed_file,
    make_weather_reading,
    make_complaint_record,
    make_trip,
    values,
    make_weather_body,
)
from zonepulse.cli import main
from zonepulse.sources import schemas


@pytest.fixture
def run(warehouse, odd_dir):
    def run_command(command: str) -> int:
        return main(
            [*command.format(data=odd_dir).split(), "--warehouse", warehouse.root]
        )

    return run_command


def test_end_to_end_from_ingestion_to_scoring(run, warehouse, capsys):
    assert run("land-trips 2023 8 10 --data {data}") == 1
    assert "failed" in capsys.readouterr().out
    for command in (
        "land-complaints --data {data} --period 2023-10-01 2023-11-01",
        "land-weather --data {data}",
        "build-marts --data {data} --landed --window 2023-10-01 2023-11-01",
        "refresh-gold --data {data}",
        "publish",
        "train --trees 2",
        "score --data {data} --window 2023-12-01 2024-01-01",
    ):
        assert run(command) == 0, command
    assert warehouse.published_gold.partitions() == [
        "2023-10"
    ] and warehouse.predictions.partitions() == ["2023-12"]
    capsys.readouterr()
    assert run("superseded") == 0
    assert "gold/gold_hourly_features/data/" in capsys.readouterr().out


def test_check_exits_nonzero_and_logs_failing_columns(run, caplog):
    assert run("check") == run("refresh-gold --data {data}") == 1
    assert run("build-basic --data {data}") == 0
    assert run("check --not-null trips") == 0
    assert run("check") == 1
    assert "hour (not_null), zone_id (not_null)" in caplog.text


def test_merge_and_reload_commands(run, warehouse):
    assert (
        run("merge-trips --data {data}")
        == run("reload-trips 2023-11 --data {data}")
        == 0
    )
    assert run("reload-trips 2023-08 --data {data}") == 1
    assert len(warehouse.merged_trips_hourly.notes()["source_months"]) == 5
    assert run("merge-requests --data {data}") == 0
    assert warehouse.current_requests.notes() == {"merges": 1}


def test_stream_processes_available_files_and_terminates(run, warehouse, tmp_path):
    append_feed_file(tmp_path, "taxi_trips", [make_trip("2023-10-06 20:00")] * 2)
    assert run(f"stream trips-hourly --data {{data}} --inbox {tmp_path}") == 0
    assert values(warehouse.live_trips_hourly.read(), "trips") == [2]


def test_query_exports_csv(run, warehouse):
    assert run("query weather_hourly --data {data} --export") == 0
    assert (
        next(Path(warehouse.export_folder("weather_hourly")).glob("*.csv"))
        .read_text()
        .startswith("weather_hour,")
    )


def test_query_applies_date_window_or_fails_if_unsupported(run, capsys, caplog):
    assert run("query lag_zone_trips --data {data} --window 2023-12-01 2024-01-01") == 0
    stdout = capsys.readouterr().out
    assert "2023-12-" in stdout and "2023-10-" not in stdout
    assert run("query weather_hourly --data {data} --window 2023-12-01 2024-01-01") == 1
    assert "weather_hourly takes no window" in caplog.text


def test_pipeline_runs_from_downloaded_files(run, warehouse, tmp_path):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    command = f"run first --files --data {download_dir} --through gold"
    assert run(command) == 1

    trips = make_arrow_table([make_trip("2023-10-06 20:00")] * 2, schemas.TRIPS)
    parquet.write_table(trips, download_dir / "yellow_tripdata_2023-10.parquet")
    (download_dir / "taxi_zone_lookup.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Docks,Core\n"
    )
    complaints_json = json.dumps([make_complaint_record("1", "2023-10-06T20:30")])
    (download_dir / "complaint_page_2023-10-01_2023-11-01_1.json").write_text(
        complaints_json
    )
    (download_dir / "weather_response_2023-10-06_2023-10-06_1.json").write_text(
        make_weather_body(["2023-10-06T20:00"], 9.5)
    )
    assert run(command) == 1
    assert run(f"{command} --window 2023-10-01 2023-11-01") == 0
    assert values(
        warehouse.gold.read(), "trips", "complaints_per_100_trips", "temp_c"
    ) == [(2, 50.0, 9.5)]


def test_scores_and_reports_new_date_window_from_downloaded_files(
    run, warehouse, tmp_path, caplog
):
    downloads = {
        "yellow_tripdata_2023-10": (
            [make_trip(f"2023-10-{day:02} 20:00") for day in range(1, 24)],
            schemas.TRIPS,
        ),
        "yellow_tripdata_2024-01": (
            [make_trip("2024-01-05 21:00", zone) for zone in (1, 1, 1, 7)],
            schemas.TRIPS,
        ),
        "311_night_all": (
            [make_complaint("1", "2024-01-05T21:30")],
            schemas.COMPLAINTS,
        ),
        "weather_all": (
            [make_weather_reading("2024-01-05 21:00")],
            schemas.WEATHER_READINGS,
        ),
    }
    for name, (rows, schema) in downloads.items():
        parquet.write_table(
            make_arrow_table(rows, schema), tmp_path / f"{name}.parquet"
        )
    (tmp_path / "taxi_zone_lookup.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Docks,Core\n"
    )
    january_window = "--window 2024-01-01 2024-02-01"
    assert run(f"build-marts --files --data {tmp_path}") == run("train --trees 1") == 0
    assert (
        run(f"score-window {january_window}") == 1
        and "2024-01-01_2024-02-01" in caplog.text
    )
    assert run(f"score --files --data {tmp_path} {january_window}") == 0
    for command in ("store-window", "score-window", "report zone_changes"):
        assert run(f"{command} {january_window}") == 0, command
    assert values(warehouse.report("zone_changes_2024-01-01_2024-02-01").read()) == [
        (1, "North", 23, 3, 1, pytest.approx(3 / 31 / (23 / 92)), 0.0, 2.0, 1.0),
        (7, None, 0, 1, 1, None, None, 0.0, 0.0),
    ]
    assert warehouse.gold.partitions() == ["2023-10"]
    assert run(f"query night_flows --data {tmp_path}") == 0
