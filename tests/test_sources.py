"""Test table storage, CSV import and export, and raw file readers."""

from __future__ import annotations

import csv
import math
import os
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.rows import (
    make_arrow_table,
    parse_datetime,
    make_complaint,
    make_df,
    make_weather_reading,
    stop_before_commit,
    make_trip,
    values,
)
from zonepulse.runtime import materialize, get_checkpoint_dir
from zonepulse.sources import schemas
from zonepulse.sources.csv_files import export_csv, read_csv
from zonepulse.sources.feeds import Feeds
from zonepulse.sources.raw_files import RawFiles
from zonepulse.sources.storage import Journal, MissingInputError, Storage
from zonepulse.sources.table import Table
from zonepulse.sources.upserts import MAX_BROADCAST_KEYS, upsert

SCHEMA = "month string, id int, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), partition=col("month"))


def test_table_preserves_special_partition_values(spark, table):
    rows = [(None, 1, 1), ("", 2, 1), ("007", 3, 1), ("a/b=c %20*[é]{", 4, 1)]
    assert values(table.replace(make_df(spark, rows, SCHEMA))) == rows
    assert values(table.read([rows[3][0]])) == rows[3:]


def test_interrupted_write_preserves_committed_rows(spark, table):
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(make_df(spark, [("a", 1, 1)], SCHEMA), {"step": 1})
    with stop_before_commit(table):
        table.replace_partitions(
            make_df(spark, [("a", 2, 2)], SCHEMA), notes={"step": 2}
        )
    assert (values(table.read()), table.notes()) == ([("a", 1, 1)], {"step": 1})
    (uncommitted_dir,) = table.superseded_folders()
    assert values(spark.read.parquet(uncommitted_dir), "id") == [2]


def test_partitions_are_replaced_appended_to_and_cleared_independently(spark, table):
    original_df = table.replace(
        make_df(spark, [("a", 1, 1), ("b", 2, 1), ("c", 3, 1)], SCHEMA)
    )
    assert table.replace_partitions(
        make_df(spark, [("a", 4, 1)], SCHEMA), emptied=["b"]
    ) == ["a"]
    table.append(make_df(spark, [("c", 5, 1)], SCHEMA))
    assert (
        values(table.read(), "id"),
        values(original_df, "id"),
        table.partitions(),
    ) == ([3, 4, 5], [1, 2, 3], ["a", "c"])
    assert sorted(Path(path).name for path in table.superseded_folders()) == [
        "part=a",
        "part=b",
    ]
    assert table.replace(make_df(spark, [], SCHEMA)).dtypes == original_df.dtypes


@pytest.mark.parametrize("broadcast_limit", [0, MAX_BROADCAST_KEYS])
def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    spark, table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("zonepulse.sources.upserts.MAX_BROADCAST_KEYS", broadcast_limit)
    keys = ["month", "id"]
    upsert(
        table, make_df(spark, [("a", None, 1), ("a", 1, 1), ("b", 1, 1)], SCHEMA), keys
    )
    unaffected_files = table.read(["b"]).inputFiles()
    upsert(table, make_df(spark, [("a", None, 5), ("c", 1, 5)], SCHEMA), keys)
    increments_df = make_df(spark, [("a", None, 10), ("a", 2, 10)], SCHEMA)
    upsert(
        table,
        increments_df,
        keys,
        combine=lambda df: df.groupBy(*keys).agg(F.sum("amount").alias("amount")),
    )
    assert values(table.read()) == [
        ("a", None, 15),
        ("a", 1, 1),
        ("a", 2, 10),
        ("b", 1, 1),
        ("c", 1, 5),
    ]
    assert table.read(["b"]).inputFiles() == unaffected_files


def test_compaction_preserves_rows_and_commit_metadata(spark, table):
    for batch_id in range(3):
        table.append(
            make_df(spark, [("a", batch_id, 1)], SCHEMA), {"batch_id": batch_id}
        )
    table.compact()
    assert (values(table.read(), "id"), table.notes()) == ([0, 1, 2], {"batch_id": 2})
    assert len(table.read().inputFiles()) == 1


def test_journal_rejects_conflicting_commit(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add({"by": "first"}, after=None)
    with pytest.raises(FileExistsError):
        journal.add({"by": "second"}, after=None)
    assert journal.latest()["by"] == "first"


def test_journal_finds_latest_entry_with_few_probes_and_no_listing(
    spark, tmp_path, monkeypatch
):
    for number in range(1, 1001):
        (tmp_path / f"{number:010d}.json").write_text(f'{{"number": {number}}}')
    probed_paths = []
    journal = Journal(spark, str(tmp_path))
    monkeypatch.setattr(
        Storage,
        "exists",
        lambda _, path: probed_paths.append(path) or Path(path).exists(),
    )
    monkeypatch.delattr(Storage, "matches")
    assert journal.latest() == {"number": 1000} and len(probed_paths) < 50
    probed_paths.clear()
    assert journal.latest() == {"number": 1000} and len(probed_paths) == 1


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    for path in (file, spark.sparkContext.getCheckpointDir()):
        assert spark.conf.get("spark.checkpoint.dir") in path


def mock_session_without_shared_dir(master: str) -> Mock:
    mock_config = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return Mock(**mock_config, **{"sparkContext.master": master})


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = mock_session_without_shared_dir("local[8]")
    checkpoint_dir = get_checkpoint_dir(local_session)
    assert Path(checkpoint_dir).parent == tmp_path
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(mock_session_without_shared_dir(master))


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    names = [
        " padded ",
        'say "hi", then',
        '"',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "é – ü",
        "#1",
        "null",
        " ",
    ]
    names += ["carriage\rreturn", "both\r\nkinds", "tab\tend\t"]
    amounts = [0.1 + 0.2, 1e-300, math.inf, None]
    rows = [
        (name, i, parse_datetime("2024-03-10 02:30"), amounts[i % 4])
        for i, name in enumerate([*names, None, ""])
    ]
    df = make_df(spark, rows, "name string, no int, hour timestamp_ntz, amount double")
    export_csv(df, str(tmp_path / "out"))

    expected = [(i, name or None, hour, amount) for name, i, hour, amount in rows]
    assert (
        values(
            read_csv(spark, str(tmp_path / "out"), df.schema),
            "no",
            "name",
            "hour",
            "amount",
        )
        == expected
    )
    parsed_names = {}
    for file in (tmp_path / "out").glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            parsed_names.update(
                {int(row["no"]): row["name"] for row in csv.DictReader(csv_file)}
            )
    assert [parsed_names[i] for i in range(len(names))] == names


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            export_csv(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep"


def test_zone_lookup_is_read_by_column_name(spark, tmp_path):
    file = tmp_path / "taxi_zone_lookup.csv"
    file.write_bytes(
        b'\xef\xbb\xbf"Zone",note,LocationID,service_zone,Borough\r\n"Pier ""9"", East",x,7,"", North\r\n'
    )
    assert values(RawFiles(spark, str(tmp_path)).zone_lookup()) == [
        (7, " North", 'Pier "9", East', None)
    ]
    file.write_text("LocationID,Zone\n7,Pier\n")
    with pytest.raises(ValueError, match="borough, service_zone"):
        RawFiles(spark, str(tmp_path)).zone_lookup()


def cast_columns(arrow_table: pa.Table, **types: pa.DataType) -> pa.Table:
    return arrow_table.cast(
        pa.schema(
            [
                field.with_type(types.get(field.name, field.type))
                for field in arrow_table.schema
            ]
        )
    )


def test_trip_reader_handles_schema_drift_in_names_order_and_types(spark, tmp_path):
    base_table = make_arrow_table(
        [make_trip("2024-03-10 02:30", passenger_count=2.0, fare_amount=math.nan)],
        schemas.TRIPS,
    )
    base_table = base_table.drop_columns("source_month")
    drifted_table = cast_columns(
        base_table, passenger_count=pa.int64(), pulocationid=pa.int32()
    ).drop_columns("tip_amount")
    tables_by_month = {
        "2023-01": base_table,
        "2023-02": pa.table(
            {
                name.upper(): drifted_table[name]
                for name in reversed(drifted_table.column_names)
            }
        ),
        "2023-03": cast_columns(
            base_table, tpep_pickup_datetime=pa.timestamp("ms", "UTC")
        ).append_column("airport_fee", [[1.0]]),
        "2023-04": cast_columns(
            base_table,
            tpep_pickup_datetime=pa.timestamp("ns"),
            tpep_dropoff_datetime=pa.timestamp("ns"),
        ),
    }
    for month, arrow_table in tables_by_month.items():
        parquet.write_table(arrow_table, tmp_path / f"yellow_tripdata_{month}.parquet")

    raw_files = RawFiles(spark, str(tmp_path))
    expected = (
        parse_datetime("2024-03-10 02:30"),
        parse_datetime("2024-03-10 02:40"),
        1,
        2,
        2.0,
        1.0,
        None,
        10.0,
    )
    assert values(raw_files.trips()) == [
        (*expected, month) for month in tables_by_month
    ]
    assert (
        raw_files.trip_month("2023-02").dtypes
        == make_df(spark, [], schemas.TRIPS).dtypes
    )
    assert math.isnan(raw_files.trip_month("2023-02").first().fare_amount)


def test_trip_reader_merges_schemas_across_part_files(spark, tmp_path):
    arrow_table = make_arrow_table(
        [make_trip("2023-10-06 20:00", tip_amount=2.0, payment_type=1)], schemas.TRIPS
    )
    month_dir = tmp_path / "yellow_tripdata_2023-10.parquet"
    month_dir.mkdir()
    parquet.write_table(
        arrow_table.drop_columns("tip_amount").append_column("toll", [[3.0]]),
        month_dir / "part-0.parquet",
    )
    parquet.write_table(
        arrow_table.drop_columns("payment_type").append_column("fee", [[4.0]]),
        month_dir / "part-1.parquet",
    )
    actual = values(
        RawFiles(spark, str(tmp_path)).trip_month("2023-10"),
        "tip_amount",
        "payment_type",
        "toll",
        "fee",
    )
    assert actual == [(None, 1, 3.0, None), (2.0, None, None, 4.0)]


def test_weather_reader_handles_mixed_timestamp_units(spark, tmp_path):
    times = [None, "1969-12-31 23:30", "2024-03-10 02:30"]
    arrow_table = make_arrow_table(
        [make_weather_reading(time) for time in times], schemas.WEATHER_READINGS
    ).drop_columns("source_period")
    for unit in ("ms", "ns", "us"):
        parquet.write_table(
            cast_columns(arrow_table, time=pa.timestamp(unit)),
            tmp_path / f"weather_{unit}.parquet",
        )
    parquet.write_table(
        cast_columns(arrow_table, weathercode=pa.float64()),
        tmp_path / "weather_with_float_codes.parquet",
    )
    actual = values(
        RawFiles(spark, str(tmp_path)).weather_readings(),
        "source_period",
        "time",
        "weathercode",
    )
    assert actual == [
        (period, parse_datetime(time), 1)
        for period in ("ms", "ns", "us", "with_float_codes")
        for time in times
    ]


def test_complaint_reader_fills_missing_columns_with_null(spark, tmp_path):
    arrow_table = make_arrow_table(
        [make_complaint("1", "2023-10-06")], schemas.COMPLAINTS
    ).select(["created_date", "unique_key"])
    parquet.write_table(
        arrow_table, tmp_path / "311_night_2023-10-01_to_2023-11-01.parquet"
    )
    actual = values(
        RawFiles(spark, str(tmp_path)).complaints(),
        "unique_key",
        "borough",
        "source_period",
    )
    assert actual == [("1", None, "2023-10-01_to_2023-11-01")]


def test_saved_responses_are_read_as_whole_files_with_period_and_id(spark, tmp_path):
    (tmp_path / "complaint_page_2023-10-01_2023-11-01_12.json").write_text("[\n{}\n]\n")
    response_file = tmp_path / "weather_response_2023-10-06_2023-10-07_3.json"
    response_file.write_text("{}")
    os.utime(response_file, (90_000, 90_000))
    raw_files = RawFiles(spark, str(tmp_path))
    assert values(raw_files.complaint_pages()) == [
        (12, "2023-10-01", "2023-11-01", None, "[\n{}\n]\n")
    ]
    assert values(raw_files.weather_payloads()) == [
        (3, "2023-10-06", "2023-10-07", parse_datetime("1970-01-02 01:00"), "{}")
    ]


def test_written_tables_can_be_queried_with_sql(spark, warehouse):
    warehouse.gold_basic.replace(spark.range(3))
    assert warehouse.create_views() == ["gold_basic"]
    assert values(spark.sql("SELECT sum(id) FROM gold_basic")) == [(3,)]


@pytest.mark.parametrize(
    "kind",
    ["trips", "complaints", "weather_readings", "zone_lookup", "complaint_pages"],
)
def test_input_without_data_files_raises_error(spark, tmp_path, kind):
    empty_dataset_dir = Path(tmp_path, "weather_2023.parquet")
    empty_dataset_dir.mkdir()
    (empty_dataset_dir / "_SUCCESS").touch()
    with pytest.raises(MissingInputError, match=str(tmp_path)):
        getattr(RawFiles(spark, str(tmp_path)), kind)()


def test_missing_feed_is_reported_by_name_without_matching_other_feeds(spark, tmp_path):
    parquet.write_table(
        make_arrow_table([], schemas.WEATHER_PAYLOADS),
        tmp_path / "weather_payloads.parquet",
    )
    with pytest.raises(MissingInputError, match="weather_readings"):
        Feeds(spark, str(tmp_path)).weather_readings()
