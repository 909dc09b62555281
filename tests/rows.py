"""Helpers for building small test feeds. All trips, complaints, addresses and responses in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonepulse.sources import schemas
from zonepulse.sources.table import Table


def parse_datetime(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def make_trip(
    pickup,
    zone=1,
    distance=1.0,
    total=10.0,
    month=None,
    to=2,
    minutes=10.0,
    **extra_fields,
) -> dict:
    pickup_at = parse_datetime(pickup)
    return {
        "tpep_pickup_datetime": pickup_at,
        "tpep_dropoff_datetime": (
            pickup_at + timedelta(minutes=minutes)
            if pickup_at and minutes is not None
            else None
        ),
        "pulocationid": zone,
        "dolocationid": to,
        "trip_distance": distance,
        "total_amount": total,
        "source_month": month or pickup[:7],
        **extra_fields,
    }


def make_complaint_record(
    key, created, kind="Noise - Street", borough="NORTH", **extra_fields
) -> dict:
    return {
        "unique_key": key,
        "created_date": created,
        "complaint_type": kind,
        "borough": borough,
        **extra_fields,
    }


def make_complaint(
    key,
    created,
    kind="Noise - Street",
    borough="NORTH",
    period="2023-10-01_to_2023-11-01",
    **extra_fields,
) -> dict:
    return {
        **make_complaint_record(key, created, kind, borough, **extra_fields),
        "source_period": period,
    }


def make_complaint_page(page_id, body, start="2023-10-01", end="2023-11-01") -> dict:
    body_text = json.dumps(body) if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "start_date": start,
        "end_date": end,
        "page_offset": 0,
        "body": body_text,
    }


def make_weather_body(times, temperature=10.0, **hourly_fields) -> str:
    defaults = {
        "temperature_2m": temperature,
        "precipitation": 0.0,
        "snowfall": 0.0,
        "weathercode": 1,
    }
    hourly = {
        "time": times,
        **{name: [value] * len(times) for name, value in defaults.items()},
        **hourly_fields,
    }
    return json.dumps({"timezone": "local", "hourly": hourly})


def make_weather_payload(
    payload_id, body, start="2023-10-06", end="2023-10-06", fetched="2023-10-08 12:00"
) -> dict:
    return {
        "payload_id": payload_id,
        "start_date": start,
        "end_date": end,
        "fetched_at": parse_datetime(fetched),
        "body": body,
    }


def make_weather_reading(
    time, temperature=10.0, rain=0.0, snow=0.0, period="2023-10-01_2023-11-01"
) -> dict:
    field_values = (parse_datetime(time), temperature, rain, snow, 1, period)
    return dict(zip(schemas.WEATHER_READINGS.names, field_values, strict=True))


def make_zone(zone_id, borough, name="Docks", service_zone="Core") -> dict:
    return {
        "locationid": zone_id,
        "borough": borough,
        "zone": name,
        "service_zone": service_zone,
    }


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (nulls first), or as scalars if exactly one column is requested."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_feeds(data_dir: Path, **rows_by_feed) -> str:
    """Write all six feeds to ``data_dir`` as Parquet and return its path. Omitted feeds are written with no rows."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for feed, schema in schemas.FEED_SCHEMAS.items():
        parquet.write_table(
            make_arrow_table(rows_by_feed.get(feed, []), schema),
            data_dir / f"{feed}.parquet",
        )
    return str(data_dir)


def append_feed_file(inbox_dir: Path, feed: str, rows) -> Path:
    """Write a new Parquet file to the feed's inbox directory and return its path."""
    (inbox_dir / feed).mkdir(parents=True, exist_ok=True)
    path = inbox_dir / feed / f"{uuid.uuid4().hex}.parquet"
    parquet.write_table(make_arrow_table(rows, schemas.FEED_SCHEMAS[feed]), path)
    return path


@contextmanager
def stop_before_commit(table: Table) -> Iterator[None]:
    """Make the enclosed job fail after writing rows for ``table`` but before committing them."""
    with pytest.raises(Exception, match="stopped by the test"):
        with patch.object(
            table, "_commit", side_effect=RuntimeError("stopped by the test")
        ):
            yield
