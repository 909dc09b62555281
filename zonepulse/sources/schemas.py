"""Declared schemas for all job inputs. All timestamps are in local wall-clock time."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


def struct_of(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


TRIPS = struct_of(
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    pulocationid=INTEGER,
    dolocationid=INTEGER,
    passenger_count=NUMBER,
    trip_distance=NUMBER,
    fare_amount=NUMBER,
    total_amount=NUMBER,
    tip_amount=NUMBER,
    payment_type=INTEGER,
    store_and_fwd_flag=TEXT,
    source_month=TEXT,
)

# Trip columns present in every monthly file, regardless of schema drift.
CORE_TRIP_COLUMNS = tuple(TRIPS.names[:8])

REQUEST_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "descriptor",
    "agency",
    "borough",
    "incident_zip",
    "latitude",
    "longitude",
    "location_type",
)
COMPLAINTS = struct_of(**dict.fromkeys(REQUEST_FIELDS, TEXT), source_period=TEXT)
COMPLAINT_PAGES = struct_of(
    page_id=INTEGER, start_date=TEXT, end_date=TEXT, page_offset=INTEGER, body=TEXT
)

# The parallel arrays in the "hourly" object of a weather response, with their element types.
WEATHER_ARRAYS = {
    "time": TEXT,
    "temperature_2m": NUMBER,
    "precipitation": NUMBER,
    "snowfall": NUMBER,
    "weathercode": INTEGER,
}
WEATHER_BODY = struct_of(
    hourly=struct_of(
        **{name: ArrayType(dtype) for name, dtype in WEATHER_ARRAYS.items()}
    )
)
WEATHER_PAYLOADS = struct_of(
    payload_id=INTEGER, start_date=TEXT, end_date=TEXT, fetched_at=TIME, body=TEXT
)
WEATHER_READINGS = struct_of(**{**WEATHER_ARRAYS, "time": TIME}, source_period=TEXT)

ZONE_LOOKUP = struct_of(locationid=INTEGER, borough=TEXT, zone=TEXT, service_zone=TEXT)

FEED_SCHEMAS = {
    "taxi_trips": TRIPS,
    "complaints": COMPLAINTS,
    "complaint_pages": COMPLAINT_PAGES,
    "weather_payloads": WEATHER_PAYLOADS,
    "weather_readings": WEATHER_READINGS,
    "zone_lookup": ZONE_LOOKUP,
}
