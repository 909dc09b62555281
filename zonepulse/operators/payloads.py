"""Parse and validate fetched weather responses: one JSON object per period with five parallel hourly arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exists,
    from_json,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from zonepulse.functions.clock import parse_date, parse_timestamp_ntz
from zonepulse.functions.strict_json import parse_strict_json
from zonepulse.operators.relational import with_parsed
from zonepulse.sources.schemas import TEXT, WEATHER_ARRAYS, WEATHER_BODY, struct_of

PERIOD_SEPARATOR = "_"

# Any element parses as a string, so this schema yields array lengths even when values are invalid.
_LENIENT_BODY_SCHEMA = struct_of(
    hourly=struct_of(**dict.fromkeys(WEATHER_ARRAYS, ArrayType(TEXT)))
)


def payload_period() -> Column:
    """Format the payload's requested period as ``START_END``."""
    return concat_ws(PERIOD_SEPARATOR, "start_date", "end_date")


def is_accepted() -> Column:
    """Return a predicate for the rows of ``validate_payloads`` that passed every check."""
    return col("status") == "ok"


def validate_payloads(payloads_df: DataFrame) -> DataFrame:
    """Add ``source_period``, ``status``, the array lengths and the typed ``hourly`` arrays.

    The status is the first match among ``bad_period``, ``unreadable``, ``no_data``,
    ``uneven`` and ``bad_value``, otherwise ``ok``. Bodies that match the schema are parsed once;
    only the rest are parsed again to diagnose the failure.
    """
    has_period = (
        parse_date("start_date").isNotNull() & parse_date("end_date").isNotNull()
    )
    typed, untyped = col("typed"), col("untyped")
    is_schema_mismatch = (
        has_period & typed.isNull() & parse_strict_json("body", struct_of()).isNotNull()
    )
    parsed_df = with_parsed(
        payloads_df, "typed", when(has_period, parse_strict_json("body", WEATHER_BODY))
    )
    parsed_df = with_parsed(
        parsed_df,
        "untyped",
        when(is_schema_mismatch, from_json("body", _LENIENT_BODY_SCHEMA)),
    )

    is_parseable = typed.isNotNull() | untyped.isNotNull()
    lengths = {
        name: coalesce(
            array_size(typed["hourly"][name]),
            array_size(untyped["hourly"][name]),
            lit(0),
        )
        for name in WEATHER_ARRAYS
    }
    min_length = least(*lengths.values())
    max_length = greatest(*lengths.values())
    has_invalid_time = exists(
        typed["hourly"]["time"],
        lambda ts: ts.isNotNull() & parse_timestamp_ntz(ts).isNull(),
    )
    status = (
        when(~has_period, "bad_period")
        .when(~is_parseable, "unreadable")
        .when(lengths["time"] == 0, "no_data")
        .when(min_length != max_length, "uneven")
        .when(typed.isNull() | has_invalid_time, "bad_value")
        .otherwise("ok")
    )
    return with_parsed(parsed_df, "status", status).select(
        *payloads_df.columns,
        payload_period().alias("source_period"),
        "status",
        when(is_parseable, lengths["time"]).alias("time_count"),
        when(is_parseable, min_length).alias("shortest"),
        when(is_parseable, max_length).alias("longest"),
        when(is_accepted(), typed["hourly"]).alias("hourly"),
    )


def drop_superseded(validated_df: DataFrame) -> DataFrame:
    """Keep the latest accepted payload per period and all rejected payloads, without their raw bodies."""
    latest = max_by(
        struct("payload_id", "fetched_at", "status", "hourly"),
        struct("fetched_at", "payload_id"),
    )
    return (
        validated_df.groupBy("source_period", when(~is_accepted(), col("payload_id")))
        .agg(latest.alias("latest"))
        .select("source_period", "latest.*")
    )


def explode_payload_readings(validated_df: DataFrame) -> DataFrame:
    """Explode the hourly arrays of each accepted payload into one row per array index."""
    payload_cols = ("payload_id", "fetched_at", "source_period")
    readings = arrays_zip(
        *(col(f"hourly.{name}").alias(name) for name in WEATHER_ARRAYS)
    )
    return (
        validated_df.filter(is_accepted())
        .select(*payload_cols, posexplode(readings).alias("reading_index", "reading"))
        .select(*payload_cols, "reading_index", "reading.*")
        .withColumn("time", col("time").try_cast("timestamp_ntz"))
    )
