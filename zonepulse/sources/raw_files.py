"""Read raw downloads, stored as one file per trip month, ingestion period or API response.

Parquet schemas drift: column names change case, columns are added or dropped, integers become doubles,
and timestamp units vary. The Parquet reader handles few of these changes and rejects nanosecond
timestamps, so each file is read with the types in its footer and then cast to the declared schema.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split, substring_index, unix_micros
from pyspark.sql.types import DataType, StructField, StructType

from zonepulse.functions.clock import from_epoch_nanos
from zonepulse.functions.measures import nan_to_null
from zonepulse.operators.relational import union_batches
from zonepulse.sources import schemas
from zonepulse.sources.csv_files import read_csv
from zonepulse.sources.storage import MissingInputError, Storage, require_files

# Glob patterns for downloaded files; the wildcard matches the month or period.
TRIP_FILES = "yellow_tripdata_*.parquet"
COMPLAINT_FILES = "311_night_*.parquet"
WEATHER_FILES = "weather_*.parquet"
ZONE_FILE = "taxi_zone_lookup.csv"

# Saved API responses; the wildcard matches START_END_NUMBER, where NUMBER increases with each response.
PAGE_FILES = "complaint_page_*.json"
PAYLOAD_FILES = "weather_response_*.json"

# Map Parquet type name prefixes to Spark read types. All other types have the same name in Spark.
_NANOSECONDS = "TIMESTAMP(NANOS"
_READ_TYPES = {
    _NANOSECONDS: "bigint",
    "TIMESTAMP": "timestamp_ntz",
    "INT96": "timestamp_ntz",
    "INT": "bigint",
    "UNKNOWN": "bigint",
}


@dataclass(frozen=True)
class RawFiles:
    """Reads each raw dataset in ``folder`` as one DataFrame, raising an error if its pattern matches no files.

    A pattern may include a subdirectory, and may match a directory of part files with consistent column types.
    """

    spark: SparkSession
    folder: str
    trip_files: str = TRIP_FILES
    complaint_files: str = COMPLAINT_FILES
    weather_files: str = WEATHER_FILES
    zone_file: str = ZONE_FILE
    page_files: str = PAGE_FILES
    payload_files: str = PAYLOAD_FILES

    def trips(self) -> DataFrame:
        """Read the core columns for all months, with NaN replaced by null and ``source_month`` from the file name."""
        trips_df = self.whole_trips().select(*schemas.CORE_TRIP_COLUMNS, "source_month")
        return trips_df.withColumns(
            {
                name: nan_to_null(name)
                for name, dtype in trips_df.dtypes
                if dtype == "double"
            }
        )

    def whole_trips(self) -> DataFrame:
        """Read the declared columns for all months with values unchanged, matching the trip feed."""
        return union_batches(
            *map(self._read_month, self._find(self.trip_files, "trips"))
        )

    def trip_month(self, month: str) -> DataFrame:
        """Read all columns for one month (``YYYY-MM``) with values unchanged, lowercasing undeclared column names."""
        (path,) = self._find(self.trip_files.replace("*", month), f"trips of {month}")
        return self._read_month(
            path, StructType([*schemas.TRIPS, *self._undeclared(path, schemas.TRIPS)])
        )

    def complaints(self) -> DataFrame:
        return self._read_periods(
            self.complaint_files, "complaints", schemas.COMPLAINTS, ["created_date"]
        )

    def weather_readings(self) -> DataFrame:
        return self._read_periods(
            self.weather_files, "weather", schemas.WEATHER_READINGS, ["time"]
        )

    def zone_lookup(self) -> DataFrame:
        return read_csv(
            self.spark,
            f"{self.folder}/{self.zone_file}",
            schemas.ZONE_LOOKUP,
            "zone lookup",
        )

    def complaint_pages(self) -> DataFrame:
        """Return one row per saved page. ``page_offset`` is null because the requested offset is unknown."""
        pages_df = self._read_responses(self.page_files, "complaint pages", "page_id")
        return pages_df.withColumn("page_offset", lit(None).cast("bigint")).select(
            *schemas.COMPLAINT_PAGES.names
        )

    def weather_payloads(self) -> DataFrame:
        """Return one row per saved response, using the file modification time (UTC) as ``fetched_at``."""
        payloads_df = self._read_responses(
            self.payload_files, "weather responses", "payload_id"
        )
        return payloads_df.select(*schemas.WEATHER_PAYLOADS.names)

    def _find(self, pattern: str, input_name: str) -> list[str]:
        return require_files(self.spark, f"{self.folder}/{pattern}", input_name)

    def _read_month(self, path: str, schema: StructType = schemas.TRIPS) -> DataFrame:
        """Read one monthly file. ``source_month`` is a literal, so filtering on it prunes the other months' scans."""
        prefix, suffix = _split_on_wildcard(self.trip_files)
        month = unquote(
            path.rpartition("/")[2].removeprefix(prefix).removesuffix(suffix)
        )
        df = self._read(
            [path], self._layout(path, schema, schemas.CORE_TRIP_COLUMNS), schema
        )
        return df.withColumn("source_month", lit(month))

    def _read_periods(
        self, pattern: str, input_name: str, schema: StructType, required: Sequence[str]
    ) -> DataFrame:
        """Read all period files. There can be many, so files with the same schema share a scan."""
        paths_by_schema = defaultdict(list)
        for path in self._find(pattern, input_name):
            paths_by_schema[tuple(self._layout(path, schema, required).items())].append(
                path
            )
        scans = (
            self._read(paths, dict(file_types), schema)
            for file_types, paths in paths_by_schema.items()
        )
        return union_batches(
            *(
                scan.withColumn("source_period", _extract_wildcard_match(pattern))
                for scan in scans
            )
        )

    def _read_responses(
        self, pattern: str, input_name: str, id_column: str
    ) -> DataFrame:
        """Read saved responses, passing the glob to Spark to avoid inspecting many small files individually."""
        path_glob = f"{self.folder}/{pattern}"
        if not Storage(self.spark, path_glob).has_match(path_glob):
            raise MissingInputError(
                f"The input '{input_name}' has no files at {path_glob}"
            )
        start, end, response_id = (
            split(_extract_wildcard_match(pattern), "_")[index] for index in range(3)
        )
        modified_at_nanos = unix_micros("_metadata.file_modification_time") * 1000
        return self.spark.read.text(path_glob, wholetext=True).select(
            response_id.cast("bigint").alias(id_column),
            start.alias("start_date"),
            end.alias("end_date"),
            from_epoch_nanos(modified_at_nanos).alias("fetched_at"),
            col("value").alias("body"),
        )

    def _undeclared(self, path: str, schema: StructType) -> list[StructField]:
        """Return the fields found in any part file but not in ``schema``, excluding untyped (all-null) columns."""
        nanos_session = self.spark.newSession()
        nanos_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        file_types = Storage(self.spark, path).parquet_types(path)
        type_overrides = {
            name: schemas.TIME
            for name, dtype in file_types.items()
            if dtype.startswith(_NANOSECONDS)
        }
        return [
            StructField(
                field.name.lower(), type_overrides.get(field.name, field.dataType)
            )
            for field in nanos_session.read.parquet(path, mergeSchema=True).schema
            if field.name.lower() not in schema.names
            and file_types.get(field.name) != "UNKNOWN"
        ]

    def _layout(
        self, path: str, schema: StructType, required: Sequence[str]
    ) -> dict[str, str]:
        """Return the stored name and Parquet type of each declared column present in the file."""
        file_types = Storage(self.spark, path).parquet_types(path)
        if missing_cols := sorted(
            set(required) - {name.lower() for name in file_types}
        ):
            raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
        return {
            name: dtype
            for name, dtype in sorted(file_types.items())
            if name.lower() in schema.names
        }

    def _read(
        self, paths: Sequence[str], file_types: Mapping[str, str], schema: StructType
    ) -> DataFrame:
        """Read files with their stored types and cast them to ``schema``.

        Columns missing from the first part file use their declared type, since later files may contain them.
        """
        stored_cols = {
            name.lower(): (name, dtype) for name, dtype in file_types.items()
        }
        fields, columns = [], []
        for field in schema:
            name, dtype = stored_cols.get(field.name, (field.name, ""))
            quoted_name = f"`{name.replace('`', '``')}`"
            value = (
                from_epoch_nanos(quoted_name)
                if dtype.startswith(_NANOSECONDS)
                else col(quoted_name)
            )
            fields.append(
                StructField(
                    name,
                    (
                        DataType.fromDDL(_resolve_read_type(dtype))
                        if dtype
                        else field.dataType
                    ),
                )
            )
            columns.append(value.cast(field.dataType).alias(field.name))
        return (
            self.spark.read.schema(StructType(fields)).parquet(*paths).select(*columns)
        )


def _resolve_read_type(parquet_type: str) -> str:
    return next(
        (
            dtype
            for prefix, dtype in _READ_TYPES.items()
            if parquet_type.startswith(prefix)
        ),
        parquet_type,
    )


def _extract_wildcard_match(pattern: str) -> Column:
    """Extract the text matched by the pattern's wildcard from each row's source file path."""
    prefix, suffix = _split_on_wildcard(pattern)
    after_prefix = substring_index(
        substring_index("_metadata.file_path", f"/{prefix}", -1), "/", 1
    )
    return substring_index(after_prefix, suffix or "/", 1)


def _split_on_wildcard(pattern: str) -> tuple[str, str]:
    """Return the text before and after the wildcard in a pattern's file name."""
    prefix, _, suffix = pattern.rpartition("/")[2].partition("*")
    return prefix, suffix
