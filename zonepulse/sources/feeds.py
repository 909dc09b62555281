"""Read feeds from a data directory that stores each as a Parquet file or directory named ``<feed>.parquet``."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonepulse.sources.raw_files import RawFiles
from zonepulse.sources.schemas import FEED_SCHEMAS
from zonepulse.sources.storage import MissingInputError, Storage, require_files

_RAW_FILE_READERS = {
    "taxi_trips": RawFiles.whole_trips,
    "complaints": RawFiles.complaints,
    "complaint_pages": RawFiles.complaint_pages,
    "weather_readings": RawFiles.weather_readings,
    "weather_payloads": RawFiles.weather_payloads,
    "zone_lookup": RawFiles.zone_lookup,
}


@dataclass(frozen=True)
class Feeds:
    """Reads the feeds in ``folder`` with their declared schemas. Only requested feeds need to exist.

    Falls back to raw downloads if the directory contains no feeds, so every query runs on either layout.
    """

    spark: SparkSession
    folder: str

    def trips(self) -> DataFrame:
        return self._read("taxi_trips")

    def trip_month(self, month: str) -> DataFrame:
        """Return the trips from one monthly source file (``YYYY-MM``), regardless of pickup time."""
        return self.trips().filter(col("source_month") == month)

    def complaints(self) -> DataFrame:
        return self._read("complaints")

    def complaint_pages(self) -> DataFrame:
        return self._read("complaint_pages")

    def weather_readings(self) -> DataFrame:
        return self._read("weather_readings")

    def weather_payloads(self) -> DataFrame:
        return self._read("weather_payloads")

    def zone_lookup(self) -> DataFrame:
        return self._read("zone_lookup")

    def _read(self, feed: str) -> DataFrame:
        try:
            paths = require_files(self.spark, f"{self.folder}/{feed}.parquet", feed)
        except MissingInputError:
            feeds_glob = f"{self.folder}/{{{','.join(FEED_SCHEMAS)}}}.parquet"
            if not Storage(self.spark, self.folder).has_match(feeds_glob):
                with suppress(MissingInputError):
                    return _RAW_FILE_READERS[feed](RawFiles(self.spark, self.folder))
            raise
        return self.spark.read.schema(FEED_SCHEMAS[feed]).parquet(*paths)
