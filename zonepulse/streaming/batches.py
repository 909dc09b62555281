"""File stream sources and helpers for exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonepulse.sources.schemas import FEED_SCHEMAS
from zonepulse.sources.table import CommitMetadata, Table
from zonepulse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Arrivals:
    """Streaming sources that recursively read Parquet files under ``<folder>/<feed>`` with the declared schemas."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def trips(self) -> DataFrame:
        return self._read("taxi_trips")

    def complaints(self) -> DataFrame:
        return self._read("complaints")

    def complaint_pages(self) -> DataFrame:
        return self._read("complaint_pages")

    def weather_payloads(self) -> DataFrame:
        return self._read("weather_payloads")

    def _read(self, feed: str) -> DataFrame:
        reader = self.spark.readStream.schema(FEED_SCHEMAS[feed]).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark skips files over a week older than the newest, which could drop late files moved in.
        return reader.option("maxFileAge", "36500d").parquet(f"{self.folder}/{feed}")


def start(
    name: str,
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    interval: str | None,
    mode: Literal["append", "update"] = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointed in the warehouse alongside its output tables."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.stream_folder(name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def await_queries(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def build_batch_metadata(batch_id: int) -> CommitMetadata:
    """Build the commit metadata that ``is_batch_committed`` uses to identify a batch."""
    return {"batch_id": batch_id}


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table has committed this batch. Spark may replay the last batch after a restart."""
    return table.notes().get("batch_id", -1) >= batch_id


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch's rows unless the table has already committed that batch."""
    if not is_batch_committed(table, batch_id):
        table.append(rows, build_batch_metadata(batch_id))
