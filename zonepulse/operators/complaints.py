"""Transformations for landed complaints: timestamp parsing, hourly counts and deduplication by request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from zonepulse.functions.clock import hour_number, parse_timestamp_ntz
from zonepulse.operators.ordering import with_cumulative_counts
from zonepulse.operators.relational import aggregate_by_hour, with_parsed
from zonepulse.runtime import materialize
from zonepulse.settings import DateWindow
from zonepulse.sources.schemas import REQUEST_FIELDS

SCAN_COLUMNS = (
    "created_date",
    "complaint_type",
    "descriptor",
    "borough",
    "incident_zip",
    "latitude",
    "longitude",
)
GROUP_COLUMNS = ("borough", "incident_zip", "complaint_type")
VERSION_FIELDS = tuple(name for name in REQUEST_FIELDS if name != "unique_key")

# Row limits per response from the complaint service, and per period in a capped fetch.
PAGE_SIZE = 50_000
FETCH_CAP = 300_000


def filter_by_created_date(complaints: DataFrame, window: DateWindow) -> DataFrame:
    """Filter on the raw string for predicate pushdown. Valid timestamps sort as text; some malformed ones also pass."""
    created_date = col("created_date")
    return complaints.filter(
        (created_date >= window.start.isoformat())
        & (created_date < window.end.isoformat())
    )


def with_created_at(complaints: DataFrame) -> DataFrame:
    """Add ``created_at``, which is null where ``created_date`` is null or unparseable."""
    return with_parsed(complaints, "created_at", parse_timestamp_ntz("created_date"))


def filter_dated_complaints(complaints: DataFrame) -> DataFrame:
    """Keep complaints with a valid creation timestamp and add it as ``created_at``."""
    return with_created_at(complaints).filter(col("created_at").isNotNull())


def select_mart_complaints(complaints: DataFrame) -> DataFrame:
    """Select the mart input columns and parse ``created_date``, keeping null dates and dropping unparseable ones."""
    return (
        with_created_at(complaints)
        .filter(col("created_at").isNotNull() | col("created_date").isNull())
        .withColumn("created_date", col("created_at"))
        .select(*SCAN_COLUMNS)
    )


def unreadable_complaints(complaints: DataFrame) -> DataFrame:
    """Return the raw rows that ``select_mart_complaints`` drops because ``created_date`` is unparseable."""
    return complaints.filter(
        col("created_date").isNotNull() & parse_timestamp_ntz("created_date").isNull()
    )


def _count_by_hour(
    complaints: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    parsed_df = select_mart_complaints(complaints).withColumnRenamed(
        "created_date", "complaint_hour"
    )
    return aggregate_by_hour(
        parsed_df, "complaint_hour", group_cols, [count("*").alias(output_col)]
    )


def count_complaints_hourly(complaints: DataFrame) -> DataFrame:
    """Count rows per hour, borough, ZIP code and type, without normalising values or deduplicating."""
    return _count_by_hour(complaints, GROUP_COLUMNS, "complaints")


def count_complaints_by_borough_hour(complaints: DataFrame) -> DataFrame:
    """Count rows per hour and raw borough value, reading only those two columns."""
    return _count_by_hour(complaints, ["borough"], "borough_complaints_total")


def roll_up_to_boroughs(hourly_df: DataFrame) -> DataFrame:
    """Roll up the output of ``count_complaints_hourly`` to match ``count_complaints_by_borough_hour``."""
    return hourly_df.groupBy("complaint_hour", "borough").agg(
        F.sum("complaints").alias("borough_complaints_total")
    )


def count_complaint_groups_hourly(hourly_df: DataFrame) -> DataFrame:
    """Count (borough, ZIP code, type) combinations per hour to measure how widespread complaints were."""
    return hourly_df.groupBy("complaint_hour").agg(count("*").alias("complaints_total"))


def get_latest_versions(
    complaints: DataFrame, fields: Sequence[str] = VERSION_FIELDS
) -> DataFrame:
    """Deduplicate by ``unique_key``, returning the latest ``fields`` and the number of ``versions``.

    Versions are ranked by period, then closing date; the other fields are deterministic tie-breakers.
    Using an aggregate allows partial aggregation within each task, even for heavily skewed keys.
    """
    precedence = [
        "source_period",
        "closed_date",
        *(name for name in VERSION_FIELDS if name != "closed_date"),
    ]
    order_cols = precedence[: max(map(precedence.index, fields)) + 1]
    latest_df = complaints.groupBy("unique_key").agg(
        F.max(struct(*order_cols)).alias("winner"), count("*").alias("versions")
    )
    return latest_df.select(
        "unique_key", *(f"winner.{name}" for name in fields), "versions"
    )


def get_earliest_complaints(
    complaints: DataFrame,
    limit: int = FETCH_CAP,
    offset: int = 0,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Number each period's complaints by creation time and key, and keep ``limit`` rows after ``offset``.

    Adds ``created_at``, ``row_no`` and ``page_offset``. Hourly counts are computed first to find the
    hour containing each period's last requested row, so that later rows are never shuffled.
    """
    max_row_no = offset + limit
    tiebreaker_cols = [
        name
        for name in complaints.columns
        if name not in ("source_period", "unique_key")
    ]
    order_cols = ["created_at", "unique_key", *tiebreaker_cols]
    dated_df = filter_dated_complaints(complaints).withColumn(
        "hour", hour_number("created_at")
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("source_period").orderBy("hour")
    ) - col("count")
    cutoff_hours = (
        dated_df.groupBy("source_period", "hour")
        .count()
        .withColumn("rows_before", rows_before)
        .filter(col("rows_before") < max_row_no)
        .groupBy("source_period")
        .agg(F.max("hour").alias("last_hour"))
    )
    candidates = (
        dated_df.join(materialize(cutoff_hours), "source_period")
        .filter(col("hour") <= col("last_hour"))
        .groupBy("source_period", *order_cols)
        .count()
    )
    first_row_no = greatest("rows_before", lit(offset)) + 1
    last_row_no = least("rows_through", lit(max_row_no))
    return (
        with_cumulative_counts(
            candidates, ["source_period"], order_cols, copies="count"
        )
        .filter(first_row_no <= last_row_no)
        .withColumn("row_no", explode(sequence(first_row_no, last_row_no)))
        .select(
            *complaints.columns,
            "created_at",
            "row_no",
            (floor((col("row_no") - 1) / page_size) * page_size).alias("page_offset"),
        )
    )
