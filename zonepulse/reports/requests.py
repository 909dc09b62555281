"""Complaint reports based on distinct requests, so rows fetched more than once are not double counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    trim,
    upper,
    when,
)

from zonepulse.functions.calendar_flags import is_nighttime, is_night
from zonepulse.functions.clock import parse_timestamp_ntz, seconds_between
from zonepulse.functions.coordinates import is_valid_location, grid_cell
from zonepulse.operators.complaints import filter_dated_complaints, get_latest_versions
from zonepulse.operators.graphs import component_roots
from zonepulse.operators.ordering import compute_exact_quantiles
from zonepulse.operators.relational import with_parsed
from zonepulse.runtime import checkpoint, materialize

# Cell IDs are row-major. The grid is wider than the full longitude range, so neighbours never wrap across rows.
_GRID_WIDTH = 1_000_000
_FORWARD_NEIGHBOUR_OFFSETS = (1, _GRID_WIDTH - 1, _GRID_WIDTH, _GRID_WIDTH + 1)


def get_top_night_types(complaints: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most frequent nighttime complaint types per ZIP code, ignoring case and surrounding spaces."""
    type_counts_df = checkpoint(
        filter_dated_complaints(
            complaints.filter(isnotnull("incident_zip") & isnotnull("complaint_type"))
        )
        .filter(is_nighttime("created_at"))
        .groupBy("incident_zip", trim(upper("complaint_type")).alias("complaint_type"))
        .agg(count_distinct("unique_key").alias("requests"))
    )
    rank_window = Window.partitionBy("incident_zip").orderBy(
        desc("requests"), "complaint_type"
    )
    # Compute the totals outside the window so each task shuffles only its local top N types.
    top_types_df = type_counts_df.withColumn(
        "type_rank", row_number().over(rank_window)
    ).filter(col("type_rank") <= top_n)
    zip_totals_df = type_counts_df.groupBy("incident_zip").agg(
        F.sum("requests").alias("zip_requests")
    )
    zip_share = (col("requests") / col("zip_requests")).alias("zip_share")
    return top_types_df.join(zip_totals_df, "incident_zip").select(
        "incident_zip", "type_rank", "complaint_type", "requests", zip_share
    )


def summarize_closing_times(complaints: DataFrame) -> DataFrame:
    """Summarize open requests, invalid closing times and exact time-to-close quantiles by agency and day/night."""
    created_at = col("created_at")
    closed_at = col("closed_at")
    latest_df = filter_dated_complaints(
        get_latest_versions(complaints, ["created_date", "closed_date", "agency"])
    )
    durations_df = with_parsed(
        latest_df, "closed_at", parse_timestamp_ntz("closed_date")
    ).select(
        "agency",
        is_night(created_at).alias("is_night"),
        isnull("closed_date").alias("is_open"),
        when(
            closed_at >= created_at, seconds_between(created_at, closed_at) / 3600
        ).alias("hours"),
    )
    return compute_exact_quantiles(
        materialize(durations_df),
        groups=["agency", "is_night"],
        value="hours",
        quantiles={"median_hours": 0.5, "p90_hours": 0.9},
        totals={
            "requests": count("*"),
            "still_open": count_if("is_open"),
            "bad_closings": count_if(~col("is_open") & isnull("hours")),
        },
    )


def find_hotspots(complaints: DataFrame, density_factor: int = 2) -> DataFrame:
    """Cluster adjacent grid cells with at least ``density_factor`` times the mean request count into hotspots."""
    cell_id = grid_cell("latitude").cast("bigint") * _GRID_WIDTH + grid_cell(
        "longitude"
    )
    cell_counts_df = checkpoint(
        complaints.filter(is_valid_location("latitude", "longitude"))
        .groupBy(cell_id.alias("node"))
        .agg(count_distinct("unique_key").alias("requests"))
    )
    ((occupied_cell_count, total_requests),) = cell_counts_df.agg(
        count("*"), F.sum("requests")
    ).collect()
    dense_cells_df = cell_counts_df.filter(
        col("requests") * occupied_cell_count >= density_factor * (total_requests or 0)
    )

    neighbour_offsets_df = dense_cells_df.select(
        col("node").alias("a"),
        explode(lit(list(_FORWARD_NEIGHBOUR_OFFSETS))).alias("step"),
    )
    edges_df = neighbour_offsets_df.withColumn("b", col("a") + col("step")).join(
        dense_cells_df, col("b") == col("node"), "left_semi"
    )
    hotspot_cells_df = dense_cells_df.join(
        component_roots(edges_df), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    hotspot_totals_df = hotspot_cells_df.groupBy("root").agg(
        count("*").alias("hotspot_cells"), F.sum("requests").alias("hotspot_requests")
    )
    return hotspot_cells_df.join(hotspot_totals_df, "root").select(
        *_cell_position("node", "cell"),
        "requests",
        *_cell_position("root", "hotspot"),
        "hotspot_cells",
        "hotspot_requests",
    )


def _cell_position(cell_id_column: str, prefix: str) -> list[Column]:
    grid_row = F.round(col(cell_id_column) / _GRID_WIDTH).cast("bigint")
    grid_column = col(cell_id_column) - grid_row * _GRID_WIDTH
    return [
        grid_row.cast("int").alias(f"{prefix}_y"),
        grid_column.cast("int").alias(f"{prefix}_x"),
    ]
