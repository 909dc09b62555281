"""Approximate aggregations using mergeable sketches. Each scans its input once and shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    substring_index,
    upper,
    when,
    xxhash64,
)

from zonepulse.functions.clock import format_date, month_label
from zonepulse.functions.coordinates import is_valid_location
from zonepulse.operators.complaints import filter_dated_complaints
from zonepulse.operators.scoring import RATE_COLUMN
from zonepulse.operators.trips import valid_trips

# An approximate quantile's rank error is at most its group's row count divided by this value.
QUANTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_REGISTER_BITS = 14

# Counters per reportable item. A frequent-items sketch has an error bound of 3.5 x rows / counters.
_COUNTERS_PER_ITEM = 10

# Partial sketches are merged in two stages to avoid sending them all to a single task.
_FIRST_LEVEL_MERGE_GROUPS = 512


def _quantile_map(column: str, percentiles: Sequence[int]) -> Column:
    estimates = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return map_from_arrays(lit(list(percentiles)), estimates)


def estimate_rate_quantiles(
    mart: DataFrame, percentiles: Sequence[int] = (50, 66, 99)
) -> DataFrame:
    """Estimate quantiles of the uncapped complaint rate per borough and citywide."""
    level = when(grouping("borough") == 1, "city").otherwise("borough")
    return (
        mart.filter(col(RATE_COLUMN).isNotNull())
        .rollup("borough")
        .agg(
            level.alias("level"),
            count("*").alias("rated_rows"),
            _quantile_map(RATE_COLUMN, percentiles).alias("quantiles"),
        )
        .select(
            "level",
            "borough",
            "rated_rows",
            explode("quantiles").alias("percent", "rate"),
        )
        .select("level", "borough", "percent", "rated_rows", "rate")
    )


def estimate_trip_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate distance and amount quantiles per pickup zone. Unlike means, these are robust to outliers."""
    measures = ["trip_distance", "total_amount"]
    return (
        valid_trips(trips)
        .groupBy(col("pulocationid").alias("zone_id"))
        .agg(
            count("*").alias("trips"),
            *(_quantile_map(name, percentiles).alias(name) for name in measures),
        )
        .unpivot(["zone_id", "trips"], measures, "measure", "quantiles")
        .select(
            "zone_id",
            "measure",
            "trips",
            explode("quantiles").alias("percent", "estimate"),
        )
        .select("zone_id", "measure", "percent", "trips", "estimate")
    )


def estimate_distinct_complaints(complaints: DataFrame) -> DataFrame:
    """Estimate distinct requests and addresses per borough and day, merging daily sketches for months and ``all``."""
    has_address = isnotnull("latitude") & isnotnull("longitude")
    # Hash the values because the HLL sketch ignores empty strings.
    sketch_inputs = {
        "requests": xxhash64("unique_key"),
        "addresses": when(has_address, xxhash64("latitude", "longitude")),
    }
    daily_sketches_df = (
        filter_dated_complaints(complaints)
        .groupBy(
            upper("borough").alias("borough"),
            col("created_at").cast("date").alias("day"),
        )
        .agg(
            count("*").alias("landed_rows"),
            *(
                hll_sketch_agg(value, DISTINCT_REGISTER_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    return (
        daily_sketches_df.withColumn(
            "time_span",
            explode(array(format_date("day"), month_label("day"), lit("all"))),
        )
        .groupBy("borough", "time_span")
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def estimate_frequent_addresses(
    complaints: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return every address whose share of rows exceeds ``min_support``, and none below half that threshold.

    The sketch never undercounts, and overestimates a share by less than half of ``min_support``.
    """
    top_k = lit(math.ceil(2 / min_support))
    max_items_tracked = lit(math.ceil(_COUNTERS_PER_ITEM / min_support))
    address = concat_ws(" ", "latitude", "longitude")
    partial_sketches_df = (
        complaints.filter(is_valid_location("latitude", "longitude"))
        .withColumn("merger", spark_partition_id() % _FIRST_LEVEL_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            call_function("approx_top_k_accumulate", address, max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        # Group by a constant so empty input yields no rows. A global aggregate would fail to combine zero sketches.
        partial_sketches_df.groupBy(lit("city"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "total_rows",
        )
        .filter(col("count") > col("total_rows") * min_support)
        .select(
            substring_index("item", " ", 1).alias("latitude"),
            substring_index("item", " ", -1).alias("longitude"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
