"""Exact row positions and quantiles for arbitrarily large groups.

A regular window sorts each group in a single task, and ``percentile`` holds a group's values in memory.
This module range-partitions the rows instead. A row's position is its position within its partition
plus the group's row count in preceding partitions, so a skewed group is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    get,
    lit,
    log1p,
    spark_partition_id,
    struct,
    when,
)

from zonepulse.functions.columns import any_of
from zonepulse.functions.measures import cap_at, exact_share
from zonepulse.operators.relational import join_null_safe
from zonepulse.runtime import checkpoint, materialize

POSITION_COLUMNS = ("rows_before", "rows_through", "group_rows")

# Log-scale buckets about 6% wide; the full range of doubles needs fewer than 23,000 buckets.
_BANDS_PER_E_FOLD = 16


def with_cumulative_counts(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str],
    copies: str | None = None,
) -> DataFrame:
    """Add the exclusive and inclusive running counts ``rows_before`` and ``rows_through``, and ``group_rows``.

    ``order_by`` must uniquely identify a row within its group. Aggregate ties first and pass their
    count column as ``copies``; this also prevents a very frequent value from skewing a partition.
    """
    weight = col(copies) if copies else lit(1)
    # Range boundaries are sampled, so checkpoint to keep the partitioning stable across both reads.
    partitioned_df = checkpoint(
        df.repartitionByRange(*groups, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    sizes_df = partitioned_df.groupBy(*groups, "_range").agg(
        F.sum(weight).alias("_size")
    )
    if groups:
        offset_df = join_null_safe(
            partitioned_df,
            _with_offsets(sizes_df, groups, "_range"),
            [*groups, "_range"],
        )
    else:
        offset_df = partitioned_df.withColumns(
            _literal_offsets(dict(sizes_df.collect()))
        )
    running_window = (
        Window.partitionBy(*groups, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        offset_df.withColumn(
            "rows_through", col("_offset") + F.sum(weight).over(running_window)
        )
        .withColumn("rows_before", col("rows_through") - weight)
        .select(*df.columns, *POSITION_COLUMNS)
    )


def quantile_neighbours(value: str, share: float) -> Column:
    """Return an aggregate for the two values that bound a quantile, given cumulative counts ordered by ``value``.

    The result is a struct of ``lower``, ``upper``, the interpolation ``fraction`` and ``rows_through_lower``.
    """
    position = _quantile_position(share)
    first = col("rows_before")
    last = col("rows_through") - 1
    is_lower = floor(position).between(first, last)
    is_upper = ceil(position).between(first, last)
    return struct(
        F.max(when(is_lower, col(value))).alias("lower"),
        F.max(when(is_upper, col(value))).alias("upper"),
        F.max(when(is_lower, (position % 1).cast("double"))).alias("fraction"),
        F.max(when(is_lower, col("rows_through"))).alias("rows_through_lower"),
    )


def interpolate(neighbours_col: str, cap: Column | None = None) -> Column:
    """Linearly interpolate a quantile between its bounding values, clipping them to ``cap`` first if given."""
    lower, upper, fraction = (
        col(neighbours_col)[name] for name in ("lower", "upper", "fraction")
    )
    if cap is not None:
        lower = cap_at(lower, cap)
        upper = cap_at(upper, cap)
    return when(lower == upper, lower).otherwise(lower + fraction * (upper - lower))


def compute_exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute ``totals`` (sums or counts) and interpolated ``quantiles`` of the non-null values per group.

    Reads ``df`` twice with little shuffling. The first pass builds a histogram to find the buckets
    that contain a quantile; the second sorts only the values in those buckets.
    """
    magnitude = floor(log1p(F.abs(value)) * _BANDS_PER_E_FOLD)
    bucketed_df = df.withColumn(
        "_band", when(col(value) < 0, -magnitude).otherwise(magnitude)
    )
    bucket_keys = [*groups, "_band"]

    histogram_df = bucketed_df.groupBy(*bucket_keys).agg(
        count(value).alias("_size"), *(t.alias(n) for n, t in totals.items())
    )
    # An all-null group has only the null bucket, which is retained to preserve its totals.
    is_needed = (col("group_rows") == 0) | any_of(
        (col("_offset") <= ceil(position))
        & (floor(position) < col("_offset") + col("_size"))
        for position in map(_quantile_position, quantiles.values())
    )
    buckets_df = materialize(
        _with_offsets(histogram_df, groups, "_band")
        .withColumns(
            {name: F.sum(name).over(Window.partitionBy(*groups)) for name in totals}
        )
        .filter(is_needed)
    )

    counts_df = (
        join_null_safe(
            bucketed_df, buckets_df.select(*bucket_keys), bucket_keys, "left_semi"
        )
        .groupBy(*bucket_keys, value)
        .count()
    )
    positions_df = with_cumulative_counts(
        counts_df, bucket_keys, [value], copies="count"
    ).drop("group_rows")
    return (
        join_null_safe(buckets_df, positions_df, bucket_keys)
        .withColumns(
            {
                name: col(name) + col("_offset")
                for name in ("rows_before", "rows_through")
            }
        )
        .groupBy(*groups)
        .agg(
            *(F.max(name).alias(name) for name in totals),
            *(
                quantile_neighbours(value, share).alias(name)
                for name, share in quantiles.items()
            ),
        )
        .withColumns({name: interpolate(name) for name in quantiles})
    )


def _quantile_position(share: float) -> Column:
    """Return the zero-based position of a quantile within its group's sorted rows."""
    return exact_share(col("group_rows") - 1, share)


def _with_offsets(
    sizes_df: DataFrame, groups: Sequence[str], order_by: str
) -> DataFrame:
    """Add the starting offset and the group's row count, given one ``_size`` row per partition or bucket."""
    running_window = Window.partitionBy(*groups).orderBy(order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sizes_df.withColumns(
        {
            "_offset": F.sum("_size").over(running_window) - col("_size"),
            "group_rows": F.sum("_size").over(group_window),
        }
    )


def _literal_offsets(partition_sizes: Mapping[int, int]) -> dict[str, Column]:
    """Build the ``_with_offsets`` columns from literals. A single group has one size per task and needs no join."""
    sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0) + 1)
    )
    *offsets, total = accumulate(sizes, initial=0)
    return {
        "_offset": get(lit(offsets), "_range"),
        "group_rows": lit(total).cast("bigint"),
    }
