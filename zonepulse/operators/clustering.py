"""K-means with explicit initial centroids, which MLlib's ``KMeans`` does not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    bool_or,
    col,
    lit,
    posexplode,
    transform,
    zip_with,
)

Centroids = Sequence[Sequence[float]]

# Squared distances this close to the minimum count as ties, so summation order does not affect assignments.
TIE_TOLERANCE = 1e-12


def with_nearest_cluster(
    df: DataFrame, features_col: str, centroids: Centroids, output_col: str
) -> DataFrame:
    """Add the 1-based index of the centroid nearest to the ``features_col`` array; ties go to the lowest index."""

    def squared_distance(centroid: Column) -> Column:
        diffs = zip_with(features_col, centroid, lambda x, y: x - y)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    distances = transform(
        lit([list(c) for c in centroids]).cast("array<array<double>>"), squared_distance
    )
    is_nearest = transform(
        output_col, lambda distance: distance <= array_min(output_col) + TIE_TOLERANCE
    )
    return df.withColumn(output_col, distances).withColumn(
        output_col, array_position(is_nearest, True).cast("int")
    )


def k_means(
    df: DataFrame, features_col: str, centroids: Centroids, max_passes: int = 100
) -> DataFrame:
    """Add the cluster index ``group_no``, iterating until convergence or ``max_passes``. ``df`` should be checkpointed.

    Each iteration runs one aggregation and collects only the new centroids. An empty cluster keeps its centroid.
    """
    assigned_df = with_nearest_cluster(df, features_col, centroids, "group_no")
    comparison_df = assigned_df.withColumn("earlier_no", lit(0))
    for _ in range(max_passes - 1):
        has_moved = col("group_no") != col("earlier_no")
        cluster_means = (
            comparison_df.select(
                "group_no",
                has_moved.alias("has_moved"),
                posexplode(features_col).alias("axis", "value"),
            )
            .groupBy("group_no", "axis")
            .agg(avg("value").alias("mean"), bool_or("has_moved").alias("has_moved"))
            .collect()
        )
        if not any(row.has_moved for row in cluster_means):
            break
        previous_centroids, centroids = centroids, [list(c) for c in centroids]
        for row in cluster_means:
            centroids[row.group_no - 1][row.axis] = row.mean
        assigned_df = with_nearest_cluster(df, features_col, centroids, "group_no")
        comparison_df = with_nearest_cluster(
            assigned_df, features_col, previous_centroids, "earlier_no"
        )
    return assigned_df
