"""Period-over-period reports on zone demand, model error and feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, try_divide, when

from zonepulse.functions.columns import sum_where
from zonepulse.functions.measures import cap_at, mean_absolute_error, zero_if_null
from zonepulse.models.features import MAIN_SPECS, ModelSpec
from zonepulse.operators.ordering import with_cumulative_counts
from zonepulse.operators.relational import create_summary_df, union_batches
from zonepulse.runtime import materialize
from zonepulse.settings import DateWindow


def zone_changes(
    base_df: DataFrame,
    new_df: DataFrame,
    predictions: DataFrame,
    base_window: DateWindow,
    new_window: DateWindow,
) -> DataFrame:
    """Compare trips per calendar day for each zone in either mart, and report its new risk-adjusted revenue and MAE.

    ``new_df`` must already have safety scores, and ``predictions`` must hold the predictions for its rows.
    """
    combined_df = union_batches(
        base_df.select("zone_id", "borough", col("trips").alias("base_trips")),
        new_df.select(
            "zone_id",
            "borough",
            col("trips").alias("new_trips"),
            "risk_adjusted_revenue",
        ),
        predictions,
    )
    base_trips = zero_if_null(F.sum("base_trips"))
    new_trips = zero_if_null(F.sum("new_trips"))
    return combined_df.groupBy("zone_id").agg(
        F.max("borough").alias("borough"),
        base_trips.alias("base_trips"),
        new_trips.alias("new_trips"),
        count("new_trips").alias("new_hours"),
        try_divide(new_trips / new_window.hours, base_trips / base_window.hours).alias(
            "demand_ratio"
        ),
        F.sum("risk_adjusted_revenue").alias("risk_adjusted_revenue"),
        *(
            mean_absolute_error(spec.target, spec.prediction).alias(f"{spec.name}_mae")
            for spec in MAIN_SPECS
        ),
    )


def feature_drift(
    base_df: DataFrame, new_df: DataFrame, specs: Sequence[ModelSpec] = MAIN_SPECS
) -> DataFrame:
    """Compute each feature's row counts, means and Kolmogorov-Smirnov ``distance`` for the base and new datasets.

    ``outside_rows`` counts new rows outside the base range. Both it and ``distance`` use values rounded to six
    decimals and are null if either dataset is empty. Values are range-partitioned to avoid a single-task sort.
    """
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))
    datasets = {"base": base_df, "new": new_df}
    unpivoted_df = union_batches(
        *(
            df.select(
                *(zero_if_null(name).cast("double").alias(name) for name in features)
            ).unpivot([], features, "feature", dataset)
            for dataset, df in datasets.items()
        )
    )
    value_counts_df = materialize(
        unpivoted_df.groupBy(
            "feature", F.round(coalesce(*datasets), 6).alias("value")
        ).agg(
            *(count(dataset).alias(dataset) for dataset in datasets),
            *(F.sum(dataset).alias(f"{dataset}_sum") for dataset in datasets),
        )
    )
    base_value = when(col("base") > 0, col("value"))
    feature_stats_df = materialize(
        value_counts_df.groupBy("feature").agg(
            *(F.sum(dataset).alias(f"{dataset}_rows") for dataset in datasets),
            *(
                try_divide(F.sum(f"{dataset}_sum"), F.sum(dataset)).alias(
                    f"{dataset}_mean"
                )
                for dataset in datasets
            ),
            F.min(base_value).alias("least"),
            F.max(base_value).alias("greatest"),
        )
    )
    comparable_df = value_counts_df.join(
        feature_stats_df.filter("base_rows > 0 AND new_rows > 0"), "feature"
    )
    frequency_diffs_df = comparable_df.withColumn(
        "step", expr("base / base_rows - new / new_rows")
    )
    drift_df = (
        with_cumulative_counts(
            frequency_diffs_df, ["feature"], ["value"], copies="step"
        )
        .groupBy("feature")
        .agg(
            cap_at(F.max(F.abs("rows_through")), 1.0).alias("distance"),
            sum_where(
                ~col("value").between(col("least"), col("greatest")), "new"
            ).alias("outside_rows"),
        )
    )
    feature_names_df = create_summary_df(
        base_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return (
        feature_names_df.join(
            feature_stats_df.drop("least", "greatest"), "feature", "left"
        )
        .fillna(0, ["base_rows", "new_rows"])
        .join(drift_df, "feature", "left")
    )
