"""Model evaluation: baselines, feature importances, backtests, hyperparameter tuning and error curves.

``examples`` are complete rows with a ``split`` column, as prepared by ``models.features``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from zonepulse.functions.clock import in_window, start_of_day
from zonepulse.functions.measures import exact_share, mean_absolute_error
from zonepulse.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    HeldOutError,
    Model,
    fit,
    with_predictions,
)
from zonepulse.models.features import TRIPS
from zonepulse.operators.marts import MART_KEYS
from zonepulse.operators.relational import create_summary_df
from zonepulse.operators.splits import TRAIN, get_test_rows, train_rows
from zonepulse.runtime import checkpoint, run_concurrently
from zonepulse.settings import DateWindow

# Maps each target to its lag-1 column in the mart.
LAG1_COLUMNS = {
    "trips": "lag1_trips",
    "borough_complaints_total": "lag1_borough_complaints_total",
}

TOP_FEATURES = 5


def baseline_errors(examples: DataFrame) -> DataFrame:
    """Compute the test MAE of three naive baseline forecasts for both targets."""
    (train_means,) = (
        train_rows(examples)
        .agg(*(avg(target).alias(target) for target in LAG1_COLUMNS))
        .collect()
    )
    zone_hour_window = Window.partitionBy("zone_id", "hour_of_day")
    forecasts = {}
    for target, lag_col in LAG1_COLUMNS.items():
        global_mean = lit(train_means[target]).cast("double")
        zone_hour_mean = avg(when(col("split") == TRAIN, col(target))).over(
            zone_hour_window
        )
        forecasts[target, "train_mean"] = global_mean
        forecasts[target, "zone_hour_mean"] = coalesce(zone_hour_mean, global_mean)
        forecasts[target, "last_value"] = when(global_mean.isNotNull(), col(lag_col))

    predictions_df = examples.withColumns(
        {f"{target}_{name}": value for (target, name), value in forecasts.items()}
    )
    errors = [
        struct(
            lit(target).alias("target"),
            lit(name).alias("forecast"),
            count("*").alias("test_rows"),
            mean_absolute_error(target, f"{target}_{name}").alias("mae"),
        )
        for target, name in forecasts
    ]
    return (
        get_test_rows(predictions_df)
        .agg(array(*errors).alias("errors"))
        .select(inline("errors"))
    )


def held_out_predictions(
    model: Model, examples: DataFrame, error: HeldOutError
) -> DataFrame:
    """Return the target and prediction for each test row, along with the overall ``error`` metrics."""
    return with_predictions(get_test_rows(examples), [model]).select(
        *MART_KEYS,
        model.spec.target,
        model.spec.prediction,
        lit(error.mae).cast("double").alias("mae"),
        lit(error.baseline_mae).cast("double").alias("baseline_mae"),
    )


def error_report(models: Sequence[Model], examples: DataFrame) -> DataFrame:
    """Report each model's test MAE alongside that of its training-mean baseline."""
    errors = [model.error_on(get_test_rows(examples)) for model in models]
    return create_summary_df(
        examples.sparkSession,
        [
            (m.spec.target, m.train_rows, e.rows, e.mae, e.baseline_mae)
            for m, e in zip(models, errors, strict=True)
        ],
        "target string, train_rows bigint, test_rows bigint, mae double, baseline_mae double",
    )


def importance_report(
    spark: SparkSession, models: Sequence[Model], top_n: int = TOP_FEATURES
) -> DataFrame:
    """Rank each model's features by importance and flag the ``top_n``."""
    rows = [
        (model.spec.name, feature, importance, rank, rank <= top_n)
        for model in models
        for rank, (feature, importance) in enumerate(model.importances(), start=1)
    ]
    return create_summary_df(
        spark,
        rows,
        "model string, feature string, importance double, importance_rank int, is_top boolean",
    )


def backtest(
    examples: DataFrame,
    cutoffs: Sequence[date],
    test_days: int = 14,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Refit the trips model on the rows before each cutoff and test it on the following ``test_days``."""

    def evaluate_cutoff(cutoff: date) -> Row:
        model = fit(
            examples.filter(col("hour") < start_of_day(cutoff)), TRIPS, boosting
        )
        test_df = examples.filter(
            in_window("hour", DateWindow(cutoff, cutoff + timedelta(test_days)))
        )
        error = model.error_on(test_df)
        ((last_value_mae,),) = test_df.agg(
            mean_absolute_error("trips", LAG1_COLUMNS["trips"])
        ).collect()
        return Row(
            cutoff=cutoff.isoformat(),
            train_rows=model.train_rows,
            test_rows=error.rows,
            mae=error.mae,
            baseline_mae=error.baseline_mae,
            last_value_mae=last_value_mae if model.train_rows else None,
        )

    return create_summary_df(
        examples.sparkSession,
        run_concurrently(
            examples.sparkSession,
            [partial(evaluate_cutoff, cutoff) for cutoff in cutoffs],
        ),
        "cutoff date, train_rows bigint, test_rows bigint, mae double, baseline_mae double, last_value_mae double",
    )


@dataclass(frozen=True)
class TuningResult:
    """The model with the lowest validation error, and one report row per hyperparameter combination."""

    best: Model
    test_error: HeldOutError
    report: DataFrame


def tune(
    examples: DataFrame,
    depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.05, 0.1),
    fit_fraction: float = 0.8,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> TuningResult:
    """Run a grid search for the trips model, fitting on earlier training rows and validating on later ones.

    The test set is used only to evaluate the best model. Ties go to the lower depth, then the lower learning rate.
    """
    train_df = train_rows(examples)
    is_fit_row = col("row_no") <= exact_share(lit(train_df.count()), fit_fraction)

    def run_trial(depth: int, learning_rate: float) -> tuple[Model, HeldOutError]:
        model = fit(
            train_df.filter(is_fit_row),
            TRIPS,
            replace(boosting, depth=depth, learning_rate=learning_rate),
        )
        return model, model.error_on(train_df.filter(~is_fit_row))

    param_grid = product(sorted(depths), sorted(learning_rates))
    trials = run_concurrently(
        examples.sparkSession, [partial(run_trial, *params) for params in param_grid]
    )
    best_model, _ = min(trials, key=lambda trial: trial[1].mae or 0.0)
    test_error = best_model.error_on(get_test_rows(examples))
    rows = [
        Row(
            tree_depth=model.boosting.depth,
            learning_rate=model.boosting.learning_rate,
            fit_rows=model.train_rows,
            validation_rows=error.rows,
            validation_mae=error.mae,
            baseline_mae=error.baseline_mae,
            is_best=model is best_model,
            test_mae=test_error.mae if model is best_model else None,
        )
        for model, error in trials
        if model.train_rows
    ]
    schema = (
        "tree_depth int, learning_rate double, fit_rows bigint, validation_rows bigint, validation_mae double, "
        "baseline_mae double, is_best boolean, test_mae double"
    )
    return TuningResult(
        best_model, test_error, create_summary_df(examples.sparkSession, rows, schema)
    )


def error_curve(model: Model, examples: DataFrame) -> DataFrame:
    """Compute the training MSE and test MAE after each boosting iteration in a single pass."""
    schema = "trees int, train_rows bigint, test_rows bigint, train_mse double, test_mae double, is_best boolean"
    if not model.train_rows:
        return create_summary_df(examples.sparkSession, [], schema)
    leaf_values = model.leaf_steps()

    def sum_batch_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_indices = np.arange(len(leaf_values))
        for batch in batches:
            leaf_indices = (
                batch["leaves"].flatten().to_numpy().reshape(-1, len(leaf_values))
            )
            staged_predictions = leaf_values[tree_indices, leaf_indices].cumsum(axis=1)
            target = batch["target"].to_numpy()[:, None]
            is_train = batch["is_train"].to_numpy(zero_copy_only=False)
            squared_errors = np.square(target - staged_predictions)[is_train].sum(
                axis=0
            )
            absolute_errors = np.abs(target - staged_predictions.clip(min=0))[
                ~is_train
            ].sum(axis=0)
            yield pa.record_batch(
                {
                    "trees": tree_indices + 1,
                    "squared": squared_errors,
                    "absolute": absolute_errors,
                }
            )

    test_count = get_test_rows(examples).count()
    metrics_df = (
        model.with_leaves(examples, "leaves")
        .select(
            "leaves",
            col(model.spec.target).alias("target"),
            (col("split") == TRAIN).alias("is_train"),
        )
        .mapInArrow(sum_batch_errors, "trees bigint, squared double, absolute double")
        .groupBy(col("trees").cast("int").alias("trees"))
        .agg(
            lit(model.train_rows).cast("bigint").alias("train_rows"),
            lit(test_count).cast("bigint").alias("test_rows"),
            (F.sum("squared") / model.train_rows).alias("train_mse"),
            try_divide(F.sum("absolute"), lit(test_count)).alias("test_mae"),
        )
    )
    curve_df = checkpoint(metrics_df)
    return curve_df.withColumn(
        "is_best", col("trees") == curve_df.orderBy("test_mae", "trees").first().trees
    )
