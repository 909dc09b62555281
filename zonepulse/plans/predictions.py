"""Train models on the stored marts and export predictions and scores for dashboards."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from zonepulse.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    HeldOutError,
    Model,
    fit,
    with_predictions,
)
from zonepulse.models.evaluation import TOP_FEATURES, tune
from zonepulse.models.features import (
    BASIC_SPECS,
    MAIN_SPECS,
    ModelSpec,
    build_basic_examples,
    build_basic_inputs,
    main_examples,
    build_main_inputs,
)
from zonepulse.operators.marts import MART_KEYS
from zonepulse.operators.relational import create_summary_df
from zonepulse.operators.scoring import RateLimits, with_scores
from zonepulse.operators.splits import get_test_rows, train_rows
from zonepulse.runtime import checkpoint, run_concurrently
from zonepulse.settings import HOLIDAYS
from zonepulse.sources.csv_files import export_csv, read_csv
from zonepulse.sources.schemas import NUMBER, TEXT, struct_of
from zonepulse.sources.upserts import upsert
from zonepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORES_EXPORT = "gold_hourly_with_predictions"
BASIC_PREDICTIONS_EXPORT = "gold_hourly_basic_with_predictions"
PREDICTION_COLUMNS = (
    *MART_KEYS,
    "trips",
    "borough_complaints_total",
    "pred_trips",
    "pred_complaints",
)

_SCORE_FIELDS = struct_of(
    pred_trips=NUMBER,
    pred_complaints=NUMBER,
    demand_score=NUMBER,
    safety_score=NUMBER,
    risk_adjusted_revenue=NUMBER,
    zone_cluster=TEXT,
)


def save_model(model: Model, test_error: HeldOutError, warehouse: Warehouse) -> None:
    """Overwrite the saved model and its feature importance CSV, and log its test error and top features."""
    name = model.spec.name
    importances = model.importances()
    export_csv(
        create_summary_df(
            warehouse.spark, importances, "feature string, importance double"
        ),
        warehouse.export_folder(f"feature_importances_{name}"),
    )
    model.save(
        warehouse.spark, warehouse.model_folder(name), figures=asdict(test_error)
    )
    log.info(
        "The %s model's test error is %s (predicting the mean: %s)",
        name,
        test_error.mae,
        test_error.baseline_mae,
    )
    log.info(
        "The %s model relies most on %s",
        name,
        ", ".join(feature for feature, _ in importances[:TOP_FEATURES]),
    )


def train_model(
    spec: ModelSpec,
    examples: DataFrame,
    warehouse: Warehouse,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> tuple[Model, HeldOutError]:
    """Fit a model on the training split, evaluate it on the test split and save it."""
    model = fit(train_rows(examples), spec, boosting)
    test_error = model.error_on(get_test_rows(examples))
    save_model(model, test_error, warehouse)
    return model, test_error


def train_models(
    specs: Sequence[ModelSpec],
    examples: DataFrame,
    warehouse: Warehouse,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> list[Model]:
    """Run ``train_model`` concurrently for each spec."""
    tasks = [
        partial(train_model, spec, examples, warehouse, boosting) for spec in specs
    ]
    return [model for model, _ in run_concurrently(warehouse.spark, tasks)]


def train_main_models(
    mart: DataFrame,
    warehouse: Warehouse,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    holidays: Mapping[date, str] = HOLIDAYS,
) -> list[Model]:
    """Train and save both main models using a chronological split of a stored mart."""
    return train_models(
        MAIN_SPECS,
        main_examples(build_main_inputs(mart, holidays)),
        warehouse,
        boosting,
    )


def tune_trips_model(
    examples: DataFrame,
    warehouse: Warehouse,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Save the best trips model from ``evaluation.tune`` with its hyperparameters and return the tuning report."""
    result = tune(examples, boosting=boosting)
    save_model(result.best, result.test_error, warehouse)
    return result.report


def load_models(
    warehouse: Warehouse, specs: Sequence[ModelSpec] = MAIN_SPECS
) -> list[Model]:
    """Load the saved models, raising an error if any is missing."""
    tasks = [
        partial(Model.load, warehouse.spark, warehouse.model_folder(spec.name))
        for spec in specs
    ]
    return run_concurrently(warehouse.spark, tasks)


def export_scores(
    warehouse: Warehouse,
    models: Sequence[Model],
    holidays: Mapping[date, str] = HOLIDAYS,
    limits: RateLimits | None = None,
) -> DataFrame:
    """Export every row of the stored main mart with calendar features, predictions, scores and cluster label."""
    mart = warehouse.gold.read()
    predictions = with_predictions(build_main_inputs(mart, holidays), models)
    scored = checkpoint(
        with_scores(predictions, limits or RateLimits.of(mart)).drop("filled_rate")
    )
    export_csv(scored, warehouse.export_folder(SCORES_EXPORT))
    return scored


def read_scores(warehouse: Warehouse) -> DataFrame:
    """Read the CSV written by ``export_scores`` with its original schema."""
    schema = StructType(
        [*build_main_inputs(warehouse.gold.read()).schema, *_SCORE_FIELDS]
    )
    return read_csv(warehouse.spark, warehouse.export_folder(SCORES_EXPORT), schema)


def train_and_score(
    warehouse: Warehouse,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    holidays: Mapping[date, str] = HOLIDAYS,
) -> DataFrame:
    """Train both main models using a chronological split of the stored mart, then score and export every row."""
    mart = warehouse.gold.read()
    train_task = partial(train_main_models, mart, warehouse, boosting, holidays)
    models, limits = run_concurrently(
        warehouse.spark, [train_task, partial(RateLimits.of, mart)]
    )
    return export_scores(warehouse, models, holidays, limits)


def train_and_predict_basic(
    warehouse: Warehouse, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Train both basic models on a random split of the basic mart and export predictions for all complete rows."""
    inputs = build_basic_inputs(warehouse.gold_basic.read())
    predictions = with_predictions(
        inputs,
        train_models(BASIC_SPECS, build_basic_examples(inputs), warehouse, boosting),
    )
    export_csv(predictions, warehouse.export_folder(BASIC_PREDICTIONS_EXPORT))
    return predictions


def score_with_saved_models(
    mart: DataFrame, warehouse: Warehouse, holidays: Mapping[date, str] = HOLIDAYS
) -> DataFrame:
    """Score a new mart with the saved models and upsert the results into the ``predictions`` table."""
    models = load_models(warehouse)
    predictions = checkpoint(
        with_predictions(build_main_inputs(mart, holidays), models).select(
            *PREDICTION_COLUMNS
        )
    )
    upsert(warehouse.predictions, predictions, MART_KEYS)
    return predictions
