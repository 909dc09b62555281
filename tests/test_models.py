"""Tests for holdout accuracy of full-size models, and training, persistence and scoring invariants of small ones."""

from __future__ import annotations

import math
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lit, pmod, when, xxhash64

from tests.compare import assert_same_rows, run_sql
from tests.rows import parse_datetime, make_df, values
from zonepulse.functions.clock import start_of_day
from zonepulse.models import evaluation, features, forecasts
from zonepulse.models.boosting import Boosting, Model, fit, with_predictions
from zonepulse.operators.splits import get_test_rows, train_rows
from zonepulse.plans import predictions
from zonepulse.plans.chain import ScheduledRun
from zonepulse.queries import models as queries
from zonepulse.queries.hourly import DENSE_ZONE_HOURS_SQL
from zonepulse.queries.marts import COMPLAINT_TOTALS_SQL
from zonepulse.queries.scores import SAFETY_SCORE_SQL
from zonepulse.queries.views import Views
from zonepulse.runtime import run_concurrently
from zonepulse.sources.csv_files import read_csv
from zonepulse.sources.storage import MissingInputError
from zonepulse.sources.warehouse import Warehouse

FAST_BOOSTING_PARAMS = Boosting(trees=4)
TOY_SPEC = features.ModelSpec("toy", "y", "guess", ("x",), floored=False)
TOY_SCHEMA = "hour int, zone_id int, x double, y double"


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return Views(spark, odd_dir).main_examples()


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory, shared_fits):
    """Return a warehouse populated by running both training jobs with default settings."""
    views = Views(spark, medium_dir)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trained")))
    warehouse.gold.replace(views.main_mart())
    warehouse.gold_basic.replace(views.basic_mart())
    jobs = (predictions.train_and_score, predictions.train_and_predict_basic)
    with shared_fits():
        run_concurrently(spark, [partial(job, warehouse) for job in jobs])
    return warehouse


def test_main_models_beat_mean_baseline_on_chronological_holdout(trained):
    examples = features.main_examples(features.build_main_inputs(trained.gold.read()))
    trips, complaints = evaluation.error_report(
        predictions.load_models(trained), examples
    ).collect()
    assert trips.train_rows >= 10_000
    assert trips.mae <= 0.95 * trips.baseline_mae
    assert complaints.mae <= 0.7 * complaints.baseline_mae


def test_basic_models_beat_mean_baseline_on_holdout(trained):
    examples = features.build_basic_examples(
        features.build_basic_inputs(trained.gold_basic.read())
    )
    models = predictions.load_models(trained, features.BASIC_SPECS)
    trips, complaints = evaluation.error_report(models, examples).collect()
    assert trips.test_rows == math.ceil((trips.train_rows + trips.test_rows) / 5)
    assert trips.mae <= 0.3 * trips.baseline_mae
    assert complaints.mae <= 0.8 * complaints.baseline_mae


def test_basic_export_matches_saved_model_predictions(spark, trained):
    models = predictions.load_models(trained, features.BASIC_SPECS)
    predicted = with_predictions(
        features.build_basic_inputs(trained.gold_basic.read()), models
    )
    exported = read_csv(
        spark,
        trained.export_folder(predictions.BASIC_PREDICTIONS_EXPORT),
        predicted.schema,
    )
    assert_same_rows(exported, predicted)


def test_saved_models_beat_mean_baseline_on_unseen_month(spark, trained, medium_dir):
    mart = Views(spark, medium_dir).modelling_mart(queries.NEXT_MONTH)
    predictions.score_with_saved_models(mart, trained)
    scored = trained.predictions.read().toPandas()
    assert len(scored) == mart.count()
    for model in predictions.load_models(trained):
        target = scored[model.spec.target]
        predicted = scored[model.spec.prediction]
        assert (predicted >= 0).all()
        assert (target - predicted).abs().mean() < (
            target - model.train_mean
        ).abs().mean()


def test_importances_sum_to_one_and_are_exported_in_descending_order(spark, trained):
    report = evaluation.importance_report(
        spark, predictions.load_models(trained)
    ).toPandas()
    assert report.groupby("model")["importance"].sum().tolist() == pytest.approx(
        [1.0, 1.0]
    )
    top = set(
        report.loc[report["is_top"], ["model", "feature"]].itertuples(
            index=False, name=None
        )
    )
    assert (
        len(top) == 10
        and {("trips", "lag1_trips"), ("complaints", "lag1_borough_complaints_total")}
        <= top
    )
    (file,) = Path(trained.export_folder("feature_importances_trips")).glob("*.csv")
    exported = pd.read_csv(file)
    assert (
        set(exported["feature"]) == set(features.TRIPS.features)
        and exported["importance"].is_monotonic_decreasing
    )


def test_scored_export_matches_saved_model_predictions_and_ranks(trained, medium_dir):
    scored = predictions.read_scores(trained)
    assert len(scored.columns) == 33
    predicted = with_predictions(
        features.build_main_inputs(trained.gold.read()),
        predictions.load_models(trained),
    )
    assert_same_rows(
        *(
            df.select(*predictions.PREDICTION_COLUMNS, "lag1_trips")
            for df in (scored, predicted)
        )
    )
    safety_cols = ["hour", "zone_id", "safety_score", "risk_adjusted_revenue"]
    assert_same_rows(
        scored.select(*safety_cols),
        run_sql(SAFETY_SCORE_SQL, medium_dir).select(safety_cols),
    )

    pdf = scored.toPandas()
    by_borough_hour = pdf["pred_trips"].groupby([pdf["borough"], pdf["hour"].dt.hour])
    np.testing.assert_allclose(
        pdf["demand_score"], by_borough_hour.rank() / by_borough_hour.transform("size")
    )
    assert (
        pdf["zone_cluster"].str.startswith("High").equals(pdf["demand_score"] >= 0.66)
    )


def test_boosting_scales_residual_correction_by_learning_rate(spark):
    # The first decision stump splits x = 2 from the rest, leaving residuals of -1, 1 and 0.
    df = make_df(
        spark, [(0, 0, 0.0, 0.0), (1, 0, 1.0, 2.0), (2, 0, 2.0, 100.0)], TOY_SCHEMA
    )
    model = fit(df, TOY_SPEC, Boosting(trees=2, depth=1, learning_rate=0.1))
    assert values(model.predict(df), "guess") == pytest.approx(
        [1 - 0.1, 1 + 0.05, 100 + 0.05]
    )


def test_model_accepts_infinite_features_and_imputes_nulls_with_zero(spark):
    rows = [(0, 0, -math.inf, -4.0), (1, 0, 0.0, 1.0), (2, 0, math.inf, 9.0)]
    model = fit(make_df(spark, rows, TOY_SCHEMA), TOY_SPEC, Boosting(trees=1))
    predicted = model.predict(make_df(spark, [*rows, (3, 0, None, 0.0)], TOY_SCHEMA))
    assert values(predicted, "x", "guess") == [
        (None, 1.0),
        (-math.inf, -4.0),
        (0.0, 1.0),
        (math.inf, 9.0),
    ]


def test_saved_model_is_independent_of_test_labels_and_partitioning(
    spark, examples, warehouse
):
    model, metrics = predictions.train_model(
        features.TRIPS, examples, warehouse, FAST_BOOSTING_PARAMS
    )
    holdout = evaluation.held_out_predictions(model, examples, metrics).toPandas()
    assert holdout["mae"].unique() == pytest.approx(
        [(holdout["trips"] - holdout["pred_trips"]).abs().mean()]
    )

    corrupted_df = examples.withColumn(
        "trips", when(col("split") == "test", 1000).otherwise(col("trips"))
    )
    predictions.train_model(
        features.TRIPS, corrupted_df.repartition(5), warehouse, FAST_BOOSTING_PARAMS
    )
    assert_same_rows(
        Model.load(spark, warehouse.model_folder("trips")).predict(examples),
        model.predict(examples),
    )


def test_training_on_large_input_is_independent_of_core_count(spark, monkeypatch):
    x = pmod(xxhash64("id"), 1_000_003) / 1000
    df = spark.range(120_000).select(
        col("id").alias("hour"), lit(0).alias("zone_id"), x.alias("x"), x.alias("y")
    )
    predicted = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        predicted.append(
            fit(df.coalesce(cores), TOY_SPEC, Boosting(trees=2)).predict(
                df.where("hour < 5000")
            )
        )
    assert_same_rows(*predicted)


def test_scoring_fails_without_saved_models(spark, odd_dir, warehouse):
    with pytest.raises(MissingInputError, match="models/trips"):
        predictions.score_with_saved_models(
            Views(spark, odd_dir).modelling_mart(), warehouse
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.predictions_basic,
        queries.predictions_scored,
        queries.train_trips_model,
        queries.train_complaints_model,
        queries.feature_importances,
        queries.score_with_saved_models,
        queries.tune_trips_model,
        queries.boosting_error_curve,
    ],
)
def test_empty_training_set_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_error_curve_matches_models_with_fewer_trees(examples):
    train_df = train_rows(examples)
    curve = (
        evaluation.error_curve(
            fit(train_df, features.TRIPS, FAST_BOOSTING_PARAMS), examples
        )
        .orderBy("trees")
        .toPandas()
    )
    assert curve["train_mse"].is_monotonic_decreasing
    assert curve.index[curve["is_best"]].tolist() == [curve["test_mae"].idxmin()]
    for trees in (1, 4):
        model = fit(train_df, features.TRIPS, Boosting(trees=trees))
        fitted = model.predict(train_df).toPandas()
        assert curve["test_mae"][trees - 1] == pytest.approx(
            model.error_on(get_test_rows(examples)).mae
        )
        assert curve["train_mse"][trees - 1] == pytest.approx(
            ((fitted["trips"] - fitted["pred_trips"]) ** 2).mean()
        )


def test_backtest_splits_train_and_test_at_each_cutoff(examples):
    cutoffs = [date(2023, 10, 1), date(2023, 12, 15), date(2024, 2, 1)]
    early, middle, late = evaluation.backtest(
        examples, cutoffs, boosting=FAST_BOOSTING_PARAMS
    ).collect()
    pdf = examples.toPandas()
    train_pdf = pdf[pdf["hour"] < "2023-12-15"]
    test_pdf = pdf[pdf["hour"].between("2023-12-15", "2023-12-28 23:00")]
    assert (middle.cutoff, middle.train_rows, middle.test_rows) == (
        cutoffs[1],
        len(train_pdf),
        len(test_pdf),
    )
    assert middle.baseline_mae == pytest.approx(
        (test_pdf["trips"] - train_pdf["trips"].mean()).abs().mean()
    )
    assert middle.last_value_mae == pytest.approx(
        (test_pdf["trips"] - test_pdf["lag1_trips"]).abs().mean()
    )
    assert (early.train_rows, late.test_rows) == (0, 0) and early[3:] == late[3:] == (
        None,
        None,
        None,
    )


def test_tuning_saves_model_with_lowest_validation_mae(spark, examples, warehouse):
    report = predictions.tune_trips_model(
        examples, warehouse, FAST_BOOSTING_PARAMS
    ).collect()
    (best,) = [row for row in report if row.is_best]
    assert len(report) == 4 and best.validation_mae == min(
        row.validation_mae for row in report
    )
    assert best.fit_rows == train_rows(examples).count() * 4 // 5
    assert [row for row in report if row.test_mae is not None] == [best]
    saved_model = Model.load(spark, warehouse.model_folder("trips"))
    assert (saved_model.boosting.depth, saved_model.boosting.learning_rate) == (
        best.tree_depth,
        best.learning_rate,
    )
    assert saved_model.error_on(get_test_rows(examples)).mae == pytest.approx(
        best.test_mae
    )


def test_resumed_run_does_not_retrain_saved_model(spark, odd_dir, warehouse):
    def run_pipeline(**options):
        return ScheduledRun(
            Views(spark, odd_dir), warehouse, "nightly", boosting=FAST_BOOSTING_PARAMS
        ).run(**options)

    run_pipeline(through="trips_model")
    assert run_pipeline() == ["complaints_model", "scores"]
    assert len(list(Path(warehouse.model_folder("trips")).glob("*.json"))) == 1
    assert (
        predictions.read_scores(warehouse).count() == warehouse.gold.read().count() > 0
    )


def assert_beats_baselines(actual, forecast, last_value, train_mean):
    mse = ((actual - forecast) ** 2).mean()
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert mse <= 0.9 * ((actual - train_mean) ** 2).mean()
    assert mse < ((actual - last_value) ** 2).mean()


def test_zone_forecast_beats_mean_and_last_value_baselines(spark, medium_dir):
    pdf = queries.forecast_zone_trips(spark, medium_dir).toPandas()
    dense_pdf = run_sql(DENSE_ZONE_HOURS_SQL, medium_dir).to_pandas()
    is_train = dense_pdf["hour"] < "2023-12-14"
    assert (len(pdf), pdf["trips"].sum()) == (
        (~is_train).sum(),
        dense_pdf["trips"][~is_train].sum(),
    )
    train_mean = dense_pdf["trips"][is_train].mean()
    assert_beats_baselines(
        pdf["trips"], pdf["pred_trips"], pdf["trips_1h_ago"], train_mean
    )


def test_forecast_is_robust_to_single_hour_outlier(spark, medium_dir):
    dense_df = queries.dense_zone_hours(spark, medium_dir)
    is_outlier = (col("hour") == start_of_day(date(2023, 11, 3))) & (
        col("zone_id") == 30
    )
    spiked_df = dense_df.withColumn(
        "trips", when(is_outlier, 1_000_000).otherwise(col("trips"))
    )
    pdf = forecasts.forecast_zone_trips(spiked_df, queries.FORECAST_FROM).toPandas()
    assert_beats_baselines(
        pdf["trips"], pdf["pred_trips"], pdf["trips_1h_ago"], pdf["trips"].mean()
    )


def test_forecast_adapts_to_level_shift_in_demand(spark, medium_dir):
    is_shifted = (col("hour") >= start_of_day(date(2023, 12, 20))) & (
        col("zone_id") == 111
    )
    shifted_df = (
        queries.dense_zone_hours(spark, medium_dir)
        .withColumn("trips", when(is_shifted, 100).otherwise(col("trips")))
        .withColumn(
            "trips_1h_ago",
            lag("trips").over(Window.partitionBy("zone_id").orderBy("hour")),
        )
    )
    pdf = forecasts.forecast_zone_trips(shifted_df, queries.FORECAST_FROM).toPandas()
    assert_beats_baselines(
        pdf["trips"], pdf["pred_trips"], pdf["trips_1h_ago"], pdf["trips"].mean()
    )
    assert pdf["pred_trips"][pdf["trips"] == 100].median() == pytest.approx(100, abs=1)


def test_borough_forecast_beats_mean_and_last_value_baselines(spark, medium_dir):
    pdf = (
        queries.forecast_borough_complaints(spark, medium_dir)
        .toPandas()
        .set_index(["borough", "hour"])
        .sort_index()
    )
    grid = pd.MultiIndex.from_product(
        [pdf.index.levels[0], pd.date_range("2023-10-01", periods=2208, freq="h")]
    )
    counts = (
        run_sql(COMPLAINT_TOTALS_SQL, medium_dir)
        .to_pandas()
        .dropna()
        .set_index(["borough_key", "hour"])
    )
    series = counts["reported"].reindex(grid, fill_value=0)
    is_train = grid.get_level_values(1) < "2023-12-14"
    assert pdf["complaints"].tolist() == series[~is_train].tolist()
    assert pdf["complaints_1h_ago"].tolist() == series.shift()[~is_train].tolist()
    assert_beats_baselines(
        pdf["complaints"],
        pdf["pred_complaints"],
        pdf["complaints_1h_ago"],
        series[is_train].mean(),
    )


def test_forecast_has_no_leakage_from_current_or_future_hours(spark, odd_dir):
    dense_df = queries.dense_zone_hours(spark, odd_dir)
    spike = when(col("hour") == start_of_day(date(2023, 12, 20)), 500).otherwise(0)
    original_pdf, spiked_pdf = (
        forecasts.forecast_zone_trips(df, queries.FORECAST_FROM)
        .orderBy("hour", "zone_id")
        .toPandas()
        for df in (dense_df, dense_df.withColumn("trips", col("trips") + spike))
    )
    is_changed = ~np.isclose(
        original_pdf["pred_trips"], spiked_pdf["pred_trips"], rtol=1e-9, atol=1e-12
    )
    assert original_pdf["hour"][is_changed].min() == parse_datetime("2023-12-20 01:00")
