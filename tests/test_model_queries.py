"""Tests for model queries with default settings on typical data: output columns, row counts and error bounds."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from tests.compare import run_sql
from zonepulse.queries import models as queries
from zonepulse.queries.marts import GOLD_BASIC_SQL, MODELLING_MART_SQL, RAW_TO_GOLD_SQL
from zonepulse.runtime import run_concurrently

COLUMNS = {
    "backtest_trips_model": "cutoff train_rows test_rows mae baseline_mae last_value_mae",
    "tune_trips_model": "tree_depth learning_rate fit_rows validation_rows "
    "validation_mae baseline_mae is_best test_mae",
    "raw_to_scores": " ".join(queries.DASHBOARD_COLUMNS),
    "train_trips_model": "hour zone_id trips pred_trips mae baseline_mae",
    "train_complaints_model": "hour zone_id borough_complaints_total pred_complaints mae baseline_mae",
    "feature_importances": "model feature importance importance_rank is_top",
    "boosting_error_curve": "trees train_rows test_rows train_mse test_mae is_best",
    "evaluate_basic_models": "target train_rows test_rows mae baseline_mae",
    "score_with_saved_models": "hour zone_id trips borough_complaints_total pred_trips pred_complaints",
    "predictions_basic": "hour zone_id trips avg_trip_distance avg_total_amount revenue complaints_total "
    "hour_of_day day_of_week is_weekend pred_trips pred_complaints",
}


@pytest.fixture(scope="module")
def results(spark, medium_dir, shared_fits):
    def run_query(name: str):
        return name, getattr(queries, name)(spark, medium_dir).toPandas()

    with shared_fits():
        return dict(
            run_concurrently(
                spark,
                [partial(run_query, name) for name in (*COLUMNS, "predictions_scored")],
            )
        )


@pytest.fixture(scope="module")
def split(medium_dir):
    return (
        run_sql(queries.SPLIT_CHRONOLOGICAL_SQL, medium_dir)
        .to_pandas()["split"]
        .value_counts()
    )


@pytest.mark.parametrize("name", COLUMNS)
def test_query_returns_expected_columns(results, name):
    assert list(results[name]) == COLUMNS[name].split()


@pytest.mark.parametrize(
    ("name", "bound"), [("train_trips_model", 0.95), ("train_complaints_model", 0.7)]
)
def test_main_model_predicts_every_test_row(results, split, name, bound):
    predictions = results[name]
    mae = (predictions.iloc[:, 2] - predictions.iloc[:, 3]).abs().mean()
    assert len(predictions) == split["test"] and predictions[
        "mae"
    ].unique() == pytest.approx([mae])
    assert mae <= bound * predictions["baseline_mae"].max()


def test_importances_rank_all_features(results):
    ranks = (
        results["feature_importances"].groupby("model")["importance_rank"].apply(sorted)
    )
    assert ranks.to_dict() == {
        "complaints": list(range(1, 17)),
        "trips": list(range(1, 16)),
    }


def test_backtest_beats_mean_baseline_at_every_cutoff(results):
    report = results["backtest_trips_model"].sort_values("cutoff")
    assert (
        tuple(report["cutoff"]) == queries.BACKTEST_CUTOFFS
        and (report["mae"] < report["baseline_mae"]).all()
    )


def test_tuned_model_beats_mean_baseline(results, split):
    report = results["tune_trips_model"]
    (best,) = report[report["is_best"]].itertuples()
    assert len(report) == 4 and best.fit_rows + best.validation_rows == split["train"]
    assert best.validation_mae <= 0.95 * best.baseline_mae


def test_error_curve_decreases_and_ends_at_full_model_mae(results):
    curve = results["boosting_error_curve"].sort_values("trees")
    assert (
        list(curve["trees"]) == list(range(1, 101))
        and curve["train_mse"].is_monotonic_decreasing
    )
    assert curve["test_mae"].iloc[-1] == pytest.approx(
        results["train_trips_model"]["mae"].max()
    )


def test_basic_models_meet_error_bounds_and_predict_every_complete_row(
    results, medium_dir
):
    report = results["evaluate_basic_models"].set_index("target")
    scored = results["predictions_basic"]
    mart = run_sql(GOLD_BASIC_SQL, medium_dir).drop_null().to_pandas()
    assert (len(scored), scored["trips"].sum()) == (len(mart), mart["trips"].sum())
    for target, pred_col, bound in (
        ("trips", "pred_trips", 0.3),
        ("complaints_total", "pred_complaints", 0.8),
    ):
        metrics = report.loc[target]
        assert metrics["train_rows"] + metrics["test_rows"] == len(mart)
        assert (
            max(metrics["mae"], (scored[target] - scored[pred_col]).abs().mean())
            <= bound * metrics["baseline_mae"]
        )


@pytest.mark.parametrize("name", ["predictions_scored", "raw_to_scores"])
def test_scored_export_covers_mart_and_beats_mean_baseline_on_final_days(
    results, medium_dir, name
):
    scored = results[name]
    sql = RAW_TO_GOLD_SQL if name == "raw_to_scores" else MODELLING_MART_SQL
    assert (
        len(scored) == run_sql(sql, medium_dir).num_rows
        and scored["zone_cluster"].notna().all()
    )
    before_cutoff = scored[scored["hour"] < "2023-12-16"]
    after_cutoff = scored[scored["hour"] >= "2023-12-16"]
    baseline_mae = (after_cutoff["trips"] - before_cutoff["trips"].mean()).abs().mean()
    assert (
        after_cutoff["trips"] - after_cutoff["pred_trips"]
    ).abs().mean() <= 0.95 * baseline_mae


def test_saved_models_score_only_next_month(results):
    scored = results["score_with_saved_models"]
    assert set(scored["hour"].dt.strftime("%Y-%m")) == {"2024-01"}
    assert np.isfinite(scored[["pred_trips", "pred_complaints"]]).all(axis=None)
