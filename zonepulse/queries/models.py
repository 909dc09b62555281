"""Queries for feature preparation, model training, evaluation and scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonepulse.models import evaluation, features, forecasts
from zonepulse.models.boosting import fit, fit_models
from zonepulse.operators import series, splits
from zonepulse.operators.marts import MART_KEYS, with_zone_lag
from zonepulse.plans import predictions
from zonepulse.plans.chain import ScheduledRun
from zonepulse.queries.hourly import HOUR_CALENDAR_SQL, dense_zone_hours
from zonepulse.queries.marts import MODELLING_MART_SQL
from zonepulse.queries.views import Views
from zonepulse.reports import changes
from zonepulse.settings import MART_WINDOW, DateWindow
from zonepulse.sources.feeds import Feeds
from zonepulse.sources.warehouse import Warehouse

NEXT_MONTH = DateWindow(date(2024, 1, 1), date(2024, 2, 1))
FORECAST_FROM = date(2023, 12, 14)
BACKTEST_CUTOFFS = (date(2023, 11, 20), date(2023, 12, 4), date(2023, 12, 18))

DASHBOARD_COLUMNS = (
    "hour",
    "zone_id",
    "borough",
    "hour_of_day",
    "trips",
    "revenue",
    "borough_complaints_total",
    "complaints_per_100_trips",
    "pred_trips",
    "pred_complaints",
    "demand_score",
    "safety_score",
    "risk_adjusted_revenue",
    "zone_cluster",
)


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the main mart's complete rows chronologically: exactly 80% train and the rest test."""
    # A non-null zone lag implies a non-null borough lag, so checking the zone lag is sufficient.
    lagged = with_zone_lag(Views(spark, data_dir).zone_hours()).filter(
        features.is_complete(["zone_id", "lag1_trips"])
    )
    return splits.split_chronological(lagged.select(*MART_KEYS, "trips"))


SPLIT_MART_SQL = f"""
SELECT *, row_number() OVER (ORDER BY hour, zone_id) AS row_no,
       CASE WHEN row_no * 5 <= count(*) OVER () * 4 THEN 'train' ELSE 'test' END AS split
FROM ({MODELLING_MART_SQL})
WHERE zone_id IS NOT NULL AND lag1_trips IS NOT NULL AND lag1_borough_complaints_total IS NOT NULL
"""

SPLIT_CHRONOLOGICAL_SQL = (
    f"SELECT hour, zone_id, trips, row_no, split FROM ({SPLIT_MART_SQL})"
)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the basic mart's complete rows, assigning a reproducible random 20% to the test set."""
    hourly_trips = (
        Views(spark, data_dir).hourly_trips().withColumnRenamed("pickup_hour", "hour")
    )
    return splits.split_random(
        hourly_trips.select(*MART_KEYS, "trips").filter(features.is_complete(MART_KEYS))
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble both main models' feature arrays for each zone-hour, filling missing values with zero."""
    specs = features.MAIN_SPECS
    return features.build_main_inputs(Views(spark, data_dir).modelling_mart()).select(
        *MART_KEYS,
        *(
            features.feature_array(spec.features).alias(f"{spec.name}_features")
            for spec in specs
        ),
        features.is_complete(features.used_columns(specs)).alias("is_complete"),
        *(spec.target for spec in specs),
    )


ASSEMBLE_FEATURES_SQL = f"""
SELECT hour, zone_id,
       list_transform(shared || [borough_complaints_total] || lags, lambda v: coalesce(v, 0)) AS trips_features,
       list_transform(shared || [revenue, trips] || lags, lambda v: coalesce(v, 0)) AS complaints_features,
       list_count(shared || lags) = 14 AS is_complete, trips, borough_complaints_total
FROM (
    SELECT *, [lag1_trips, lag1_borough_complaints_total] AS lags,
           [zone_id, hour_of_day, day_of_week, is_weekend, is_friday_night, is_holiday, is_nye, is_halloween,
            is_payday_window, is_night, avg_trip_distance, avg_total_amount] AS shared
    FROM ({MODELLING_MART_SQL})
    JOIN ({HOUR_CALENDAR_SQL}) USING (hour)
)
"""


def baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test MAE of the naive baselines that the trained models should beat."""
    return evaluation.baseline_errors(Views(spark, data_dir).main_examples())


BASELINE_MAE_SQL = f"""
WITH split_mart AS ({SPLIT_MART_SQL}),
examples AS (
    SELECT split, zone_id, hour(hour) AS hour_of_day, unnest(['trips', 'borough_complaints_total']) AS target,
           unnest([trips, borough_complaints_total]) AS actual,
           unnest([lag1_trips, lag1_borough_complaints_total]) AS previous
    FROM split_mart
),
overall AS (SELECT target, avg(actual) AS overall_mean FROM examples WHERE split = 'train' GROUP BY ALL),
by_zone AS (
    SELECT target, zone_id, hour_of_day, avg(actual) AS zone_mean FROM examples WHERE split = 'train' GROUP BY ALL
),
forecasts AS (
    SELECT target, actual, unnest(['train_mean', 'zone_hour_mean', 'last_value']) AS forecast,
           unnest([overall_mean, coalesce(zone_mean, overall_mean), previous + 0 * overall_mean]) AS predicted
    FROM examples LEFT JOIN overall USING (target) LEFT JOIN by_zone USING (target, zone_id, hour_of_day)
    WHERE split = 'test'
)
SELECT target, forecast, count(actual) AS test_rows, avg(abs(actual - predicted)) AS mae
FROM (
    SELECT target, unnest(['train_mean', 'zone_hour_mean', 'last_value']) AS forecast
    FROM (VALUES ('trips'), ('borough_complaints_total')) targets(target)
) LEFT JOIN forecasts USING (target, forecast) GROUP BY ALL
"""


def _train_and_test(
    spec: features.ModelSpec, spark: SparkSession, data_dir: str
) -> DataFrame:
    examples = Views(spark, data_dir).main_examples()
    model, test_error = predictions.train_model(
        spec, examples, Warehouse.scratch(spark)
    )
    return evaluation.held_out_predictions(model, examples, test_error)


def train_trips_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the trips model on the earliest 80% of the mart, then predict on the test set."""
    return _train_and_test(features.TRIPS, spark, data_dir)


def train_complaints_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the borough complaints model on the earliest 80% of the mart, then predict on the test set."""
    return _train_and_test(features.COMPLAINTS, spark, data_dir)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank both main models' features by importance and flag each model's top five."""
    examples = Views(spark, data_dir).main_examples()
    models = predictions.train_models(
        features.MAIN_SPECS, examples, Warehouse.scratch(spark)
    )
    return evaluation.importance_report(spark, models)


def backtest_trips_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trips model on the two weeks after each of three training cutoffs."""
    return evaluation.backtest(Views(spark, data_dir).main_examples(), BACKTEST_CUTOFFS)


def tune_trips_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the trips model's depth and learning rate on a chronological validation set, and save the best model."""
    return predictions.tune_trips_model(
        Views(spark, data_dir).main_examples(), Warehouse.scratch(spark)
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trips model's error after each boosting iteration, to help choose the number of trees."""
    examples = Views(spark, data_dir).main_examples()
    return evaluation.error_curve(
        fit(splits.train_rows(examples), features.TRIPS), examples
    )


def evaluate_basic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout error of the two basic models with a baseline that predicts the mean."""
    examples = features.build_basic_examples(
        features.build_basic_inputs(Views(spark, data_dir).basic_mart())
    )
    return evaluation.error_report(
        fit_models(splits.train_rows(examples), features.BASIC_SPECS), examples
    )


def predictions_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the basic mart, train its two models, and export every complete row with predictions."""
    warehouse = Warehouse.scratch(spark)
    warehouse.gold_basic.replace(Views(spark, data_dir).basic_mart())
    return predictions.train_and_predict_basic(warehouse)


def predictions_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main mart, train both models, and export every row with predictions, scores and a label."""
    warehouse = Warehouse.scratch(spark)
    warehouse.gold.replace(Views(spark, data_dir).main_mart())
    return predictions.train_and_score(warehouse)


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then reload them to score the month after the window."""
    warehouse = Warehouse.scratch(spark)
    predictions.train_models(
        features.MAIN_SPECS, Views(spark, data_dir).main_examples(), warehouse
    )
    return predictions.score_with_saved_models(
        Views(spark, data_dir).modelling_mart(NEXT_MONTH), warehouse
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training set to the next month, to indicate when to retrain."""
    views = Views(spark, data_dir)
    new_df = features.select_complete_rows(
        features.build_main_inputs(views.modelling_mart(NEXT_MONTH)),
        features.MAIN_SPECS,
    )
    return changes.feature_drift(splits.train_rows(views.main_examples()), new_df)


def raw_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through the trips model, resume it to completion, and read back the dashboard export."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ScheduledRun(feeds, warehouse, "raw_to_scores").run(through="trips_model")
    ScheduledRun(feeds, warehouse, "raw_to_scores").run()
    return predictions.read_scores(warehouse).select(*DASHBOARD_COLUMNS)


def forecast_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's trips one hour ahead using only historical data."""
    return forecasts.forecast_zone_trips(
        dense_zone_hours(spark, data_dir), FORECAST_FROM
    )


def forecast_borough_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each borough's complaints one hour ahead from calendar, weather and lag features."""
    views = Views(spark, data_dir)
    dense_df = series.densify_borough_complaints(
        views.borough_complaints(MART_WINDOW), views.zones()
    )
    return forecasts.forecast_borough_complaints(
        dense_df, views.hourly_weather(), FORECAST_FROM
    )
