"""Gradient-boosted regression trees: fitting, predicting, explaining, saving and loading."""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, greatest, least, lit, transform

from zonepulse.functions.measures import floor_at_zero, mean_absolute_error
from zonepulse.models.features import ModelSpec, feature_array
from zonepulse.operators.marts import MART_KEYS
from zonepulse.runtime import checkpoint, run_concurrently
from zonepulse.sources.storage import Journal, MissingInputError

log = logging.getLogger(__name__)

_FEATURES_COL = "_features"

# MLlib rejects infinite values. Trees only compare against thresholds, so a huge finite value is equivalent.
_MAX_FEATURE_VALUE = 1e300

# Each level of each tree runs as a Spark job, so partitions should be few but small enough to stay cached.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 25_000, 2_000_000
_TASKS_OF_LEAST_SIZE = 32


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for squared-error boosting. ``bins`` limits the candidate splits per feature."""

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42
    bins: int = 272

    def estimator(self, spec: ModelSpec) -> GBTRegressor:
        return GBTRegressor(
            featuresCol=_FEATURES_COL,
            labelCol=spec.target,
            predictionCol=spec.prediction,
            lossType="squared",
            maxIter=self.trees,
            maxDepth=self.depth,
            # MLlib fits each tree to twice the residual, so its step size is half the learning rate.
            stepSize=self.learning_rate / 2,
            maxBins=self.bins,
            seed=self.seed,
        )


DEFAULT_BOOSTING_PARAMS = Boosting()


@dataclass(frozen=True)
class HeldOutError:
    """A model's mean absolute error on an evaluation set, and that of a baseline predicting the training mean."""

    rows: int
    mae: float | None
    baseline_mae: float | None


@dataclass(frozen=True)
class Model:
    """A fitted model. If the training set was empty, it has no ``ensemble`` and predicts null."""

    spec: ModelSpec
    boosting: Boosting
    train_rows: int
    train_mean: float | None
    ensemble: GBTRegressionModel | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction column; null features are treated as 0."""
        prediction_col = self.spec.prediction
        if self.ensemble is None:
            return df.withColumn(prediction_col, lit(None).cast("double"))
        predictions = self.ensemble.transform(
            df.withColumn(_FEATURES_COL, _assemble_feature_vector(self.spec))
        ).drop(_FEATURES_COL)
        return (
            predictions.withColumn(prediction_col, floor_at_zero(prediction_col))
            if self.spec.floored
            else predictions
        )

    def with_leaves(self, df: DataFrame, leaf_col: str) -> DataFrame:
        """Add an array column with the index of the leaf that the row reaches in each tree."""
        with_features = df.withColumn(
            _FEATURES_COL, _assemble_feature_vector(self.spec)
        )
        transformed = self.ensemble.transform(
            with_features, {self.ensemble.leafCol: leaf_col}
        )
        return transformed.select(
            *df.columns,
            vector_to_array(col(leaf_col)).cast("array<int>").alias(leaf_col),
        )

    def leaf_steps(self) -> np.ndarray:
        """Return each leaf's contribution to the prediction, as a matrix indexed by tree and leaf."""
        contributions = np.zeros((self.ensemble.getNumTrees, 2**self.boosting.depth))
        # PySpark exposes leaf values only through the debug string, which lists them in leaf index order.
        tree_dumps = self.ensemble.toDebugString.split("  Tree ")[1:]
        for row, tree_dump, weight in zip(
            contributions, tree_dumps, self.ensemble.treeWeights, strict=True
        ):
            values = [
                weight * float(value)
                for value in re.findall(r"Predict: (\S+)", tree_dump)
            ]
            row[: len(values)] = values
        return contributions

    def error_on(self, df: DataFrame) -> HeldOutError:
        target = self.spec.target
        (metrics,) = (
            self.predict(df)
            .agg(
                count("*"),
                mean_absolute_error(target, self.spec.prediction),
                mean_absolute_error(target, lit(self.train_mean).cast("double")),
            )
            .collect()
        )
        return HeldOutError(*metrics)

    def importances(self) -> list[tuple[str, float]]:
        """Return feature importances (share of error reduction) in descending order, breaking ties by name."""
        if self.ensemble is None:
            return []
        importances = zip(
            self.spec.features,
            self.ensemble.featureImportances.toArray().tolist(),
            strict=True,
        )
        return sorted(importances, key=lambda item: (-item[1], item[0]))

    def save(
        self,
        spark: SparkSession,
        model_dir: str,
        figures: Mapping[str, object] | None = None,
    ) -> None:
        """Save the trees, parameters and metrics (``figures``), replacing the previous model only when complete."""
        trees_path = f"trees/{uuid.uuid4().hex}" if self.ensemble else None
        if trees_path:
            self.ensemble.save(f"{model_dir}/{trees_path}")
        entry = {
            "spec": asdict(self.spec),
            "boosting": asdict(self.boosting),
            "train_rows": self.train_rows,
            "train_mean": self.train_mean,
            "trees": trees_path,
            "figures": dict(figures or {}),
        }
        journal = Journal(spark, model_dir)
        journal.add(entry, after=journal.latest())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Model:
        entry = Journal(spark, model_dir).latest()
        if entry is None:
            raise MissingInputError(f"No model has been saved at {model_dir}")
        spec = ModelSpec(
            **{**entry["spec"], "features": tuple(entry["spec"]["features"])}
        )
        ensemble = (
            GBTRegressionModel.load(f"{model_dir}/{entry['trees']}")
            if entry["trees"]
            else None
        )
        return cls(
            spec,
            Boosting(**entry["boosting"]),
            entry["train_rows"],
            entry["train_mean"],
            ensemble,
        )


def fit(
    train: DataFrame, spec: ModelSpec, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> Model:
    """Fit a model on all rows of ``train``, which should be materialized or checkpointed."""
    ((row_count, target_mean),) = train.agg(count("*"), avg(spec.target)).collect()
    if not row_count:
        log.warning("The %s model has no rows to learn from", spec.name)
        return Model(spec, boosting, 0, None, None)
    # MLlib samples split points per partition, so partitioning must depend on the data and not on the cluster.
    num_partitions = min(
        math.ceil(row_count / _MIN_TASK_ROWS),
        max(_TASKS_OF_LEAST_SIZE, math.ceil(row_count / _MAX_TASK_ROWS)),
    )
    # A fixed row order makes the fit deterministic; the checkpoint keeps the query plan out of every task.
    ordered = train.repartition(num_partitions, *MART_KEYS).sortWithinPartitions(
        *MART_KEYS
    )
    examples = checkpoint(
        ordered.select(_assemble_feature_vector(spec).alias(_FEATURES_COL), spec.target)
    )
    return Model(
        spec, boosting, row_count, target_mean, boosting.estimator(spec).fit(examples)
    )


def fit_models(
    train: DataFrame,
    specs: Sequence[ModelSpec],
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> list[Model]:
    """Fit several models concurrently, since a single fit leaves most cores idle between its short jobs."""
    return run_concurrently(
        train.sparkSession, [partial(fit, train, spec, boosting) for spec in specs]
    )


def with_predictions(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add each model's prediction column. Return an empty DataFrame if any model could not be trained."""
    predictions = reduce(lambda acc, model: model.predict(acc), models, df)
    return (
        predictions
        if all(model.train_rows for model in models)
        else predictions.limit(0)
    )


def _assemble_feature_vector(spec: ModelSpec) -> Column:
    def clip_to_finite(value: Column) -> Column:
        return greatest(least(value, lit(_MAX_FEATURE_VALUE)), lit(-_MAX_FEATURE_VALUE))

    return array_to_vector(transform(feature_array(spec.features), clip_to_finite))
