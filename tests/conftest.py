"""Shared fixtures: a local SparkSession and the test input and output directories."""

from __future__ import annotations

import os
from functools import partial
from threading import Lock
from unittest.mock import patch

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.odd_feeds import make_edge_case_rows
from tests.rows import write_feeds
from zonepulse.runtime import create_spark_session
from zonepulse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST to catch code that treats a wall-clock time as an instant.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_spark_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def shared_fits():
    """Return a patch factory that caches GBT models by training data and params, since a full-size fit is slow."""
    original_fit = GBTRegressor.fit
    locks = {}
    model_cache = {}

    def cached_fit(estimator, train_df):
        cache_key = (
            estimator.explainParams(),
            *train_df.agg(count("*"), F.sum(F.hash(*train_df.columns))).first(),
        )
        with locks.setdefault(cache_key, Lock()):
            if cache_key not in model_cache:
                model_cache[cache_key] = original_fit(estimator, train_df)
        return model_cache[cache_key].copy()

    return partial(patch.object, GBTRegressor, "fit", cached_fit)
