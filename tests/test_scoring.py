"""Test rate thresholds, scores and labels against worked examples."""

from __future__ import annotations

from dataclasses import astuple

import pytest

from tests.rows import parse_datetime, make_df, values
from zonepulse.operators.scoring import (
    RATE_COLUMN,
    RateLimits,
    compute_rate_quantiles,
    with_scores,
)

SCHEMA = f"zone_id int, hour timestamp_ntz, borough string, revenue double, pred_trips double, {RATE_COLUMN} double"


def mart(spark, rates, boroughs=None):
    """Build a single-hour mart with one zone per rate, using the rate (0 if null) as the predicted demand."""
    boroughs = boroughs or ["North"] * len(rates)
    rows = [
        (i, parse_datetime("2023-10-06 20:00"), boroughs[i], 8.0, rate or 0, rate)
        for i, rate in enumerate(rates)
    ]
    return make_df(spark, rows, SCHEMA)


@pytest.mark.parametrize(
    ("rates", "expected"),
    [
        ([3, 7, 10, 20, 20, 40, None], (6, 1, 1, 39.0, 15.0, 20.0)),
        ([0, 100], (2, 0, 1, 99.0, 49.5, 65.34)),
        ([0.1] * 7, (7, 0, 0, 0.1, 0.1, 0.1)),
        ([None], (0, 1, 0, None, None, None)),
        ([], (0, 0, 0, None, None, None)),
    ],
)
def test_rate_quantiles(spark, rates, expected):
    assert tuple(compute_rate_quantiles(mart(spark, rates)).first()) == pytest.approx(
        expected, abs=1e-13
    )


def test_quantile_at_integer_position_returns_exact_rate(spark):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    assert (
        compute_rate_quantiles(mart(spark, list(range(101))), risk_quantile=0.07)
        .first()
        .risk_threshold
        == 7.0
    )


def test_scores_average_tied_ranks_and_are_null_without_borough(spark):
    df = mart(spark, [10, 20, 20, 40, 5, None], ["North"] * 4 + ["South", None])
    limits = RateLimits.of(df)
    assert astuple(limits) == pytest.approx((39.2, 20.0, 20.0))
    columns = (
        "zone_id",
        "demand_score",
        "safety_score",
        "risk_adjusted_revenue",
        "zone_cluster",
    )
    assert values(with_scores(df, limits), *columns) == [
        (0, 0.25, 0.75, 6.0, "Low Demand, Low Risk"),
        (1, 0.625, 0.375, 3.0, "Low Demand, High Risk"),
        (2, 0.625, 0.375, 3.0, "Low Demand, High Risk"),
        (3, 1.0, 0.0, 0.0, "High Demand, High Risk"),
        (4, 1.0, 0.0, 0.0, "High Demand, Low Risk"),
        (5, None, None, None, "Low Demand, High Risk"),
    ]


@pytest.mark.parametrize(
    ("rates", "risk"), [([0, 0, 0, 0, 5], "High Risk"), ([None, None], "Low Risk")]
)
def test_risk_label_with_zero_or_null_threshold(spark, rates, risk):
    df = mart(spark, rates)
    assert {
        label.split(", ")[1]
        for label in values(with_scores(df, RateLimits.of(df)), "zone_cluster")
    } == {risk}
