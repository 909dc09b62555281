"""Demand and safety scores of zone-hours, and the label that combines them.

A zone-hour is ranked among its peers: the rows of the same borough and hour of day. There are at
most zones x days of them, however many trips they hold, and both ranks share one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    hour,
    isnull,
    lit,
    when,
)

from zonepulse.functions.measures import (
    cap_at,
    floor_at_zero,
    percentile_rank,
    zero_if_null,
)
from zonepulse.operators.ordering import (
    interpolate,
    quantile_neighbours,
    with_cumulative_counts,
)

RATE_COLUMN = "complaints_per_100_trips"
PEER_GROUP_KEYS = ("borough", "hour_of_day")

# Quantiles of the complaint rate at which it is capped and counts as high, and the high-demand score.
CAP_QUANTILE = 0.99
RISK_QUANTILE = 0.66
HIGH_DEMAND_SCORE = 0.66


def compute_rate_quantiles(
    mart: DataFrame,
    cap_quantile: float = CAP_QUANTILE,
    risk_quantile: float = RISK_QUANTILE,
) -> DataFrame:
    """One row with the exact cap of the rate, and the median and risk threshold of the capped rate."""
    rates = mart.groupBy(RATE_COLUMN).agg(
        count(RATE_COLUMN).alias("rated"),
        count_if(isnull(RATE_COLUMN)).alias("missing"),
    )
    shares = {"cap": cap_quantile, "median_rate": 0.5, "risk_threshold": risk_quantile}
    summary = with_cumulative_counts(rates, [], [RATE_COLUMN], copies="rated").agg(
        zero_if_null(F.sum("rated")).alias("rated_rows"),
        zero_if_null(F.sum("missing")).alias("missing_rows"),
        *(
            quantile_neighbours(RATE_COLUMN, share).alias(name)
            for name, share in shares.items()
        ),
    )
    cap = interpolate("cap")
    return summary.select(
        "rated_rows",
        "missing_rows",
        zero_if_null(col("rated_rows") - col("cap.rows_through_lower")).alias(
            "capped_rows"
        ),
        cap.alias("cap"),
        *(
            interpolate(name, cap).alias(name)
            for name in ("median_rate", "risk_threshold")
        ),
    )


@dataclass(frozen=True)
class RateLimits:
    """The three figures of ``rate_quantiles``; all are ``None`` for a mart without any rate."""

    cap: float | None
    median_rate: float | None
    risk_threshold: float | None

    @classmethod
    def of(cls, mart: DataFrame) -> RateLimits:
        """Runs a job over ``mart``, which should therefore be stored or checkpointed."""
        (row,) = compute_rate_quantiles(mart).collect()
        return cls(row.cap, row.median_rate, row.risk_threshold)


def with_last_value_forecast(mart: DataFrame) -> DataFrame:
    """Add the ``pred_trips`` that needs no model: the trips of the zone's previous row, or 0."""
    return mart.withColumn("pred_trips", zero_if_null("lag1_trips").cast("double"))


def _with_hour_of_day(rows: DataFrame) -> DataFrame:
    return (
        rows
        if "hour_of_day" in rows.columns
        else rows.withColumn("hour_of_day", hour("hour"))
    )


def with_demand_score(rows: DataFrame) -> DataFrame:
    """Add the percentile rank of ``pred_trips`` among the row's peers; null without a borough."""
    return _with_hour_of_day(rows).withColumn(
        "demand_score", percentile_rank("pred_trips", PEER_GROUP_KEYS)
    )


def with_filled_rate(rows: DataFrame, limits: RateLimits) -> DataFrame:
    """Add the rate that is scored: lowered to the cap, and the median where it is unknown."""
    return rows.withColumn(
        "filled_rate",
        coalesce(cap_at(RATE_COLUMN, limits.cap), lit(limits.median_rate)),
    )


def with_safety_score(rows: DataFrame, limits: RateLimits) -> DataFrame:
    """Add ``filled_rate``, 1 minus its percentile rank among the row's peers, and revenue scaled by that."""
    return (
        with_filled_rate(_with_hour_of_day(rows), limits)
        .withColumn("safety_score", 1 - percentile_rank("filled_rate", PEER_GROUP_KEYS))
        .withColumn(
            "risk_adjusted_revenue", floor_at_zero("revenue") * col("safety_score")
        )
    )


def with_zone_cluster(
    rows: DataFrame, limits: RateLimits, high_demand: float = HIGH_DEMAND_SCORE
) -> DataFrame:
    """Add a label such as ``High Demand, Low Risk``. Whatever is unknown counts as low."""

    def level(is_high: Column) -> Column:
        return when(is_high, "High").otherwise("Low")

    demand = level(col("demand_score") >= high_demand)
    risk = level(col("filled_rate") >= limits.risk_threshold)
    return rows.withColumn(
        "zone_cluster", concat(demand, lit(" Demand, "), risk, lit(" Risk"))
    )


def with_scores(predicted: DataFrame, limits: RateLimits) -> DataFrame:
    """Add both scores, the risk-adjusted revenue and the label to mart rows that have ``pred_trips``."""
    return with_zone_cluster(
        with_safety_score(with_demand_score(predicted), limits), limits
    )
