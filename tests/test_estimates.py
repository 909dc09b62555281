"""Test that approximate aggregates stay within their stated error bounds of the exact results."""

from __future__ import annotations

import pytest

from tests.compare import run_sql
from zonepulse.queries import estimates
from zonepulse.queries.hourly import CREATED_AT_SQL, VALID_TRIPS_SQL
from zonepulse.queries.marts import MODELLING_MART_SQL
from zonepulse.queries.reports import LOCATED_COMPLAINTS_SQL
from zonepulse.reports.estimates import estimate_frequent_addresses


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_results(sql: str, data_dir: str) -> dict:
    """Run the query and return its third column keyed by the first two."""
    rows = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {row[:2]: row[2] for row in rows}


def assert_rank_within_tolerance(actual_rows, values_by_group: dict) -> None:
    assert len(actual_rows) == 3 * len(values_by_group)
    for *group, percentile, count, estimate in actual_rows:
        sorted_values = sorted(values_by_group[tuple(group)])
        min_rank = (10 * percentile - 2) * count // 1000
        max_rank = -(-(10 * percentile + 2) * count // 1000) + 1
        assert count == len(sorted_values)
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[min(max_rank, count) - 1]
        )


def test_rate_quantiles(spark, data_dir):
    sql = f"""
    SELECT if(grouping(borough) = 1, 'city', 'borough'), borough, list(complaints_per_100_trips)
    FROM ({MODELLING_MART_SQL}) WHERE complaints_per_100_trips IS NOT NULL GROUP BY ROLLUP (borough)"""
    assert_rank_within_tolerance(
        estimates.approx_rate_quantiles(spark, data_dir).collect(),
        get_exact_results(sql, data_dir),
    )


def test_trip_quantiles(spark, data_dir):
    sql = f"""
    SELECT pulocationid, name, list(value)
    FROM (UNPIVOT ({VALID_TRIPS_SQL}) ON trip_distance, total_amount) GROUP BY ALL"""
    assert_rank_within_tolerance(
        estimates.approx_trip_quantiles(spark, data_dir).collect(),
        get_exact_results(sql, data_dir),
    )


def test_distinct_complaints(spark, data_dir):
    sql = f"""
    SELECT upper(borough), span, [count(*), count(DISTINCT unique_key), count(DISTINCT latitude || '|' || longitude)]
    FROM (
        SELECT *, {CREATED_AT_SQL} AS created,
               unnest([strftime(created, '%Y-%m-%d'), strftime(created, '%Y-%m'), 'all']) AS span
        FROM complaints
    ) WHERE created IS NOT NULL GROUP BY ALL"""
    expected = get_exact_results(sql, data_dir)
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_complaints(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for group, (row_count, *distinct_counts) in actual.items():
        assert row_count == expected[group][0]
        assert distinct_counts == pytest.approx(expected[group][1:], rel=0.05, abs=3)


def test_frequent_addresses(spark, data_dir):
    exact_counts = get_exact_results(
        f"SELECT latitude, longitude, count(*) FROM ({LOCATED_COMPLAINTS_SQL}) GROUP BY ALL",
        data_dir,
    )
    assert_frequent_items_match(
        estimates.approx_frequent_addresses(spark, data_dir).collect(), exact_counts
    )


def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 601 = 0 THEN 1 WHEN id % 1501 = 0 THEN 2 ELSE id + 3 END"
    df = spark.range(300_000).selectExpr(
        f"concat('33.', {address_expr}) AS latitude", "'-41.6' AS longitude"
    )
    exact_counts = {
        row[:2]: row[2] for row in df.groupBy("latitude", "longitude").count().collect()
    }
    assert_frequent_items_match(estimate_frequent_addresses(df).collect(), exact_counts)


def assert_frequent_items_match(actual_rows, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert (
        {row[:2] for row in actual_rows}
        >= {address for address, count in exact_counts.items() if count > total / 1000}
        != set()
    )
    for row in actual_rows:
        assert row.total_rows == total
        assert (
            abs(row.estimated_rows - exact_counts[row[:2]])
            <= total / 2000
            <= exact_counts[row[:2]]
        )
