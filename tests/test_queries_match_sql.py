"""Test that every query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import inspect
from datetime import date
from functools import partial

import pytest

from tests.compare import assert_query_matches_sql, assert_same_rows, run_sql
from zonepulse.queries import hourly, ingest
from zonepulse.queries.catalog import get_named_queries, get_windowed_queries
from zonepulse.runtime import run_concurrently
from zonepulse.settings import DateWindow

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    **{
        name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
        for name, query in QUERIES.items()
    },
    "filter_valid_trips": hourly.VALID_TRIPS_SQL,
    "weather_arrays_to_rows": ingest.PAYLOAD_READINGS_SQL,
}


@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if statement]
)
def test_query_matches_sql_on_typical_edge_case_and_empty_feeds(
    spark, name, small_dir, odd_dir, empty_dir
):
    assert_query_matches_sql(
        spark, QUERIES[name], SQL_STATEMENTS[name], [small_dir, odd_dir], empty_dir
    )


def test_windowed_queries_match_sql_for_custom_window(spark, small_dir):
    window = DateWindow(date(2023, 9, 1), date(2023, 11, 1))
    date_replacements = {
        "'2023-10-01'": "'2023-09-01'",
        "'2023-10-02'": "'2023-09-02'",
        "'2024-01-01'": "'2023-11-01'",
        "'2023-10', '2023-11', '2023-12'": "'2023-09', '2023-10'",
        "<= '2023-12'": "<= '2023-10'",
    }

    def assert_matches_sql(name: str) -> None:
        statement = SQL_STATEMENTS[name]
        for original, replacement in date_replacements.items():
            statement = statement.replace(original, replacement)
        expected = run_sql(statement, small_dir)
        try:
            assert statement != SQL_STATEMENTS[name] and expected.num_rows > 0
            assert_same_rows(QUERIES[name](spark, small_dir, window), expected)
        except AssertionError as error:
            raise AssertionError(f"{name}: {error}") from error

    run_concurrently(
        spark,
        [
            partial(assert_matches_sql, name)
            for name in get_windowed_queries()
            if SQL_STATEMENTS[name]
        ],
    )
