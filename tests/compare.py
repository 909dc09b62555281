"""Helpers for comparing Spark results with reference SQL results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, SparkSession

from zonepulse.queries.catalog import Query
from zonepulse.runtime import run_concurrently
from zonepulse.sources.schemas import FEED_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB database with one view per feed."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            path = Path(data_dir, f"{feed}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(feed)
        return connection.sql(sql).to_arrow_table()


def assert_query_matches_sql(
    spark: SparkSession,
    query: Query,
    sql: str,
    data_dirs: Sequence[str],
    empty_dir: str,
) -> None:
    """Check a query against its reference SQL on each dataset concurrently. Only ``empty_dir`` may yield no rows."""

    def check_dataset(data_dir: str) -> None:
        expected = run_sql(sql, data_dir)
        try:
            assert expected.num_rows > 0 or data_dir == empty_dir
            assert_same_rows(query(spark, data_dir), expected)
        except AssertionError as error:
            raise AssertionError(f"On {data_dir}: {error}") from error

    run_concurrently(
        spark,
        [partial(check_dataset, data_dir) for data_dir in (*data_dirs, empty_dir)],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance, as summation order varies."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_element_type, actual.schema.types)) == list(
        map(_element_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_list(actual_col.type):
            assert compute.list_value_length(actual_col).equals(
                compute.list_value_length(expected_col)
            ), name
            actual_col, expected_col = compute.list_flatten(
                actual_col
            ), compute.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} differs in its nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, (a, b) in enumerate(
                    zip(actual_col, expected_col, strict=True)
                )
                if not a.equals(b)
            )
            raise AssertionError(
                f"{name}: {actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _element_type(kind: pa.DataType) -> pa.DataType:
    return kind.value_type if pa.types.is_list(kind) else kind
