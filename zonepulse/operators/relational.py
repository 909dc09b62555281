"""Unions, null-safe joins and other DataFrame helpers shared by the domain operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, least, lit, struct, when
from pyspark.sql.types import StructType

from zonepulse.functions.clock import truncate_to_hour, hour_number
from zonepulse.functions.columns import all_of, any_of


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def aggregate_by_hour(
    df: DataFrame, time_col: str, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by the hour of ``time_col`` and by ``keys``. The output ``time_col`` is truncated to the hour.

    The hour is derived from an aggregate rather than the grouping key. Otherwise the optimizer would
    push downstream filters on it below the aggregation and recompute it for every input row.
    """
    hour_start = truncate_to_hour(F.min(time_col)).alias(time_col)
    aggregated_df = df.groupBy(hour_number(time_col).alias("_hour"), *keys).agg(
        hour_start, *aggregates
    )
    return aggregated_df.select(
        time_col,
        *(name for name in aggregated_df.columns if name not in (time_col, "_hour")),
    )


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join on shared columns using null-safe equality. Supports inner, left, semi and anti joins."""
    key_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def get_changed_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    exact_cols: Sequence[str],
    approx_cols: Sequence[str] = (),
) -> DataFrame:
    """Return source rows that are new or differ from the target, with ``change_kind``. Nulls compare equal.

    ``approx_cols`` are doubles compared with a relative tolerance, since summation order affects rounding.
    """
    existing_df = target_df.select(
        *keys, struct(*exact_cols, *approx_cols).alias("_before")
    )
    is_changed = any_of(
        ~col(name).eqNullSafe(col("_before")[name]) for name in exact_cols
    )
    for new, old in ((col(name), col("_before")[name]) for name in approx_cols):
        is_changed |= (new != old) & (
            F.abs(new - old) > 1e-9 * least(F.abs(new), F.abs(old))
        )
    change_kind = when(col("_before").isNull(), "insert").when(is_changed, "update")
    joined_df = join_null_safe(source_df, existing_df, keys, "left")
    return joined_df.select(
        *source_df.columns, change_kind.alias("change_kind")
    ).filter(col("change_kind").isNotNull())


def with_parsed(df: DataFrame, col_name: str, parse_expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, for an expensive parse expression that is filtered on downstream.

    Predicate pushdown inlines a regular column's expression into every filter, repeating the parse.
    Wrapping it in a single-row generator ensures it is evaluated once.
    """
    return df.withColumn(col_name, explode(array(parse_expr)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it can be pruned."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).filter(lit(False))


def create_summary_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metrics from literals, without starting Python workers."""
    if not rows:
        return create_empty_df(spark, StructType.fromDDL(schema))
    values = array(*(struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows))
    return spark.range(1, numPartitions=1).select(inline(values))
