"""Exact-size train/test splits that are independent of input partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from zonepulse.functions.measures import exact_share
from zonepulse.operators.marts import MART_KEYS
from zonepulse.operators.ordering import with_cumulative_counts

TRAIN, TEST = "train", "test"


def split_chronological(
    df: DataFrame, train_fraction: float = 0.8, keys: Sequence[str] = MART_KEYS
) -> DataFrame:
    """Add ``row_no`` in key order and ``split``, assigning the first ``train_fraction`` (rounded down) to train."""
    is_train = col("rows_through") <= exact_share("group_rows", train_fraction)
    return with_cumulative_counts(df, [], keys).select(
        *df.columns,
        col("rows_through").alias("row_no"),
        when(is_train, TRAIN).otherwise(TEST).alias("split"),
    )


def split_random(
    df: DataFrame,
    test_fraction: float = 0.2,
    seed: int = 42,
    keys: Sequence[str] = MART_KEYS,
) -> DataFrame:
    """Add ``split``, assigning the ``test_fraction`` (rounded up) with the lowest seeded key hashes to test."""
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), *keys))
    is_test = col("rows_before") < exact_share("group_rows", test_fraction)
    return with_cumulative_counts(hashed_df, [], ["_draw", *keys]).select(
        *df.columns, when(is_test, TEST).otherwise(TRAIN).alias("split")
    )


def train_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TEST)
