"""Helpers for reading documents, building row keys and applying Python UDFs to text in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from zonepulse.llm.words import iter_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text_col: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def row_key(*extra_cols: str) -> Column:
    """Build a ``key`` for joining decisions back to their rows, even when ids are null or duplicated.

    The key combines ``doc_id`` with a hash of ``text`` and ``extra_cols``.
    """
    # Match the type the key has when read back from a table, so joins avoid a cast and the resulting extra shuffle.
    return (
        struct("doc_id", xxhash64("text", *extra_cols))
        .cast("struct<doc_id: bigint, content: bigint>")
        .alias("key")
    )


def deduplicate_by_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Deterministically select one row per ``key``, returned as the struct column ``row``."""
    dedup_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    keyed = docs.select(row_key(*extra_cols), struct("*").alias("row"))
    return (
        keyed.withColumn("rank", row_number().over(dedup_window))
        .where(col("rank") == 1)
        .drop("rank")
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``docs``, with all columns, whose ``key`` is marked ``kept`` in ``decisions``."""
    return (
        deduplicate_by_key(docs)
        .join(decisions.where("kept"), "key", "left_semi")
        .select("row.*")
    )


def map_text_slices(
    func: Callable[[pa.Array], pa.Array], return_type: str, texts: Column
) -> Column:
    """Apply an Arrow array function to a text column, a few megabytes at a time."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in iter_slices(batch)]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(texts)


def map_texts(func: Callable[[str], Any], return_type: str, texts: Column) -> Column:
    """Apply a scalar function to each value of a text column, in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_text_slices(
        lambda chunk: pa.array(map(func, chunk.to_pylist()), arrow_type),
        return_type,
        texts,
    )
