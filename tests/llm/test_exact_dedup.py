"""Test exact deduplication with the digest index across batches, reruns and sessions."""

from __future__ import annotations

import hashlib
from contextlib import closing
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, input_file_name

from tests.compare import assert_same_rows
from tests.llm.corpus import documents, get_executed_plan
from tests.rows import values
from zonepulse.llm import queries
from zonepulse.llm.documents import filter_kept_documents
from zonepulse.llm.exact_dedup import DigestIndex, text_digest
from zonepulse.runtime import materialize

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "it's an index")


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(medium_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, medium_dir), expected)


def test_handles_edge_case_rows(spark, path):
    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\n\t"),
        (5, "a  b"),
        (5, "a b"),
        (5, "a b"),
        (None, "a\r\nb"),
    ]
    rows += [
        (6, "A b"),
        (7, "a\xa0b"),
        (None, "alone"),
        (None, "alone"),
        (9, long_text),
        (-8, long_text),
        (10, long_text + "x"),
    ]
    docs = documents(spark, rows)
    decisions = DigestIndex(spark, path, buckets=2).add(docs, steps=3)
    assert values(decisions, *DECISION_COLUMNS) == [
        *[
            (None, None, 2, False),
            (None, None, 2, True),
            (None, 5, 4, False),
            (-8, -8, 2, True),
        ],
        *[(1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, True), (4, 3, 2, False)],
        *[(5, 5, 4, False), (5, 5, 4, False), (5, 5, 4, True)],
        *[(6, 6, 1, True), (7, 7, 1, True), (9, -8, 2, False), (10, 10, 1, True)],
    ]
    assert values(decisions.filter("doc_id = 4"), "text_sha256") == [
        hashlib.sha256(b" ").hexdigest()
    ]
    deduped_docs = filter_kept_documents(docs, decisions)
    assert deduped_docs.columns == docs.columns and values(deduped_docs, "doc_id") == [
        None,
        -8,
        1,
        3,
        5,
        6,
        7,
        10,
    ]


def test_reopened_index_keeps_existing_documents_and_add_is_idempotent(spark, path):
    with closing(DigestIndex(spark, path, buckets=2)) as index:
        index.add(documents(spark, [(10, "old"), (11, "other")]))

    index = DigestIndex(spark, path, buckets=7)
    batch = documents(spark, [(1, "old"), (3, "new"), (2, "new")])
    for _ in range(2):
        assert values(index.add(batch), *DECISION_COLUMNS) == [
            (1, 10, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
        assert (index.buckets, values(index.read(), "keep_id")) == (2, [2, 10, 11])

    plan = get_executed_plan(
        index.unseen(
            spark.range(9).select(text_digest(col("id").cast("string")).alias("digest"))
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize("buckets", [2, 3])
def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, path, tmp_path, buckets
):
    index = DigestIndex(spark, path, buckets=2)
    index.add(
        documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(60)]), steps=3
    )
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "copy"), buckets)
        assert values(compacted_index.read()) == values(index.read())
    assert (
        compacted_index.read().select(input_file_name()).distinct().count()
        == buckets
        < len(index.read().inputFiles())
    )
    assert values(
        compacted_index.add(documents(spark, [(99, "text 7")])), *DECISION_COLUMNS
    ) == [(99, 7, 1, False)]


def test_filtering_duplicates_shuffles_documents_once(spark, path):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(no_broadcast_spark, [(1, "a"), (2, "a"), (3, "b")])
    assert (
        get_executed_plan(
            filter_kept_documents(
                docs, materialize(DigestIndex(no_broadcast_spark, path).add(docs))
            )
        ).count("Exchange")
        == 2
    )


def test_handles_empty_input(spark, path):
    assert DigestIndex(spark, path).add(documents(spark, []), steps=2).isEmpty()
