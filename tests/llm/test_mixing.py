"""Test source mixing: target allocation, block scheduling and output word counts."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, get_executed_plan, split_words
from tests.rows import values
from zonepulse.llm import mixing, queries
from zonepulse.llm.mixing import (
    ShardSchedule,
    SourceMix,
    allocate_capped_targets,
    permute,
)


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert allocate_capped_targets([10, 20, 1000, 0], [3, 2, 1, 5], 120, 2) == [
        20,
        40,
        60,
        0,
    ]
    assert allocate_capped_targets([10, 20, 30], [1, 1, 0], 500, 2) == [20, 40, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 17 or (first == second).mean() < 0.3


def test_shards_have_multinomial_variance_and_meet_quotas_exactly(spark):
    sizes = np.array([60_001, 40_000, 0])
    quotas = np.array([90_003, 29_999, 0])
    slots = (
        ShardSchedule(sizes, quotas, block_words=2, shard_blocks=100, seed=1)
        .slots(spark)
        .toPandas()
    )
    assert slots.groupby("source_no")["block_words"].sum().tolist() == [90_003, 29_999]
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
    assert sorted(slots["shard"] * 100 + slots["slot"]) == list(range(len(slots)))
    counts_per_shard = (slots["source_no"] == 1).groupby(slots["shard"]).sum()[:-1]
    assert (
        counts_per_shard.mean() == pytest.approx(25, abs=0.1)
        and 3 < counts_per_shard.std() < 6
    )


def test_word_counts_match_across_usage_documents_and_blocks(spark):
    rng = Random(3)
    sizes = [rng.randrange(40) for _ in range(90)] + [5000]
    rows = [
        (
            doc_id,
            "\n ".join(f"{doc_id}:{position}" for position in range(size)),
            rng.choice(["a", "a", "é", "B", None]),
        )
        for doc_id, size in enumerate(sizes)
    ]
    docs = documents(spark, rows)
    mix = SourceMix(
        docs, {"a": 1, "é": 5, None: 2}, budget=0.8, block_words=16, shard_blocks=8
    )
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    mixed_docs = mix.documents()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert (
        Counter(
            word for text in values(mixed_docs, "text") for word in split_words(text)
        )
        == word_counts
    )
    assert max(word_counts.values()) == 2 and mixed_docs.columns == docs.columns
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert {row.doc_id: row.taken for row in usage} == {
        doc_id: words_per_doc[doc_id] for doc_id, _, _ in rows
    }
    for source in ("a", "é", "B", None):
        source_usage = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_usage) == round(source_usage[0].target)
        assert (
            sum(len(block.words) != 16 for block in blocks if block.source == source)
            <= 2
        )


def test_handles_edge_case_rows_regardless_of_order_and_partitioning(spark):
    rows = [
        (1, None, "b"),
        (2, "", "b"),
        (3, "x y z", "b"),
        (3, "x y z", "b"),
        (None, "p q", None),
    ]
    rows += [(4, " \n", "empty"), (5, "w " * 300_000, "B")]
    usage = values(queries.build_standard_mix(documents(spark, rows)).usage())
    assert usage == [
        (None, 2, 2, 4.0, 4, None),
        *[
            (1, 0, 6, 12.0, 0, "b"),
            (2, 0, 6, 12.0, 0, "b"),
            (3, 3, 6, 12.0, 6, "b"),
            (3, 3, 6, 12.0, 6, "b"),
        ],
        *[(4, 0, 0, 0.0, 0, "empty"), (5, 300_000, 300_000, 449_996.0, 449_996, "B")],
    ]
    reordered_mix = queries.build_standard_mix(
        documents(spark, rows[::-1], partitions=1)
    )
    assert values(reordered_mix.usage()) == usage
    assert values(reordered_mix.documents(), "doc_id") == [None, None, 3, 3, 3, 3, 5, 5]


def test_query_assigns_weights_round_robin_and_is_deterministic(
    spark, small_dir, many_partitions
):
    usage = queries.source_mix(spark, small_dir).toPandas().sort_values("doc_id")
    sources = usage.groupby("source").agg(
        size=("size", "sum"), target=("target", "max"), taken=("taken", "sum")
    )
    target_per_weight = (sources["target"] / np.resize([3, 1, 2], len(sources)))[
        sources["target"] < 2 * sources["size"]
    ]
    assert target_per_weight.max() == pytest.approx(target_per_weight.min())
    assert sources["target"].sum() == pytest.approx(1.5 * sources["size"].sum())
    assert (sources["taken"] - sources["target"]).abs().max() <= 0.5 and (
        usage["taken"] <= 2 * usage["size"]
    ).all()
    rerun_df = queries.source_mix(spark, small_dir)
    assert "SortMergeJoin [source_no" in get_executed_plan(rerun_df)
    assert [row.taken for row in sorted(rerun_df.collect())] == list(usage["taken"])


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    mix = SourceMix(documents(spark, []), {})
    assert (
        mix.usage().isEmpty() and mix.documents().isEmpty() and mix.blocks().isEmpty()
    )
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        SourceMix(documents(spark, [(1, "x", "a"), (2, "y", "b")]), {})
