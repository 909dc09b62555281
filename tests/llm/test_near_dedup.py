"""Test SuperMinHash against a reference implementation, and near-duplicate clusters against brute force."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, random_words, reference_connected_components
from tests.rows import values
from zonepulse.llm import near_dedup, queries
from zonepulse.llm.near_dedup import find_near_duplicates, super_min_hash
from zonepulse.llm.words import GOLDEN, mix64

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_dedup(rows, shingle_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    )
    roots = reference_connected_components(list(shingles), edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def make_edge_case_corpus() -> list[tuple[int, str]]:
    """Generate variants above and below the threshold, a chain of edits, and unrelated documents sharing a passage."""
    rng = Random(7)
    original = random_words(rng, 200)
    shared_passage = random_words(rng, 80)
    chain_words = random_words(rng, 400)
    texts = [
        [
            random_words(rng, 1)[0] if rng.random() < n / 1500 else word
            for word in original
        ]
        for n in range(70)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        shared_passage + random_words(rng, rng.randrange(4, 40)) for _ in range(80)
    ]
    for text in texts[-15:]:
        texts.append(text + random_words(rng, 3))
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_early_stopping_matches_full_permutation_signature():
    elements = mix64(np.arange(1, 260, dtype=np.uint64))
    offsets = np.array([0, 1, 1, 4, 30, 259])
    signature_size = 16
    for set_index, signature in enumerate(
        super_min_hash(elements, offsets, signature_size).tolist()
    ):
        expected = [2**64 - 1] * signature_size
        for element in elements[offsets[set_index] : offsets[set_index + 1]]:
            slots = list(range(signature_size))
            for rank, random_bits in enumerate(
                mix64(
                    element + np.arange(1, signature_size + 1, dtype=np.uint64) * GOLDEN
                ).tolist()
            ):
                swap_index = rank + (
                    (random_bits >> 32) * (signature_size - rank) >> 32
                )
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], rank << 32 | random_bits & 0xFFFFFFFF
                )
        assert signature == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(1, 30_001, dtype=np.uint64)).reshape(500, 60)
    left, right = (
        super_min_hash(subsets.ravel(), np.arange(501) * 45, 128)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        abs(estimates.mean() - 0.5) < 0.01 and estimates.var() < 0.7 * 0.5 * 0.5 / 128
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = values(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    assert values(
        queries.near_duplicate_groups(spark, small_dir), *RESULT_COLUMNS
    ) == brute_force_dedup(rows, 4)


def test_variants_edit_chains_and_shared_passage_match_brute_force(
    spark, many_partitions
):
    rows = make_edge_case_corpus()
    assert values(
        find_near_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_dedup(rows, 5)


def test_finds_all_duplicates_in_single_lsh_bucket(spark, monkeypatch):
    original_bucket_members = near_dedup._bucket_members
    monkeypatch.setattr(
        near_dedup,
        "_bucket_members",
        lambda nodes: original_bucket_members(nodes.withColumn("bands", lit([0]))),
    )
    rows = make_edge_case_corpus()
    assert values(
        find_near_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_dedup(rows, 5)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = " ".join(f"w{position}" for position in range(200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO "),
        (6, "É"),
        (7, "é"),
        (7, "é"),
    ]
    rows += [
        (None, "one two"),
        (None, "no id"),
        (8, "a b c d e f g h"),
        (9, "a b c d e f g h i"),
    ]
    rows += [(11, long_text), (10, long_text + " end")]
    assert values(find_near_duplicates(documents(spark, rows)), *RESULT_COLUMNS) == [
        *[
            (None, 1, None, True),
            (None, 1, 4, False),
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
        ],
        *[
            (4, 1, 4, True),
            (5, 1, 4, False),
            (6, 1, 6, True),
            (7, 1, 7, True),
            (7, 1, 7, True),
        ],
        *[
            (8, 4, 8, True),
            (9, 5, 8, False),
            (10, 199_997, 10, True),
            (11, 199_996, 10, False),
        ],
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
