"""Test tiled embedding deduplication against a brute-force cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.rows import make_df, values
from zonepulse.llm import embedding_dedup, queries
from zonepulse.llm.embedding_dedup import find_similar_vectors


def vectors(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    ).coalesce(2)


def brute_force_dedup(embeddings: np.ndarray) -> list[tuple]:
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("falloff", [1.0, 0.3])
def test_clusters_match_brute_force_and_distant_tiles_are_pruned(
    spark, monkeypatch, falloff
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 24))[rng.integers(0, 60, 600).clip(max=39)]
    noisy_vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.1, 0.25], (600, 1)
    )
    embeddings = (
        noisy_vectors
        * falloff ** np.arange(24)
        @ np.linalg.qr(rng.normal(size=(24, 24)))[0]
    )
    captured_pairs = []
    original_tile_pairs = embedding_dedup._tile_pairs
    monkeypatch.setattr(
        embedding_dedup,
        "_tile_pairs",
        lambda *args: captured_pairs.append(original_tile_pairs(*args))
        or captured_pairs[0],
    )

    assert values(
        find_similar_vectors(
            vectors(spark, enumerate(embeddings.tolist())), tile_rows=50
        )
    ) == brute_force_dedup(embeddings)
    num_tiles = captured_pairs[0].select("tile").distinct().count()
    assert falloff == 1 or captured_pairs[0].count() < 0.7 * num_tiles**2


def test_query_matches_brute_force(spark, small_dir):
    rows = values(
        spark.read.parquet(f"{small_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    assert values(queries.similar_embeddings(spark, small_dir)) == brute_force_dedup(
        np.array([row[1] for row in rows])
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (20, [19.0, 6.0, 1.0, 1.0, 1.0]),
        (21, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (22, [19.0, -6.0, -1.0, -1.0, -1.0001]),
    ]
    rows += [
        (30, [1e300, 0.0]),
        (31, [1e-300, -0.0]),
        (32, [1.0, 0.0]),
        (32, [1.0, 0.0]),
        (None, [1.0, -0.0]),
    ]
    rows += [
        (40, [2.0]),
        (41, [3.0]),
        (42, [-3.0]),
        (50, [1.0] * 3000),
        (51, [1.1] * 3000),
    ]
    assert values(
        find_similar_vectors(vectors(spark, [*enumerate(invalid_vectors), *rows]))
    ) == [
        (None, 4, 30, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)],
        *[
            (30, 4, 30, True),
            (31, 4, 30, False),
            (32, 4, 30, False),
            (32, 4, 30, False),
        ],
        *[
            (40, 1, 40, True),
            (41, 1, 40, False),
            (42, 0, 42, True),
            (50, 1, 50, True),
            (51, 1, 50, False),
        ],
    ]


def test_handles_empty_input(spark):
    assert find_similar_vectors(vectors(spark, [])).isEmpty()
