"""Tests for connected components, PageRank and k-means against brute-force reference results."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.compare import run_sql
from tests.rows import make_df, values
from zonepulse.operators.clustering import k_means
from zonepulse.operators.graphs import component_roots, compute_pagerank
from zonepulse.queries import reports
from zonepulse.queries.marts import ZONE_HOURS_SQL


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = Random(5).sample(range(-1000, 1000), 700)
    chain = nodes[:400]
    star = nodes[400:650]
    ring = nodes[650:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring[:2]),
    ]
    expected = sorted(
        (node, min(comp))
        for comp in (chain, star, ring)
        for node in comp
        if node != min(comp)
    )
    assert (
        values(component_roots(make_df(spark, edges, "a bigint, b bigint"))) == expected
    )


def solve_stationary_distribution(edges) -> dict[int, float]:
    """Compute the stationary distribution of the full transition matrix by solving a linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for origin, target, weight in edges:
        weights[nodes.index(origin), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, ranks, strict=True))


@pytest.mark.parametrize(
    "moves",
    [
        [(1, 1, 1.0)],
        [
            (1, 2, 1.0),
            (2, 1, 1.0),
            (3, 1, 0.5),
            (3, 4, 0.25),
            (3, 5, 0.25),
            (4, 4, 1.0),
        ],
    ],
    ids=["one node", "a cycle, a trap and a dead end"],
)
def test_pagerank_matches_stationary_distribution(spark, moves):
    ranks = compute_pagerank(
        make_df(spark, moves, "origin bigint, target bigint, chance double")
    )
    assert dict(values(ranks)) == pytest.approx(
        solve_stationary_distribution(moves), abs=1e-10
    )


def test_zone_flow_rank_matches_stationary_distribution_of_night_flows(
    spark, medium_dir
):
    flows = run_sql(reports.NIGHT_FLOWS_SQL, medium_dir).to_pandas()
    ranked = reports.zone_flow_rank(spark, medium_dir).toPandas().set_index("zone_id")
    expected = solve_stationary_distribution(
        flows[["pulocationid", "dolocationid", "trips"]].to_numpy().tolist()
    )
    assert ranked["flow_share"].to_dict() == pytest.approx(expected, abs=1e-10)
    for count_col, zone_col in (
        ("trips_out", "pulocationid"),
        ("trips_in", "dolocationid"),
    ):
        assert ranked[count_col].equals(
            flows.groupby(zone_col)["trips"].sum().reindex(ranked.index, fill_value=0)
        )


def test_k_means_breaks_ties_by_lowest_cluster_id_and_keeps_empty_clusters(spark):
    points_df = make_df(
        spark, [([0.0],), ([1.0],), ([10.0],), ([11.0],)], "point array<double>"
    )
    assert [
        row[1]
        for row in values(k_means(points_df, "point", [[0.0], [0.0]], max_passes=1))
    ] == [1, 1, 1, 1]
    assert [row[1] for row in values(k_means(points_df, "point", [[0.0], [0.0]]))] == [
        2,
        2,
        1,
        1,
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_zone_profile_clusters_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    mart = run_sql(ZONE_HOURS_SQL, data_dir).to_pandas()
    trips_by_hour = mart.pivot_table(
        "trips", "zone_id", mart["hour"].dt.hour, "sum", fill_value=0
    )
    totals = trips_by_hour.sum(axis=1).to_numpy()
    profiles = (
        trips_by_hour.reindex(columns=range(24), fill_value=0).to_numpy()
        / totals[:, None]
    )
    centroids = profiles[np.argsort(-totals, kind="stable")[:4]]
    for _ in range(100):
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        labels = (distances <= distances.min(axis=1, keepdims=True) + 1e-12).argmax(
            axis=1
        )
        for cluster in set(labels):
            centroids[cluster] = profiles[labels == cluster].mean(axis=0)

    actual = reports.zone_profile_groups(spark, data_dir).orderBy("zone_id").toPandas()
    expected = np.column_stack(
        [trips_by_hour.index, totals, labels + 1, np.bincount(labels)[labels]]
    )
    np.testing.assert_array_equal(
        actual[["zone_id", "trips", "group_no", "group_zones"]], expected
    )
    np.testing.assert_allclose(
        actual["night_share"], 1 - profiles[:, 6:20].sum(axis=1), atol=1e-12
    )
