"""Iterative graph algorithms implemented with joins and aggregations, without building adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from zonepulse.functions.columns import sum_where
from zonepulse.operators.relational import union_batches
from zonepulse.runtime import checkpoint, materialize

_STEPS_PER_CHECK = 8

# The hub retains part of its rank in each iteration to prevent oscillation between it and the other nodes.
_HUB, _HUB_KEEPS = "hub", 0.45


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to its connected component's minimum node, ``root``.

    Root nodes are omitted. Uses the alternating large-star/small-star algorithm of Kiveris et al.
    (2014), whose iteration count grows with the logarithm of component size rather than with diameter.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("least")
    links = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    ).filter(node != parent)
    links = materialize(links)
    while not _is_forest_of_stars(links):
        grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
        large_star_df = links.join(grandparents, "parent", "left").select(
            node, coalesce(min_parent, parent).alias("parent")
        )
        small_star_df = large_star_df.join(
            _get_min_parents(large_star_df), "node"
        ).select(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
        )
        links = materialize(small_star_df.distinct())
    return links.withColumnRenamed("parent", "root")


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return True if every node that has a parent has degree 1."""
    endpoints = links.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.max("is_child").alias("is_child")
    )
    return degrees.filter((col("is_child") == 1) & (col("links") > 1)).isEmpty()


def compute_pagerank(
    edges: DataFrame, damping_factor: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank (``share``) of each ``node``, with a total error of about ``tolerance`` or less.

    ``edges`` has integer ``origin`` and ``target`` columns and a transition probability, ``chance``, that sums
    to 1 per origin; it should be stored or checkpointed. The random walk follows an edge with probability
    ``damping_factor``. Otherwise, and always from a dangling node, it teleports to a random node.
    """
    if not 0 < damping_factor < 1:
        raise ValueError("The chance of following a move must lie between 0 and 1")
    node, rank = col("node"), col("share")
    transitions = checkpoint(_build_transitions(edges, damping_factor))

    def propagate_ranks(ranks: DataFrame) -> DataFrame:
        """Run one iteration. The result is partitioned by node for the next join, so each iteration shuffles once."""
        joined_df = transitions.join(ranks.hint("shuffle_hash"), "node")
        weighted_sums = (
            F.sum(col(name) * col("chance")).alias(name) for name in ranks.columns[1:]
        )
        return joined_df.groupBy(col("target").alias("node")).agg(*weighted_sums)

    # The change in rank between iterations propagates through the same transitions as the ranks.
    initial_ranks = transitions.filter(node == _HUB).select(
        col("target").alias("node"), col("chance").alias("share")
    )
    ranks = (
        propagate_ranks(initial_ranks)
        .join(initial_ranks.toDF("node", "before"), "node")
        .select("node", "share", (rank - col("before")).alias("change"))
    )
    while True:
        for _ in range(_STEPS_PER_CHECK):
            ranks = propagate_ranks(ranks)
        ranks = checkpoint(ranks)
        ((total_change,),) = ranks.agg(F.sum(F.abs("change"))).collect()
        if (total_change or 0) <= tolerance * (1 - damping_factor):
            break

    holding_times = (
        transitions.filter(node != _HUB)
        .groupBy("node")
        .agg(F.max("stay").alias("stay"))
    )
    weighted_ranks = ranks.join(holding_times, "node").select(
        node.cast("bigint"), (rank * col("stay")).alias("share")
    )
    ((total_rank,),) = weighted_ranks.agg(F.sum(rank)).collect()
    return weighted_ranks.withColumn("share", rank / lit(total_rank).cast("double"))


def _build_transitions(edges: DataFrame, damping_factor: float) -> DataFrame:
    """Build the outgoing transition probabilities and mean holding time in steps (``stay``) for each ``node``.

    Teleports are routed through a virtual hub node. This takes two rows per node instead of one per pair
    and avoids a global sum in each iteration, so many iterations fit in one job. Self-loops are converted
    to a longer holding time, as they would only slow convergence.
    """
    node, holding_time = col("node"), col("stay")
    string_edges = edges.select(
        col("origin").cast("string").alias("node"),
        col("target").cast("string"),
        "chance",
    )
    is_self_loop = node.eqNullSafe(col("target"))
    nodes = (
        union_batches(string_edges, string_edges.select(col("target").alias("node")))
        .groupBy("node")
        .agg(
            (1 / (1 - damping_factor * sum_where(is_self_loop, "chance"))).alias(
                "stay"
            ),
            when(count("chance") > 0, 1 - damping_factor).otherwise(1.0).alias("jump"),
        )
    )
    hub = lit(_HUB)
    node_count = max(nodes.count(), 1)
    return (
        string_edges.filter(~is_self_loop)
        .join(nodes, "node")
        .select(
            node,
            "target",
            (damping_factor * col("chance") * holding_time).alias("chance"),
            holding_time,
        )
        .union(nodes.select(node, hub, col("jump") * holding_time, holding_time))
        .union(nodes.select(hub, node, lit((1 - _HUB_KEEPS) / node_count), lit(1.0)))
        .union(nodes.limit(1).select(hub, hub, lit(_HUB_KEEPS), lit(1.0)))
    )
