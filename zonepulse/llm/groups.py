"""Connected components using union-find within each partition and joins to merge across partitions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from zonepulse.operators.graphs import component_roots
from zonepulse.runtime import materialize

_BATCHES_PER_FOREST = 100


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]``, vectorized over all pairs."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    return component_roots(
        edges.hint("rebalance", "a").mapInArrow(_contract_edges, "a bigint, b bigint")
    )


def with_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` among the nodes with the same root."""
    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = materialize(
        nodes_with_root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return nodes_with_root.join(component_ids, "root").drop("root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into star graphs with the same connectivity."""
    while chunk := list(islice(batches, _BATCHES_PER_FOREST)):
        edges = pa.Table.from_batches(chunk)
        nodes, indices = np.unique(
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        union_find = UnionFind(len(nodes))
        union_find.union(*np.split(indices, 2))
        yield pa.record_batch({"a": nodes, "b": nodes[union_find.roots]})
