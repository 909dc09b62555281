"""Find near-duplicate embeddings with an exact, tiled cosine similarity join.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates their norm in
the leading dimensions. They are sorted along the leading axes and split into equal-sized tiles. Two tiles are compared
only if their bounding boxes are close enough to contain a match. Each comparison computes partial dot products over
the leading dimensions and bounds the remainder by the product of the remaining norms. Candidates whose upper bound is
below the threshold are pruned, and the rest are verified in double precision using the original vectors.

Results are exact: the axes only affect how early candidates are pruned. The more evenly vectors are spread across
dimensions, the fewer tile pairs can be skipped, and the closer the cost gets to quadratic in the number of vectors.
Edges are counted and merged within each comparison, so a dense cluster emits one row per member rather than per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from zonepulse.llm.groups import (
    UnionFind,
    find_connected_components,
    with_component_ids,
)
from zonepulse.llm.words import to_list_array
from zonepulse.operators.ordering import with_cumulative_counts
from zonepulse.runtime import materialize

# Higher-dimensional vectors are not rotated, which caps the broadcast rotation matrix at 32 MB.
MAX_ROTATED_DIMS = 2048

_BOX_DIMS = 6
_STRIP_ROWS = 256
# Bounds are accumulated in single precision; this tolerance is well above the rounding error.
_MARGIN = 1e-3


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, tile_rows: int = 4096
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Rows are linked if their cosine similarity is at least ``threshold``; ``component_id`` is the smallest id in the
    connected component. Vectors that are null, empty, all zero or contain a null or non-finite value are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked like any identical vectors. A row with a null id
    is kept only if every id in its component is null. Each task holds two tiles in memory; larger tiles reduce how
    often each vector is replicated in the shuffle.
    """
    if not 0 < threshold <= 1 or tile_rows < 1:
        raise ValueError("The threshold must lie in (0, 1], and a tile must hold a row")
    is_valid = forall("embedding", lambda x: F.abs(x) < math.inf) & exists(
        "embedding", lambda x: x != 0
    )
    embeddings = vectors.select(
        col("vec_id").cast("bigint"),
        when(is_valid, col("embedding")).alias("embedding"),
    )
    nodes = materialize(
        embeddings.dropna(subset="embedding")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns({"node": monotonically_increasing_id(), "dims": size("embedding")})
    )
    axes = vectors.sparkSession.sparkContext.broadcast(compute_principal_axes(nodes))
    radius = math.sqrt(2 - 2 * threshold) + _MARGIN
    tiled = _assign_tiles(nodes, axes, radius, tile_rows)
    edges = materialize(
        tiled.join(_tile_pairs(tiled, radius), ["dims", "tile"])
        .select("dims", "first", "second", "tile", "node", "copies", "embedding")
        .groupBy("dims", "first", "second")
        .applyInArrow(
            lambda pair: _compare_tiles(pair, axes.value, threshold),
            "a bigint, b bigint, links bigint",
        )
    )

    link_counts = edges.groupBy(col("b").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = with_component_ids(
        nodes.join(link_counts, "node", "left"),
        find_connected_components(edges.select("a", "b")),
    )
    component_id = coalesce("component_id", "vec_id")
    return embeddings.join(components, "embedding", "left").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the vectors with the most common dimension, as columns by descending eigenvalue.

    The vectors are not mean-centered, because cosine similarity is measured about the origin.
    """
    most_common = vectors.groupBy("dims").count().orderBy(desc("count"), "dims").first()
    if most_common is None or most_common.dims > MAX_ROTATED_DIMS:
        return np.empty((0, 0))
    dims = most_common.dims

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"cell": np.arange(dims * dims), "moment": total.ravel()})

    partial_sums = (
        vectors.filter(col("dims") == dims)
        .select("embedding")
        .mapInArrow(sum_moments, "cell bigint, moment double")
    )
    moments = (
        partial_sums.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return np.linalg.eigh(moments["moment"].to_numpy().reshape(dims, dims))[1][
        :, ::-1
    ].copy()


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors into a float64 matrix, scaling each by a power of two to avoid norm overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_and_rotate(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return (
        _l2_normalize(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _l2_normalize(matrix)
    )


def _add_projections(
    axes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``point`` column with each vector's first ``_BOX_DIMS`` rotated coordinates."""
    for batch in batches:
        lengths = batch["dims"].to_numpy()
        for dims in np.unique(lengths):
            rows = batch.filter(lengths == dims)
            points = np.zeros((len(rows), _BOX_DIMS))
            points[:, :dims] = _normalize_and_rotate(
                _to_scaled_matrix(rows["embedding"]), axes.value
            )[:, :_BOX_DIMS]
            yield rows.append_column(
                "point",
                to_list_array(points.ravel(), np.arange(len(rows) + 1) * _BOX_DIMS),
            )


def _assign_tiles(
    nodes: DataFrame, axes: Broadcast, radius: float, tile_rows: int
) -> DataFrame:
    """Assign each node a ``tile``, ordering nodes lexicographically by grid cell. Cells are ``radius`` wide."""
    schema = nodes.withColumn("point", lit(None).cast("array<double>")).schema
    cell = transform("point", lambda x: floor(x / radius))
    projected = nodes.mapInArrow(partial(_add_projections, axes), schema).withColumn(
        "cell", cell
    )
    ranked = with_cumulative_counts(projected, ["dims"], ["cell", "node"])
    return materialize(ranked.withColumn("tile", expr(f"rows_before div {tile_rows}")))


def _tile_pairs(tiled: DataFrame, radius: float) -> DataFrame:
    """Return tile pairs (``first``, ``second``) with bounding boxes within ``radius``, one row per member ``tile``."""
    coordinates = (col("point")[axis] for axis in range(_BOX_DIMS))
    slab = col("cell")[0]
    bounds = [
        struct(F.min(x).alias("low"), F.max(x).alias("high")) for x in coordinates
    ]
    boxes = tiled.groupBy("dims", "tile").agg(
        array(*bounds).alias("box"),
        F.min(slab).alias("slab"),
        F.max(slab).alias("last_slab"),
    )
    exploded_boxes = boxes.withColumn(
        "slab", explode(sequence("slab", col("last_slab") + 1))
    )
    gaps = zip_with(
        "x.box",
        "y.box",
        lambda x, y: greatest(x["low"] - y["high"], y["low"] - x["high"], lit(0.0)),
    )
    return materialize(
        exploded_boxes.alias("x")
        .join(boxes.alias("y"), ["dims", "slab"])
        .filter("x.tile <= y.tile")
        .filter(
            aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap) <= radius**2
        )
        .select("dims", col("x.tile").alias("first"), col("y.tile").alias("second"))
        .withColumn("tile", explode(array_distinct(array("first", "second"))))
    )


def _compare_tiles(pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return each linked node ``b`` in a tile pair, its component root ``a`` and its ``links``, counting duplicates."""
    nodes, copy_counts, tiles = (
        pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    left_tile = pair["first"][0].as_py()
    right_tile = pair["second"][0].as_py()
    left_indices = np.flatnonzero(tiles == left_tile)
    right_indices = np.flatnonzero(tiles == right_tile)
    matrix = _to_scaled_matrix(pair["embedding"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    stages = _build_pruning_stages(
        _normalize_and_rotate(matrix, axes).astype(np.float32)
    )
    link_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for start in range(0, len(left_indices), _STRIP_ROWS):
        candidates = right_indices[start:] if left_tile == right_tile else right_indices
        rows, columns = _prune_candidates(
            stages, left_indices[start : start + _STRIP_ROWS], candidates, threshold
        )
        adjacency = (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
            >= threshold
        )
        if left_tile == right_tile:
            adjacency &= rows[:, None] < columns
        link_counts[rows] += adjacency @ copy_counts[columns]
        link_counts[columns] += copy_counts[rows] @ adjacency
        linked_rows, linked_columns = np.nonzero(adjacency)
        union_find.union(rows[linked_rows], columns[linked_columns])
    return pa.table(
        {"a": nodes[union_find.roots], "b": nodes, "links": link_counts}
    ).filter(link_counts > 0)


def _build_pruning_stages(rotated: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split the dimensions into quarters, pairing each with the norms over the remaining dimensions."""
    offsets = sorted({rotated.shape[1] * quarter // 4 for quarter in range(5)})
    return [
        (rotated[:, start:end].copy(), np.linalg.norm(rotated[:, end:], axis=1))
        for start, end in pairwise(offsets)
    ]


def _prune_candidates(
    stages: list[tuple[np.ndarray, np.ndarray]],
    rows: np.ndarray,
    columns: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the rows and columns whose cosine similarity upper bounds are all below the threshold."""
    dot_products = np.float32(0)
    for coordinates, suffix_norms in stages:
        dot_products = dot_products + coordinates[rows] @ coordinates[columns].T
        is_candidate = (
            dot_products + np.outer(suffix_norms[rows], suffix_norms[columns])
            >= threshold - _MARGIN
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        dot_products = dot_products[np.ix_(row_mask, column_mask)]
        if not len(rows):
            break
    return rows, columns
