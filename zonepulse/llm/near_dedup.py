"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

Documents with identical shingle sets are first collapsed into one node. Nodes whose signatures match in a band
share a bucket. Buckets can be very large, so their pairs are never enumerated:

1. Each member is verified against the bucket's most central member. This connects a cluster of near-duplicates
   with one comparison per member.
2. Some buckets still span several components, for example when unrelated documents share a passage. Their members
   go through prefix filtering, which uses rare shingles to find all remaining edges between components exactly.

Aggregates are materialized before they are joined back. Both sides of those joins are then plain shuffles, which
lets Spark's skew join handling split a hot bucket or shingle across many tasks.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from zonepulse.llm.documents import map_text_slices, row_key, sanitize_text
from zonepulse.llm.groups import find_connected_components, with_component_ids
from zonepulse.llm.words import (
    GOLDEN,
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    hash_ngrams,
    mix64,
    expand_group_indices,
)
from zonepulse.runtime import materialize

_UNSET = np.iinfo(np.uint64).max
_BITMAP_ROWS = 1 << 20
_SKETCH = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_rows: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id), ``kept`` and ``key`` for each row.

    Two documents match if the Jaccard similarity of their full shingle sets, stored as 64-bit hashes, is at least
    ``threshold``. With the default bands, LSH misses a pair at exactly 0.8 about three times in a million.

    A text that is null or has no words matches nothing and is kept. Matching is by text, not id: duplicate rows get
    identical results, and a row with a null id is kept only if its component has no non-null id.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_rows) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and shingles and bands must not be empty"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    doc_id = col("key.doc_id")
    sketch = map_text_slices(
        partial(_compute_sketches, shingle_words, bands, band_rows),
        _SKETCH,
        sanitize_text(),
    )
    sketches = materialize(
        docs.select(row_key(), sketch.alias("sketch")).select("key", "sketch.*")
    )
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(doc_id).alias("first_id"),
            F.min("key").alias("key"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _bucket_members(nodes)
    shingles = _compute_node_shingles(
        docs,
        nodes.join(members.select("node").distinct(), "node", "left_semi"),
        shingle_words,
    )

    roots = find_connected_components(
        _verify_pairs(_bucket_centre_pairs(members), shingles, min_similarity)
    )
    extra_edges = materialize(
        _verify_pairs(
            _cross_component_pairs(members, roots, shingles, min_similarity),
            shingles,
            min_similarity,
        )
    )
    if not extra_edges.isEmpty():
        roots = find_connected_components(
            extra_edges.union(roots.select("root", "node"))
        )

    components = with_component_ids(nodes.select("node", "digest", "first_id"), roots)
    component_id = coalesce("component_id", doc_id)
    return sketches.join(components, "digest", "left").select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        "key",
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text as a flat array, with per-text offsets.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = TokenizedTexts(compute.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices, positions = expand_group_indices(counts)
    hashes = hash_ngrams(
        words.hashes(),
        words.bounds[text_indices] + positions,
        np.minimum(words.counts, shingle_words)[text_indices],
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = (positions == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first_occurrence], counts_to_offsets(is_first_occurrence)[offsets]


def super_min_hash(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` values for each set using SuperMinHash (Ertl, 2017).

    Each element seeds a Fisher-Yates shuffle that ranks the signature's slots. Its value for a slot is that rank
    plus a random fraction, and each slot keeps the minimum. Since no element can rank first in every slot, the
    similarity estimate has lower variance than with independent hashes. Ranks are processed in ascending order, so
    a set terminates early once all its slots are filled: a long document needs only one hash per element.
    """
    signatures = np.full((len(offsets) - 1, size), _UNSET)
    set_indices, _ = expand_group_indices(np.diff(offsets))
    states = elements
    swaps = np.empty((0, len(elements)), np.int32)
    for rank in range(size):
        states = states + GOLDEN
        random_bits = mix64(states)
        swap_targets = (rank + ((random_bits >> 32) * (size - rank) >> 32)).astype(
            np.int32
        )
        # The permutations are not stored, so undo the earlier swaps to find the slot now at this position.
        slots = swap_targets.copy()
        for prev_rank in reversed(range(rank)):
            slots[slots == swaps[prev_rank]] = prev_rank
        np.minimum.at(
            signatures.ravel(),
            set_indices * size + slots,
            (random_bits & 0xFFFFFFFF) | (rank << 32),
        )
        active = np.flatnonzero((signatures == _UNSET).any(axis=1)[set_indices])
        if not len(active):
            break
        states = states[active]
        set_indices = set_indices[active]
        swaps = np.vstack([swaps.take(active, axis=1), swap_targets[active]])
    return signatures


def _compute_sketches(
    shingle_words: int, bands: int, band_rows: int, texts: pa.Array
) -> pa.Array:
    hashes, offsets = build_shingle_sets(texts, shingle_words)
    signatures = super_min_hash(hashes, offsets, bands * band_rows).reshape(
        len(texts), bands, band_rows
    )
    band_hashes = mix64(np.arange(bands, dtype=np.uint64))
    for row in range(band_rows):
        band_hashes = mix64(band_hashes ^ signatures[:, :, row])
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    band_lists = to_list_array(
        band_hashes.ravel().view(np.int64), np.arange(len(offsets)) * bands
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), pa.array(digests, pa.binary()), band_lists],
        ["n_shingles", "digest", "bands"],
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each non-singleton ``bucket`` with its ``centrality``, the total size of its buckets."""
    entries = nodes.select("node", explode("bands").alias("bucket"))
    bucket_sizes = materialize(
        entries.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    centrality = F.sum("members").over(Window.partitionBy("node"))
    return materialize(
        entries.join(bucket_sizes, "bucket").withColumn("centrality", centrality)
    )


def _compute_node_shingles(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` for the given nodes. They are larger than the text, so are not stored for all documents."""

    def build_shingle_lists(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, shingle_words)
        return to_list_array(hashes.view(np.int64), offsets)

    node_keys = materialize(nodes.select("key", "node"))
    texts = (
        _prefilter_by_key_bitmap(docs.select(row_key(), "text"), node_keys)
        .join(node_keys, "key")
        .dropDuplicates(["key"])
    )
    return materialize(
        texts.select(
            "node",
            map_text_slices(
                build_shingle_lists, "array<bigint>", sanitize_text()
            ).alias("shingles"),
        )
    )


def _prefilter_by_key_bitmap(df: DataFrame, join_keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` may be in ``join_keys``, to avoid shuffling the text of unique documents.

    The keys are broadcast as a bitmap of at most ``_BITMAP_ROWS`` 64-bit integers. There are no false negatives,
    but the false positive rate rises as the bitmap saturates.
    """
    bitmap_index = pmod(xxhash64("key"), lit(_BITMAP_ROWS)).alias("place")
    bit = expr("shiftleft(1L, pmod(hash(key), 64))")
    bitmap = join_keys.groupBy(bitmap_index).agg(bit_or(bit).alias("bits"))
    return (
        df.select("*", bitmap_index)
        .join(broadcast(bitmap), "place")
        .filter(bit.bitwiseAND(col("bits")) != 0)
    )


def _bucket_centre_pairs(members: DataFrame) -> DataFrame:
    centres = materialize(
        members.groupBy("bucket").agg(
            F.max(struct("centrality", "node"))["node"].alias("a")
        )
    )
    return (
        members.join(centres, "bucket")
        .select("a", col("node").alias("b"))
        .filter("a != b")
        .distinct()
    )


def _cross_component_pairs(
    members: DataFrame, roots: DataFrame, shingles: DataFrame, least: Fraction
) -> DataFrame:
    """Return cross-component candidate pairs by prefix filtering the members of buckets that span several components.

    Only shingles that occur in at least two components matter. With those ranked by descending frequency, a pair's
    overlap is bounded by the rank (``reach``) of their rarest shared shingle in either set. A pair can therefore only
    match if it shares a shingle with a high ``reach``, and boilerplate, which ranks first, generates no candidates.
    """
    members_with_roots = (
        members.filter("members > 2")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    spans_components = (F.min("root") != F.max("root")).alias("is_mixed")
    mixed_buckets = materialize(
        members_with_roots.groupBy("bucket").agg(spans_components).filter("is_mixed")
    )
    unresolved_nodes = materialize(
        members_with_roots.join(mixed_buckets, "bucket")
        .select("node", "root", "centrality")
        .distinct()
    )

    postings = (
        shingles.join(unresolved_nodes, "node")
        .withColumn("size", F.size("shingles").cast("bigint"))
        .select(
            "node", "root", "centrality", "size", explode("shingles").alias("shingle")
        )
    )
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(
            spans_components,
            count("*").alias("frequency"),
            max_by("root", "centrality").alias("main_root"),
        )
        .filter("is_mixed")
    )
    frequency_rank = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("frequency"), "shingle"))
        .cast("bigint")
    )
    prefixes = materialize(
        postings.join(shared_shingles, "shingle")
        .select(
            "shingle",
            "node",
            "root",
            "size",
            frequency_rank.alias("reach"),
            expr("root = main_root").alias("is_main"),
        )
        .filter(col("reach") * least.denominator >= col("size") * least.numerator)
    )

    # The smaller set of a pair needs a higher `reach`. Nodes in a shingle's main component are never joined to each other.
    join_flags = when(col("is_main"), lit([False])).otherwise(lit([False, True]))
    smaller_set_prefixes = prefixes.filter(
        _meets_jaccard_threshold(col("reach"), 2 * col("size"), least)
    ).withColumn("is_main", explode(join_flags))
    return (
        smaller_set_prefixes.alias("x")
        .join(prefixes.alias("y"), ["shingle", "is_main"])
        .filter("x.root != y.root AND (x.size, x.node) < (y.size, y.node)")
        .filter(
            _meets_jaccard_threshold(
                F.least("x.reach", "y.reach"), col("x.size") + col("y.size"), least
            )
        )
        .select(col("x.node").alias("a"), col("y.node").alias("b"))
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, shingles: DataFrame, least: Fraction) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold ``least``.

    ``a`` is joined last, so that a skewed partition is large enough by then for Spark to split it.
    """
    pair_shingles = pairs.join(shingles.toDF("b", "of_b"), "b").join(
        shingles.toDF("a", "of_a"), "a"
    )
    overlap = F.size(array_intersect("of_a", "of_b"))
    total_size = F.size("of_a").cast("bigint") + F.size("of_b")
    return pair_shingles.filter(
        _meets_jaccard_threshold(overlap.cast("bigint"), total_size, least)
    ).select("a", "b")


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, least: Fraction
) -> Column:
    """Check whether the Jaccard similarity meets the threshold ``least``, using integer arithmetic."""
    return (
        overlap * (least.denominator + least.numerator) >= total_size * least.numerator
    )
