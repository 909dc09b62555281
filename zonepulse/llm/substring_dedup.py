"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences give every residue. Whenever two
documents share ``window`` words, one of the first ``period`` of them is therefore at a cover position in both.
Only the anchors, n-grams of ``window - period + 1`` words at cover positions, are hashed and shuffled: about a
fifth of all positions.

An anchor seen in two documents is then extended in both directions to every full window that contains it, and each
such window is assigned to the smallest id that has it. Extending by fingerprint rather than pairwise is exact
for every earlier document and stays linear when a passage occurs millions of times.

Both steps are plain aggregations that return only the hashes unique to a document or first seen in it. Hashes are
never used as join keys, so partial aggregation collapses a frequent passage before the shuffle and avoids skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, lit, regexp_extract_all

from zonepulse.llm.documents import WORD_PATTERN, sanitize_text
from zonepulse.llm.words import (
    GOLDEN,
    SECOND_MULTIPLIER,
    TokenizedTexts,
    counts_to_offsets,
    hash_ngrams,
    iter_slices,
    expand_group_indices,
)

# Periods k * (k - 1) + 1 for which k residues are known to suffice.
_PERFECT_PERIODS = (1, 3, 7, 13, 21, 31)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover all residues modulo ``period``."""
    candidates = (
        (0, *others)
        for size in count()
        for others in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words, space-joined) for each row.

    A word is removed if it falls within ``window`` consecutive words that also occur in an input document with a
    smaller id. Windows are compared by 128-bit fingerprints. Repeats within a document, or between rows with the
    same id, are kept. Rows with a null id are excluded from matching and keep all their words.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    # Anchors span at least a third of the window; shorter ones would match by chance.
    period = max(
        period for period in _PERFECT_PERIODS if period <= max(1, 2 * window // 3)
    )
    matcher = _DifferenceCoverMatcher(window, period, difference_cover(period))
    doc_id = col("doc_id")
    texts = docs.select(doc_id.cast("bigint"), sanitize_text().alias("text"))
    texts_with_id = texts.filter(doc_id.isNotNull())

    unique_anchors = (
        texts_with_id.mapInArrow(matcher.anchors, "doc_id bigint, hash bigint")
        .groupBy("hash")
        .agg(F.min(doc_id).alias("doc_id"), F.max(doc_id).alias("last_id"))
        .filter(doc_id == col("last_id"))
    )
    compressed = texts_with_id.mapInArrow(
        _compress_batches, "doc_id bigint, packed binary"
    )
    with_anchors = compressed.join(
        _collect_hashes_by_document(unique_anchors, "own_anchors"), "doc_id", "left"
    )
    first_windows = (
        with_anchors.mapInArrow(
            matcher.extensions, "doc_id bigint, hash bigint, check bigint"
        )
        .groupBy("hash", "check")
        .agg(F.min(doc_id).alias("doc_id"))
    )
    # Both uses of ``with_anchors`` share a single shuffle of the compressed texts.
    deduplicated = with_anchors.join(
        _collect_hashes_by_document(first_windows, "first_windows"), "doc_id", "left"
    ).mapInArrow(
        matcher.remainders,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    null_id_rows = texts.filter(doc_id.isNull()).select(
        doc_id, F.size(words), lit(0), array_join(words, " ")
    )
    return deduplicated.union(null_id_rows)


def _collect_hashes_by_document(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("doc_id").agg(collect_list("hash").alias(output_col))


@dataclass(frozen=True)
class _DifferenceCoverMatcher:
    """The three ``mapInArrow`` matching passes. Positions are word offsets across all texts in a slice."""

    window: int
    period: int
    residues: tuple[int, ...]

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, hashes in _iter_hashed_slices(batches):
            text_indices, _, anchor_hashes = self._anchors(words, hashes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "hash": anchor_hashes.view(np.int64),
                }
            )

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, hashes in _iter_hashed_slices(_decompress_batches(batches)):
            text_indices, starts = self._windows_around_shared_anchors(
                batch, words, hashes
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "hash": hash_ngrams(hashes, starts, self.window).view(np.int64),
                    "check": hash_ngrams(
                        hashes, starts, self.window, SECOND_MULTIPLIER
                    ).view(np.int64),
                }
            )

    def remainders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, hashes in _iter_hashed_slices(_decompress_batches(batches)):
            text_indices, starts = self._windows_around_shared_anchors(
                batch, words, hashes
            )
            duplicate_starts = starts[
                ~_is_in_row_list(
                    hash_ngrams(hashes, starts, self.window),
                    text_indices,
                    batch["first_windows"],
                )
            ]
            is_removed = _range_coverage_mask(
                duplicate_starts, duplicate_starts + self.window, len(hashes)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_removed": np.diff(counts_to_offsets(is_removed)[words.bounds]),
                    "text": words.joined(~is_removed),
                }
            )

    def _anchors(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's text index, position and hash. Texts shorter than a window have no anchors."""
        anchor_length = self.window - self.period + 1
        text_indices, period_indices = expand_group_indices(
            np.where(
                words.counts >= self.window,
                (words.counts - anchor_length) // self.period + 1,
                0,
            )
        )
        offsets = (period_indices[:, None] * self.period + self.residues).ravel()
        text_indices = np.repeat(text_indices, len(self.residues))
        in_bounds = offsets + anchor_length <= words.counts[text_indices]
        starts = words.bounds[text_indices[in_bounds]] + offsets[in_bounds]
        return (
            text_indices[in_bounds],
            starts,
            hash_ngrams(hashes, starts, anchor_length),
        )

    def _windows_around_shared_anchors(
        self, batch: pa.RecordBatch, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position of each window containing an anchor shared with another document."""
        text_indices, starts, anchor_hashes = self._anchors(words, hashes)
        is_shared = ~_is_in_row_list(anchor_hashes, text_indices, batch["own_anchors"])
        text_indices = text_indices[is_shared]
        starts = starts[is_shared]
        leftmost = np.maximum(starts - self.period + 1, words.bounds[text_indices])
        rightmost = np.minimum(starts, words.bounds[text_indices + 1] - self.window)
        window_starts = np.flatnonzero(
            _range_coverage_mask(leftmost, rightmost + 1, len(hashes))
        )
        return (
            np.searchsorted(words.bounds, window_starts, side="right") - 1,
            window_starts,
        )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        compressed = pa.array(
            (compress(text.as_buffer()) for text in batch["text"]), pa.binary()
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "packed": compressed})


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_slice in iter_slices(batch["packed"]):
            texts = pa.array(
                map(decompress, batch["packed"][row_slice].to_pylist()), pa.binary()
            )
            yield batch[row_slice].append_column("text", texts)


def _iter_hashed_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = TokenizedTexts(batch["text"][row_slice])
            yield batch[row_slice], words, words.hashes()


def _is_in_row_list(
    hashes: np.ndarray, row_indices: np.ndarray, hash_lists: pa.Array
) -> np.ndarray:
    """Return a mask of the hashes that appear in their own row's list."""
    flat_hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    flat_row_indices = np.repeat(
        np.arange(len(hash_lists), dtype=np.uint64),
        hash_lists.value_lengths().fill_null(0),
    )
    found = compute.is_in(
        hashes + row_indices.astype(np.uint64) * GOLDEN,
        pa.array(flat_hashes + flat_row_indices * GOLDEN),
    )
    return found.to_numpy(zero_copy_only=False)


def _range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
