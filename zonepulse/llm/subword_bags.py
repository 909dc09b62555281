"""A fastText-style text classifier (Joulin et al., 2017): averaged subword embeddings with a linear softmax layer."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import compute

from zonepulse.llm.words import GOLDEN, iter_slices, flatten_text_bytes

BUCKET_BITS = 22
SUBWORD_BYTES = range(3, 9)

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_SEPARATOR_TO_SPACE = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)
# Empty subwords added to every bag, so that one unusual word cannot dominate the score of a short text.
_PADDING = 400
# An informative word is about 1/100 of a text and a subword 1/20 of that, so vectors are scaled up to compensate.
_VECTOR_SCALE = 2000
# Each byte of text expands to several 8-byte values; slices this small keep them in the CPU cache.
_SLICE_BYTES = 128 << 10
# Training stores one entry per (text, subword with a vector) pair; this many take about 100 MB.
_MAX_TRAINING_ENTRIES = 2_500_000
# Cap on the occurrences (votes) counted per subword and text, so that one repeated line cannot outweigh many texts.
_MAX_VOTES = 4
# Sequential covering selects about one word's worth of subwords per step, subject to a minimum log-likelihood ratio.
_COVERING_STEP, _LEAST_SURPRISE = 24, 5.0


@dataclass(frozen=True)
class SubwordBags:
    """Sparse (COO) subword frequencies: a fraction ``shares[i]`` of text ``texts[i]`` maps to vector ``rows[i]``."""

    size: int
    texts: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    def means(self, vectors: np.ndarray) -> np.ndarray:
        return _weighted_sum_by_group(
            self.texts, self.size, self.shares, vectors, self.rows
        )

    def spread_back(self, text_gradients: np.ndarray, num_vectors: int) -> np.ndarray:
        return _weighted_sum_by_group(
            self.rows, num_vectors, self.shares, text_gradients, self.texts
        )


@dataclass(frozen=True)
class SubwordModel:
    """A fitted classifier. ``vectors`` has one row per subword hash bucket in ``buckets``; other buckets are zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return _softmax(
            build_bags(texts, self.buckets).means(self.vectors) @ self.weights
            + self.bias
        )[:, 1]


def fit_subword_model(
    texts: pa.Array,
    labels: np.ndarray,
    dims: int = 4,
    max_vectors: int = 2048,
    steps: int = 120,
    weight_decay: float = 0.5,
) -> SubwordModel:
    """Jointly fit the vectors and softmax layer on texts labeled 0 or 1, using Adam with ``weight_decay``.

    Only discriminative subwords get a vector, up to ``max_vectors``. Without examples of both classes,
    every text gets the smoothed prior of class 1.
    """
    class_sizes = np.bincount(labels, minlength=2)
    buckets = _select_informative_buckets(texts, labels, max_vectors)
    vectors = np.zeros((len(buckets), dims))
    weights = np.random.default_rng(0).normal(0, 0.3, (dims, 2))
    bias = np.log(class_sizes + [2, 1])
    bags = build_bags(texts, buckets)
    one_hot_labels = np.eye(2)[labels]
    parameters = (vectors, weights, bias)
    momenta, variances = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(buckets) else 0):
        hidden = bags.means(vectors) * _VECTOR_SCALE
        errors = _softmax(hidden @ weights + bias) - one_hot_labels
        gradients = (
            bags.spread_back(errors @ weights.T, len(buckets)) * _VECTOR_SCALE
            + weight_decay * vectors,
            hidden.T @ errors + weight_decay * weights,
            errors.sum(axis=0),
        )
        learning_rate = (
            0.1 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.95**step) / (1 - 0.9**step)
        )
        for parameter, gradient, momentum, variance in zip(
            parameters, gradients, momenta, variances, strict=True
        ):
            momentum += 0.1 * (gradient - momentum)
            variance += 0.05 * (gradient**2 - variance)
            parameter -= learning_rate * momentum / (np.sqrt(variance) + 1e-8)
    return SubwordModel(buckets, vectors * _VECTOR_SCALE, weights, bias)


def hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, yield the hash buckets of all subwords and each text's offsets into them.

    A subword is a UTF-8 byte n-gram of a single lowercased word padded with a space on each side.
    """
    lowercased = compute.utf8_lower(texts.cast(pa.string()))
    data, offsets = flatten_text_bytes(
        compute.binary_join_element_wise("", lowercased, "", " ")
    )
    normalized = np.append(_SEPARATOR_TO_SPACE[data], np.full(8, 0x20, np.uint8))
    starts = np.flatnonzero(normalized[1:] != 0x20)
    byte_windows = np.ndarray(len(data), "<u8", normalized, strides=(1,))[starts]
    offsets = np.searchsorted(starts, offsets)
    for length in SUBWORD_BYTES:
        subword = byte_windows & (1 << 8 * length) - 1
        yield (subword * GOLDEN >> 64 - BUCKET_BITS).view(np.int64), offsets
        extendable = np.flatnonzero(subword >> 8 * (length - 1) != 0x20)
        byte_windows = byte_windows[extendable]
        offsets = np.searchsorted(extendable, offsets)


def build_bags(texts: pa.Array, buckets: np.ndarray) -> SubwordBags:
    """Build a length-normalized bag of subwords for each text over the sorted ``buckets``."""
    text_indices, bucket_indices, counts, totals = _count_occurrences(texts, buckets)
    return SubwordBags(
        len(texts),
        text_indices,
        bucket_indices,
        counts / (totals + _PADDING)[text_indices],
    )


def _count_occurrences(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse counts (text index, index into the sorted ``buckets``, count) and each text's subword total."""
    has_vector = np.zeros(1 << BUCKET_BITS, bool)
    has_vector[buckets] = True
    totals = np.zeros(len(texts), np.int64)
    slice_counts = []
    for row_slice in iter_slices(texts, _SLICE_BYTES):
        matches = []
        for bucket_ids, offsets in hash_subwords(texts[row_slice]):
            totals[row_slice] += np.diff(offsets)
            positions = np.flatnonzero(has_vector[bucket_ids])
            matches.append(
                (
                    row_slice.start
                    + np.searchsorted(offsets, positions, side="right")
                    - 1
                )
                << BUCKET_BITS
                | bucket_ids[positions]
            )
        slice_counts.append(np.unique(np.concatenate(matches), return_counts=True))
    pairs, counts = np.concatenate(slice_counts, axis=1)
    text_indices, bucket_ids = np.divmod(pairs, 1 << BUCKET_BITS)
    return text_indices, np.searchsorted(buckets, bucket_ids), counts, totals


def _select_informative_buckets(
    texts: pa.Array, labels: np.ndarray, max_vectors: int
) -> np.ndarray:
    """Select buckets that cover the class 1 texts, then the most discriminative ones (four per minority-class text)."""
    counts = _count_votes(texts, labels)
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, seen_buckets].astype(np.float32)
    priors = counts.sum(axis=1, keepdims=True) / max(counts.sum(), 1)
    llr = _signed_log_likelihood_ratio(counts, priors)
    ranked = np.argsort(-np.abs(llr), kind="stable")

    candidates = ranked[llr[ranked] >= _LEAST_SURPRISE]
    candidates = np.sort(
        candidates[np.cumsum(counts[1, candidates]) <= _MAX_TRAINING_ENTRIES]
    )
    covering = islice(
        _sequential_covering(
            texts.filter(labels == 1),
            seen_buckets[candidates],
            counts[0, candidates],
            priors,
        ),
        max_vectors,
    )
    prioritized = [
        *(candidates[index] for index in covering),
        *ranked[: 4 * np.bincount(labels, minlength=2).min()],
    ]
    selected = np.array(list(dict.fromkeys(prioritized))[:max_vectors], np.int64)
    return np.sort(
        seen_buckets[
            selected[
                np.cumsum(counts[:, selected].sum(axis=0)) <= _MAX_TRAINING_ENTRIES
            ]
        ]
    )


def _sequential_covering(
    texts: pa.Array,
    buckets: np.ndarray,
    negative_counts: np.ndarray,
    priors: np.ndarray,
) -> Iterator[int]:
    """Yield indices into ``buckets`` by sequential covering: pick the top scorers, drop the covered texts, repeat.

    With a single ranking, features of the most common kind of text would crowd out those of a rare kind or language.
    """
    text_indices, bucket_indices, counts, _ = _count_occurrences(texts, buckets)
    while len(text_indices):
        positive_counts = np.bincount(
            bucket_indices, np.minimum(counts, _MAX_VOTES), len(buckets)
        )
        llr = _signed_log_likelihood_ratio(
            np.vstack([negative_counts, positive_counts]), priors
        )
        top_indices = np.argsort(-llr, kind="stable")[:_COVERING_STEP]
        if llr[top_indices[0]] < _LEAST_SURPRISE:
            break
        yield from top_indices[
            llr[top_indices] >= max(_LEAST_SURPRISE, llr[top_indices[0]] / 2)
        ]
        uncovered = ~np.isin(
            text_indices, text_indices[bucket_indices == top_indices[0]]
        )
        text_indices = text_indices[uncovered]
        bucket_indices = bucket_indices[uncovered]
        counts = counts[uncovered]


def _signed_log_likelihood_ratio(counts: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Return each bucket's log-likelihood ratio against the class ``priors``; negative when it favors class 0."""
    expected = priors * counts.sum(axis=0)
    ratios = np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
    return np.copysign(
        (counts * np.log(ratios, out=ratios)).sum(axis=0), counts[1] - expected[1]
    )


def _count_votes(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Count subword occurrences per class and bucket, capped at ``_MAX_VOTES`` per subword and text."""
    counts = np.zeros(2 << BUCKET_BITS, np.int32)
    for row_slice in iter_slices(texts, _SLICE_BYTES):
        text_and_class = (
            2 * np.arange(row_slice.stop - row_slice.start) + labels[row_slice]
        ) << BUCKET_BITS
        for bucket_ids, offsets in hash_subwords(texts[row_slice]):
            pairs = np.sort(np.repeat(text_and_class, np.diff(offsets)) | bucket_ids)
            within_cap = (
                pairs != np.append(np.full(_MAX_VOTES, -1), pairs)[: len(pairs)]
            )
            np.add.at(counts, pairs[within_cap] & len(counts) - 1, np.int32(1))
    return counts.reshape(2, -1)


def _weighted_sum_by_group(
    groups: np.ndarray,
    num_groups: int,
    weights: np.ndarray,
    matrix: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, weights * column[rows], num_groups) for column in matrix.T]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
