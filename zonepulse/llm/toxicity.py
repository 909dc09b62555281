"""Document toxicity scoring with a bag-of-subwords classifier.

A word is represented by the average of its character n-gram vectors, so a misspelling unseen in training still
shares most vectors with the intended word. The model is fitted on a bounded sample and is a few hundred kilobytes
at most; scoring needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from zonepulse.llm.documents import map_text_slices, sanitize_text
from zonepulse.llm.near_dedup import build_shingle_sets, super_min_hash
from zonepulse.llm.subword_bags import SubwordModel, fit_subword_model
from zonepulse.llm.words import iter_slices

_SHINGLE_WORDS, _SIGNATURE_SIZE = 3, 8


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 64 << 20,
) -> SubwordModel:
    """Train a model to predict ``toxic`` (0 or 1 per ``doc_id`` in ``labels``) from text alone.

    The sample is the first ``max_rows`` labeled documents ordered by id hash, limited to the whole texts that fit
    in ``max_bytes``. Near-duplicates in the sample count once. Null ids and labels are ignored, and an id with
    conflicting labels counts as toxic. Without any labels, no text is predicted toxic.
    """
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash)
        .limit(max_rows)
    )
    text_bytes = octet_length("text")
    sample = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter(text_bytes <= max_bytes)
        .distinct()
        .withColumn(
            "bytes_so_far", F.sum(text_bytes).over(Window.orderBy(id_hash, "text"))
        )
        .filter(col("bytes_so_far") <= max_bytes)
        .toArrow()
    )
    sample = sample.filter(_is_original(sample["text"], sample["toxic"].to_numpy()))
    return fit_subword_model(sample["text"], sample["toxic"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and the input ``row``.

    Null or empty text gets the same score as text with no informative subwords. Ids may be null or duplicated.
    """
    score = map_text_slices(
        lambda texts: pa.array(model.chances(texts)), "double", sanitize_text()
    )
    scored = docs.select("doc_id", score.alias("score"), struct("*").alias("row"))
    return scored.select(
        "doc_id",
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "row",
    )


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all their columns."""
    return (
        score_toxicity(docs, model, threshold)
        .filter(col("predicted") == 0)
        .select("row.*")
    )


def _is_original(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask that is False where most of a text's MinHash signature occurs in earlier texts with its label.

    Without this deduplication, every word of a heavily duplicated text would appear predictive of its label.
    """
    signatures = [
        super_min_hash(
            *build_shingle_sets(texts[row_slice], _SHINGLE_WORDS), _SIGNATURE_SIZE
        )
        for row_slice in iter_slices(texts)
    ]
    _, first_occurrences = np.unique(
        np.vstack(signatures).view(np.int64) * 2 + labels[:, None], return_index=True
    )
    return (
        np.bincount(first_occurrences // _SIGNATURE_SIZE, minlength=len(texts))
        >= _SIGNATURE_SIZE / 2
    )
