"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing, and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents`` and ``labels``.
All stages except the last preserve the schema of ``docs``, including extra columns. Every stage treats null text as
an empty string, accepts nulls in any other column, and returns an empty result for empty input.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from zonepulse.llm.documents import filter_kept_documents, read_table
from zonepulse.llm.exact_dedup import DigestIndex
from zonepulse.llm.near_dedup import find_near_duplicates
from zonepulse.llm.queries import (
    encode_with_digests,
    build_standard_mix,
    fit_standard_toxicity_model,
)
from zonepulse.llm.toxicity import drop_toxic
from zonepulse.runtime import materialize, new_scratch_path


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on the labelled documents and drop rows predicted toxic. Keep all rows if there are no labels."""
    return drop_toxic(docs, fit_standard_toxicity_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ID even if that ID is repeated."""
    with closing(DigestIndex(spark, new_scratch_path(spark, "digest-index"))) as index:
        return filter_kept_documents(docs, index.add(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (5-word shingles, Jaccard >= 0.8). Texts with no words are kept."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document split at a block boundary yields only the sampled part."""
    return (
        build_standard_mix(docs)
        .documents()
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row into SentencePiece ``ids``, with digests of the token IDs and the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
