"""The corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``. Long outputs are
reported as digests; call the operators directly for the full texts, spans and ids. Where a result can be expressed
in plain SQL, the DuckDB reference query used in tests is defined next to the function.
"""

from __future__ import annotations

from contextlib import closing
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from zonepulse.llm.documents import read_table
from zonepulse.llm.embedding_dedup import find_similar_vectors
from zonepulse.llm.exact_dedup import DigestIndex
from zonepulse.llm.html_extraction import extract_main_text
from zonepulse.llm.licenses import scan_licenses
from zonepulse.llm.mixing import SourceMix
from zonepulse.llm.near_dedup import find_near_duplicates
from zonepulse.llm.pieces import PieceCodec
from zonepulse.llm.pii import detect_pii
from zonepulse.llm.pii_mentions import SEED_KINDS
from zonepulse.llm.substring_dedup import remove_repeated_passages
from zonepulse.llm.subword_bags import SubwordModel
from zonepulse.llm.toxicity import fit_toxicity, score_toxicity
from zonepulse.runtime import new_scratch_path


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with a budget of 1.5x the corpus, source weights cycling 3, 1, 2, and at most two epochs each."""
    return SourceMix(
        docs,
        lambda sources: dict(zip(sources, cycle((3, 1, 2)))),
        budget=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage()


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document, their locations and the resulting terms."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new digest index with all documents and map each one to the canonical row for its text."""
    with closing(DigestIndex(spark, new_scratch_path(spark, "digest-index"))) as index:
        return index.add(read_table(spark, data_dir, "documents"), steps=2).drop("key")


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, ads, comments and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents that share 80% of their four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    ).drop("key")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and connected component at a cosine similarity of at least 0.95."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document; return word counts and the remaining text's digest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's seed PII entities, plus all its spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detect_pii(read_table(spark, data_dir, "documents")).documents.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids`` (including EOS), token count, and digests of the ids and decoded text."""
    encoded = PieceCodec(docs.sparkSession).encode(docs, round_trip=True)
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the default SentencePiece model, and decode it again."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: a deterministic 20% of ids whose labels are never used in training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_standard_toxicity_model(docs: DataFrame, data_dir: str) -> SubwordModel:
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the holdout rows, which can be used to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_standard_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
