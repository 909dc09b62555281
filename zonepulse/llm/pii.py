"""PII detection by bootstrapping from rule-validated entities.

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds. The context words around each
identifier-like token form lexical patterns, giving a bipartite graph of patterns and tokens over the whole corpus.
Each pass scores the patterns by how far their rate of known PII exceeds the base rate, then accepts the new tokens
of high-confidence patterns. Those are added to the seeds and support more patterns in the next pass.

Texts are read once and never shuffled. Edges are deduplicated by pattern and token, so a line that is repeated
a million times counts only once.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from zonepulse.llm.documents import map_texts, sanitize_text
from zonepulse.llm.pii_mentions import CANDIDATE, SEED_KINDS, mentions
from zonepulse.runtime import materialize

DISCOVERED_KIND = "id"

# Labels that precede a sensitive identifier. These patterns have full confidence from the first pass.
TRUSTED_PATTERNS = (
    "account number _",
    "api key _",
    "iban _",
    "passport _",
    "passport number _",
    "password _",
    "security number _",
    "ssn _",
    "token _",
)

_MENTIONS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, instance: bigint, patterns: array<string>>>"
_Z_99_PERCENT = 2.576


@dataclass(frozen=True)
class PiiResult:
    """Detection output: ``documents`` (``doc_id`` and ``spans`` per row) and accepted ``patterns`` with their ``confidence``.

    A span has a ``kind`` and ``start`` and ``end`` offsets in code points. Seeds come first, ordered by
    ``SEED_KINDS`` and then by start offset, followed by discovered identifiers ordered by start offset.
    """

    documents: DataFrame
    patterns: DataFrame


def detect_pii(
    docs: DataFrame,
    min_confidence: float = 0.5,
    max_passes: int = 4,
    trusted_patterns: Collection[str] = TRUSTED_PATTERNS,
) -> PiiResult:
    """Detect PII by bootstrapping until convergence, or for at most ``max_passes`` to limit semantic drift.

    An identifier discovered in one document is flagged in all of them. Values that fail validation, such as a card
    number with a bad check digit, are never flagged. Null and empty texts have no spans; ids may be null or duplicated.
    """
    if max_passes < 1 or not 0 < min_confidence <= 1:
        raise ValueError("At least one pass and a confidence in (0, 1] are needed")
    scanned = docs.select(
        "doc_id",
        map_texts(mentions, _MENTIONS_SCHEMA, sanitize_text()).alias("mentions"),
    )
    indexed_docs = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    exploded_mentions = indexed_docs.select("row", inline("mentions"))
    is_candidate = col("kind") == CANDIDATE
    edges = materialize(
        exploded_mentions.select(
            "instance", "kind", explode("patterns").alias("pattern")
        )
        .groupBy("instance", "pattern")
        .agg(
            F.max(col("kind").isin(*SEED_KINDS)).alias("is_seed"),
            F.min(is_candidate).alias("is_candidate"),
        )
    )

    discovered = edges.select("instance").limit(0)
    discovered_count = 0
    for _ in range(max_passes):
        patterns = _score_patterns(edges, discovered, trusted_patterns).filter(
            col("confidence") >= min_confidence
        )
        matched_candidates = edges.filter("is_candidate").join(patterns, "pattern")
        discovered = materialize(matched_candidates.select("instance").distinct())
        discovered_count, previous_count = discovered.count(), discovered_count
        if discovered_count == previous_count:
            break

    span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    discovered_mentions = exploded_mentions.filter(is_candidate).join(
        discovered, "instance", "left_semi"
    )
    discovered_spans = discovered_mentions.groupBy("row").agg(
        array_sort(collect_list(span)).alias("further")
    )
    seeds = F.filter("mentions", lambda mention: mention["kind"].isin(*SEED_KINDS))
    seed_spans = transform(
        seeds, lambda mention: mention.dropFields("instance", "patterns")
    )
    spans = concat(seed_spans, coalesce("further", array()))
    return PiiResult(
        indexed_docs.join(discovered_spans, "row", "left").select(
            "doc_id", spans.alias("spans")
        ),
        patterns,
    )


def _score_patterns(
    edges: DataFrame, discovered: DataFrame, trusted_patterns: Collection[str]
) -> DataFrame:
    """Compute each pattern's ``confidence``: 0 if its tokens are PII at the base rate, 1 if all are certainly PII."""
    pattern_counts = materialize(
        edges.join(
            discovered.withColumn("is_discovered", lit(True)), "instance", "left"
        )
        .groupBy("pattern")
        .agg(
            count_if(col("is_seed") | col("is_discovered")).alias("personal"),
            count("*").alias("instances"),
        )
    )
    ((base_rate,),) = pattern_counts.agg(
        coalesce(F.sum("personal") / F.sum("instances"), lit(0.0))
    ).collect()
    gain = try_divide(
        _wilson_lower_bound(col("personal"), col("instances")) - base_rate,
        lit(1 - base_rate),
    )
    confidence = when(col("pattern").isin(list(trusted_patterns)), 1.0).otherwise(gain)
    return pattern_counts.select("pattern", confidence.alias("confidence"))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which penalizes patterns with low support."""
    z = _Z_99_PERCENT
    return (
        successes
        + z**2 / 2
        - z * sqrt(successes / trials * (trials - successes) + z**2 / 4)
    ) / (trials + z**2)
