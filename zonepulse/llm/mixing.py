"""Mix data sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in a seeded order and split into blocks. Each output shard samples its
per-source block counts from a multinomial over the remaining source quotas, so shards vary randomly while the
totals are exact. A keyed permutation maps a source's n-th slot to a block, which avoids a sort and samples
without replacement within an epoch. Slots and blocks are then joined on the block index.

Only ids and sizes are shuffled until the text is needed, and no step collects a whole source into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from zonepulse.llm.documents import (
    WORD_PATTERN,
    deduplicate_by_key,
    row_key,
    sanitize_text,
)
from zonepulse.llm.words import GOLDEN, mix64, expand_group_indices
from zonepulse.operators.ordering import with_cumulative_counts
from zonepulse.operators.relational import join_null_safe, with_parsed
from zonepulse.runtime import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_SOURCES = 100_000

_FAN_OUT = 256
_RANGES = "shard bigint, first_slots array<bigint>, counts array<bigint>"
_SLOTS = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, block_words bigint"


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[float]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    caps = [Fraction(max_epochs) * size for size in sizes]
    shares = list(map(Fraction, weights))
    targets = [0.0] * len(sizes)
    remaining_budget = Fraction(budget)
    remaining_shares = sum(shares)
    for source in sorted(
        (i for i, share in enumerate(shares) if share),
        key=lambda i: caps[i] / shares[i],
    ):
        target = min(caps[source], remaining_budget * shares[source] / remaining_shares)
        targets[source], remaining_budget, remaining_shares = (
            float(target),
            remaining_budget - target,
            remaining_shares - shares[source],
        )
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index to its position in the permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(6):
            key = key + GOLDEN
            left, right = right, left ^ (mix64(right ^ key) & mask)
        permuted[pending] = (left << bits) | right
        pending = pending[permuted[pending].astype(np.int64) >= sizes[pending]]
    return permuted.astype(np.int64)


def sample_capped_counts(
    rng: np.random.Generator, slots: int, caps: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to ``caps``, resampling any draws that exceed a source's cap."""
    counts = np.zeros_like(caps)
    while unfilled := slots - counts.sum():
        remaining = caps - counts
        counts += np.minimum(
            rng.multinomial(unfilled, remaining / remaining.sum()), remaining
        )
    return counts


@dataclass(frozen=True)
class ShardSchedule:
    """Assignment of blocks to shard slots, given each source's size and quota in words.

    A slot may hold a partial block in two cases: at the end of an epoch, and at the end of the source's quota.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def slots(self, spark: SparkSession) -> DataFrame:
        """Generate slots by splitting shard ranges level by level on executors, so no process holds all shards' counts."""
        full_epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        counts = full_epochs * self._blocks(self.sizes) + self._blocks(remainder)
        root_range = {
            "shard": [0],
            "first_slots": [np.zeros_like(counts)],
            "counts": [counts],
        }
        ranges = spark.createDataFrame(pa.table(root_range), _RANGES)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        span = 1
        while span * self.shard_blocks < counts.sum():
            span *= _FAN_OUT
        while span > 1:
            span //= _FAN_OUT
            ranges = ranges.mapInArrow(
                _per_range(self._split, span), _RANGES
            ).repartition(num_partitions, "shard")
        return ranges.mapInArrow(_per_range(self._fill), _SLOTS)

    def _blocks(self, words: np.ndarray) -> np.ndarray:
        return -(-words // self.block_words)

    def _split(
        self, shard: int, first_slots: np.ndarray, remaining: np.ndarray, span: int
    ) -> Iterator[dict]:
        rng = np.random.default_rng([self.seed, shard, span])
        while remaining.any():
            counts = sample_capped_counts(
                rng, min(span * self.shard_blocks, remaining.sum()), remaining
            )
            yield {"shard": [shard], "first_slots": [first_slots], "counts": [counts]}
            shard = shard + span
            first_slots = first_slots + counts
            remaining = remaining - counts

    def _fill(
        self, shard: int, first_slots: np.ndarray, counts: np.ndarray
    ) -> Iterator[dict]:
        sources, slot_offsets = expand_group_indices(counts)
        sizes = self.sizes[sources]
        epochs, blocks = np.divmod(
            first_slots[sources] + slot_offsets, self._blocks(sizes)
        )
        remaining_words = (
            np.minimum(sizes, self.quotas[sources] - epochs * sizes)
            - blocks * self.block_words
        )
        # A source's trailing partial block is not permuted, so the word count before any slot is known.
        is_full = blocks < sizes // self.block_words
        keys = mix64(mix64(((sources << 32) + epochs).astype(np.uint64)) + self.seed)
        blocks[is_full] = permute(
            blocks[is_full], sizes[is_full] // self.block_words, keys[is_full]
        )
        yield {
            "shard": np.full(len(sources), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(len(sources)),
            "source_no": sources,
            "epoch": epochs,
            "block": blocks,
            "block_words": np.minimum(remaining_words, self.block_words),
        }


def _per_range(func: Callable[..., Iterator[dict]], *args: int) -> Callable:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first_slots, counts in zip(*batch.columns, strict=True):
                rows = func(
                    shard.as_py(),
                    first_slots.values.to_numpy(),
                    counts.values.to_numpy(),
                    *args,
                )
                yield from map(pa.record_batch, rows)

    return map_batches


class SourceMix:
    """A weighted mix of ``docs`` (``doc_id``, ``text``, ``source``), sized at ``budget`` times their word count.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources in code point
    order, nulls last. Null is treated as a distinct source, and sources without a weight are not sampled. No word
    is sampled more than ``max_epochs`` times, and each source contributes its target, rounded to whole words.

    Texts with no words are never sampled. Rows with null ids and duplicate rows are treated like any other. The
    result is deterministic for the same rows and ``seed``. More than ``MAX_SOURCES`` sources raise ``ValueError``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: int = 2,
        block_words: int = 2048,
        shard_blocks: int = 4096,
        seed: int = 0,
    ) -> None:
        if min(block_words, shard_blocks) < 1 or min(budget, max_epochs, seed) < 0:
            raise ValueError(
                "Blocks and shards must have a positive length, and no setting may be negative"
            )
        self._docs, self._block_words = docs, block_words
        word_count = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint")
        doc_sizes = materialize(
            docs.select(
                row_key("source"),
                col("source").cast("string"),
                word_count.alias("size"),
            )
        )

        words_by_source = dict(
            doc_sizes.groupBy("source")
            .agg(F.sum("size"))
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(words_by_source) > MAX_SOURCES:
            raise ValueError(
                f"A mix takes at most {MAX_SOURCES} sources; group them first"
            )
        names = sorted(words_by_source, key=lambda name: (name is None, name))
        source_weights = weights(names) if callable(weights) else weights
        if any(weight < 0 for weight in source_weights.values()):
            raise ValueError("Weights must not be negative")
        sizes = [words_by_source[name] for name in names]
        targets = allocate_capped_targets(
            sizes,
            [source_weights.get(name, 0) for name in names],
            budget * sum(sizes),
            max_epochs,
        )

        self._schedule = ShardSchedule(
            np.array(sizes, np.int64),
            np.rint(targets).astype(np.int64),
            block_words,
            shard_blocks,
            seed,
        )
        sources = docs.sparkSession.createDataFrame(
            pa.table(
                {
                    "source": names,
                    "source_no": range(len(names)),
                    "source_size": sizes,
                    "target": targets,
                }
            ),
            "source string, source_no bigint, source_size bigint, target double",
        )
        doc_metadata = join_null_safe(doc_sizes, broadcast(sources), ["source"])
        self._wordless = doc_metadata.filter(col("size") == 0)
        nonempty_docs = doc_metadata.filter(col("size") > 0).withColumn(
            "lot", xxhash64("key", lit(seed))
        )
        self._placed = with_cumulative_counts(
            nonempty_docs, ["source_no"], ["lot", "key"], copies="size"
        ).withColumnsRenamed({"rows_before": "start", "rows_through": "end"})

    def slots(self) -> DataFrame:
        """Return each ``shard`` and ``slot`` with its assigned ``source_no``, ``epoch``, ``block`` and ``block_words``."""
        return self._schedule.slots(self._docs.sparkSession)

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (including repeats) and ``source``.
        """
        metadata_cols = ("key", "size", "source_size", "target", "source")
        sampled_counts = (
            self._pieces("left")
            .groupBy("start", *metadata_cols)
            .agg(F.sum("words").alias("taken"))
        )
        return (
            sampled_counts.select(*metadata_cols, "taken")
            .union(self._wordless.select(*metadata_cols, lit(0)))
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def documents(self) -> DataFrame:
        """Return the mix with the columns of ``docs``, one row per document and epoch in which it is sampled.

        Fully sampled documents are unchanged. Partially sampled ones contain only the words in the sampled blocks.
        """
        doc_epochs = (
            self._pieces()
            .groupBy("key", "start", "size", "epoch")
            .agg(
                array_sort(collect_list(struct("first_word", "words"))).alias("pieces"),
                (F.sum("words") < col("size")).alias("is_partial"),
            )
        )
        sampled_docs = self._with_words(
            doc_epochs, rf"{WORD_PATTERN}[\x20\x09-\x0D]*", col("is_partial")
        )
        partial_text = array_join(flatten(transform("pieces", _slice_words)), "")
        text = when(col("is_partial"), partial_text).otherwise(col("row.text"))
        return sampled_docs.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: ``shard``, ``slot``, ``source``, ``words`` and contributing ``doc_ids``."""
        piece = struct("first_word", "words", "shard", "slot", "offset")
        pieces_by_doc = (
            self._pieces()
            .groupBy("key", "start", "source")
            .agg(collect_list(piece).alias("pieces"))
        )
        pieces_with_words = transform(
            "pieces", lambda piece: piece.withField("words", _slice_words(piece))
        )
        sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "words")))
        return (
            self._with_words(pieces_by_doc, WORD_PATTERN, lit(True))
            .select("key.doc_id", "source", inline(pieces_with_words))
            .groupBy("shard", "slot", "source")
            .agg(
                flatten(sorted_pieces["words"]).alias("words"),
                sorted_pieces["doc_id"].alias("doc_ids"),
            )
        )

    def _pieces(self, how: str = "inner") -> DataFrame:
        """Return each document's slice per slot: ``words`` words from ``first_word``, at ``offset`` in the block."""
        length, start = self._block_words, col("start")
        block_indices = sequence(
            expr(f"start div {length}"), expr(f"(`end` - 1) div {length}")
        )
        # Force a sort-merge join: slots are generated from one row, so the planner would underestimate and broadcast them.
        slots = self.slots().hint("merge")
        pieces = self._placed.withColumn("block", explode(block_indices)).join(
            slots, ["source_no", "block"], how
        )
        block_start = col("block") * length
        slice_start = greatest(start, block_start)
        slice_end = least("end", block_start + coalesce("block_words", lit(0)))
        return pieces.withColumns(
            {
                "first_word": slice_start - start,
                "offset": slice_start - block_start,
                "words": greatest(slice_end - slice_start, lit(0)),
            }
        ).filter((col("words") > 0) | lit(how == "left"))

    def _with_words(self, df: DataFrame, pattern: str, condition: Column) -> DataFrame:
        words = when(
            condition, regexp_extract_all(sanitize_text("row.text"), lit(pattern), 0)
        )
        return with_parsed(
            df.join(deduplicate_by_key(self._docs, "source"), "key"), "all_words", words
        )


def _slice_words(piece: Column) -> Column:
    return F.slice(
        "all_words", (piece["first_word"] + 1).cast("int"), piece["words"].cast("int")
    )
