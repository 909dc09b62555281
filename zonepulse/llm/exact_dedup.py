"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a Parquet table bucketed and sorted by digest. Incoming digests are shuffled to match its buckets and
filtered with a sort-merge anti-join, so the index is never shuffled, regardless of its size. Document text is never
shuffled either, and duplicate digests are combined map-side before the aggregation shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from zonepulse.llm.documents import row_key, sanitize_text
from zonepulse.runtime import materialize
from zonepulse.sources.storage import Storage

# Single spaces are already normalized, so skipping them saves one replacement per word.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text after collapsing ASCII whitespace runs to single spaces."""
    return unhex(sha2(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256))


class DigestIndex:
    """Index stored at ``path`` that maps each distinct text's ``digest`` to the ``keep_id`` of its retained row.

    ``buckets`` only applies when the index is created and defaults to the session's shuffle partition count. It is
    saved in the index directory, so later sessions can reopen the index without a metastore. Concurrent writers
    are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        storage = Storage(spark, path)
        layout_path = f"{path}/_layout.json"
        if not storage.exists(layout_path):
            storage.publish_json(
                layout_path,
                {
                    "buckets": buckets
                    or int(spark.conf.get("spark.sql.shuffle.partitions"))
                },
            )
        self.spark = spark
        self.buckets = storage.read_json(layout_path)["buckets"]
        self._table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{path}}",
            path=path,
        )

    def close(self) -> None:
        """Drop the table from the catalog. Its data files and the results of ``add`` are unaffected."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the rows of ``entries`` whose ``digest`` is not in the index."""
        return entries.join(self.read().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame, steps: int = 1) -> DataFrame:
        """Append new digests from ``docs`` to the index and flag each row as kept or duplicate.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (number of rows in ``docs`` with this text), ``kept``,
        ``text_sha256`` and ``key``. Indexed texts retain their existing ``keep_id``; new texts keep the smallest
        ID. Null IDs sort last, and only one of several identical rows is kept. Null and empty texts are treated
        as equal, but distinct from whitespace-only text.

        The operation is idempotent, so an interrupted job can safely be rerun. Use ``steps`` to split a large
        backfill into that many batches by ascending ID range, each committed separately.
        """
        digests = docs.select(row_key(), text_digest(sanitize_text()).alias("digest"))
        rows = materialize(digests.withColumn("row", monotonically_increasing_id()))
        doc_id = col("key.doc_id")
        probabilities = [step / steps for step in range(1, steps)]
        bounds = (
            rows.select(doc_id).approxQuantile("doc_id", probabilities, 0.01)
            if probabilities
            else []
        )
        step_id = coalesce(
            sum(((doc_id > bound).cast("int") for bound in bounds), lit(0)),
            lit(len(bounds)),
        )
        first_row = F.min(
            struct(doc_id.isNull().alias("lacks_id"), "key", "row")
        ).alias("first")
        # Materialize aggregates before joining so the optimizer cannot push a join below them. This leaves two
        # plain shuffles, where Spark can split partitions skewed by a very common digest.
        deduped = materialize(
            rows.groupBy(step_id.alias("step"), "digest").agg(
                first_row, count("*").alias("n")
            )
        )
        for step in range(len(bounds) + 1):
            entries = deduped.filter(col("step") == step).select(
                "digest", col("first.key.doc_id").alias("keep_id")
            )
            self._append(entries)

        groups = deduped.groupBy("digest").agg(
            F.min("first")["row"].alias("first_row"), F.sum("n").alias("group_size")
        )
        survivors = materialize(groups.join(self.read().hint("merge"), "digest"))
        return rows.join(survivors, "digest").select(
            doc_id,
            "keep_id",
            "group_size",
            (
                (col("row") == col("first_row")) & doc_id.eqNullSafe(col("keep_id"))
            ).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "key",
        )

    def compacted(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Write and return a compacted copy at ``path``, merging per-append files into one sorted file per bucket.

        Increase ``buckets`` as the index grows. The source index is not modified, and an interrupted compaction
        can be completed by calling this method again.
        """
        target_index = DigestIndex(self.spark, path, buckets or self.buckets)
        target_index._append(self.read())
        return target_index

    def _append(self, entries: DataFrame) -> None:
        self.unseen(entries).repartition(self.buckets, "digest").write.insertInto(
            self._table
        )
