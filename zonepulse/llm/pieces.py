"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

If no piece spans the start of a run of whitespace markers, a text can be split there and each chunk (a word with its
leading markers) encoded independently. Words repeat, so encoding each distinct chunk once saves most of the work:

1. Documents are hash-partitioned into blocks of a few megabytes. Each block deduplicates its chunks and assigns
   them to buckets by hash, so even the most frequent word is shuffled only once per block.
2. Each bucket holds one partition of the lookup table. It encodes uncached chunks and returns the token ids for
   each chunk list in the same order.
3. Blocks are joined with their encoded chunks, and the ids are reassembled at the chunks' original positions.

Texts, chunk lists and ids are compressed for the shuffle. One row per word would shuffle several times the corpus size.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from zonepulse.llm.documents import sanitize_text
from zonepulse.llm.words import (
    to_list_array,
    to_binary_array,
    hash_ranges,
    flatten_text_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
# Neither sentinel can occur in the data: 0xFF is not valid UTF-8, and token ids are non-negative.
_CHUNK_SEPARATOR, _END_OF_CHUNK = b"\xff", -1
_BLOCKS_PER_BUCKET = 4
_ZSTD_LEVEL = 6


class PieceCodec:
    """Encoder and decoder for the model in the local file ``model_path`` (default: ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``).

    Only the driver needs the file. A model whose pieces or normalizer cross chunk boundaries is rejected, since
    the resulting ids would differ from SentencePiece's own.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        model = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        require_separable_chunks(processor)
        self._start_id = processor.bos_id()
        self._end_id = processor.eos_id()
        self._model = spark.sparkContext.broadcast(model)

    def encode(
        self,
        docs: DataFrame,
        add_start: bool = False,
        add_end: bool = True,
        round_trip: bool = False,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each row, identical to SentencePiece's encoding of the whole text.

        A null or empty text yields only the requested BOS and EOS ids. Null and duplicate document ids pass through.
        A block holds about ``block_bytes`` of text, or one longer document. ``round_trip`` adds a ``decoded`` column,
        equivalent to calling ``decode`` but without sending the ids to a second Python process.
        """
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        ((total_bytes,),) = texts.agg(
            F.sum(octet_length("text").cast("bigint") + 16)
        ).collect()
        num_blocks = (total_bytes or 0) // block_bytes + 1
        num_buckets = num_blocks // _BLOCKS_PER_BUCKET + 1

        # Assign blocks by content hash, so both reads of a block are consistent even after an executor is lost.
        compressed = texts.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
        ).mapInArrow(
            _compress_texts, "block bigint, doc_id bigint, text binary, copies bigint"
        )
        encoded_chunks = (
            compressed.groupBy("block")
            .applyInArrow(
                lambda block: _list_chunks_by_bucket(block, num_buckets),
                "block bigint, bucket bigint, chunks binary",
            )
            .repartition(num_buckets, "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_encode_chunks, self._model),
                "block bigint, bucket bigint, ids binary",
            )
        )
        model = self._model
        bos_ids = [self._start_id] * add_start
        eos_ids = [self._end_id] * add_end

        def assemble_block(rows: pa.Table, chunk_encodings: pa.Table) -> pa.Table:
            ids = _reassemble_ids(
                _Block(rows, num_buckets), chunk_encodings, bos_ids, eos_ids
            )
            decoded = (
                {
                    "decoded": _decode_ids(
                        SentencePieceProcessor(model_proto=model.value), ids
                    )
                }
                if round_trip
                else {}
            )
            return pa.table(
                {
                    "copies": rows["copies"],
                    "doc_id": rows["doc_id"],
                    "ids": ids,
                    **decoded,
                }
            )

        schema = "copies bigint, doc_id bigint, ids array<int>" + (
            ", decoded string" if round_trip else ""
        )
        encoded_docs = (
            compressed.groupBy("block")
            .cogroup(encoded_chunks.groupBy("block"))
            .applyInArrow(assemble_block, schema)
        )
        return encoded_docs.withColumn(
            "copies", explode(sequence(lit(1), "copies"))
        ).drop("copies")

    def decode(self, ids: Column | str) -> Column:
        """Decode each list of token ids to text with SentencePiece. A null list decodes to null."""
        model = self._model

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                partial(_decode_ids, SentencePieceProcessor(model_proto=model.value)),
                batches,
            )

        return arrow_udf(decode_batches, "string")(ids)


def require_separable_chunks(processor: SentencePieceProcessor) -> None:
    """Raise unless the normalizer only marks spaces and the start of the text, and markers only occur as piece prefixes."""
    probe = " A  ﬁ\t\n　é "
    if processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER):
        raise ValueError(
            "The model must mark the start of a text and otherwise leave it unchanged"
        )
    for piece in map(processor.id_to_piece, range(processor.vocab_size())):
        if _SPACE_MARKER in piece.lstrip(_SPACE_MARKER):
            raise ValueError(f"The piece {piece!r} reaches across a white space marker")


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text with all markers, including the leading one, as spaces. Collapse duplicate rows into a count."""
    compress = zstandard.ZstdCompressor(_ZSTD_LEVEL).compress
    for batch in batches:
        prefixed = (
            f" {text}" if text else ""
            for text in map(pa.StringScalar.as_py, batch["text"])
        )
        compressed = (
            compress(text.replace(_SPACE_MARKER, " ").encode()) for text in prefixed
        )
        row_counts = Counter(
            zip(
                batch["block"].to_pylist(),
                batch["doc_id"].to_pylist(),
                compressed,
                strict=True,
            )
        )
        blocks, doc_ids, texts = zip(*row_counts, strict=True)
        yield pa.record_batch(
            {
                "block": blocks,
                "doc_id": pa.array(doc_ids, pa.int64()),
                "text": texts,
                "copies": list(row_counts.values()),
            }
        )


class _Block:
    """A block's texts, dictionary-encoded as ``positions`` into its distinct ``chunks``, sorted by ``buckets`` then bytes."""

    def __init__(self, rows: pa.Table, num_buckets: int) -> None:
        texts = map(zstandard.ZstdDecompressor().decompress, rows["text"].to_pylist())
        data, text_offsets = flatten_text_bytes(pa.array(texts, pa.large_binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        chunk_bytes, chunk_offsets = flatten_text_bytes(dict_encoded.dictionary)
        buckets = (
            hash_ranges(chunk_bytes, chunk_offsets[:-1], chunk_offsets[1:])
            % num_buckets
        ).astype(np.int64)
        table = pa.record_batch(
            {
                "bucket": buckets,
                "chunk": dict_encoded.dictionary,
                "index": np.arange(len(buckets)),
            }
        )
        table = table.sort_by([("bucket", "ascending"), ("chunk", "ascending")])
        self.chunks = table["chunk"]
        self.buckets = table["bucket"].to_numpy()
        self.positions = np.argsort(table["index"].to_numpy())[
            dict_encoded.indices.to_numpy()
        ]
        self.bounds = np.searchsorted(boundaries, text_offsets)


def _list_chunks_by_bucket(rows: pa.Table, num_buckets: int) -> pa.Table:
    """Return one compressed chunk list per bucket. Concatenated in bucket order, the lists equal the block's chunks."""
    block = _Block(rows, num_buckets)
    compress = zstandard.ZstdCompressor(_ZSTD_LEVEL).compress
    buckets, starts = np.unique(block.buckets, return_index=True)
    chunks = block.chunks.to_numpy(zero_copy_only=False)
    lists = (
        compress(_CHUNK_SEPARATOR.join(chunks[start:end]))
        for start, end in pairwise([*starts, len(chunks)])
    )
    return pa.table(
        {
            "block": pa.repeat(rows["block"][0], len(buckets)),
            "bucket": buckets,
            "chunks": pa.array(lists, pa.binary()),
        }
    )


def _encode_chunks(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode chunk lists one bucket at a time, caching only the current bucket's chunks in memory."""
    processor = SentencePieceProcessor(model_proto=model.value)
    compress = zstandard.ZstdCompressor(_ZSTD_LEVEL).compress
    decompress = zstandard.ZstdDecompressor().decompress
    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, bucket_rows in groupby(rows, lambda row: row["bucket"]):
        # SentencePiece adds the leading marker itself, except to empty text, so a lone marker needs a direct lookup.
        cache = {b" ": _serialize_ids([processor.piece_to_id(_SPACE_MARKER)])}
        for row in bucket_rows:
            chunks = decompress(row["chunks"]).split(_CHUNK_SEPARATOR)
            uncached = [chunk for chunk in chunks if chunk not in cache]
            token_ids = processor.encode(
                [chunk[1:].decode() for chunk in uncached], num_threads=1
            )
            cache.update(zip(uncached, map(_serialize_ids, token_ids), strict=True))
            compressed_ids = compress(b"".join(map(cache.get, chunks)))
            yield pa.record_batch(
                {"block": [row["block"]], "bucket": [bucket], "ids": [compressed_ids]}
            )


def _serialize_ids(ids: list[int]) -> bytes:
    return array("i", [*ids, _END_OF_CHUNK]).tobytes()


def _reassemble_ids(
    block: _Block, chunk_encodings: pa.Table, bos_ids: list[int], eos_ids: list[int]
) -> pa.Array:
    """Rebuild each text's token ids from its encoded chunks. The BOS and EOS ids are treated as two extra chunks."""
    decompressed = map(
        zstandard.ZstdDecompressor().decompress,
        chunk_encodings.sort_by("bucket")["ids"].to_pylist(),
    )
    values = np.frombuffer(
        b"".join([*decompressed, _serialize_ids(bos_ids), _serialize_ids(eos_ids)]),
        np.intc,
    )
    chunk_ends = np.flatnonzero(values == _END_OF_CHUNK)
    ids_by_chunk = to_list_array(
        values[values != _END_OF_CHUNK],
        np.append(0, chunk_ends - np.arange(len(chunk_ends))),
    )
    boundaries = np.repeat(block.bounds, 2)[1:-1]
    ordered_ids = ids_by_chunk.take(
        np.insert(
            block.positions,
            boundaries,
            len(block.chunks) + np.arange(len(boundaries)) % 2,
        )
    )
    return to_list_array(
        ordered_ids.values,
        ordered_ids.offsets.to_numpy()[block.bounds + 2 * np.arange(len(block.bounds))],
    )


def _decode_ids(processor: SentencePieceProcessor, lists: pa.Array) -> pa.Array:
    texts = (
        processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
        for ids in lists
    )
    return pa.array(texts, pa.string())
