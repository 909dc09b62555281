"""Test chunked tokenization against SentencePiece's encoding of the full text."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents
from tests.rows import make_df, values
from zonepulse.llm import queries
from zonepulse.llm.pieces import DEFAULT_MODEL, PieceCodec, require_separable_chunks

TEXT_FRAGMENTS = [" ", " ", "  ", " " * 37, "▁", "\n", "\r\n", "\t", "\0", "\xa0"]
TEXT_FRAGMENTS += ["the", "re", "é", "ﬁ", "😀", "𒀀", "<s>", "12", "�"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def test_edge_case_texts_match_sentencepiece_across_blocks_and_buckets(spark, library):
    rng, codec = Random(5), PieceCodec(spark)
    texts = TEXT_FRAGMENTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(500)
    ]
    encoded = codec.encode(
        documents(spark, enumerate(texts)), add_start=True, block_bytes=2000
    )
    expected = [[1, *library.encode(text), 2] for text in texts]
    assert values(encoded.withColumn("text", codec.decode("ids"))) == [
        (doc_id, ids, library.decode(ids)) for doc_id, ids in enumerate(expected)
    ]


def test_handles_edge_case_rows(spark, library):
    rows = [(None, "no id"), (1, None), (2, ""), (3, "twice"), (3, "twice")]
    rows += [(4, "long text " * 50_000), (5, "x" * 50_000)]
    encoded = PieceCodec(spark).encode(
        documents(spark, rows), add_end=False, block_bytes=20_000
    )
    assert values(encoded) == [
        (doc_id, library.encode(text or "")) for doc_id, text in rows
    ]


def test_handles_empty_and_null_input(spark):
    codec = PieceCodec(spark)
    assert codec.encode(documents(spark, [])).isEmpty()
    assert values(codec.encode(documents(spark, [(1, None)]))) == [(1, [2])]
    assert values(
        make_df(spark, [(None,), ([],)], "ids array<int>").select(codec.decode("ids"))
    ) == [(None,), ("",)]


def test_query_matches_sentencepiece_ids_and_round_trips_exactly(
    spark, small_dir, library
):
    def compute_count_and_digests(text: str) -> tuple:
        ids = [*library.encode(text), 2]
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    rows = values(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    assert values(queries.piece_round_trip(spark, small_dir)) == [
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "changed", [{"id_to_piece": lambda _: "▁of▁the"}, {"normalize": str.lower}]
)
def test_rejects_model_incompatible_with_chunking(library, changed):
    with pytest.raises(ValueError, match="reaches across|leave it unchanged"):
        require_separable_chunks(Mock(wraps=library, **changed))
