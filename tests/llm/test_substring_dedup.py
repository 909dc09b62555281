"""Compare anchor-based substring deduplication with a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
from random import Random

import pytest

from tests.llm.corpus import documents, get_executed_plan, random_words, split_words
from tests.rows import values
from zonepulse.llm import queries
from zonepulse.llm.substring_dedup import difference_cover, remove_repeated_passages


def brute_force_dedup(rows, window: int) -> list[tuple]:
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


@pytest.mark.parametrize(("period", "size"), [(1, 1), (7, 3), (13, 4), (31, 6)])
def test_difference_cover_generates_all_residues(period, size):
    cover = difference_cover(period)
    assert len(cover) == size and {
        (a - b) % period for a in cover for b in cover
    } == set(range(period))


def test_removes_50_word_duplicates_but_not_49_across_alignments(spark):
    rng, texts = Random(1), []
    for shift in range(31 * 31):
        passage = random_words(rng, 50 if shift % 8 else 49)
        texts += [
            random_words(rng, offset) + passage + random_words(rng, rng.randrange(3))
            for offset in divmod(shift, 31)
        ]
    rows = list(enumerate(map(" ".join, texts)))
    result = values(remove_repeated_passages(documents(spark, rows)))
    assert result == brute_force_dedup(rows, 50) and {row[2] for row in result} == {
        0,
        50,
    }


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (5, 5), (12, 2), (50, 1)])
def test_overlapping_duplicates_match_brute_force(spark, window, vocabulary):
    rng = Random(window)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(90), vocabulary)))
        for doc_id in range(60, -20, -1)
    ]
    assert values(
        remove_repeated_passages(documents(spark, rows), window)
    ) == brute_force_dedup(rows, window)


def test_query_matches_brute_force_and_shuffles_texts_once(spark, medium_dir):
    rows = values(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in brute_force_dedup(rows, 50)
    ]
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = queries.repeated_passages(no_broadcast_session, medium_dir)
    assert (
        get_executed_plan(result).count("ReusedExchange") == 2
        and sorted(map(tuple, result.collect())) == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{position}" for position in range(400_000))
    rows = [
        (1, None),
        (2, " \n"),
        (3, "a b c a b c"),
        (3, "a b c a b c"),
        (3, "x a b c"),
        (None, "a  b c"),
    ]
    rows += [
        (4, "A b c"),
        (5, "é\ta b\nc ü"),
        (None, "p q r"),
        (6, "p q r"),
        (7, long_text),
        (8, f"new {long_text}"),
    ]
    assert values(remove_repeated_passages(documents(spark, rows), window=3)) == [
        *[(None, 3, 0, "a b c"), (None, 3, 0, "p q r"), (1, 0, 0, ""), (2, 0, 0, "")],
        *[(3, 4, 0, "x a b c"), (3, 6, 0, "a b c a b c"), (3, 6, 0, "a b c a b c")],
        *[(4, 3, 0, "A b c"), (5, 5, 3, "é ü"), (6, 3, 0, "p q r")],
        *[(7, 400_000, 0, long_text), (8, 400_001, 400_000, "new")],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
