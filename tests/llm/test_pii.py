"""Test PII seeds against reference regexes, and pattern bootstrapping. All addresses, numbers and tokens are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

from tests.llm.corpus import documents
from tests.rows import values
from zonepulse.llm import queries
from zonepulse.llm.pii import detect_pii
from zonepulse.llm.pii_mentions import SEED_KINDS, mentions


def reference_seed_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def is_valid_card_number(value: str) -> bool:
        luhn_terms = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def get_discovered_identifiers(result, texts) -> set[str]:
    rows = result.documents.collect()
    return {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "id"
    }


def test_seed_spans_match_reference_regexes():
    rng, seen_kinds = Random(8), set()
    fragments = ["a", "_", "@", "@b.c", ".", ".", "-", " ", "+", "(", "😀", "٣"]
    fragments += ["1", "007", "256", "2.3", "4242 4242", "4242"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        seeds = [
            mention[:3] for mention in mentions(text) if mention.kind in SEED_KINDS
        ]
        assert seeds == reference_seed_spans(text), text
        seen_kinds.update(kind for kind, _, _ in seeds)
    assert seen_kinds == set(SEED_KINDS)


def test_bootstrapping_learns_patterns_from_previous_pass_matches(spark):
    texts = [f"please reach me at person{number}@example.org" for number in range(150)]
    texts += [
        f"{prefix} @handle{number}"
        for number in range(30)
        for prefix in ("reach me at", "my nickname:")
    ]
    texts += ["my nickname: night-owl-77", "reach me at 4242424242424241"]
    texts += [f"shipped in crate X-{number:05}" for number in range(900)] + [
        "in crate lost@example.org"
    ] * 500
    docs = documents(spark, enumerate(texts))
    handles = {f"@handle{number}" for number in range(30)}
    assert get_discovered_identifiers(detect_pii(docs, max_passes=1), texts) == handles
    result = detect_pii(docs)
    assert get_discovered_identifiers(result, texts) == handles | {"night-owl-77"}
    assert values(result.patterns, "pattern") == [
        "at _",
        "me at _",
        "my nickname _",
        "nickname _",
    ]


def test_ignores_contexts_that_cooccur_with_seeds_by_chance(spark):
    texts = [
        f"{word} {f'p{n}@example.org' if n % 10 else f'build-{n}'}"
        for n in range(400)
        for word in ("the", "of")
    ]
    assert (
        get_discovered_identifiers(
            detect_pii(documents(spark, enumerate(texts))), texts
        )
        == set()
    )


def test_query_returns_seed_counts_and_digest(spark, medium_dir):
    texts = dict(
        values(spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text")
    )
    rows = queries.personal_data(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        seeds = reference_seed_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in seeds
        )
        assert list(row[1:5]) == [
            sum(seed[0] == kind for seed in seeds) for kind in SEED_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, "😀 a@b.c"),
        (1, None),
        (2, ""),
        (3, "passport: X1234567"),
        (3, "passport: X1234567"),
        (3, "other"),
    ]
    rows += [(4, "7" * 300_000 + " " + "a" * 300_000 + " X1234567")]
    passport_spans = [("id", 10, 18)]
    assert values(detect_pii(documents(spark, rows)).documents) == [
        *[
            (None, [("email", 2, 7)]),
            (1, []),
            (2, []),
            (3, []),
            (3, passport_spans),
            (3, passport_spans),
        ],
        (4, [("id", 600_002, 600_010)]),
    ]
    assert detect_pii(documents(spark, [])).documents.isEmpty()
