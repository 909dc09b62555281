"""Detect license notices and SPDX tags in a single Aho-Corasick pass and resolve the applicable terms.

Phrases are matched on normalized words, ignoring case, punctuation and line breaks. Documents are scanned
independently, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from zonepulse.llm.documents import map_texts, sanitize_text
from zonepulse.llm.license_expressions import (
    evaluate,
    known_families,
    tokenize_expression,
)

# The four most common notices and their labels. Match counts and positions are reported for these.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Additional license names and the opening phrases of standard license texts.
EXTRA_NOTICES = {
    "gnu gpl": "gpl",
    "gnu general public licence": "gpl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache licence": "apache",
    "apache software license": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

_TAG, _TAG_LABEL = "spdx license identifier", ""
_TAG_END_RE = re.compile(r"[ \t]*:?")
_WORD_RE = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER_WORD_BYTES = bytes(
    byte if _WORD_RE.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_OR_SEPARATOR_RE = re.compile(r"( version| v?[0-9]+)* or( under)?( the)? ")

# Confidence that a document declares its license, by match type.
_TAG_SCORE = 1.0
_NOTICE_SCORE = 0.8
_MALFORMED_TAG_SCORE = 0.5

_FINDINGS_SCHEMA = (
    "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: string, "
    "labels: string, score: double, expression: string, terms: string>"
)


def scan_licenses(
    docs: DataFrame, extra_notices: Mapping[str, str] = EXTRA_NOTICES
) -> DataFrame:
    """Scan each row for licenses, returning its ``doc_id`` (which may be null or duplicated) and:

    - ``n_words``: the word count.
    - ``n_base``, ``base_labels``: the number of base notice matches and their labels.
    - ``first_word``, ``last_word``: the zero-based word offsets where the first and last base notices start.
    - ``labels``: the labels of all notices and SPDX tags.
    - ``score``: the confidence that the text declares a license.
    - ``expression``, ``terms``: all license statements combined into one expression, and the terms it evaluates to.

    Labels are deduplicated, sorted and comma-separated. Texts with no license statement, including null and empty
    texts, get empty labels, a score of 0, and null offsets, expression and terms. A malformed tag is treated as an
    unknown license.
    """
    findings = map_texts(
        LicenseScanner(extra_notices).scan, _FINDINGS_SCHEMA, sanitize_text()
    )
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


class _Match(NamedTuple):
    """A phrase match. ``start`` and ``end`` index its surrounding spaces; ``word`` is the index of its first word."""

    start: int
    end: int
    word: int
    phrase: str
    label: str


class LicenseScanner:
    def __init__(self, extra_notices: Mapping[str, str] = EXTRA_NOTICES) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {
            **extra_notices,
            **BASE_NOTICES,
            _TAG: _TAG_LABEL,
        }.items():
            normalized = _normalize_text(phrase)
            self._automaton.add_word(normalized, (normalized.strip(" "), label))
        self._automaton.make_automaton()

    def scan(self, text: str) -> dict[str, object]:
        normalized = _normalize_text(text)
        matches = sorted(
            self._matches(normalized), key=lambda match: (match.start, -match.end)
        )
        notices = [match for match in matches if match.phrase != _TAG]
        base_notices = [match for match in notices if match.phrase in BASE_NOTICES]
        tags = list(
            _parse_tag_statements(
                text, [match for match in matches if match.phrase == _TAG]
            )
        )
        statements = dict.fromkeys(
            chain(
                (tokens for tokens, _, _ in tags),
                _parse_notice_statements(normalized, notices),
            )
        )
        if len(statements) > 1:
            # Ignore "All rights reserved" here, since it often precedes a license that does grant rights.
            statements.pop(("proprietary",), None)
        tokens = _join_with_and(list(statements))
        return {
            "n_words": normalized.count(" ") - 1,
            "n_base": len(base_notices),
            "first_word": base_notices[0].word if base_notices else None,
            "last_word": base_notices[-1].word if base_notices else None,
            "base_labels": ",".join(sorted({match.label for match in base_notices})),
            "labels": ",".join(
                sorted(
                    {match.label for match in notices}.union(
                        *(labels for _, labels, _ in tags)
                    )
                )
            ),
            "score": max(
                [_NOTICE_SCORE if notices else 0.0, *(score for _, _, score in tags)]
            ),
            "expression": " ".join(tokens).replace("( ", "(").replace(" )", ")")
            or None,
            "terms": evaluate(tokens)[0] if tokens else None,
        }

    def _matches(self, normalized: str) -> Iterator[_Match]:
        prev_end = word_count = 0
        for end, (phrase, label) in self._automaton.iter(normalized):
            word_count = word_count + normalized.count(" ", prev_end, end)
            prev_end = end
            yield _Match(
                end - len(phrase) - 1,
                end,
                word_count - phrase.count(" ") - 1,
                phrase,
                label,
            )


def _normalize_text(text: str) -> str:
    """Lowercase ASCII letters and surround words with single spaces. The result has one character per UTF-8 byte."""
    return b" ".join(
        [b"", *text.encode().translate(_LOWER_WORD_BYTES).split(), b""]
    ).decode("latin-1")


def _parse_tag_statements(
    text: str, tags: list[_Match]
) -> Iterator[tuple[tuple[str, ...], set[str], float]]:
    """Yield each SPDX tag's tokens, labels and score. Uses the original text, as normalization strips punctuation."""
    word_ends = [word.end() for word in _WORD_RE.finditer(text)] if tags else []
    for tag in tags:
        tokens = tokenize_expression(
            text, _TAG_END_RE.match(text, word_ends[tag.word + _TAG.count(" ")]).end()
        )
        try:
            yield tuple(tokens), evaluate(tokens)[1], _TAG_SCORE
        except ValueError:
            yield ("unknown",), known_families(tokens), _MALFORMED_TAG_SCORE


def _parse_notice_statements(
    normalized: str, notices: list[_Match]
) -> Iterator[tuple[str, ...]]:
    """Convert notices to statements, skipping those inside a longer match and merging those separated by "or"."""
    statements: list[list[str]] = []
    prev_end = 0
    for notice in notices:
        if notice.end <= prev_end:
            continue
        if statements and _OR_SEPARATOR_RE.fullmatch(
            normalized, prev_end, notice.start + 1
        ):
            statements[-1] += ["OR", notice.label]
        else:
            statements.append([notice.label])
        prev_end = notice.end
    return map(tuple, statements)


def _join_with_and(statements: list[tuple[str, ...]]) -> list[str]:
    tokens = []
    for statement in statements:
        tokens += (
            ["AND", "(", *statement, ")"]
            if len(statement) > 1 < len(statements)
            else ["AND", *statement]
        )
    return tokens[1:]
