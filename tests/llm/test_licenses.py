"""Test license notice detection against a naive phrase search, and license expression parsing."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.llm.corpus import documents
from tests.rows import values
from zonepulse.llm import queries
from zonepulse.llm.license_expressions import evaluate, tokenize_expression, to_postfix
from zonepulse.llm.licenses import BASE_NOTICES, LicenseScanner, scan_licenses

BASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")
scan = LicenseScanner().scan


def reference_license_scan(text: str) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_NOTICES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_notices_match_reference_scan():
    rng = Random(2)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "MIT",
        "license",
        "Apache",
        "GNU General\nPublic",
        "nc",
        "é",
        "\xa0",
        "İ",
        "0",
    ]
    fragments += ["SPDX-License-Identifier:", "(", ")", "OR", "WITH"]
    for _ in range(3000):
        text = "".join(
            rng.choice(fragments) + rng.choice(["", " ", " ", "_", ", ", "\x7f"])
            for _ in range(12)
        )
        result = scan(text)
        assert tuple(result[name] for name in BASE_COLUMNS) == reference_license_scan(
            text
        ), text
        assert set(result["base_labels"].split(",")) <= {
            "",
            *result["labels"].split(","),
        }


@pytest.mark.parametrize(
    ("text", "labels", "expression", "terms"),
    [
        (
            "/* SPDX-License-Identifier: GPL-2.0+ or MIT */",
            "gpl,mit",
            "GPL-2.0+ OR MIT",
            "permissive",
        ),
        (
            "é spdx-license-identifier: (Own-1.0) and then\nprose",
            "own,then",
            "(Own-1.0) AND then",
            "unknown",
        ),
        (
            "SPDX-License-Identifier: Apache-2.0. See the file.",
            "apache",
            "Apache-2.0",
            "permissive",
        ),
        ("SPDX-License-Identifier: (MIT OR\nISC)", "mit", "unknown", "unknown"),
        (
            "Under the GNU GPL, version 2, or the MIT License.",
            "gpl,mit",
            "gpl OR mit",
            "permissive",
        ),
        (
            "GNU GPL 2 or later. MIT License. All rights reserved.",
            "gpl,mit,proprietary",
            "gpl AND mit",
            "copyleft",
        ),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc", "cc-by-nc", "restricted"),
        ("They admit licenses vary.", "", None, None),
    ],
)
def test_classifies_license_statements(text, labels, expression, terms):
    result = scan(text)
    assert (result["labels"], result["expression"], result["terms"]) == (
        labels,
        expression,
        terms,
    )
    assert (0 < result["score"] <= 1) == bool(labels)


def test_parses_operator_precedence_parentheses_and_license_exceptions():
    tokens = tokenize_expression("A OR B AND C WITH D OR (E OR F) AND G")
    assert to_postfix(tokens) == "A B C D WITH AND OR E F OR G AND OR".split()
    assert (
        evaluate(tokenize_expression("MIT OR ISC AND GPL-3.0-only"))[0] == "permissive"
    )
    assert (
        evaluate(tokenize_expression("(MIT OR ISC) AND GPL-3.0-only"))[0] == "copyleft"
    )
    assert evaluate(tokenize_expression("GPL-2.0 WITH Classpath-exception-2.0")) == (
        "weak-copyleft",
        {"gpl"},
    )
    assert (
        evaluate(tokenize_expression("(" * 20_000 + "CC0-1.0" + ")" * 20_000))[0]
        == "public-domain"
    )


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "AND MIT", "(MIT", "MIT)", "()", "(MIT OR ISC) WITH X"]
)
def test_rejects_malformed_expression(expression):
    with pytest.raises(ValueError):
        evaluate(tokenize_expression(expression))


def test_query_matches_reference_scan(spark, small_dir):
    rows = values(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [(doc_id, *reference_license_scan(text)) for doc_id, text in rows]
    assert (
        values(queries.license_findings(spark, small_dir), "doc_id", *BASE_COLUMNS)
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, "cc by"), (1, None), (2, ""), (2, ""), (3, "MIT license " * 100_000)]
    assert values(
        scan_licenses(documents(spark, rows)), "doc_id", *BASE_COLUMNS, "score"
    ) == [
        (None, 2, 1, 0, 0, "cc-by", 0.8),
        *((doc_id, 0, 0, None, None, "", 0.0) for doc_id in (1, 2, 2)),
        (3, 200_000, 100_000, 0, 199_998, "mit", 0.8),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
