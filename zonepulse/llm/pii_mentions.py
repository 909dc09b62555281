"""Extract identifier mentions and their context patterns from a single text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import xxhash

SEED_KINDS = ("email", "ip", "card", "phone")
# INVALID is a match that fails validation for its kind; CANDIDATE is a token that only looks like an identifier.
INVALID, CANDIDATE = "invalid", "candidate"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not change the matches; it avoids retrying at every position in a long run of digits.
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IDENTIFIER_RE = re.compile(
    r"(?<![\w@./+-])(?=[A-Za-z._/+-]*[0-9@])[A-Za-z0-9@][\w@./+-]{4,}[A-Za-z0-9]"
)
_DIGIT_OR_AT_RE = re.compile(r"[0-9@]")
_NON_DIGIT_RE = re.compile(r"[^0-9]")
_LETTERS_RE = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 48


class Mention(NamedTuple):
    """An identifier at code points ``[start, end)``. ``instance`` is its hash, so raw values are not propagated."""

    kind: str
    start: int
    end: int
    instance: int
    patterns: list[str]


def mentions(text: str) -> list[Mention]:
    """Return seed matches, including invalid ones, ordered by kind and start offset, followed by the other candidates."""
    if not _DIGIT_OR_AT_RE.search(text):
        return []
    spans = list(_find_seed_spans(text))
    seed_mask = bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    spans += [
        (CANDIDATE, *match.span())
        for match in _IDENTIFIER_RE.finditer(text)
        if seed_mask.find(1, *match.span()) < 0
    ]
    return [
        Mention(
            kind,
            start,
            end,
            xxhash.xxh3_64_intdigest(text[start:end].encode()) >> 1,
            _extract_context_patterns(text, start, end),
        )
        for kind, start, end in spans
    ]


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _find_seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    yield from _find_emails(text)
    for match in _IP_RE.finditer(text):
        is_valid = all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
        )
        yield "ip" if is_valid else INVALID, *match.span()
    for match in _CARD_RE.finditer(text):
        if 16 <= len(digits := _NON_DIGIT_RE.sub("", match[0])) <= 19:
            yield "card" if passes_luhn(digits) else INVALID, *match.span()
    for match in _PHONE_RE.finditer(text):
        yield (
            "phone" if 8 <= len(_NON_DIGIT_RE.sub("", match[0])) <= 15 else INVALID
        ), *match.span()


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Find emails by scanning backwards from the domain. Matching the local part first is quadratic on long tokens."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's lexical patterns, such as ``write to _``, built from adjacent words on the same line."""
    before = _LETTERS_RE.findall(
        text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2].lower()
    )[-2:]
    after = _LETTERS_RE.findall(
        text[end : end + _CONTEXT_CHARS].partition("\n")[0].lower()
    )[:2]
    contexts = (
        [*before[-1:], "_"],
        [*before, "_"],
        [*before[-1:], "_", *after[:1]],
        ["_", *after],
    )
    return sorted({" ".join(context) for context in contexts if len(context) > 1})
