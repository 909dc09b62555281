"""Licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``, and the terms they amount to."""

from __future__ import annotations

import re
from collections.abc import Iterable

# License families grouped by their terms, ordered from most restrictive to most permissive.
FAMILIES_BY_TERMS = {
    "proprietary": ("proprietary",),
    "unknown": (),
    "restricted": (
        "cc-by-nc",
        "cc-by-nc-nd",
        "cc-by-nc-sa",
        "cc-by-nd",
        "busl",
        "sspl",
    ),
    "copyleft": ("agpl", "gpl", "gfdl", "eupl", "cc-by-sa", "odbl"),
    "weak-copyleft": ("lgpl", "mpl", "epl", "cddl"),
    "permissive": ("apache", "mit", "bsd", "isc", "zlib", "bsl", "artistic", "cc-by"),
    "public-domain": ("cc0", "unlicense", "0bsd", "public-domain"),
}

_TERMS = list(FAMILIES_BY_TERMS)
_PERMISSIVENESS_RANK = {
    family: _TERMS.index(terms)
    for terms, families in FAMILIES_BY_TERMS.items()
    for family in families
}
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_RE = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")
_VERSION_RE = re.compile(r"(-v?|v)[0-9].*|\+")


def family(identifier: str) -> str:
    """Return the lowercase identifier without its version, e.g. ``gpl`` for ``GPL-3.0-or-later``."""
    return _VERSION_RE.sub("", identifier.lower()) or identifier.lower()


def tokenize_expression(text: str, position: int = 0) -> list[str]:
    """Tokenize the expression at ``position``, stopping at the end of the line, trailing prose or a comment marker."""
    tokens, expects_operator = [], False
    while match := _TOKEN_RE.match(text, position):
        token = match[1].upper() if match[1].upper() in _PRECEDENCE else match[1]
        if expects_operator and token not in (*_PRECEDENCE, ")"):
            break
        tokens.append(token)
        position = match.end()
        expects_operator = token not in (*_PRECEDENCE, "(")
    return tokens


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix using the shunting-yard algorithm. Precedence is WITH > AND > OR."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        follows_operand = token in _PRECEDENCE or token == ")"
        if follows_operand == expects_operand:
            raise ValueError(f"Unexpected {token!r}")
        if follows_operand:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
        if token == ")":
            if not operator_stack:
                raise ValueError("A bracket is closed but was not opened")
            operator_stack.pop()
        else:
            expects_operand = token in _PRECEDENCE or token == "("
            (operator_stack if expects_operand else output).append(token)
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(tokens: Iterable[str]) -> tuple[str, set[str]]:
    """Return the most permissive terms the expression allows and the license families it references.

    OR selects the more permissive operand and AND the more restrictive. A WITH exception relaxes copyleft to weak
    copyleft. Raises ``ValueError`` if the expression is malformed.
    """
    stack: list[tuple[int, list[str]]] = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            stack.append(
                (
                    _PERMISSIVENESS_RANK.get(family(token), _TERMS.index("unknown")),
                    [family(token)],
                )
            )
            continue
        (right_rank, right_families), (left_rank, families) = stack.pop(), stack.pop()
        if token != "WITH":
            families += right_families
            stack.append(
                (
                    (
                        max(left_rank, right_rank)
                        if token == "OR"
                        else min(left_rank, right_rank)
                    ),
                    families,
                )
            )
        elif len(families) == len(right_families) == 1:
            stack.append((left_rank + (_TERMS[left_rank] == "copyleft"), families))
        else:
            raise ValueError("WITH joins one licence and one exception")
    rank, families = stack.pop()
    return _TERMS[rank], set(families)


def known_families(tokens: Iterable[str]) -> set[str]:
    return set(map(family, tokens)) & set(_PERMISSIVENESS_RANK)
