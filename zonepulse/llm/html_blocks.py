"""Parse HTML into visible text blocks, each with its position in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories: void elements, elements with no readable content, and block-level elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element.

    ``names`` holds the tokens of its class, id, role and itemprop attributes. For inline elements, ``box`` is the
    nearest block-level ancestor.
    """

    tag: str
    parent: Element | None = None
    depth: int = 0
    names: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_link: bool = False
    box: Element | None = None


@dataclass(eq=False, slots=True)
class Block:
    """A visible text block. ``steps`` is its distance from the previous block in the DOM tree."""

    text: str
    element: Element
    link_share: float
    steps: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements and blocks in document order. Tolerates unclosed, unmatched and truncated tags."""
    parser = _BlockParser()
    # Truncate character references to avoid Python's int conversion limit. Eight digits still exceed the Unicode range.
    parser.feed(
        _OVERLONG_CHARREF_RE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("")
        self.elements, self.blocks = [self._current], []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._last_depth = self._highest_since = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            if self._box().tag == "p" and (
                self._box().is_hidden or not self._current.is_hidden
            ):
                self.handle_endtag("p")
            while self._box().tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._box().tag)
            if not self._current.is_hidden:
                self.end_block()
        elif tag == "br" and not self._current.is_hidden:
            # Treat a single <br> as whitespace and two consecutive ones as a paragraph break.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed = self._current
            if closed.box is None and not closed.is_hidden:
                self.end_block()
            self._open[closed.tag] -= 1
            self._current = closed.parent
            self._highest_since = min(self._highest_since, self._current.depth)
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            self._link_chars += len(data.strip()) if self._current.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of the base class raise instead."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            container = self._box()
            tree_distance = (
                self._last_depth
                + container.depth
                - 2 * min(self._highest_since, container.depth)
            )
            self.blocks.append(
                Block(
                    text,
                    container,
                    min(1.0, self._link_chars / len(text)),
                    tree_distance,
                )
            )
            self._last_depth = self._highest_since = container.depth
        self._parts, self._link_chars = [], 0

    def _box(self) -> Element:
        return self._current.box or self._current

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        element = Element(
            tag,
            parent,
            parent.depth + 1,
            box=None if tag in BLOCK_TAGS else self._box(),
        )
        element.is_hidden = parent.is_hidden or tag in NON_CONTENT_TAGS
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        if attributes:
            attribute_text = " ".join(
                attributes.get(name) or "" for name in _NAMING_ATTRIBUTES
            )
            element.names = frozenset(
                map(str.lower, _NAME_PART_RE.findall(attribute_text))
            )
            element.is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_RE.search(attributes.get("style") or "")
            )
        self._open[tag] += 1
        self._current = element
        self.elements.append(element)
