"""Extract the main text of web pages by labelling blocks as content or boilerplate with a minimum cut.

A logistic classifier scores each block's log-odds of being content, which sets its capacity from the source or to
the sink. Smoothness edges connect each block to the next one, weighted by DOM proximity, and to its previous sibling
with the same tag. The minimum cut therefore keeps low-confidence blocks inside the article and drops prose-like
blocks surrounded by ads. Pages are processed independently, without a shuffle.
"""

from __future__ import annotations

import math
import operator
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from zonepulse.llm.documents import map_texts, sanitize_text
from zonepulse.llm.html_blocks import Block, Element, parse_page
from zonepulse.llm.min_cut import solve_min_cut

# Tags and class, id and role tokens that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr legal login "
    "masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popular popup promo "
    "recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar trending widget".split()
)
HEADER_NAMES = frozenset({"head", "header"})
ARTICLE_NAMES = frozenset({"article", "entry", "post", "story"})
MAIN_NAMES = frozenset({"content", "main"})

_NOTICE_RE = re.compile(
    r"©|all rights reserved|advertisement|cookies|privacy policy|sign up|subscribe|terms of use"
)
_MAX_NOTICE_CHARS = 300
# Article scoring: the character bonus for a headline above paragraphs, and the multiplier for text marked as content.
_HEADLINE_CHARS, _MARKED_FACTOR = 1000, 5
# Maximum number of DOM levels between an unmarked article container and its paragraphs or headline.
_HEADLINE_STEPS = 3
_NEIGHBOUR_COST, _SIBLING_COST = 1.2, 0.6
_CAPACITY_SCALE = 1000
_FIT_ITERATIONS = 300


class BlockFeatures(NamedTuple):
    """Feature vector for a block. Also used to hold the classifier's weights."""

    bias: float
    length: float
    link_share: float
    ends_sentence: float
    is_headline: float
    reads_like_notice: float
    is_box_among_paragraphs: float
    in_article: float
    in_marked_region: float
    outside_marked_article: float
    in_furniture: float


# Per-feature log-odds weights based on HTML conventions. Use ``fit_weights`` to tune them on labelled data.
DEFAULT_WEIGHTS = BlockFeatures(
    bias=-4.0,
    length=0.5,
    link_share=-4.0,
    ends_sentence=0.5,
    is_headline=3.5,
    reads_like_notice=-1.5,
    is_box_among_paragraphs=-5.5,
    in_article=5.0,
    in_marked_region=0.5,
    outside_marked_article=-2.5,
    in_furniture=-14.0,
)


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = DEFAULT_WEIGHTS
) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``text`` contains the content blocks in document order, one per line, with character references decoded and
    whitespace collapsed. It is empty if the page is null, empty or has no content. ``n_chars`` is its length in
    code points. IDs and URLs may be null or duplicated.
    """
    text = map_texts(
        partial(main_text, weights=weights), "string", sanitize_text("html")
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def fit_weights(
    labelled_df: DataFrame,
    max_pages: int = 2000,
    prior: BlockFeatures = DEFAULT_WEIGHTS,
) -> BlockFeatures:
    """Fit the classifier on up to ``max_pages`` rows of ``html`` and ground-truth ``text`` (one block per line).

    Weights are L2-regularized towards ``prior``, so features absent from the sample keep their prior weights.
    """
    sample = labelled_df.select(
        sanitize_text("html").alias("html"), sanitize_text()
    ).orderBy(xxhash64("html"))
    feature_rows, labels = [], []
    for html, text in sample.limit(max_pages).collect():
        (elements, blocks), content_lines = parse_page(html), set(text.split("\n"))
        feature_rows += extract_block_features(elements, blocks)
        labels += [block.text in content_lines for block in blocks]
    features = np.array(feature_rows, float).reshape(-1, len(prior))
    weights = np.array(prior)
    # Using a global upper bound on the Hessian guarantees that each step reduces the loss.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    for _ in range(_FIT_ITERATIONS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights -= inv_hessian_bound @ (features.T @ errors + weights - prior)
    return BlockFeatures(*weights.tolist())


def main_text(html: str, weights: BlockFeatures = DEFAULT_WEIGHTS) -> str:
    elements, blocks = parse_page(html)
    logits = (
        sum(map(operator.mul, weights, features))
        for features in extract_block_features(elements, blocks)
    )
    edges = (
        (u, v, round(cost * _CAPACITY_SCALE))
        for u, v, cost in _smoothness_edges(blocks)
    )
    is_content = solve_min_cut(
        [round(logit * _CAPACITY_SCALE) for logit in logits], edges
    )
    return "\n".join(
        block.text for block, keep in zip(blocks, is_content, strict=True) if keep
    )


def extract_block_features(
    elements: list[Element], blocks: list[Block]
) -> Iterator[BlockFeatures]:
    boilerplate, marked_content = _classify_regions(elements, blocks)
    article = _find_article(blocks, boilerplate, marked_content)
    article_elements = {article}
    for element in elements[1:]:
        if element.parent in article_elements:
            article_elements.add(element)
    chars_by_tag: Counter[str] = Counter()
    for block in blocks:
        if block.element in article_elements and block.element not in boilerplate:
            chars_by_tag[block.element.tag] += _count_non_link_chars(block)
    for block in blocks:
        text, element = block.text, block.element
        yield BlockFeatures(
            bias=1.0,
            length=math.log2(1 + min(len(text), 1500) / 6),
            link_share=block.link_share * (0.5 if element.tag == "h1" else 1.0),
            ends_sentence=text[-1] in ".!?。",
            is_headline=element.tag == "h1",
            reads_like_notice=len(text) <= _MAX_NOTICE_CHARS
            and _NOTICE_RE.search(text.lower()) is not None,
            is_box_among_paragraphs=element.tag == "div"
            and chars_by_tag["p"] > 2 * chars_by_tag["div"],
            in_article=element in article_elements,
            in_marked_region=element in marked_content,
            outside_marked_article=article in marked_content
            and element not in article_elements
            and element.tag != "h1",
            in_furniture=element in boilerplate,
        )


def _matches_names(element: Element, names: frozenset[str]) -> bool:
    return element.tag != "body" and (
        element.tag in names or not names.isdisjoint(element.names)
    )


def _classify_regions(
    elements: list[Element], blocks: list[Block]
) -> tuple[set[Element], set[Element]]:
    """Return the elements in boilerplate regions and those in regions marked as article or main content."""
    wrappers = _find_wrappers(elements, blocks)
    boilerplate = set()
    marked_content = set()
    for element in elements:
        if (
            element.parent in marked_content
            or _matches_names(element, ARTICLE_NAMES)
            or _matches_names(element, MAIN_NAMES)
        ):
            marked_content.add(element)
        has_boilerplate_name = (
            element.tag in BOILERPLATE_TAGS
            or not BOILERPLATE_NAMES.isdisjoint(element.names)
        )
        is_page_header = element not in marked_content and (
            element.tag == "header" or bool(HEADER_NAMES & element.names)
        )
        if element.parent in boilerplate or (
            (has_boilerplate_name or is_page_header) and element not in wrappers
        ):
            boilerplate.add(element)
    return boilerplate, marked_content


def _find_wrappers(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements that wrap the whole page or its main content.

    On these elements, a class name like ``has-sidebar`` does not indicate boilerplate.
    """
    char_counts = Counter()
    block_counts = Counter()
    headline_ancestors = set()
    wrappers = set()
    for block in blocks:
        char_counts[block.element] += _count_non_link_chars(block)
        block_counts[block.element] += 1
    total_chars = char_counts.total()
    for element in reversed(elements):
        if element not in block_counts:
            continue
        if element.tag == "h1" or element in headline_ancestors:
            headline_ancestors.add(element.parent)
        wraps_page = block_counts[element] == len(blocks) or (
            element in headline_ancestors and 2 * char_counts[element] > total_chars
        )
        if (
            element in wrappers
            or element.tag in ("main", "body", "html")
            or (wraps_page and block_counts[element] > 2)
        ):
            wrappers.update((element, element.parent))
        char_counts[element.parent] += char_counts[element]
        block_counts[element.parent] += block_counts[element]
    return wrappers


def _find_article(
    blocks: list[Block], boilerplate: set[Element], marked_content: set[Element]
) -> Element | None:
    """Find the element with the most prose, then expand to an ancestor marked as an article or holding its headline."""
    candidates = [block for block in blocks if block.element not in boilerplate]
    if not candidates:
        return None
    ancestors = list(
        _self_and_ancestors(_find_densest_element(candidates, marked_content))
    )
    if articles := [
        element for element in ancestors if _matches_names(element, ARTICLE_NAMES)
    ]:
        return next(
            (element for element in articles if element.tag == "article"), articles[-1]
        )
    headlines = (block.element for block in candidates if block.element.tag == "h1")
    headline_ancestors = {
        element
        for headline in headlines
        for element in islice(_self_and_ancestors(headline), _HEADLINE_STEPS + 1)
    }
    nearest_ancestors = (
        element
        for element in ancestors[:_HEADLINE_STEPS]
        if element.tag not in ("", "html", "body")
    )
    return next(
        (element for element in nearest_ancestors if element in headline_ancestors),
        ancestors[0],
    )


def _find_densest_element(blocks: list[Block], marked_content: set[Element]) -> Element:
    """Return the element with the highest content score.

    Each block adds its full score to its container and half to that container's parent.
    """
    scores: Counter[Element] = Counter()
    block_counts = Counter(
        container
        for block in blocks
        for container in (block.element, block.element.parent)
    )
    for block in blocks:
        element = block.element
        score = _count_non_link_chars(block)
        if element.tag == "h1" and (
            element in marked_content or block_counts[element.parent] > 2
        ):
            score += _HEADLINE_CHARS
        score *= _MARKED_FACTOR if element in marked_content else 1
        is_container = (
            block_counts[element] > 1
            or _matches_names(element, ARTICLE_NAMES)
            or _matches_names(element, MAIN_NAMES)
        )
        container = element if is_container else element.parent or element
        scores[container] += score
        if container.parent:
            scores[container.parent] += score / 2
    return max(scores, key=scores.get)


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    last_sibling: dict[tuple[Element | None, str], int] = {}
    for index, block in enumerate(blocks):
        if index:
            similarity = (
                1.0 if block.element.tag == blocks[index - 1].element.tag else 0.5
            )
            yield index - 1, index, _NEIGHBOUR_COST * similarity * (
                2 / max(block.steps, 2)
            ) ** 2
        sibling_key = (block.element.parent, block.element.tag)
        if last_sibling.get(sibling_key, index) < index - 1:
            yield last_sibling[sibling_key], index, _SIBLING_COST
        last_sibling[sibling_key] = index
