"""Test the min-cut solver against brute force, and main text extraction across page layouts."""

from __future__ import annotations

import html
import re
from itertools import product
from random import Random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_df, values
from zonepulse.llm import queries
from zonepulse.llm.html_extraction import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_weights,
    main_text,
)
from zonepulse.llm.min_cut import solve_min_cut

TITLE = "Tides return to the old harbour"
FIRST_PARAGRAPH = "The harbour was dredged last spring, and the first boats came back within a week of the works being done."
SECOND_PARAGRAPH = "Fishers say that the channel is deeper than it has been for forty years, though few expect it to stay so."
COMMENT_TEXT = (
    "I have lived here all my life and I never thought that I would see the day, so well done to everybody. "
    * 3
)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>'
    for word in ("Home", "News", "Sport", "Contact us")
)
BODY = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>The Courier</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f'<section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main><aside><p>{COMMENT_TEXT}</aside>'
    "<footer>&copy; The Courier</footer>",
    "named": f'<div class="page has-sidebar"><div class="cookieNotice">We use cookies.</div><div id="content">{BODY}'
    f'</div><div class="sidebar"><p>{FIRST_PARAGRAPH}</p></div></div><div class="comment-list"><p>Nice.</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>Buy one, get one free.</div><div>{BODY}</div>"
    f"<div><ul>{LINKS}</ul></div><div>© The Courier. All rights reserved.</div>",
    "unnamed comments": f"<div><div>{BODY}</div><div><h3>2 replies</h3>"
    + f'<div><div><a href="/u">reader</a> said</div><div>{COMMENT_TEXT}</div></div>'
    * 2,
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>Advertisement<tr><td>Privacy policy</table>",
    "one form": f"<body><form><ul>{LINKS}</ul><div>{BODY}</div><input><button>Send</button></form></body>",
    "furniture inside": f"<article><header><h1>{TITLE}</h1></header><div><p>{FIRST_PARAGRAPH}<p>Yes.</div>"
    f'<div class="ad-slot">{COMMENT_TEXT}</div><ul>{LINKS}</ul><form><p>Your name, please.</form><div><p>{SECOND_PARAGRAPH}</div>'
    f'<p hidden>{COMMENT_TEXT}<div style="display: none">{COMMENT_TEXT}</div><footer>Filed under boats</footer></article>',
    "flat": f"<body><div>Free delivery today.</div><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<div>Buy one, get one free.</div>"
    f"<p>Yes.<p>{SECOND_PARAGRAPH}<div>© The Courier</div></body>",
    "teasers": f'<article><h2><a href="/1">Other news</a></h2><p>In short.</p></article><article>{BODY}</article>',
    "split body": f"<div><ul>{LINKS}</ul></div><div><div><h1>{TITLE}</h1></div><div><p>{FIRST_PARAGRAPH}<p>Yes.</div>"
    f"<div><p>{SECOND_PARAGRAPH}</div></div><div>Terms of use</div>",
    "line breaks": f"<div><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>Yes.<br> <br>{SECOND_PARAGRAPH}</div>"
    "<div>Open on Sundays.</div>",
}


def test_min_cut_finds_lowest_cost_labelling():
    rng = Random(4)
    for _ in range(400):
        node_scores = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 5))
            for _ in range(rng.randrange(14))
        ]
        costs = {
            labels: sum(
                abs(score)
                for score, label in zip(node_scores, labels, strict=True)
                if label != (score > 0)
            )
            + sum(weight for a, b, weight in edges if labels[a] != labels[b])
            for labels in product((False, True), repeat=7)
        }
        assert tuple(solve_min_cut(node_scores, edges)) == min(
            costs, key=lambda labels: (costs[labels], sum(labels))
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    page = f'<html><head><title>{TITLE}</title><style>p{{}}</style><script>a="<p>x</p>"</script>{LAYOUTS[layout]}'
    assert main_text(page).split("\n") == [
        TITLE,
        FIRST_PARAGRAPH,
        "Yes.",
        SECOND_PARAGRAPH,
    ]


def test_keeps_ambiguous_block_between_content_blocks():
    link = '<p><a href="/report">Report</a></p>'
    assert main_text(f"<article>{link}</article>") == ""
    assert (
        main_text(
            f"<article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></article>"
        )
        == f"{FIRST_PARAGRAPH}\nReport\n{SECOND_PARAGRAPH}"
    )


def test_fit_weights_learns_from_labelled_pages(spark):
    def make_labelled_page(number: int) -> tuple[str, str]:
        return (
            f"<article><h1>Issue {number}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article>",
            f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        )

    train_df = make_df(
        spark,
        [*map(make_labelled_page, range(200)), (None, None)],
        "html string, text string",
    )
    holdout_page, expected_text = make_labelled_page(999)
    assert (
        main_text(holdout_page, fit_weights(train_df))
        == expected_text
        != main_text(holdout_page)
    )
    assert fit_weights(train_df.limit(0)) == DEFAULT_WEIGHTS


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b&#x41;&lt;i&gt;&amp;lt;\n\t<b>wo</b>rd<br>next<!-- note --> 😀&nbsp;</p><li>x<li>y"
    assert main_text(page) == "a&bA<i>&lt; word next 😀\nx\ny"


def test_malformed_html_does_not_raise():
    rng = Random(6)
    # This markup is intentionally malformed.
    fragments = (
        "<p> </p> <li> </ul> <td> <tr> <a href> </a> <svg> <br/> <h1> <div/>".split()
    )
    fragments += "<![x[ <!-- --> < > &# &amp x </> <?".split()
    for _ in range(2000):
        main_text("".join(rng.choices(fragments, k=15)))
    assert (
        main_text("<div>" * 20_000 + f"{FIRST_PARAGRAPH}&#{'9' * 5000};")
        == f"{FIRST_PARAGRAPH}�"
    )


def test_query_extracts_article_from_each_page(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = values(spark.read.parquet(f"{medium_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert values(queries.page_texts(spark, medium_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, "😀 alone."),
        (1, "u", None),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
    ]
    rows += [(4, "u", f"<p>{FIRST_PARAGRAPH}" * 20_000)]
    pages = with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )
    assert values(
        extract_main_text(pages.withColumnRenamed("key", "text")), "page_id", "n_chars"
    ) == [
        *[(None, 8), (1, 0), (2, 0), (2, 0), (3, 0)],
        (4, 20_000 * (len(FIRST_PARAGRAPH) + 1) - 1),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
