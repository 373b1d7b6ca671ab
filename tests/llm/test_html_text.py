import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchframe.llm import html_text
from matchframe.llm.html_text import dense_stretches, extract_main_text
from matchframe.llm.queries import page_texts
from tests.llm.odd_rows import random_text, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_tuples

FIRST, SECOND, CHATTER = (random_text(60, seed) for seed in range(3))
STORY = [random_text(75, seed) for seed in range(3, 7)]
CLOSING = random_text(25, 7)
PARAGRAPHS = "".join(f"<p>{paragraph}</p>" for paragraph in STORY)
TEXT = " ".join(STORY)
LINKS_HTML = "<div><ul>" + '<li><a href="/x">Some other story</a>' * 12 + "</ul></div>"

# Test case name -> (synthetic HTML, expected text). Some pages are deliberately malformed.
PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only furniture": ("<nav>Home</nav><footer>Imprint</footer>", ""),
    "no markup": ("  just\n words ", "just words"),
    "references": (
        "<p>a &amp;lt; b &#x41;&#66; &eacute;&nbsp;x < y &lt;p&gt;</p>",
        "a &lt; b AB é x < y <p>",
    ),
    "overlong reference": (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};</p>", "A�"),
    "inline tags and breaks": (
        "<P>un<b>bro</b>ken<br>line<p>next",
        "unbroken line next",
    ),
    "unparsed parts": (
        '<title>T</title><script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no --><p title="a>b">yes</p>',
        "yes",
    ),
    "density alone": (
        f"<div>Site name</div>{LINKS_HTML}<div><h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</div>{LINKS_HTML}<div>(c) us</div>",
        f"Title {FIRST} Short. {SECOND}",
    ),
    "two stretches": (
        f"<div><p>{FIRST}</p></div><div><div>Buy now</div></div><div><p>{SECOND}</p></div>",
        f"{FIRST} {SECOND}",
    ),
    "a paragraph per container": (
        f"<div><div>{FIRST}</div><div>Yes.</div></div>{LINKS_HTML}",
        f"{FIRST} Yes.",
    ),
    "named furniture": (
        f'<body class="sidebar"><div id="cookie-notice">{CHATTER}</div><div class="has-sidebar"><p>{FIRST}</p></div>'
        f'<div class="comments"><div><p>{CHATTER}</div><p>{CHATTER}</div><form><p>{CHATTER}</form><p hidden>{CHATTER}',
        FIRST,
    ),
    "a short article among long furniture": (
        f"<aside>{TEXT}</aside><article>Hi.</article><footer>{CHATTER}",
        "Hi.",
    ),
    "a furniture word on the article": (
        f'<article class="post comments-open">{PARAGRAPHS}</article>{CHATTER}',
        TEXT,
    ),
    "a wrapper named after its sidebar": (
        f'<div class="content-sidebar-wrap"><article>{PARAGRAPHS}</article><div class="sidebar">{CHATTER}</div></div>',
        TEXT,
    ),
    "a wrapper that is clearly misnamed": (
        f'<div>Site name</div><div class="sidebar-right"><div>{PARAGRAPHS}</div><aside>{TEXT * 2}</aside></div>',
        TEXT,
    ),
    "a page inside one form": (
        f"<form><nav>Home</nav><div>{PARAGRAPHS}</div><footer>{CHATTER}</footer></form>",
        TEXT,
    ),
    "a teaser in the only article": (
        f"<div>{PARAGRAPHS}</div><article>Read another story here</article>",
        TEXT,
    ),
    "a short closing paragraph after an advert": (
        f'<div>{PARAGRAPHS}<div class="ad">{CHATTER}</div><p>Indeed.</p></div>{LINKS_HTML}<div><p>{CLOSING}</p></div>',
        f"{TEXT} Indeed. {CLOSING}",
    ),
    "a discussion longer than the story": (
        f'<div>{PARAGRAPHS}</div><div id="discussion">{PARAGRAPHS * 3}</div>',
        TEXT,
    ),
    "furniture inside the article": (
        f"<article><header><h1>Title</h1><p>By someone</p></header><p>{FIRST} <a href='/'>link</a></p>"
        '<div class="ad"><div>Buy</div></div><p>End.</p>'
        f'<section class="comments"><article>{CHATTER}</article></section>',
        f"Title {FIRST} link End.",
    ),
    "cut off": (f"<article><p>{FIRST}</span></div><p><a href='x", FIRST),
    "very long and deep": (
        "<article>" + "<div><b>word " * 30_000 + "<" * 30_000,
        "word " * 30_000 + "<" * 30_000,
    ),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages_df = make_df(
        spark,
        "case string, html string",
        [(name, page) for name, (page, _) in PAGES.items()] * 2,
    )
    return dict(
        collect_tuples(
            with_clashing_columns(pages_df).select("case", extract_main_text("html"))
        )
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_dense_stretches_span_from_density_rise_to_drop():
    weights = [9, 0, 0, 0, 5, 70, 0, 0, 40, 3, 0, 0, 0, 20, 20, 0, 0, 0, 90]
    assert list(dense_stretches(weights, window=3, surge=60)) == [(4, 10), (18, 19)]
    assert list(dense_stretches([0, 4, 0, 0, 0, 9], window=3, surge=60)) == [(5, 6)]
    assert list(dense_stretches([], window=3, surge=60)) == []


@given(st.lists(st.sampled_from([0, 0, 0, 5, 30, 90]), max_size=40), st.integers(1, 4))
def test_dense_stretches_match_brute_force(weights, window):
    window_sums = {
        end: sum(weights[max(end - window, 0) : end])
        for end in range(len(weights) + window)
    }
    expected_lines = set()
    for dense_window_end in (
        end
        for end, total in window_sums.items()
        if total and total >= min(60, max(window_sums.values()))
    ):
        for step in (-1, 1):
            end = dense_window_end
            while window_sums.get(end):
                expected_lines.update(
                    line
                    for line in range(max(end - window, 0), min(end, len(weights)))
                    if weights[line]
                )
                end += step
    spans = dense_stretches(weights, window, 60)
    assert {
        line for start, end in spans for line in range(start, end) if weights[line]
    } == expected_lines


@pytest.fixture(scope="module")
def articles(medium_tables) -> list[tuple]:
    """Return each page row with the text of its ``<article>`` element appended."""

    def extract_article_text(page: str) -> str:
        article = re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1])
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())

    return [
        (*row, extract_article_text(row[2]))
        for row in collect_tuples(pq.read_table(f"{medium_tables}/pages.parquet"))
    ]


def test_page_texts_match_article_elements(spark, medium_tables, articles):
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in articles]
    assert_same_rows(page_texts(spark, medium_tables), expected)


def test_extracts_most_articles_without_semantic_tags_or_class_names(articles):
    def strip_semantic_markup(page: str) -> str:
        return re.sub(
            r'<(/?)(?:article|footer|nav|div)( class="[^"]*")?>', r"<\1div>", page
        )

    exact_matches = sum(
        html_text._extract_page_text(strip_semantic_markup(page), 3, 80) == text
        for *_, page, text in articles
    )
    assert exact_matches >= 0.85 * len(articles)


def test_extraction_depends_on_dense_stretches(articles, monkeypatch):
    monkeypatch.setattr(
        html_text, "dense_stretches", lambda weights, *_: [(0, len(weights))]
    )
    assert not any(
        html_text._extract_page_text(page, 3, 80) == text for *_, page, text in articles
    )
