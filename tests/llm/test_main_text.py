"""Tests for main text extraction from synthetic HTML pages with varied layouts."""

from __future__ import annotations

import html
import re

import pytest

from tallyvolt.llm import queries
from tallyvolt.llm.main_text import extract_main_text, main_text
from tests.compare import assert_rows
from tests.llm import corpus

BLOCKS = ["A title", *(corpus.generate_text(n, 40) for n in range(3)), "Short."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
ARTICLE_BODY_HTML = ARTICLE_HTML.partition("</h1>")[2]
LINKS = "<ul>" + "<li><a href='/'>Some section</a>" * 8 + "</ul>"
BOILERPLATE_HTML = "".join(
    f"<p>{corpus.generate_text(-n, 60)}</p>" for n in range(1, 9)
)
ASIDE = corpus.generate_text("aside", 18)
LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE_HTML}</aside><footer>{ASIDE}</footer>",
    "comments inside": f"<main><article>{ARTICLE_HTML}<div class='ad'>{ASIDE}</div>"
    f"<section id='userComments'>{BOILERPLATE_HTML}</section><form>Name</form></article></main>",
    "own header": f"<article><header><h1>{BLOCKS[0]}</h1></header><div class='body'>"
    f"{ARTICLE_HTML.partition('</h1>')[2]}</div><footer>Tags</footer></article><div>{ASIDE}</div>",
    "unnamed boxes": f"<div class='a1'>{LINKS}</div><div class='b'>{ARTICLE_HTML}</div>"
    f"<div class='c'><p>{ASIDE}</p></div><div class='d'>We use cookies.</div>",
    "named boxes": f"<div class='cookie-notice'>{ASIDE}</div><div class='post'>{ARTICLE_HTML}</div>"
    f"<div class='comment-list'>{BOILERPLATE_HTML}</div>",
    "title outside": f"<div class='top'><h1>Site</h1></div><div class='post'><h1>{BLOCKS[0]}</h1>"
    f"<div class='text'>{ARTICLE_HTML.partition('</h1>')[2]}</div></div>",
    "table": f"<table><tr><td class='l'>{LINKS}<td class='m'>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "framed": f"<form><div class='menu'>{LINKS}</div><div class='text'>{ARTICLE_HTML}</div></form>",
    "framed article": f"<div class='has-sidebar'><article>{ARTICLE_HTML}</article></div><p>Imprint</p>",
    "unclosed": f"<nav>{LINKS}</nav><div>{ARTICLE_HTML.replace('</p>', '')}<p hidden>{ASIDE}",
    "in a category": f"<article class='post category-social-media tag-cookies'>{ARTICLE_HTML}</article>",
    "comments open": f"<div class='post comments-open'>{ARTICLE_HTML}</div><div>Copyright 2020</div>",
    "with sidebar": f"<div>Welcome</div><div class='content with-sidebar'>{ARTICLE_HTML}</div>",
    "related work": f"<main><h1>{BLOCKS[0]}</h1><section id='related-work'>{ARTICLE_BODY_HTML}</section></main>",
    "post header": f"<div class='post-header'><h2>{BLOCKS[0]}</h2></div><div>{ARTICLE_BODY_HTML}</div>",
    "inline adverts": "<article><ins class='ad'>Buy</ins><cookie-banner>Agree.</cookie-banner>"
    + ARTICLE_HTML.replace("Short.", "Sho<span class='advert'>Buy now!</span>rt."),
    "misnamed": f"<nav>{LINKS}</nav><div class='sidebar'>{ARTICLE_HTML}</div><footer>{ASIDE}</footer>",
    "many comments": f"<div>{ARTICLE_HTML}</div><div id='comments'>{f'<article>{BOILERPLATE_HTML}</article>' * 99}",
    "bare": f"<title>Site</title><script>'<p>no</p>'</script>{ARTICLE_HTML}<!-- <p>no</p> -->",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout].encode()).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b\n <b>c</b>d &#233;&lt;<br>e</p>", "a&b cd é<\ne"),
        (f"<div class='ad'>{ASIDE}</div><article><p>Hi</article><footer>{ASIDE}", "Hi"),
        (
            f"<nav>{LINKS}</nav><div class='ad'>{ASIDE}</div><footer>{ASIDE}</footer>",
            "",
        ),
        (
            f"<article><p>{ASIDE}<ul><li>x<li>y</ul><table><td>1<td>2",
            f"{ASIDE}\nx\ny\n1\n2",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<![odd]></b></p>just text <", "just text <"),
        (
            "<h2 id='cookies'>A</h2><pre>x <span class='comment'># y</span></pre>",
            "A\nx # y",
        ),
    ],
    ids=["inline", "short", "no article", "lists", "deep", "broken", "source code"],
)
def test_handles_edge_case_pages(page, text):
    assert main_text(page.encode()) == text


def extract_article_text(page):
    inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
    blocks = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", inner_html))
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_ratio_scoring_finds_article_without_semantic_markup(
    medium_tables, monkeypatch
):
    def strip_semantics(page):
        for index, tag in enumerate(("nav", "article", "footer", 'div class="ad"')):
            page = page.replace(f"<{tag}>", f"<div class='c{index}'>")
            page = page.replace(f"</{tag}>", "</div>")
        return page.encode()

    def compute_accuracy():
        pages = [row[2] for row in corpus.read_rows(medium_tables, "pages")]
        return sum(
            main_text(strip_semantics(page)) == extract_article_text(page)
            for page in pages
        ) / len(pages)

    assert compute_accuracy() == 1
    monkeypatch.setattr("tallyvolt.llm.main_text._HEADLINE_SCORE", 0)
    assert compute_accuracy() > 0.7
    monkeypatch.setattr("tallyvolt.llm.main_text._Total.score", lambda *args: 100.0)
    assert compute_accuracy() == 0


def test_extracts_article_element_from_sample_pages(spark, small_tables):
    rows = corpus.read_rows(small_tables, "pages")
    expected = [
        (*row[:2], extract_article_text(row[2]), len(extract_article_text(row[2])))
        for row in rows
    ]
    assert_rows(queries.page_texts(spark, small_tables), expected)


def test_returns_one_row_per_input_page(spark, empty_corpus):
    pages = corpus.make_pages_df(spark, corpus.EDGE_CASE_PAGES)
    rows = extract_main_text(pages.withColumn("text", pages.page_id)).collect()
    assert len(rows) == len(corpus.EDGE_CASE_PAGES) and all(
        bool(row.text) == bool(row.html) for row in rows
    )
    assert max(row.text.count("long page.") for row in rows) == 40_000
    assert queries.page_texts(spark, empty_corpus).isEmpty()
