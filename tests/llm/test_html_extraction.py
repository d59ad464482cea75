"""Tests for main text extraction from synthetic HTML pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import text, add_conflicting_columns
from tests.support import collect_sorted_rows
from wardline.llm.html_extraction import extract_main_text, main_text

FIRST = text(1, 60)
SECOND = text(2, 80)
OTHER = text(3, 300)
ARTICLE_BODY_HTML = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
EXPECTED_ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINK_LIST_HTML = "<ul>" + "<li><a href='/'>Some other page</a>" * 8 + "</ul>"
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <li> <svg> <nav> <article> x < &".split()
)


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Site</title><header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav>"
        f"<div class='cookie-notice'>{OTHER}</div><article><h1>Title</h1>{ARTICLE_BODY_HTML}"
        f"<form>Sign up</form><div class='ad'>Buy</div></article><aside>{OTHER}</aside>"
        f"<section id='readerComments'><article><p>{OTHER}</article></section><footer>Us</footer>",
        f"<div>{LINK_LIST_HTML}</div><div><h1>Title</h1><div>{ARTICLE_BODY_HTML}</div></div><div>{LINK_LIST_HTML}Terms</div>",
        f"<article><header><h1>Title</h1></header><div>{ARTICLE_BODY_HTML}</div>{LINK_LIST_HTML}</article><p>Buy",
        f"<form><div class='has-sidebar'><main><h1>Title</h1>{ARTICLE_BODY_HTML}</main></div></form>",
        f"<table><tr><td>{LINK_LIST_HTML}<td><h1>Title</h2>{ARTICLE_BODY_HTML}</table>",
        f"<h1>Title</h1>{ARTICLE_BODY_HTML}",
    ],
    ids=["named", "unnamed", "nested", "wrapped", "table", "bare"],
)
def test_extracts_only_article_text(page):
    assert main_text(page) == EXPECTED_ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<form>{LINK_LIST_HTML}<div><h1>Title</h1>{ARTICLE_BODY_HTML}</div></form>",
        f"<div class='sidebar-left'><div><h1>Title</h1>{ARTICLE_BODY_HTML}</div><nav>{LINK_LIST_HTML}</nav></div>",
        f"<div class='layout has-sidebar'><div><h2>Title</h2>{ARTICLE_BODY_HTML}</div>"
        f"<div class='sidebar'><p>{OTHER}</div></div>",
        f"<div id='nav-push'><article><header><h1>Title</h1></header>{ARTICLE_BODY_HTML}</article></div>",
        f"<form><div role='main'><h2>Title</h2>{ARTICLE_BODY_HTML}</div></form>",
    ],
    ids=["form", "layout", "qualifier", "article", "role"],
)
def test_keeps_article_inside_boilerplate_like_wrapper(page):
    assert main_text(page) == EXPECTED_ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<div><div class='entry-header'><h1>Title</h1></div><div>{ARTICLE_BODY_HTML}</div></div>",
        f"<main><header><h1>Title</h1></header><div>{ARTICLE_BODY_HTML}</div></main>",
    ],
    ids=["named", "main"],
)
def test_keeps_article_header_and_drops_page_header(page):
    assert (
        main_text(f"<header><h1>Site</h1></header>{LINK_LIST_HTML}{page}")
        == EXPECTED_ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1>Title</h1>{ARTICLE_BODY_HTML}<div><article><p>{OTHER}</article></div></article>",
        f"{LINK_LIST_HTML * 3}<article><h1>Title</h1>{ARTICLE_BODY_HTML}</article><div><p>{OTHER}<p>{OTHER}</div>",
        f"<aside><article><h1>Teaser</h1><p>{OTHER}</aside><article><h1>Title</h1>{ARTICLE_BODY_HTML}",
    ],
    ids=["within", "after", "teaser"],
)
def test_drops_unlabeled_comments_and_teasers_longer_than_article(page):
    assert main_text(page) == EXPECTED_ARTICLE_TEXT


def test_keeps_lists_and_blockquotes_adjacent_to_main_content():
    siblings_html = "<ul><li>One<li>Two</ul><blockquote>Said</blockquote><ul><li><a href='/'>Next</a></ul>"
    page = f"{LINK_LIST_HTML}<div><h1>Title</h1><div>{ARTICLE_BODY_HTML}</div>{siblings_html}</div><div>Terms</div>"
    assert main_text(page) == f"{EXPECTED_ARTICLE_TEXT}\nOne\nTwo\nSaid"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            "<div class='masthead'><h1>Site</h1><p>News</div><form>Sign up</form>"
        )
        == ""
    )


def test_split_article_is_extracted_in_document_order():
    page = f"<div><p>{FIRST}<p>{FIRST}</div><div>{LINK_LIST_HTML}</div><div><p>{SECOND}<p>{SECOND}</div>"
    assert main_text(page).split("\n") == [FIRST, FIRST, SECOND, SECOND]


def test_blocks_are_decoded_joined_and_trimmed():
    page = (
        "<article><p> A&amp;B \n&#233;&nbsp;un<b>bro</b>ken<br>line<script>x='</p>'</script>"
        " goes on<!-- no --><p><b>Open<p hidden>no"
        "<p><a href='/'>All link</a></p>loose<![odd]></article>"
    )
    assert main_text(page) == "A&B é unbroken line goes on\nOpen\nAll link\nloose"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    actual = main_text("".join(fragments))
    assert not actual or all(
        block and block == block.strip() for block in actual.split("\n")
    )


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 5_000 + FIRST
    long_page = f"<article>{ARTICLE_BODY_HTML * 3_000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINK_LIST_HTML}</nav>"),
        (4, nested_page),
        (4, nested_page),
        (None, long_page),
    ]
    pages = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    long_text = "\n".join([FIRST, "Short.", SECOND] * 3_000)
    actual = collect_sorted_rows(extract_main_text(pages), "page_id", "text")
    assert actual == [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, FIRST),
        (4, FIRST),
        (None, long_text),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
