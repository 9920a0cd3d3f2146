"""Tests for main text extraction, using synthetic web pages."""

import html
import re
import time

import pytest

from spokehouse.llm.jobs import page_texts
from spokehouse.llm.main_text import extract_main_text, main_text
from tests.support import to_multiset, create_df, read_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning, the lower docks were closed to all riders."
SECOND_PARAGRAPH = "Crews moved the bikes uphill, counted them twice, and reopened the station by noon."
BOILERPLATE_TEXT = (
    "Something else entirely, with commas, more commas, and still more, " * 6
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = (
    "<ul>" + '<li><a href="/x">Another page, with a long title</a></li>' * 12 + "</ul>"
)


def blocks(page):
    return main_text(page).split("\n\n")


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{BOILERPLATE_TEXT}</nav>",
        f"<header><p>{BOILERPLATE_TEXT}</p></header>",
        f"<footer><p>{BOILERPLATE_TEXT}</p></footer>",
        f"<aside><p>{BOILERPLATE_TEXT}</p></aside>",
        f"<form><p>{BOILERPLATE_TEXT}</p><input><button>Send</button></form>",
        f'<div class="cookie-notice"><p>{BOILERPLATE_TEXT}</p></div>',
        f'<div id="leftSidebar"><p>{BOILERPLATE_TEXT}</p></div>',
        f'<div class="ad">{BOILERPLATE_TEXT}</div>',
        f'<div role="complementary"><p>{BOILERPLATE_TEXT}</p></div>',
        f'<section id="comments"><article><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT}</p></article></section>',
        f"<div><h3><b>2</b> Comments</h3><div><p>{BOILERPLATE_TEXT}</div><hr><div><p>{BOILERPLATE_TEXT}</div></div>",
        f"<h2>Kommentare (1)</h2><article><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT}</p></article>",
        f'<section id="related-posts"><h2>Related posts</h2><p>{BOILERPLATE_TEXT}</p></section>',
        f'<div style="display: none"><p>{BOILERPLATE_TEXT}</p></div>',
        f'<script>var text = "</p><p>{BOILERPLATE_TEXT}";</script><style>p {{}}</style><!-- {BOILERPLATE_TEXT} -->',
        f"<div>{LINKS_HTML}</div>",
    ],
)
@pytest.mark.parametrize(
    "container", ["article", "main", "div", 'div class="post-body"']
)
def test_removes_boilerplate_around_and_inside_article(furniture, container):
    tag = container.split()[0]
    inner_html = (
        f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p>"
    )
    page = f"<title>Site</title>{furniture}<{container}>{inner_html}</{tag}>{furniture}"
    assert blocks(page) == ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_selects_unlabeled_container_by_content_score():
    teaser = f'<p><a href="/more">{BOILERPLATE_TEXT}</a> More.</p>'
    parts = ("<p>Welcome back</p>", ARTICLE_HTML * 3, teaser * 4, "©")
    page = "".join(f"<div>{part}</div>" for part in parts)
    assert blocks(page) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3
    table_html = f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>"
    assert blocks(table_html) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_keeps_siblings_that_continue_the_article():
    parts = f'<div class="part">{ARTICLE_HTML * 4}</div>{LINKS_HTML}<div class="part"><p>The end.</p></div>'
    page = f"<div><h2>Flood</h2>{parts}<div><p>Print this</p></div></div><div>Imprint</div>"
    assert blocks(page) == [
        "Flood",
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 4,
        "The end.",
    ]


def test_preserves_all_article_blocks_in_document_order():
    page = f"""<article><header><h1>A &amp; B&#33;</h1></header>Loose <i>te</i>xt
        <section><h2>Part</h2>{ARTICLE_HTML * 5}
        <ul><li>one<li>two <a href="/">linked</a> words</ul></section>
        <blockquote>Ok.</blockquote><pre>a\n\t b</pre><table><tr><td>1<td>2</table>
        <p><b>open<br>line<p>&lt;p&gt; stays</span></article>"""
    assert blocks(page) == [
        *(
            "A & B!",
            "Loose text",
            "Part",
            *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5,
            "one",
            "two linked words",
        ),
        *("Ok.", "a b", "1", "2", "open line", "<p> stays"),
    ]


@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="page has-sidebar"', 'div id="nav-wrap"']
)
def test_full_page_wrapper_is_not_boilerplate(wrapper):
    page = f"<{wrapper}><nav>Home</nav><div><h1>Flood</h1>{ARTICLE_HTML}</div>"
    assert blocks(page) == ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    "wrapper",
    [
        '<form id="all"><div id="content">',
        '<div class="layout-sidebar"><div class="sidebar">Weather</div><div class="story">',
        '<article class="post share-enabled">',
    ],
)
def test_extracts_wrapped_article_without_headline(wrapper):
    assert blocks(f"<header><h1>Site</h1></header>{wrapper}{ARTICLE_HTML}") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize("name", ["sidebar", "comments-wrapper"])
def test_long_boilerplate_is_not_treated_as_wrapper(name):
    page = f'<div>{ARTICLE_HTML}</div><div class="{name}"><div class="text">{BOILERPLATE_TEXT * 3}</div></div>'
    assert blocks(page) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_keeps_article_sections_with_boilerplate_keywords():
    page = f"""<article><h2 id="social-effects">Social effects</h2>{ARTICLE_HTML}<h2>Comments</h2>{ARTICLE_HTML}
        <section id="related-work"><h2>Related work</h2>{ARTICLE_HTML}</section></article>"""
    titles = ["Social effects", "Comments", "Related work"]
    assert blocks(page) == [
        block
        for title in titles
        for block in (title, FIRST_PARAGRAPH, SECOND_PARAGRAPH)
    ]


@pytest.mark.parametrize("tag", ["li", "a"])
def test_deeply_nested_implied_end_tags_take_linear_time(tag):
    start_time = time.process_time()
    page = f"{ARTICLE_HTML}<{tag}><ul>" + "<b>" * 30_000 + f"<{tag}></{tag}>" * 30_000
    assert blocks(page) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]
    assert time.process_time() - start_time < 5


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert blocks("<div>" * 20_000 + ARTICLE_HTML) == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]
    assert (
        blocks("<article>" + f"<p><b>{FIRST_PARAGRAPH}" * 20_000)
        == [FIRST_PARAGRAPH] * 20_000
    )


@pytest.mark.parametrize(
    "junk", ["<![odd", "<!--", '<a href="', "<a b", "<script>", "</p"]
)
def test_ignores_truncated_markup(junk):
    assert blocks(f"<article>{ARTICLE_HTML}{junk * 50_000}") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_handles_unusual_attributes_and_invalid_character_references():
    page = f"<P TITLE='a > b' x=/y/>&#{'9' * 5000};&nosuch; 1 < 2"
    assert main_text(page) == "\ufffd&nosuch; 1 < 2"


def test_pages_without_an_article_return_empty_string(spark):
    expected_texts = {
        None: "",
        "": "",
        "<": "<",
        "<p": "",
        f"<nav>x</nav>{LINKS_HTML}": "",
    }
    expected_texts["just text"] = "just text"
    pages_df = create_df(
        spark, "html string, text int", [(page, 1) for page in expected_texts] * 2
    )
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(
        [*expected_texts.items()] * 2
    )


def test_job_extracts_all_articles(spark, medium_data):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        texts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, texts))

    pages = [
        (*row.values(), extract_article(row["html"]))
        for row in read_rows(medium_data, "pages")
    ]
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in pages]
    assert to_multiset(page_texts(spark, medium_data)) == to_multiset(expected)
