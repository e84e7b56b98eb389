"""Marks on the elements around an article and in it, on pages made up for the tests."""

import re

import numpy as np
import pytest

from routecast.llm import page_text
from routecast.llm.page_text import extract_pages, main_text

ARTICLE = "<article><h1>Title</h1><p>The first line of a text.</p></article>"
TEXT = "Title The first line of a text."


@pytest.mark.parametrize("around", ['div class="content has-sidebar"', 'div class="sidebar"', 'div id="widget"', "form"])
def test_marks_around_the_article_do_not_hide_it(around):
    assert main_text(f"<body><nav>Menu</nav><{around}>{ARTICLE}</{around.split()[0]}></body>") == TEXT
    assert main_text(f"<{around}><div class=menu><main>{ARTICLE}</main></div></{around.split()[0]}>") == TEXT


@pytest.mark.parametrize("name", ["entry-header", "header", "post_header"])
def test_an_article_keeps_its_header(name):
    assert main_text(ARTICLE.replace("<h1>Title</h1>", f'<div class="{name}"><h1>Title</h1></div>')) == TEXT


@pytest.mark.parametrize("name", ["comments", "comment-list", "comments-area", "related-posts"])
def test_articles_beside_the_article_stay_out(name):
    assert main_text(f'{ARTICLE}<div class="{name}"><article>I disagree with all of this.</article></div>') == TEXT
    assert main_text(f'<form>{ARTICLE}<div class="{name}"><article>I disagree with all of this.</article></div></form>') == TEXT


@pytest.mark.parametrize("part", ['<h2 id="search">Search</h2>', '<p class="related">Related work</p>',
                                  '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>'])
def test_headings_paragraphs_and_code_of_an_article_stay_whatever_their_names(part):
    words = " ".join(re.sub("<[^>]+>", "", part).split())
    assert main_text(ARTICLE.replace("</article>", part + "</article>")) == f"{TEXT} {words}"


def test_density_finds_the_article_where_no_element_names_it(monkeypatch):
    menu = "".join(f"<li><a href=/{i}><b>Topic {i}</b></a></li>" for i in range(200))
    text = "A paragraph of an article without an element of its own, long enough to be one. " * 3
    page = f"<body><div><ul>{menu}</ul></div><div><h1>Title</h1><p>{text}</p><p>{text}</p></div></body>"
    assert main_text(page) == " ".join(f"Title {text} {text}".split())
    monkeypatch.setattr(page_text, "high_cluster", lambda ratios: np.ones(len(ratios), bool))
    assert "Topic 1" in main_text(page)


def test_an_article_in_sections_is_found_whole():
    text = "A paragraph of a section, long enough to be dense in the page. " * 3
    page = f"<div><a href=/>Home</a></div><div>{''.join(f'<section><p>{i} {text}</p></section>' for i in range(3))}</div>"
    assert main_text(page) == " ".join(" ".join(f"{i} {text}" for i in range(3)).split())


def test_pages_without_rows_text_or_ids(spark):
    schema = "page_id long, url string, html string, text string"
    assert extract_pages(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, None, "x"), (1, "u", "", None), (1, "u", ARTICLE, None), (1, "u", ARTICLE, None)]
    found = sorted((row["text"], row["n_chars"]) for row in extract_pages(spark.createDataFrame(rows, schema)).collect())
    assert found == [("", 0), ("", 0), (TEXT, len(TEXT)), (TEXT, len(TEXT))]
