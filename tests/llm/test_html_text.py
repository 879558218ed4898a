"""Main text of pages with other parts inside the article, and of pages that leave out end tags."""

from __future__ import annotations

import pytest

from shoplake.llm.html_text import extract_main_text, extract_pages

ASIDE = "<aside><h3>More</h3><p>One</p><p>Two</p><p>Three</p></aside>"


# Made-up pages.
@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article><p>First part</p>{ASIDE}<p>Second</p></article>", "First part\nSecond"),
        (f"<div class='post-content'><p>First part</p>{ASIDE}<p>Second</p></div><div class='comments'><p>x<p>y<p>z</div><p>Imprint", "First part\nSecond"),
        ("<div class='post-content'><p>First part</p><ul>" + "<li><a href='/'>Item</a></li>" * 5 + "</ul><p>Second</p></div>", "First part\n" + "Item\n" * 5 + "Second"),
        ("<article><p>First part</p><section class='related-work'><p>Others wrote</p></section><section class='related-posts'><p>Read on</p></section></article>", "First part\nOthers wrote"),
        ("<main><h1>Title</h1><article><p>The text</p></article></main>", "Title\nThe text"),
        ("<main><article><p>Part one</p></article><article><p>Part two</p></article></main>", "Part one\nPart two"),
        ("<article><p>The text</p><article class='comment'><p>A longer reply to it</p></article></article>", "The text"),
    ],
)
def test_parts_inside_an_article_do_not_divide_it(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize("tag", ["nav", "aside", "footer"])
def test_lists_without_end_tags_end_with_their_section(tag):
    items = "<li><a href='/'>Item</a>" * 200
    assert extract_main_text(f"<{tag}><ul>{items}</ul></{tag}><p>The text") == "The text"
    assert extract_main_text(f"<{tag}>{'<b>' * 200}</{tag}><p>The text") == "The text"


def test_the_next_paragraph_ends_one_that_is_left_out():
    assert extract_main_text("<article><p class='share'>Share this<p>The text<div>goes on</div></article>") == "The text\ngoes on"
    assert extract_main_text("<table><tr><td class='menu'>Menu<td><p>The text<tr><td>goes on</table>") == "The text\ngoes on"


def test_every_page_gives_a_row(spark):
    rows = [(1, "a", "<article><p>Caf\u00e9 &amp; bar</article>"), (1, "a", "<article><p>Caf\u00e9 &amp; bar</article>"), (2, None, None), (3, "c", "<nav>x</nav>")]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_pages(pages).collect()), key=repr) == sorted([(1, "a", "Caf\u00e9 & bar", 10)] * 2 + [(2, None, "", 0), (3, "c", "", 0)], key=repr)
    assert extract_pages(pages.limit(0)).count() == 0
