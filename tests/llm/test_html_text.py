"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import sort_nulls_last, table
from tillframe.llm import queries
from tillframe.llm.html_text import composite_density, extract_main_text, main_text

ONE, TWO, THREE = (
    f"Paragraph {n} tells a story at some length, " * 4 + "and ends." for n in (1, 2, 3)
)
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
EXPECTED = f"Title\n{ONE}\n{TWO}\n{THREE}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>A reader goes on and on about something else entirely, far longer than the story does.</p>"
    * 20
)
HTML_FRAGMENTS = "<p> </p> <a> </a> <div> </div> <td> <tr> </body> <svg> <![ <!-- &# < x <br/>".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article><header><h1>Title</h1></header>{ARTICLE_HTML}"
    f"<aside>See also</aside></article><footer>Imprint</footer>",
    "bare divs": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>All rights kept</div>",
    "headline apart": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div>{ARTICLE_HTML}</div></div><div>Buy now!</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Imprint</table>",
    "comments": f'<div><h1>Title</h1>{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML}</div>',
    "comment articles": f"<article><h1>Title</h1>{ARTICLE_HTML}</article><section><article>{COMMENTS_HTML}</article></section>",
    "unnamed comments": f"<main><article><h1>Title</h1>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div></main>",
    "split": f"<div>{NAV_LINKS_HTML}</div><div><div><h1>Title</h1><p>{ONE}</div><div>{NAV_LINKS_HTML}</div><div><p>{TWO}<p>{THREE}</div>",
    "sections": f"<article><h1>Title</h1><section><p>{ONE}</section><section><p>{TWO}<p>{THREE}</section></article>",
    "wrapped": f'<form><div class="has-sidebar"><div><h1>Title</h1>{ARTICLE_HTML}</div><div class="sidebar">Hi</div></div>',
    "named like furniture": f'<article class="has-comments"><h1>Title</h1>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>',
    "headers": f'<div id="header"><h1>Site</h1></div><div class="post-header"><h1>Title</h1></div><div>{ARTICLE_HTML}</div>',
    "inserts": f'<article><h1>Title</h1><p>{ONE}<div class="ad-slot">Buy</div><p>{TWO}<script>a="</p>x"</script>'
    f'<p hidden>No<p style="display: none">No</p><form>Mail <input></form><!-- <p>No --><p>{THREE}{NAV_LINKS_HTML}</article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert (
        main_text(
            f"<html><head><title>Tab</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
        )
        == EXPECTED
    )


def test_handles_inline_markup_entities_and_whitespace():
    page = "<div><p> Fish &amp;\n\tch<b>ips</b>, <a>caf&eacute;</a> &#x1F600; &lt;p&gt; <p></p><p>&amp;lt;</div>"
    assert main_text(page) == "Fish & chips, café 😀 <p>\n&lt;"


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.3) == pytest.approx(
        100 / 4 * math.log(100 / 20 * 4 / 2, base)
    )
    assert composite_density(100, 4, 100, 4, 0.3) == 0


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block == block.strip() != ""
        for block in main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    pages = [
        None,
        "",
        "<nav>Menu</nav>",
        "<div>" * 20_000 + "deep",
        ARTICLE_HTML * 2000,
        f"&#{'9' * 5000};",
        "same",
        "same",
    ]
    pages_df = table(
        spark,
        [(i, page, 1) for i, page in enumerate(pages)],
        "page_id long, html string, text int",
    )
    actual = sort_nulls_last(extract_main_text(pages_df), "page_id")
    long_text = "\n".join([ONE, TWO, THREE] * 2000)
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        "deep",
        long_text,
        "\N{REPLACEMENT CHARACTER}",
        "same",
        "same",
    ]
    assert all(row.n_chars == len(row.text) for row in actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_articles_from_sample_pages(spark, small_folder):
    pages = sort_nulls_last(queries.read_table(spark, small_folder, "pages"), "page_id")
    for page, row in zip(
        pages,
        sort_nulls_last(queries.page_texts(spark, small_folder), "page_id"),
        strict=True,
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        assert row.text == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
