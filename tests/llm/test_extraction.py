"""Tests for main-text extraction, using synthetic HTML pages."""

import pytest

from tests.helpers import row_counts, make_df
from tests.llm.helpers import collect_by_id, prose, with_columns_named
from tierhouse.llm.extraction import extract_main_text, find_consensus_paths
from tierhouse.llm.page_outline import Outline

PAGES_SCHEMA = "page_id long, url string, html string"

BOILERPLATE_HTML = """<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id="cookieBanner">We use cookies</div>
    <ul><li><a href="/a">A menu without a name</a><li><a href="/b">More</a></ul>{}<aside>Elsewhere</aside>
    <section class="comments"><article><p>A reader has far more to say than the author had.</article></section>
    <form><label>Name</label> Sign up <input></form><footer>&copy; Site</footer>"""

CASES = {
    "<article><h1>T</h1><p>a<b>b</b> &amp;&#x41;&eacute;\n c<br>d<p>e</article>": "T ab &Aé c d e",
    "<article><p>a<script>x = '</p><p>no'</script><style>p{}</style><!-- <p>no --> b</p></article>": "a b",
    '<article><p title="1 > 0">1 < 2 &lt;p&gt; &amp;lt;</p></article>': "1 < 2 <p> &lt;",
    '<article><p>a</p><div class="ad-slot">Buy</div><p hidden>x<p>b <span class="ad">y</span>c</article>': "a b c",
    "<article><header><h1>T</h1></header><section><p>long enough</section><section>b</section></article>": (
        "T long enough b"
    ),
    '<div class="content-sidebar"><div class="post"><h1>T</h1><div class="body"><p>'
    + "word " * 60
    + "</div></div>": ("T" + " word" * 60),
    "<main><p>before<table><tr><td>1<td>2<tr><td>3</table><ul><li>x<li>y</ul></main>": "before 1 2 3 x y",
    '<div class="main-sidebar-wrap"><article><h2>T</h2><p>'
    + "long " * 30
    + "</article>": "T"
    + " long" * 30,
    '<div class="col-8"><h1>T</h1>The story</div><div class="col-4">About us</div>': "T The story",
    "<table><tr><td>About us<td><h1>T</h1>The story</table>": "T The story",
    "<ARTICLE><P>a</SPAN></DIV> b</ARTICLE>": "a b",
}


def extract_single_page_text(html):
    outline = Outline(html)
    return outline.text_of(outline.best_container().path)


def normalise_whitespace(text):
    return " ".join(text.split())


@pytest.mark.parametrize("article", CASES)
def test_extracts_article_without_boilerplate(article):
    assert (
        extract_single_page_text(article)
        == extract_single_page_text(BOILERPLATE_HTML.format(article + "</div>"))
        == CASES[article]
    )


@pytest.mark.parametrize(
    "html",
    [
        "<div>" * 50_000 + "a",
        "a" + "<b " * 50_000,
        "a<!--" * 50_000,
        "<form><p>a</form>",
        "a<p class='" + "x" * 99_999,
    ],
    ids=[
        "deep",
        "unclosed tags",
        "unclosed comments",
        "form around all",
        "unclosed quote",
    ],
)
def test_parses_pathological_markup_in_linear_time(html):
    assert extract_single_page_text(html) == "a"


def test_host_consensus_selects_article_over_longer_comments(spark):
    def make_page(post_id, article, comments):
        return f'<div class="c1 post-{post_id}"><p>{article}</p></div><div class="c2"><p>{comments}</p></div>'

    comment_heavy_page = make_page(9, "Short.", prose(9, 300))
    rows = [
        (i, f"https://WWW.blog.example/{i}", make_page(i, prose(i), "Nice."))
        for i in range(8)
    ]
    rows += [
        (8, "http://me@blog.example:80", comment_heavy_page),
        (9, "https://lone.example/", comment_heavy_page),
    ]
    pages = make_df(PAGES_SCHEMA, *rows)
    assert row_counts(find_consensus_paths(pages).drop("path")) == row_counts(
        [("blog.example", "body > div.c1.post-*", 8)]
    )
    actual = collect_by_id(extract_main_text(pages))
    assert [actual[page_id][2:] for page_id in (0, 8)] == [
        (normalise_whitespace(prose(0)), True),
        ("Short.", True),
    ]
    assert actual[9][2:] == (normalise_whitespace(prose(9, 300)), False)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, None, None),
        (2, "not a url", ""),
        (3, None, "bare text"),
        *[(4, "//a.example", f"<p>{long_text}")] * 2,
    ]
    actual = extract_main_text(
        with_columns_named(make_df(PAGES_SCHEMA, *rows), "text", "host", "paths")
    )
    assert row_counts(actual.select("page_id", "text")) == row_counts(
        [
            (1, ""),
            (2, ""),
            (3, "bare text"),
            *[(4, normalise_whitespace(long_text))] * 2,
        ]
    )
    assert extract_main_text(make_df(PAGES_SCHEMA)).isEmpty()
