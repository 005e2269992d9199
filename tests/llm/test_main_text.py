"""Test main text extraction on synthetic HTML pages and the sample dataset."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest

from studypulse.llm.main_text import (
    Page,
    extract_main_text,
    html_extraction,
    find_consensus_paths,
)
from studypulse.operators.bounded import create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import generate_prose, read_table_rows

FIRST = generate_prose(1, 27)
SECOND = generate_prose(2, 18)
NOISE = generate_prose(3, 27) * 3
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = '<ul><li><a href="/">Home</a><li><a href="/about">About us</a></ul>'
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside>{NOISE}</aside>",
    "classes": f'<div class="cookie-notice">{NOISE}</div><div id=content>{BODY}</div><div id="footer">{NOISE}</div>',
    "comments": f'<main><div>{BODY}</div><section class="comments"><article><p>{NOISE}</article></section></main>',
    "unnamed comments": f"<div class=k>{BODY}</div><div class=q><p>{NOISE}</div>",
    "camel case": f'<div>{BODY}<div class="userComments">{NOISE}</div><div ID="ad2">Buy</div></div>',
    "wrapped paragraphs": f"<div><h1>Title</h1><div><p>{FIRST}</div><div><p>{SECOND}</div></div>",
    "wrapper": f'<form><div class="page sidebar-left"><div class=x>{BODY}</div><div>{MENU}</div></div></form>',
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Small print</table>",
    "headline outside": f"<div class=a><h1>Title</h1></div><div class=b><p>{FIRST}<p>{SECOND}</div><div>Bye</div>",
    "sections": f"<article><header><h1>Title</header><section><p>{FIRST}</section><section><p>{SECOND}</section>",
    "interrupted": f"<h1>Title</h1><div class=t>{FIRST}</div><div class=z>Buy</div><div class=t>{SECOND}</div>",
    "inner furniture": (
        f'<article><h1>Title</h1><div class="ad">{NOISE}</div><p>{FIRST}<span hidden>x</span><button>Share</button>'
        f'<form><p>Sign up</p></form><p style="display: none">{NOISE}<p>{SECOND}<footer>Tags</footer></article>'
    ),
    "scripts": f'<title>No</title><style>p{{}}</style><div title="a>b"><SCRIPT>"</p><p>"</script><!-- <p>x -->{BODY}',
}


def pages(spark, rows):
    return create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_text_from_common_layouts(layout):
    assert (
        Page(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").text()
        == f"Title\n\n{FIRST}\n\n{SECOND}"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (None, ""),
        (f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
        ("no markup, 1 < 2 &amp; 3 > 2", "no markup, 1 < 2 & 3 > 2"),
        (
            "<p> a\n\t<b>b</b>c&nbsp;&#x41;&lt;i&gt;&amp;lt;<br>d <a href=x>e</a>",
            "a bc A<i>&lt; d e",
        ),
        ("<div>a<p>b</p>c<ul><li>d<li>e</ul><p>b</div>", "a\n\nb\n\nc\n\nd\n\ne\n\nb"),
        ("<p>kept<script>never closed <p>lost", "kept"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="endless numbers"
        ),
        ("</div></p>text<b <", "text"),
    ],
)
def test_handles_block_elements_and_malformed_html(markup, text):
    assert Page(markup).text() == text


def test_handles_deeply_nested_and_long_pages():
    assert Page("<div><b>" * 20_000 + "deep").text() == "deep"
    assert Page("<article>" + f"<p><b>{FIRST}" * 20_000).text() == "\n\n".join(
        [FIRST] * 20_000
    )


def test_host_consensus_overrides_per_page_extraction(spark):
    def make_page_html(page_id: int, article: str, comment: str) -> str:
        return f'<div class="k post-{page_id + 10}"><p>{article}</div><div class="q"><p>{comment}</div>'

    first_template = [
        (n, f"https://www.site.example/{n}", make_page_html(n, FIRST, "Nice."))
        for n in range(5)
    ]
    second_template = [
        (n, "http://site.example:80/", f"<main><p>{SECOND}</main>") for n in (5, 6)
    ]
    outliers = [
        (n, url, make_page_html(n, "Short.", NOISE))
        for n, url in [(7, "HTTP://Site.example"), (8, "//b.example"), (9, None)]
    ]
    df = pages(spark, first_template + second_template + outliers)
    assert dict(find_consensus_paths(df).collect()) == {
        "site.example": [["body", "div.k.post-#"], ["body", "main"]]
    }
    texts = [row["text"] for row in extract_main_text(df).orderBy("page_id").collect()]
    assert texts == [*[FIRST] * 5, SECOND, SECOND, "Short.", NOISE, NOISE]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, None, None), (1, "", ""), *[(2, "not a url", "<p>😀é")] * 2]
    actual = extract_main_text(
        pages(spark, rows).selectExpr("*", "1 AS host", "2 AS text", "3 AS paths")
    ).collect()
    assert Counter(map(tuple, actual)) == {
        (None, None, "", 0): 1,
        (1, "", "", 0): 1,
        (2, "not a url", "😀é", 2): 2,
    }
    assert extract_main_text(pages(spark, [])).collect() == []


def test_extracts_article_text_from_sample(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(html_extraction(spark, sample_dir), expected)
