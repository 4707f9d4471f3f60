"""Text of web pages."""

import time

import pytest

from tally.llm.html_text import extract_text, page_text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<title>no</title><body><h1>Head</h1><p>One<p>two <b>bold</b>text</body>", "Head\n\nOne\n\ntwo boldtext"),
        ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>after", "- a\n- b\n  3. c\n  4. d\n\nafter"),
        ("<table><tr><td>id<th>name<tr><td>1000<td>x</table>", "id    name\n1000  x"),
        ("a<br>b<pre>  keep\n   this</pre>c", "a\nb\n\n  keep\n   this\n\nc"),
        ("<div>seen<script>no()</script><style>no</style><span hidden>no</span><i style='DISPLAY : none'>no</i></div>", "seen"),
        ("<p>unclosed <a href='x", "unclosed"),
        ("<head><title>T</title><p>Hello", "Hello"),
        ("<html><head>\n<meta charset=utf-8><style>no</style>\nHello <b>you</b>", "Hello you"),
        ("<p>x <svg class=i /> y</p>", "x y"),
        ("a <svg><g /><title />no</svg> b", "a b"),
        ("a<svg><foreignObject><div />no</foreignObject><path /></svg><p hidden />no", "a"),
        ("<table><tr><td><p>One<p>Two<ul><li>b<li>c</ul><td>side<tr><td>x<td>y</table>", "One\n\nTwo\n\n- b\n- c\nside\nx  y"),
        ("<table><tr><td colspan=150>a<td>b<tr>" + "<td>" * 150 + "c</table>", "a  b\n   c"),
        ("<table><tr><td>long word<td>b<tr><td><td>c</table>", "long word  b\n           c"),
        ("<table><tr><td colspan=" + "9" * 5000 + ">a<td>b</table><ol start=" + "9" * 5000 + "><li>c</ol>", "a  b\n\n999999999. c"),
        ("<ol start=x><li>a</ol><ol start=' 7th'><li>b</ol>", "1. a\n\n7. b"),
        ("<head><head><title>T</title></head><h1>Hello</h1>", "Hello"),
    ],
)
def test_page_text(html, text):
    assert page_text(html) == text


def test_deep_and_long_pages():
    assert page_text("<div>" * 5000 + "deep") == "deep"
    assert len(page_text("<p>word " * 20_000).split()) == 20_000


def test_text_stays_in_proportion_to_the_page():
    pages = [
        "<table>" + "<tr><td>x<td>y" * 2000 + "<tr><td>" + "long " * 5000 + "<td>z</table>",
        "<table><tr>" + "<td>" * 900 + "x" + "<tr><td colspan=899>a<td>b" * 2000 + "</table>",
        "<table><tr>" + "<td>abcdefgh" * 900 + "<tr><td colspan=899>a<td>b" * 2000 + "</table>",
        "<ul><li>x" * 10_000,
        "<table><tr><td>x" * 3000,
    ]
    for page in pages:
        text = page_text(page)
        assert len(text) < 30 * len(page)
        assert len(text.split()) >= page.count("x")


@pytest.mark.parametrize("page", ["<div>" * 100_000, "<p><button>" + "<div>" * 100_000, "<li><b>" * 50_000, "<svg>" + "<g><g/>" * 50_000 + "</svg>", "</p>" * 100_000])
def test_deep_pages_take_seconds(page):
    start = time.monotonic()
    assert page_text(page + "<h1>end").split()[-1:] in (["end"], [])
    assert time.monotonic() - start < 20


def test_extract_text_keeps_rows_and_replaces_its_column(spark):
    d = spark.createDataFrame([(1, "<p>x", "old"), (1, "<p>x", "old"), (2, None, None)], "page_id int, html string, text string")
    assert sorted(extract_text(d).select("page_id", "text").collect()) == [(1, "x"), (1, "x"), (2, "")]
    assert extract_text(d.limit(0)).count() == 0
