"""Main text of invented pages of several makes."""

import time

import pytest

from kiln.llm.page_text import extract, main_text

LONG = "The harbour master counted nine boats before the fog closed in over the outer wall."
MENU = '<nav><ul><li><a href="/a">Home</a></li><li>About us</li></ul></nav>'


@pytest.mark.parametrize("page,text", [
    ("", ""),
    ("just words", "just words"),
    (f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<article><h1>A &amp; B</h1><p>One\n <b>t</b>wo<br>three&nbsp;four<p>5 &lt; 6</article><footer>&copy; x</footer>", "A & B\nOne two three four\n5 < 6"),
    (f"<script>var t='</p><p>{LONG}';</script><main><p>Short.</p><!-- <p>{LONG}</p> --></main>", "Short."),
    (f"<article><p>{LONG}</p><aside><p>{LONG}</p></aside><p>End</p><section class='comments'><p>{LONG}</p></section></article><p>{LONG}</p>", f"{LONG}\nEnd"),
    (f"<article><header><h1>Title</h1></header><table><tr><td>a</td><td>b</td></tr></table><ul><li><a href='x'>Only a link</a></li></ul></article>", "Title\na b\nOnly a link"),
    (f"<div>{MENU}</div><div><a href='x'>News</a> <a href='y'>Sport</a></div><h2>Fog</h2><p>{LONG}</p><p>Later.</p><div>Copyright 2020</div><div><a href='z'>Top</a></div>", f"Fog\n{LONG}\nLater."),
    (f"<form>{LONG}</form><div class='cookie-notice'>{LONG}</div><div class='has-sidebar'><p>{LONG}</p></div><div id=sidebar>{LONG}</div>", LONG),
    (f"<nav>{LONG}", ""),
], ids=["empty", "no markup", "article", "script and comment", "asides", "header and table", "unmarked", "named parts", "cut short"])
def test_text_of_a_page(page, text):
    assert main_text(page) == text


def test_an_article_with_a_long_gap_is_whole():
    gap = "<nav><p>x</p><p>x</p><p>x</p><p>x</p></nav>"
    assert main_text(f"<article><p>a</p>{gap}<p>b</p>{gap}<p>c</p></article>") == "a\nb\nc"


@pytest.mark.parametrize("piece", ["<", "<!--", "<a ", "<a b=\"'", "</", "<script>", "<div>x", "</p></div>", "<p></p>", "&"])
def test_time_grows_with_the_page(piece):
    """Broken markup must not be read again and again."""
    main_text(piece * 1000)
    took = []
    for n in (20_000, 160_000):
        start = time.perf_counter()
        main_text(piece * n)
        took.append(time.perf_counter() - start)
    assert took[1] < 30 * max(took[0], 0.01)


def test_extract_keeps_every_row(spark):
    rows = [(1, "u", "<p>One</p>", "old", 5), (1, "u", "<p>One</p>", "old", 5), (None, None, None, None, None), (2, "v", f"<p>{'long text ' * 100_000}</p>", "", 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, page string, html string, text string, n_chars int")
    got = sorted(map(tuple, extract(pages).collect()), key=repr)
    assert got == sorted([(1, "u", "One", 3)] * 2 + [(None, None, "", 0), (2, "v", ("long text " * 100_000).strip(), 999_999)], key=repr)
    assert extract(pages.limit(0)).collect() == []
