"""The main text of web pages: hand-made pages, odd markup and odd rows."""

from __future__ import annotations

import time

import pytest

from touchline.llm.main_text import densest, main_text, main_texts

LONG = "A sentence that is long enough to count as running text in any window. " * 3
TEXT = LONG.strip()


@pytest.mark.parametrize("around", [
    "<nav><ul><li><a href=/>Home</a><li>%s</ul></nav>", "<header>%s</header>", "<footer>%s</footer>", "<aside>%s</aside>",
    "<div class='ad-slot'>%s</div>", "<div id=cookie-notice><p>%s</div>", "<form><label>%s</label><input></form>",
    "<script>var a = '<p>%s</p>';</script>", "<style>p { content: '%s' }</style>", "<!-- <p>%s</p> -->",
    "<section class=comments><article class=comment><p>%s</p></article></section>", "<div style='display: none'>%s</div>"])
@pytest.mark.parametrize("page", [
    "{0}<article><h1>Title</h1><p>Short.</p><p>{1}</p><p>End.</p></article>{0}",
    "{0}<div class=wrap><div><h1>Title</h1><p>Short.<p>{1}<p>End.</div></div>{0}"])
def test_parts_around_the_article_are_left_out(page, around):
    assert main_text(page.format(around % (LONG * 2), LONG)) == f"Title Short. {TEXT} End."


def test_an_article_keeps_its_header_but_no_adverts():
    page = f"<body class='has-sidebar'><article><header><h1>Title</h1></header><p class=ads>Buy!<p>{LONG}</p>End.</article>"
    assert main_text(page) == f"Title {TEXT} End."


def test_text_without_names_is_found_by_its_lengths():
    menu = "".join(f"<div><a href='/{i}'>Topic {i}</a></div>" for i in range(9))
    page = f"<div>{menu}</div><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p><p>End.</p></div><div>All rights reserved</div>"
    assert main_text(page) == f"Title {TEXT} {TEXT} End."


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain  text", "plain text"), ("<p>a<b>b</b>c<br>d", "abc d"), ("x &lt;b&gt; &amp;amp; &eacute;&nbsp;y", "x <b> &amp; é y"),
    ("<article></article><footer>All rights reserved</footer>", ""), ("1 < 2 <3", "1 < 2 <3"),
    ("<article><p><b>One<br><p>Two</article>", "One Two"), ("<p title='a > b'>x</p>", "x"), ("a<!-- b", "a"), ("a<p class='b", "a")])
def test_odd_markup(page, text):
    assert main_text(page) == text


def test_surge_and_dive():
    assert densest([0, 0, 10, 500, 3, 400, 0, 0, 0, 0, 90]) == range(1, 6)
    assert densest([3, 4]) == range(2) and densest([0, 0]) == range(0) and densest([]) == range(0)


@pytest.mark.parametrize("piece", ["<div>", "<b>", '<a "', "<", "<!-- ", "</p>", "<p>x", '<a b="', "<script>"])
def test_time_grows_with_the_length(piece):
    start = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start < 10


def test_rows(spark):
    rows = [(1, "u", None, "x"), (2, None, "<p>a</p>", "x"), (2, None, "<p>a</p>", "x"), (None, "u", "", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, `TEXT` string")
    found = main_texts(pages, ["page_id", "url", "TEXT"])
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", "", 0), (2, None, "a", 1), (2, None, "a", 1), (None, "u", "", 0)], key=str)
    assert main_texts(pages.limit(0), ["page_id"]).count() == 0
