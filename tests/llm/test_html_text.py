"""Page text on broken, long and odd pages made up for the tests."""

import time

from loadscope.llm import html_text

PAGES = "page_id long, url string, html string, host string, blocks int"  # with names that the operator uses itself


def test_broken_pages_take_time_in_proportion_to_their_length():
    started = time.monotonic()
    for part in ('<a "', "<a '", "<b ", "</i", "<div>", "<p class", '<p a="', "<!-", "&amp"):
        html_text.blocks(part * 100_000)
        html_text.blocks(part * 100_000 + ">")
    html_text.blocks("<div>" * 100_000 + "</span>" * 100_000)
    assert time.monotonic() - started < 60


def test_unclosed_quotes_and_tags():
    assert html_text.blocks('<p title="x>One</p><p>Two</p>') == [("One", False), ("Two", False)]
    assert html_text.blocks("<p>a <b") == [("a <b", False)]
    assert html_text.blocks('<p title="a>b">One</p>') == [("One", False)]


def test_open_blocks_beside_an_article_stay_unless_they_repeat(spark):
    shared, quote = "All rights reserved by the owners of this site and others", "Every article of this site quotes this one line in full"
    rows = [(i, "http://a.example/x", f"<article>{quote}</article><div>{shared}</div>" + ("<div>An afterword</div>" if i == 1 else ""),
             "x", 1) for i in range(3)]
    rows += [(7, None, "<p>Alone</p>", None, None), (7, None, "<p>Alone</p>", None, None), (8, "", None, None, None)]
    pages = spark.createDataFrame(rows, PAGES)
    got = sorted((r["page_id"], r["text"]) for r in html_text.extract_text(pages).collect())
    assert got == [(0, quote), (1, f"{quote}\n\nAn afterword"), (2, quote), (7, "Alone"), (7, "Alone"), (8, "")]
    assert html_text.extract_text(pages.limit(0)).count() == 0
