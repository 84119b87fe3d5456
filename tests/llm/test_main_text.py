"""Main text of odd pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest
from catalink.llm.main_text import main_text_of, with_main_text

LONG = "The committee met on Tuesday and agreed that the bridge should be rebuilt before winter, whatever it costs. "
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News and more</a></ul>'


def test_short_lines_of_an_article_in_a_plain_container_stay():
    lines = ["A title", LONG.strip(), "He said no.", "Milk", "Bread", (LONG * 3).strip(), "The end."]
    title, first, said, milk, bread, second, end = lines
    article = f"<h1>{title}</h1><p>{first}</p><p>{said}</p><ul><li>{milk}</li><li>{bread}</li></ul><p>{second}</p><p>{end}</p>"
    assert main_text_of(f"<body>{MENU}<div>{article}</div><div>Copyright 2020</div></body>").split("\n") == lines


def test_a_short_article_on_its_own_stays():
    assert main_text_of(f"<body>{MENU}<div><p>{LONG * 2}</p></div><div>Copyright 2020</div></body>") == (LONG * 2).strip()


def test_stray_quotes_swallow_no_text():
    page = """<article><p title=it's>one</p><p>two</p><p title="a>b" class='x'>it's "three"</p><p =">four</p></article>"""
    assert main_text_of(page) == 'one\ntwo\nit\'s "three"\nfour'


@pytest.mark.parametrize("part", ["<a ", "<p x='", '<p x="', "<!", "<!--", "<script>", "</script ", "<", "<p =", "<p x= "])
def test_unclosed_tags_are_read_once(part):
    start = time.perf_counter()
    main_text_of(f"<article><p>{LONG}</p>{part * 50_000}")
    assert time.perf_counter() - start < 5


def test_columns_and_empty_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<article>a &amp;\n b</article>", "x")], "page_id INT, html STRING, text STRING")
    assert [tuple(r) for r in with_main_text(pages).orderBy("page_id").select("page_id", "text", "n_chars").collect()] == [(1, "", 0), (2, "", 0), (3, "a & b", 5)]
    assert with_main_text(pages.limit(0)).count() == 0
