"""Main texts of made-up web pages."""

from __future__ import annotations

import time

import pytest

from cohortlens.llm.main_text import extract, main_text

PROSE = "The cat sat on the mat, and it was as happy as it had been for all of the years before. " * 4
MORE = "There is a house in the north of the country that they have kept for those who come. " * 4
PLAIN, OTHER = PROSE.strip(), MORE.strip()

PAGES = {
    "article": (
        "<html><head><title>T</title><script>var a = '</p><p>no';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        f"<article><header><h1>Cats &amp; mats</h1><p>By A. Writer</p></header><p>{PROSE}<p>Short&nbsp;one.<br>Same\n block."
        "<ul><li><a href=/1>Read this</a><li><a href=/2>And that</a></ul><div class='ad'><p>Buy now</div>"
        f"<form><label>Mail</label></form><p>End<!-- > --> of <b>it</b>.</p><footer>Filed under cats</footer></article>"
        f"<aside><p>{MORE}</p></aside><footer>© Somebody</footer></body></html>",
        f"Cats & mats\n{PLAIN}\nShort one. Same block.\nEnd of it.",
    ),
    "no article element": (
        f"<div><a href=/>Home</a> <a href=/n>News</a></div><div><h2>On cats</h2><p>{PROSE}<p>Yes.<p>{MORE}</div>"
        f"<p>Copyright © 2020 of the firm<div id=user-comments><p>{PROSE}</div>",
        f"On cats\n{PLAIN}\nYes.\n{OTHER}",
    ),
    "teasers beside the text": (
        f"<div><p>{PROSE}</p></div><article><a href=/x>Another story of the day</a></article>",
        PLAIN,
    ),
    "no known language": ("<p>" + "ваш кіт сидить " * 20 + "<p><a href=/>дім</a>", ("ваш кіт сидить " * 20).strip()),
    "a class about others": (f"<div class='has-sidebar wide'><p>{PROSE}</div>", PLAIN),
    "no markup": ("5 < 6 &lt; 7", "5 < 6 < 7"),
    "cut off": ("<article><p>One<p>Two <a hre", "One\nTwo"),
    "open comment": ("<!-- <p>One", ""),
    "only menus": ("<nav><a href=/>Home</a></nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text_of_a_page(name):
    html, expected = PAGES[name]
    assert extract(html) == expected


@pytest.mark.parametrize("part", ["<", "<!--", '<a b="', "<div>", "<li><ul>", "&#", "</p>", "<script>", "<p class='"])
def test_time_grows_with_the_page_only(part):
    start = time.perf_counter()
    extract(part * 100_000)
    assert time.perf_counter() - start < 10


def test_pages_table(spark):
    rows = [(1, "u", "<p>x"), (1, "u", "<p>x"), (2, None, None)]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    got = sorted(map(tuple, main_text(pages).collect()), key=str)
    assert got == [(1, "u", "x", 1), (1, "u", "x", 1), (2, None, "", 0)]
    assert main_text(pages.limit(0)).count() == 0
