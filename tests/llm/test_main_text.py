"""Pages whose text is easily lost, made up for the test."""

from __future__ import annotations

import time

import pytest

from clientela.llm.main_text import extract_main_text, main_text

LONG = ("word " * 40).strip()
ADVERT = "<div class=ad><p>Buy one</p><p>Buy two</p><p>Buy three</p></div>"


@pytest.mark.parametrize(("open_tag", "close_tag"), [("<article>", "</article>"), ("", "")])
def test_short_text_around_the_long_one_stays(open_tag, close_tag):
    page = f"<nav>Home</nav>{open_tag}<h1>Head</h1><p>One</p><p>Two</p><p>Three</p><p>Four</p><p>{LONG}</p>{ADVERT}<p>End.</p>{close_tag}"
    assert main_text(page) == "\n\n".join(["Head", "One", "Two", "Three", "Four", LONG, "End."])


def test_captions_headlines_in_headers_and_formulas_stay():
    page = (
        f'<header>Site</header><article><header class="entry-header"><h1>Head</h1></header><p>{LONG}</p>'
        "<figure><img src=a.png><figcaption>A bridge</figcaption></figure><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p></article>"
    )
    assert main_text(page) == "\n\n".join(["Head", LONG, "A bridge", "So x=2."])


def test_loose_signs_and_quotes_are_text():
    assert main_text(f"<p>{LONG}<p>if 3 < 4 then") == f"{LONG}\n\nif 3 < 4 then"
    assert main_text(f"<p title=it's>{LONG}</p><p>it's so</p>") == f"{LONG}\n\nit's so"
    assert main_text(f'<p title="a > b">{LONG}</p><p') == LONG
    assert main_text(f"<p>{LONG}</p><script>var a = 1") == main_text(f"<p>{LONG}</p><!-- a > b") == LONG


@pytest.mark.parametrize("part", ["<a ", '<a ="', "<a ='", "<div ", "<a>", "<!-", "</"])
def test_malformed_pages_take_no_longer_than_others(part):
    start = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5


def test_null_pages_repeated_rows_and_no_rows(spark):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", f"<p>{LONG}", "x"), (3, "u", f"<p>{LONG}", "x"), (None, None, "<nav>a</nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((r.page_id or 0, r.url, r.text) for r in extract_main_text(pages).collect() if r.page_id)
    assert found == [(1, None, ""), (2, "u", ""), (3, "u", LONG), (3, "u", LONG)]
    assert extract_main_text(pages.limit(0)).count() == 0
