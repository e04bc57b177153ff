import html
import re

import numpy as np
import pytest

from tally.llm import page_text


@pytest.fixture(scope="module")
def model(spark, data_root):
    return page_text.fit(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


def test_articles_are_recovered_whole(spark, data_root, model):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select("page_id", "html")
    rows = page_text.main_text(pages, model).collect()
    wrong = 0
    for row in rows:
        article = re.search(r"<article>(.*)</article>", row.html, re.S)[1]
        parts = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<br>", "", article))
        expected = [" ".join(html.unescape(p).split()) for p in parts]
        wrong += row.text != "\n".join(p for p in expected if p)
    assert len(rows) > 1000 and wrong <= 0.002 * len(rows)


# A page made up for the test, in a layout that the sampled pages don't have.
PAGE = """<!doctype html><HTML><head><title>T</title></head><body class="has-sidebar">
<header class="site-header"><a href="/">Home of things</a></header>
<div id="cookie-notice"><p>We use cookies on this site.</p></div>
<nav><ul><li><a href="/a">First</a><li><a href="/b">Second</a></ul></nav>
<div class="main-content"><h1>Caf&eacute; &lt;news&gt;</h1><p>One <b>bold</b>
 word&nbsp;here.<p>Two<br>lines<script>if (a<b) x("</p>")</script>.
<div class="advert">Buy this now</div><ul><li>Item one</li><li>Item two</li></ul></div>
<aside class="sidebar"><p>Related things to read</p></aside>
<form><label>Your name</label></form>
<section id="comments"><p>I liked reading this a lot, thank you.</p></section>
<footer>&copy; all rights</footer></body></html>"""


def test_unseen_layout(spark, model):
    rows = [(1, PAGE, "clash"), (2, None, "x"), (3, "", "x"), (4, "<br><", "x"), (5, PAGE, "clash")]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), model)
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[1] == "Café <news>\nOne bold word here.\nTwo lines.\nItem one\nItem two"
    assert texts[5] == texts[1] and texts[2] == texts[3] == ""


def test_empty_table(spark, model):
    empty = spark.createDataFrame([], "page_id long, html string")
    assert page_text.main_text(empty, model).collect() == []
    assert page_text.fit(empty, drawn=50, steps=2)


def test_every_word_of_a_block_counts():
    # Made up for the test: a block of 640 words, the later ones unlike the first 64.
    text = " ".join(["first"] * 64 + ["later"] * 576)
    long, first, later = page_text.vectors([page_text.Block(("p",), t, 0.0) for t in (text, "first", "later")])
    words = slice(page_text.PATHS, page_text.PATHS + page_text.WORDS)
    np.testing.assert_allclose(long[words], 0.1 * first[words] + 0.9 * later[words], rtol=1e-5)


def test_a_quote_inside_a_bare_value_opens_nothing():
    # Made up for the test.
    page = "<article><h1 class='x'>T</h1><p title=it's>One</p><p data-a=\"a>b\" b = 'c>d'>Two</p><p a=\"open>Three</p></article>"
    assert [b.text for b in page_text.blocks(page)] == ["T", "One", "Two", "Three"]


def test_no_region_shares_its_place_with_another_name():
    names = [*page_text.MAIN, *page_text.OTHER]
    places = {name: int(page_text.path_places((name,))[0]) for name in names}
    assert len(set(places.values())) == len(names)
    assert all(page_text.path_places((n,))[0] not in places.values() for n in ("div", "p", "wrapper", "section"))


def test_every_other_region_is_left_out(spark, model):
    # Layouts made up for the test, each with one region beside the article.
    pages = [
        (name, f'<html><body><div class="{name}"><p>Words that stand beside the text.</p></div>'
               f"<article><h1>Title</h1><p>{'Main words here. ' * 20}</p><p>More of it.</p></article></body></html>")
        for name in ("cookie", "notice", "sidebar", "menu", "footer", "comments", "advert", "banner")
    ]
    rows = page_text.main_text(spark.createDataFrame(pages, "page_id string, html string"), model).collect()
    assert {r.page_id for r in rows if "beside" in r.text} == set()
    assert all(r.text.startswith("Title\nMain words") and r.text.endswith("More of it.") for r in rows)
