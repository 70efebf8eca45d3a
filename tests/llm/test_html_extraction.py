"""Extracted articles, and cuts against every labelling."""

import itertools
import random

import pytest

from lakeprep.llm import html_extraction

# Pages made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>Site | Bread</title><script>var a="<p>no</p>";</script></head><body class="with-sidebar">
<header><h1>My Bakery</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">Breads we bake</a></ul></nav>
<div class="ad">Buy flour now, the best flour that money can buy in the whole wide town.</div>
<article><h1>Rye &amp; wheat</h1><p>Mix the <b>flour</b> with
 water.<p>Wait&nbsp;an hour &lt;or two&gt;.<ul><li>Salt</li><li>Yeast</li></ul><p>Bake.</p>
<div id="comments"><p>Great recipe, I have baked it for my whole family and everybody liked it a lot!</p></div></article>
<aside><p>Other recipes that our readers liked, with cheese, with ham and with a lot of butter.</p></aside>
<form>Your mail <input name=q><button>Send</button></form><footer>&copy; Bakery</footer><!-- end --></body></html>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (PAGE, "Rye & wheat\nMix the flour with water.\nWait an hour <or two>.\nSalt\nYeast\nBake."),
        (None, ""), ("", ""), ("<", ""), ("<script>x", ""), ("<nav>a</nav>", ""),
        ("<article><p>" + "long " * 50_000 + "</article>", ("long " * 50_000).strip()),
        ("<main><p>One<br>two</p></main><footer>x", "One two"),
    ],
)
def test_pages(page, text):
    assert html_extraction.main_text(page) == text


ARTICLE = "<article><h1>Rye</h1><p>Mix the flour with water, then wait for an hour.</p><p>Bake.</p></article>"


@pytest.mark.parametrize(
    "page",
    [
        '<div class="layout with-sidebar">{}<div class="sidebar">Other breads</div></div>', '<div class="no-ads">{}</div>', '<div class="sidebar-layout">{}</div>',
        '<form action="/"><input name=state><nav><a href="/">Home</a></nav>{}</form>', "<p><svg/></p>{}<footer>Bakery</footer>", '<script src="a.js"/>{}',
        '{}<div id="comments"><article class="comment-body"><p>Great recipe, my whole family liked it a lot!</p></article></div>',
        '{}<div class="related"><article><p>Another recipe that our readers liked, with cheese and ham.</p></article></div>',
    ],
)
def test_surroundings_do_not_matter(page):
    text = "Rye\nMix the flour with water, then wait for an hour.\nBake."
    assert html_extraction.main_text(f"<body>{page.format(ARTICLE)}</body>") == text


def test_neighbours_decide_on_unclear_blocks(monkeypatch):
    """A short line without any hint belongs to the paragraphs around it."""
    long = "Mix the flour with water, then wait for an hour until the dough has risen to twice its size."
    page = f"<div><p>{long}</p><div>Then</div><p>{long}</p></div><ul><li><a href='/'>Home</a></li><li><a href='/b'>Breads</a></li></ul>"
    assert html_extraction.main_text(page) == f"{long}\nThen\n{long}"
    monkeypatch.setattr(html_extraction, "NEXT", 0.0)
    monkeypatch.setattr(html_extraction, "SIBLING", 0.0)
    assert html_extraction.main_text(page) == f"{long}\n{long}"


def test_classifier_learns_from_clear_pages(spark):
    """On this made-up site, articles are lists of links and menus are long sentences."""
    site = "<nav><p>Here you find everything about our bakery and its many breads.</p></nav><article><ul><li><a href='/'>Rye</a></li></ul></article>"
    pages = spark.createDataFrame([(i, site, "x") for i in range(300)], "page_id long, html string, text string")
    odds = html_extraction.learn_odds(pages)
    assert odds["links"][2] > 1 and odds["sentence"][1] < -1
    found = html_extraction.extract_text(pages)
    assert found.columns == ["page_id", "html", "text", "n_chars"] and {row["text"] for row in found.collect()} == {"Rye"}
    assert html_extraction.extract_text(pages.limit(0)).count() == 0


def test_cut_is_cheapest():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randint(1, 8)
        costs = [rng.randint(-5, 5) + 0.5 for _ in range(n)]
        edges = {(a, b): rng.randint(1, 4) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5}
        found = html_extraction.minimum_cut(costs, edges)
        assert _cut(found, costs, edges) == min(_cut(labels, costs, edges) for labels in itertools.product([True, False], repeat=n))


def _cut(labels, costs, edges):
    lost = sum(max(c, 0) if not side else max(-c, 0) for c, side in zip(costs, labels, strict=True))
    return lost + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])


def test_every_page_has_its_article(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        rows = html_extraction.page_texts(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
        assert all(r["n_chars"] == len(r["text"]) for r in rows)
