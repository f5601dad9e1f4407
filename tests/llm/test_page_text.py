"""Articles come out of pages whole, and page furniture stays behind."""

import re
import time

import pytest

from newslex.llm.page_text import extract_text, main_text

PAGES = {
    "marked parts": (
        """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
        <header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav>
        <div class="ad-top">Buy now</div><div id="cookie-notice">We use cookies</div>
        <article><h1>A &amp; B</h1><p><b>First  line<br>goes
        on.<p>Sh.</p><aside>See also</aside><form><input><button>Send</button></form>
        <p>Caf&eacute;&nbsp;<i>un</i>der</p></article>
        <section class="comments"><p>Nice article!</p></section><footer>&copy; Site</footer></body></html>""",
        "A & B First line goes on. Sh. Café under"),
    "dense part": (
        "<body><div>" + "<a href=x>link</a><p>" * 12 + "</div><div><p>" + "A long sentence of the story. " * 9
        + "</p><p>Yes.</p><p>" + "More of the story follows here. " * 9 + "</p></div><div>"
        + "<span><a href=y>more</a></span><p>" * 12 + "</div>",
        ("A long sentence of the story. " * 9) + "Yes. " + ("More of the story follows here. " * 9).strip()),
    "short and long sections": (
        "<body><div><a href=x>Home</a> <a href=y>News</a></div><div>" + "<p>A short paragraph.</p>" * 5 + "</div><div>"
        + f"<p>{'A long one. ' * 60}</p>" * 5 + "</div>",
        ("A short paragraph. " * 5 + "A long one. " * 300).strip()),
    "plain text": ("no markup  at all", "no markup at all"),
    "cut off": ("<article><p>Still <b>open", "Still open"),
    "open notice": ('<p class="notice">We use cookies<article><p>Story</article>', "Story"),
    "open advert": ('<article><p class="ad">Buy<p>Story <ul><li class="promo">Offer<li>Fact</ul></article>', "Story Fact"),
    "layout named after its sidebar": ('<div class="layout with-sidebar"><article>Story.</article></div>', "Story."),
    "page in a sidebar layout": ('<div class="sidebar layout"><main>Story.</main><p>Ad</p></div>', "Story."),
    "page in a form": ("<form action=/><div><main>Story.</main></div></form>", "Story."),
    "short article beside a long text": (f"<article>Short.</article><div>{'Other text. ' * 90}</div>", "Short."),
    "names in an article": ('<article><p id="share-prices">Prices rose.</p><p class="ad-banner">Buy</p></article>', "Prices rose."),
    "comments as articles": ('<article>Yes.</article><div id="comments"><article>No!</article></div>', "Yes."),
    "nothing": ("<nav>Menu</nav>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_pages_table(spark):
    long = "word " * 50_000
    pages = spark.createDataFrame(
        [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "<p>a</p>", "x"), (3, "u", "<p>a</p>", "x"),
         (None, "u", f"<article>{long}</article>", "x")], "page_id bigint, url string, html string, text string")
    rows = sorted((r["page_id"] or 9, r["text"]) for r in extract_text(pages, ["page_id", "url"]).collect())
    assert rows == [(1, ""), (2, ""), (3, "a"), (3, "a"), (9, long.strip())]
    assert extract_text(pages.limit(0), ["page_id"]).count() == 0


def test_density_finds_the_articles_that_tags_name(spark, data_root):
    for row in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("html").collect():
        unnamed = re.sub(r"<(/?)(article|main)\b", r"<\1div", row.html or "")
        assert main_text(unnamed) == main_text(row.html or "")


def test_deep_nesting_takes_time_in_proportion():
    start = time.process_time()
    assert main_text("<div>" * 100_000 + "<p>deep") == "deep"
    assert time.process_time() - start < 20
