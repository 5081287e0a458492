"""Corpus operators on web pages, over small made-up pages."""

import re

import pytest

from portlake.llm.html_text import class_orders, extract_main_text
from portlake.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("Example.com", "/en/", "block"), ("example.com", "/en/a/", "allow"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/es/", "allow")]
URLS = [
    "http://example.com/en/x?q", "https://WWW.Example.com/en/a/b", "http://m.example.com/en/a/", "http://notexample.com/en/", "http://a.net/es/1#x", "http://net/es/", "http://a.net/es",
    "http://a.org/", "http://example.com", "no scheme", "", None, "http://example.com/en/x?q", "ftp://example.com?/en/", "://com/",
]


def test_url_rules(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), sections=3).collect()
    assert len(found) == len(URLS)
    for r in found:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), (h + p).lower(), v) for h, p, v in RULES if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_no_rules_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules, default="block").collect()] == [(None, "block")]
    assert judge_urls(pages.limit(0), rules).isEmpty()


PAGES = {
    "article": (
        """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
        <article><header><h1>Fish &amp; chips</h1></header><p>One  <b>t</b>wo<br>three<p>Four &lt;b&gt;<script>var t="</p>";</script><aside>Read more</aside>
        <section id="comments"><p>Nice!</p></section><form><p>Mail</p></form></article><footer>&copy; Site</footer></body>""",
        "Fish & chips\nOne two three\nFour <b>",
    ),
    "main": ("<body><div id=sidebar><p>S</p></div><main><p>Text</p><table><tr><td>a</td><td>b</td></tr></table></main><p>After</p>", "Text\na b"),
    "bare": ("just < text & more", "just < text & more"),
    "comment": ("<p>a<!-- <p>b --></p><!-- open <p>c", "a"),
    "null": (None, ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(spark, name):
    page, expected = PAGES[name]
    pages = spark.createDataFrame([(1, "http://a.com/1", page, "old")], "page_id long, url string, html string, text string")
    assert [r.text for r in extract_main_text(pages).collect()] == [expected]


def test_texts_of_the_host_template_are_left_out(spark):
    page = "<div class=top><p>Welcome to our site</p></div><div><p>Story {}</p></div><div><p>All rights reserved</p></div>"
    pages = [(i, f"http://a.com/{i}", page.format(i)) for i in range(5)] + [(9, "http://b.com/", page.format(9))]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}" for i in range(5)} | {9: "Welcome to our site\nStory 9\nAll rights reserved"}


def texts_of(spark, pages):
    rows = [(i, f"http://a.com/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_text_comes_from_the_slots_of_the_template(spark):
    page = """<div class="menu-{0}"><a href=/>Go to {0}</a></div><article class="post comments-open id-{0}"><h1>Title {0}</h1><p>Share this page</p>
    <div class="widget"><p>The long story of number {0} is told here</p></div></article><div class="x"><p>Hot {0}</p></div>"""
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"Title {i}\nThe long story of number {i} is told here" for i in range(4)]


def test_names_are_only_hints(spark):
    page = '<div class="has-sidebar"><div class="sidebar">Links</div><article class="post comments-open"><p>A story with many words</p></article></div>'
    assert texts_of(spark, [page]) == ["A story with many words"]


def test_copies_of_a_page_are_no_template(spark):
    copy = "<div><p>The same story</p><p>in two parts</p></div>"
    assert texts_of(spark, [copy] * 4 + ["<p>Another</p>"]) == ["The same story\nin two parts"] * 4 + ["Another"]


def test_classes_keep_their_order_and_nest():
    sizes = {1: 3, 2: 2}
    classes = {10: 1, 11: 1, 12: 1, 20: 2, 21: 2}
    nested = class_orders([10, 20, 21, 20, 21, 11, 12], classes, sizes)
    assert None not in nested.values()
    assert class_orders([10, 20, 11, 21, 12], classes, sizes) == {1: nested[1], 2: None}
    assert class_orders([10, 12, 11], classes, sizes)[1] not in (None, nested[1])
    assert class_orders([20, 21, 21, 20], classes, sizes) == {2: None}


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_comments_and_forms_that_differ_are_no_article(spark):
    """Made-up reader comments, sidebars and forms differ from page to page like articles do, inside the article and beside it."""
    page = """<div class="wrap"><article><h1>Title {0}</h1><p>The long story of number {0} is told here in many words, and it has an end</p>
    <section class="comments"><p>Reader {0} says: nice</p></section><form><p>Reply to {0}</p></form><aside><p>See {0} too</p></aside></article>
    <div class="comments"><p>Reader {0} asks: why?</p></div><div class="sidebar"><p>Hot {0}</p></div></div>"""
    expected = "Title {0}\nThe long story of number {0} is told here in many words, and it has an end"
    assert texts_of(spark, [page.format(i) for i in range(6)]) == [expected.format(i) for i in range(6)]


def test_recurring_headings_stay_above_the_texts_of_a_page(spark):
    page = """<div class="top"><h2>Our kitchen</h2></div><article><h1>Soup {0}</h1><h2>Ingredients</h2><p>{0} onions and {0} carrots, all of them fresh</p>
    <h2>Method</h2><h3>First</h3><p>Boil the {0} onions, then add the {0} carrots</p><h2>Follow us</h2><p>On all channels</p></article>"""
    expected = "Soup {0}\nIngredients\n{0} onions and {0} carrots, all of them fresh\nMethod\nFirst\nBoil the {0} onions, then add the {0} carrots"
    assert texts_of(spark, [page.format(i) for i in range(6)]) == [expected.format(i) for i in range(6)]


def test_columns_with_clashing_names_stay(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", "<p>x</p>", "kept", "p", "h")], "page_id long, url string, html string, template string, part string, host string")
    assert [tuple(r) for r in extract_main_text(pages).select("template", "part", "host", "text").collect()] == [("kept", "p", "h", "x")]
