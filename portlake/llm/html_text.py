"""Extract the main text of web pages, with templates deduced from pages of the same host.

Pages of a host come from a template: its tags and fixed texts occur in the same pages, equally often. Such
tokens have equal occurrence vectors and form an equivalence class. Classes that occur in most pages of the host,
keep their order and nest in each other make up the template; what it leaves open are slots. A page's text is what
its slots hold inside the template's main part: the innermost element around all slots with much text. Only where a
host has too few pages for a template, or the template has no such element, tags and class names hint at the main text.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.arrays import slices
from portlake.llm.url_rules import url_host

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true)""", re.I)
#: Words in a class, id or role that hint at what is not main text.
_ASIDE = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertis\w*|banners?|breadcrumbs?|comments?|commentary|complementary|consent|cookies?|disqus|disclaimer|discussion|footer|gdpr|masthead|menus?|modal|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promos?|related|repl(?:y|ies)|respond|search|share|sharing|sidebars?|signup|social|sponsor\w*|subscribe|toolbar|widgets?|contentinfo|alert)(?![a-z])", re.I)
#: Elements whose content is not page text; it ends only at their own end tag.
_RAW = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "xmp"}
_DROPPED = {"nav", "aside", "footer", "form", "head", "button", "select", "dialog", "menu"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_SPACED = {"br", "td", "th"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "optgroup", "option", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that can be a template's main part; smaller ones hold single paragraphs, and the page itself needs no template.
_HOLDERS = {"article", "center", "div", "main", "section", "table", "td"}
#: These say by themselves what they are; their class names often differ from page to page.
_UNNAMED = {"html", "body", "main", "article"}
#: Where a block stands: in a dropped part, in the body, in <main>, in an article.
DROPPED, BODY, MAIN, ARTICLE = range(4)


class Part(NamedTuple):
    """A block element's start tag, or a block of text."""

    token: int
    #: The part whose element holds this one, of those that can be a main part; -1 if none.
    inside: int
    text: str = ""
    #: Characters outside links.
    unlinked: int = 0
    place: int = BODY
    #: Elements around the text whose names hint at something else than main text.
    asides: tuple[int, ...] = ()
    title: bool = False
    heading: bool = False


class _Element(NamedTuple):
    name: str
    place: int = BODY
    path: str = ""
    holder: int = -1
    linked: bool = False
    hidden: bool = False
    asides: tuple[int, ...] = ()
    title: bool = False
    heading: bool = False


def _token(path: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{path}\0{text}") - 2**63


def page_parts(page: str) -> list[Part]:
    """Start tags and texts of a page by block, in page order; texts are decoded and have single spaces.

    Bad nesting and missing end tags are tolerated. Hidden elements give no text.
    """
    parts: list[Part] = []
    stack = [_Element("")]
    texts: list[str] = []
    unlinked = at = 0

    def flush() -> None:
        nonlocal unlinked
        text = " ".join(html.unescape("".join(texts)).split())
        texts.clear()
        if text:
            top = stack[-1]
            parts.append(Part(_token(top.path, text), top.holder, text, min(unlinked, len(text)), top.place, top.asides, top.title, top.heading))
        unlinked = 0

    def read(end: int) -> None:
        nonlocal unlinked
        if end > at and not stack[-1].hidden:
            texts.append(page[at:end])
            if not stack[-1].linked:
                unlinked += end - at

    while found := _TOKEN.search(page, at):
        read(found.start())
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        block = name in _BLOCKS or name in _DROPPED
        if name in _SPACED:
            texts.append(" ")
        if block:
            flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
        elif name in _RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and not attributes.endswith("/"):
            if block:  # ends an open paragraph, with the inline elements in it
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == "p" or stack[i].name in _BLOCKS), 0)
                if depth and stack[depth].name == "p":
                    del stack[depth:]
            if name in ("li", "b", "i") and stack[-1].name == name:  # these don't nest: the one before has no end tag
                stack.pop()
            _, place, path, holder, linked, hidden, asides, title, heading = stack[-1]
            names = " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m))) if attributes else ""
            if place != DROPPED:
                if name in _DROPPED or (name == "header" and place < MAIN):
                    place = DROPPED
                elif name == "article":
                    place = ARTICLE
                elif place == BODY and (name == "main" or names == "main"):
                    place = MAIN
            if names and name not in _UNNAMED and _ASIDE.search(names):
                asides = (*asides, found.start())
            if block:
                path = f"{path}/{name}.{re.sub(r'[0-9]+', '0', names)}" if names and name not in _UNNAMED else f"{path}/{name}"
                parts.append(Part(_token(path), holder))
                if name in _HOLDERS:
                    holder = len(parts) - 1
            hidden = hidden or name == "head" or bool(attributes and _HIDDEN.search(attributes))
            stack.append(_Element(name, place, path, holder, linked or name == "a", hidden, asides, title or name == "h1", heading or name in _HEADINGS))
    read(len(page))
    flush()
    return parts


def without_asides(texts: list[Part]) -> list[Part]:
    """The texts outside menus, forms and the like, by their tags, and outside parts named as comments, adverts and such.

    A name is no more than a hint: an element with half of the text or more is kept whatever its name.
    """
    texts = [p for p in texts if p.place != DROPPED]
    held = Counter()
    for p in texts:
        held.update(dict.fromkeys(p.asides, len(p.text)))
    total = sum(len(p.text) for p in texts)
    return [p for p in texts if all(2 * held[a] >= total for a in p.asides)]


def hinted_texts(parts: list[Part]) -> list[Part]:
    """The texts of articles, else of <main>, else of the body, without asides."""
    texts = without_asides([p for p in parts if p.text])
    best = max((p.place for p in texts), default=BODY)
    return [p for p in texts if p.place == best]


def without_fixed(texts: list[Part], fixed: frozenset[int]) -> list[Part]:
    """The texts that are not part of the template. A heading that recurs on many pages stays where text of this page follows it."""
    kept: list[Part] = []
    followed = False
    for p in reversed(texts):
        followed = p.token not in fixed or (p.heading and followed)
        if followed:
            kept.append(p)
    return kept[::-1]


def main_text(page: str, main: int | None = None, fixed: frozenset[int] = frozenset()) -> str:
    """The page's text: what is not `fixed` by the host's template in its `main` part, and the page's title; else what tags and names hint at.

    Tags and names also tell apart what differs from page to page but is no article, such as readers' comments inside the main part.
    Where all of it is fixed, as in pages that differ only elsewhere, it is the page's text all the same.
    """
    parts = page_parts(page)
    within: list[bool] = []
    for p in parts:
        within.append((not p.text and p.token == main) or (p.inside >= 0 and within[p.inside]))
    inner = [p for p, inside in zip(parts, within, strict=True) if p.text and inside]
    if inner:
        own = {id(p) for p in without_asides(inner) or inner}
        texts = [p for p in parts if id(p) in own or (p.text and p.title)]
    else:
        texts = hinted_texts(parts)
    return "\n".join(p.text for p in without_fixed(texts, fixed) or texts)


def class_orders(tokens: list[int], classes: dict[int, int], sizes: dict[int, int]) -> dict[int, int | None]:
    """For each class on a page a hash of its tokens' order; None if they don't recur in this order or the class doesn't nest.

    `classes` has the class of each token. Each time a class occurs, it must lie between two
    neighbouring tokens of any class around it. Of two that cross, the smaller one is at fault.
    """
    orders: dict[int, dict[int, int]] = {}
    faulty: set[int] = set()
    open_: list[list[int]] = []  # class and number of tokens seen, outermost first
    for token in tokens:
        kind = classes.get(token)
        if kind is None or kind in faulty:
            continue
        order = orders.setdefault(kind, {})
        nth = order.setdefault(token, len(order))
        if nth == 0 and all(k != kind for k, _ in open_):
            open_.append([kind, 0])
        while open_ and open_[-1][0] != kind and any(k == kind for k, _ in open_):
            loser = min(open_[-1][0], kind, key=lambda k: (sizes[k], k))
            faulty.add(loser)
            open_ = [x for x in open_ if x[0] != loser]
        if not open_ or open_[-1] != [kind, nth]:
            faulty.add(kind)
            open_ = [x for x in open_ if x[0] != kind]
            continue
        open_[-1][1] += 1
        if open_[-1][1] == sizes[kind]:
            open_.pop()
    faulty.update(k for k, _ in open_)
    return {k: None if k in faulty else xxhash.xxh64_intdigest(repr(list(order))) - 2**63 for k, order in orders.items()}


def main_part(slots: list[dict], least: float = 0.2) -> int | None:
    """The innermost element around all slots that hold at least `least` of what the largest holds.

    A slot has `around`, the template's elements around it from the outside, and `size`.
    """
    most = max((s["size"] for s in slots), default=0)
    around = [s["around"] for s in slots if most and s["size"] >= least * most]
    shared = None
    for level in zip(*around, strict=False):
        if len(set(level)) > 1:
            break
        shared = level[0]
    return shared


@lru_cache(maxsize=64)
def _classes(template: str) -> tuple[dict[int, int], dict[int, int], set[int]]:
    """The class of each token, the classes' sizes, and the tokens that occur once in a page."""
    found = json.loads(template)
    return {t: c["vector"] for c in found for t in c["tokens"]}, {c["vector"]: len(c["tokens"]) for c in found}, {t for c in found if c["once"] for t in c["tokens"]}


@lru_cache(maxsize=64)
def _template(template: str) -> tuple[int | None, frozenset[int]]:
    found = json.loads(template)
    return found.get("main"), frozenset(found["fixed"])


def _dealt(templates: DataFrame, parts: int) -> DataFrame:
    """Each host's row once for each part of its pages."""
    return templates.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))


def host_templates(pages: DataFrame, parts: int = 32, least_pages: int = 3, least_share: float = 0.5, least_class: int = 2) -> DataFrame:
    """Each host's template: columns host and template, JSON with the main part's token and all tokens.

    `pages` has host and html. Copies of a page count once. Occurrence vectors are compared by a hash that is summed up page by
    page, and classes are checked in each page, so a host's pages never meet in one task. A class is valid if it has
    `least_class` tokens or more, occurs in `least_pages` different pages and in `least_share` of
    the host's, has the same order in all of them and nests with the other classes.
    """

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [page_parts(page or "") for page in batch.column("html").to_pylist()]
            columns = [pa.array([[p[i] for p in page] for page in found], pa.list_(kind)) for i, kind in ((0, pa.int64()), (1, pa.int32()), (3, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("page"), *columns], ["host", "page", "tokens", "inside", "unlinked"])

    @F.arrow_udf("array<struct<vector: long, order: long>>")
    def orders(tokens: pa.Array, classes: pa.Array) -> pa.Array:
        found = [class_orders(t, *_classes(c)[:2]) for t, c in zip(tokens.to_pylist(), classes.to_pylist(), strict=True)]
        return pa.array([[{"vector": k, "order": o} for k, o in f.items()] for f in found], pa.list_(pa.struct([("vector", pa.int64()), ("order", pa.int64())])))

    @F.arrow_udf("array<struct<around: array<long>, size: long>>")
    def slots(tokens: pa.Array, inside: pa.Array, unlinked: pa.Array, classes: pa.Array) -> pa.Array:
        out = []
        for page, holders, sizes, template in zip(*(x.to_pylist() for x in (tokens, inside, unlinked, classes)), strict=True):
            known, _, once = _classes(template)
            around: list[tuple[int, ...]] = []
            held: Counter[tuple[int, ...]] = Counter()
            for token, holder, size in zip(page, holders, sizes, strict=True):
                outer = around[holder] if holder >= 0 else ()
                around.append((*outer, token) if token in once else outer)
                if size and token not in known:
                    held[outer] += size
            out.append([{"around": a, "size": n} for a, n in held.items()])
        return pa.array(out, pa.list_(pa.struct([("around", pa.list_(pa.int64())), ("size", pa.int64())])))

    @F.arrow_udf("long")
    def main_parts(found: pa.Array) -> pa.Array:
        return pa.array([main_part(s or []) for s in found.to_pylist()], pa.int64())

    seen = pages.select("host", F.xxhash64("html").alias("page"), "html").mapInArrow(outlines, "host string, page long, tokens array<long>, inside array<int>, unlinked array<int>")
    seen = seen.dropDuplicates(["host", "page"]).withColumn("part", F.pmod("page", F.lit(parts).cast("long"))).checkpoint()
    counts = seen.select("host", "page", F.explode("tokens").alias("token")).groupBy("host", "page", "token").agg(F.count("*").alias("count"))
    vectors = counts.groupBy("host", "token").agg(F.bit_xor(F.xxhash64("page", "count")).alias("vector"), F.count("*").alias("pages"), (F.max("count") == 1).alias("once")).filter(F.col("pages") >= least_pages)
    classes = vectors.groupBy("host", "vector", "pages", "once").agg(F.collect_list("token").alias("tokens")).filter(F.size("tokens") >= least_class)
    classes = classes.join(seen.groupBy("host").agg(F.count("*").alias("all")), "host").filter(F.col("pages") >= least_share * F.col("all")).select("host", "vector", "once", "tokens").checkpoint()

    def by_host(classes: DataFrame) -> DataFrame:
        return classes.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.struct("vector", "once", "tokens")))).alias("classes"), F.flatten(F.collect_list("tokens")).alias("fixed"))

    checked = seen.join(_dealt(by_host(classes).drop("fixed"), parts), ["host", "part"]).select("host", F.explode(orders("tokens", "classes")).alias("found")).select("host", "found.*")
    valid = checked.groupBy("host", "vector").agg(F.min("order").alias("low"), F.max("order").alias("high"), F.count_if(F.col("order").isNull()).alias("faults")).filter("low = high and faults = 0")
    templates = by_host(classes.join(valid.select("host", "vector"), ["host", "vector"])).checkpoint()
    held = seen.join(_dealt(templates.drop("fixed"), parts), ["host", "part"]).select("host", F.explode(slots("tokens", "inside", "unlinked", "classes")).alias("slot"))
    held = held.groupBy("host", F.col("slot.around").alias("around")).agg(F.sum("slot.size").alias("size")).groupBy("host").agg(F.collect_list(F.struct("around", "size")).alias("slots"))
    return templates.join(held, "host", "left").select("host", F.to_json(F.struct(main_parts("slots").alias("main"), "fixed")).alias("template"))


def extract_main_text(pages: DataFrame, parts: int = 32) -> DataFrame:
    """All rows and columns of `pages` (url, html) with text, the page's main text; empty if there is none.

    Blocks are joined by a line break. A null html gives an empty text, and pages with a null url count as one host.
    A column named text is replaced. Repeated pages are extracted each. Each host's pages are dealt over `parts`, so that one
    host with most of them is no burden to a single task.
    """
    pages = pages.withColumns({"_host": url_host("url"), "_part": F.pmod(F.xxhash64("url", F.length("html")), F.lit(parts))})
    templates = host_templates(pages.select(F.col("_host").alias("host"), "html"), parts).checkpoint()
    templates = _dealt(templates, parts).withColumnsRenamed({"host": "_host", "part": "_part", "template": "_template"})

    @F.arrow_udf("string")
    def extracted(page: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "", *(_template(t) if t else ())) for p, t in zip(page.to_pylist(), template.to_pylist(), strict=True)], pa.string())

    return pages.join(templates, ["_host", "_part"], "left").withColumn("text", extracted("html", "_template")).drop("_host", "_part", "_template")
