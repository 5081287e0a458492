"""Download links on fetched download pages.

In every table row (``tr`` inside a ``table``) having a cell whose own text contains
``Todos os Arquivos``, the anchors whose own text contains ``Clique aqui`` are the full-year archive
links; both tests are case-sensitive. Spark has no HTML reader, so an Arrow-batched function parses each page
with the standard library's parser and resolves relative links (``urllib.parse.urljoin``, RFC 3986).
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.functions.parsing import url_file_name

ROW_LABEL = "Todos os Arquivos"
ANCHOR_TEXT = "Clique aqui"

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that a new one of the same kind ends, up to the element that holds them.
_ENDED_BY = {"tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "a": ({"a"}, {"td", "th", "table"})}


class _Element:
    def __init__(self, tag: str, href: str | None = None):
        self.tag, self.href, self.text = tag, href, ""
        self.labelled = False  # for a row: one of its cells has the label


class LinkFinder(HTMLParser):
    """Collects the anchors with a given text from the table rows with a given label. Missing end tags are tolerated."""

    def __init__(self, row_label: str | None, anchor_text: str | None):
        super().__init__()
        self.row_label, self.anchor_text = row_label, anchor_text
        self.open: list[_Element] = []
        self.anchors: list[tuple[str, list[_Element]]] = []

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            return
        ended, holders = _ENDED_BY.get(tag, ((), ()))
        self._end(ended, holders)
        self.open.append(_Element(tag, next((value or "" for name, value in attrs if name == "href"), None)))

    def handle_endtag(self, tag):
        self._end({tag}, {"table"} - {tag})

    def handle_data(self, data):
        if self.open:
            self.open[-1].text += data

    def _end(self, tags, holders):
        """Close the innermost open element of ``tags`` and all within it, unless a holder comes first."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._close(self.open.pop())
                return
            if self.open[i].tag in holders:
                return

    def _close(self, element: _Element):
        in_table = [i for i, e in enumerate(self.open) if e.tag == "table"]
        rows = [e for e in self.open[in_table[0]:] if e.tag == "tr"] if in_table else []
        if element.tag == "td" and rows and (self.row_label is None or self.row_label in element.text):
            rows[-1].labelled = True
        if element.tag == "a" and element.href is not None and (self.anchor_text is None or self.anchor_text in element.text):
            self.anchors.append((element.href, rows))

    def links(self, page: str) -> list[str]:
        self.feed(page)
        self.close()
        while self.open:
            self._close(self.open.pop())
        return [href for href, rows in self.anchors if any(r.labelled or self.row_label is None for r in rows)]


def absolute(base: str | None, href: str) -> str:
    """``href`` resolved against ``base``; as it stands where either is no valid URL."""
    try:
        return urljoin(base or "", href.strip())
    except ValueError:
        return href


def download_links(pages: DataFrame, row_label: str | None = ROW_LABEL,
                   anchor_text: str | None = ANCHOR_TEXT) -> DataFrame:
    """``(url, href, file_name)`` per matching anchor; ``None`` turns a text test off."""
    @F.pandas_udf("array<string>")
    def found(url: pd.Series, html: pd.Series) -> pd.Series:
        return pd.Series([[absolute(u, h) for h in LinkFinder(row_label, anchor_text).links(p or "")] for u, p in zip(url, html)], dtype=object)

    linked = pages.select("url", F.explode(found("url", "html")).alias("href"))
    return linked.select("url", "href", url_file_name("href").alias("file_name"))
