"""Articles of stored listing pages.

Each page row ``(page_id, url, html)`` is parsed with the standard
library's HTML parser inside ``mapInPandas``: one output row per
``<article>`` element with its position on the page and the raw pieces the
record is built from.  Markup inside scripts, styles and comments is not an
element.  Unclosed elements end with their parent, and a truncated page ends
its open articles; a page that cannot be parsed yields what was read before
the fault, never an error.

Only element discovery runs in Python.  Cleaning the extracted text,
validation and numbering are Spark expressions (``operators.listings``).
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

PAGE_SCHEMA = "page_id bigint, url string, html string"

ARTICLE_SCHEMA = ("page_id bigint, position int, has_link boolean, has_keyword boolean, "
                  "has_date boolean, title string, href string, spans array<string>, "
                  "date_text string")

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())

KEYWORD_CLASS = "keyword"
DATE_CLASS = "sub-time"


class _Article:
    __slots__ = ("position", "has_link", "title", "href", "keyword_depth", "has_keyword",
                 "spans", "open_spans", "date_depth", "date_buf", "has_date",
                 "depth")

    def __init__(self, position: int, depth: int):
        self.position = position
        self.depth = depth
        self.has_link = False
        self.title = None
        self.href = None
        self.has_keyword = False
        self.keyword_depth = None
        self.spans: list[list[str]] = []  # pieces of text of each span, in order of their start
        self.open_spans: list[tuple[int, list[str]]] = []
        self.has_date = False
        self.date_depth = None
        self.date_buf: list[str] = []


class ArticleParser(HTMLParser):
    """Collects the article elements of one page in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.open: list[_Article] = []
        self.done: list[_Article] = []
        self.count = 0

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            self._element(tag, attrs, void=True)
            return
        self.stack.append(tag)
        self._element(tag, attrs, void=False)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs, void=True)

    def _element(self, tag, attrs, void):
        depth = len(self.stack)
        if tag == "article" and not void:
            self.open.append(_Article(self.count, depth))
            self.count += 1
            return
        if not self.open:
            return
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        for art in self.open:
            if tag == "a" and not art.has_link:
                art.has_link = True
                art.title = a.get("title")
                art.href = a.get("href")
            if KEYWORD_CLASS in classes and not art.has_keyword:
                art.has_keyword = True
                art.keyword_depth = None if void else depth
            elif (tag == "span" and not void and art.keyword_depth is not None
                  and depth > art.keyword_depth):
                art.spans.append([])
                art.open_spans.append((depth, art.spans[-1]))
            if DATE_CLASS in classes and not art.has_date:
                art.has_date = True
                art.date_depth = None if void else depth

    def handle_data(self, data):
        for art in self.open:
            for _, pieces in art.open_spans:
                pieces.append(data)
            if art.date_depth is not None:
                art.date_buf.append(data)

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        while self.stack:
            depth = len(self.stack)
            top = self.stack.pop()
            self._close(top, depth)
            if top == tag:
                break

    def _close(self, tag, depth):
        for art in list(self.open):
            if art.open_spans and art.open_spans[-1][0] == depth:
                art.open_spans.pop()
            if art.keyword_depth == depth:
                art.keyword_depth = None
            if art.date_depth == depth:
                art.date_depth = None
            if tag == "article" and art.depth == depth:
                self.open.remove(art)
                self.done.append(art)

    def finish(self) -> list[_Article]:
        try:
            self.close()
        except Exception:
            pass
        while self.stack:
            depth = len(self.stack)
            self._close(self.stack.pop(), depth)
        self.done.extend(self.open)
        self.open = []
        return sorted(self.done, key=lambda a: a.position)


def page_articles(html: str | None) -> list[_Article]:
    """The articles of one page; broken markup never raises."""
    parser = ArticleParser()
    if html:
        try:
            parser.feed(html)
        except Exception:
            pass
    return parser.finish()


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["page_id", "position", "has_link", "has_keyword", "has_date", "title", "href",
            "spans", "date_text"]
    for pdf in batches:
        out = []
        for page_id, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
            for art in page_articles(html):
                href = art.href
                if href is not None and url is not None:
                    try:
                        href = urljoin(url, href.strip())
                    except ValueError:
                        pass
                out.append((page_id, art.position, art.has_link, art.has_keyword, art.has_date,
                            art.title, href, ["".join(s) for s in art.spans] if art.has_keyword else None,
                            "".join(art.date_buf) if art.has_date else None))
        yield pd.DataFrame(out, columns=cols)


def read_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stored fetches ``(page_id, url, html)``."""
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per article element of each page, with its raw pieces."""
    return pages.select("page_id", "url", "html").mapInPandas(_extract, ARTICLE_SCHEMA)
