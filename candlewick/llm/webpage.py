"""Main text of web pages from parser events and text-to-tag ratios.

A page is read once as a stream of events. Each block of text becomes a line with the region it lies
in and its ratio of characters to tags. Ratios are smoothed along the page and cut into two clusters.
The upper cluster shows which part of the page holds the content, and that part stays whole, with its
short paragraphs, lists, tables and quotes. An <article> only sets the edges of what was found. Regions marked up as menus, notices, adverts or comments never compete, and neither do
the controls and labels of forms. A mark counts for nothing on an element that holds the article.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from candlewick.llm import tables

ARTICLES = {"article", "main"}
REGIONS = ARTICLES | {"body", "div", "section", "table", "td", "ul", "ol", "dl", "blockquote"}
BOXES = ARTICLES | {"body", "div", "section", "td", "form"}  # elements that can hold a whole article
BLOCKS = REGIONS | set("h1 h2 h3 h4 h5 h6 p li dt dd tr th pre hr address figure figcaption details "
                       "summary center".split())
SKIPPED = set("head title script style noscript template nav footer aside button select textarea "
              "legend datalist dialog iframe object svg menu".split())
LABEL = "label"  # skipped in forms, part of the text elsewhere
BREAKS = BLOCKS | SKIPPED | {"header", "form"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Whole names in class, id or role that mark a region as something other than the article.
MARKS = set("ad ads advert adverts advertisement advertisements sponsor sponsored promo promotion "
            "cookie cookies cookie-notice cookie-banner cookie-bar cookie-consent consent gdpr notice "
            "sidebar menu main-menu nav navbar navigation main-nav site-nav breadcrumb breadcrumbs "
            "footer site-footer contentinfo complementary share sharing share-buttons social "
            "social-links social-share related related-posts related-articles newsletter "
            "newsletter-signup subscribe subscription popup modal overlay search search-form".split())
THREAD_MARKS = set("comment comments comment-list comments-area comment-respond disqus disqus_thread "
                   "respond".split())
HEADER_MARKS = {"header", "site-header", "banner", "masthead"}  # outside an article only
SIGMA = 1.0
MOST = 0.8  # share of the upper cluster's text that the content's element holds
SHORT = 20  # characters per tag below which links are those of a menu
PARAGRAPH = 80  # characters of its own from which an element is more than a frame with a title


class Element(NamedTuple):
    """An open or closed element that text can lie in; ``parent`` is a place in the list of them."""

    parent: int
    tag: str
    region: int
    article: bool  # is or lies in an article
    thread: bool  # is or lies in readers' comments
    mark: str


class Line(NamedTuple):
    """A block of text.

    ``loose`` if it stands in a form outside any block of its own, ``linked`` if it is mostly short links.
    """

    text: str
    ratio: float
    element: int
    loose: bool
    linked: bool


class PageReader(HTMLParser):
    """Collects every block of text and the elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element(0, "", 0, False, False, "")]
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, skipped
        self._text: list[str] = []
        self._tags = 1
        self._loose = False
        self._link = False
        self._linked = 0

    def _finish(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            ratio = len(text) / self._tags
            self.lines.append(Line(text, ratio, self._open[-1][1], self._loose,
                                   ratio < SHORT and self._linked * 2 > len(text)))
        self._text, self._tags, self._linked = [], 1, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        self._tags += 1
        opened = [name for name, _, _ in self._open]
        if tag in BLOCKS and "svg" in opened:  # a drawing that was left open
            del self._open[opened.index("svg"):]
        label = tag == LABEL and "form" in opened
        if tag == "a":
            self._link = any(key == "href" for key, _ in attrs)
        if tag in BREAKS or label:
            self._finish()
            self._loose = tag == "form"
            if self._open[-1][0] == "p":
                self._open.pop()
        if tag in VOID:
            return
        if tag == "body":  # ends a head that was left open
            self._open = self._open[:1]
        _, parent, skipped = self._open[-1]
        around = self.elements[parent]
        hidden = tag in SKIPPED or label or any(key == "hidden" for key, _ in attrs)
        mark = self._mark(tag, attrs, around.article)
        if not (hidden or mark or tag in REGIONS or tag == "header"):
            return
        self._finish()
        thread = around.thread or mark == "thread"
        region = len(self.elements) if tag in REGIONS and not around.article else around.region
        self._open.append((tag, len(self.elements), skipped or hidden))
        self.elements.append(Element(parent, tag, region, around.article or
                                     (tag in ARTICLES and not thread), thread, mark))

    @staticmethod
    def _mark(tag: str, attrs: list[tuple[str, str | None]], article: bool) -> str:
        named = {name for key, value in attrs if key in ("class", "id", "role") and value
                 for name in value.lower().split()} if tag != "body" else set()
        if named & THREAD_MARKS:
            return "thread"
        if named & MARKS or not article and (tag == "header" or named & HEADER_MARKS):
            return "other"
        return "form" if tag == "form" else ""

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        breaks = tag in BREAKS or tag == LABEL and any(name == LABEL for name, _, _ in self._open)
        if breaks:
            self._finish()
        for place in range(len(self._open) - 1, 0, -1):
            if self._open[place][0] == tag:
                self._finish()
                del self._open[place:]
                break
        if tag == "a" or breaks:
            self._link = False
        if breaks:
            self._loose = self._open[-1][0] == "form"

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)
            self._linked += self._link and len(data.strip())

    def close(self) -> None:
        super().close()
        self._finish()


def unmarked(elements: list[Element], lines: list[Line]) -> list[Line]:
    """The lines that no mark drops.

    The page's article is its longest <article>, else its longest <main>, else the whole page. A mark
    is void on an element that is or holds the article, or that holds most of the article's text. Only
    comments are dropped however long they are, if the page marks an article apart from them.
    """
    sizes = [0] * len(elements)
    for line in lines:
        sizes[line.element] += len(line.text)
    for place in range(len(elements) - 1, 0, -1):
        sizes[elements[place].parent] += sizes[place]
    articles = [place for place, element in enumerate(elements)
                if element.tag in ARTICLES and sizes[place] and not element.thread]
    story = max(articles, key=lambda place: (elements[place].tag == "article", sizes[place]), default=0)
    around, place = {0, story}, story
    while place:
        place = elements[place].parent
        around.add(place)
    inside, dropped, loose = ([False] * len(elements) for _ in range(3))
    for place, element in enumerate(elements):
        parent, mark = element.parent, element.mark
        inside[place] = place == story or inside[parent]
        void = place in around or (inside[place] and sizes[place] * 2 > sizes[story]
                                   and not (mark == "thread" and story))
        dropped[place] = dropped[parent] or mark in ("thread", "other") and not void
        loose[place] = mark == "form" and not void
    return [line for line in lines
            if not dropped[line.element] and not (line.loose and loose[line.element])]


def upper_cluster(ratios: np.ndarray) -> np.ndarray:
    """Which smoothed ratios belong to the higher of two clusters; all, where there is only one."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach**2 / (2 * SIGMA**2))
    weight = np.convolve(np.ones(len(ratios)), kernel, mode="full")[3:-3]
    smooth = np.log1p(np.convolve(ratios, kernel, mode="full")[3:-3] / weight)
    cut = (smooth.min() + smooth.max()) / 2
    while True:
        upper = smooth >= cut
        if upper.all():
            return upper
        moved = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if abs(moved - cut) < 1e-9:
            return upper
        cut = moved


def content(elements: list[Element], lines: list[Line], upper: np.ndarray) -> list[Line]:
    """The lines of the element that holds most of the upper cluster, and of regions with a part of it.

    The element is the innermost box with ``MOST`` of the cluster's text, or a box around it that has
    paragraphs of its own. Where that is only a frame around the page, menus are left out: regions of
    links before or after all text of the cluster.
    """
    box = [0] * len(elements)
    for place, element in enumerate(elements):
        box[place] = place if element.tag in BOXES else box[element.parent]
    plain = upper & ~np.array([line.linked for line in lines])  # links next to long text are smoothed up
    upper = plain if plain.any() else upper
    held, own = [0] * len(elements), [0] * len(elements)
    for line, high in zip(lines, upper):
        held[line.element] += high * len(line.text)
        own[box[line.element]] += (not line.linked) * len(line.text)
    for place in range(len(elements) - 1, 0, -1):
        held[elements[place].parent] += held[place]
    chosen = around = max(place for place in range(len(elements))
                          if box[place] == place and held[place] >= MOST * held[0])
    while around and elements[around].tag != "body":
        if own[around] >= PARAGRAPH:
            chosen = around
        around = elements[around].parent
    inside = [False] * len(elements)
    for place, element in enumerate(elements):
        inside[place] = place == chosen or inside[element.parent]
    regions = {elements[line.element].region for line, high in zip(lines, upper) if high}
    frame = elements[chosen].tag in ("", "body") or own[chosen] < PARAGRAPH
    texts = {elements[line.element].region for line in lines if not line.linked}
    first, *_, last = np.flatnonzero(upper).tolist() * 2
    return [line for at, line in enumerate(lines)
            if (region := elements[line.element].region) in regions
            or inside[line.element] and (not frame or region in texts or first < at < last)]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if the page has none.

    References are decoded and white space inside a block is one space. If most of the upper cluster's
    text lies in what the page marks as articles, the content ends where they do.
    """
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    elements = reader.elements
    lines = unmarked(elements, reader.lines)
    if not lines:
        return ""
    upper = upper_cluster(np.array([line.ratio for line in lines]))
    inside = np.array([elements[line.element].article for line in lines])
    sizes = np.array([len(line.text) for line in lines]) * upper
    if 0 < sizes[inside].sum() >= sizes[~inside].sum():
        lines = [line for line, marked in zip(lines, inside) if marked]
        upper = upper_cluster(np.array([line.ratio for line in lines]))
    return "\n".join(line.text for line in content(elements, lines, upper))


@F.pandas_udf(StringType())
def extract(blocks: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The main text of each page of a column; a null page has an empty text."""
    for pages in blocks:
        yield pd.Series([main_text(page) for page in pages], dtype=object)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = tables.read(spark, root, "pages").select("page_id", "url", extract("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
