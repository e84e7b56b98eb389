"""The main text of web pages.

A streaming parser turns a page into lines: the text of one block element and
the number of tags met in it.  The ratio of text to tags is high in articles
and low in menus.  It is smoothed with a Gaussian over neighbouring lines, so
that a short paragraph between long ones counts with them, and split into two
clusters.  The region (an article, a section, a division ...) with the most text
in lines of the higher cluster is the main text; a region counts for the one
around it too, so that an article in several sections is found whole.  An article
element counts more than others.

The region found is kept whole, short lines too, except for what is not its text:
navigation, asides, forms, footers and articles within the article, which are
comments.  Only here do class names count, and only those of containers: a list of
reader comments is as dense as the article.

Pages are handled row by row within their partition; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from routecast.llm.tables import read_table

SMOOTHING_LINES = 1.5
#: Least distance of the two clusters of log ratios: text is then twelve times as dense.
CLUSTER_GAP = 2.5

SCHEMA = "page_id long, url string, text string, n_chars long"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph when they begin.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 "
                           "h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements whose content is never text of the page.
LEFT_OUT = frozenset("head title button select textarea script style noscript template iframe object svg canvas "
                     "dialog".split())
#: Elements that stand beside the text of what holds them.
BESIDE = frozenset("nav footer aside header menu".split())
CONTAINERS = frozenset("main section div td body ul ol dl table blockquote".split())
REGIONS = CONTAINERS | BESIDE | {"article", "form"}
#: How much of a region's text counts for the region around it.
SHARE_AROUND = 0.4
#: How many times as much the text of an article element counts.
ARTICLE_WEIGHT = 8
#: Class names, ids and roles that mark something other than the article.
MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "commentlist consent cookie cookies disqus footer header masthead menu nav navbar navigation newsletter "
                  "notice notices popup promo promos promotion related replies respond search share sharing sidebar signup "
                  "siteheader social sponsor sponsored sponsors subscribe toolbar widget complementary contentinfo "
                  "discussion alert modal overlay pagination pager".split())
#: Words that leave a mark's meaning as it is when they are joined to it, as in comment-list.
BESIDE_MARKS = frozenset("area bar block box buttons container form icons items links list main posts primary secondary "
                         "section site slot top bottom unit wrap wrapper".split())


def is_marked(names: str, within_article: bool) -> bool:
    """Whether one of the names, separated by white space, marks something other than the article.

    A name counts as a whole: ``has-sidebar`` and ``entry-header`` are no marks.
    An article may have a header of its own.
    """
    for name in names.lower().split():
        words = set(re.split("[_-]+", name)) - {""}
        marks = words & MARKS
        if marks and words <= MARKS | BESIDE_MARKS and not (within_article and words == {"header"}):
            return True
    return False


class Region(NamedTuple):
    around: int
    tag: str
    marked: bool
    in_article: bool
    #: Whether it may be the main text.
    eligible: bool


class PageLines(HTMLParser):
    """Collects the lines of a page (text, number of tags, region) and its regions.

    Within an article only what may not be its text is a region of its own.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # element, left out, region
        self.lines: list[tuple[str, int, int]] = []
        self.regions = [Region(-1, "", False, False, True)]
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][2] if self.open else 0))
        self.parts, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in VOID:
            if tag in ("br", "hr"):
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_line()
            if tag in ENDS_PARAGRAPH:
                self.close_to("p")
            elif tag == "li":
                self.close_to("li", "ul", "ol")
        left_out, region = self.open[-1][1:] if self.open else (False, 0)
        if tag in REGIONS and not left_out:
            around = self.regions[region]
            names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
            marked = tag in CONTAINERS and is_marked(names, around.in_article)
            beside = tag in BESIDE and not (tag == "header" and around.in_article)
            if not around.in_article or marked or beside or tag in ("article", "form"):
                eligible = tag in ("article", "main") or around.eligible and not beside
                self.regions.append(Region(region, tag, marked, around.in_article or tag == "article", eligible))
                region = len(self.regions) - 1
        self.open.append((tag, left_out or tag in LEFT_OUT, region))

    def close_to(self, tag: str, *bounds: str) -> None:
        """Close the innermost open ``tag``, unless a region or one of ``bounds`` was opened within it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in REGIONS or self.open[i][0] in bounds:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)

    def close(self) -> None:
        super().close()
        self.end_line()


def high_cluster(values: np.ndarray) -> np.ndarray:
    """Which values belong to the higher of two clusters (two-means on a line).

    All do if the clusters' centres are less than ``CLUSTER_GAP`` apart.
    """
    low, high = float(values.min()), float(values.max())
    for _ in range(20):
        upper = values > (low + high) / 2
        if not upper.any() or upper.all():
            break
        centres = float(values[~upper].mean()), float(values[upper].mean())
        if centres == (low, high):
            break
        low, high = centres
    return values >= (low + high) / 2 if high - low > CLUSTER_GAP else np.ones(len(values), bool)


def main_regions(regions: list[Region], dense: np.ndarray, total: np.ndarray) -> set[int]:
    """The region with the most dense text and those in it that belong to its text.

    ``dense`` and ``total`` are the characters of each region's own lines, in dense ones and in all.
    """
    rank, dense, total = dense.astype(float), dense.copy(), total.copy()
    for i in range(len(regions) - 1, 0, -1):
        around = regions[i].around
        dense[around] += dense[i]
        total[around] += total[i]
        if regions[i].tag not in BESIDE:
            rank[around] += SHARE_AROUND * rank[i]
        if regions[i].tag == "article":
            rank[i] *= ARTICLE_WEIGHT
    best = max((i for i, region in enumerate(regions) if region.eligible), key=lambda i: (rank[i], total[i], -i))
    kept = {best}
    for i in range(best + 1, len(regions)):
        region = regions[i]
        if region.around not in kept:
            continue
        other = region.marked or region.tag == "form" or region.tag == "article" and regions[region.around].in_article
        if region.tag in BESIDE or other and total[i] < total[best]:
            continue
        # A division of an article is text of it; elsewhere most of its lines must be dense.
        if region.in_article or 2 * dense[i] >= total[i]:
            kept.add(i)
    return kept


def main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """The blocks of a page's main text, joined by one space."""
    page = PageLines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    lengths = np.array([len(text) for text, _, _ in page.lines], float)
    ratios = np.log(lengths / np.array([max(tags, 1) for _, tags, _ in page.lines]))
    reach = int(3 * smoothing)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * smoothing**2))
    smoothed = (np.convolve(ratios, kernel)[reach:-reach] / np.convolve(np.ones(len(ratios)), kernel)[reach:-reach])
    of = np.array([region for _, _, region in page.lines])
    n = len(page.regions)
    kept = main_regions(page.regions, np.bincount(of, lengths * high_cluster(smoothed), n), np.bincount(of, lengths, n))
    return " ".join(text for text, _, region in page.lines if region in kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``pages`` (page_id, url, html).

    References are decoded and white space inside a block becomes one space.
    A null or empty page has an empty text.  Each row gives one row, repeated
    ones and those with null ids or addresses too.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(text) for text in texts], pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(extract, SCHEMA)


def run_page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_pages(read_table(spark, base_dir, "pages"))
