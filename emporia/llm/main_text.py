"""The main text of web pages, found by how much text stands between tags.

The standard library's parser streams a page as events. Text between two block
tags is a line, and its length over the number of its tags is high in running
text and low in menus and lists of links (Weninger, Hsu and Han, "CETR", 2010).
The ratios are smoothed over the lines around them, since a short paragraph
belongs to its neighbours, and split into two clusters by a threshold. The
element that holds the running text is the content region, and all of its
lines are kept, so headings and one-word paragraphs stay.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.text import columns_beside
from emporia.session import ship_by_value

#: Elements that end the line before them and after them.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "tfoot", "thead", "tr", "ul"}
#: Elements that other elements lie in; the content region is one of them.
CONTAINERS = {"article", "blockquote", "body", "div", "html", "main", "section", "table"}
#: Elements whose text is never main text.
ASIDE = {"aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript",
         "object", "script", "select", "style", "svg", "template", "textarea", "video"}
#: Words in an element's class, id or role that mark it as no main text.
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "cookie", "cookies", "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social",
               "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: A class like "with-sidebar" tells of the page around an element, not of the element.
NOT_ITSELF = {"has", "no", "with", "without"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Width of the smoothing in lines, how many times denser running text is than the rest, and how much of it a region must hold.
SIGMA, APART, MOST = 1.0, 4.0, 0.8


def is_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element is a menu, header, footer, sidebar, notice, advert, form, comment or code."""
    if tag in ASIDE:
        return True
    if tag in ("body", "html", "main"):
        return False
    names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
    parts = [re.split(r"[-_]+", name) for name in names]
    return any(ASIDE_WORDS.intersection(p) and p[0] not in NOT_ITSELF for p in parts)


@dataclass
class Line:
    text: str
    tags: int
    region: int
    heading: bool


@dataclass
class Region:
    """A container: the region around it, and whether it is marked as the page's article."""

    above: int
    article: bool
    chars: int = 0
    inside: list[int] = field(default_factory=list)


class Lines(HTMLParser):
    """Collects the lines of a page and the containers they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.regions = [Region(-1, False)]
        self.open: list[tuple[str, int, bool]] = []  # elements that regions or asides depend on
        self.parts: list[str] = []
        self.tags, self.heading = 0, False

    def _region(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _aside(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, self._region(), self.heading))
            self.tags = 0
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        hidden = is_aside(tag, attrs)
        if tag in BLOCKS or hidden:
            self.end_line()
            self.heading = tag in HEADINGS
        self.tags += 1
        if tag not in VOID and (hidden or tag in CONTAINERS):
            region = self._region()
            if tag in CONTAINERS and not hidden:
                self.regions.append(Region(region, tag in ("article", "main")))
                region = len(self.regions) - 1
            self.open.append((tag, region, hidden or self._aside()))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # browsers ignore the slash of <div/>
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in ASIDE:
            self.end_line()
            self.heading = False
        self.tags += 1
        for i in reversed(range(len(self.open))):
            if self.open[i][0] == tag:  # what was left open inside ends too
                self.end_line()
                del self.open[i:]
                break

    # A page is fed whole, so what isn't closed never will be. Browsers then drop the rest; the
    # inherited methods would search it again from every later bracket.
    def parse_starttag(self, i: int) -> int:
        return super().parse_starttag(i) if self.rawdata.find(">", i) > 0 else len(self.rawdata)

    def parse_comment(self, i: int, report: int = 1) -> int:
        return super().parse_comment(i, report) if self.rawdata.find("-->", i) > 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip what browsers take for a comment, such as ``<![if IE]>``; the inherited method raises on unknown ones."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data: str) -> None:
        if not self._aside():
            self.parts.append(data)


def running_text(lines: list[Line]) -> np.ndarray:
    """Which lines are running text: those in the upper of two clusters of smoothed text-to-tag ratios."""
    ratio = np.array([len(x.text) / max(1, x.tags) for x in lines])
    reach = min(int(3 * SIGMA), len(lines) - 1)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * SIGMA ** 2))
    smooth = np.convolve(ratio, kernel, "full")[reach:reach + len(ratio)] / np.convolve(np.ones(len(ratio)), kernel, "full")[reach:reach + len(ratio)]
    cut = smooth.mean()
    for _ in range(100):
        upper = smooth >= cut
        if upper.all() or (new := (smooth[upper].mean() + smooth[~upper].mean()) / 2) == cut:
            break
        cut = new
    if upper.all() or APART * smooth[~upper].mean() > smooth[upper].mean():
        return np.ones(len(lines), bool)
    return np.maximum(smooth, ratio) >= cut  # a long line between short ones counts by itself


def main_text(html: str) -> str:
    """The lines of a page's content region, joined by line breaks."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines, regions = page.lines, page.regions
    if not lines:
        return ""
    content = running_text(lines)
    for line, keep in zip(lines, content):
        regions[line.region].chars += len(line.text) * bool(keep)
    for i in reversed(range(1, len(regions))):  # a region's number is higher than that of the one around it
        regions[regions[i].above].chars += regions[i].chars
        regions[regions[i].above].inside.append(i)
    best = 0
    while not regions[best].article and regions[best].inside:
        inner = max(regions[best].inside, key=lambda i: (regions[i].chars, -i))
        if regions[inner].chars < MOST * regions[best].chars:
            break
        best = inner
    own = {best}
    for i in range(best + 1, len(regions)):
        if regions[i].above in own:
            own.add(i)
    kept = [i for i, line in enumerate(lines) if line.region in own]
    if not regions[best].article:  # the region may be the whole page: it begins and ends with running text
        text = [k for k, i in enumerate(kept) if content[i]]
        first = text[0]
        while first and lines[kept[first - 1]].heading:
            first -= 1
        kept = kept[first:text[-1] + 1]
    return "\n".join(lines[i].text for i in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html and other columns) with ``text``, the main text of each page, in place of ``html``.

    Character references are decoded, white space inside a line becomes one
    space. A page that is null or empty or has no text outside menus, headers,
    footers, sidebars, notices, adverts, forms, comments and code gives an
    empty text. Each row is read by itself, repeated ones too, and whole.
    """
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(x.as_py() or "") for x in batch], pa.string())

    return pages.select(*columns_beside(pages, "html", "text"), extract(F.col("html")).alias("text"))


ship_by_value(sys.modules[__name__])
