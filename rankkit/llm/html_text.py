"""Extract the main text of web pages.

A page is read as a stream of parser events and cut into lines, one for each block
of text. Lines of an article hold much text for few tags, those of menus and
notices little. This ratio is smoothed over neighbouring lines, and the lines above
a threshold show which part of the page is the content. That part is then taken
whole, so that a short paragraph between long ones stays.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
SKIPPED = frozenset("""aside button canvas datalist dialog footer form frameset head iframe input menu nav noembed
    noframes noscript object script select style svg template textarea""".split())
#: Elements within a line of text. All others start and end a line.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math
    meter output picture progress q rp rt ruby s samp small source span strike strong sub sup td th time track
    tt u var wbr""".split())
VOID = frozenset("area base basefont br col embed frame hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same group closes if it was left open.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
#: Elements that an open ``p`` or item outside them does not reach into.
SCOPES = frozenset("ul ol dl table td th caption object template button select".split())
#: Words in a class or id that mark furniture of the page.
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice notification outbrain overlay pagination paywall popup promo promotion recommended related
    replies respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola
    toolbar topbar widget""".split())
FURNITURE_ROLES = frozenset("""alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search toolbar""".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
#: Elements that hold an article as a whole, the best first.
ARTICLES = ("article", "main")
#: Elements that hold a part of the page. Text straight in one of them is a
#: paragraph of the part around it.
PARTS = frozenset("div section td".split())


def is_furniture(tag: str, attrs: dict[str, str | None], within_article: bool) -> bool:
    """Whether an element is page furniture: by its tag, role, or names."""
    if tag in SKIPPED or (tag == "header" and not within_article):
        return True
    if tag in ("html", "body", *ARTICLES) and not within_article:
        return False
    if "hidden" in attrs or _HIDDEN.search(attrs.get("style") or "") or attrs.get("role") in FURNITURE_ROLES:
        return True
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = [w.lower() for w in _NAME.findall(name)]
        # A name such as "with-sidebar" tells what is beside the element.
        if words and words[0] not in ("has", "no", "with", "without") and (
                not FURNITURE.isdisjoint(words) or ("header" in words and not within_article)):
            return True
    return False


@dataclass
class Line:
    """A block of text and the number of tags in it. ``place`` is the part of the
    page that it belongs to: rank in ``ARTICLES`` and number of the element."""

    place: tuple[int, int]
    text: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0


@dataclass(frozen=True)
class Element:
    """An open element: whether its text is skipped, the part of the page that its
    blocks belong to, and the part that text straight in it belongs to."""

    tag: str
    skipped: bool
    part: tuple[int, int]
    own: tuple[int, int]


class LineReader(HTMLParser):
    """Cuts a page into lines, without those of page furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [Element("", False, (len(ARTICLES), 0), (len(ARTICLES), 0))]
        self.count: Counter[str] = Counter()
        self.elements = 0
        self.line: Line | None = None

    def _close(self, at: int) -> None:
        for element in self.open[at:]:
            self.count[element.tag] -= 1
        del self.open[at:]

    def _find(self, tags: tuple[str, ...], scopes: frozenset[str] = frozenset()) -> int | None:
        """The innermost open element of ``tags``, unless a scope lies between."""
        if any(self.count[tag] for tag in tags):
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at].tag in tags:
                    return at
                if self.open[at].tag in scopes:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.line = None
            closed = self._find(("p",), SCOPES)
            if closed is not None:
                self._close(closed)
        if tag in ITEMS:
            closed = self._find(ITEMS[tag], SCOPES - {tag, *ITEMS[tag]})
            if closed is not None:
                self._close(closed)
        if self.line:
            self.line.tags += 1
            if tag in ("br", "td", "th"):
                self.line.text.append(" ")
        if tag in VOID:
            return
        outer = self.open[-1]
        self.elements += 1
        part = own = outer.part if tag not in INLINE else outer.own
        within_article = part[0] < len(ARTICLES)
        if tag in ARTICLES and ARTICLES.index(tag) < part[0]:
            part = own = (ARTICLES.index(tag), self.elements)
        elif tag in PARTS and not within_article:
            part = (part[0], self.elements)
        self.open.append(Element(tag, outer.skipped or is_furniture(tag, dict(attrs), within_article), part, own))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.line = None
        at = self._find((tag,))
        if at is not None:
            self._close(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1].skipped:
            return
        if self.line is None:
            if data.isspace():
                return
            self.line = Line(self.open[-1].own)
            self.lines.append(self.line)
        self.line.text.append(data)
        if self.count["a"]:
            self.line.linked += len(data)


def smooth(values: np.ndarray, radius: int = 2, sigma: float = 1.0) -> np.ndarray:
    """Weighted mean of each value and its neighbours, by a Gaussian."""
    weight = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    inside = np.convolve(np.ones(len(values)), weight)[radius:radius + len(values)]
    return np.convolve(values, weight)[radius:radius + len(values)] / inside


def main_text(html: str) -> str:
    """The lines of the page's content, each on its own paragraph."""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    lines = [(line, text) for line in reader.lines if (text := " ".join("".join(line.text).split()))]
    if not lines:
        return ""
    length = np.array([len(text) for _, text in lines], float)
    ratio = length / [line.tags for line, _ in lines]
    smoothed = smooth(ratio)
    threshold = smoothed.std()
    content = smoothed >= threshold
    held = Counter()
    for (line, _), size, dense in zip(lines, length, ratio >= threshold):
        held[line.place] += size * dense
    best = min(rank for (rank, _), size in held.items() if size)
    inside = sum(size for (rank, _), size in held.items() if rank == best)
    if 3 * inside >= held.total():
        # The page says itself which part is the article.
        held = {place: size for place, size in held.items() if place[0] == best}
    places = {place for place, size in held.items() if size}
    return "\n\n".join(text for (line, text), chosen in zip(lines, content) if line.place in places
                       and (chosen or line.place[0] < len(ARTICLES) or 2 * line.linked < len(text)))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page: the article without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and reader comments.

    Character references are decoded and white space within a block becomes one
    space; blocks are joined by an empty line, in page order. Nothing of the article
    is shortened. Null and empty pages, and pages without content, have an empty text.
    """
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py() or "") for html in pages], pa.string())

    return pages.withColumn(text_col, F.arrow_udf(extract, "string")(html_col))
