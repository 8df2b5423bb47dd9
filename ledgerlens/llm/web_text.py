"""Main text of web pages.

Events of the standard library's streaming HTML parser cut a page into lines, one per block element.
A line's ratio of text to tags is smoothed over its neighbours with a Gaussian and compared with a
threshold of the page (Weninger, Hsu and Han, "CETR - Content Extraction via Tag Ratios", 2010).
Lines above it are dense; the section that holds most dense text is the article. Inside that section
short lines stay too, so a one-word paragraph or a heading isn't lost, while whatever is
marked as navigation, advertising, forms, notices or comments goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import ship_package

# Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that flow inside a line of text; every other element starts a new line.
INLINE = frozenset("""a abbr acronym audio b bdi bdo big br button canvas cite code data datalist del dfn em font i iframe
    img input ins kbd label map mark math meter nobr noscript object output progress q rb rp rt rtc ruby s samp script
    select slot small span strike strong style sub sup svg td template textarea th time tt u var video wbr""".split())
# Elements that never hold article text.
DROPPED = frozenset("""aside audio button canvas datalist dialog footer form head iframe input math menu nav noscript
    object option script select style svg template textarea title video""".split())
# Words in class, id or role that mark a part as no article text.
DROPPED_NAMES = frozenset("""ad ads adslot advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr masthead menu
    modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion
    recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe
    subscription toolbar widget""".split())
# Beside one of these, such a word tells what the page around the part is like: "page-with-sidebar".
QUALIFIERS = frozenset("has no with without".split())
ARTICLE = frozenset(("article", "main"))
# Elements that can hold a whole article.
SECTIONS = frozenset("article body center div html main section table tbody td tr".split())
# An element of the first kind, left open, ends where one of the second starts or an element around it ends.
IMPLIED_END = {"p": frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset
                   figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table
                   ul""".split()),
               "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
               "tr": frozenset(("tr", "tbody", "tfoot")), "td": frozenset(("td", "th", "tr")),
               "th": frozenset(("td", "th", "tr")), "option": frozenset(("option", "optgroup")),
               "head": frozenset(("body", "article", "main", "div", "p"))}
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Width of the Gaussian in lines, and the part of the page's deviation that makes a line dense.
SIGMA, THRESHOLD = 1.0, 0.5
# A section is narrowed to one of its parts while that part holds this share of its dense text.
MAJORITY = 0.7


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    dropped: bool = False      # no article text, by this element or one around it
    in_article: bool = False
    dense: int = 0             # characters of dense lines inside


@dataclass(eq=False)
class Line:
    element: Element
    text: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0


def _is_named_boilerplate(attrs: list[tuple[str, str | None]]) -> bool:
    joined = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
    names = {part.lower() for part in _NAME.findall(joined)}
    return bool(names & DROPPED_NAMES) and not names & QUALIFIERS


class PageLines(HTMLParser):
    """Collects the lines of one page with the element that each stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("", None)
        self.lines = [Line(self.root)]
        self.links = 0

    def _new_line(self) -> None:
        if self.lines[-1].text:
            self.lines.append(Line(self.at))
        else:
            self.lines[-1].element = self.at

    def _leave(self, element: Element) -> None:
        while self.at is not element.parent:
            self.links -= self.at.tag == "a"
            self.at = self.at.parent

    def _end_implied(self, tag: str) -> None:
        element = self.at
        while element.parent is not None:
            if tag in IMPLIED_END.get(element.tag, ()):
                self._leave(element)
            elif element.tag not in INLINE or element.tag in IMPLIED_END:
                return
            element = element.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        self.lines[-1].tags += 1
        if tag not in VOID:
            above = self.at
            inside = above.in_article or tag in ARTICLE
            dropped = tag in DROPPED or (tag == "header" and not inside) or (
                tag not in ("html", "body", "main") and _is_named_boilerplate(attrs))
            self.at = Element(tag, above, above.dropped or dropped, inside)
            self.links += tag == "a"
        if tag not in INLINE:
            self._new_line()
        elif tag in ("br", "td", "th"):
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        element = self.at
        while element.tag != tag:
            if element.parent is None:
                return
            element = element.parent
        self._leave(element)
        if tag not in INLINE:
            self._new_line()

    def handle_data(self, data: str) -> None:
        line = self.lines[-1]
        if self.at.dropped and not line.element.dropped:
            return  # a script or a button inside a line of text
        line.text.append(data)
        if self.links:
            line.linked += len(data)


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian mean over neighbouring lines; beyond the page there is nothing to weigh."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]
    return np.convolve(ratios, kernel)[reach:reach + len(ratios)] / weight


def _around(element: Element) -> Iterator[Element]:
    """The element and all elements around it, innermost first."""
    while element is not None:
        yield element
        element = element.parent


def _main_section(kept: list[tuple[Line, str, bool]]) -> Element:
    """The innermost element that still holds most of the dense text, and the page's first title with it."""
    parts: dict[Element, set[Element]] = {}
    for line, text, dense in kept:
        for element in _around(line.element):
            element.dense += len(text) * dense
            if element.parent is None:
                section = element
            else:
                parts.setdefault(element.parent, set()).add(element)
    title = next((line.element for line, text, _ in kept
                  if line.linked < len(text) and any(e.tag == "h1" for e in _around(line.element))), None)
    with_title = set(_around(title)) if title else None
    while section.tag != "article" and (inner := parts.get(section)):
        best = max(inner, key=lambda e: e.dense)
        if best.tag not in SECTIONS or best.dense < MAJORITY * section.dense or (title and best not in with_title):
            break
        section = best
    return section


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty if the page has none.

    White space inside a block becomes one space. Damaged or cut pages are read as far as they go.
    """
    html = html or ""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match("[a-zA-Z/!?]", html[last + 1:last + 2]):
        html = html[:last]  # the page was cut inside a tag
    page = PageLines()
    page.feed(html)
    page.close()
    lines = [(line, " ".join("".join(line.text).split())) for line in page.lines]
    lines = [(line, text) for line, text in lines if text]
    if all(line.element.dropped for line, _ in lines):
        return ""
    ratios = np.array([0.0 if line.element.dropped else max(len(text) - line.linked, 0) / max(line.tags, 1)
                       for line, text in lines])
    dense = (smoothed(ratios) >= THRESHOLD * ratios.std()) & (ratios > 0)
    kept = [(line, text, bool(d)) for (line, text), d in zip(lines, dense) if not line.element.dropped]
    section = _main_section(kept)
    kept = [k for k in kept if section in _around(k[0].element)]
    if any(line.element.in_article for line, _, _ in kept):
        kept = [k for k in kept if k[0].element.in_article]
    else:
        # Without a marked article, lines made of links only are menus unless dense text surrounds them.
        kept = [k for k in kept if k[2] or k[0].linked < len(k[1])]
    return "\n\n".join(text for _, text, _ in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A page without html or without an article gets an empty text; repeated rows each keep theirs.
    Other columns play no part.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(html.as_py()) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    ship_package(pages.sparkSession)
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        convert, f"page_id {kind}, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
