"""Main text of web pages by composite text density.

Every element of a page gets a density: characters outside links per tag.  The element
whose children have the largest sum of densities holds the article; the selection then
climbs towards the body for as long as a parent is still denser than the whole body.
Parts that are never the article (menus, adverts, forms, reader comments and so on, known
by tag, role or class name) count towards the body's density only.  A name or a form does not
exclude an element around the article or around most of the page's text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapvault.session import read_table

# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line; all others start and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
# Elements that end where one of the same group starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
# Elements that an unclosed one of those groups cannot reach beyond.
CONTAINERS = frozenset("ul ol dl table article section main div body html aside nav header footer form blockquote".split())
# Elements that never hold the article.
OUTSIDE = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg canvas"
    " audio video dialog menu".split()
)
# Words in a class, id or role that mark such parts.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent"
    " contentinfo cookie cookies disclaimer disqus footer form gdpr login masthead menu modal nav navbar navigation"
    " newsletter notice notices notification overlay pagination popup promo promotion recommended related replies"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Those of them that mark comments and other articles, which are often longer than the article.
COMMENT_NAMES = frozenset("comment comments commentlist disqus related replies".split())

# A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


class _Element:
    __slots__ = ("tag", "parent", "children", "outside", "linked", "last", "chars", "link_chars", "tags", "spot", "names")

    def __init__(self, tag: str, parent: _Element | None, spot: int, outside: bool, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.spot, self.last = tag, parent, spot, spot
        self.names = names  # what speaks against the element, unless it holds the article
        self.outside = outside or (parent is not None and parent.outside)
        self.linked = tag == "a" or (parent is not None and parent.linked)
        self.children: list[_Element] = []
        self.chars = self.link_chars = 0
        self.tags = 1

    def density(self) -> float:
        return (self.chars - self.link_chars) / self.tags


class _Page(HTMLParser):
    """Collects elements in page order and the text pieces with their element and block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", None, 0, False)]
        self.open = self.elements[:]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[tuple[int, int, str]] = []
        self.block = 0

    def _close(self, depth: int) -> None:
        for gone in self.open[depth:]:
            gone.last = len(self.elements) - 1
            self.open_tags[gone.tag] -= 1
        del self.open[depth:]

    def _close_open(self, tags: set[str], stops: frozenset[str]) -> None:
        """End the outermost open element of ``tags`` that no element of ``stops`` encloses."""
        if not any(self.open_tags[t] for t in tags):
            return
        found = 0
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                found = depth
            elif self.open[depth].tag in stops:
                break
        if found:
            self._close(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.block += 1
            self._close_open({"p"}, CONTAINERS)
            if tag in SIBLINGS:
                self._close_open(SIBLINGS[tag], CONTAINERS)
        parent = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        outside = tag in OUTSIDE or (tag == "header" and not self.open_tags["article"])
        found = OUTSIDE_NAMES.intersection(re.split(r"[^a-z]+", names)) if names else frozenset()
        element = _Element(tag, parent, len(self.elements), outside, found | {"form"} if tag == "form" else found)
        self.elements.append(element)
        parent.children.append(element)
        if tag in VOID:
            self.pieces.append((parent.spot, self.block, " "))
        else:
            self.open.append(element)
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash of <div/> has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if self.open_tags[tag]:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    self._close(depth)
                    break
                if tag in INLINE and self.open[depth].tag not in INLINE:
                    break

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1].spot, self.block, data))


def _measure(page: _Page, everything: bool) -> None:
    """Sum characters and tags upwards; ``everything`` also counts parts outside the article."""
    for e in page.elements:
        e.chars = e.link_chars = 0
        e.tags = 1
    for spot, _, text in page.pieces:
        e = page.elements[spot]
        if (everything or not e.outside) and e.tag not in ("script", "style"):
            n = len(text) - text.count(" ")
            e.chars += n
            e.link_chars += n * e.linked
    for e in reversed(page.elements[1:]):
        if everything or not e.outside:
            e.parent.chars += e.chars
            e.parent.link_chars += e.link_chars
            e.parent.tags += e.tags


def _exclude_named(page: _Page, body: _Element) -> None:
    """Exclude elements by their names, except those around an article or most of the text outside links."""
    named = [e for e in page.elements if e.names and e.tag not in ("html", "body", "article", "main")]
    if not named:
        return
    _measure(page, everything=False)
    text = lambda e: e.chars - e.link_chars
    holds = lambda outer, e: outer.spot <= e.spot <= outer.last
    articles = [e for e in page.elements if e.tag in ("article", "main") and not e.outside and text(e)
                and COMMENT_NAMES.isdisjoint(e.names)]
    # Teasers and comments can be articles too, but short ones.
    longest = max((text(e) for e in articles if e.tag == "article"), default=0)
    articles = [e for e in articles if e.tag == "main" or 2 * text(e) >= longest]
    spots = [a.spot for a in articles]
    around = lambda e: bisect_left(spots, e.spot) < bisect_left(spots, e.last + 1)
    excluded = {e.spot for e in named if not e.outside and not (
        around(e)
        or 2 * text(e) > text(body) and COMMENT_NAMES.isdisjoint(e.names) and all(holds(a, e) for a in articles)
    )}
    left, end = text(body), -1
    for e in named:
        if e.spot in excluded and e.spot > end:
            left, end = left - text(e), e.last
    if not left:
        excluded -= {e.spot for e in named if 2 * text(e) > text(body)}
    for e in page.elements[1:]:
        e.outside = e.outside or e.parent.outside or e.spot in excluded


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one a line; '' where there is none."""
    page = _Page()
    page.feed(CUT_TAG.sub("", html or ""))
    page.close()
    page._close(1)
    page.elements[0].last = len(page.elements) - 1
    body = next((e for e in page.elements if e.tag == "body"), page.elements[0])
    _measure(page, everything=True)
    threshold = body.density()
    _exclude_named(page, body)
    _measure(page, everything=False)
    inside = [e for e in page.elements[body.spot : body.last + 1] if not e.outside]
    best = max(inside, key=lambda e: sum(c.density() for c in e.children if not c.outside), default=body)
    while best is not body and best.parent is not body and best.parent.parent and best.parent.density() >= threshold:
        best = best.parent
    blocks: dict[int, list[str]] = {}
    for spot, block, text in page.pieces:
        if best.spot <= spot <= best.last and not page.elements[spot].outside:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), text, pc.utf8_length(text).cast(pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null or empty page has the text '' and repeated rows stay repeated; other columns of
    the input are ignored.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages"))
