"""The main text of web pages, from the ratio of text to tags along the page.

A streaming parser cuts a page into lines of text, one for each block, and counts the tags in each.
Ratios are smoothed with a Gaussian along the page and split into two clusters; lines in the upper one
are content. What holds most of that content is the article, and all of its lines are returned but for
blocks that name themselves as something else, such as menus, adverts and comments. A name alone isn't
enough: a block with such a name that holds the article, or most of the page, is only its frame.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.session import table

SMOOTHING = 1.0
#: An element is the article if it holds at least this share of the content.
ARTICLE_SHARE = 0.7
#: A block frames the article, whatever its name, if it holds at least this share of the text on the page.
FRAME_SHARE = 0.3

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are part of a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
#: Elements whose text is never part of the page's prose.
UNREAD = frozenset(
    "head title script style noscript template svg math canvas iframe object audio video select textarea button input option dialog".split()
)
ASIDE = frozenset("nav aside footer menu".split())
#: Elements that hold blocks, and so can be the article.
HOLDERS = frozenset("html body main article section div td center blockquote".split())
ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar toolbar form".split())
#: Words in a class or id that name a block as something other than the article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion nav navbar navigation menu menubar "
    "breadcrumb breadcrumbs sidebar footer cookie cookies consent gdpr notice notices banner popup modal overlay newsletter subscribe "
    "subscription signup login social share sharing related recommended recommendations pagination pager toolbar widget widgets comment "
    "comments commentlist disqus replies respond masthead topbar skip".split()
)
#: A tag that the end of the page cuts off.
BROKEN_OFF = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Element:
    """``other`` parts are never the article; ``named`` ones call themselves something else, but may frame it."""

    tag: str
    parent: Element | None
    unread: bool
    other: bool
    named: bool = False
    marked: bool = False
    chars: int = 0
    content: int = 0

    def upwards(self) -> Iterator[Element]:
        element = self
        while element is not None:
            yield element
            element = element.parent


@dataclass
class Line:
    holder: Element
    parts: list[str] = field(default_factory=list)
    tags: int = 1
    text: str = ""


def _is_other(tag: str, attributes: dict[str, str | None], inside_article: bool) -> bool:
    """Whether an element is something other than the article by its tag, its role, or because it is hidden."""
    if tag in ASIDE or tag == "header" and not inside_article:
        return True
    if (attributes.get("role") or "").lower() in ROLES or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "display:none" in (attributes.get("style") or "").replace(" ", "").lower()


def _is_named(tag: str, attributes: dict[str, str | None], inside_article: bool) -> bool:
    """Whether a class or id names an element as something other than the article. Forms count too."""
    if tag in ("html", "body", "main"):
        return False
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    found = {part.lower() for part in NAME_PART.findall(names)}
    return tag == "form" or bool(found & OTHER_NAMES) or "header" in found and not inside_article


class Lines(HTMLParser):
    """Collects the lines of a page as its tags and texts go by."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.element = Element("", None, False, False)
        self.lines = [Line(self.element)]
        self.elements = [self.element]

    def _break(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(Line(self.element))
        self.lines[-1].holder = self.element

    def handle_starttag(self, tag, attrs) -> None:
        self.lines[-1].tags += 1
        if tag in INLINE and tag not in ("label",):
            named = dict(attrs)
            if "hidden" not in named and not named.get("class") and not named.get("id"):
                return
            if tag in VOID or not (_is_other(tag, named, True) or _is_named(tag, named, True)):
                return
        if tag == "br":
            self.lines[-1].parts.append(" ")
            return
        if tag == "p" and self.element.tag == "p" or tag == "li" and self.element.tag == "li":
            self.element = self.element.parent
        if tag in VOID:
            self._break()
            return
        above = self.element
        if tag == "body":
            while above.parent is not None and above.tag != "html":
                above = above.parent
        inside = above.tag in ("article", "main")
        upper = above
        while upper.parent is not None and not inside:
            upper = upper.parent
            inside = upper.tag in ("article", "main")
        found = dict(attrs)
        self.element = Element(tag, above, above.unread or tag in UNREAD, above.other or _is_other(tag, found, inside), _is_named(tag, found, inside))
        self.elements.append(self.element)
        if tag in ("h1", "main", "article") and not self.element.other and not self.element.named:
            for element in self.element.upwards():
                element.marked = True
        self._break()

    def handle_startendtag(self, tag, attrs) -> None:
        # A slash before the end of a tag means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag) -> None:
        self.lines[-1].tags += 1
        element = self.element
        while element.parent is not None and element.tag != tag:
            if tag not in HOLDERS and element.tag in HOLDERS:
                return
            element = element.parent
        if element.parent is not None:
            self.element = element.parent
            self._break()

    def handle_data(self, data) -> None:
        if not self.element.unread:
            self.lines[-1].parts.append(data)

    def drop_named(self) -> None:
        """Count named elements as other parts, unless they frame the article. Elements come before what they hold."""
        for line in self.lines:
            if not line.holder.other:
                for element in line.holder.upwards():
                    element.chars += len(line.text)
        page = self.elements[0]
        for element in self.elements[1:]:
            frame = element.chars >= FRAME_SHARE * page.chars and element.marked == page.marked
            element.other |= element.parent.other or element.named and not frame


def smooth(ratios: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    weights = np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    return np.convolve(ratios, kernel)[3:-3] / weights


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Split values into two clusters around their means; flags those in the upper one."""
    low, high = values.min(), values.max()
    for _ in range(20):
        limit = (low + high) / 2
        above = values >= limit
        if above.all():
            break
        means = values[~above].mean(), values[above].mean()
        if means == (low, high):
            break
        low, high = means
    return values >= (low + high) / 2


def main_text(html: str | None) -> str:
    """The text of the article on a page; empty if there is none.

    White space within a block, no-break spaces included, becomes one space, and so does the end of a
    block. Tags that are left open or closed twice, and a page that breaks off, do no harm.
    """
    page = Lines()
    page.feed(BROKEN_OFF.sub("", html or ""))
    page.close()
    for line in page.lines:
        line.text = " ".join("".join(line.parts).split())
    page.drop_named()
    lines = [line for line in page.lines if line.text and not line.holder.other]
    if not lines:
        return ""
    ratios = np.array([len(line.text) / line.tags for line in lines])
    content = upper_cluster(smooth(ratios))
    total = 0
    for line, is_content in zip(lines, content, strict=True):
        if is_content:
            total += len(line.text)
            element = line.holder
            while element is not None:
                element.content += len(line.text)
                element = element.parent
    article = _article(lines, total)
    return " ".join(line.text for line in lines if _within(line.holder, article))


def _article(lines: list[Line], total: int) -> Element:
    """The element that holds the content: one marked as the article, else the innermost with most of it."""
    best = marked = None
    for line in lines:
        element, depth = line.holder, 0
        while element is not None:
            if element.content >= ARTICLE_SHARE * total and element.tag in ("article", "main", *HOLDERS, ""):
                if element.tag in ("article", "main"):
                    marked = marked or element
                best = best or element
            element = element.parent
        if marked:
            return marked
    while best is not None and best.parent is not None and best.tag not in ("body", "html", "main", "article"):
        # A lone paragraph fills its own box; its heading stands beside it.
        beside = [line for line in lines if _within(line.holder, best.parent) and not _within(line.holder, best)]
        if best.parent.tag in ("body", "html", "") or not beside and best.parent.tag == "" or sum(len(x.text) for x in beside) > (1 - ARTICLE_SHARE) * total:
            break
        best = best.parent
    return best or lines[0].holder


def _within(element: Element | None, holder: Element) -> bool:
    while element is not None:
        if element is holder:
            return True
        element = element.parent
    return False


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the markup of each page by ``text``, its main text, and count its code points in ``n_chars``.

    All other columns stay, null or repeated as they are, save any named ``text`` or ``n_chars``. A null or
    empty page has an empty text.
    """
    kept = [i for i, name in enumerate(pages.columns) if name not in (html_col, "text", "n_chars")]
    at = pages.columns.index(html_col)
    schema = T.StructType([*(T.StructField(f"c{i}", pages.schema[i].dataType) for i in kept), T.StructField("text", T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=schema.names)

    renamed = pages.toDF(*(f"c{i}" for i in range(len(pages.columns))))
    read_pages = renamed.select(*(f"c{i}" for i in kept), F.col(f"c{at}").cast("string")).mapInArrow(read, schema)
    return read_pages.select(*(F.col(f"c{i}").alias(pages.columns[i]) for i in kept), "text", F.length("text").cast("long").alias("n_chars"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
