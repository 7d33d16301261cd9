"""HTML captures: listing pages split into posting cards, and detail pages, per site profile.

Cards and details need an element tree (a card is an element matched by tag,
class or attribute, and its fields are found inside it), which regular
expressions cannot express. Each page is parsed with the standard library's
``html.parser`` inside ``mapInPandas``: Spark ships Arrow batches of pages to
Python workers, so pages are parsed in parallel where they were scanned, and only
the small card and detail rows come back. Page bodies are never collected.

A profile is plain data: how to find cards in a listing page and fields in a card
or a detail page. A card without a link is dropped in every profile.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.session import table
from talentlake.sources.captures import once_per_capture, usable

NOT_AVAILABLE = "N/A"
NO_COMPANY = "Confidencial"
DETAIL_PREVIEW_CHARS = 500
# Pages whose cards or details a task collects before it hands them on.
PAGES_AT_ONCE = 200
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


# --------------------------------------------------------------------------- a small element tree


class Node:
    """An element. It does not know its parent, so a page's tree is freed as soon as the page is done."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag, self.attrs, self.children = tag, attrs, []

    def text(self) -> str:
        """Text of the element and its descendants."""
        out: list[str] = []

        def walk(n: Node) -> None:
            for c in n.children:
                if isinstance(c, str):
                    out.append(c)
                elif c.tag not in ("script", "style"):
                    walk(c)

        walk(self)
        return "".join(out)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def find_all(self, match: Callable[[Node], bool]) -> list[Node]:
        """Descendant elements that match, in document order."""
        found: list[Node] = []
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            if match(n):
                found.append(n)
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))
        return found

    def find(self, match: Callable[[Node], bool]) -> Node | None:
        hits = self.find_all(match)
        return hits[0] if hits else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs})
        self.open[-1].children.append(node)
        if tag not in _VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Node(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str) -> Node:
    b = _TreeBuilder()
    try:
        b.feed(html or "")
        b.close()
    except Exception:
        pass
    return b.root


# Element tests used by the profiles.
def tag(name: str) -> Callable[[Node], bool]:
    return lambda n: n.tag == name


def cls(name: str, tag_name: str | None = None) -> Callable[[Node], bool]:
    return lambda n: name in n.classes() and (tag_name is None or n.tag == tag_name)


def attr_contains(key: str, part: str, tag_name: str | None = None) -> Callable[[Node], bool]:
    return lambda n: part in n.attrs.get(key, "") and (tag_name is None or n.tag == tag_name)


def any_of(*tests: Callable[[Node], bool]) -> Callable[[Node], bool]:
    return lambda n: any(t(n) for t in tests)


def _text(n: Node | None) -> str:
    return n.text().strip() if n is not None else ""


def _after_colon(n: Node | None) -> str:
    """The label's part after ': ' (an aria-label like 'Local de trabalho: Recife'), else the text."""
    if n is None:
        return ""
    label = n.attrs.get("aria-label", "")
    return label.split(": ", 1)[-1].strip() if ":" in label else n.text().strip()


def _base(url: str) -> str:
    parts = urlsplit(url or "")
    return f"{parts.scheme}://{parts.netloc}" if parts.scheme and parts.netloc else ""


def _absolute(href: str, page_url: str) -> str:
    return href if href.startswith("http") else _base(page_url) + (href if href.startswith("/") else "/" + href)


# --------------------------------------------------------------------------- profiles


def _cards_board(root: Node, page_url: str) -> Iterator[dict]:
    """Job-board portal cards: links to ``/job/`` with aria-labelled fields."""
    for card in root.find_all(attr_contains("href", "/job/", "a")):
        href = card.attrs.get("href", "")
        if not href:
            continue
        company_el = card.find(any_of(attr_contains("aria-label", "empresa", "p"), attr_contains("aria-label", "company")))
        company = _text(company_el)
        if company_el is None:
            label = card.attrs.get("aria-label", "")
            company = label.split(" - ")[0].strip() if " - " in label else ""
        date_el = card.find(lambda n: n.tag == "p" and "Publicada em" in n.text())
        m = re.search(r"(\d{2}/\d{2}/\d{4})", date_el.text()) if date_el is not None else None
        yield {
            "url": _absolute(href, page_url),
            "title": _text(card.find(tag("h3"))),
            "company": company,
            "location": _after_colon(card.find(any_of(attr_contains("aria-label", "Local de trabalho"),
                                                      attr_contains("aria-label", "location")))),
            "work_model": _after_colon(card.find(any_of(attr_contains("aria-label", "Modelo de trabalho"),
                                                        attr_contains("aria-label", "work model")))),
            "level": None,
            "date_text": m.group(1) if m else "",
        }


def _cards_listing_site(root: Node, page_url: str) -> Iterator[dict]:
    """Classified-site cards: ``.vaga`` items with a details link and labelled spans."""
    for card in root.find_all(cls("vaga")):
        link = card.find(cls("link-detalhes-vaga"))
        href = link.attrs.get("href", "") if link is not None else ""
        if not href:
            continue
        yield {
            "url": _absolute(href, page_url) if href.startswith("/") else href,
            "title": _text(link),
            "company": _text(card.find(cls("emprVaga"))),
            "location": _text(card.find(cls("vaga-local"))),
            "work_model": None,
            "level": _text(card.find(cls("nivelVaga"))),
            "date_text": _text(card.find(cls("data-publicacao"))),
        }


def _cards_network(root: Node, page_url: str) -> Iterator[dict]:
    """Professional-network cards: list items holding a ``.base-card``; remote search, so ``Remoto``."""
    for item in root.find_all(lambda n: n.tag == "li" and n.find(cls("base-card")) is not None):
        link = item.find(cls("base-card__full-link", "a"))
        href = link.attrs.get("href", "") if link is not None else ""
        if not href:
            continue
        title = _text(item.find(cls("base-search-card__title")))
        company = _text(item.find(cls("base-search-card__subtitle")))
        time_el = item.find(tag("time"))
        yield {
            "url": href.split("?")[0],
            "title": title or NOT_AVAILABLE,
            "company": company or NOT_AVAILABLE,
            "location": _text(item.find(cls("job-search-card__location"))),
            "work_model": "Remoto",
            "level": None,
            "date_text": time_el.attrs.get("datetime", "") if time_el is not None else "",
        }


def _cards_tech_board(root: Node, page_url: str) -> Iterator[dict]:
    """Tech-board cards: ``div.cell-list`` with an ``h3`` title; company defaults to ``Confidencial``."""
    for card in root.find_all(cls("cell-list", "div")):
        title_el = card.find(tag("h3"))
        link = card.find(tag("a"))
        href = link.attrs.get("href", "") if link is not None else ""
        if title_el is None or not href:
            continue
        yield {
            "url": _absolute(href, page_url),
            "title": _text(title_el),
            "company": _text(card.find(cls("company-name", "span"))) or NO_COMPANY,
            "location": None,
            "work_model": None,
            "level": None,
            "date_text": None,
        }


def _detail_board(root: Node, page_url: str) -> dict:
    host = urlsplit(page_url).netloc.split(".")[0]
    return {"title": _text(root.find(tag("h1"))), "company": host.replace("-", " ").title(),
            "salary_text": None, "description_preview": None}


def _detail_listing_site(root: Node, page_url: str) -> dict:
    desc = _text(root.find(any_of(cls("job-description__text"), cls("vaga-descricao"), cls("infoVaga"))))
    return {
        "title": _text(root.find(tag("h1"))),
        "company": _text(root.find(any_of(cls("job-shortdescription__company"), cls("vaga-empresa"),
                                         cls("exibe-nome-empresa")))),
        "salary_text": _text(root.find(any_of(cls("job-shortdescription__salary"), cls("vaga-salario")))),
        "description_preview": desc[:DETAIL_PREVIEW_CHARS],
    }


def _detail_network(root: Node, page_url: str) -> dict:
    return {"title": _text(root.find(cls("top-card-layout__title", "h1"))) or NOT_AVAILABLE, "company": None,
            "salary_text": None, "description_preview": None}


@dataclass(frozen=True)
class SiteProfile:
    """How one site lays out listing and detail pages."""

    platform: str
    detail_url: str  # a URL containing this is a detail page
    cards: Callable[[Node, str], Iterator[dict]]
    detail: Callable[[Node, str], dict] | None


PROFILES = {
    p.platform: p
    for p in (
        SiteProfile("gupy", "/job/", _cards_board, _detail_board),
        SiteProfile("vagas", "/vagas/v", _cards_listing_site, _detail_listing_site),
        SiteProfile("linkedin", "/jobs/view/", _cards_network, _detail_network),
        SiteProfile("programathor", "\0", _cards_tech_board, None),
    )
}

CARD_SCHEMA = (
    "capture_seq bigint, pos int, platform string, query string, title string, company string, location string, "
    "work_model string, level string, date_text string, url string"
)
DETAIL_SCHEMA = (
    "capture_seq bigint, platform string, url string, title string, company string, salary_text string, "
    "description_preview string, html string"
)


def is_detail(platform: str, url: str) -> bool:
    p = PROFILES.get(platform)
    return p is not None and p.detail is not None and p.detail_url in (url or "")


def _few_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in frames of ``PAGES_AT_ONCE`` pages: a task holds the rows found in those, not in a whole batch."""
    for b in batches:
        for start in range(0, len(b), PAGES_AT_ONCE):
            yield b.iloc[start:start + PAGES_AT_ONCE]


def _cards_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in _few_pages(batches):
        rows = []
        for seq, platform, query, url, body in zip(b["seq"], b["platform"], b["query"], b["url"], b["body"]):
            profile = PROFILES.get(platform)
            if profile is None or is_detail(platform, url):
                continue
            for pos, card in enumerate(profile.cards(parse_html(body), url)):
                rows.append({"capture_seq": seq, "pos": pos, "platform": platform, "query": query, **card})
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in CARD_SCHEMA.split(", ")])


def _details_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in _few_pages(batches):
        rows = []
        for seq, platform, url, body in zip(b["seq"], b["platform"], b["url"], b["body"]):
            if not is_detail(platform, url):
                continue
            fields = PROFILES[platform].detail(parse_html(body), url)
            rows.append({"capture_seq": seq, "platform": platform, "url": url, "html": body, **fields})
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in DETAIL_SCHEMA.split(", ")])


def html_pages(captures: DataFrame) -> DataFrame:
    """Usable HTML captures of sites with a profile, once each, with only the columns parsing needs."""
    pages = captures.filter(
        F.col("platform").isin(list(PROFILES)) & F.lower("content_type").startswith("text/html")
    ).select("seq", "platform", "query", "url", "status", "body")
    return once_per_capture(usable(pages)).select("seq", "platform", "query", "url", "body")


def detail_page(platform: Column, url: Column) -> Column:
    """True for a detail page of a profiled site (the same test as ``is_detail``, in the JVM)."""
    test = F.lit(False)
    for p in PROFILES.values():
        if p.detail is not None:
            test = F.when(platform == p.platform, F.coalesce(url.contains(p.detail_url), F.lit(False))).otherwise(test)
    return test


def ingest_listing_pages(captures: DataFrame) -> DataFrame:
    """One row per posting card of each listing page: title, company, place, work model, level, date, link.

    Detail pages are filtered out before the Python workers, so only listing pages are shipped.
    """
    pages = html_pages(captures)
    return pages.filter(~detail_page(F.col("platform"), F.col("url"))).mapInPandas(_cards_of, CARD_SCHEMA)


def ingest_detail_pages(captures: DataFrame) -> DataFrame:
    """One row per detail page: title, company, salary text, a description preview and the HTML."""
    pages = html_pages(captures)
    return pages.filter(detail_page(F.col("platform"), F.col("url"))).mapInPandas(_details_of, DETAIL_SCHEMA)


def attach_listings(details: DataFrame, cards: DataFrame) -> DataFrame:
    """Each detail record (latest fetch per URL) with its first listing card nested; cards without detail drop."""
    first_card = cards.groupBy("url").agg(
        F.min(F.struct("capture_seq", "pos", "title", "company", "location", "work_model", "level", "date_text"))
        .alias("listing")
    )
    latest = details.groupBy("url").agg(F.max_by(F.struct(*[c for c in details.columns if c != "url"]), "capture_seq")
                                        .alias("__d"))
    return latest.join(first_card, "url", "inner").select("url", "__d.*", "listing")


# --------------------------------------------------------------------------- jobs over a lake folder


def ingest_listing_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_listing_pages(table(spark, root, "captures"))


def ingest_detail_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_detail_pages(table(spark, root, "captures"))


def attach_listings_job(spark: SparkSession, root: str) -> DataFrame:
    captures = table(spark, root, "captures")
    return attach_listings(ingest_detail_pages(captures), ingest_listing_pages(captures)).drop("html")
