"""Documents for extraction: aligned hints, flat text from HTML, and a size budget.

``strip_markup`` and ``truncate_documents`` are regular-expression and string
built-ins that run inside whole-stage code generation. ``clean_pages`` needs an
HTML tree (elements removed by tag and by class, nested), which regular
expressions cannot express; it runs the standard library's ``html.parser`` in an
Arrow-batched pandas UDF over the page column only, and falls back to the
regular-expression pass when the tree pass leaves too little text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from talentlake.functions.rules import BOILERPLATE_TAGS, HTML_ENTITIES, NOISE_CLASS_WORDS
from talentlake.functions.text import nonempty
from talentlake.session import table
from talentlake.sources.captures import parse_json, usable, vstr

# Model input budget in characters (code points).
MAX_CHARS = 15_000
# A tree-pass result is used only when it is longer than this.
MIN_TREE_TEXT = 100


# --------------------------------------------------------------------------- documents


def prepare_documents(bronze: DataFrame) -> DataFrame:
    """One document per posting: HTML (or HTML built from title and description) plus hints.

    Hints fall back to the source payload: ``name`` for the title, ``companyName``
    then the landing metadata for the company, ``jobUrl`` for the URL.
    """
    raw = F.col("__payload")
    title, desc, html = nonempty(F.col("title")), nonempty(F.col("description")), nonempty(F.col("html"))
    built = F.concat(
        F.lit("<h1>"), F.coalesce(F.col("title"), F.lit("")), F.lit("</h1><div>"),
        F.coalesce(F.col("description"), F.lit("")), F.lit("</div>"),
    )
    return (
        bronze.dropDuplicates(["record_id"])
        .filter(html.isNotNull() | title.isNotNull() | desc.isNotNull())
        .withColumn("__payload", parse_json(F.col("raw")))
        .select(
            "record_id",
            "seq",
            F.coalesce(html, built).alias("doc"),
            F.coalesce(title, vstr(raw, "$.name")).alias("title_hint"),
            F.coalesce(nonempty(F.col("company")), vstr(raw, "$.companyName"), F.col("meta.company")).alias("company_hint"),
            F.coalesce(nonempty(F.col("url")), vstr(raw, "$.jobUrl")).alias("url_hint"),
            F.coalesce(nonempty(F.col("platform")), F.lit("unknown")).alias("platform_hint"),
        )
    )


PREPARE_DOCUMENTS_SQL = """
WITH b AS (SELECT DISTINCT ON (record_id) * FROM bronze_postings),
n AS (SELECT record_id, seq, nullif(html, '') AS h, nullif(title, '') AS t, nullif(description, '') AS d,
             title, description, company, url, platform, meta, raw,
             CASE WHEN json_valid(raw) THEN raw END AS j FROM b)
SELECT record_id, seq,
  coalesce(h, '<h1>' || coalesce(title, '') || '</h1><div>' || coalesce(description, '') || '</div>') AS doc,
  coalesce(t, json_extract_string(j, '$.name')) AS title_hint,
  coalesce(nullif(company, ''), json_extract_string(j, '$.companyName'), meta.company) AS company_hint,
  coalesce(nullif(url, ''), json_extract_string(j, '$.jobUrl')) AS url_hint,
  coalesce(nullif(platform, ''), 'unknown') AS platform_hint
FROM n WHERE h IS NOT NULL OR t IS NOT NULL OR d IS NOT NULL
"""


# --------------------------------------------------------------------------- flat text

_BLOCKS = r"(?is)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>"
_TAG = r"<[^>]+>"
_SPACES = r"(?U)\s+"


def strip_markup_text(html: Column) -> Column:
    """Flat text: script and style blocks deleted, tags to spaces, five entities decoded, spaces collapsed."""
    text = F.regexp_replace(F.regexp_replace(html, _BLOCKS, ""), _TAG, " ")
    for entity, char in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(F.regexp_replace(text, _SPACES, " "), r"^ | $", "")


def strip_markup(bronze: DataFrame) -> DataFrame:
    """One flat text per posting that has HTML."""
    return (
        bronze.filter(F.col("html").isNotNull())
        .dropDuplicates(["record_id"])
        .select("record_id", strip_markup_text(F.col("html")).alias("text"))
    )


_WS_CLASS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
STRIP_MARKUP_SQL = f"""
WITH b AS (SELECT DISTINCT ON (record_id) record_id, html FROM bronze_postings WHERE html IS NOT NULL),
s AS (SELECT record_id, regexp_replace(regexp_replace(html, '(?is)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>', '', 'g'),
                                      '<[^>]+>', ' ', 'g') AS t FROM b),
e AS (SELECT record_id, replace(replace(replace(replace(replace(t, '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<'),
                                        '&gt;', '>'), '&quot;', '"') AS t FROM s)
SELECT record_id, trim(regexp_replace(t, '{_WS_CLASS}', ' ', 'g')) AS text FROM e
"""


def truncate_text(text: Column, max_chars: int = MAX_CHARS) -> Column:
    """Fit text to ``max_chars``: cut after the last full stop past 70%, else before the last space past 90%."""
    m = int(max_chars)
    p = F.substring(text, 1, m)
    n = F.char_length(p)
    last_dot = n - F.locate(".", F.reverse(p))  # zero-based; n when absent
    last_space = n - F.locate(" ", F.reverse(p))
    dot_found = F.locate(".", F.reverse(p)) > 0
    space_found = F.locate(" ", F.reverse(p)) > 0
    cut = (
        F.when(dot_found & (last_dot > F.lit(0.7 * m)), F.substring(p, 1, last_dot + 1))
        .when(space_found & (last_space > F.lit(0.9 * m)), F.concat(F.substring(p, 1, last_space), F.lit("...")))
        .otherwise(F.concat(p, F.lit("...")))
    )
    return F.when(F.char_length(text) <= m, text).otherwise(cut)


def truncate_documents(bronze: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """Each description fitted to the budget, with ``cut`` when it changed."""
    d = F.col("description")
    return bronze.dropDuplicates(["record_id"]).select(
        "record_id",
        truncate_text(d, max_chars).alias("text"),
        F.coalesce(F.char_length(d) > int(max_chars), F.lit(False)).alias("cut"),
    )


TRUNCATE_DOCUMENTS_SQL = """
WITH b AS (SELECT DISTINCT ON (record_id) record_id, description AS d FROM bronze_postings),
p AS (SELECT record_id, d, left(d, 15000) AS p FROM b),
q AS (SELECT record_id, d, p, length(p) - strpos(reverse(p), '.') AS dot, strpos(reverse(p), '.') > 0 AS has_dot,
             length(p) - strpos(reverse(p), ' ') AS sp, strpos(reverse(p), ' ') > 0 AS has_sp FROM p)
SELECT record_id,
  CASE WHEN d IS NULL THEN NULL WHEN length(d) <= 15000 THEN d
       WHEN has_dot AND dot > 10500 THEN left(p, dot + 1)
       WHEN has_sp AND sp > 13500 THEN left(p, sp) || '...'
       ELSE p || '...' END AS text,
  coalesce(length(d) > 15000, false) AS cut
FROM q
"""


# --------------------------------------------------------------------------- tree pass


class _TextCollector(HTMLParser):
    """Collects text nodes outside boilerplate elements and noise-class elements."""

    def __init__(self, drop_tags: frozenset[str], noise: tuple[str, ...]):
        super().__init__(convert_charrefs=True)
        self.drop_tags, self.noise = drop_tags, noise
        self.stack: list[tuple[str, bool]] = []
        self.dropped = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        classes = " ".join(v or "" for k, v in attrs if k == "class").lower()
        drop = tag in self.drop_tags or any(w in classes for w in self.noise)
        if tag in ("br", "img", "hr", "meta", "link", "input", "wbr", "source", "area", "col", "embed"):
            return
        self.stack.append((tag, drop))
        self.dropped += drop

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                for _, d in self.stack[i:]:
                    self.dropped -= d
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.dropped == 0:
            s = data.strip()
            if s:
                self.parts.append(s)


def tree_text(html: str | None, drop_tags=BOILERPLATE_TAGS, noise=NOISE_CLASS_WORDS) -> str:
    """Readable text of a page: non-empty text nodes outside boilerplate, one per line."""
    if not html:
        return ""
    parser = _TextCollector(frozenset(drop_tags), tuple(w.lower() for w in noise))
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        return ""
    return re.sub(r"\n{3,}", "\n\n", "\n".join(parser.parts))


def _tree_texts(pages: pd.Series) -> pd.Series:
    return pages.map(tree_text)


_tree_text_udf = F.pandas_udf(_tree_texts, StringType())


def clean_page_text(html: Column, max_chars: int | None = MAX_CHARS) -> Column:
    """Tree pass, else the flat-text pass when it leaves 100 characters or fewer, then the budget, if there is one."""
    tree = _tree_text_udf(html)
    text = F.when(F.coalesce(html, F.lit("")) == "", F.lit("")).when(
        F.char_length(tree) > MIN_TREE_TEXT, tree
    ).otherwise(strip_markup_text(html))
    return text if max_chars is None else truncate_text(text, max_chars)


def clean_pages(pages: DataFrame, html: str = "html", key: str = "record_id", max_chars: int = MAX_CHARS) -> DataFrame:
    """Readable, budget-sized text of each page, with its length before and after."""
    return pages.select(key, F.col(html).alias("__h")).select(
        key,
        clean_page_text(F.col("__h"), max_chars).alias("text"),
        F.char_length("__h").alias("html_chars"),
    ).withColumn("text_chars", F.char_length("text"))


# --------------------------------------------------------------------------- jobs over a lake folder


def prepare_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return prepare_documents(table(spark, root, "bronze_postings"))


def strip_markup_job(spark: SparkSession, root: str) -> DataFrame:
    return strip_markup(table(spark, root, "bronze_postings"))


def truncate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return truncate_documents(table(spark, root, "bronze_postings"))


def clean_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the HTML of bronze postings and of usable HTML captures (detail and listing pages)."""
    bronze = (
        table(spark, root, "bronze_postings").filter(F.col("html").isNotNull()).dropDuplicates(["record_id"])
        .select(F.lit("bronze").alias("source"), F.col("record_id").alias("id"), "html")
    )
    pages = (
        usable(table(spark, root, "captures").filter(F.lower("content_type").startswith("text/html")))
        .dropDuplicates(["seq"])
        .select(F.lit("captures").alias("source"), F.col("seq").cast("string").alias("id"), F.col("body").alias("html"))
    )
    both = bronze.unionByName(pages)
    return both.select(
        "source", "id", clean_page_text(F.col("html")).alias("text"), F.char_length("html").alias("html_chars")
    ).withColumn("text_chars", F.char_length("text"))
