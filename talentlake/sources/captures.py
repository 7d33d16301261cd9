"""Stored fetch responses (captures): health labels and the JSON posting layouts.

A capture is one fetched response: ``url``, ``platform``, ``query``, ``status``,
``content_type``, ``body``, ``fetched_at`` and the arrival order ``seq``. Refetched
pages arrive as identical rows, so rows equal in ``seq`` are one capture.

JSON bodies are parsed once (``parse_json``) into a ``VARIANT``; a cut-off
body gives null instead of an error, and every field is read with
``try_variant_get``. Nothing leaves the JVM, and each capture is parsed by the
task that scanned it: the only shuffle is the one that drops repeated captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.text import nonempty, strip
from talentlake.session import table

# Verdict labels, in the order the tests are applied.
RATE_LIMITED, BLOCKED, HTTP_ERROR, CHALLENGE, OK = "rate_limited", "blocked", "http_error", "challenge", "ok"
VERDICTS = [OK, RATE_LIMITED, BLOCKED, HTTP_ERROR, CHALLENGE]
# Parsing tasks for each core, at least: pages differ in length, so some tasks end early.
TASKS_PER_CORE = 4


def once_per_capture(captures: DataFrame) -> DataFrame:
    """One row per capture: refetched copies share ``seq``.

    Bodies take little room in a shuffle but long to parse. So captures are spread over a fixed number of
    tasks; were tasks sized by bytes, one would parse most pages while the others wait.
    """
    spark = captures.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return captures.repartition(tasks, "seq").dropDuplicates(["seq"])


# --------------------------------------------------------------------------- health


def _has(body: Column, text: str) -> Column:
    return F.coalesce(F.lower(body).contains(text), F.lit(False))


def page_verdict(status: Column, platform: Column, body: Column) -> Column:
    """``rate_limited`` (429), ``blocked`` (403), ``http_error`` (other >= 400), ``challenge`` or ``ok``.

    The professional network's challenge page says "security verification", or
    "challenge" without naming the site; elsewhere a challenge page carries a
    captcha or a ``cf-challenge`` marker. Text tests ignore case.
    """
    linkedin_challenge = _has(body, "security verification") | (_has(body, "challenge") & ~_has(body, "linkedin"))
    other_challenge = _has(body, "captcha") | _has(body, "cf-challenge")
    challenge = F.when(F.lower(platform) == "linkedin", linkedin_challenge).otherwise(other_challenge)
    return (
        F.when(status == 429, F.lit(RATE_LIMITED))
        .when(status == 403, F.lit(BLOCKED))
        .when(status >= 400, F.lit(HTTP_ERROR))
        .when(challenge, F.lit(CHALLENGE))
        .otherwise(F.lit(OK))
    )


def flag_blocked_pages(captures: DataFrame) -> DataFrame:
    """Every capture row (repeats kept) with its verdict."""
    return captures.select(
        "seq", "url", "platform", "status", page_verdict(F.col("status"), F.col("platform"), F.col("body")).alias("verdict")
    )


VERDICT_SQL = """
  CASE WHEN status = 429 THEN 'rate_limited'
       WHEN status = 403 THEN 'blocked'
       WHEN status >= 400 THEN 'http_error'
       WHEN lower(platform) = 'linkedin' AND (contains(lower(body), 'security verification')
            OR (contains(lower(body), 'challenge') AND NOT contains(lower(body), 'linkedin'))) THEN 'challenge'
       WHEN lower(platform) <> 'linkedin' AND (contains(lower(body), 'captcha')
            OR contains(lower(body), 'cf-challenge')) THEN 'challenge'
       ELSE 'ok' END"""

FLAG_BLOCKED_PAGES_SQL = f"SELECT seq, url, platform, status, {VERDICT_SQL} AS verdict FROM captures"


def usable(captures: DataFrame) -> DataFrame:
    """Captures whose verdict is ``ok``: the only ones ingestion reads."""
    return captures.filter(page_verdict(F.col("status"), F.col("platform"), F.col("body")) == OK)


def capture_health(captures: DataFrame) -> DataFrame:
    """Daily capture outcomes per platform; the verdict counts sum to ``captures``.

    Only the verdict and the grouping keys survive the scan, so the shuffle that
    drops repeated captures moves small rows, not page bodies.
    """
    labelled = captures.select(
        "seq",
        "platform",
        F.to_date("fetched_at").alias("day"),
        page_verdict(F.col("status"), F.col("platform"), F.col("body")).alias("verdict"),
    ).dropDuplicates(["seq"])
    counts = [F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS]
    return labelled.groupBy("platform", "day").agg(F.count(F.lit(1)).alias("captures"), *counts).select(
        "platform", "day", "captures", OK, RATE_LIMITED, BLOCKED, HTTP_ERROR, CHALLENGE
    )


CAPTURE_HEALTH_SQL = f"""
WITH v AS (SELECT platform, CAST(fetched_at AS DATE) AS day, {VERDICT_SQL} AS verdict
           FROM (SELECT DISTINCT ON (seq) * FROM captures))
SELECT platform, day, count(*) AS captures,
  count(*) FILTER (WHERE verdict = 'ok') AS ok,
  count(*) FILTER (WHERE verdict = 'rate_limited') AS rate_limited,
  count(*) FILTER (WHERE verdict = 'blocked') AS blocked,
  count(*) FILTER (WHERE verdict = 'http_error') AS http_error,
  count(*) FILTER (WHERE verdict = 'challenge') AS challenge
FROM v GROUP BY platform, day
"""


# --------------------------------------------------------------------------- JSON helpers


#: Closes a list behind a text, to see that nothing else follows the text's first value.
_CLOSING = "end of the text"


def parse_json(text: Column) -> Column:
    """The text as a VARIANT if it is one complete JSON value, else null. Of a repeated key, the last value counts.

    ``try_parse_json`` ignores what follows the first value. So the text is parsed as the first element of
    a list that goes on behind it: then anything left over breaks the list or adds an element.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_CLOSING}"]')))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = F.filter(F.array(elements), lambda e: (F.size(e) == 2) & F.try_variant_get(e[1], "$", "string").eqNullSafe(F.lit(_CLOSING)))
    return F.get(F.get(whole, 0), 0)


def vstr(v: Column, path: str) -> Column:
    """Field at ``path`` as text (numbers as written, objects as JSON), null when absent."""
    return F.try_variant_get(v, path, "string")


def vstring_only(v: Column, path: str) -> Column:
    """Field at ``path`` only when it is a JSON string."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def is_json_object(v: Column) -> Column:
    """True when ``v`` is a JSON object (a shallow cast to a map: nested values are not walked)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_json_array(v: Column) -> Column:
    """True when ``v`` is a JSON array (a shallow cast: elements are not walked)."""
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def has_key(v: Column, key: str) -> Column:
    """True when the JSON object ``v`` has ``key`` (even with a null value)."""
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


# --------------------------------------------------------------------------- search pages


def ingest_search_pages(captures: DataFrame, platform: str = "gupy", keep_raw: bool = False) -> DataFrame:
    """One posting row per item of paged ``{"data": [...]}`` search responses.

    Title is ``name``; company is ``companyName``, else ``careerPageName``; the URL is
    ``careerPageUrl`` without trailing slashes + ``/job/`` + id, else ``jobUrl``.
    Overlapping pages are not deduplicated: each (capture, position) is a row.
    """
    pages = once_per_capture(
        captures.filter((F.col("platform") == platform) & (F.col("status") == 200)).select("seq", "query", "body")
    )
    items = pages.select(
        F.col("seq").alias("capture_seq"),
        "query",
        F.posexplode(F.try_variant_get(parse_json(F.col("body")), "$.data", "array<variant>")).alias("pos", "item"),
    )
    it = F.col("item")
    career = F.regexp_replace(nonempty(vstr(it, "$.careerPageUrl")), "/+$", "")
    source_id = vstr(it, "$.id")
    url = F.when(career.isNotNull() & source_id.isNotNull(), F.concat(career, F.lit("/job/"), source_id)).otherwise(
        vstr(it, "$.jobUrl")
    )
    return items.select(
        "capture_seq",
        F.col("pos").cast("int").alias("pos"),
        source_id.alias("source_id"),
        vstr(it, "$.name").alias("title"),
        F.coalesce(vstr(it, "$.companyName"), vstr(it, "$.careerPageName")).alias("company"),
        F.coalesce(vstr(it, "$.description"), F.lit("")).alias("description"),
        url.alias("url"),
        vstr(it, "$.publishedDate").alias("published_text"),
        F.try_variant_get(it, "$.isRemoteWork", "boolean").alias("is_remote"),
        "query",
        *([F.try_variant_get(it, "$", "string").alias("raw")] if keep_raw else []),
    )


INGEST_SEARCH_PAGES_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) seq, query, CASE WHEN json_valid(body) THEN body END AS body FROM captures
           WHERE platform = 'gupy' AND status = 200),
c AS (SELECT * FROM v WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
i AS (SELECT seq, query, CAST(r.i AS INTEGER) AS pos, json_extract(body, '$.data[' || r.i || ']') AS item
      FROM c, range(CAST(json_array_length(body, '$.data') AS BIGINT)) r(i)),
f AS (SELECT seq, query, pos, item, rtrim(nullif(json_extract_string(item, '$.careerPageUrl'), ''), '/') AS career,
             json_extract_string(item, '$.id') AS sid FROM i)
SELECT seq AS capture_seq, pos, sid AS source_id, json_extract_string(item, '$.name') AS title,
  coalesce(json_extract_string(item, '$.companyName'), json_extract_string(item, '$.careerPageName')) AS company,
  coalesce(json_extract_string(item, '$.description'), '') AS description,
  CASE WHEN career IS NOT NULL AND sid IS NOT NULL THEN career || '/job/' || sid
       ELSE json_extract_string(item, '$.jobUrl') END AS url,
  json_extract_string(item, '$.publishedDate') AS published_text,
  CAST(json_extract(item, '$.isRemoteWork') AS BOOLEAN) AS is_remote, query
FROM f
"""


# --------------------------------------------------------------------------- whole feeds


def ingest_feed(captures: DataFrame, platform: str = "remoteok", keep_raw: bool = False) -> DataFrame:
    """Postings of whole-feed JSON arrays, without the legal notice and untitled items.

    ``pos`` is the index in the array, counting the notice; values are copied as
    written, salaries as numbers and tags as an array (empty when absent).
    """
    feeds = once_per_capture(
        captures.filter((F.col("platform") == platform) & (F.col("status") == 200)).select("seq", "body")
    ).select("seq", parse_json(F.col("body")).alias("v"))
    items = feeds.filter(is_json_array(F.col("v"))).select(
        F.col("seq").alias("capture_seq"),
        F.posexplode(F.try_variant_get("v", "$", "array<variant>")).alias("pos", "item"),
    )
    it = F.col("item")
    title = vstring_only(it, "$.title")
    kept = items.filter(is_json_object(it) & ~has_key(it, "legal") & F.coalesce(strip(title) != "", F.lit(False)))
    return kept.select(
        "capture_seq",
        F.col("pos").cast("int").alias("pos"),
        vstr(it, "$.id").alias("source_id"),
        title.alias("title"),
        vstr(it, "$.company").alias("company"),
        vstr(it, "$.description").alias("description"),
        vstr(it, "$.url").alias("url"),
        vstr(it, "$.location").alias("location"),
        vstr(it, "$.date").alias("date_text"),
        F.try_variant_get(it, "$.salary_min", "double").alias("salary_min"),
        F.try_variant_get(it, "$.salary_max", "double").alias("salary_max"),
        F.coalesce(F.try_variant_get(it, "$.tags", "array<string>"), F.array().cast("array<string>")).alias("tags"),
        *([F.try_variant_get(it, "$", "string").alias("raw")] if keep_raw else []),
    )


INGEST_FEED_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body FROM captures
           WHERE platform = 'remoteok' AND status = 200),
c AS (SELECT * FROM v WHERE json_type(body) = 'ARRAY'),
i AS (SELECT seq, CAST(r.i AS INTEGER) AS pos, json_extract(body, '$[' || r.i || ']') AS item
      FROM c, range(CAST(json_array_length(body) AS BIGINT)) r(i))
SELECT seq AS capture_seq, pos, json_extract_string(item, '$.id') AS source_id,
  json_extract_string(item, '$.title') AS title, json_extract_string(item, '$.company') AS company,
  json_extract_string(item, '$.description') AS description, json_extract_string(item, '$.url') AS url,
  json_extract_string(item, '$.location') AS location, json_extract_string(item, '$.date') AS date_text,
  CAST(json_extract(item, '$.salary_min') AS DOUBLE) AS salary_min,
  CAST(json_extract(item, '$.salary_max') AS DOUBLE) AS salary_max,
  coalesce(CAST(json_extract(item, '$.tags') AS VARCHAR[]), []) AS tags
FROM i
WHERE json_type(item) = 'OBJECT' AND json_extract(item, '$.legal') IS NULL
  AND json_type(item, '$.title') = 'VARCHAR'
  AND regexp_replace(json_extract_string(item, '$.title'), '^\\s+|\\s+$', '', 'g') <> ''
"""


# --------------------------------------------------------------------------- jobs over a lake folder


def flag_blocked_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return flag_blocked_pages(table(spark, root, "captures"))


def capture_health_job(spark: SparkSession, root: str) -> DataFrame:
    return capture_health(table(spark, root, "captures"))


def ingest_search_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_search_pages(table(spark, root, "captures"))


def ingest_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(table(spark, root, "captures"))


# --------------------------------------------------------------------------- several sources


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Concatenate posting frames with different fields, keeping repeats, tagged with their source ordinal.

    Each frame is aligned by column name to ``source_seq`` (its ``seq`` or
    ``capture_seq``), ``pos``, ``title``, ``company``, ``url`` and ``description``;
    a column a source lacks is null. ``unionByName`` is a narrow operation: no
    shuffle, and the row count is the sum of the sources.
    """
    wanted = {"pos": "int", "title": "string", "company": "string", "url": "string", "description": "string"}
    out = None
    for ordinal, df in enumerate(frames, start=1):
        seq = "capture_seq" if "capture_seq" in df.columns else "seq"
        aligned = df.select(
            F.lit(ordinal).alias("source"),
            F.col(seq).cast("bigint").alias("source_seq"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in wanted.items()],
        )
        out = aligned if out is None else out.unionByName(aligned)
    return out


UNION_SOURCES_SQL = f"""
SELECT 1 AS source, capture_seq AS source_seq, pos, title, company, url, description FROM ({INGEST_SEARCH_PAGES_SQL})
UNION ALL
SELECT 2, capture_seq, pos, title, company, url, description FROM ({INGEST_FEED_SQL})
UNION ALL
SELECT 3, seq, NULL, title, company, url, description FROM bronze_postings
"""


def union_sources_job(spark: SparkSession, root: str) -> DataFrame:
    captures = table(spark, root, "captures")
    return union_sources(
        [ingest_search_pages(captures), ingest_feed(captures), table(spark, root, "bronze_postings")]
    )


# --------------------------------------------------------------------------- ATS payloads

# File extensions of static resources: responses from such URLs are never postings.
STATIC_EXTENSIONS = [".js", ".css", ".png", ".svg", ".woff"]
# Depth bound of the search for posting-like objects when no known layout matches.
SEARCH_DEPTH = 5
ATS_ITEM = "struct<layout:string,source_id:string,title:string,location:string,posted_on:string,external_url:string>"


def _item(layout: str, source_id: Column, title: Column, location: Column, posted_on: Column,
          external_url: Column) -> Column:
    return F.struct(
        F.lit(layout).alias("layout"), source_id.alias("source_id"), title.alias("title"),
        location.alias("location"), posted_on.alias("posted_on"), external_url.alias("external_url"),
    )


def _variants(v: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast("array<variant>"))


def _posting(it: Column) -> Column:
    """A ``jobPostings`` entry: the id is the first bullet field (an object's ``id`` or the text itself)."""
    source_id = F.coalesce(vstr(it, "$.bulletFields[0].id"), vstring_only(it, "$.bulletFields[0]"))
    return _item(
        "jobPostings", source_id, F.coalesce(vstr(it, "$.title"), F.lit("")),
        F.coalesce(vstr(it, "$.locationsText"), vstr(it, "$.location"), F.lit("")),
        F.coalesce(vstr(it, "$.postedOn"), F.lit("")), F.coalesce(vstr(it, "$.externalPath"), F.lit("")),
    )


def _widget(it: Column) -> Column:
    return _item(
        "body.children", F.coalesce(vstr(it, "$.id"), F.lit("")), F.coalesce(vstr(it, "$.title.text"), F.lit("")),
        F.coalesce(vstr(it, "$.subtitle.text"), F.lit("")), F.lit(None).cast("string"),
        F.coalesce(vstr(it, "$.commandLink.uri"), F.lit("")),
    )


def _list_item(layout: str, it: Column) -> Column:
    """A ``listItems`` entry: title from its first instance, else a plain string title; place from the subtitles."""
    title = F.coalesce(
        F.when(F.size(_variants(it, "$.title.instances")) > 0, vstr(it, "$.title.instances[0].text")),
        vstring_only(it, "$.title"),
        F.lit(""),
    )
    instances = F.flatten(F.transform(_variants(it, "$.subtitles"), lambda s: _variants(s, "$.instances")))
    placed = F.filter(
        instances,
        lambda i: F.coalesce(F.lower(F.try_variant_get(i, "$", "string")).contains("location"), F.lit(False))
        | F.coalesce(F.lower(vstr(i, "$.text")).contains("brasil"), F.lit(False)),
    )
    location = F.coalesce(
        F.when(F.size(placed) > 0, vstr(F.get(placed, 0), "$.text")), vstr(it, "$.locationsText"), F.lit("")
    )
    return _item(layout, F.coalesce(vstr(it, "$.id"), F.lit("")), title, location, F.lit(None).cast("string"),
                 F.coalesce(vstr(it, "$.title.commandLink.destination"), F.lit("")))


def _children(n: Column) -> Column:
    return F.coalesce(
        F.map_values(F.try_variant_get(n, "$", "map<string,variant>")),
        F.try_variant_get(n, "$", "array<variant>"),
        F.array().cast("array<variant>"),
    )


def _searched(v: Column, depth: int = SEARCH_DEPTH) -> Column:
    """Posting-like objects at depth 0..``depth`` (an array counts as a level)."""
    level = F.array(v)
    nodes = level
    for _ in range(depth):
        level = F.flatten(F.transform(level, _children))
        nodes = F.concat(nodes, level)
    hits = F.filter(
        nodes,
        lambda n: is_json_object(n) & has_key(n, "title") & (has_key(n, "location") | has_key(n, "locationsText"))
        & F.coalesce(F.char_length(vstring_only(n, "$.title")) > 3, F.lit(False)),
    )
    return F.transform(hits, lambda n: _item(
        "search", F.coalesce(vstr(n, "$.id"), F.lit("")), vstring_only(n, "$.title"),
        F.coalesce(vstr(n, "$.location"), vstr(n, "$.locationsText"), F.lit("")), F.lit(None).cast("string"),
        F.coalesce(vstr(n, "$.externalPath"), vstr(n, "$.url"), F.lit("")),
    ))


def ats_responses(captures: DataFrame) -> DataFrame:
    """JSON responses of ATS job APIs: URL names jobs, not a static file, body present; once per capture."""
    url = F.col("url")
    static = None
    for ext in STATIC_EXTENSIONS:
        hit = url.contains(ext)
        static = hit if static is None else static | hit
    wanted = (
        (F.lower(url).contains("jobs") | url.contains("jobPosting"))
        & ~static
        & F.lower("content_type").contains("application/json")
        & (F.col("status") == 200)
        & (F.coalesce(F.col("body"), F.lit("")) != "")
    )
    return once_per_capture(captures.filter(wanted).select("seq", "platform", "query", "url", "body"))


def ingest_ats_payloads(captures: DataFrame) -> DataFrame:
    """Postings found in nested ATS responses: known layouts first, else a bounded-depth search."""
    parsed = ats_responses(captures).select(
        "seq", "platform", "query", "url", parse_json(F.col("body")).alias("v")
    ).filter(is_json_object(F.col("v")))
    v = F.col("v")
    widgets = F.filter(
        _variants(v, "$.body.children"),
        lambda c: F.coalesce(vstr(c, "$.widget") == "jobPosting", F.lit(False))
        | F.coalesce(F.lower(F.try_variant_get(c, "$", "string")).contains("job"), F.lit(False)),
    )
    first_layout = (
        F.when(has_key(v, "jobPostings"), F.transform(_variants(v, "$.jobPostings"), _posting))
        .when(has_key(v, "body"), F.filter(F.transform(widgets, _widget), lambda j: j["title"] != ""))
        .when(has_key(v, "listItems"),
              F.filter(F.transform(_variants(v, "$.listItems"), lambda i: _list_item("listItems", i)),
                       lambda j: j["title"] != ""))
        .otherwise(F.array().cast(f"array<{ATS_ITEM}>"))
    )
    facet = F.filter(
        F.transform(_variants(v, "$.facetContainer.paginatedSearchResult.listItems"),
                    lambda i: _list_item("facetContainer", i)),
        lambda j: j["title"] != "",
    )
    known = F.concat(first_layout, facet)
    staged = parsed.select("seq", "platform", "query", "url", "v", known.alias("__known"))
    found = F.when(F.size("__known") > 0, F.col("__known")).otherwise(_searched(F.col("v")))
    rows = staged.select("seq", "platform", "query", "url", F.posexplode(found).alias("pos", "job"))
    ext = F.col("job.external_url")
    base = F.concat(F.parse_url(F.col("url"), F.lit("PROTOCOL")), F.lit("://"), F.parse_url(F.col("url"), F.lit("HOST")))
    return rows.select(
        F.col("seq").alias("capture_seq"),
        F.col("pos").cast("int").alias("pos"),
        "platform",
        "query",
        F.split(F.parse_url(F.col("url"), F.lit("HOST")), r"\.").getItem(0).alias("board"),
        "job.layout",
        "job.source_id",
        "job.title",
        "job.location",
        "job.posted_on",
        "job.external_url",
        F.when(ext.startswith("http"), ext).when(ext != "", F.concat(base, ext)).alias("job_url"),
    )


def ingest_ats_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_ats_payloads(table(spark, root, "captures"))
