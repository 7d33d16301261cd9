"""Posting-level operators: keys, first-arrival deduplication, caps, search and anti-joins.

"First wins" rules follow the explicit arrival order ``seq`` with ``record_id`` as the
tie-break. They are written as aggregates (``min`` of a ``(seq, record_id)`` struct)
rather than ranking windows wherever only the first row is wanted: an aggregate is
combined map-side, so one posting key holding a large share of the rows never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions.rules import OTHER_ROLE, RELEVANT_TITLE_TERMS
from talentlake.session import broadcast_if_small, table

# Search terms that meet a posting at once; more terms come in several blocks.
TERMS_PER_BLOCK = 1_000


def once(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Collapse exact repeats. Rows equal in ``key`` are copies, so the key decides."""
    return df.dropDuplicates([key])


def _key_part(col: Column, cut: int | None) -> Column:
    part = F.replace(F.lower(F.coalesce(col, F.lit("unknown"))), F.lit(" "), F.lit("_"))
    return F.substring(part, 1, cut) if cut else part


def posting_key(platform: Column, company: Column, title: Column, source_id: Column) -> Column:
    """``platform:company:title:id`` with company and title lower-cased, ``_`` for spaces, cut to 30."""
    return F.concat_ws(
        ":", platform, _key_part(company, 30), _key_part(title, 30), F.coalesce(source_id, F.lit(""))
    )


def alert_key(platform: Column, company: Column, title: Column) -> Column:
    """``platform:company:title`` lower-cased with ``_`` for spaces, not cut."""
    raw = F.concat_ws(
        ":", platform, F.coalesce(company, F.lit("unknown")), F.coalesce(title, F.lit("unknown"))
    )
    return F.replace(F.lower(raw), F.lit(" "), F.lit("_"))


def add_keys(postings: DataFrame) -> DataFrame:
    """Add ``posting_key`` and ``alert_key`` from platform, company, title and source id."""
    return postings.withColumn(
        "posting_key", posting_key(F.col("platform"), F.col("company"), F.col("title"), F.col("source_id"))
    ).withColumn("alert_key", alert_key(F.col("platform"), F.col("company"), F.col("title")))


ADD_KEYS_SQL = """
SELECT DISTINCT record_id,
  platform || ':' || substr(replace(lower(coalesce(company, 'unknown')), ' ', '_'), 1, 30) || ':'
           || substr(replace(lower(coalesce(title, 'unknown')), ' ', '_'), 1, 30) || ':'
           || coalesce(source_id, '') AS posting_key,
  replace(lower(platform || ':' || coalesce(company, 'unknown') || ':' || coalesce(title, 'unknown')), ' ', '_') AS alert_key
FROM bronze_postings
"""


def dedupe_first(df: DataFrame, keys: Sequence[str], keep: Sequence[str] = ("record_id", "seq")) -> DataFrame:
    """One row per key: the first arrival (smallest ``seq``, then ``record_id``), and the copy count."""
    first = F.min(F.struct("seq", "record_id", *[c for c in keep if c not in ("seq", "record_id")]))
    out = df.groupBy(*keys).agg(first.alias("__first"), F.count(F.lit(1)).alias("copies"))
    return out.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in keep], "copies")


DEDUPE_FIRST_SQL = """
WITH k AS (
  SELECT record_id, seq,
    platform || ':' || substr(replace(lower(coalesce(company, 'unknown')), ' ', '_'), 1, 30) || ':'
             || substr(replace(lower(coalesce(title, 'unknown')), ' ', '_'), 1, 30) || ':'
             || coalesce(source_id, '') AS posting_key
  FROM bronze_postings)
SELECT posting_key, arg_min(record_id, (seq, record_id)) AS record_id, min(seq) AS seq, count(*) AS copies
FROM k GROUP BY posting_key
"""


def cap_per_group(df: DataFrame, keys: Sequence[str], n: int = 100) -> DataFrame:
    """Keep the first ``n`` rows per group by arrival order, with their rank.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before the
    shuffle, so a hot group sends at most ``n`` rows from each task.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("seq").asc(), F.col("record_id").asc())
    return df.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= int(n))


CAP_PER_GROUP_SQL = """
WITH d AS (SELECT DISTINCT platform, query, record_id, seq FROM bronze_postings),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY platform, query ORDER BY seq, record_id) AS INTEGER) AS rank FROM d)
SELECT platform, query, record_id, seq, rank FROM r WHERE rank <= 100
"""


def search_postings(df: DataFrame, terms: Sequence[str] | DataFrame) -> DataFrame:
    """One row per (posting, term) where the term is in the title or description, or is a tag.

    ``terms`` is a list, or a table whose first column holds them. A term may begin inside a word, so
    there is no key to join on: terms are packed into blocks, and each posting reads every block once,
    lower-cased before. There is no limit to their number.
    """
    if not isinstance(terms, DataFrame):
        terms = df.sparkSession.createDataFrame([(t,) for t in terms], "term string")
    named = terms.select(F.col(terms.columns[0]).alias("term")).dropna().distinct()
    blocks = 1 + named.count() // TERMS_PER_BLOCK
    packed = named.groupBy(F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("term", F.lower("term").alias("low"))).alias("__terms")).select("__terms")
    lowered = once(df).select(
        "record_id",
        F.lower(F.col("title")).alias("__t"),
        F.lower(F.col("description")).alias("__d"),
        F.transform(F.coalesce(F.col("tags"), F.array().cast("array<string>")), lambda t: F.lower(t)).alias("__g"),
    )

    def hit(t: Column) -> Column:
        return F.struct(
            t["term"].alias("term"),
            F.coalesce(F.col("__t").contains(t["low"]), F.lit(False)).alias("in_title"),
            F.coalesce(F.col("__d").contains(t["low"]), F.lit(False)).alias("in_description"),
            F.coalesce(F.array_contains(F.col("__g"), t["low"]), F.lit(False)).alias("in_tags"),
        )

    hits = F.filter(F.transform("__terms", hit), lambda h: h["in_title"] | h["in_description"] | h["in_tags"])
    return lowered.crossJoin(packed).select("record_id", F.explode(hits).alias("h")).select(
        "record_id", "h.term", "h.in_title", "h.in_description", "h.in_tags"
    )


SEARCH_POSTINGS_SQL = """
WITH b AS (SELECT DISTINCT ON (record_id) * FROM bronze_postings),
t AS (SELECT DISTINCT query AS term FROM bronze_postings WHERE query IS NOT NULL),
m AS (
  SELECT b.record_id, t.term,
    coalesce(contains(lower(b.title), lower(t.term)), false) AS in_title,
    coalesce(contains(lower(b.description), lower(t.term)), false) AS in_description,
    coalesce(list_contains(list_transform(coalesce(b.tags, []), lambda x: lower(x)), lower(t.term)), false) AS in_tags
  FROM b, t)
SELECT * FROM m WHERE in_title OR in_description OR in_tags
"""


def skip_sent(df: DataFrame, ledger: DataFrame, key: str = "alert_key") -> DataFrame:
    """Drop rows whose key was already sent (any ledger).

    The sent keys are broadcast when their count is within the checked bound, so
    postings are not shuffled (a posting fetched many times shares one key);
    beyond it the anti-join is a sort-merge join that adaptive execution splits
    when a key is skewed.
    """
    sent = broadcast_if_small(ledger.select(F.col("alert_key").alias(key)).distinct())
    return df.join(sent, key, "left_anti")


SKIP_SENT_SQL = """
WITH b AS (
  SELECT DISTINCT record_id, seq,
    replace(lower(platform || ':' || coalesce(company, 'unknown') || ':' || coalesce(title, 'unknown')), ' ', '_') AS alert_key
  FROM bronze_postings)
SELECT record_id, alert_key, seq FROM b
WHERE alert_key NOT IN (SELECT alert_key FROM sent_ledger)
"""


def skip_processed(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze records with no silver output yet, so that they are retried."""
    done = silver.select("record_id").distinct()
    return once(bronze.select("record_id", "seq")).join(done, "record_id", "left_anti")


SKIP_PROCESSED_SQL = """
SELECT DISTINCT record_id, seq FROM bronze_postings
WHERE record_id NOT IN (SELECT record_id FROM silver_postings)
"""


def relevant_title(role: Column, title: Column) -> Column:
    """A known role, or a data or development title."""
    lower = F.lower(title)
    term_hit = None
    for term in RELEVANT_TITLE_TERMS:
        c = F.coalesce(lower.contains(term), F.lit(False))
        term_hit = c if term_hit is None else term_hit | c
    known = F.coalesce(role.isNotNull() & (role != OTHER_ROLE), F.lit(False))
    return known | term_hit


def filter_relevant_titles(silver: DataFrame) -> DataFrame:
    """Silver postings with a known role or a data or development title."""
    flat = once(silver).select(
        "record_id", "seq", F.col("vaga.titulo_original").alias("titulo_original"),
        F.col("vaga.titulo_normalizado").alias("titulo_normalizado"),
    )
    return flat.filter(relevant_title(F.col("titulo_normalizado"), F.col("titulo_original")))


FILTER_RELEVANT_TITLES_SQL = """
WITH s AS (SELECT DISTINCT record_id, seq, vaga.titulo_original AS titulo_original,
                  vaga.titulo_normalizado AS titulo_normalizado FROM silver_postings)
SELECT * FROM s
WHERE (titulo_normalizado IS NOT NULL AND titulo_normalizado <> 'Outro')
   OR contains(lower(titulo_original), 'data') OR contains(lower(titulo_original), 'dados')
   OR contains(lower(titulo_original), 'full stack') OR contains(lower(titulo_original), 'backend')
   OR contains(lower(titulo_original), 'back end')
"""


# --------------------------------------------------------------------------- jobs over a lake folder


def add_keys_job(spark: SparkSession, root: str) -> DataFrame:
    bronze = once(table(spark, root, "bronze_postings"))
    return add_keys(bronze).select("record_id", "posting_key", "alert_key")


def dedupe_first_job(spark: SparkSession, root: str) -> DataFrame:
    keyed = add_keys(table(spark, root, "bronze_postings"))
    return dedupe_first(keyed, ["posting_key"])


def cap_per_group_job(spark: SparkSession, root: str) -> DataFrame:
    bronze = once(table(spark, root, "bronze_postings").select("platform", "query", "record_id", "seq"))
    return cap_per_group(bronze, ["platform", "query"], 100).select("platform", "query", "record_id", "seq", "rank")


def search_postings_job(spark: SparkSession, root: str) -> DataFrame:
    bronze = table(spark, root, "bronze_postings")
    return search_postings(bronze, bronze.select("query"))


def skip_sent_job(spark: SparkSession, root: str) -> DataFrame:
    keyed = add_keys(once(table(spark, root, "bronze_postings")))
    return skip_sent(keyed, table(spark, root, "sent_ledger")).select("record_id", "alert_key", "seq")


def skip_processed_job(spark: SparkSession, root: str) -> DataFrame:
    return skip_processed(table(spark, root, "bronze_postings"), table(spark, root, "silver_postings"))


def filter_relevant_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_relevant_titles(table(spark, root, "silver_postings"))
