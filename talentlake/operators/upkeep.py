"""Jobs that data teams run beside the pipeline: vacancies over time, personal data in pages, skills for reporting, and alarms.

Each job is a function of DataFrames; those that leave something behind take the folder to write it to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions.text import strip
from talentlake.session import run_folder, table


def tidy(text: Column) -> Column:
    """Without outer white space, and with each inner run of it as one space."""
    return F.regexp_replace(strip(text), r"(?U)\s+", " ")


# --------------------------------------------------------------------------- vacancies


def track_vacancies(bronze: DataFrame, gap_days: int = 30) -> DataFrame:
    """Follow each vacancy of a company over refetches and platforms.

    Landed postings with the same company and title, whatever their case and spacing, are sightings of one
    vacancy, until none comes for more than ``gap_days``; the next one opens it again. Days are summed up first,
    so a vacancy that is fetched all the time is a row per day when its sightings are put in order. Postings
    without a company or a title are left out.
    """
    once = bronze.groupBy("record_id").agg(F.min(F.struct("fetched_at", "platform", "company", "title")).alias("at")).select(
        "record_id", F.col("at.fetched_at").cast("timestamp_ntz").alias("fetched_at"), F.lower("at.platform").alias("platform"),
        F.lower(tidy(F.col("at.company"))).alias("company"), F.lower(tidy(F.col("at.title"))).alias("title"))
    key = ["company", "title"]
    days = once.where("company <> '' and title <> ''").groupBy(*key, F.to_date("fetched_at").alias("day")).agg(
        F.min(F.struct("fetched_at", "record_id")).alias("first"), F.max("fetched_at").alias("last_seen"), F.count("*").alias("sightings"),
        F.collect_set("platform").alias("platforms"))
    order = Window.partitionBy(*key).orderBy("day")
    before = F.lag("last_seen").over(order)
    opens = before.isNull() | (F.col("first.fetched_at") > before + F.make_dt_interval(F.lit(gap_days)))
    placed = days.withColumn("opens", opens.cast("int")).withColumn("opening", F.sum("opens").over(order).cast("int"))
    return placed.groupBy(*key, "opening").agg(
        F.min("first").alias("first"), F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings"), F.collect_set("platforms").alias("platforms"),
    ).select(*key, "opening", F.col("first.fetched_at").alias("first_seen"), "last_seen", "sightings",
             F.array_sort(F.array_distinct(F.flatten("platforms"))).alias("platforms"), F.col("first.record_id").alias("record_id"))


TRACK_VACANCIES_SQL = r"""
WITH b AS (SELECT DISTINCT record_id, fetched_at, lower(platform) AS platform,
             lower(trim(regexp_replace(company, '[\s\x{A0}]+', ' ', 'g'))) AS company, lower(trim(regexp_replace(title, '[\s\x{A0}]+', ' ', 'g'))) AS title
           FROM bronze_postings),
o AS (SELECT *, coalesce(fetched_at > lag(fetched_at) OVER w + INTERVAL 30 DAY, true) AS opens FROM b WHERE company <> '' AND title <> ''
      WINDOW w AS (PARTITION BY company, title ORDER BY fetched_at, record_id)),
n AS (SELECT *, CAST(sum(CAST(opens AS INT)) OVER (PARTITION BY company, title ORDER BY fetched_at, record_id) AS INT) AS opening FROM o)
SELECT company, title, opening, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings,
       list_sort(list(DISTINCT platform)) AS platforms, arg_min(record_id, (fetched_at, record_id)) AS record_id
FROM n GROUP BY company, title, opening
"""


# --------------------------------------------------------------------------- personal data

#: What follows the word for recruiter, up to the next tag or line end, unless it is blank.
RECRUITER_NAME = r"(?iu)(Recrutadora?:[\s&&[^\r\n]]*)([^<\r\n\s][^<\r\n]*)"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"(?<!\d)(?:\+55 ?)?(?:\(\d{2}\)|\d{2}) ?\d{4,5}[ -]?\d{4}(?!\d)"


def redact_recruiters(captures: DataFrame, folder: str | None = None) -> DataFrame:
    """Replace recruiters' names, e-mail addresses and phone numbers in fetched pages, and count them.

    One row per capture; all else in a page stays as it is. With ``folder``, the redacted pages are written
    there and read back.
    """
    named = captures.dropDuplicates(["seq"]).select("seq", "url", "body", F.regexp_count("body", F.lit(RECRUITER_NAME)).alias("names"))
    mailed = named.withColumn("body", F.regexp_replace("body", RECRUITER_NAME, "$1[nome]")).withColumn("emails", F.regexp_count("body", F.lit(EMAIL)))
    called = mailed.withColumn("body", F.regexp_replace("body", EMAIL, "[email]")).withColumn("phones", F.regexp_count("body", F.lit(PHONE)))
    redacted = called.withColumn("body", F.regexp_replace("body", PHONE, "[telefone]"))
    if folder is None:
        return redacted
    redacted.write.mode("errorifexists").parquet(folder)
    return captures.sparkSession.read.schema(redacted.schema).parquet(folder)


# --------------------------------------------------------------------------- skills


def build_skill_bridge(facts: DataFrame, folder: str) -> DataFrame:
    """Write a skill dimension and the bridge from facts to skills under ``folder``; returns the bridge.

    Spellings that differ in case or spacing are one skill, named by the most frequent of them (the first in
    order, if there are several). Its key is a hash of the lower-cased name, so it stays the same over rebuilds.
    """
    spark = facts.sparkSession
    listed = facts.select("vaga_sk", F.explode("skills").alias("skill")).select("vaga_sk", tidy(F.col("skill")).alias("spelling")).where("spelling <> ''")
    spelled = listed.select("vaga_sk", "spelling", F.lower("spelling").alias("folded"))
    counts = spelled.groupBy("folded", "spelling").agg(F.count("*").alias("n"))
    names = counts.groupBy("folded").agg(F.min(F.struct((-F.col("n")).alias("n"), "spelling")).alias("first"))
    names.select("folded", F.xxhash64("folded").alias("skill_sk"), F.col("first.spelling").alias("name")).write.mode("errorifexists").parquet(f"{folder}/dim_skill")
    dimension = spark.read.parquet(f"{folder}/dim_skill")
    mentions = spelled.groupBy("vaga_sk", "folded").agg(F.count("*").alias("mentions"))
    bridge = mentions.join(dimension, "folded").select("vaga_sk", "skill_sk", F.col("name").alias("skill"), "mentions")
    bridge.write.mode("errorifexists").parquet(f"{folder}/bridge_skill")
    return spark.read.parquet(f"{folder}/bridge_skill")


# --------------------------------------------------------------------------- alarms

#: Days before the one in question whose median is the usual number of postings.
USUAL_DAYS = 28


def watch_collection(bronze: DataFrame, runs: DataFrame, folder: str | None = None) -> DataFrame:
    """Compare each platform's postings per day with what is usual for it, and count its failed runs.

    A day is ``low`` with less than half of the median of the 28 days before, days without postings included;
    it raises an alert if it is low or a run failed. With ``folder``, a warning for each alert is written there.
    """
    landed = bronze.groupBy("record_id").agg(F.min(F.struct(F.lower("platform").alias("platform"), F.to_date("fetched_at").alias("day"))).alias("at"))
    postings = landed.groupBy("at.platform", "at.day").agg(F.count("*").alias("postings"))
    started = runs.select(F.lower("platform").alias("platform"), F.to_date("started_at").alias("day"), (F.col("status") == "failed").cast("long").alias("failed"))
    failed = started.groupBy("platform", "day").agg(F.sum("failed").alias("failed"))
    platforms = postings.select("platform").union(started.select("platform")).where("platform is not null").distinct()
    range_ = postings.select("day").union(started.select("day")).agg(F.min("day").alias("low"), F.max("day").alias("high"))
    days = range_.where("low is not null").select(F.explode(F.sequence("low", "high")).alias("day"))
    # Some platforms times the days of the collection: a small calendar, whatever the number of postings.
    calendar = platforms.crossJoin(F.broadcast(days))
    general = failed.where("platform is null").select("day", F.col("failed").alias("general"))
    filled = calendar.join(postings, ["platform", "day"], "left").join(failed, ["platform", "day"], "left").join(general, "day", "left").fillna(0)
    before = Window.partitionBy("platform").orderBy("day")
    median = F.array_sort(F.collect_list("postings").over(before.rowsBetween(-USUAL_DAYS, -1)))
    usual = F.when(F.row_number().over(before) > USUAL_DAYS, (F.get(median, USUAL_DAYS // 2 - 1) + F.get(median, USUAL_DAYS // 2)) / 2)
    watched = filled.select("platform", "day", "postings", (F.col("failed") + F.col("general")).alias("failed_runs"), usual.alias("usual"))
    low = F.coalesce(F.col("postings") < F.col("usual") / 2, F.lit(False))
    watched = watched.withColumn("low", low).withColumn("alert", F.col("low") | (F.col("failed_runs") > 0))
    if folder is not None:
        watched.where("alert").write.mode("errorifexists").parquet(folder)
    return watched


WATCH_COLLECTION_SQL = """
WITH b AS (SELECT DISTINCT record_id, lower(platform) AS platform, CAST(fetched_at AS DATE) AS day FROM bronze_postings),
r AS (SELECT lower(platform) AS platform, CAST(started_at AS DATE) AS day, status FROM run_log),
l AS (SELECT min(day) AS low, max(day) AS high FROM (SELECT day FROM b UNION ALL SELECT day FROM r)),
c AS (SELECT p.platform, CAST(d.day AS DATE) AS day FROM (SELECT platform FROM b UNION SELECT platform FROM r WHERE platform IS NOT NULL) p,
        (SELECT unnest(generate_series(low, high, INTERVAL 1 DAY)) AS day FROM l) d),
n AS (SELECT platform, day, (SELECT count(*) FROM b WHERE b.platform = c.platform AND b.day = c.day) AS postings,
        (SELECT count(*) FROM r WHERE status = 'failed' AND r.day = c.day AND coalesce(r.platform, c.platform) = c.platform) AS failed_runs FROM c),
u AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY platform ORDER BY day) > 28
        THEN median(postings) OVER (PARTITION BY platform ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS usual FROM n)
SELECT platform, day, postings, failed_runs, CAST(usual AS DOUBLE) AS usual, coalesce(postings < usual / 2, false) AS low,
       coalesce(postings < usual / 2, false) OR failed_runs > 0 AS alert FROM u
"""


# --------------------------------------------------------------------------- jobs over a lake folder


def track_vacancies_job(spark: SparkSession, root: str) -> DataFrame:
    return track_vacancies(table(spark, root, "bronze_postings"))


def redact_recruiters_job(spark: SparkSession, root: str) -> DataFrame:
    return redact_recruiters(table(spark, root, "detail_captures"), run_folder(spark, "redacted"))


def build_skill_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return build_skill_bridge(table(spark, root, "fact_vagas"), run_folder(spark, "skills"))


def watch_collection_job(spark: SparkSession, root: str) -> DataFrame:
    return watch_collection(table(spark, root, "bronze_postings"), table(spark, root, "run_log"), run_folder(spark, "warnings"))
