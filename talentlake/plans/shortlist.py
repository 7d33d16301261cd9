"""The rule-only shortlist run and its rejection funnel.

A run unions the sources, keys each posting, keeps the first arrival per key,
screens titles, checks remote, Brazil and recency in that order, drops what the
shortlist ledger already holds, and labels role and seniority. Every step is a
column expression or a keyed aggregate; the funnel is one aggregate over the
staged rows, so the counts and the shortlist come from the same plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators.alerts import render_alerts, write_outbox
from talentlake.operators.eligibility import NOT_BRAZIL, NOT_REMOTE, OLD, check_eligibility, posting_fields
from talentlake.operators.freshness import latest_fetch, with_as_of, with_published
from talentlake.operators.normalize import seniority, title_role
from talentlake.operators.postings import add_keys, relevant_title
from talentlake.session import run_folder, table, table_or_none
from talentlake.sources.sinks import SNAPSHOT_DAYS, write_snapshot

LEDGER = "shortlist"
WRONG_TITLE, ALREADY_SENT = "wrong_title", "already_sent"


# Columns of a posting that the shortlist reads after deduplication.
SCREEN_COLUMNS = ["platform", "query", "source_id", "title", "company", "location", "work_model", "description",
                  "url", "html", "raw", "alert_key"]


def first_per_key(postings: DataFrame) -> DataFrame:
    """The first-arrived row of each posting key (smallest ``seq``, ties by ``record_id``).

    One aggregate keeps the whole first row: it is combined map-side, so a key
    holding a large share of the rows leaves each task as one row, and the
    postings are shuffled once (no join back, no second deduplication).
    """
    keyed = add_keys(postings)
    first = keyed.groupBy("posting_key").agg(F.min(F.struct("seq", "record_id", *SCREEN_COLUMNS)).alias("__f"))
    return first.select("posting_key", "__f.*")


def screen(postings: DataFrame, ledger: DataFrame, as_of: dt.datetime | DataFrame, days: int) -> DataFrame:
    """Unique postings with ``outcome``: the first failed step, or ``valid``."""
    unique = first_per_key(postings)
    titled = unique.withColumn("__title_text", F.coalesce(F.col("title"), F.lit("")))
    titled = titled.withColumn("titulo_normalizado", title_role(F.col("__title_text")))
    resolved = with_as_of(with_published(titled), as_of).withColumn("published_at", F.col("__pub.published_at"))
    checked = check_eligibility(posting_fields(resolved), F.col("as_of"), days)
    sent = ledger.filter(F.col("ledger") == LEDGER).select(F.col("alert_key").alias("posting_key")).distinct()
    flagged = checked.join(sent.withColumn("__sent", F.lit(True)), "posting_key", "left")
    outcome = (
        F.when(~relevant_title(F.col("titulo_normalizado"), F.col("__title_text")), F.lit(WRONG_TITLE))
        .when(F.col("reason_code").isNotNull(), F.col("reason_code"))
        .when(F.coalesce(F.col("__sent"), F.lit(False)), F.lit(ALREADY_SENT))
        .otherwise(F.lit("valid"))
    )
    return flagged.withColumn("outcome", outcome).withColumn("senioridade", seniority(F.col("__title_text")))


def run_shortlist(postings: DataFrame, ledger: DataFrame, mode: str = "test",
                  as_of: dt.datetime | DataFrame | None = None) -> DataFrame:
    """The postings a run would alert on, labelled with role and seniority."""
    days = SNAPSHOT_DAYS[mode]
    staged = screen(postings, ledger, as_of if as_of is not None else latest_fetch(postings), days)
    return staged.filter(F.col("outcome") == "valid").select(
        "record_id", "seq", "posting_key", "platform", "title", "company", "url", "published_at",
        "titulo_normalizado", "senioridade",
    )


def rejection_funnel(postings: DataFrame, ledger: DataFrame, mode: str = "test",
                     as_of: dt.datetime | DataFrame | None = None, dry_run: bool = False) -> DataFrame:
    """One row: total, unique, wrong_title, not_remote, not_brazil, old, already_sent, valid and sent counts.

    ``sent`` is what the run alerts on (every valid posting); a dry run sends none.
    """
    days = SNAPSHOT_DAYS[mode]
    staged = screen(postings, ledger, as_of if as_of is not None else latest_fetch(postings), days)
    counts = staged.agg(
        F.count(F.lit(1)).alias("unique"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in (WRONG_TITLE, NOT_REMOTE, NOT_BRAZIL, OLD, ALREADY_SENT)],
        F.count_if(F.col("outcome") == "valid").alias("valid"),
    )
    total = postings.agg(F.count(F.lit(1)).alias("total"))
    return total.crossJoin(counts).select(
        "total", "unique", WRONG_TITLE, NOT_REMOTE, NOT_BRAZIL, OLD, ALREADY_SENT, "valid",
        (F.lit(0).cast("bigint") if dry_run else F.col("valid")).alias("sent"),
        F.lit(mode).alias("mode"), F.lit(days).alias("days_filter"),
    )


def shortlist_alerts(shortlist: DataFrame) -> DataFrame:
    """Shortlisted postings in the alert layout. Their key is the posting key, by which the next run knows them."""
    absent = lambda kind: F.lit(None).cast(kind)
    return shortlist.select(
        "record_id", "seq", F.col("posting_key").alias("alert_key"), F.coalesce("title", F.lit("")).alias("title"), F.coalesce("company", F.lit("")).alias("company"),
        "url", "platform", absent("string").alias("location"), F.lit("Remoto").alias("work_model"), absent("double").alias("salary_min"),
        absent("double").alias("salary_max"), F.array().cast("array<string>").alias("skills"), F.date_format("published_at", "dd/MM/yyyy").alias("published_date"),
        absent("int").alias("score"), absent("string").alias("description_snippet"))


def publish_shortlist(postings: DataFrame, ledger: DataFrame, out: str, as_of: dt.datetime, run_id: str, mode: str = "test",
                      dry_run: bool = False, chat_id: str = "chat") -> DataFrame:
    """Shortlist ``postings`` and act on it: a snapshot of the run, a message for each posting, and their keys.

    Snapshots, messages and keys go to ``snapshots``, ``outbox`` and ``sent_ledger`` under ``out``. What is in
    ``ledger`` or was sent by an earlier run from ``out`` stays off the list. A dry run takes the snapshot, but
    sends nothing, so the next run finds the same postings. Returns the shortlist.
    """
    spark = postings.sparkSession
    own = table_or_none(spark, out, "sent_ledger")
    if own is not None:
        ledger = ledger.select("ledger", "alert_key").union(own.where(F.col("batch_id") != run_id).select("ledger", "alert_key"))
    listed = f"{out}/shortlists/{run_id}"
    run_shortlist(postings, ledger, mode, as_of).write.mode("overwrite").parquet(listed)
    shortlist = spark.read.parquet(listed)
    posting = F.struct(F.col("title").alias("titulo_original"), F.col("company").alias("empresa"))
    write_snapshot(shortlist.select("record_id", posting.alias("vaga")), f"{out}/snapshots", mode, as_of)
    if not dry_run:
        write_outbox(render_alerts(shortlist_alerts(shortlist), "v1"), f"{out}/outbox", f"{out}/sent_ledger", run_id, chat_id, as_of, LEDGER)
    return shortlist


# --------------------------------------------------------------------------- jobs over a lake folder


def run_shortlist_job(spark: SparkSession, root: str) -> DataFrame:
    """Shortlist the bronze postings as of the latest fetch, with its snapshot, messages and keys in a new folder."""
    bronze = table(spark, root, "bronze_postings")
    latest = bronze.agg(F.max("fetched_at")).first()[0] or dt.datetime(1970, 1, 1)
    return publish_shortlist(bronze, table(spark, root, "sent_ledger"), run_folder(spark, "shortlist"), latest, "run")


def rejection_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return rejection_funnel(table(spark, root, "bronze_postings"), table(spark, root, "sent_ledger"))
