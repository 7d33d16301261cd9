"""The full batch run: captures to bronze, extraction to silver, the gold star, its export and alerts.

Each layer is written before the next one reads it, so every stage starts from
storage (a failed stage reruns alone) and the lineage of the plan stays short.
A posting keeps the capture and the position it came from, by which the model's
answer finds it; what has no answer yet waits in bronze for the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.dates import epoch_micros
from talentlake.operators.alerts import build_alerts, gated_silver, new_alerts, render_alerts, write_outbox
from talentlake.operators.cleaning import strip_markup_text
from talentlake.operators.extraction import retry_extractions
from talentlake.operators.warehouse import FACT_COLUMNS, STAR_TABLES, load_silver
from talentlake.plans.runlog import RunLog
from talentlake.session import run_folder, table, table_or_none
from talentlake.sources.captures import ingest_ats_payloads, ingest_feed, ingest_search_pages, usable
from talentlake.sources.gold import export_gold
from talentlake.sources.lake import write_quarantine
from talentlake.sources.pages import ingest_detail_pages, ingest_listing_pages
from talentlake.sources.sinks import bronze_landing, write_bronze

BRONZE_VERSION = "1.0"
# Positions within one capture are below this (a response of that many items would be gigabytes long), so
# capture seq * this + position orders postings.
POSITIONS_PER_CAPTURE = 1 << 26

BRONZE_COLUMNS = {
    "source_id": "string", "title": "string", "company": "string", "location": "string", "work_model": "string",
    "description": "string", "url": "string", "published": "string", "salary_min": "double",
    "salary_max": "double", "tags": "array<string>", "html": "string", "raw": "string",
}


def _aligned(df: DataFrame, **cols: Column) -> DataFrame:
    """A source's postings in the common bronze columns (absent ones null), keyed by capture and position."""
    return df.select(
        F.col("capture_seq").cast("bigint").alias("capture_seq"),
        (F.coalesce(F.col("pos"), F.lit(0)) if "pos" in df.columns else F.lit(0)).cast("int").alias("pos"),
        *[(cols[c] if c in cols else F.lit(None)).cast(t).alias(c) for c, t in BRONZE_COLUMNS.items()],
    )


def with_metadata(raw: Column, meta: Column) -> Column:
    """The item's JSON object with a ``_metadata`` member added."""
    body = F.regexp_replace(F.coalesce(raw, F.lit("{}")), r"\}\s*$", "")
    sep = F.when(F.trim(body) == "{", F.lit("")).otherwise(F.lit(", "))
    return F.concat(body, sep, F.lit('"_metadata": '), F.to_json(meta), F.lit("}"))


def land_bronze(captures: DataFrame, keep_place: bool = False) -> DataFrame:
    """Bronze postings from every capture layout: blocked pages skipped, metadata stamped, stable ids.

    With ``keep_place``, each posting keeps ``capture_seq`` and ``pos``, its place in the capture.
    """
    ok = usable(captures)
    search = ingest_search_pages(ok, keep_raw=True)
    feed = ingest_feed(ok, keep_raw=True)
    ats = ingest_ats_payloads(ok)
    cards = ingest_listing_pages(ok)
    details = ingest_detail_pages(ok)
    c = F.col
    parts = [
        _aligned(search, source_id=c("source_id"), title=c("title"), company=c("company"), url=c("url"),
                 description=c("description"), published=c("published_text"), raw=c("raw"),
                 work_model=F.when(c("is_remote"), F.lit("Remoto"))),
        _aligned(feed, source_id=c("source_id"), title=c("title"), company=c("company"), url=c("url"),
                 description=c("description"), location=c("location"), published=c("date_text"),
                 salary_min=c("salary_min"), salary_max=c("salary_max"), tags=c("tags"), raw=c("raw")),
        _aligned(ats, source_id=c("source_id"), title=c("title"), company=c("board"), location=c("location"),
                 url=c("job_url"), published=c("posted_on"),
                 raw=F.to_json(F.struct("source_id", "title", "location", "posted_on", "external_url"))),
        _aligned(cards, title=c("title"), company=c("company"), location=c("location"), work_model=c("work_model"),
                 url=c("url"), published=c("date_text"),
                 raw=F.to_json(F.struct("title", "company", "location", "work_model", "level", "date_text", "url"))),
        _aligned(details, title=c("title"), company=c("company"), url=c("url"), html=c("html"),
                 description=strip_markup_text(c("html")),
                 raw=F.to_json(F.struct("title", "company", "salary_text", "url"))),
    ]
    postings = parts[0]
    for p in parts[1:]:
        postings = postings.unionByName(p)
    context = captures.select(
        F.col("seq").alias("capture_seq"), "platform", "query", "fetched_at"
    ).dropDuplicates(["capture_seq"])
    joined = postings.join(context, "capture_seq")
    meta = F.struct(
        F.col("platform").alias("platform"), F.col("query").alias("query"),
        F.col("fetched_at").cast("timestamp_ntz").alias("scraped_at"), F.lit(BRONZE_VERSION).alias("version"),
        F.col("company").alias("company"),
    )
    identity = F.coalesce(F.col("source_id"), F.col("url"), F.col("title"), F.lit(""))
    return joined.select(
        F.sha2(F.concat_ws("|", F.col("platform"), identity, F.col("fetched_at").cast("string")), 256).alias("record_id"),
        "platform", "query", *BRONZE_COLUMNS.keys(),
        meta.alias("meta"),
        "fetched_at",
        (F.col("capture_seq") * POSITIONS_PER_CAPTURE + F.col("pos")).alias("seq"),
        *(["capture_seq", "pos"] if keep_place else []),
    ).withColumn("raw", with_metadata(F.col("raw"), F.col("meta").dropFields("company")))


def silver_from_answers(responses: DataFrame, stage: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(silver records, quarantined records) settled from stored model answers.

    A record's arrival order is the time of the answer that settled it; a record
    without a collection date takes that answer's date. Both outputs read the
    settled answers; with ``stage`` they are written there first, so the answers
    are repaired and validated once.
    """
    settled = retry_extractions(responses)
    if stage is not None:
        settled = staged(settled, stage)
    when = responses.groupBy("record_id", "attempt").agg(F.max("responded_at").alias("responded_at"))
    valid = settled.filter(F.col("status") == "valid").join(
        when, (settled["record_id"] == when["record_id"]) & (settled["attempts"] == when["attempt"])
    ).drop(when["record_id"])
    silver = valid.select(
        "record_id",
        epoch_micros(F.col("responded_at")).alias("seq"),
        F.col("vaga").withField("data_coleta", F.coalesce(F.col("vaga.data_coleta"), F.to_date("responded_at"))).alias(
            "vaga"),
        "confianca",
        F.coalesce("campos_incertos", F.array().cast("array<string>")).alias("campos_incertos"),
    )
    return silver, settled.filter(F.col("status") != "valid")


def first_landed(postings: DataFrame) -> DataFrame:
    """One row per record id: where overlapping pages show a posting twice, the earlier place stays."""
    first = postings.groupBy("record_id").agg(F.min_by(F.struct(*postings.columns), "seq").alias("__first"))
    return first.select("__first.*")


def answers_for(landed: DataFrame, answers: DataFrame) -> DataFrame:
    """The model's answers (``capture_seq``, ``pos``, ``attempt``, ``response``) with the record and hints they belong to."""
    places = landed.select(
        "capture_seq", "pos", "record_id", F.col("title").alias("title_hint"), F.col("company").alias("company_hint"), "url", "platform")
    return answers.dropDuplicates(["capture_seq", "pos", "attempt"]).join(places, ["capture_seq", "pos"])


def run_medallion(spark: SparkSession, root: str, out: str, as_of: dt.datetime, alerts: bool = True,
                  run_id: str = "run", chat_id: str = "chat") -> DataFrame:
    """Carry the captures of ``root`` through every layer of the lake in ``out``; one row per stage with what it added.

    A run adds what the layers don't have yet: captures landed before, records refined or loaded before and
    alerts sent before are left alone, so a second run over the same tables adds nothing. Landed postings
    without a valid answer are tried again by every run. A run that stopped goes on, under the same
    ``run_id``, after the last stage that it finished.
    """
    log = RunLog(spark, out)
    landed = land_bronze(table(spark, root, "captures"), keep_place=True)
    bronze_schema = bronze_landing(landed).schema

    def bronze(path: str) -> DataFrame:
        known = log.layer("bronze", bronze_schema).select("record_id")
        new = staged(first_landed(landed.join(known, "record_id", "left_anti")), f"{path}-parsed")
        return write_bronze(new, path)

    def silver(path: str) -> DataFrame:
        waiting = log.layer("bronze", bronze_schema).join(log.layer("silver", silver_schema).select("record_id"), "record_id", "left_anti")
        answers = staged(answers_for(waiting, table(spark, root, "capture_responses")), f"{path}-answers")
        refined, rejected = silver_from_answers(answers, f"{path}-settled")
        write_quarantine(rejected, f"{path}-rejected", F.array_join("errors", ","))
        arrival = waiting.select("record_id", "seq")
        return staged(refined.drop("seq").join(arrival, "record_id").select(*silver_schema.names), path)

    silver_schema = table(spark, root, "silver_postings").select("record_id", "seq", "vaga", "confianca", "campos_incertos").schema
    given = {name: table(spark, root, name) for name in STAR_TABLES}

    def star() -> dict[str, DataFrame]:
        """The latest dimensions, and the facts of all runs."""
        loads = log.finished("gold")
        if not loads:
            return dict(given)
        dimensions = {name: spark.read.parquet(f"{loads[-1]['path']}/{name}") for name in STAR_TABLES if name != "fact_vagas"}
        facts = given["fact_vagas"].select(*FACT_COLUMNS)
        return dimensions | {"fact_vagas": facts.unionByName(log.layer("gold", facts.schema, "/fact_vagas_new"))}

    def gold(path: str) -> DataFrame:
        return load_silver(spark, log.layer("silver", silver_schema), star(), path, as_of.date())["fact_new"]

    def alert(path: str) -> DataFrame:
        sent = table(spark, root, "sent_ledger").select("alert_key")
        own = table_or_none(spark, out, "sent_ledger")
        if own is not None:
            sent = sent.union(own.where(F.col("batch_id") != run_id).select("alert_key"))
        fresh = new_alerts(build_alerts(gated_silver(log.layer("silver", silver_schema))), sent, stage=path)
        return write_outbox(render_alerts(fresh, "v2"), f"{out}/outbox", f"{out}/sent_ledger", run_id, chat_id, as_of)

    stages = [("bronze", bronze), ("silver", silver), ("gold", gold), ("export", lambda path: export_gold(spark, star(), path).filter("ok"))]
    if alerts:
        stages.append(("alerts", alert))
    done = [log.run(run_id, name, write) for name, write in stages]
    return spark.createDataFrame([(i, row["stage"], row["rows"]) for i, row in enumerate(done, 1)], "step int, stage string, rows bigint")


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: later steps and counts start from storage, not from the parse."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --------------------------------------------------------------------------- jobs over a lake folder


def land_bronze_job(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "bronze")
    return write_bronze(staged(land_bronze(table(spark, root, "captures")), f"{out}/staging"), f"{out}/landed")


def run_medallion_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole run as of the latest capture, into a fresh folder (the input folder is not changed)."""
    latest = table(spark, root, "captures").agg(F.max("fetched_at")).first()[0] or dt.datetime(1970, 1, 1)
    return run_medallion(spark, root, run_folder(spark, "medallion"), latest)
