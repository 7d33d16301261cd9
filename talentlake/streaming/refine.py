"""Incremental refinement and alerting: each new bronze record to silver and gold once, each new alert once.

``stream_refine`` reads bronze as a stream. A micro-batch keeps the records that
have no silver output yet, settles them from the model's answers, appends the
valid ones to silver, then upserts the dimensions and appends new facts. Records
without an answer wait, and every later batch looks for their answers again. The
dimensions are small: each batch writes a full new version of each, and later
batches read the newest version written before them.

``stream_alerts`` reads silver as a stream. A micro-batch gates its records,
keeps one alert per key that no ledger holds yet, writes their messages and a
digest to the outbox, then records the keys. A replayed batch rewrites only its
own ``batch_id`` partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators.alerts import build_alerts, company_digest, gated_silver, new_alerts, render_alerts
from talentlake.operators.extraction import retry_extractions
from talentlake.operators.warehouse import (
    CALENDAR_END,
    CALENDAR_START,
    FACT_COLUMNS,
    load_facts,
    upsert_calendar,
    upsert_companies,
    upsert_locations,
)
from talentlake.session import run_folder, table
from talentlake.streaming.incremental import earlier, read_written, run_available, stream_table, write_batch

DIMENSIONS = ("dim_empresa", "dim_localidade", "dim_tempo")
# Size of the silver files that one micro-batch of alerts takes: its digest is one message, which must not grow without end.
DIGEST_BYTES = 1 << 27


def _latest_version(spark: SparkSession, path: str, batch_id: int, fallback: DataFrame) -> DataFrame:
    """The newest version of a table written by an earlier batch, else ``fallback``."""
    versions = earlier(spark, path, batch_id)
    if versions is None:
        return fallback
    newest = versions.agg(F.max("batch_id").alias("batch_id"))
    return versions.join(F.broadcast(newest), "batch_id", "left_semi").drop("batch_id")


def refine_handler(spark: SparkSession, root: str, out: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch of bronze: extraction to silver, then the star load, each record once."""
    base_star = {name: table(spark, root, name) for name in ("fact_vagas", *DIMENSIONS)}
    base_silver = table(spark, root, "silver_postings").select("record_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("record_id", "seq", "fetched_at")
        # What the batch before left unanswered is tried again with this one.
        waiting = _latest_version(spark, f"{out}/unanswered", batch_id, arrived.limit(0))
        records = arrived.unionByName(waiting.select(arrived.columns)).dropDuplicates(["record_id"])
        # Read anew, because answers arrive while the stream runs.
        responses = table(spark, root, "model_responses")
        # Records with silver output already (before the stream or from an earlier batch) are skipped.
        done = earlier(spark, f"{out}/silver", batch_id)
        processed = base_silver if done is None else base_silver.unionByName(done.select("record_id"))
        pending = records.join(processed, "record_id", "left_anti")
        settled = retry_extractions(responses.join(pending.select("record_id"), "record_id", "left_semi"))
        settled.write.mode("overwrite").parquet(f"{out}/staging/settled/batch_id={batch_id}")
        settled = spark.read.parquet(f"{out}/staging/settled/batch_id={batch_id}")
        valid = settled.filter(F.col("status") == "valid").join(pending, "record_id")
        silver = valid.select(
            "record_id",
            "seq",
            F.col("vaga").withField("data_coleta", F.coalesce(F.col("vaga.data_coleta"), F.to_date("fetched_at"))).alias(
                "vaga"),
            "confianca",
            F.coalesce("campos_incertos", F.array().cast("array<string>")).alias("campos_incertos"),
        )
        new_silver = write_batch(silver, f"{out}/silver", batch_id).drop("batch_id")
        rejected = settled.filter(F.col("status") != "valid")
        write_batch(rejected.withColumn("reason", F.array_join("errors", ",")), f"{out}/quarantine", batch_id)
        # Without an answer there is nothing to refine yet; the next batch reads these records from here.
        unanswered = pending.join(settled.select("record_id"), "record_id", "left_anti")
        write_batch(unanswered.withColumn("reason", F.lit("no model answer")), f"{out}/unanswered", batch_id)

        as_of = new_silver.agg(F.max("vaga.data_coleta")).first()[0] or dt.date(1970, 1, 1)
        dims = {name: _latest_version(spark, f"{out}/{name}", batch_id, base_star[name]) for name in DIMENSIONS}
        companies = upsert_companies(dims["dim_empresa"], new_silver, as_of)
        places = upsert_locations(dims["dim_localidade"], new_silver)
        oldest = new_silver.agg(F.min("vaga.data_coleta")).first()[0] or CALENDAR_START
        calendar = upsert_calendar(dims["dim_tempo"], min(oldest, CALENDAR_START), max(as_of, CALENDAR_END))
        companies = write_batch(companies, f"{out}/dim_empresa", batch_id).drop("batch_id")
        places = write_batch(places, f"{out}/dim_localidade", batch_id).drop("batch_id")
        write_batch(calendar, f"{out}/dim_tempo", batch_id)
        loaded = earlier(spark, f"{out}/fact_vagas", batch_id)
        facts = base_star["fact_vagas"].select(*FACT_COLUMNS)
        if loaded is not None:
            facts = facts.unionByName(loaded.select(*FACT_COLUMNS))
        new, bad = load_facts(new_silver, facts, companies, places, as_of, stage=f"{out}/staging/batch_id={batch_id}")
        write_batch(new, f"{out}/fact_vagas", batch_id)
        write_batch(bad, f"{out}/quarantine_gold", batch_id)

    return handle


def stream_refine(spark: SparkSession, root: str, bronze: DataFrame, out: str) -> DataFrame:
    """Refine a bronze stream into ``out``; returns the facts appended so far."""
    run_available(bronze, refine_handler(spark, root, out), f"{out}/checkpoint")
    schema = table(spark, root, "fact_vagas").select(*FACT_COLUMNS).withColumn("batch_id", F.lit(0).cast("bigint")).schema
    return read_written(spark, f"{out}/fact_vagas", schema)


def alerts_handler(spark: SparkSession, root: str, out: str, chat_id: str = "chat") -> Callable[[DataFrame, int], None]:
    """Per micro-batch of silver: gate, keep unsent keys once, write messages and a digest, then the keys."""
    base_ledger = table(spark, root, "sent_ledger").select("alert_key")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sent = earlier(spark, f"{out}/sent_ledger", batch_id)
        ledger = base_ledger if sent is None else base_ledger.unionByName(sent.select("alert_key"))
        fresh = new_alerts(build_alerts(gated_silver(batch)), ledger, stage=f"{out}/staging/batch_id={batch_id}")
        rendered = render_alerts(fresh, "v2").withColumn("chat_id", F.lit(chat_id))
        messages = write_batch(rendered, f"{out}/outbox", batch_id)
        stamped = messages.withColumn("batch_time", F.current_timestamp())
        write_batch(company_digest(stamped).drop("batch_id"), f"{out}/digests", batch_id)
        keys = messages.select(
            "alert_key", F.lit("v2").alias("ledger"), F.localtimestamp().alias("sent_at"), "chat_id"
        ).dropDuplicates(["alert_key"])
        write_batch(keys, f"{out}/sent_ledger", batch_id)

    return handle


def outbox(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The messages written so far under ``out`` (no rows when no batch had an alert)."""
    empty = table(spark, root, "silver_postings").limit(0)
    schema = (
        render_alerts(build_alerts(gated_silver(empty)), "v2")
        .withColumn("chat_id", F.lit("")).withColumn("batch_id", F.lit(0).cast("bigint")).schema
    )
    return read_written(spark, f"{out}/outbox", schema)


def stream_alerts(spark: SparkSession, root: str, silver: DataFrame, out: str) -> DataFrame:
    """Alert over a silver stream into ``out``; returns the outbox."""
    run_available(silver, alerts_handler(spark, root, out), f"{out}/checkpoint")
    return outbox(spark, root, out)


# --------------------------------------------------------------------------- jobs over a lake folder


def stream_refine_job(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_refine")
    return stream_refine(spark, root, stream_table(spark, root, "bronze_postings"), out).drop("batch_id")


def stream_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_alerts")
    return stream_alerts(spark, root, stream_table(spark, root, "silver_postings", max_bytes_per_trigger=DIGEST_BYTES), out).drop("batch_id")
