"""Whole runs repeated: a second backfill changes nothing, a batch rerun keeps one copy, a second alert run sends nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from talentlake.operators import alerts as A
from talentlake.plans import backfill
from talentlake.streaming import refine
from talentlake.streaming.incremental import stream_table

AS_OF = dt.datetime(2027, 1, 7)


def _vaga(df):
    return {r["record_id"]: r["vaga"] for r in df.select("record_id", "vaga").collect()}


def test_second_backfill_changes_nothing(spark, odd):
    silver = spark.read.parquet(os.path.join(odd, "silver_postings.parquet"))
    catalog = spark.read.parquet(os.path.join(odd, "company_catalog.parquet"))
    once = backfill.backfill_silver(silver, catalog, AS_OF)
    twice = backfill.backfill_silver(once.drop("reprocessado_em"), catalog, AS_OF)
    assert _vaga(once) == _vaga(twice)
    assert once.select("reprocessado_em").distinct().collect()[0][0] == AS_OF


def test_backfill_keeps_labels_and_fills_gaps(spark, odd):
    silver = spark.read.parquet(os.path.join(odd, "silver_postings.parquet"))
    catalog = spark.read.parquet(os.path.join(odd, "company_catalog.parquet"))
    before = _vaga(silver.dropDuplicates(["record_id"]))
    after = _vaga(backfill.backfill_silver(silver, catalog, AS_OF))
    assert set(before) == set(after)
    for rid, old in before.items():
        new = after[rid]
        if old["titulo_normalizado"] and new["titulo_normalizado"] == "Outro":
            assert old["titulo_normalizado"] == "Outro"
        if old["setor_empresa"]:
            assert new["setor_empresa"] == old["setor_empresa"]
        if old["localidade"] is not None:
            assert new["localidade"] == old["localidade"]
        assert new["titulo_original"] == old["titulo_original"] and new["empresa"] == old["empresa"]
    report = backfill.backfill_report(silver, backfill.backfill_silver(silver, catalog, AS_OF)).first()
    assert report["empty_location_after"] <= report["empty_location_before"]
    assert report["empty_sector_after"] <= report["empty_sector_before"]
    assert report["total"] == len(before)


def test_outbox_batch_rerun_keeps_one_copy(spark, odd):
    silver = spark.read.parquet(os.path.join(odd, "silver_postings.parquet"))
    ledger = spark.read.parquet(os.path.join(odd, "sent_ledger.parquet"))
    out = tempfile.mkdtemp(prefix="outbox-test-")
    fresh = A.render_alerts(A.new_alerts(A.build_alerts(A.gated_silver(silver)), ledger), "v2")
    first = A.write_outbox(fresh, f"{out}/outbox", f"{out}/ledger", "b1", "chat", AS_OF).count()
    again = A.write_outbox(fresh, f"{out}/outbox", f"{out}/ledger", "b1", "chat", AS_OF).count()
    assert first == again > 0
    assert spark.read.parquet(f"{out}/outbox").count() == first
    keys = spark.read.parquet(f"{out}/ledger")
    assert keys.count() == keys.select("alert_key").distinct().count() == first
    sent = ledger.select("alert_key").unionByName(keys.select("alert_key"))
    assert A.new_alerts(A.build_alerts(A.gated_silver(silver)), sent).count() == 0


def test_second_alert_stream_run_sends_nothing(spark, odd):
    out = tempfile.mkdtemp(prefix="alerts-test-")
    first = refine.stream_alerts(spark, odd, stream_table(spark, odd, "silver_postings", 1), f"{out}/a").count()
    assert first > 0
    # A new stream over the same silver, reading the first run's ledger as already sent.
    second_out = f"{out}/b"
    os.makedirs(second_out)
    handler = refine.alerts_handler(spark, odd, second_out)
    earlier_keys = spark.read.parquet(f"{out}/a/sent_ledger").withColumn("batch_id", F.lit(-1).cast("bigint"))
    earlier_keys.write.partitionBy("batch_id").parquet(f"{second_out}/sent_ledger")
    handler(spark.read.parquet(os.path.join(odd, "silver_postings.parquet")), 0)
    assert refine.outbox(spark, odd, second_out).count() == 0
