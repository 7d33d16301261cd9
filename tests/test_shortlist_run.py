"""The shortlist run and its funnel on postings made up for the test, one for each way out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StructField, StructType

from talentlake.operators.postings import add_keys
from talentlake.plans import shortlist

AS_OF = dt.datetime(2026, 6, 10)
FRESH, STALE = '{"publishedDate": "2026-06-09T10:00:00Z"}', '{"publishedDate": "2026-01-01T10:00:00Z"}'
POSTINGS = [
    ("Engenheiro de Dados", "100% remoto no Brasil", FRESH, "valid"),
    ("Engenheiro de Dados", "100% remoto no Brasil", FRESH, "repeat"),
    ("Cientista de Dados", "Trabalho remoto", FRESH, "already_sent"),
    ("Analista de Dados", "Presencial em Recife", FRESH, "not_remote"),
    ("Data Engineer", "Remote", FRESH, "not_brazil"),
    ("Data Scientist", "Trabalho remoto", STALE, "old"),
    ("Vendedor", "Trabalho remoto", FRESH, "wrong_title"),
    ("Analista de BI", "home office", None, "valid"),
]


def _bronze(spark, odd):
    schema = spark.read.parquet(f"{odd}/bronze_postings.parquet").schema
    rows = [
        {field.name: None for field in schema} | {
            "record_id": f"r{i}", "seq": i, "platform": "gupy", "query": "dados", "title": title, "company": "Acme Dados", "description": text, "raw": raw, "location": "Austin, United States" if outcome == "not_brazil" else None,
            "url": f"https://acme.example/{title}", "fetched_at": AS_OF}
        for i, (title, text, raw, outcome) in enumerate(POSTINGS)]
    return spark.createDataFrame(rows, StructType([StructField(f.name, f.dataType) for f in schema]))


def _ledger(spark, bronze):
    sent = add_keys(bronze).where("record_id = 'r2'").selectExpr("posting_key as alert_key", "'shortlist' as ledger")
    return spark.createDataFrame(sent.collect(), "alert_key string, ledger string")


def test_funnel_counts_each_way_out(spark, odd):
    bronze = _bronze(spark, odd)
    found = shortlist.rejection_funnel(bronze, _ledger(spark, bronze), as_of=AS_OF).first().asDict()
    want = {name: sum(outcome == name for *_, outcome in POSTINGS) for name in ("wrong_title", "not_remote", "not_brazil", "old", "already_sent", "valid")}
    assert {name: found[name] for name in want} == want
    assert (found["total"], found["unique"], found["sent"]) == (len(POSTINGS), len(POSTINGS) - 1, want["valid"])


def test_shortlist_is_sent_once(spark, odd, tmp_path):
    bronze, out = _bronze(spark, odd), str(tmp_path / "out")
    ledger = _ledger(spark, bronze)
    run = lambda run_id, **options: {row.record_id for row in shortlist.publish_shortlist(bronze, ledger, out, AS_OF, run_id, **options).collect()}
    assert run("dry", dry_run=True) == run("1") == {"r0", "r7"}
    assert run("2") == set()
    outbox = spark.read.parquet(f"{out}/outbox").collect()
    assert {row.record_id for row in outbox} == {"r0", "r7"} and all("Acme Dados" in row.message for row in outbox)
    snapshots = spark.read.json(f"{out}/snapshots").collect()
    assert len(snapshots) == 4 and {row.total_jobs for row in snapshots} == {2}
