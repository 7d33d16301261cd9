"""The full run over a lake: one posting followed to its alert, a second run that adds nothing, and one that goes on."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from talentlake.plans import medallion

AS_OF = dt.datetime(2027, 1, 7)
FETCHED = dt.datetime(2026, 3, 1, 12)


def _answer(title):
    # What a model might answer, made up for the test.
    vaga = {"titulo_original": title, "titulo_normalizado": "Data Engineer", "empresa": "Acme Dados", "descricao_resumida": "100% remoto no Brasil, Python, Spark, SQL, AWS",
            "modelo_trabalho": "Remoto", "skills": ["Spark"]}
    return json.dumps({"vaga": vaga, "confianca": 0.9})


@pytest.fixture
def lake(spark, odd, tmp_path):
    """The odd tables, with three captured postings of which the last has no answer yet."""
    root = tmp_path / "lake"
    for name in ("silver_postings", "fact_vagas", "dim_empresa", "dim_localidade", "dim_tempo", "sent_ledger"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(50).write.parquet(str(root / f"{name}.parquet"))
    items = [{"id": i, "name": f"Engenheiro de Dados Sênior {i}", "companyName": "Acme Dados", "careerPageUrl": "https://acme.example"} for i in range(3)]
    captures = spark.read.parquet(os.path.join(odd, "captures.parquet")).schema
    row = {"url": "https://api.example", "platform": "gupy", "query": "dados", "status": 200, "content_type": "application/json", "body": json.dumps({"data": items}), "fetched_at": FETCHED, "seq": 7}
    spark.createDataFrame([tuple(row[name] for name in captures.names)] * 2, captures).write.parquet(str(root / "captures.parquet"))
    return str(root)


def _answers(spark, lake, positions):
    rows = [(7, pos, 1, _answer(f"Engenheiro de Dados Sênior {pos}"), FETCHED, "m") for pos in positions]
    spark.createDataFrame(rows, "capture_seq long, pos int, attempt int, response string, responded_at timestamp_ntz, model string").write.mode("append").parquet(f"{lake}/capture_responses.parquet")


def _rows(report):
    return {row["stage"]: row["rows"] for row in report.collect()}


def test_a_posting_reaches_its_alert_once(spark, lake, tmp_path):
    out = str(tmp_path / "out")
    _answers(spark, lake, [0, 1])
    first = _rows(medallion.run_medallion(spark, lake, out, AS_OF, run_id="1"))
    assert (first["bronze"], first["silver"], first["gold"], first["alerts"]) == (3, 2, 2, 2)
    outbox = spark.read.parquet(f"{out}/outbox")
    assert {row["title"] for row in outbox.collect()} == {"Data Engineer"}
    landed = medallion.land_bronze(spark.read.parquet(f"{lake}/captures.parquet"), keep_place=True).where("pos = 1").first()
    facts = medallion.RunLog(spark, out).layer("gold", spark.read.parquet(f"{lake}/fact_vagas.parquet").schema, "/fact_vagas_new")
    assert facts.where(F.col("record_id") == landed["record_id"]).first()["titulo_original"] == "Engenheiro de Dados Sênior 1"
    assert outbox.where(F.col("record_id") == landed["record_id"]).count() == 1

    second = _rows(medallion.run_medallion(spark, lake, out, AS_OF, run_id="2"))
    assert [second[name] for name in ("bronze", "silver", "gold", "alerts")] == [0, 0, 0, 0]

    _answers(spark, lake, [2])
    third = _rows(medallion.run_medallion(spark, lake, out, AS_OF, run_id="3"))
    assert [third[name] for name in ("bronze", "silver", "gold", "alerts")] == [0, 1, 1, 1]
    assert spark.read.parquet(f"{out}/sent_ledger").count() == 3


def test_a_stopped_run_goes_on_after_its_last_stage(spark, lake, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    _answers(spark, lake, [0, 1])

    def fail(*args, **kwargs):
        raise OSError("the disk is full")

    with monkeypatch.context() as broken:
        broken.setattr(medallion, "load_silver", fail)
        with pytest.raises(OSError):
            medallion.run_medallion(spark, lake, out, AS_OF, run_id="1")
    with monkeypatch.context() as broken:
        broken.setattr(medallion, "write_bronze", fail)
        report = _rows(medallion.run_medallion(spark, lake, out, AS_OF, run_id="1"))
    assert (report["bronze"], report["silver"], report["gold"], report["alerts"]) == (3, 2, 2, 2)
