"""The audit and the repair of the star against SQL; recovery and traces of postings on answers made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from talentlake.operators.gates import rules_from_terms
from talentlake.operators.warehouse import STAR_TABLES
from talentlake.plans import layers
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_audit_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(layers.audit_layers_job(spark, root), root, layers.AUDIT_LAYERS_SQL)


GOOD = {"vaga": {"titulo_original": " ", "empresa": None, "skills": None}, "confianca": "0.7"}
ANSWERS = [
    ([], "no_answer"),
    (["{cut"], "not_json"),
    ([json.dumps(GOOD), "{cut"], "not_json"),
    (["{cut", "```json\n" + json.dumps(GOOD) + "\n```"], "recovered"),
    ([json.dumps([{"titulo": "Dev", "confianca": 7}])], "recovered"),
    (["[]"], "rejected"),
    (["[3]"], "rejected"),
    (['{"vaga": {}, "confianca": 1.5}'], "rejected"),
    (['{"vaga": {}}'], "rejected"),
    (['{"vaga": [{"salario": {"moeda": "XYZ"}}], "confianca": 1}'], "rejected"),
    (['{"vaga": {"salario_base": {"moeda": "GBP"}}, "confianca": 0}'], "recovered"),
    (['{"vaga": {"salario_base": {"moeda": "XYZ"}}, "confianca": 0}'], "rejected"),
]


def test_failed_postings_are_recovered_once(spark, odd, tmp_path):
    read = lambda name: spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
    ids = sorted(row[0] for row in read("bronze_postings").select("record_id").distinct().limit(len(ANSWERS) + 1).collect())
    bronze = read("bronze_postings").where(F.col("record_id").isin(ids))
    silver = read("silver_postings").limit(1).withColumn("record_id", F.lit(ids[-1]))
    rows = [(ids[i], n, text, dt.datetime(2026, 5, 1), "m") for i, (texts, _) in enumerate(ANSWERS) for n, text in enumerate(texts, 1)]
    responses = spark.createDataFrame(rows, "record_id string, attempt int, response string, responded_at timestamp_ntz, model string")
    star = {name: read(name) for name in STAR_TABLES}
    star["fact_vagas"] = star["fact_vagas"].where(~F.col("record_id").isin(ids))
    out = str(tmp_path / "recovery")
    found = {row.record_id: (row.attempts, row.outcome) for row in layers.recover_failed_postings(spark, bronze, silver, responses, star, out).collect()}
    assert found == {ids[i]: (len(texts), outcome) for i, (texts, outcome) in enumerate(ANSWERS)}
    recovered = sum(outcome == "recovered" for _, outcome in ANSWERS)
    stored = spark.read.parquet(f"{out}/silver")
    assert stored.count() == spark.read.parquet(f"{out}/gold/fact_vagas_new").count() == recovered
    assert stored.where("trim(vaga.titulo_original) = '' or vaga.empresa is null").count() == 0
    again = layers.retry_failed(bronze, silver.select("record_id").union(stored.select("record_id")), responses)
    assert {row.outcome for row in again.collect()} == {"no_answer", "not_json", "rejected"} and again.count() == len(ANSWERS) - recovered


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_repaired_star_matches_sql_and_stays_as_it_is(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    read = lambda name: spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    facts, places, out = read("fact_vagas"), read("dim_localidade"), str(tmp_path / "star")
    repaired = layers.repair_star(spark, facts, places, out)
    assert_same(repaired, root, layers.REPAIR_STAR_SQL, ["vaga_sk", "record_id", "localidade_sk", "localidade_antes"])
    path = layers.RunLog(spark, out).finished("repair")[0]["path"]
    assert spark.read.parquet(f"{path}/removed_facts").count() == facts.count() - repaired.count()
    members = spark.read.parquet(f"{path}/dim_localidade")
    again = layers.repair_star(spark, repaired, members, out, "again")
    assert again.drop("localidade_antes").exceptAll(repaired.drop("localidade_antes")).count() == 0 and again.count() == repaired.count()


def test_places_merge_whatever_their_case_and_spacing(spark):
    rows = [(5, "Recife", "PE", "Brasil"), (3, " recife ", "pe", "BRAZIL"), (4, "Récife", "PE", "Brasil"), (9, None, " ", "Brasil"), (8, "", None, "brazil"), (1, "Recife", None, "Brasil")]
    merged = layers.merged_places(spark.createDataFrame(rows, "localidade_sk long, cidade string, estado string, pais string"))
    assert {row.localidade_sk: row.kept_sk for row in merged.collect()} == {5: 3, 3: 3, 4: 4, 9: 8, 8: 8, 1: 1}


def _answer(**fields):
    # What a model might answer, made up for the test.
    said = {"titulo_original": "Data Engineer", "empresa": "Acme", "descricao_resumida": "Remoto, com Spark e Python"}
    return json.dumps({"vaga": said | fields, "confianca": 0.9})


TRACED = [
    (None, "no_answer"), ("{cut", "not_json"), (_answer(salario={"moeda": "XYZ"}), "rejected"), (_answer(descricao_resumida="Presencial"), "filtered"),
    (_answer(empresa="Known"), "sent"), (_answer(), "alerted"), (_answer(empresa="ACME"), "repeat"), (_answer(titulo_original=" "), "alerted"),
]


def test_captures_are_traced_to_their_alerts(spark, odd, tmp_path):
    schema = spark.read.parquet(os.path.join(odd, "captures.parquet")).schema
    items = [{"id": i, "name": f"Data Engineer {i}", "companyName": "Other", "careerPageUrl": "https://acme.example"} for i in range(len(TRACED))]
    row = {"url": "https://api.example", "platform": "gupy", "query": "dados", "status": 200, "content_type": "application/json",
           "body": json.dumps({"data": items}), "fetched_at": dt.datetime(2026, 3, 1), "seq": 7}
    captures = spark.createDataFrame([tuple(row[name] for name in schema.names)] * 2, schema)
    rows = [(7, pos, attempt, text, dt.datetime(2026, 3, 2), "m") for pos, (answer, _) in enumerate(TRACED) if answer for attempt, text in ((1, "{"), (2, answer))]
    answers = spark.createDataFrame(rows, "capture_seq long, pos int, attempt int, response string, responded_at timestamp_ntz, model string")
    terms = [("gate_role", 1, "data engineer", 40), ("gate_stack", 1, "spark", 14), ("office", 1, "presencial", None)]
    rules = rules_from_terms(spark.createDataFrame(terms, "rule_set string, ordinal int, term string, points int"))
    ledger = lambda keys: spark.createDataFrame([(key,) for key in keys], "alert_key string")
    sent = ["gupy:known:data_engineer"] * 2
    traced = layers.trace_captures(captures, answers, ledger(sent), rules, str(tmp_path / "1")).orderBy("pos").collect()
    assert [row.stage for row in traced] == [stage for _, stage in TRACED]
    assert [row.reason for row in traced if row.reason] == ["NOT_TRULY_REMOTE"]
    assert spark.read.parquet(str(tmp_path / "1" / "failed")).count() == 3
    sent += ["gupy:acme:data_engineer", "gupy:acme:data_engineer_7"]
    assert layers.trace_captures(captures, answers, ledger(sent), rules, str(tmp_path / "2")).where("stage in ('alerted', 'repeat')").isEmpty()
