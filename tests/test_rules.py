"""Rule sets on small hand-made rows: roles, seniority, places, eligibility, gates and alerts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talentlake.operators import alerts, eligibility, gates, normalize


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("title,role", [
    ("Engenheiro(a) de Dados", "Data Engineer"),
    ("Senior Data Engineer", "Data Engineer"),
    ("Analista de BI", "BI Analyst"),
    ("MLE Senior", "Machine Learning Engineer"),
    ("Cientista de Dados Pleno", "Data Scientist"),
    ("QA Engineer", "Outro"),
    ("Backend Developer", "Back End Developer"),
    ("Desenvolvedor Full-Stack", "Full Stack Developer"),
    ("Engenheira de Dados", "Data Engineer"),
    ("Banco de Talentos - Analista de Dados/ Analista de BI ou Cientista de Dados", "Data Scientist"),
    (None, "Outro"),
])
def test_roles(spark, title, role):
    assert _one(spark, normalize.title_role, title) == role


@pytest.mark.parametrize("text,years,level", [
    ("Estagiário de Dados", None, "Junior"),
    ("Analista II", None, "Pleno"),
    ("Especialista em Dados", None, "Senior"),
    ("Líder Técnico", None, "Lead"),
    ("Staff Engineer", None, "Staff"),
    ("Data Engineer", 1, "Junior"),
    ("Data Engineer", 3, "Pleno"),
    ("Data Engineer", 6, "Senior"),
    ("Data Engineer", None, "Não Informada"),
    ("Lead Data Engineer - Vila Velha/ES", None, "Lead"),
])
def test_seniority(spark, text, years, level):
    df = spark.createDataFrame([(text, years)], "t string, y int")
    got = df.select(normalize.seniority(F.col("t"), F.col("y")).alias("r")).first()["r"]
    assert got == level


@pytest.mark.parametrize("label,city,state,region,remote", [
    ("São Paulo - SP", "São Paulo", "SP", "Sudeste", False),
    ("São Paulo/SP", "São Paulo", "SP", "Sudeste", False),
    ("São Paulo, SP, Brasil", "São Paulo", "SP", "Sudeste", False),
    ("SP", None, "SP", "Sudeste", False),
    ("Home Office", None, None, None, True),
    ("Minas Gerais", None, "MG", "Sudeste", False),
    ("Embu-Guaçu, SP", "Embu-Guaçu", "SP", "Sudeste", False),
    ("bh, mg", "Belo Horizonte", "MG", "Sudeste", False),
])
def test_parse_location(spark, label, city, state, region, remote):
    r = _one(spark, normalize.parse_location, label)
    assert (r["cidade"], r["estado"], r["regiao"], r["is_remote"], r["pais"]) == (city, state, region, remote, "Brasil")


@pytest.mark.parametrize("city,state,country,want", [
    ("BH", "MG", None, ("Belo Horizonte", "MG", "Brasil", "Sudeste")),
    ("S. Paulo", "sp", "Brasil", ("São Paulo", "SP", "Brasil", "Sudeste")),
    ("porto alegre", "Rio Grande do Sul", None, ("Porto Alegre", "RS", "Brasil", "Sul")),
    ("Brasília", "DF", "Brasil", ("Brasília", "DF", "Brasil", "Centro-Oeste")),
    ("sp", None, None, ("Sp", None, "Brasil", None)),
    ("d'oeste", "xx", "Brasil", ("D'Oeste", "XX", "Brasil", None)),
])
def test_standardize_location(spark, city, state, country, want):
    df = spark.createDataFrame([(city, state, country)], "c string, s string, p string")
    r = df.select(normalize.standardize_location(F.col("c"), F.col("s"), F.col("p")).alias("r")).first()["r"]
    assert (r["cidade"], r["estado"], r["pais"], r["regiao"]) == want


def test_mine_location_keeps_searching_after_remote(spark):
    r = _one(spark, normalize.mine_location, "Vaga remota (remoto) com base em Curitiba, PR e viagens")
    assert (r["cidade"], r["estado"], r["is_remote"]) == ("Curitiba", "PR", True)


@pytest.mark.parametrize("text,city,state", [
    ("Vaga para Engenheiro de Dados São Paulo - SP, imediata", "São Paulo", "SP"),
    ("Atuação em Juiz de Fora/MG", "Juiz de Fora", "MG"),
    ("Recife (PE) ou remoto", "Recife", "PE"),
    ("time de SAP, SQL e RPA", None, None),
    ("Belem - PA", "Belém", "PA"),
    ("", None, None),
    (None, None, None),
])
def test_places_in_text(spark, text, city, state):
    r = spark.createDataFrame([(text,)], "t string").select(normalize.mine_location(F.col("t")).alias("r")).first()["r"]
    assert (r["cidade"], r["estado"]) == (city, state)


@pytest.mark.parametrize("title,role", [
    ("Engenheiro de ML", "Machine Learning Engineer"), ("Engenheiro Dados Sr", "Data Engineer"), ("Analista Dados", "Data Analyst"),
    ("Analista de Inteligência de Negócio", "BI Analyst"), ("DataEngineer", "Data Engineer"), ("Gerente", "Outro")])
def test_shortened_titles_have_their_role(spark, title, role):
    assert spark.createDataFrame([(title,)], "t string").select(normalize.title_role(F.col("t"))).first()[0] == role


# --------------------------------------------------------------------------- eligibility


@pytest.mark.parametrize("text,model,want", [
    ("Trabalho 100% remoto", None, True),
    ("Vaga remota", None, True),
    ("Office in Recife", "remote", True),
    ("100% remoto", "on-site", False),
    ("100% remoto, mas híbrido às sextas", None, False),
    ("Escritório em SP", "Remoto", True),
    ("Trabalho 100% remoto", "Híbrido", False),
    ("home office e 2 dias por semana no escritório", None, False),
    ("", None, False),
])
def test_remote_work(spark, text, model, want):
    df = spark.createDataFrame([(text, model)], "t string, m string")
    assert df.select(eligibility.remote_work(F.col("t"), F.col("m")).alias("r")).first()["r"] == want


@pytest.mark.parametrize("text,country,want", [
    ("Lisboa, Portugal", None, False),
    ("Remote - Brazil, Spain", None, True),
    ("Canadá", None, False),
    ("", None, True),
    ("Remote - US", None, False),
    ("Remoto", "Argentina", False),
    ("Madrid", "br", True),
])
def test_domestic(spark, text, country, want):
    df = spark.createDataFrame([(text, country)], "t string, c string")
    assert df.select(eligibility.domestic(F.col("t"), F.col("c")).alias("r")).first()["r"] == want


# --------------------------------------------------------------------------- gates

# Postings made up for the test.
OFFICE = ("Engenheira de Dados", "Atuação híbrida em Recife, com Spark e Kafka.")
REMOTE = ("Engenheira de Dados Sênior", "Vaga remota para quem mora no Brasil. Usamos Airflow, Kafka e dbt; o time usa dados digitais.")
SILENT = ("Data Scientist", "Join a small team in Curitiba that builds models with PyTorch.")


def _gate(spark, rows, fn, **kw):
    df = spark.createDataFrame(rows, "title string, description string, work_model string")
    return {r["title"]: r for r in fn(df, **kw).collect()}


def test_gate_scored_examples(spark):
    out = _gate(spark, [(*OFFICE, None), (*REMOTE, None), (*SILENT, None), ("", "texto", None)], gates.gate_scored)
    office, remote, silent, missing = out[OFFICE[0]], out[REMOTE[0]], out[SILENT[0]], out[""]
    assert (office["is_valid"], office["score"], office["rejection_reason"]) == (False, 0, "NOT_TRULY_REMOTE")
    # Role 40 and sênior 10; airflow 15, kafka 10 and dbt 10. "digitais" doesn't name git, nor "usa" a country.
    assert (remote["is_valid"], remote["score"]) == (True, 85)
    assert remote["flags"][:4] == [
        "EXPLICIT_REMOTE_MENTION", "BRAZIL_LOCATION_CONFIRMED", "ROLE_MATCH:engenheira de dados", "SENIORITY:sênior"]
    assert silent["is_valid"] and silent["score"] == 52 and silent["flags"][0] == "NO_EXPLICIT_REMOTE_MENTION"
    assert (missing["rejection_reason"], missing["flags"], missing["details"]) == (
        "MISSING_REQUIRED_FIELDS", ["NO_TITLE_OR_DESCRIPTION"], None)


def test_gate_scored_low_relevance_and_location(spark):
    rows = [("Designer", "Trabalho 100% remoto. Brasil.", None),
            ("Data Engineer", "Trabalho 100% remoto, relocation to Lisboa.", None)]
    out = _gate(spark, rows, gates.gate_scored)
    assert out["Designer"]["rejection_reason"] == "LOW_RELEVANCE (score: 0 < 50)"
    assert out["Data Engineer"]["rejection_reason"] == "INVALID_LOCATION"
    assert out["Data Engineer"]["details"]["location_check"] is False


def test_title_score_clamps(spark):
    df = spark.createDataFrame([("Estágio Data Engineer",), ("Senior Lead Head",), ("Trainee",)], "t string")
    got = [r["s"] for r in df.select(gates.title_score(F.col("t"))["score"].alias("s")).collect()]
    assert got == [20, 10, 0]


def test_gate_basic_examples(spark):
    out = _gate(spark, [(*OFFICE, None), (*REMOTE, None), ("Analista", "Sem menção", "Remoto")], gates.gate_basic)
    assert (out[OFFICE[0]]["is_valid"], out[OFFICE[0]]["score"], out[OFFICE[0]]["rejection_reason"]) == (False, 0, "NOT_REMOTE")
    assert (out[REMOTE[0]]["is_valid"], out[REMOTE[0]]["score"]) == (True, 100)
    assert (out["Analista"]["is_valid"], out["Analista"]["score"]) == (True, 30)
    assert out["Analista"]["flags"] == ["NO_EXPLICIT_REMOTE_MENTION"]


# --------------------------------------------------------------------------- alerts


def test_messages(spark):
    # An alert made up for the test.
    rows = [(
        "r1", 1, "k", "Data Engineer", "Acme", "https://x.example/1", "gupy", "São Paulo, SP", "Remoto",
        10000.0, 15500.0, ["Python", "SQL", "AWS", "Spark", "dbt", "Airflow"], "01/02/2026", 95, "s",
    )]
    schema = (
        "record_id string, seq bigint, alert_key string, title string, company string, url string, platform string, "
        "location string, work_model string, salary_min double, salary_max double, skills array<string>, "
        "published_date string, score int, description_snippet string"
    )
    df = spark.createDataFrame(rows, schema)
    v2 = alerts.render_alerts(df, "v2").first()["message"]
    assert v2.splitlines() == [
        "*🔥 Data Engineer*", "🏢 Acme", "📍 São Paulo, SP", "🏠 Remoto", "💰 R$ 10,000 - R$ 15,500",
        "🛠️ Python, SQL, AWS, Spark, dbt +1", "📈 Relevância: 95/100", "📅 01/02/2026", "",
        "[🔗 Ver vaga completa](https://x.example/1)",
    ]
    v1 = alerts.render_alerts(df.withColumn("salary_min", F.lit(0.0)), "v1").first()["message"]
    assert v1.splitlines()[:6] == [
        "🎯 *Nova Vaga - gupy*", "", "*Data Engineer*", "🏢 Acme", "🏠 São Paulo, SP (Remoto)", "💰 Até R$ 15,500",
    ]


def test_digest_groups_companies_in_first_seen_order(spark):
    # Alerts made up for the test.
    rows = [("r1", 3, "B Co", "Role 1", 85, "b1"), ("r2", 1, "A Co", "Role 2", 65, "b1"),
            ("r3", 2, "B Co", "Role 3", 0, "b1")]
    df = spark.createDataFrame(rows, "record_id string, seq bigint, company string, title string, score int, batch_id string")
    msg = alerts.company_digest(df.withColumn("batch_time", F.lit("2026-03-04 05:06:00").cast("timestamp"))).first()
    lines = msg["message"].splitlines()
    assert lines[0] == "📊 *Resumo de Vagas - 04/03 05:06*"
    assert lines[2] == "✨ Encontradas *3 vagas* relevantes:"
    assert lines[4:] == ["*1. A Co*", "  • Role 2 ⭐", "    Score: 65/100", "", "*2. B Co*", "  • Role 3", "  • Role 1 🔥",
                         "    Score: 85/100", "", "_Clique nos links abaixo para ver detalhes de cada vaga_"]
