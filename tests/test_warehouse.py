"""Star loads and reports: a five-row star, insert-only dimensions, and loads that add nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from talentlake.functions.keys import assign_keys, max_key

# A made-up star: five postings at three companies.
FACTS = [
    (1, 20260203, 3, 2, "Analytics Engineer", "Pleno", "Híbrido", 9000, 11000, ["dbt", "SQL", "Looker"]),
    (2, 20260203, 1, 3, "Analytics Engineer", "Pleno", "Remoto", 10000, 13000, ["dbt", "SQL"]),
    (3, 20260204, 3, 2, "Back End Developer", "Senior", "Remoto", 14000, 18000, ["Go", "SQL", "Kafka"]),
    (4, 20260210, 3, 1, "Data Architect", "Lead", "Remoto", 18000, 25000, ["SQL", "Python", "Kafka"]),
    (5, 20260210, 2, 3, "BI Analyst", "Junior", "Presencial", 4000, 5000, ["Excel"]),
]


def _silver(spark, rows):
    schema = ("record_id string, seq bigint, vaga struct<titulo_original:string, titulo_normalizado:string, "
              "senioridade:string, empresa:string, setor_empresa:string, "
              "localidade:struct<cidade:string,estado:string,pais:string>, modelo_trabalho:string, "
              "salario:struct<valor_minimo:double,valor_maximo:double,moeda:string,inclui_bonus:boolean>, "
              "skills:array<string>, anos_experiencia_min:int, descricao_resumida:string, beneficios:array<string>, "
              "url_origem:string, plataforma:string, data_coleta:date>, confianca double, campos_incertos array<string>")
    return spark.createDataFrame(rows, schema)


def _vaga(title, company, sector=None, loc=None, salary=None, day=dt.date(2026, 1, 15)):
    return (title, None, None, company, sector, loc, None, salary, None, None, None, None, None, "gupy", day)


def test_assign_keys_dense_distinct_above_base(spark):
    rows = spark.range(0, 5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"))
    base = spark.createDataFrame([(100,)], "base bigint")
    keys = [r["sk"] for r in assign_keys(rows, ["k"], "sk", base, buckets=16).collect()]
    assert sorted(keys) == list(range(101, 5101))
    again = assign_keys(rows.repartition(7), ["k"], "sk", base, buckets=16)
    assert sorted((r["k"], r["sk"]) for r in again.collect()) == sorted(
        (r["k"], r["sk"]) for r in assign_keys(rows, ["k"], "sk", base, buckets=16).collect())
    assert max_key(rows.select(F.lit(None).cast("bigint").alias("x")).limit(0), "x").first()["base"] == 0
