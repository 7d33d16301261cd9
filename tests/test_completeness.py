"""Nothing is lost or read in part: whole JSON values, long fractions, repeated writes, many terms, unanswered records."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from talentlake.operators import extraction, postings
from talentlake.session import table
from talentlake.sources import captures, sinks
from talentlake.streaming import incremental, refine


@pytest.mark.parametrize("text,whole", [
    ('{"a": 1}', True), (' {"a": {"b": [1, 2]}} \n', True), ("[1]", True), ('{"a": 1} more', False), ('{"a": 1} {"b": 2}', False),
    ('{"a": 1}}', False), ('{"a": 1}, "b": 2', False), ('{"a": ', False), ("", False), (None, False),
])
def test_json_has_to_be_one_whole_value(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(captures.parse_json(F.col("t")).isNotNull().alias("whole")).first()
    assert row["whole"] == whole


def test_appending_silver_twice_changes_nothing(spark, sf, tmp_path):
    silver = table(spark, sf, "silver_postings")
    first = sinks.write_silver(silver, str(tmp_path / "silver")).count()
    again = sinks.write_silver(silver, str(tmp_path / "silver")).count()
    assert first == again == silver.select("record_id").distinct().count() == spark.read.parquet(str(tmp_path / "silver")).count()


def test_search_takes_any_number_of_terms(spark):
    posts = spark.createDataFrame([("r1", "Analista de term7", None, ["TERM2500"])], "record_id string, title string, description string, tags array<string>")
    found = postings.search_postings(posts, [f"term{i}" for i in range(2600)] + [None])
    assert {(r.term, r.in_title, r.in_tags) for r in found.collect()} == {("term7", True, False), ("term2500", False, True)}


def test_refining_accounts_for_every_record(spark, sf, tmp_path):
    bronze = table(spark, sf, "bronze_postings")
    out = str(tmp_path / "refined")
    refine.stream_refine(spark, sf, incremental.stream_table(spark, sf, "bronze_postings"), out)
    seen = table(spark, sf, "silver_postings").select("record_id")
    for part in ("silver", "quarantine", "unanswered"):
        if any(name.startswith("batch_id") for name in os.listdir(f"{out}/{part}")):
            seen = seen.union(spark.read.parquet(f"{out}/{part}").select("record_id"))
    assert bronze.join(seen, "record_id", "left_anti").count() == 0


@pytest.mark.parametrize("salary,want", [
    ('{"valor_minimo": "8 mil", "valor_maximo": 12000}', (8000.0, 12000.0, True)),
    ('{"valor_minimo": "R$ 8.000,50", "valor_maximo": "12k"}', (8000.5, 12000.0, True)),
    ('{"valor_minimo": 7000, "valor_maximo": null}', (7000.0, None, False)),
    ('"9.500"', (9500.0, 9500.0, True)),
])
def test_badly_typed_fields_are_converted(spark, salary, want):
    # A made-up answer of the extraction model.
    answer = f'{{"vaga": {{"titulo_original": "Dev", "empresa": "X", "salario": {salary}, "skills": "Python, SQL"}}, "confianca": 0.9}}'
    columns = "record_id string, response string, title_hint string, company_hint string, url string, platform string"
    row = extraction.repair_extractions(spark.createDataFrame([("r", answer, None, None, None, None)], columns)).first()
    assert (row.vaga.salario.valor_minimo, row.vaga.salario.valor_maximo, "salario" in row.campos_incertos) == want
    assert row.vaga.skills == ["Python", "SQL"]
