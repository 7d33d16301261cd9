"""Plan checks: Python runs only where an element tree or a model needs it, and first-wins rules combine map-side."""

from __future__ import annotations

import importlib
import inspect

import pytest

MODULES = [
    "talentlake.operators.alerts", "talentlake.operators.cleaning", "talentlake.operators.eligibility",
    "talentlake.operators.extraction", "talentlake.operators.freshness", "talentlake.operators.gates",
    "talentlake.operators.normalize", "talentlake.operators.postings", "talentlake.operators.warehouse",
    "talentlake.plans.backfill", "talentlake.plans.medallion", "talentlake.plans.reports",
    "talentlake.plans.shortlist", "talentlake.sources.captures", "talentlake.sources.gold",
    "talentlake.sources.lake", "talentlake.sources.pages", "talentlake.sources.sinks",
]
# Jobs whose result is computed by Python workers over Arrow batches (HTML element trees).
PYTHON_JOBS = {"clean_pages_job", "ingest_listing_pages_job", "ingest_detail_pages_job", "attach_listings_job"}


def _jobs():
    for name in MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.endswith("_job") and fn.__module__ == name:
                yield fname, fn


JOBS = sorted(_jobs())


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_python_only_where_needed(spark, sf, name, job):
    plan = plan_of(job(spark, sf))
    assert "BatchEvalPython" not in plan, "row-at-a-time Python"
    uses_python = "ArrowEvalPython" in plan or "MapInPandas" in plan or "PythonMapInArrow" in plan
    assert uses_python == (name in PYTHON_JOBS)


def test_first_wins_rules_combine_map_side(spark, sf):
    from talentlake.operators import postings

    dedupe = plan_of(postings.dedupe_first_job(spark, sf))
    assert dedupe.count("Aggregate") >= 2 and "Window" not in dedupe
    cap = plan_of(postings.cap_per_group_job(spark, sf))
    assert "WindowGroupLimit" in cap


def test_shortlist_keeps_first_rows_with_an_aggregate(spark, sf):
    from talentlake.plans import shortlist
    from talentlake.session import table

    plan = plan_of(shortlist.first_per_key(table(spark, sf, "bronze_postings")))
    assert "Window" not in plan and plan.count("Aggregate") >= 2


def test_extraction_copies_no_list_of_records_to_every_task(spark, tmp_path):
    """Documents and answers, made up for the test, are joined by shuffles however few they are."""
    from talentlake.operators.extraction import DOC_COLUMNS, extract_postings, stored_answers

    docs = spark.createDataFrame([(str(i), "text", "Dev", "Acme", "u", "gupy") for i in range(4)], DOC_COLUMNS)
    answers = spark.createDataFrame([(str(i), 1, '{"vaga": {"titulo_original": "Dev"}}') for i in range(2)], "record_id string, attempt int, response string")
    found = extract_postings(docs, stored_answers(answers), str(tmp_path / "run"))
    assert found.count() == 4
    assert "Broadcast" not in plan_of(found)


def test_pages_are_parsed_by_many_tasks(spark):
    """Few bytes can take long to parse: captures, made up for the test, are spread however small they are."""
    from pyspark.sql import functions as F

    from talentlake.sources.captures import once_per_capture

    captures = spark.range(200).select(F.col("id").alias("seq"), F.lit("<html></html>").alias("body"))
    once = once_per_capture(captures.union(captures))
    assert once.count() == 200
    assert once.select(F.spark_partition_id()).distinct().count() > 4


def test_alerts_prepare_each_text_once(spark):
    """Choosing the postings that pass the gate doesn't copy the screened text's expression into every rule."""
    from talentlake.operators.alerts import build_alerts, gated_silver

    vaga = ("plataforma string, empresa string, titulo_original string, titulo_normalizado string, localidade struct<cidade: string, estado: string>, "
            "modelo_trabalho string, salario struct<valor_minimo: double, valor_maximo: double>, skills array<string>, url_origem string, "
            "data_coleta date, descricao_resumida string")
    silver = spark.createDataFrame([("a", 1, None)], f"record_id string, seq long, vaga struct<{vaga}>")
    plan = build_alerts(gated_silver(silver))._jdf.queryExecution().optimizedPlan().toString()
    # The screened text, the scored title and the alert key.
    assert plan.count("lower(") <= 3
