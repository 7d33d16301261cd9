"""Vacancies, redaction, skills and alarms against SQL and small examples. The people and contacts here are invented."""

from __future__ import annotations

import os

import pytest

from talentlake.operators import upkeep
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [(upkeep.track_vacancies_job, upkeep.TRACK_VACANCIES_SQL), (upkeep.watch_collection_job, upkeep.WATCH_COLLECTION_SQL)])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


PAGES = [
    ("<p>Recrutadora: Ana Lima</p> ana.lima@acme.example", "<p>Recrutadora: [nome]</p> [email]", (1, 1, 0)),
    ("RECRUTADOR:\tJoão\nligue +55 (11) 98765-4321 ou 1134567890.", "RECRUTADOR:\t[nome]\nligue [telefone] ou [telefone].", (1, 0, 2)),
    ("Recrutador: <b>x</b> id 123456789012 a@b", "Recrutador: <b>x</b> id 123456789012 a@b", (0, 0, 0)),
    ("", "", (0, 0, 0)),
]


def test_redaction(spark):
    pages = spark.createDataFrame([(i, "u", body) for i, (body, *_) in enumerate(PAGES)] * 2, "seq long, url string, body string")
    once = upkeep.redact_recruiters(pages)
    assert {r.seq: (r.body, (r.names, r.emails, r.phones)) for r in once.collect()} == {i: (body, counts) for i, (_, body, counts) in enumerate(PAGES)}
    assert upkeep.redact_recruiters(once).where("emails + phones > 0").count() == 0


def test_skill_bridge(spark, tmp_path):
    facts = spark.createDataFrame([(1, ["Spark", "spark ", None, "SQL"]), (2, ["SPARK", "Spark", " "]), (3, None), (4, ["power  BI", "Power BI"])], "vaga_sk long, skills array<string>")
    bridge = upkeep.build_skill_bridge(facts, str(tmp_path / "skills"))
    assert {(r.vaga_sk, r.skill, r.mentions) for r in bridge.collect()} == {(1, "Spark", 2), (1, "SQL", 1), (2, "Spark", 2), (4, "Power BI", 2)}
    members = spark.read.parquet(os.path.join(tmp_path, "skills", "dim_skill"))
    assert bridge.join(members, "skill_sk", "left_anti").count() == 0 and members.count() == 3
