"""Dimension upserts, sketches and source unions on the test tables, against plain-Python or DuckDB answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from talentlake.operators import warehouse as W
from talentlake.plans import reports as R
from talentlake.sources import captures as C
from tests.compare import duck


def _t(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_upsert_companies_against_python(spark, request, which):
    root = request.getfixturevalue(which)
    dim, silver = _t(spark, root, "dim_empresa"), _t(spark, root, "silver_postings")
    out = W.upsert_companies(dim, silver, dt.date(2027, 1, 8)).collect()
    existing = {r["nome_normalizado"]: r.asDict() for r in dim.collect()}
    first: dict[str, tuple] = {}
    for r in silver.select("record_id", "seq", "vaga.empresa", "vaga.setor_empresa").collect():
        norm = (r["empresa"] or "").strip().lower()
        if not norm:
            continue
        cand = (r["seq"], r["record_id"], r["empresa"], r["setor_empresa"])
        if norm not in first or cand[:2] < first[norm][:2]:
            first[norm] = cand
    got = {r["nome_normalizado"]: r.asDict() for r in out}
    assert len(got) == len(out)
    base = max(r["empresa_sk"] for r in existing.values())
    new_keys = []
    for norm, row in got.items():
        if norm in existing:
            assert row == existing[norm]
        else:
            _, _, nome, setor = first[norm]
            assert (row["nome"], row["setor"], row["primeiro_registro"]) == (nome, setor, dt.date(2027, 1, 8))
            new_keys.append(row["empresa_sk"])
    assert set(first) - set(existing) == {n for n in got if n not in existing}
    assert sorted(new_keys) == list(range(base + 1, base + 1 + len(new_keys)))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_sketches_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    exact = dict(con.execute(
        "SELECT lower(platform), count(DISTINCT lower(trim(company))) FROM bronze_postings GROUP BY 1").fetchall())
    for r in R.approx_distinct_companies(_t(spark, root, "bronze_postings")).collect():
        assert abs(r["companies_approx"] - exact[r["platform"]]) <= 0.05 * exact[r["platform"]]
    fact = _t(spark, root, "fact_vagas")
    for r in R.approx_salary_quantiles(fact).collect():
        values = [x[0] for x in con.execute(
            "SELECT CAST(salario_max AS DOUBLE) FROM fact_vagas WHERE salario_max IS NOT NULL AND "
            "titulo_normalizado IS NOT DISTINCT FROM ? ORDER BY 1", [r["titulo_normalizado"]]).fetchall()]
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1
    counts = dict(con.execute(
        "SELECT s, count(*) FROM (SELECT unnest(skills) AS s FROM fact_vagas) WHERE s IS NOT NULL GROUP BY s").fetchall())
    total = sum(counts.values())
    top = {r["skill"]: r["ocorrencias_approx"] for r in R.approx_top_skills(fact).collect()}
    assert len(top) == min(20, len(counts))
    for skill, c in top.items():
        assert abs(c - counts[skill]) <= 0.01 * total
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    assert all(s in top for s, c in counts.items() if c > twentieth + 0.02 * total)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_union_sources_keeps_every_row_in_source_order(spark, request, which):
    root = request.getfixturevalue(which)
    caps, bronze = _t(spark, root, "captures"), _t(spark, root, "bronze_postings")
    parts = [C.ingest_search_pages(caps), C.ingest_feed(caps), bronze]
    out = C.union_sources(parts)
    by_source = dict(out.groupBy("source").count().collect())
    assert by_source == {i: p.count() for i, p in enumerate(parts, start=1)}
    assert out.filter((F.col("source") == 3) & F.col("pos").isNotNull()).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_shortlist_first_rows_match_dedupe(spark, request, which):
    from talentlake.operators.postings import add_keys, dedupe_first
    from talentlake.plans.shortlist import first_per_key

    root = request.getfixturevalue(which)
    bronze = _t(spark, root, "bronze_postings")
    firsts = {(r["posting_key"], r["record_id"], r["seq"]) for r in first_per_key(bronze).collect()}
    chosen = {(r["posting_key"], r["record_id"], r["seq"]) for r in dedupe_first(add_keys(bronze), ["posting_key"]).collect()}
    assert firsts == chosen
