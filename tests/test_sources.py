"""Capture parsing, model-output repair, layer writers and batch inference on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from talentlake.operators import extraction as X
from talentlake.plans.medallion import land_bronze
from talentlake.sources import captures as C
from talentlake.sources import pages as P
from talentlake.sources import sinks

CAPTURE_SCHEMA = ("url string, platform string, query string, status int, content_type string, body string, "
                  "fetched_at timestamp_ntz, seq bigint")
T0 = dt.datetime(2026, 3, 1, 12, 0)


def _captures(spark, rows):
    return spark.createDataFrame([(u, p, "q", s, ct, b, T0, i) for i, (u, p, s, ct, b) in enumerate(rows, 1)],
                                 CAPTURE_SCHEMA)


# Made-up pages in the layouts of four sites.
BOARD_LIST = (
    '<ul><li><a href="https://acme.board.example/job/11" aria-label="Acme - Data Engineer"><h3> Data Engineer </h3>'
    '<span aria-label="Local de trabalho: Recife - PE">Recife</span>'
    '<span aria-label="Modelo de trabalho: Remoto">Remoto</span><p>Publicada em: 05/01/2026</p></a></li>'
    '<li><a href="/job/12"><h3>Analista</h3><p aria-label="empresa Beta">Beta</p></a></li></ul>'
)
SITE_LIST = (
    '<li class="vaga"><h2><a class="link-detalhes-vaga" href="/vagas/v1/x">Dev Jr</a></h2>'
    '<span class="emprVaga">Gama</span><span class="nivelVaga">Júnior</span><div class="vaga-local">Remoto</div>'
    '<span class="data-publicacao">17/03/2026</span></li>'
    '<li class="vaga"><h2><a class="link-detalhes-vaga">No link</a></h2></li>'
)
NETWORK_LIST = (
    '<ul><li><div class="base-card"><a class="base-card__full-link" href="https://net.example/jobs/view/7?ref=1"></a>'
    '<h3 class="base-search-card__title">BI Analyst</h3></div></li>'
    '<li><div class="base-card"><a class="base-card__full-link" href=""></a><h3>x</h3></div></li></ul>'
)
TECH_LIST = ('<div class="cell-list"><a href="/jobs/9"><h3>Dev</h3></a></div>'
             '<div class="cell-list"><a href="/jobs/10"><span>no title</span></a></div>')
SITE_DETAIL = ('<html><body><h1>Dev Jr</h1><span class="vaga-empresa">Gama</span><div class="vaga-salario">R$ 5.000'
               '</div><div class="vaga-descricao">' + "x" * 600 + '</div></body></html>')


def test_listing_cards_per_profile(spark):
    caps = _captures(spark, [
        ("https://portal.board.example/?term=x", "gupy", 200, "text/html", BOARD_LIST),
        ("https://site.example/vagas-de-dev", "vagas", 200, "text/html; charset=utf-8", SITE_LIST),
        ("https://net.example/jobs/search", "linkedin", 200, "text/html", NETWORK_LIST),
        ("https://tech.example/jobs?page=1", "programathor", 200, "text/html", TECH_LIST),
        ("https://tech.example/jobs?page=2", "programathor", 403, "text/html", TECH_LIST),
    ])
    cards = {(r["platform"], r["pos"]): r for r in P.ingest_listing_pages(caps).collect()}
    assert len(cards) == 5
    a = cards[("gupy", 0)]
    assert (a["url"], a["title"], a["company"], a["location"], a["work_model"], a["date_text"]) == (
        "https://acme.board.example/job/11", "Data Engineer", "Acme", "Recife - PE", "Remoto", "05/01/2026")
    assert (cards[("gupy", 1)]["url"], cards[("gupy", 1)]["company"]) == ("https://portal.board.example/job/12", "Beta")
    v = cards[("vagas", 0)]
    assert (v["url"], v["level"], v["date_text"]) == ("https://site.example/vagas/v1/x", "Júnior", "17/03/2026")
    n = cards[("linkedin", 0)]
    assert (n["url"], n["company"], n["work_model"]) == ("https://net.example/jobs/view/7", "N/A", "Remoto")
    assert (cards[("programathor", 0)]["url"], cards[("programathor", 0)]["company"]) == (
        "https://tech.example/jobs/9", "Confidencial")


def test_detail_pages_and_attach(spark):
    caps = _captures(spark, [
        ("https://site.example/vagas/v1/x", "vagas", 200, "text/html", SITE_DETAIL),
        ("https://site.example/vagas-de-dev", "vagas", 200, "text/html", SITE_LIST),
        ("https://acme.board.example/job/11", "gupy", 200, "text/html", "<h1>Data Engineer</h1>"),
    ])
    details = {r["url"]: r for r in P.ingest_detail_pages(caps).collect()}
    d = details["https://site.example/vagas/v1/x"]
    assert (d["title"], d["company"], d["salary_text"], len(d["description_preview"])) == ("Dev Jr", "Gama", "R$ 5.000", 500)
    assert details["https://acme.board.example/job/11"]["company"] == "Acme"
    joined = P.attach_listings(P.ingest_detail_pages(caps), P.ingest_listing_pages(caps)).collect()
    assert len(joined) == 1 and joined[0]["listing"]["title"] == "Dev Jr"


def test_ats_nested_layouts(spark):
    # Payloads made up for the test.
    deep = {"a": {"b": {"c": [{"d": {"e": {"title": "Too deep title", "location": "x"}}}]}}}
    edge = {"a": {"b": {"c": [{"d": {"title": "Deepest found", "location": "x"}}]}}}
    shallow = {"x": [{"title": "Shallow job", "locationsText": "SP", "externalPath": "/job/1"}, {"title": "abc",
                                                                                               "location": "y"}]}
    postings = {"jobPostings": [{"title": "Dev", "bulletFields": ["JR-1"], "externalPath": "/job/dev"}]}
    caps = _captures(spark, [
        ("https://a.example/wday/jobs", "workday", 200, "application/json", json.dumps(deep)),
        ("https://e.example/wday/jobs", "workday", 200, "application/json", json.dumps(edge)),
        ("https://b.example/wday/jobs", "workday", 200, "application/json", json.dumps(shallow)),
        ("https://c.example/wday/jobs", "workday", 200, "application/json", json.dumps(postings)),
        ("https://c.example/static/jobs.js", "workday", 200, "application/json", json.dumps(postings)),
    ])
    rows = {r["title"]: r for r in C.ingest_ats_payloads(caps).collect()}
    assert set(rows) == {"Shallow job", "Dev", "Deepest found"}
    assert (rows["Dev"]["source_id"], rows["Dev"]["job_url"]) == ("JR-1", "https://c.example/job/dev")
    assert rows["Shallow job"]["layout"] == "search"


# --------------------------------------------------------------------------- repair and validation

# Model responses below are made up for the test, some cut off or wrapped on purpose.
RESP_SCHEMA = "record_id string, attempt int, title_hint string, company_hint string, url string, platform string, response string"


def test_repair_shapes(spark):
    rows = [
        ("a", 1, None, None, None, None, '[{"titulo": "Dev"}]'),
        ("b", 1, "Hint", "Co", "https://u", "gupy",
         '```json\n{"vaga": [{"titulo_original": "", "empresa": "X", "localizacao": "Recife - PE", '
         '"salario_base": {"valor_maximo": 10}}], "confianca": 0.7}\n```'),
        ("c", 1, None, None, None, None, '{"vaga": {"titulo_original": "T", "empresa": "E"'),
    ]
    out = {r["record_id"]: r for r in X.repair_extractions(spark.createDataFrame(rows, RESP_SCHEMA)).collect()}
    a = out["a"]["vaga"]
    assert (a["titulo_original"], a["empresa"], a["senioridade"], a["titulo_normalizado"], out["a"]["confianca"]) == (
        "Dev", "Empresa Confidencial", "Não Informada", "Outro", 0.8)
    b = out["b"]
    assert (b["vaga"]["titulo_original"], b["vaga"]["empresa"], b["confianca"], b["vaga"]["url_origem"]) == (
        "Hint", "X", 0.7, "https://u")
    assert (b["vaga"]["localidade"]["cidade"], b["vaga"]["localidade"]["estado"]) == ("Recife", "PE")
    assert (b["vaga"]["salario"]["valor_maximo"], b["vaga"]["salario"]["moeda"]) == (10.0, "BRL")
    assert out["c"]["repaired"] is False and out["c"]["vaga"] is None


def test_retry_settles_first_valid_attempt(spark):
    ok = '{"vaga": {"titulo_original": "T", "empresa": "E"}, "confianca": 0.9}'
    bad_conf = '{"vaga": {"titulo_original": "T", "empresa": "E"}, "confianca": 1.5}'
    rows = [("a", 1, None, None, None, None, "{cut"), ("a", 2, None, None, None, None, ok),
            ("a", 3, None, None, None, None, ok), ("b", 1, None, None, None, None, bad_conf),
            ("b", 2, None, None, None, None, bad_conf)]
    out = {r["record_id"]: r for r in X.retry_extractions(spark.createDataFrame(rows, RESP_SCHEMA)).collect()}
    assert (out["a"]["status"], out["a"]["attempts"]) == ("valid", 2)
    assert (out["b"]["status"], out["b"]["attempts"], out["b"]["errors"]) == ("quarantined", 2, ["confidence"])


def test_extract_postings_resends_only_rejected(spark):
    # Documents made up for the test.
    docs = spark.createDataFrame(
        [("a", "texto", "Data Engineer", "Acme", "https://a", "gupy"), ("b", "texto", "Dev", None, None, "gupy")],
        "record_id string, text string, title_hint string, company_hint string, url_hint string, platform_hint string",
    )
    def factory():
        def model(batch: pd.DataFrame) -> pd.Series:
            # A made-up model: answers only for postings with a company hint.
            return batch.apply(lambda r: json.dumps({"titulo": r["title_hint"], "empresa": r["company_hint"]})
                               if r["company_hint"] else "not json", axis=1)
        return model

    out = X.extract_postings(docs, X.model_answers(factory), tempfile.mkdtemp(prefix="extract-test-"))
    got = {r["record_id"]: (r["status"], r["attempts"]) for r in out.collect()}
    assert got == {"a": ("valid", 1), "b": ("quarantined", 3)}


def test_validation_shuffles_verdicts_and_settles_differing_copies_alike(spark):
    """Copies that differ, a missing id and missing values (postings made up for the test) get one verdict each."""
    good, untitled = ("Dev", "Acme", ("BRL",), "long text"), (" ", "Acme", None, "long text")
    rows = [("a", 1, good, 0.9), ("a", 1, good, 0.9), ("b", 2, good, 0.9), ("b", 2, untitled, 0.9), ("c", 3, untitled, 0.9), ("c", 3, good, 0.9),
            (None, 4, good, 2.0), (None, 4, good, 2.0), ("d", None, None, None)]
    silver = spark.createDataFrame(rows, "record_id string, seq bigint, vaga struct<titulo_original:string,empresa:string,"
                                         "salario:struct<moeda:string>,descricao_resumida:string>, confianca double").coalesce(1)
    checked = X.validate_records(silver)
    assert "first(vaga" not in checked._jdf.queryExecution().executedPlan().toString()
    verdicts = {r["record_id"]: r["errors"] for r in checked.collect()}
    assert verdicts == {"a": [], "b": [], "c": ["title"], None: ["confidence"], "d": ["title", "company", "confidence"]}
    valid, rejected = X.split_valid(silver)
    assert valid.columns == silver.columns and rejected.columns == [*silver.columns, "errors"]
    assert sorted(r["record_id"] for r in valid.collect()) == ["a", "b"]
    kept = rejected.collect()
    assert {r["record_id"]: r["errors"] for r in kept} == {rid: errors for rid, errors in verdicts.items() if errors}
    assert len(kept) == 3 and {r["vaga"] and r["vaga"]["descricao_resumida"] for r in kept} == {"long text", None}


# --------------------------------------------------------------------------- writers


def test_write_bronze_is_idempotent(spark, odd):
    bronze = spark.read.parquet(os.path.join(odd, "bronze_postings.parquet"))
    path = tempfile.mkdtemp(prefix="bronze-test-") + "/bronze"
    first = sinks.write_bronze(bronze, path).count()
    second = sinks.write_bronze(bronze, path).count()
    distinct = bronze.select("record_id").distinct().count()
    assert first == second == distinct
    landed = spark.read.parquet(path)
    assert landed.count() == distinct and landed.filter(F.col("platform") != F.lower("platform")).count() == 0


def _postings(spark, rows):
    """Made-up postings: record id, platform and day of the fetch."""
    return spark.createDataFrame(
        [(rid, platform, "q", day and dt.datetime(2026, 3, day), i, f"text {i}") for i, (rid, platform, day) in enumerate(rows)],
        "record_id string, platform string, query string, fetched_at timestamp_ntz, seq bigint, raw string")


def test_bronze_rows_are_shuffled_and_sorted_once(spark):
    rows = sinks.rows_to_land(_postings(spark, [("a", "Gupy", 1), ("a", "Gupy", 1), ("b", "gupy", 2)]))
    plan = rows.sortWithinPartitions(*sinks.BRONZE_PARTITIONS)._jdf.queryExecution().executedPlan().toString()
    whole_rows = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "__writer" in line]
    assert len(whole_rows) == 1 and "hashpartitioning(record_id" not in plan
    assert sum("Sort [" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("named", [100, 1])
def test_write_bronze_lands_scattered_and_missing_ids_once(spark, monkeypatch, named):
    """Copies on several platforms or days, many copies, and rows without id, platform or time."""
    monkeypatch.setattr(sinks, "COPIES_PER_WRITER", 3)
    monkeypatch.setattr(sinks, "BROADCAST_MAX_ROWS", named)
    rows = [("a", "Gupy", 1), ("a", "gupy", 1), ("b", "gupy", 1), ("b", "lever", 1), ("c", "gupy", 1), ("c", "gupy", 2),
            *[("d", "gupy", 3)] * 5, (None, "gupy", 1), (None, "lever", 2), ("e", None, 1), ("e", "", 1), ("f", "gupy", None), ("g", "", 4)]
    path = tempfile.mkdtemp(prefix="bronze-test-") + "/bronze"
    returned = sinks.write_bronze(_postings(spark, rows), path)
    landed = {r["record_id"]: r for r in spark.read.parquet(path).collect()}
    assert spark.read.parquet(path).count() == returned.count() == len(landed) == 8
    assert landed["a"]["platform"] == "gupy" and landed["e"]["platform"] is None and landed["g"]["platform"] is None
    assert landed["f"]["ingest_date"] is None and landed["d"]["ingest_date"] == dt.date(2026, 3, 3)


def test_write_silver_keeps_highest_seq_and_dry_run(spark, odd):
    silver = spark.read.parquet(os.path.join(odd, "silver_postings.parquet"))
    changed = silver.limit(1).withColumn("seq", F.col("seq") + 1000).withColumn("confianca", F.lit(0.123))
    path = tempfile.mkdtemp(prefix="silver-test-") + "/silver"
    dry = sinks.write_silver(silver.unionByName(changed), path, dry_run=True)
    assert not os.path.exists(path)
    rows = {r["record_id"]: r for r in dry.collect()}
    rid = changed.first()["record_id"]
    assert rows[rid]["confianca"] == 0.123 and len(rows) == silver.select("record_id").distinct().count()
    assert sinks.write_silver(silver, path, version="2").count() == len(rows)


def test_write_snapshot_empty_writes_nothing(spark, odd):
    silver = spark.read.parquet(os.path.join(odd, "silver_postings.parquet"))
    folder = tempfile.mkdtemp(prefix="snap-test-")
    assert sinks.write_snapshot(silver.limit(0), folder, "prod", T0).count() == 0
    assert os.listdir(folder) == []
    rows = sinks.write_snapshot(silver, folder, "prod", T0).collect()
    assert {r["days_filter"] for r in rows} == {1} and {r["total_jobs"] for r in rows} == {len(rows)}
    assert len(os.listdir(folder)) == 1


def test_write_snapshot_moves_only_what_it_saves(spark, tmp_path):
    """Saved rows come back unchanged, odd texts and repeated or missing ids included (postings made up for the test)."""
    texts = {"a": ("Dev \"Sr\"\nSão Paulo \\ 🚀\r\t\0", ""), "b": (None, " Acme "), None: ("Dev", None)}
    rows = [(rid, (title, company, "long text")) for rid, (title, company) in texts.items()] * 2 + [("c", None)]
    shortlist = spark.createDataFrame(rows, "record_id string, vaga struct<titulo_original:string,empresa:string,descricao_resumida:string>")
    as_of = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)
    plan = sinks.snapshot_rows(shortlist, "test", as_of)._jdf.queryExecution().executedPlan().toString()
    assert "first(vaga" not in plan
    saved = sinks.write_snapshot(shortlist, str(tmp_path), "test", as_of)
    assert "Exchange" not in saved._jdf.queryExecution().executedPlan().toString()
    assert {r["record_id"]: tuple(r)[1:] for r in saved.collect()} == {
        rid: (*text, as_of, "test", 7, 4) for rid, text in (texts | {"c": (None, None)}).items()}
    assert saved.count() == 4


def test_land_bronze_raw_is_one_object_with_metadata(spark, odd):
    caps = spark.read.parquet(os.path.join(odd, "captures.parquet"))
    landed = land_bronze(caps)
    parsed = landed.select("record_id", F.try_parse_json("raw").alias("v"), "platform", "seq")
    assert parsed.filter(F.col("v").isNull()).count() == 0
    assert parsed.filter(F.try_variant_get("v", "$._metadata.platform", "string") != F.col("platform")).count() == 0
    ok = C.usable(caps)
    expected = (C.ingest_search_pages(ok).count() + C.ingest_feed(ok).count() + C.ingest_ats_payloads(ok).count()
                + P.ingest_listing_pages(ok).count() + P.ingest_detail_pages(ok).count())
    assert landed.count() == expected
    assert landed.filter(F.col("record_id").isNull() | F.col("seq").isNull()).count() == 0


def test_stored_answers_settle_like_retries(spark, odd):
    responses = spark.read.parquet(os.path.join(odd, "model_responses.parquet"))
    docs = responses.select("record_id").distinct().select(
        "record_id", F.lit("").alias("text"), F.lit(None).cast("string").alias("title_hint"),
        F.lit(None).cast("string").alias("company_hint"), F.lit(None).cast("string").alias("url_hint"),
        F.lit(None).cast("string").alias("platform_hint"),
    )
    extracted = X.extract_postings(docs, X.stored_answers(responses), tempfile.mkdtemp(prefix="extract-test-"))
    got = {r["record_id"]: (r["status"], r["attempts"] if r["status"] == "valid" else None) for r in extracted.collect()}
    want = {r["record_id"]: (r["status"], r["attempts"] if r["status"] == "valid" else None)
            for r in X.retry_extractions(responses).collect()}
    assert got == want


def test_backfill_version_and_dry_run(spark, odd):
    from talentlake.plans.backfill import write_backfill

    silver = spark.read.parquet(os.path.join(odd, "silver_postings.parquet"))
    catalog = spark.read.parquet(os.path.join(odd, "company_catalog.parquet"))
    path = tempfile.mkdtemp(prefix="backfill-test-") + "/silver"
    dry = write_backfill(silver, catalog, path, "2", T0, dry_run=True)
    assert not os.path.exists(path) and dry.count() == silver.select("record_id").distinct().count()
    written = write_backfill(silver, catalog, path, "2", T0)
    assert os.path.isdir(os.path.join(path, "version=2")) and written.count() == dry.count()


def test_write_bronze_splits_large_partitions(spark, odd):
    import glob

    bronze = spark.read.parquet(os.path.join(odd, "bronze_postings.parquet"))
    path = tempfile.mkdtemp(prefix="bronze-test-") + "/bronze"
    # Tiny writer groups would be merged back by adaptive coalescing; keep them apart for the check.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_bronze(bronze, path, rows_per_writer=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    landed = spark.read.parquet(path)
    assert landed.count() == landed.select("record_id").distinct().count() == bronze.select("record_id").distinct().count()
    biggest = landed.groupBy("platform", "ingest_date").count().orderBy(F.col("count").desc()).first()
    folder = os.path.join(path, f"platform={biggest['platform']}", f"ingest_date={biggest['ingest_date']}")
    assert biggest["count"] > 2 and len(glob.glob(os.path.join(folder, "*.parquet"))) > 1


def test_cards_are_handed_on_after_a_few_pages():
    """A task holds the cards of some pages, not of all pages in its batch (the page is made up for the test)."""
    import pandas as pd

    from talentlake.sources import pages

    body = '<div class="cell-list"><a href="/jobs/1"><h3>Dev</h3></a></div>'
    count = 1000
    batch = pd.DataFrame({"seq": range(count), "platform": "programathor", "query": "q", "url": "https://example.com/jobs", "body": body})
    frames = list(pages._cards_of(iter([batch])))
    assert [seq for frame in frames for seq in frame["capture_seq"]] == list(range(count))
    assert max(len(frame) for frame in frames) < count
