"""Keeping the layers in step: what was lost between them, and postings that are tried again.

``audit_layers`` counts, for each platform and day of collection, how many landed postings came through to
silver and to the star. ``recover_failed_postings`` goes back to those that never reached silver, and
``trace_captures`` follows each posting from its capture to its alert. ``repair_star`` removes what was loaded
twice and merges places that have several members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions.rules import CURRENCIES
from talentlake.functions.text import is_blank, strip
from talentlake.operators.cleaning import prepare_documents
from talentlake.operators.extraction import NO_COMPANY, NO_TITLE, conform_responses, extraction_attempts
from talentlake.operators.gates import GateRules, gate_scored, rules_from_terms
from talentlake.operators.postings import alert_key
from talentlake.operators.warehouse import DIMENSION_BROADCAST_ROWS, STAR_TABLES, load_silver
from talentlake.plans.medallion import answers_for, first_landed, land_bronze, staged
from talentlake.plans.runlog import RunLog
from talentlake.session import broadcast_if_small, run_folder, table
from talentlake.sources.lake import write_quarantine
from talentlake.sources.sinks import write_silver

NO_ANSWER, NOT_JSON, REJECTED, RECOVERED = "no_answer", "not_json", "rejected", "recovered"
#: The key that each dimension gives to the facts.
DIMENSION_KEYS = {"dim_empresa": "empresa_sk", "dim_localidade": "localidade_sk", "dim_tempo": "tempo_sk"}


# --------------------------------------------------------------------------- audit


def record_layers(bronze: DataFrame, silver: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """One row per record id of any layer: ``platform`` and ``day`` if it landed, whether it is ``refined``, its facts and broken ones."""
    landed = bronze.groupBy("record_id").agg(F.min(F.struct(F.lower("platform").alias("platform"), F.to_date("fetched_at").alias("day"))).alias("__at"))
    landed = landed.select("record_id", "__at.platform", "__at.day", F.lit(1).alias("landed"))
    refined = silver.select("record_id", F.lit(1).alias("refined")).distinct()
    facts = star["fact_vagas"].select("record_id", *DIMENSION_KEYS.values())
    broken = F.lit(False)
    for dimension, key in DIMENSION_KEYS.items():
        # Only keys without a member are joined back; there are few, and none in a sound star.
        lost = facts.select(key).distinct().join(star[dimension].select(key), key, "left_anti").withColumn(f"__{key}", F.lit(True))
        facts = facts.join(lost, key, "left")
        broken = broken | F.col(f"__{key}").isNotNull()
    loaded = facts.groupBy("record_id").agg(F.count("*").alias("facts"), F.count_if(broken).alias("broken"))
    return landed.join(refined, "record_id", "full").join(loaded, "record_id", "full").fillna(0, ["landed", "refined", "facts", "broken"])


def audit_layers(bronze: DataFrame, silver: DataFrame, star: dict[str, DataFrame], missing: str | None = None) -> DataFrame:
    """Per platform and day: postings landed, refined and loaded, facts loaded again, and facts without a dimension member.

    Records that silver or the star has but bronze doesn't are counted in one more row without platform and
    day. With ``missing``, the ids that a layer lacks are written there, with the ``layer``.
    """
    records = record_layers(bronze, silver, star)
    if missing is not None:
        absent = F.array_compact(F.array(*(F.when(F.col(c) == 0, F.lit(layer)) for c, layer in (("landed", "bronze"), ("refined", "silver"), ("facts", "gold")))))
        records.select("record_id", F.explode(absent).alias("layer")).write.mode("errorifexists").parquet(missing)
    return records.groupBy("platform", "day").agg(
        F.sum("landed").alias("landed"), F.sum("refined").alias("refined"), F.count_if(F.col("facts") > 0).alias("loaded"),
        F.sum(F.greatest(F.col("facts") - 1, F.lit(0))).alias("repeated_facts"), F.sum("broken").alias("broken_facts"))


AUDIT_LAYERS_SQL = """
WITH b AS (SELECT DISTINCT record_id, lower(platform) AS platform, CAST(fetched_at AS DATE) AS day FROM bronze_postings),
s AS (SELECT DISTINCT record_id FROM silver_postings),
f AS (SELECT record_id, count(*) AS n, count(*) FILTER (WHERE empresa_sk NOT IN (SELECT empresa_sk FROM dim_empresa)
        OR localidade_sk NOT IN (SELECT localidade_sk FROM dim_localidade) OR tempo_sk NOT IN (SELECT tempo_sk FROM dim_tempo)) AS broken
      FROM fact_vagas GROUP BY record_id),
every AS (SELECT record_id FROM b UNION SELECT record_id FROM s UNION SELECT record_id FROM f)
SELECT b.platform, b.day, count(b.record_id) AS landed, count(s.record_id) AS refined, count(f.record_id) AS loaded,
       CAST(coalesce(sum(f.n - 1), 0) AS BIGINT) AS repeated_facts, CAST(coalesce(sum(f.broken), 0) AS BIGINT) AS broken_facts
FROM every LEFT JOIN b USING (record_id) LEFT JOIN s USING (record_id) LEFT JOIN f USING (record_id)
GROUP BY b.platform, b.day
"""


# --------------------------------------------------------------------------- recovery


def _filled(value: Column, *others: Column | str) -> Column:
    """The first value that isn't blank."""
    found = F.when(~is_blank(value), value)
    return F.coalesce(found, *(F.when(~is_blank(o), o) if isinstance(o, Column) else F.lit(o) for o in others))


def read_last_answers(postings: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each posting's last answer, conformed to silver, and its ``outcome``.

    ``postings`` has ``record_id`` and the hints. An answer is rejected only if it holds no posting, its
    confidence isn't between 0 and 1, or its salary is in an unknown currency.
    """
    attempts = extraction_attempts(responses).select("record_id", "attempts", "last_is_json")
    last = responses.groupBy("record_id").agg(F.max_by("response", "attempt").alias("response"), F.max("responded_at").alias("responded_at"))
    tried = postings.join(attempts, "record_id", "left").join(last, "record_id", "left")
    read = conform_responses(tried, url="url_hint", platform="platform_hint")
    currency = F.col("__vaga")["salario"]["moeda"]
    sound = F.col("__ok") & F.col("__confianca").between(0, 1) & (currency.isNull() | currency.isin(CURRENCIES))
    return read.withColumn("outcome", (
        F.when(F.col("attempts").isNull(), F.lit(NO_ANSWER)).when(~F.col("last_is_json"), F.lit(NOT_JSON))
        .when(F.coalesce(sound, F.lit(False)), F.lit(RECOVERED)).otherwise(F.lit(REJECTED))))


def retry_failed(bronze: DataFrame, silver: DataFrame, responses: DataFrame) -> DataFrame:
    """Read the last answer of every landed posting that silver lacks once more.

    Returns a row for each of them: ``record_id``, ``seq``, ``attempts``, ``outcome``, and the silver record
    where the outcome is ``recovered``. What an accepted answer leaves out takes the hints of the landed
    posting, or a default.
    """
    landed = bronze.groupBy("record_id").agg(F.min("seq").alias("seq"))
    failed = landed.join(silver.select("record_id").distinct(), "record_id", "left_anti")
    hints = prepare_documents(bronze).select("record_id", "title_hint", "company_hint", "url_hint", "platform_hint")
    read = read_last_answers(failed.join(hints, "record_id", "left"), responses)
    vaga, confidence = F.col("__vaga"), F.col("__confianca")
    filled = vaga.withField("titulo_original", _filled(vaga["titulo_original"], F.col("title_hint"), NO_TITLE))
    filled = filled.withField("empresa", _filled(vaga["empresa"], F.col("company_hint"), NO_COMPANY))
    filled = filled.withField("data_coleta", F.coalesce(vaga["data_coleta"], F.to_date("responded_at")))
    return read.select(
        "record_id", "seq", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "outcome", filled.alias("vaga"),
        confidence.alias("confianca"), F.coalesce("__incertos", F.array().cast("array<string>")).alias("campos_incertos"))


def recover_failed_postings(spark: SparkSession, bronze: DataFrame, silver: DataFrame, responses: DataFrame, star: dict[str, DataFrame],
                            out: str, as_of: dt.date | None = None) -> DataFrame:
    """Append recovered postings to ``out/silver``, load them into the next version of the star, and set the rest aside.

    Returns ``record_id``, ``seq``, ``attempts`` and ``outcome``. Once the recovered records are part of silver,
    another run returns only the others.
    """
    retried = retry_failed(bronze, silver, responses)
    retried.write.mode("errorifexists").parquet(f"{out}/retried")
    retried = spark.read.parquet(f"{out}/retried")
    recovered = retried.where(F.col("outcome") == RECOVERED).drop("attempts", "outcome")
    write_quarantine(retried.where(F.col("outcome") != RECOVERED).select("record_id", "seq", "attempts", "outcome"), f"{out}/quarantine", F.col("outcome"))
    load_silver(spark, write_silver(recovered, f"{out}/silver"), star, f"{out}/gold", as_of)
    return retried.select("record_id", "seq", "attempts", "outcome")


# --------------------------------------------------------------------------- traces

FILTERED, SENT, REPEAT, ALERTED = "filtered", "sent", "repeat", "alerted"


def trace_captures(captures: DataFrame, answers: DataFrame, ledger: DataFrame, rules: GateRules, folder: str) -> DataFrame:
    """Follow every captured posting through the layers to its alert; one row each with the ``stage`` it came to.

    Without a usable answer a posting stops before silver (``no_answer``, ``not_json``, ``rejected``), and is
    also written to ``folder/failed`` for a retry. Of the others, the gate holds some back (``filtered``, with its
    ``reason``), some were alerted before (``sent``), and of several with one alert key the first in order of
    capture and position is ``alerted``, the rest a ``repeat``.
    """
    landed = first_landed(staged(land_bronze(captures, keep_place=True), f"{folder}/landed"))
    c = F.col
    hinted = landed.select("record_id", "capture_seq", "pos", c("title").alias("title_hint"), c("company").alias("company_hint"),
                           c("url").alias("url_hint"), c("platform").alias("platform_hint"))
    read = read_last_answers(hinted, answers_for(landed, answers))
    # The key is built from what the model said; a title that it left out is the landed one.
    said = lambda name: F.when(~F.array_contains("__incertos", name), c("__vaga")[name])
    title = F.when(~is_blank(said("titulo_original")), said("titulo_original")).otherwise(c("title_hint"))
    named = read.select("record_id", "capture_seq", "pos", "outcome", title.alias("title"), c("__vaga.descricao_resumida").alias("description"),
                        alert_key(c("platform_hint"), said("empresa"), title).alias("alert_key"))
    gated = staged(gate_scored(named, r=rules).drop("title", "description", "score", "flags", "details"), f"{folder}/gated")
    reached = c("outcome") == RECOVERED
    gated.where(~reached).select("record_id", "capture_seq", "pos", "outcome").write.mode("errorifexists").parquet(f"{folder}/failed")
    known = ledger.select("alert_key").distinct().withColumn("sent", F.lit(True))
    due = gated.where(reached & c("is_valid")).join(broadcast_if_small(known), "alert_key", "left")
    first = due.where("sent is null").groupBy("alert_key").agg(F.min(F.struct("capture_seq", "pos", "record_id")).alias("first"))
    # Joined by record, not by key: one key may belong to a large share of the postings.
    alerted = first.select("first.record_id", F.lit(True).alias("alerted"))
    ends = due.select("record_id", "sent").join(alerted, "record_id", "left")
    stage = (
        F.when(~reached, c("outcome")).when(~c("is_valid"), F.lit(FILTERED)).when(c("sent"), F.lit(SENT))
        .when(c("alerted"), F.lit(ALERTED)).otherwise(F.lit(REPEAT)))
    return gated.join(ends, "record_id", "left").select(
        "record_id", "capture_seq", "pos", stage.alias("stage"), F.when(reached, c("rejection_reason")).alias("reason"))


# --------------------------------------------------------------------------- repair


def merged_places(places: DataFrame) -> DataFrame:
    """Each location member with ``kept_sk``, the smallest key of the members that name the same place.

    Case, outer white space and the spelling of Brazil don't tell places apart, accents do; blank is null.
    """
    fold = lambda name: F.when(~is_blank(F.col(name)), F.lower(strip(F.col(name))))
    country = F.when(fold("pais") == "brazil", F.lit("brasil")).otherwise(fold("pais"))
    same = Window.partitionBy(fold("cidade"), fold("estado"), country)
    return places.dropDuplicates(["localidade_sk"]).withColumn("kept_sk", F.min("localidade_sk").over(same))


def repair_star(spark: SparkSession, facts: DataFrame, places: DataFrame, out: str, run_id: str = "repair") -> DataFrame:
    """Keep the first fact of each record and one location member for each place; returns the repaired facts.

    The repaired tables and the lists of what was removed, with what replaces it, go to a new folder that the
    manifest in ``out`` names once all are written. The given tables aren't touched, so a repair that stops
    leaves the old star in use. ``localidade_antes`` is a fact's location key before the repair.
    """

    def write(path: str) -> DataFrame:
        members = staged(merged_places(places), f"{path}/members")
        members.where("localidade_sk = kept_sk").drop("kept_sk").write.parquet(f"{path}/dim_localidade")
        moved = members.where("localidade_sk <> kept_sk").select("localidade_sk", "kept_sk")
        moved.write.parquet(f"{path}/removed_members")
        columns = [name for name in facts.columns if name not in ("vaga_sk", "localidade_antes")]
        first = facts.groupBy("record_id").agg(F.min(F.struct("vaga_sk", *columns)).alias("first")).select("first.*")
        keyed = first.join(broadcast_if_small(moved, DIMENSION_BROADCAST_ROWS), "localidade_sk", "left")
        repaired = staged(keyed.withColumn("localidade_antes", F.col("localidade_sk")).withColumn(
            "localidade_sk", F.coalesce("kept_sk", "localidade_sk")).select("vaga_sk", *columns, "localidade_antes"), f"{path}/fact_vagas")
        kept = repaired.select("record_id", F.col("vaga_sk").alias("kept_sk"))
        facts.select("record_id", "vaga_sk").join(kept, "record_id").where("vaga_sk <> kept_sk").write.parquet(f"{path}/removed_facts")
        return repaired

    done = RunLog(spark, out).run(run_id, "repair", write)
    return spark.read.parquet(f"{done['path']}/fact_vagas")


REPAIR_STAR_SQL = r"""
WITH p AS (SELECT localidade_sk, min(localidade_sk) OVER (PARTITION BY
             coalesce(lower(trim(cidade, E' \t\n\r' || chr(160))), ''), coalesce(lower(trim(estado, E' \t\n\r' || chr(160))), ''),
             replace(coalesce(lower(trim(pais, E' \t\n\r' || chr(160))), ''), 'brazil', 'brasil')) AS kept FROM dim_localidade),
f AS (SELECT record_id, min(vaga_sk) AS vaga_sk FROM fact_vagas GROUP BY record_id)
SELECT vaga_sk, f.record_id, coalesce(kept, v.localidade_sk) AS localidade_sk, v.localidade_sk AS localidade_antes
FROM f JOIN fact_vagas v USING (vaga_sk) LEFT JOIN p ON p.localidade_sk = v.localidade_sk
"""


# --------------------------------------------------------------------------- jobs over a lake folder


def audit_layers_job(spark: SparkSession, root: str) -> DataFrame:
    star = {name: table(spark, root, name) for name in STAR_TABLES}
    return audit_layers(table(spark, root, "bronze_postings"), table(spark, root, "silver_postings"), star, f"{run_folder(spark, 'audit')}/missing")


def recover_failed_postings_job(spark: SparkSession, root: str) -> DataFrame:
    star = {name: table(spark, root, name) for name in STAR_TABLES}
    tables = (table(spark, root, name) for name in ("bronze_postings", "silver_postings", "model_responses"))
    return recover_failed_postings(spark, *tables, star, run_folder(spark, "recovery"))


def trace_captures_job(spark: SparkSession, root: str) -> DataFrame:
    tables = (table(spark, root, name) for name in ("captures", "capture_responses", "sent_ledger"))
    return trace_captures(*tables, rules_from_terms(table(spark, root, "match_terms")), run_folder(spark, "trace"))


def repair_star_job(spark: SparkSession, root: str) -> DataFrame:
    repaired = repair_star(spark, table(spark, root, "fact_vagas"), table(spark, root, "dim_localidade"), run_folder(spark, "repair"))
    return repaired.select("vaga_sk", "record_id", "localidade_sk", "localidade_antes")
