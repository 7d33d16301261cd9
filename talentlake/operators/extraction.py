"""Model output to silver: repair loosely shaped responses, validate, retry, quarantine.

The extraction model answers with JSON text that is often not quite the silver
layout: wrapped in a list or a code fence, keys renamed, location as a string,
values missing. ``repair_extractions`` conforms it with VARIANT expressions, and
``validate_records`` lists the rule each record breaks. Only rejected records go
back to the model, so each round works on a shrinking set of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.rules import CURRENCIES, OTHER_ROLE, UNKNOWN_SENIORITY
from talentlake.functions.text import computed_once, is_blank, nonempty, strip
from talentlake.operators.normalize import with_parsed_location
from talentlake.session import run_folder, shuffled, table
from talentlake.sources.captures import is_json_array, is_json_object, parse_json, vstr
from talentlake.sources.lake import write_quarantine

MAX_ATTEMPTS = 3
# Confidence given to a bare posting that came without its wrapper.
BARE_CONFIDENCE = 0.8
NO_TITLE = "Título não informado"
NO_COMPANY = "Empresa Confidencial"
DEFAULT_WORK_MODEL = "Presencial"
DEFAULT_CURRENCY = "BRL"
DEFAULT_COUNTRY = "Brasil"

SALARY_TYPE = "struct<valor_minimo:double,valor_maximo:double,moeda:string,inclui_bonus:boolean>"
LOCATION_TYPE = "struct<cidade:string,estado:string,pais:string>"


# --------------------------------------------------------------------------- response text


def unfence(text: Column) -> Column:
    """Response text without a leading ```json / ``` line and a trailing ``` fence, trimmed."""
    t = strip(text)
    opened = F.regexp_replace(t, r"^```(?:json)?", "")
    return F.when(t.contains("```"), strip(F.regexp_replace(opened, r"```$", ""))).otherwise(t)


def is_json_container(text: Column) -> Column:
    """True when the text is one complete JSON object or array."""
    v = parse_json(text)
    return is_json_object(v) | is_json_array(v)


def extraction_attempts(responses: DataFrame) -> DataFrame:
    """Per record: attempts made, the last attempt, whether it is JSON, and the models used."""
    last = F.max_by(F.struct("attempt", "response"), "attempt")
    return (
        responses.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max("attempt").alias("last_attempt"),
            last.alias("__last"),
            F.sort_array(F.collect_set("model")).alias("models"),
        )
        .select(
            "record_id",
            "attempts",
            "last_attempt",
            F.coalesce(is_json_container(unfence(F.col("__last.response"))), F.lit(False)).alias("last_is_json"),
            "models",
        )
    )


EXTRACTION_ATTEMPTS_SQL = r"""
WITH l AS (SELECT record_id, count(*) AS attempts, max(attempt) AS last_attempt,
                  arg_max(response, attempt) AS r, list_sort(list(DISTINCT model)) AS models
           FROM model_responses GROUP BY record_id),
u AS (SELECT *, trim(regexp_replace(regexp_replace(trim(r, E' \t\n\r'), '^```(json)?', ''), '```$', ''), E' \t\n\r') AS t FROM l)
SELECT record_id, attempts, last_attempt,
  coalesce(json_type(CASE WHEN json_valid(t) THEN t END) IN ('OBJECT', 'ARRAY'), false) AS last_is_json, models
FROM u
"""


# --------------------------------------------------------------------------- repair


def _first_if_list(v: Column) -> Column:
    return F.when(is_json_array(v), F.try_variant_get(v, "$[0]", "variant")).otherwise(v)


def _renamed(v: Column, target: str, source: str) -> Column:
    """Field ``target``, or ``source`` when ``target`` is absent."""
    return F.coalesce(F.try_variant_get(v, f"$.{target}", "variant"), F.try_variant_get(v, f"$.{source}", "variant"))


def written_amount(text: Column) -> Column:
    """A sum of money as models write it: ``8000``, ``R$ 8.000,00``, ``8 mil``, ``8k``; null if there is no number."""
    plain = computed_once(F.regexp_extract(text, r"\d[\d.,]*", 0), lambda digits: (
        F.when(digits.rlike(r",\d{1,2}$"), F.replace(F.replace(digits, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
        .when(digits.rlike(r"^\d{1,3}([.,]\d{3})+$"), F.regexp_replace(digits, "[.,]", ""))
        .otherwise(digits)
    ))
    thousands = F.when(text.rlike(r"(?i)\d\s*(mil|k)\b"), F.lit(1000.0)).otherwise(F.lit(1.0))
    exponent = F.when(text.rlike(r"^\d+(\.\d+)?[eE]\d+$"), text.try_cast("double"))
    return F.coalesce(exponent, plain.try_cast("double") * thousands)


def _salary(node: Column) -> Column:
    """A salary as an object or as one amount, its values converted from text where they have to be."""
    amount = lambda path: computed_once(vstr(node, path), written_amount)
    minimum, maximum = amount("$.valor_minimo"), amount("$.valor_maximo")
    single = F.when(~is_json_object(node), amount("$"))
    return F.when(is_json_object(node) | single.isNotNull(), F.struct(
        F.coalesce(minimum, single).alias("valor_minimo"), F.coalesce(maximum, single).alias("valor_maximo"),
        vstr(node, "$.moeda").alias("moeda"), F.try_variant_get(node, "$.inclui_bonus", "boolean").alias("inclui_bonus")))


def conform_responses(df: DataFrame, response: str = "response", title_hint: str = "title_hint",
                      company_hint: str = "company_hint", url: str = "url", platform: str = "platform") -> DataFrame:
    """Add ``__ok``, ``__vaga``, ``__confianca`` and ``__incertos``: each response conformed to silver.

    A list becomes its first element, at the top and under ``vaga``; a bare posting is
    wrapped with confidence 0.8. ``titulo``, ``modelo_de_trabalho``,
    ``salario_base`` and ``localizacao`` stand in for their silver names when those
    are absent; a location given as text is parsed. Empty title and company take the
    hints; missing labels take their defaults; the caller's URL and platform win. A salary written as
    text is converted and marked uncertain, and skills in one text are split.

    The work is staged in separate projections: the parsed payload is a column that
    later steps read, so each response is parsed once rather than once per field.
    """
    c = F.col
    staged = (
        df.withColumn("__j", parse_json(unfence(c(response))))
        .withColumn("__top", _first_if_list(c("__j")))
        .withColumn("__inner", F.try_variant_get(c("__top"), "$.vaga", "variant"))
        .withColumn("__p", _first_if_list(F.coalesce(c("__inner"), c("__top"))))
    )
    post = c("__p")

    def s(key: str) -> Column:
        return vstr(post, f"$.{key}")

    fields = staged.select(
        "*",
        F.when(c("__inner").isNotNull(), F.try_variant_get(c("__top"), "$.confianca", "double")).otherwise(
            F.lit(BARE_CONFIDENCE)).alias("__confianca"),
        is_json_object(post).alias("__ok"),
        nonempty(F.try_variant_get(_renamed(post, "titulo_original", "titulo"), "$", "string")).alias("__title"),
        nonempty(s("empresa")).alias("__company"),
        _renamed(post, "localidade", "localizacao").alias("__loc"),
        computed_once(_renamed(post, "salario", "salario_base"), _salary).alias("__pay"),
        F.try_variant_get(_renamed(post, "salario", "salario_base"), "$", SALARY_TYPE).alias("__pay_as_sent"),
        F.coalesce(
            F.try_variant_get(post, "$.skills", "array<string>"),
            F.when(F.schema_of_variant(F.try_variant_get(post, "$.skills", "variant")) == "STRING", F.split(s("skills"), r"\s*[,;]\s*")),
        ).alias("__skills"),
    )
    loc_text = F.when(F.schema_of_variant(c("__loc")) == "STRING", F.try_variant_get(c("__loc"), "$", "string"))
    located = with_parsed_location(
        fields.withColumn("__loc_text", loc_text).withColumn("__loc_obj", F.try_variant_get(c("__loc"), "$", LOCATION_TYPE)),
        c("__loc_text"),
        "__parsed",
    )
    pay, obj, parsed = c("__pay"), c("__loc_obj"), c("__parsed")
    localidade = F.when(c("__loc_text").isNotNull(), F.struct(
        parsed["cidade"].alias("cidade"), parsed["estado"].alias("estado"), parsed["pais"].alias("pais")
    )).when(obj.isNotNull(), F.struct(
        obj["cidade"].alias("cidade"), obj["estado"].alias("estado"),
        F.coalesce(obj["pais"], F.lit(DEFAULT_COUNTRY)).alias("pais"),
    ))
    salario = F.when(pay.isNotNull(), F.struct(
        pay["valor_minimo"].alias("valor_minimo"),
        pay["valor_maximo"].alias("valor_maximo"),
        F.coalesce(pay["moeda"], F.lit(DEFAULT_CURRENCY)).alias("moeda"),
        F.coalesce(pay["inclui_bonus"], F.lit(False)).alias("inclui_bonus"),
    ))
    empty = F.array().cast("array<string>")
    vaga = F.struct(
        F.coalesce(c("__title"), nonempty(c(title_hint)), F.lit(NO_TITLE)).alias("titulo_original"),
        F.coalesce(s("titulo_normalizado"), F.lit(OTHER_ROLE)).alias("titulo_normalizado"),
        F.coalesce(s("senioridade"), F.lit(UNKNOWN_SENIORITY)).alias("senioridade"),
        F.coalesce(c("__company"), nonempty(c(company_hint)), F.lit(NO_COMPANY)).alias("empresa"),
        s("setor_empresa").alias("setor_empresa"),
        localidade.alias("localidade"),
        F.coalesce(F.try_variant_get(_renamed(post, "modelo_trabalho", "modelo_de_trabalho"), "$", "string"),
                   F.lit(DEFAULT_WORK_MODEL)).alias("modelo_trabalho"),
        salario.alias("salario"),
        c("__skills").alias("skills"),
        F.try_variant_get(post, "$.anos_experiencia_min", "int").alias("anos_experiencia_min"),
        s("descricao_resumida").alias("descricao_resumida"),
        F.coalesce(F.try_variant_get(post, "$.beneficios", "array<string>"), empty).alias("beneficios"),
        F.coalesce(nonempty(c(url)), s("url_origem")).alias("url_origem"),
        F.coalesce(nonempty(c(platform)), s("plataforma")).alias("plataforma"),
        F.try_variant_get(post, "$.data_coleta", "date").alias("data_coleta"),
    )
    as_sent = lambda name: pay[name].eqNullSafe(c("__pay_as_sent")[name])
    # Fields the model left out or sent in a shape that had to be replaced.
    uncertain = F.array_compact(F.array(
        F.when(c("__title").isNull(), F.lit("titulo_original")),
        F.when(c("__company").isNull(), F.lit("empresa")),
        F.when(c("__loc_text").isNotNull(), F.lit("localidade")),
        F.when(c("__skills").isNull(), F.lit("skills")),
        F.when(c("__pay").isNotNull() & ~(as_sent("valor_minimo") & as_sent("valor_maximo")), F.lit("salario")),
    ))
    out = located.withColumn("__vaga", vaga).withColumn("__incertos", uncertain)
    return out.drop("__j", "__top", "__inner", "__p", "__title", "__company", "__loc", "__pay", "__pay_as_sent", "__skills",
                    "__loc_text", "__loc_obj", "__parsed")


def repair_extractions(responses: DataFrame) -> DataFrame:
    """Every model response conformed to the silver layout, with ``repaired`` false when unusable."""
    ok = F.col("__ok")
    keep = [c for c in ("record_id", "attempt", "model") if c in responses.columns]
    return conform_responses(responses).select(
        *keep,
        ok.alias("repaired"),
        F.when(ok, F.col("__vaga")).alias("vaga"),
        F.when(ok, F.col("__confianca")).alias("confianca"),
        F.when(ok, F.col("__incertos")).alias("campos_incertos"),
    )


# --------------------------------------------------------------------------- validation


def record_errors(vaga: Column, confianca: Column) -> Column:
    """Codes of the rules a record breaks, in order: title, company, currency, confidence."""
    pay = vaga["salario"]
    return F.array_compact(F.array(
        F.when(is_blank(vaga["titulo_original"]), F.lit("title")),
        F.when(is_blank(vaga["empresa"]), F.lit("company")),
        F.when(pay.isNotNull() & ~F.coalesce(pay["moeda"].isin(CURRENCIES), F.lit(False)), F.lit("currency")),
        F.when(confianca.isNull() | (confianca < 0) | (confianca > 1), F.lit("confidence")),
    ))


def validate_records(silver: DataFrame) -> DataFrame:
    """One row per record: ``is_valid`` and the list of broken rules."""
    # Copies are dropped after the check, so only its outcome is shuffled and not the whole posting.
    return (
        silver.select("record_id", "seq", record_errors(F.col("vaga"), F.col("confianca")).alias("errors"))
        .dropDuplicates(["record_id"])
        .select("record_id", "seq", (F.size("errors") == 0).alias("is_valid"), "errors")
    )


VALIDATE_RECORDS_SQL = r"""
WITH s AS (SELECT DISTINCT ON (record_id) * FROM silver_postings),
e AS (SELECT record_id, seq, list_filter([
    CASE WHEN vaga.titulo_original IS NULL OR regexp_replace(vaga.titulo_original, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = '' THEN 'title' END,
    CASE WHEN vaga.empresa IS NULL OR regexp_replace(vaga.empresa, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = '' THEN 'company' END,
    CASE WHEN vaga.salario IS NOT NULL AND coalesce(vaga.salario.moeda NOT IN ('BRL', 'USD', 'EUR', 'GBP'), true) THEN 'currency' END,
    CASE WHEN confianca IS NULL OR confianca < 0 OR confianca > 1 THEN 'confidence' END], lambda x: x IS NOT NULL) AS errors
  FROM s)
SELECT record_id, seq, len(errors) = 0 AS is_valid, errors FROM e
"""


def split_valid(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, rejected records with ``errors``), one row per record: of differing copies, the one kept decides."""
    checked = silver.withColumn("errors", record_errors(F.col("vaga"), F.col("confianca")))

    def part(wanted: Column) -> DataFrame:
        # Rows of the other part only compete for their record: their id is shuffled, not the posting.
        return (
            checked.select("record_id", wanted.alias("__wanted"), *[
                F.when(wanted, F.col(c)).alias(c) for c in checked.columns if c != "record_id"])
            .dropDuplicates(["record_id"])
            .filter("__wanted")
            .select(*checked.columns)
        )

    return part(F.size("errors") == 0).drop("errors"), part(F.size("errors") > 0)


# --------------------------------------------------------------------------- retries


def retry_extractions(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Settle each record over its stored attempts: the first response that repairs and validates wins.

    Attempt k is only sent when attempts 1..k-1 were rejected, so the record's
    outcome is its first valid attempt within ``max_attempts``; a record with none is
    quarantined with the errors of its last attempt. With responses stored, this
    is one grouped aggregate (partial aggregation map-side), not a loop of jobs.
    """
    checked = repair_extractions(responses.filter(F.col("attempt") <= int(max_attempts))).withColumn(
        "errors",
        F.when(F.col("repaired"), record_errors(F.col("vaga"), F.col("confianca"))).otherwise(
            F.array(F.lit("unparsable"))
        ),
    )
    valid = F.size("errors") == 0
    settled = checked.groupBy("record_id").agg(
        F.min(F.when(valid, F.struct("attempt", "vaga", "confianca", "campos_incertos"))).alias("__ok"),
        F.max_by(F.struct("attempt", "errors"), "attempt").alias("__last"),
    )
    passed = F.col("__ok").isNotNull()
    return settled.select(
        "record_id",
        F.when(passed, F.col("__ok.attempt")).otherwise(F.col("__last.attempt")).alias("attempts"),
        F.when(passed, F.lit("valid")).otherwise(F.lit("quarantined")).alias("status"),
        F.col("__ok.vaga").alias("vaga"),
        F.col("__ok.confianca").alias("confianca"),
        F.col("__ok.campos_incertos").alias("campos_incertos"),
        F.when(passed, F.array().cast("array<string>")).otherwise(F.col("__last.errors")).alias("errors"),
    )


# --------------------------------------------------------------------------- batch inference

Model = Callable[[pd.DataFrame], pd.Series]
# An answerer maps pending documents and the attempt number to (record_id, response).
Answerer = Callable[[DataFrame, int], DataFrame]
DOC_COLUMNS = ["record_id", "text", "title_hint", "company_hint", "url_hint", "platform_hint"]


def model_answers(model_factory: Callable[[], Model]) -> Answerer:
    """Answers from a model applied to Arrow batches of documents, one model built per task."""

    def run(batches):
        model = model_factory()
        for b in batches:
            out = b[["record_id"]].copy()
            out["response"] = model(b).astype(object).values
            yield out

    def answer(pending: DataFrame, attempt: int) -> DataFrame:
        return pending.select(*DOC_COLUMNS).mapInPandas(run, "record_id string, response string")

    return answer


def stored_answers(responses: DataFrame) -> Answerer:
    """Answers already returned by a model and stored per record and attempt (a replay)."""

    def answer(pending: DataFrame, attempt: int) -> DataFrame:
        stored = responses.filter(F.col("attempt") == attempt).select("record_id", "response")
        return stored.join(shuffled(pending.select("record_id")), "record_id", "left_semi")

    return answer


def extract_postings(docs: DataFrame, answer: Answerer, folder: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Extract silver records from documents, resending only rejected ones, up to ``max_attempts``.

    ``docs`` has ``record_id``, ``text`` and the hints. Each attempt's answers and
    verdicts are written under ``folder`` before they are read, so a recomputed
    stage never asks the model again and each round's plan starts from storage.
    Answers are repaired and validated in Spark; a document still rejected (or
    unanswered) after the last attempt is returned with status ``quarantined``.
    """
    spark = docs.sparkSession
    base = folder.rstrip("/")
    # Documents are read by every round (to answer, to join answers back, to find what is left);
    # they are cleaned once and read from storage after that.
    docs.select(*DOC_COLUMNS).write.mode("errorifexists").parquet(f"{base}/documents")
    all_docs = spark.read.parquet(f"{base}/documents")
    pending = all_docs
    for attempt in range(1, int(max_attempts) + 1):
        if attempt > 1 and pending.isEmpty():
            break
        answers = f"{base}/responses/attempt={attempt}"
        answer(pending, attempt).write.mode("errorifexists").parquet(answers)
        answered = spark.read.parquet(answers).join(shuffled(pending), "record_id")
        conformed = conform_responses(answered, url="url_hint", platform="platform_hint")
        checked = conformed.select(
            "record_id",
            F.lit(attempt).alias("attempts"),
            F.col("__vaga").alias("vaga"),
            F.col("__confianca").alias("confianca"),
            F.col("__incertos").alias("campos_incertos"),
            F.when(F.col("__ok"), record_errors(F.col("__vaga"), F.col("__confianca"))).otherwise(
                F.array(F.lit("unparsable"))
            ).alias("errors"),
        )
        verdicts = f"{base}/verdicts/attempt={attempt}"
        checked.write.mode("errorifexists").parquet(verdicts)
        done = spark.read.parquet(f"{base}/verdicts").filter(F.size("errors") == 0).select("record_id")
        pending = all_docs.join(shuffled(done), "record_id", "left_anti")
    verdicts = spark.read.parquet(f"{base}/verdicts")
    passed = verdicts.filter(F.size("errors") == 0).withColumn("status", F.lit("valid"))
    # Rejected at the last attempt made; when every document passed early, nothing is left here.
    last = verdicts.filter(F.col("attempt") == int(max_attempts)).filter(F.size("errors") > 0)
    unanswered = pending.join(shuffled(last.select("record_id")), "record_id", "left_anti").select(
        "record_id", F.lit(int(max_attempts)).alias("attempts"),
        F.lit(None).cast(verdicts.schema["vaga"].dataType).alias("vaga"), F.lit(None).cast("double").alias("confianca"),
        F.lit(None).cast("array<string>").alias("campos_incertos"), F.array(F.lit("no response")).alias("errors"),
    )
    failed = last.drop("attempt").unionByName(unanswered).withColumn("status", F.lit("quarantined"))
    return passed.drop("attempt").unionByName(failed)


# --------------------------------------------------------------------------- jobs over a lake folder


def extraction_attempts_job(spark: SparkSession, root: str) -> DataFrame:
    return extraction_attempts(table(spark, root, "model_responses"))


def repair_extractions_job(spark: SparkSession, root: str) -> DataFrame:
    return repair_extractions(table(spark, root, "model_responses"))


def validate_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate silver and set the rejected records aside with their errors."""
    silver = table(spark, root, "silver_postings")
    _, rejected = split_valid(silver)
    write_quarantine(rejected, run_folder(spark, "quarantine/silver"), F.array_join("errors", ","))
    return validate_records(silver)


def retry_extractions_job(spark: SparkSession, root: str) -> DataFrame:
    return retry_extractions(table(spark, root, "model_responses"))


def documents(bronze: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Extraction input: each posting's cleaned text with its hints.

    The text is the page cleaning pass (element tree without boilerplate, else flat
    text), whole unless ``max_chars`` gives the budget of a model that reads less.
    """
    from talentlake.operators.cleaning import clean_page_text, prepare_documents

    docs = prepare_documents(bronze)
    return docs.select(
        "record_id", "seq", clean_page_text(F.col("doc"), max_chars).alias("text"),
        "title_hint", "company_hint", "url_hint", "platform_hint",
    )


def extract_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """Extract every bronze posting from what the model has answered for it; a live model takes ``model_answers`` instead."""
    docs = documents(table(spark, root, "bronze_postings"))
    return extract_postings(docs, stored_answers(table(spark, root, "model_responses")), run_folder(spark, "extraction"))
