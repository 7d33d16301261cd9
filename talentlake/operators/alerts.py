"""Alerts: the alert layout, rendered messages, the per-batch digest and the outbox.

An alert is sent once per alert key across runs. Delivery is re-aimed as an
append to an outbox table; the keys then go to the sent ledger. Both writes
replace only their own ``batch_id`` partition, so a batch that is run again
rewrites its rows instead of adding copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.dates import ntz_literal
from talentlake.operators.gates import gate_scored
from talentlake.operators.postings import alert_key
from talentlake.session import run_folder, table

# Message symbols of the chat layout, as shown to readers.
HOT, STAR = "🔥", "⭐"
WORK_MODEL_ICONS = {"Remoto": "🏠", "Híbrido": "🔄", "Presencial": "🏢"}
OTHER_WORK_MODEL_ICON = "📍"
HOT_SCORE, STAR_SCORE = 80, 60
SKILLS_SHOWN = 5
SNIPPET_CHARS = 200
NO_PLACE = "Nao informado"
LEDGER_V2 = "v2"

ALERT_COLUMNS = [
    "record_id", "seq", "alert_key", "title", "company", "url", "platform", "location", "work_model",
    "salary_min", "salary_max", "skills", "published_date", "score", "description_snippet",
]


# --------------------------------------------------------------------------- layout


def alert_place(cidade: Column, estado: Column, work_model: Column) -> Column:
    """'city, state', else the state, else 'Remoto' for remote work, else 'Nao informado'."""
    has_city = F.coalesce(cidade, F.lit("")) != ""
    has_state = F.coalesce(estado, F.lit("")) != ""
    return (
        F.when(has_city & has_state, F.concat(cidade, F.lit(", "), estado))
        .when(has_state, estado)
        .when(work_model == "Remoto", F.lit("Remoto"))
        .otherwise(F.lit(NO_PLACE))
    )


def build_alerts(gated: DataFrame) -> DataFrame:
    """Silver records that passed the gate, projected to the alert layout.

    The shown title is the role label, else the original title; the alert key is
    built from the original title, so two postings with one role stay apart.
    """
    v = F.col("vaga")
    loc = v["localidade"]
    pay = v["salario"]
    return gated.filter(F.col("is_valid")).select(
        "record_id",
        "seq",
        alert_key(v["plataforma"], v["empresa"], v["titulo_original"]).alias("alert_key"),
        F.coalesce(F.when(v["titulo_normalizado"] != "", v["titulo_normalizado"]), v["titulo_original"]).alias("title"),
        v["empresa"].alias("company"),
        v["url_origem"].alias("url"),
        v["plataforma"].alias("platform"),
        alert_place(loc["cidade"], loc["estado"], v["modelo_trabalho"]).alias("location"),
        F.coalesce(v["modelo_trabalho"], F.lit("N/A")).alias("work_model"),
        pay["valor_minimo"].alias("salary_min"),
        pay["valor_maximo"].alias("salary_max"),
        F.coalesce(F.filter(v["skills"], lambda s: s.isNotNull()), F.array().cast("array<string>")).alias("skills"),
        F.date_format(v["data_coleta"], "dd/MM/yyyy").alias("published_date"),
        F.col("score").cast("int").alias("score"),
        F.substring(v["descricao_resumida"], 1, SNIPPET_CHARS).alias("description_snippet"),
    )


def gated_silver(silver: DataFrame) -> DataFrame:
    """Silver records (one per record) with the gate v2 verdict attached, in one pass (no join back)."""
    once = silver.dropDuplicates(["record_id"]).withColumn("__gate_title", F.col("vaga.titulo_original")).withColumn(
        "__gate_description", F.col("vaga.descricao_resumida")
    )
    return gate_scored(once, "__gate_title", "__gate_description").drop("__gate_title", "__gate_description")


# --------------------------------------------------------------------------- messages


def _money(x: Column) -> Column:
    return F.concat(F.lit("R$ "), F.format_number(x, 0))


def salary_text(lo: Column, hi: Column) -> Column:
    """A range, 'Até' a maximum or 'A partir de' a minimum, in whole units; zero counts as absent."""
    has_lo = F.coalesce(lo != 0, F.lit(False))
    has_hi = F.coalesce(hi != 0, F.lit(False))
    return (
        F.when(has_lo & has_hi, F.concat(_money(lo), F.lit(" - "), _money(hi)))
        .when(has_hi, F.concat(F.lit("Até "), _money(hi)))
        .when(has_lo, F.concat(F.lit("A partir de "), _money(lo)))
    )


def skills_text(skills: Column) -> Column:
    """The first five skills, then '+N' for the rest; null when there are none."""
    n = F.size(skills)
    shown = F.array_join(F.slice(skills, 1, SKILLS_SHOWN), ", ")
    more = F.when(n > SKILLS_SHOWN, F.concat(F.lit(" +"), (n - SKILLS_SHOWN).cast("string"))).otherwise(F.lit(""))
    return F.when(n > 0, F.concat(shown, more))


def badge(score: Column) -> Column:
    return F.when(score >= HOT_SCORE, F.lit(HOT)).when(score >= STAR_SCORE, F.lit(STAR))


def _line(prefix: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(prefix), value))


def message_v2(a: dict[str, Column]) -> Column:
    """Detail message of one alert (v2 layout)."""
    score_on = F.coalesce(a["score"] != 0, F.lit(False))
    head = F.concat(F.lit("*"), F.coalesce(F.concat(badge(a["score"]), F.lit(" ")), F.lit("")), a["title"], F.lit("*"))
    url_line = F.when(F.coalesce(a["url"], F.lit("")) != "", F.concat(F.lit("\n[🔗 Ver vaga completa]("), a["url"], F.lit(")")))
    return F.concat_ws(
        "\n",
        head,
        F.concat(F.lit("🏢 "), a["company"]),
        _line("📍 ", F.when(F.coalesce(a["location"], F.lit("")) != "", a["location"])),
        F.concat(F.lit("🏠 "), a["work_model"]),
        _line("💰 ", salary_text(a["salary_min"], a["salary_max"])),
        _line("🛠️ ", skills_text(a["skills"])),
        F.when(score_on, F.concat(F.lit("📈 Relevância: "), a["score"].cast("string"), F.lit("/100"))),
        _line("📅 ", a["published_date"]),
        url_line,
    )


def message_v1(a: dict[str, Column]) -> Column:
    """Message of one alert (v1 layout): platform heading and a work-model icon, no score."""
    icon = F.coalesce(
        *[F.when(a["work_model"] == k, F.lit(v)) for k, v in WORK_MODEL_ICONS.items()], F.lit(OTHER_WORK_MODEL_ICON)
    )
    has_loc = F.coalesce(a["location"], F.lit("")) != ""
    place = F.when(has_loc, F.concat(icon, F.lit(" "), a["location"], F.lit(" ("), a["work_model"], F.lit(")"))).when(
        F.coalesce(a["work_model"], F.lit("")) != "", F.concat(icon, F.lit(" "), a["work_model"])
    )
    return F.concat_ws(
        "\n",
        F.concat(F.lit("🎯 *Nova Vaga - "), a["platform"], F.lit("*")),
        F.lit(""),
        F.concat(F.lit("*"), a["title"], F.lit("*")),
        F.concat(F.lit("🏢 "), a["company"]),
        place,
        _line("💰 ", salary_text(a["salary_min"], a["salary_max"])),
        _line("🛠️ ", skills_text(a["skills"])),
        _line("📅 ", a["published_date"]),
        F.lit(""),
        F.concat(F.lit("[🔗 Ver vaga]("), F.coalesce(a["url"], F.lit("")), F.lit(")")),
    )


def render_alerts(alerts: DataFrame, layout: str = "v2") -> DataFrame:
    """Add ``message``: the alert rendered in the v1 or v2 layout."""
    cols = {c: F.col(c) for c in ALERT_COLUMNS if c in alerts.columns}
    if layout == "v2":
        return alerts.withColumn("message", message_v2(cols))
    if layout == "v1":
        return alerts.withColumn("message", message_v1(cols))
    raise ValueError("layout must be 'v1' or 'v2'")


# --------------------------------------------------------------------------- digest


def company_digest(alerts: DataFrame, batch: str = "batch_id", batch_time: str = "batch_time") -> DataFrame:
    """One summary message per batch: companies in first-seen order, numbered, with their titles and badges.

    Alerts are first grouped by (batch, company), so a company's lines are built by
    one partial aggregate; the per-batch step only orders the company blocks.
    """
    line = F.concat(
        F.lit("  • "), F.col("title"), F.coalesce(F.concat(F.lit(" "), badge(F.col("score"))), F.lit("")),
        F.when(F.coalesce(F.col("score") != 0, F.lit(False)),
               F.concat(F.lit("\n    Score: "), F.col("score").cast("string"), F.lit("/100"))).otherwise(F.lit("")),
    )
    blocks = (
        alerts.withColumn("__line", line)
        .groupBy(batch, "company")
        .agg(
            F.min("seq").alias("first_seq"),
            F.count(F.lit(1)).alias("n"),
            F.max(batch_time).alias(batch_time),
            F.array_sort(F.collect_list(F.struct("seq", "record_id", "__line"))).alias("__lines"),
        )
        .withColumn("block", F.array_join(F.transform("__lines", lambda x: x["__line"]), "\n"))
    )
    per_batch = blocks.groupBy(batch).agg(
        F.sum("n").alias("alerts"),
        F.array_sort(F.collect_list(F.struct("first_seq", "company", "block"))).alias("__blocks"),
        F.max(batch_time).alias("__t"),
    )
    numbered = F.transform(
        "__blocks",
        lambda b, i: F.concat(F.lit("*"), (i + 1).cast("string"), F.lit(". "), b["company"], F.lit("*\n"), b["block"]),
    )
    header = F.concat(
        F.lit("📊 *Resumo de Vagas - "), F.date_format(F.col("__t"), "dd/MM HH:mm"), F.lit("*\n\n✨ Encontradas *"),
        F.col("alerts").cast("string"), F.lit(" vagas* relevantes:\n\n"),
    )
    footer = F.lit("\n\n_Clique nos links abaixo para ver detalhes de cada vaga_")
    return per_batch.select(
        batch,
        F.col("alerts").cast("bigint").alias("alerts"),
        F.size("__blocks").alias("companies"),
        F.concat(header, F.array_join(numbered, "\n\n"), footer).alias("message"),
    )


# --------------------------------------------------------------------------- outbox


def write_outbox(rendered: DataFrame, outbox: str, ledger: str, batch_id: str, chat_id: str,
                 sent_at: dt.datetime, ledger_name: str = LEDGER_V2) -> DataFrame:
    """Append rendered alerts to the outbox, then their keys to the ledger, replacing only this batch.

    The outbox is written first: a batch that fails between the two writes is
    sent again next time rather than silently marked as sent.
    """
    rows = rendered.withColumn("batch_id", F.lit(batch_id)).withColumn("chat_id", F.lit(chat_id))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(outbox))
    keys = rows.select(
        "alert_key",
        F.lit(ledger_name).alias("ledger"),
        ntz_literal(sent_at).alias("sent_at"),
        "chat_id",
        "batch_id",
    ).dropDuplicates(["alert_key"])
    keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(ledger)
    spark = rendered.sparkSession
    # Read with the written schema: a batch without alerts leaves no files to infer one from.
    return spark.read.schema(rows.schema).parquet(outbox).filter(F.col("batch_id") == batch_id)


def new_alerts(alerts: DataFrame, ledger: DataFrame, stage: str | None = None) -> DataFrame:
    """Alerts whose key was never sent, once per key (the first by ``seq``, then ``record_id``).

    The first alert of each key is picked by an aggregate before any join, so a key
    repeated many times (a posting fetched again and again) is one row per task
    when it meets the ledger; the chosen alerts are then taken back by
    (key, record id), which spreads a hot key over many tasks. The alerts are read
    twice; with ``stage`` they are written there first, so the gate runs once.
    """
    if stage is not None:
        alerts.write.mode("overwrite").parquet(stage)
        alerts = alerts.sparkSession.read.parquet(stage)
    firsts = alerts.groupBy("alert_key").agg(F.min(F.struct("seq", "record_id")).alias("__f")).select(
        "alert_key", F.col("__f.record_id").alias("record_id")
    )
    sent = ledger.select("alert_key").distinct()
    unsent = firsts.join(sent, "alert_key", "left_anti")
    return alerts.join(unsent, ["alert_key", "record_id"], "left_semi")


# --------------------------------------------------------------------------- jobs over a lake folder


def build_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return build_alerts(gated_silver(table(spark, root, "silver_postings")))


def render_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    alerts = build_alerts(gated_silver(table(spark, root, "silver_postings")))
    return render_alerts(alerts, "v2").select("record_id", "alert_key", "message")


def company_digest_job(spark: SparkSession, root: str) -> DataFrame:
    """One digest for the silver table taken as one batch, stamped with its latest collection date."""
    silver = table(spark, root, "silver_postings")
    latest = silver.agg(F.max("vaga.data_coleta").cast("timestamp").alias("batch_time"))
    alerts = build_alerts(gated_silver(silver)).withColumn("batch_id", F.lit("silver"))
    stamped = alerts.join(F.broadcast(latest), how="cross")
    return company_digest(stamped)


def write_outbox_job(spark: SparkSession, root: str) -> DataFrame:
    """Alert on silver postings not yet in the sent ledger: outbox first, then the ledger."""
    silver = table(spark, root, "silver_postings")
    ledger = table(spark, root, "sent_ledger")
    out = run_folder(spark, "alerts")
    fresh = new_alerts(build_alerts(gated_silver(silver)), ledger, stage=f"{out}/staging/alerts")
    latest = silver.agg(F.max("vaga.data_coleta")).first()[0] or dt.date(1970, 1, 1)
    sent_at = dt.datetime.combine(latest, dt.time())
    return write_outbox(render_alerts(fresh, "v2"), f"{out}/outbox", f"{out}/sent_ledger", "batch-0001", "chat",
                        sent_at)
