"""Backfill of silver history: recompute labels, fill gaps, and report what changed.

Role and seniority are recomputed from the original title; a fallback label
(``Outro``, ``Não Informada``) never replaces a label already present. An empty
location is mined from the title and summary, and an empty sector is filled from
the company catalogue. Fields are replaced with ``withField`` so the nested
silver layout is kept, and the run is stamped with its as-of time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.dates import ntz_literal
from talentlake.functions.rules import OTHER_ROLE, UNKNOWN_SENIORITY
from talentlake.operators.normalize import seniority, title_role, with_mined_location
from talentlake.operators.warehouse import enrich_sector
from talentlake.session import run_folder, table
from talentlake.sources.sinks import write_silver


def _empty(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def empty_location(loc: Column) -> Column:
    """No location, or one whose city, state and country are all empty."""
    return loc.isNull() | (_empty(loc["cidade"]) & _empty(loc["estado"]) & _empty(loc["pais"]))


def keep_label(old: Column, new: Column, fallback: str) -> Column:
    """The new label, unless it is only the fallback and a label is already there."""
    return F.when((new == fallback) & ~_empty(old), old).otherwise(new)


def backfill_silver(silver: DataFrame, catalog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silver records with recomputed labels, filled location and sector, and ``reprocessado_em``."""
    once = silver.dropDuplicates(["record_id"])
    sectors = enrich_sector(once, catalog).select("record_id", F.col("sector").alias("__sector"))
    v = F.col("vaga")
    title = F.coalesce(v["titulo_original"], F.lit(""))
    labelled = (
        once.join(sectors, "record_id", "left")
        .withColumn("__role", title_role(title))
        .withColumn("__level", seniority(title))
        .withColumn("__mine_text", F.concat_ws(" ", title, F.coalesce(v["descricao_resumida"], F.lit(""))))
    )
    staged = with_mined_location(labelled, F.col("__mine_text"), "__mined").drop("__mine_text")
    mined = F.col("__mined")
    found = mined["cidade"].isNotNull() | mined["estado"].isNotNull()
    new_loc = F.when(
        empty_location(v["localidade"]) & found,
        F.struct(mined["cidade"].alias("cidade"), mined["estado"].alias("estado"), mined["pais"].alias("pais")),
    ).otherwise(v["localidade"])
    new_sector = F.when(_empty(v["setor_empresa"]), F.coalesce(F.col("__sector"), v["setor_empresa"])).otherwise(
        v["setor_empresa"]
    )
    vaga = (
        v.withField("titulo_normalizado", keep_label(v["titulo_normalizado"], F.col("__role"), OTHER_ROLE))
        .withField("senioridade", keep_label(v["senioridade"], F.col("__level"), UNKNOWN_SENIORITY))
        .withField("localidade", new_loc)
        .withField("setor_empresa", new_sector)
    )
    return staged.select(
        "record_id", "seq", vaga.alias("vaga"), "confianca", "campos_incertos",
        ntz_literal(as_of).alias("reprocessado_em"),
    )


def _share(col: str) -> Column:
    return F.round(F.try_divide(F.lit(100.0) * F.col(col), F.col("total")), 1)


def backfill_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Before, after and fixed counts of Outro roles, empty locations and empty sectors, with Outro shares."""
    b = before.dropDuplicates(["record_id"]).select(
        "record_id",
        (F.col("vaga.titulo_normalizado") == OTHER_ROLE).alias("outro_b"),
        empty_location(F.col("vaga.localidade")).alias("loc_b"),
        _empty(F.col("vaga.setor_empresa")).alias("sector_b"),
    )
    a = after.dropDuplicates(["record_id"]).select(
        "record_id",
        (F.col("vaga.titulo_normalizado") == OTHER_ROLE).alias("outro_a"),
        empty_location(F.col("vaga.localidade")).alias("loc_a"),
        _empty(F.col("vaga.setor_empresa")).alias("sector_a"),
    )
    both = b.join(a, "record_id")
    counts = both.agg(
        F.count(F.lit(1)).alias("total"),
        *[
            agg
            for k in ("outro", "loc", "sector")
            for agg in (
                F.count_if(F.coalesce(F.col(f"{k}_b"), F.lit(False))).alias(f"{k}_before"),
                F.count_if(F.coalesce(F.col(f"{k}_a"), F.lit(False))).alias(f"{k}_after"),
                F.count_if(F.coalesce(F.col(f"{k}_b"), F.lit(False)) & ~F.coalesce(F.col(f"{k}_a"), F.lit(False))).alias(
                    f"{k}_fixed"
                ),
            )
        ],
    )
    return counts.select(
        "total",
        F.col("outro_before"), F.col("outro_after"), F.col("outro_fixed"),
        F.col("loc_before").alias("empty_location_before"), F.col("loc_after").alias("empty_location_after"),
        F.col("loc_fixed").alias("empty_location_fixed"),
        F.col("sector_before").alias("empty_sector_before"), F.col("sector_after").alias("empty_sector_after"),
        F.col("sector_fixed").alias("empty_sector_fixed"),
        _share("outro_before").alias("outro_share_before"),
        _share("outro_after").alias("outro_share_after"),
    )


# --------------------------------------------------------------------------- jobs over a lake folder


def _as_of(silver: DataFrame) -> dt.datetime:
    latest = silver.agg(F.max("vaga.data_coleta")).first()[0] or dt.date(1970, 1, 1)
    return dt.datetime.combine(latest, dt.time())


def backfill_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Backfill all silver into a new silver version (the input folder is not changed)."""
    silver = table(spark, root, "silver_postings")
    after = backfill_silver(silver, table(spark, root, "company_catalog"), _as_of(silver))
    out = run_folder(spark, "silver_backfill")
    after.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def backfill_report_job(spark: SparkSession, root: str) -> DataFrame:
    silver = table(spark, root, "silver_postings")
    after = backfill_silver(silver, table(spark, root, "company_catalog"), _as_of(silver))
    return backfill_report(silver, after)


def write_backfill(silver: DataFrame, catalog: DataFrame, path: str, version: str, as_of: dt.datetime,
                   dry_run: bool = False) -> DataFrame:
    """Backfill and persist as a new silver version; a dry run returns the rows and writes nothing."""
    after = backfill_silver(silver, catalog, as_of).drop("reprocessado_em")
    return write_silver(after, path, version=version, dry_run=dry_run)
