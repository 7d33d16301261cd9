"""Eligibility of a posting: remote work, a Brazilian location and a recent publication.

Three rule sets decide, in this order, and the first failure is the reason:

* remote (``flag_remote``): a declared work model decides at once; otherwise any
  on-site or hybrid pattern vetoes, and an explicit remote pattern is required;
* domestic (``flag_domestic``): a declared country decides; otherwise a foreign
  country named in the location text rejects unless a Brazilian marker is there too;
* recent (``flag_recent``): published at or after ``as_of`` minus ``days``, or undated.

All tests are ``rlike`` alternations compiled once per plan; nothing leaves the JVM.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import rules
from talentlake.functions.text import matches_any, strip
from talentlake.operators.freshness import flag_recent, latest_fetch, with_as_of, with_published
from talentlake.session import table
from talentlake.sources.captures import parse_json

NOT_REMOTE, NOT_BRAZIL, OLD = "not_remote", "not_brazil", "old"


def _blank_to_null(col: Column) -> Column:
    return F.when(strip(col) != "", col)


def remote_work(text: Column, work_model: Column | None = None) -> Column:
    """True for remote work: declared model first, then vetoes, then a required positive pattern."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    model = F.lower(strip(work_model)) if work_model is not None else F.lit(None).cast("string")
    return (
        F.when(model.isin(rules.WORK_MODEL_REMOTE), F.lit(True))
        .when(model.isin(rules.WORK_MODEL_NOT_REMOTE), F.lit(False))
        .when(matches_any(lowered, rules.ELIGIBILITY_REMOTE_NEGATIVE), F.lit(False))
        .when(matches_any(lowered, rules.ELIGIBILITY_REMOTE_POSITIVE), F.lit(True))
        .otherwise(F.lit(False))
    )


def domestic(location_text: Column, country: Column | None = None) -> Column:
    """True for a Brazilian posting: declared country first, else no foreign name without a Brazilian marker."""
    lowered = F.lower(F.coalesce(location_text, F.lit("")))
    declared = F.lower(strip(country)) if country is not None else F.lit(None).cast("string")
    foreign = matches_any(lowered, [rf"\b{re.escape(c)}\b" for c in rules.FOREIGN_COUNTRIES])
    brazilian = matches_any(lowered, rules.BRAZIL_MARKERS)
    return (
        F.when(declared.isin(rules.BRAZIL_COUNTRY_NAMES), F.lit(True))
        .when(F.coalesce(declared, F.lit("")) != "", F.lit(False))
        .when(foreign & ~brazilian, F.lit(False))
        .otherwise(F.lit(True))
    )


def posting_fields(bronze: DataFrame) -> DataFrame:
    """Bronze postings as the fields the rules read: title, work model, location text, text and country."""
    raw = F.col("__payload")
    title = F.coalesce(_blank_to_null(F.col("title")), F.try_variant_get(raw, "$.name", "string"), F.lit(""))
    location = F.coalesce(F.col("location"), F.try_variant_get(raw, "$.locationsText", "string"), F.lit(""))
    description = F.coalesce(_blank_to_null(F.col("description")), F.col("html"), F.lit(""))
    return bronze.withColumn("__payload", parse_json(F.col("raw"))).select(
        "*",
        title.alias("__title"),
        F.col("work_model").alias("__model"),
        location.alias("__loc_text"),
        F.concat_ws(" ", title, location, description).alias("__full_text"),
        F.lit(None).cast("string").alias("__country"),
    ).drop("__payload")


def silver_fields(silver: DataFrame) -> DataFrame:
    """Silver records as the fields the rules read."""
    v, loc = F.col("vaga"), F.col("vaga.localidade")
    loc_text = strip(F.concat_ws(" ", F.coalesce(loc["cidade"], F.lit("")), F.coalesce(loc["estado"], F.lit("")),
                                 F.coalesce(loc["pais"], F.lit(""))))
    title = F.coalesce(v["titulo_original"], F.lit(""))
    return silver.select(
        "*",
        title.alias("__title"),
        v["modelo_trabalho"].alias("__model"),
        loc_text.alias("__loc_text"),
        F.concat_ws(" ", title, loc_text, F.coalesce(v["descricao_resumida"], F.lit(""))).alias("__full_text"),
        loc["pais"].alias("__country"),
    )


def check_eligibility(fields: DataFrame, as_of: Column | None, days: int = 7,
                      published: str | None = "published_at") -> DataFrame:
    """Add ``is_remote``, ``is_brazil``, ``is_recent``, ``is_valid`` and ``reason_code`` (first failure).

    ``fields`` comes from ``posting_fields`` or ``silver_fields``; without ``as_of``
    (or without a published column) the recency test is skipped.
    """
    out = fields.withColumn("is_remote", remote_work(F.col("__full_text"), F.col("__model"))).withColumn(
        "is_brazil", domestic(F.col("__loc_text"), F.col("__country"))
    )
    if as_of is not None and published is not None:
        out = flag_recent(out, as_of, days, published)
    else:
        out = out.withColumn("is_recent", F.lit(True))
    reason = (
        F.when(~F.col("is_remote"), F.lit(NOT_REMOTE))
        .when(~F.col("is_brazil"), F.lit(NOT_BRAZIL))
        .when(~F.col("is_recent"), F.lit(OLD))
    )
    return out.withColumn("reason_code", reason).withColumn("is_valid", F.col("reason_code").isNull())


def _drop_work(df: DataFrame) -> DataFrame:
    return df.drop("__title", "__model", "__loc_text", "__full_text", "__country")


# --------------------------------------------------------------------------- jobs over a lake folder


def flag_remote_job(spark: SparkSession, root: str) -> DataFrame:
    fields = posting_fields(table(spark, root, "bronze_postings"))
    return fields.select(
        "record_id", "title", "work_model", remote_work(F.col("__full_text"), F.col("__model")).alias("is_remote")
    ).dropDuplicates(["record_id"])


def flag_domestic_job(spark: SparkSession, root: str) -> DataFrame:
    fields = posting_fields(table(spark, root, "bronze_postings"))
    return fields.select(
        "record_id", "location", domestic(F.col("__loc_text"), F.col("__country")).alias("is_brazil")
    ).dropDuplicates(["record_id"])


def eligible_bronze(bronze: DataFrame, as_of: dt.datetime | DataFrame, days: int = 7) -> DataFrame:
    """Bronze postings (one per record) with the three verdicts, against ``as_of``."""
    once = bronze.dropDuplicates(["record_id"])
    resolved = with_as_of(with_published(once), as_of).withColumn("published_at", F.col("__pub.published_at")).drop(
        "__pub")
    return _drop_work(check_eligibility(posting_fields(resolved), F.col("as_of"), days))


def check_eligibility_job(spark: SparkSession, root: str) -> DataFrame:
    bronze = table(spark, root, "bronze_postings")
    return eligible_bronze(bronze, latest_fetch(bronze)).select(
        "record_id", "published_at", "is_remote", "is_brazil", "is_recent", "is_valid", "reason_code"
    )
