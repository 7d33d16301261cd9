"""Gold star loading: insert-only dimensions, the fact append, sector enrichment.

Dimensions are small next to the facts, but they grow, so nothing assumes they
fit one task: new members are found with anti-joins and numbered with
``functions.keys.assign_keys``. The company catalogue is a fixed list; it is
broadcast only after its size is checked.

Every load is insert-only and keyed, so running it twice adds nothing: new
companies are found by normalised name, new places by the null-safe
(city, state, country) triple, new days by key and new facts by ``record_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.keys import assign_keys, max_key
from talentlake.functions.rules import (
    DEFAULT_SECTOR,
    REGION_BY_STATE,
    SECTOR_BY_CATEGORY,
    WEEKDAY_NAMES,
)
from talentlake.functions.text import is_blank, norm_name, strip
from talentlake.operators.normalize import _map
from talentlake.session import broadcast_if_small, run_folder, table
from talentlake.sources.lake import write_quarantine

COUNTRY = "Brasil"
# Fact defaults for missing values.
FACT_DEFAULTS = {
    "titulo_normalizado": "Outro",
    "senioridade": "Pleno",
    "modelo_trabalho": "Presencial",
    "salario_moeda": "BRL",
    "descricao_resumida": "",
}
DEFAULT_CONFIDENCE = 1.0
# Dimensions up to this many rows are copied to every task of the fact load: a
# company holding a large share of the postings then costs no skewed shuffle.
DIMENSION_BROADCAST_ROWS = 1_000_000
# Catalogue entries that a company name is compared with at once.
CATALOG_BLOCK = 1_000
CALENDAR_START = dt.date(2025, 11, 1)
CALENDAR_END = dt.date(2027, 1, 31)

FACT_COLUMNS = [
    "vaga_sk", "tempo_sk", "empresa_sk", "localidade_sk", "titulo_original", "titulo_normalizado", "senioridade",
    "modelo_trabalho", "plataforma", "url_origem", "salario_min", "salario_max", "salario_moeda", "skills",
    "anos_experiencia_min", "descricao_resumida", "beneficios", "data_coleta", "confianca_extracao", "record_id", "seq",
]


def _date_lit(d: dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


# --------------------------------------------------------------------------- companies


def upsert_companies(dim: DataFrame, silver: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """The company dimension after adding each new normalised name.

    The first spelling and sector (smallest ``seq``, then ``record_id``) of a name
    stay; a null sector stays null. Existing rows are never changed.
    """
    named = silver.select(
        "record_id", "seq", F.col("vaga.empresa").alias("nome"), F.col("vaga.setor_empresa").alias("setor")
    ).withColumn("nome_normalizado", norm_name(F.col("nome")))
    first = (
        named.filter(~is_blank(F.col("nome")))
        .groupBy("nome_normalizado")
        .agg(F.min(F.struct("seq", "record_id", "nome", "setor")).alias("__f"))
        .select("nome_normalizado", F.col("__f.nome").alias("nome"), F.col("__f.setor").alias("setor"))
    )
    new = first.join(dim.select("nome_normalizado"), "nome_normalizado", "left_anti")
    keyed = assign_keys(new, ["nome_normalizado"], "empresa_sk", max_key(dim, "empresa_sk"))
    added = keyed.select(
        "empresa_sk", "nome", "nome_normalizado", F.col("setor").cast("string"),
        _date_lit(as_of).alias("primeiro_registro"),
    )
    return dim.select("empresa_sk", "nome", "nome_normalizado", "setor", "primeiro_registro").unionByName(added)


# --------------------------------------------------------------------------- locations


def silver_place(silver: DataFrame) -> DataFrame:
    """(cidade, estado, pais) of each silver row; no location is (null, null, Brasil)."""
    loc = F.col("vaga.localidade")
    return silver.select(
        F.when(loc.isNotNull(), loc["cidade"]).alias("cidade"),
        F.when(loc.isNotNull(), loc["estado"]).alias("estado"),
        F.coalesce(F.when(loc.isNotNull(), loc["pais"]), F.lit(COUNTRY)).alias("pais"),
    )


def region_for(estado: Column, pais: Column) -> Column:
    """Region of a Brazilian state (by upper-cased, trimmed code) when the country is exactly Brasil."""
    return F.when(pais == COUNTRY, F.try_element_at(_map(REGION_BY_STATE), F.upper(strip(estado))))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def upsert_locations(dim: DataFrame, silver: DataFrame) -> DataFrame:
    """The location dimension after adding each new (city, state, country), compared exactly and null-safe."""
    triples = silver_place(silver).distinct()
    cols = ["cidade", "estado", "pais"]
    existing = dim.select(*cols)
    new = triples.join(existing, _null_safe_on(triples, existing, cols), "left_anti")
    keyed = assign_keys(new, cols, "localidade_sk", max_key(dim, "localidade_sk"))
    added = keyed.select("localidade_sk", *cols, region_for(F.col("estado"), F.col("pais")).alias("regiao"))
    return dim.select("localidade_sk", *cols, "regiao").unionByName(added)


# --------------------------------------------------------------------------- calendar


def calendar_rows(days: DataFrame, day: str = "data") -> DataFrame:
    """Calendar attributes of each date: key yyyyMMdd, quarter, ISO week, weekday (Sunday 0) and its name."""
    d = F.col(day)
    dow = (F.dayofweek(d) - 1).cast("int")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("tempo_sk"),
        d.alias("data"),
        F.year(d).alias("ano"),
        F.quarter(d).alias("trimestre"),
        F.month(d).alias("mes"),
        F.weekofyear(d).alias("semana"),
        dow.alias("dia_semana"),
        F.element_at(names, dow + 1).alias("dia_semana_nome"),
        dow.isin(0, 6).alias("is_fim_semana"),
    )


def upsert_calendar(dim: DataFrame, start: dt.date | Column = CALENDAR_START,
                    end: dt.date | Column = CALENDAR_END) -> DataFrame:
    """The calendar dimension with every missing day of ``[start, end]`` added."""
    spark = dim.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(_date_lit(start), _date_lit(end))).alias("data"))
    new = calendar_rows(days).join(dim.select("tempo_sk"), "tempo_sk", "left_anti")
    cols = ["tempo_sk", "data", "ano", "trimestre", "mes", "semana", "dia_semana", "dia_semana_nome", "is_fim_semana"]
    return dim.select(*cols).unionByName(new.select(*cols))


UPSERT_CALENDAR_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS data FROM range(TIMESTAMP '2025-11-01', TIMESTAMP '2027-02-01', INTERVAL 1 DAY)),
n AS (SELECT CAST(strftime(data, '%Y%m%d') AS INTEGER) AS tempo_sk, data, year(data) AS ano, quarter(data) AS trimestre,
             month(data) AS mes, weekofyear(data) AS semana, dayofweek(data) AS dia_semana,
             ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
              'Sábado'][dayofweek(data) + 1] AS dia_semana_nome,
             dayofweek(data) IN (0, 6) AS is_fim_semana FROM d)
SELECT * FROM dim_tempo
UNION ALL
SELECT * FROM n WHERE tempo_sk NOT IN (SELECT tempo_sk FROM dim_tempo)
"""


# --------------------------------------------------------------------------- facts


def fact_candidates(silver: DataFrame, fact: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Silver records not yet in the fact table, flattened, with defaults for missing values."""
    v, pay = F.col("vaga"), F.col("vaga.salario")
    fallback_day = _date_lit(as_of) if as_of is not None else F.current_date()
    flat = silver.dropDuplicates(["record_id"]).join(fact.select("record_id"), "record_id", "left_anti")
    place = F.col("vaga.localidade")
    day = F.coalesce(v["data_coleta"], fallback_day)
    empty = F.array().cast("array<string>")
    return flat.select(
        "record_id",
        "seq",
        v["empresa"].alias("__empresa"),
        F.when(place.isNotNull(), place["cidade"]).alias("cidade"),
        F.when(place.isNotNull(), place["estado"]).alias("estado"),
        F.coalesce(F.when(place.isNotNull(), place["pais"]), F.lit(COUNTRY)).alias("pais"),
        F.date_format(day, "yyyyMMdd").cast("int").alias("tempo_sk"),
        F.coalesce(v["titulo_original"], F.lit("")).alias("titulo_original"),
        *[F.coalesce(v[c], F.lit(d)).alias(c) for c, d in FACT_DEFAULTS.items() if c not in ("salario_moeda",)],
        v["plataforma"].alias("plataforma"),
        v["url_origem"].alias("url_origem"),
        pay["valor_minimo"].alias("__min"),
        pay["valor_maximo"].alias("__max"),
        F.coalesce(pay["moeda"], F.lit(FACT_DEFAULTS["salario_moeda"])).alias("salario_moeda"),
        F.coalesce(v["skills"], empty).alias("skills"),
        v["anos_experiencia_min"].alias("anos_experiencia_min"),
        F.coalesce(v["beneficios"], empty).alias("beneficios"),
        day.cast("timestamp_ntz").alias("data_coleta"),
        F.coalesce(F.col("confianca"), F.lit(DEFAULT_CONFIDENCE)).alias("__conf"),
    )


def load_facts(silver: DataFrame, fact: DataFrame, companies: DataFrame, places: DataFrame,
               as_of: dt.date | Column | None = None, stage: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(new fact rows, rows set aside with ``reason``) for silver records not yet loaded.

    Keys come from the dimensions (already upserted): company by normalised name,
    place by the null-safe triple, day as yyyyMMdd. Salaries become DECIMAL(12,2) and
    confidence DECIMAL(3,2); a blank company or a value that overflows sends the row
    to quarantine. New ``vaga_sk`` values are above every existing key.

    The candidates are read three times (quarantine, per-bucket counts, numbered
    rows); with ``stage`` they are written there first, so the silver scan, the
    deduplication and the anti-join against the facts run once.
    """
    cand = fact_candidates(silver, fact, as_of).select(
        "*",
        F.col("__min").try_cast("decimal(12,2)").alias("salario_min"),
        F.col("__max").try_cast("decimal(12,2)").alias("salario_max"),
        F.col("__conf").try_cast("decimal(3,2)").alias("confianca_extracao"),
    )
    reason = (
        F.when(is_blank(F.col("__empresa")), F.lit("blank company"))
        .when(F.col("__min").isNotNull() & F.col("salario_min").isNull(), F.lit("salario_min overflows DECIMAL(12,2)"))
        .when(F.col("__max").isNotNull() & F.col("salario_max").isNull(), F.lit("salario_max overflows DECIMAL(12,2)"))
        .when(F.col("confianca_extracao").isNull(), F.lit("confidence overflows DECIMAL(3,2)"))
    )
    checked = cand.withColumn("reason", reason)
    if stage is not None:
        checked.write.mode("overwrite").parquet(stage)
        checked = checked.sparkSession.read.parquet(stage)
    bad = checked.filter(F.col("reason").isNotNull())
    good = checked.filter(F.col("reason").isNull()).withColumn("__norm", norm_name(F.col("__empresa")))
    comp = broadcast_if_small(companies.select(F.col("nome_normalizado").alias("__norm"), "empresa_sk"),
                              DIMENSION_BROADCAST_ROWS)
    plc = broadcast_if_small(places.select("cidade", "estado", "pais", "localidade_sk"), DIMENSION_BROADCAST_ROWS)
    joined = good.join(comp, "__norm", "left")
    joined = joined.join(plc, _null_safe_on(joined, plc, ["cidade", "estado", "pais"]), "left").drop(
        plc["cidade"]).drop(plc["estado"]).drop(plc["pais"])
    keyed = assign_keys(joined, ["record_id"], "vaga_sk", max_key(fact, "vaga_sk"))
    return keyed.select(*FACT_COLUMNS), bad.drop("__min", "__max", "__conf")


# --------------------------------------------------------------------------- sector enrichment


def catalog_sectors(catalog: DataFrame) -> DataFrame:
    """Each catalogue company with its sector: explicit, else by category, else ``Outros``."""
    by_category = F.try_element_at(_map(SECTOR_BY_CATEGORY), F.col("category"))
    return catalog.withColumn("sector_resolved", F.coalesce(F.col("sector"), by_category, F.lit(DEFAULT_SECTOR)))


def company_catalog_view(catalog: DataFrame, ats: str | None = None, priority_only: bool = False,
                         remote_only: bool = False) -> DataFrame:
    """Catalogue companies with their resolved sector, optionally one platform, priority 1 or remote-friendly."""
    out = catalog_sectors(catalog)
    if ats is not None:
        out = out.filter(F.lower(F.col("ats")) == ats.lower())
    if priority_only:
        out = out.filter(F.col("priority") == 1)
    if remote_only:
        out = out.filter(F.col("remote_friendly"))
    return out.select(
        "name", "ats", "board_id", "careers_url", "category", "priority", "remote_friendly",
        F.col("sector_resolved").alias("sector"),
    )


COMPANY_CATALOG_VIEW_SQL = (
    "SELECT name, ats, board_id, careers_url, category, priority, remote_friendly, coalesce(sector, CASE category "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SECTOR_BY_CATEGORY.items())
    + f" END, '{DEFAULT_SECTOR}') AS sector FROM company_catalog"
)


def enrich_sector(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue match and sector of each silver company: exact name, else containment.

    Names are compared trimmed and lower-cased; among several containment matches
    the alphabetically first catalogue name wins. One name may contain the other anywhere, so there is
    no key to join on: the catalogue is packed into blocks, and each distinct company name keeps the
    best entry of every block, one row at most.
    """
    recs = silver.select("record_id", F.col("vaga.empresa").alias("empresa")).dropDuplicates(["record_id"])
    names = recs.select(norm_name(F.col("empresa")).alias("n")).distinct().filter(F.col("n").isNotNull())
    entries = catalog.select(F.col("name").alias("catalog_name"), "sector", norm_name(F.col("name")).alias("c")).dropna(subset=["c"])
    blocks = 1 + entries.count() // CATALOG_BLOCK
    packed = entries.groupBy(F.pmod(F.xxhash64("c"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("catalog_name", "sector", "c")).alias("entries")).select("entries")
    n = F.col("n")

    def rank(entry: Column) -> Column:
        contains = (n != "") & (entry["c"] != "") & (n.contains(entry["c"]) | entry["c"].contains(n))
        kind = F.when(n == entry["c"], F.lit(0)).when(contains, F.lit(1))
        return F.when(kind.isNotNull(), F.struct(kind.alias("kind"), entry["catalog_name"].alias("catalog_name"), entry["sector"].alias("sector")))

    ranked = names.crossJoin(packed).select("n", F.array_min(F.transform("entries", rank)).alias("best")).where("best is not null")
    best = broadcast_if_small(ranked.groupBy("n").agg(F.min("best").alias("best")))
    return recs.withColumn("n", norm_name(F.col("empresa"))).join(best, "n", "left").select(
        "record_id",
        "empresa",
        F.col("best.catalog_name").alias("catalog_name"),
        F.col("best.sector").alias("sector"),
        F.when(F.col("best.kind") == 0, F.lit("exact")).when(F.col("best.kind") == 1, F.lit("contains")).alias("match"),
    )


ENRICH_SECTOR_SQL = r"""
WITH s AS (SELECT DISTINCT ON (record_id) record_id, vaga.empresa AS empresa,
                  lower(regexp_replace(vaga.empresa, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS n FROM silver_postings),
c AS (SELECT name, sector, lower(regexp_replace(name, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS c FROM company_catalog),
m AS (SELECT s.record_id, c.name, c.sector, CASE WHEN s.n = c.c THEN 0 ELSE 1 END AS k
      FROM s JOIN c ON s.n = c.c OR (s.n <> '' AND c.c <> '' AND (contains(s.n, c.c) OR contains(c.c, s.n)))),
b AS (SELECT record_id, arg_min(name, (k, name)) AS catalog_name, arg_min(sector, (k, name)) AS sector,
             min(k) AS k FROM m GROUP BY record_id)
SELECT s.record_id, s.empresa, b.catalog_name, b.sector,
       CASE b.k WHEN 0 THEN 'exact' WHEN 1 THEN 'contains' END AS match
FROM s LEFT JOIN b ON s.record_id = b.record_id
"""


# --------------------------------------------------------------------------- jobs over a lake folder


def _latest_collection(silver: DataFrame) -> dt.date:
    """As-of date of a load when none is given: the latest collection date in silver."""
    row = silver.agg(F.max("vaga.data_coleta").alias("d")).first()
    return row["d"] if row and row["d"] is not None else dt.date(1970, 1, 1)


def upsert_companies_job(spark: SparkSession, root: str) -> DataFrame:
    silver = table(spark, root, "silver_postings")
    return upsert_companies(table(spark, root, "dim_empresa"), silver, _latest_collection(silver))


def upsert_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_locations(table(spark, root, "dim_localidade"), table(spark, root, "silver_postings"))


def upsert_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_calendar(table(spark, root, "dim_tempo"))


def load_silver(spark: SparkSession, silver: DataFrame, star: dict[str, DataFrame], out: str,
                as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """Upsert the three dimensions of ``star`` from ``silver`` and append new facts, writing under ``out``.

    ``out`` is a new folder for the next version of the star; nothing in it is
    replaced (writing a dimension that is already there is an error). Dimensions
    are written before facts, so a fact never points at a member that was not
    written. Rows that cannot load go to ``out/quarantine``. Returns the written
    tables and the new fact rows, read back from storage.
    """
    fact = star["fact_vagas"]
    as_of = as_of or _latest_collection(silver)
    companies = upsert_companies(star["dim_empresa"], silver, as_of)
    places = upsert_locations(star["dim_localidade"], silver)
    days = silver.select(F.coalesce(F.col("vaga.data_coleta"), F.lit(as_of).cast("date")).alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")
    ).first()
    lo = min(days["lo"] or as_of, CALENDAR_START)
    hi = max(days["hi"] or as_of, CALENDAR_END)
    calendar = upsert_calendar(star["dim_tempo"], lo, hi)
    companies.write.mode("errorifexists").parquet(f"{out}/dim_empresa")
    places.write.mode("errorifexists").parquet(f"{out}/dim_localidade")
    calendar.write.mode("errorifexists").parquet(f"{out}/dim_tempo")
    companies = spark.read.parquet(f"{out}/dim_empresa")
    places = spark.read.parquet(f"{out}/dim_localidade")
    new, bad = load_facts(silver, fact, companies, places, as_of, stage=f"{out}/staging/facts")
    new.write.mode("append").parquet(f"{out}/fact_vagas_new")
    write_quarantine(bad, f"{out}/quarantine", F.col("reason"))
    added = spark.read.parquet(f"{out}/fact_vagas_new")
    return {
        "dim_empresa": companies,
        "dim_localidade": places,
        "dim_tempo": spark.read.parquet(f"{out}/dim_tempo"),
        "fact_new": added,
        "fact_vagas": fact.select(*FACT_COLUMNS).unionByName(added),
    }


STAR_TABLES = ("fact_vagas", "dim_empresa", "dim_localidade", "dim_tempo")


def load_star(spark: SparkSession, root: str, out: str, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """Load the silver table of ``root`` into a copy of its star under ``out``."""
    star = {name: table(spark, root, name) for name in STAR_TABLES}
    return load_silver(spark, table(spark, root, "silver_postings"), star, out, as_of)


def load_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """New fact rows of one load into a copy of the star (the input folder is not changed)."""
    return load_star(spark, root, run_folder(spark, "gold"))["fact_new"]


def load_gold_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the star after one load: each dimension and the fact table, before and after."""
    out = run_folder(spark, "gold")
    star = load_star(spark, root, out)
    counts = None
    for name in ("dim_empresa", "dim_localidade", "dim_tempo", "fact_vagas"):
        before = table(spark, root, name).agg(F.count(F.lit(1)).alias("rows_before"))
        after = star[name].agg(F.count(F.lit(1)).alias("rows_after"))
        row = before.crossJoin(after).select(F.lit(name).alias("table"), "rows_before", "rows_after")
        counts = row if counts is None else counts.unionByName(row)
    return counts.withColumn("added", F.col("rows_after") - F.col("rows_before"))


def enrich_sector_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich_sector(table(spark, root, "silver_postings"), table(spark, root, "company_catalog"))


def company_catalog_view_job(spark: SparkSession, root: str) -> DataFrame:
    return company_catalog_view(table(spark, root, "company_catalog"))
