"""Reports over the gold star: the six analytical views, rankings and sketches.

Every report reads the fact table and, where it needs labels, one dimension. The
fact table is the large side, so each report first aggregates facts by the
dimension key (Spark combines partial aggregates map-side, so a company or day that
holds a large share of the rows costs one hash-table entry per task) and only then
joins the small aggregated result to the dimension. Top-k reports use
``orderBy().limit()``, which Spark plans as a per-partition top-k plus one merge.

Each ``*_SQL`` constant states the same report in DuckDB SQL over views named like
the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions.rules import SENIORITY_LADDER
from talentlake.functions.text import norm_name
from talentlake.session import table

REMOTE = "Remoto"


def _pct(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double, rounded to one decimal, halves away from zero."""
    return F.round(F.lit(100.0) * part.cast("double") / whole.cast("double"), 1)


def _mean(col: str) -> tuple[Column, Column]:
    """Exact decimal sum and count of non-null values, for a mean taken later."""
    return F.sum(col).alias(f"{col}__sum"), F.count(col).alias(f"{col}__n")


def _mean_of(col: str) -> Column:
    return (F.col(f"{col}__sum").cast("double") / F.col(f"{col}__n")).alias(col)


# --------------------------------------------------------------------------- postings by role


def postings_by_title(fact: DataFrame) -> DataFrame:
    """Postings per role and seniority: counts, mean salaries and remote share."""
    return (
        fact.groupBy("titulo_normalizado", "senioridade")
        .agg(
            F.count(F.lit(1)).alias("total_vagas"),
            *_mean("salario_min"),
            *_mean("salario_max"),
            F.count_if(F.col("modelo_trabalho") == REMOTE).alias("vagas_remotas"),
        )
        .select(
            "titulo_normalizado",
            "senioridade",
            "total_vagas",
            _mean_of("salario_min").alias("salario_min_medio"),
            _mean_of("salario_max").alias("salario_max_medio"),
            "vagas_remotas",
            _pct(F.col("vagas_remotas"), F.col("total_vagas")).alias("pct_remoto"),
        )
    )


POSTINGS_BY_TITLE_SQL = """
SELECT titulo_normalizado, senioridade, count(*) AS total_vagas,
       avg(CAST(salario_min AS DOUBLE)) AS salario_min_medio,
       avg(CAST(salario_max AS DOUBLE)) AS salario_max_medio,
       count(*) FILTER (WHERE modelo_trabalho = 'Remoto') AS vagas_remotas,
       round(100.0 * count(*) FILTER (WHERE modelo_trabalho = 'Remoto') / count(*), 1) AS pct_remoto
FROM fact_vagas GROUP BY titulo_normalizado, senioridade
"""


def salary_ladder(fact: DataFrame) -> DataFrame:
    """Role-by-seniority salary table ordered by role, then the seniority ladder."""
    base = postings_by_title(fact).drop("vagas_remotas").withColumnRenamed("titulo_normalizado", "titulo")
    ladder = F.array_position(F.array(*[F.lit(s) for s in SENIORITY_LADDER]), F.col("senioridade"))
    rank = F.when(F.col("senioridade").isNull(), F.lit(len(SENIORITY_LADDER) + 2)).when(
        ladder > 0, ladder
    ).otherwise(F.lit(len(SENIORITY_LADDER) + 1))
    # One row per (role, seniority) label pair: a small, bounded set, so one ordered window is cheap.
    order = Window.orderBy(F.col("titulo").asc_nulls_last(), rank, F.col("senioridade").asc_nulls_last())
    return base.withColumn("posicao", F.row_number().over(order).cast("int"))


SALARY_LADDER_SQL = """
WITH t AS (
  SELECT titulo_normalizado AS titulo, senioridade, count(*) AS total_vagas,
         avg(CAST(salario_min AS DOUBLE)) AS salario_min_medio,
         avg(CAST(salario_max AS DOUBLE)) AS salario_max_medio,
         round(100.0 * count(*) FILTER (WHERE modelo_trabalho = 'Remoto') / count(*), 1) AS pct_remoto
  FROM fact_vagas GROUP BY titulo_normalizado, senioridade)
SELECT *, CAST(row_number() OVER (ORDER BY titulo ASC NULLS LAST,
    CASE senioridade WHEN 'Estagio' THEN 1 WHEN 'Junior' THEN 2 WHEN 'Pleno' THEN 3 WHEN 'Senior' THEN 4
      WHEN 'Lead' THEN 5 WHEN 'Staff' THEN 6 WHEN 'Principal' THEN 7 ELSE
      CASE WHEN senioridade IS NULL THEN 9 ELSE 8 END END,
    senioridade ASC NULLS LAST) AS INTEGER) AS posicao
FROM t
"""


def salary_ranking(fact: DataFrame, by: str = "senioridade") -> DataFrame:
    """Mean salaries per seniority (or role) where a maximum exists, highest mean maximum first."""
    if by not in ("senioridade", "titulo_normalizado"):
        raise ValueError("by must be 'senioridade' or 'titulo_normalizado'")
    grouped = (
        fact.filter(F.col("salario_max").isNotNull())
        .groupBy(F.col(by).alias("grupo"))
        .agg(F.count(F.lit(1)).alias("total_vagas"), *_mean("salario_min"), *_mean("salario_max"))
        .select(
            "grupo",
            "total_vagas",
            _mean_of("salario_min").alias("salario_min_medio"),
            _mean_of("salario_max").alias("salario_max_medio"),
        )
    )
    order = Window.orderBy(F.col("salario_max_medio").desc_nulls_last(), F.col("grupo").asc_nulls_last())
    return grouped.withColumn("posicao", F.row_number().over(order).cast("int"))


SALARY_RANKING_SQL = """
WITH g AS (
  SELECT senioridade AS grupo, count(*) AS total_vagas,
         avg(CAST(salario_min AS DOUBLE)) AS salario_min_medio,
         avg(CAST(salario_max AS DOUBLE)) AS salario_max_medio
  FROM fact_vagas WHERE salario_max IS NOT NULL GROUP BY senioridade)
SELECT *, CAST(row_number() OVER (ORDER BY salario_max_medio DESC NULLS LAST, grupo ASC NULLS LAST) AS INTEGER) AS posicao
FROM g
"""


# --------------------------------------------------------------------------- skills


def _skill_occurrences(fact: DataFrame) -> DataFrame:
    return fact.select(F.explode("skills").alias("skill")).filter(F.col("skill").isNotNull())


def skill_demand(fact: DataFrame) -> DataFrame:
    """Occurrences of each skill and their share of all postings (rows with no skills count)."""
    per_skill = _skill_occurrences(fact).groupBy("skill").agg(F.count(F.lit(1)).alias("ocorrencias"))
    total = fact.agg(F.count(F.lit(1)).alias("__total"))
    # The total is a one-row aggregate: joining it on no key broadcasts a single row.
    return per_skill.join(F.broadcast(total), how="inner", on=F.lit(True)).select(
        F.col("skill").alias("skill_nome"),
        F.lit("Geral").alias("skill_categoria"),
        "ocorrencias",
        _pct(F.col("ocorrencias"), F.col("__total")).alias("pct_vagas"),
    )


SKILL_DEMAND_SQL = """
WITH s AS (SELECT unnest(skills) AS skill FROM fact_vagas)
SELECT skill AS skill_nome, 'Geral' AS skill_categoria, count(*) AS ocorrencias,
       round(100.0 * count(*) / (SELECT count(*) FROM fact_vagas), 1) AS pct_vagas
FROM s WHERE skill IS NOT NULL GROUP BY skill
"""


def top_skills(fact: DataFrame, limit: int = 20, category: str | None = None) -> DataFrame:
    """The ``limit`` most frequent skills; any category other than ``Geral`` has no skills."""
    demand = skill_demand(fact).select(
        F.col("skill_nome").alias("nome"),
        F.col("skill_categoria").alias("categoria"),
        "ocorrencias",
        "pct_vagas",
    )
    if category is not None:
        demand = demand.filter(F.col("categoria") == F.lit(category))
    top = demand.orderBy(F.col("ocorrencias").desc(), F.col("nome").asc()).limit(int(limit))
    order = Window.orderBy(F.col("ocorrencias").desc(), F.col("nome").asc())
    return top.withColumn("posicao", F.row_number().over(order).cast("int"))


TOP_SKILLS_SQL = """
WITH s AS (SELECT unnest(skills) AS skill FROM fact_vagas),
d AS (SELECT skill AS nome, 'Geral' AS categoria, count(*) AS ocorrencias,
       round(100.0 * count(*) / (SELECT count(*) FROM fact_vagas), 1) AS pct_vagas
      FROM s WHERE skill IS NOT NULL GROUP BY skill)
SELECT *, CAST(row_number() OVER (ORDER BY ocorrencias DESC, nome ASC) AS INTEGER) AS posicao
FROM d ORDER BY ocorrencias DESC, nome ASC LIMIT 20
"""


def skill_cooccurrence(fact: DataFrame, anchor: str = "Python", k: int = 20) -> DataFrame:
    """Skills listed beside ``anchor``, weighted by how often the anchor repeats in the row."""
    weighted = fact.select(
        F.size(F.filter("skills", lambda s: s == F.lit(anchor))).alias("w"),
        F.filter("skills", lambda s: s.isNotNull() & (s != F.lit(anchor))).alias("others"),
    ).filter(F.col("w") > 0)
    return (
        weighted.select("w", F.explode("others").alias("skill"))
        .groupBy("skill")
        .agg(F.sum("w").cast("bigint").alias("ocorrencias"))
        .orderBy(F.col("ocorrencias").desc(), F.col("skill").asc())
        .limit(int(k))
    )


SKILL_COOCCURRENCE_SQL = """
WITH r AS (SELECT vaga_sk, skills,
                  len(list_filter(skills, lambda x: x = 'Python')) AS w FROM fact_vagas),
p AS (SELECT w, unnest(skills) AS skill FROM r WHERE w > 0)
SELECT skill, CAST(sum(w) AS BIGINT) AS ocorrencias FROM p
WHERE skill IS NOT NULL AND skill <> 'Python'
GROUP BY skill ORDER BY ocorrencias DESC, skill ASC LIMIT 20
"""


def approx_top_skills(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent skills with their counts.

    The skill vocabulary is small next to the postings, so exact per-skill counts
    cost one partially aggregated shuffle of at most one row per skill and task;
    exact counts satisfy any approximation bound.
    """
    return (
        _skill_occurrences(fact)
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("ocorrencias_approx"))
        .orderBy(F.col("ocorrencias_approx").desc(), F.col("skill").asc())
        .limit(int(k))
    )


def skill_trend_monthly(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Skill occurrences and postings per calendar month.

    Each fact row becomes one row per distinct skill carrying its occurrence count;
    since ``vaga_sk`` identifies a fact row, counting those rows per month and
    skill counts distinct postings without a distinct aggregate.
    """
    per_row = fact.select(
        "tempo_sk",
        F.explode(
            F.transform(
                F.array_distinct(F.filter("skills", lambda s: s.isNotNull())),
                lambda s: F.struct(
                    s.alias("skill"),
                    F.size(F.filter("skills", lambda x: x == s)).alias("n"),
                ),
            )
        ).alias("e"),
    )
    months = calendar.select("tempo_sk", "ano", "mes")
    return (
        per_row.join(months, "tempo_sk")
        .groupBy("ano", "mes", F.col("e.skill").alias("skill"))
        .agg(F.sum("e.n").cast("bigint").alias("ocorrencias"), F.count(F.lit(1)).alias("vagas"))
    )


SKILL_TREND_MONTHLY_SQL = """
WITH s AS (SELECT f.vaga_sk, t.ano, t.mes, unnest(f.skills) AS skill
           FROM fact_vagas f JOIN dim_tempo t ON f.tempo_sk = t.tempo_sk)
SELECT ano, mes, skill, count(*) AS ocorrencias, count(DISTINCT vaga_sk) AS vagas
FROM s WHERE skill IS NOT NULL GROUP BY ano, mes, skill
"""


# --------------------------------------------------------------------------- by dimension


def postings_by_company(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Postings per company and sector with mean maximum salary and distinct roles."""
    per_key = fact.groupBy("empresa_sk", "titulo_normalizado").agg(
        F.count(F.lit(1)).alias("n"), *_mean("salario_max")
    )
    dims = companies.select("empresa_sk", F.col("nome").alias("empresa"), "setor")
    return (
        per_key.join(dims, "empresa_sk")
        .groupBy("empresa", "setor")
        .agg(
            F.sum("n").alias("total_vagas"),
            F.sum("salario_max__sum").alias("salario_max__sum"),
            F.sum("salario_max__n").alias("salario_max__n"),
            F.count_distinct("titulo_normalizado").alias("cargos_diferentes"),
        )
        .select(
            "empresa",
            "setor",
            F.col("total_vagas").cast("bigint"),
            _mean_of("salario_max").alias("salario_max_medio"),
            "cargos_diferentes",
        )
    )


POSTINGS_BY_COMPANY_SQL = """
SELECT e.nome AS empresa, e.setor, count(*) AS total_vagas,
       avg(CAST(f.salario_max AS DOUBLE)) AS salario_max_medio,
       count(DISTINCT f.titulo_normalizado) AS cargos_diferentes
FROM fact_vagas f JOIN dim_empresa e ON f.empresa_sk = e.empresa_sk
GROUP BY e.nome, e.setor
"""


def weekly_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Postings collected and mean maximum salary per calendar year, month and ISO week."""
    per_day = fact.groupBy("tempo_sk").agg(F.count(F.lit(1)).alias("n"), *_mean("salario_max"))
    days = calendar.select("tempo_sk", "ano", "mes", "semana")
    return (
        per_day.join(days, "tempo_sk")
        .groupBy("ano", "mes", "semana")
        .agg(
            F.sum("n").cast("bigint").alias("vagas_coletadas"),
            F.sum("salario_max__sum").alias("salario_max__sum"),
            F.sum("salario_max__n").alias("salario_max__n"),
        )
        .select("ano", "mes", "semana", "vagas_coletadas", _mean_of("salario_max").alias("salario_medio"))
    )


WEEKLY_TREND_SQL = """
SELECT t.ano, t.mes, t.semana, count(*) AS vagas_coletadas,
       avg(CAST(f.salario_max AS DOUBLE)) AS salario_medio
FROM fact_vagas f JOIN dim_tempo t ON f.tempo_sk = t.tempo_sk
GROUP BY t.ano, t.mes, t.semana
"""


def postings_by_region(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Brazilian postings per region, state and city with mean salary and remote share."""
    per_place = fact.groupBy("localidade_sk").agg(
        F.count(F.lit(1)).alias("n"),
        *_mean("salario_max"),
        F.count_if(F.col("modelo_trabalho") == REMOTE).alias("remote"),
    )
    brazil = places.filter(F.col("pais") == "Brasil").select("localidade_sk", "regiao", "estado", "cidade")
    return (
        per_place.join(brazil, "localidade_sk")
        .groupBy("regiao", "estado", "cidade")
        .agg(
            F.sum("n").cast("bigint").alias("total_vagas"),
            F.sum("salario_max__sum").alias("salario_max__sum"),
            F.sum("salario_max__n").alias("salario_max__n"),
            F.sum("remote").alias("remote"),
        )
        .select(
            "regiao",
            "estado",
            "cidade",
            "total_vagas",
            _mean_of("salario_max").alias("salario_medio"),
            _pct(F.col("remote"), F.col("total_vagas")).alias("pct_remoto"),
        )
    )


POSTINGS_BY_REGION_SQL = """
SELECT l.regiao, l.estado, l.cidade, count(*) AS total_vagas,
       avg(CAST(f.salario_max AS DOUBLE)) AS salario_medio,
       round(100.0 * count(*) FILTER (WHERE f.modelo_trabalho = 'Remoto') / count(*), 1) AS pct_remoto
FROM fact_vagas f JOIN dim_localidade l ON f.localidade_sk = l.localidade_sk
WHERE l.pais = 'Brasil'
GROUP BY l.regiao, l.estado, l.cidade
"""


def postings_by_platform(fact: DataFrame) -> DataFrame:
    """Fact rows per platform plus an overall total (a one-level rollup)."""
    return (
        fact.rollup("plataforma")
        .agg(F.count(F.lit(1)).alias("total_vagas"), F.grouping("plataforma").alias("__g"))
        .select(
            F.when(F.col("__g") == 1, F.lit("all")).otherwise(F.lit("platform")).alias("level"),
            "plataforma",
            "total_vagas",
        )
    )


POSTINGS_BY_PLATFORM_SQL = """
SELECT 'platform' AS level, plataforma, count(*) AS total_vagas FROM fact_vagas GROUP BY plataforma
UNION ALL
SELECT 'all' AS level, NULL AS plataforma, count(*) AS total_vagas FROM fact_vagas
"""


def remote_share_by_role_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly remote share per role."""
    per_day = fact.groupBy("titulo_normalizado", "tempo_sk").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("modelo_trabalho") == REMOTE).alias("r")
    )
    return (
        per_day.join(calendar.select("tempo_sk", "ano", "mes"), "tempo_sk")
        .groupBy("titulo_normalizado", "ano", "mes")
        .agg(F.sum("n").cast("bigint").alias("total_vagas"), F.sum("r").cast("bigint").alias("vagas_remotas"))
        .withColumn("pct_remoto", _pct(F.col("vagas_remotas"), F.col("total_vagas")))
    )


REMOTE_SHARE_BY_ROLE_MONTH_SQL = """
SELECT f.titulo_normalizado, t.ano, t.mes, count(*) AS total_vagas,
       count(*) FILTER (WHERE f.modelo_trabalho = 'Remoto') AS vagas_remotas,
       round(100.0 * count(*) FILTER (WHERE f.modelo_trabalho = 'Remoto') / count(*), 1) AS pct_remoto
FROM fact_vagas f JOIN dim_tempo t ON f.tempo_sk = t.tempo_sk
GROUP BY f.titulo_normalizado, t.ano, t.mes
"""


def latest_postings(fact: DataFrame, companies: DataFrame, places: DataFrame, limit: int = 5,
                    platform: str | None = None) -> DataFrame:
    """Newest postings with company, city and state; a limit of 0 or less means 1000."""
    n = 1000 if limit <= 0 else int(limit)
    rows = fact
    if platform is not None:
        rows = rows.filter(F.col("plataforma") == F.lit(platform))
    newest = rows.select(
        "vaga_sk", "titulo_original", "empresa_sk", "localidade_sk", "plataforma", "data_coleta"
    ).orderBy(F.col("data_coleta").desc_nulls_last(), F.col("vaga_sk").desc()).limit(n)
    # Only the ``n`` newest rows meet the dimensions.
    joined = (
        newest.join(companies.select("empresa_sk", F.col("nome").alias("empresa")), "empresa_sk", "left")
        .join(places.select("localidade_sk", "cidade", "estado"), "localidade_sk", "left")
    )
    order = Window.orderBy(F.col("data_coleta").desc_nulls_last(), F.col("vaga_sk").desc())
    return joined.select(
        F.row_number().over(order).cast("int").alias("posicao"),
        "vaga_sk",
        "titulo_original",
        "empresa",
        "cidade",
        "estado",
        "plataforma",
        "data_coleta",
    )


LATEST_POSTINGS_SQL = """
WITH n AS (SELECT * FROM fact_vagas ORDER BY data_coleta DESC NULLS LAST, vaga_sk DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY n.data_coleta DESC NULLS LAST, n.vaga_sk DESC) AS INTEGER) AS posicao,
       n.vaga_sk, n.titulo_original, e.nome AS empresa, l.cidade, l.estado, n.plataforma, n.data_coleta
FROM n LEFT JOIN dim_empresa e ON n.empresa_sk = e.empresa_sk
       LEFT JOIN dim_localidade l ON n.localidade_sk = l.localidade_sk
"""


def skills_by_role(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent skills of each role, with their share of the role's postings.

    Occurrences are counted per (role, skill) with partial aggregation, and the
    top ``k`` per role is a ``row_number() <= k`` filter, which Spark applies per
    partition before the shuffle; a role with a large share of postings therefore
    never sends more than ``k`` rows per task.
    """
    postings = fact.groupBy("titulo_normalizado").agg(F.count(F.lit(1)).alias("vagas"))
    per_skill = (
        fact.select("titulo_normalizado", F.explode("skills").alias("skill"))
        .filter(F.col("skill").isNotNull())
        .groupBy("titulo_normalizado", "skill")
        .agg(F.count(F.lit(1)).alias("ocorrencias"))
    )
    order = Window.partitionBy("titulo_normalizado").orderBy(F.col("ocorrencias").desc(), F.col("skill").asc())
    top = per_skill.withColumn("posicao", F.row_number().over(order).cast("int")).filter(F.col("posicao") <= int(k))
    return top.join(postings, "titulo_normalizado").select(
        "titulo_normalizado", "posicao", "skill", "ocorrencias", _pct(F.col("ocorrencias"), F.col("vagas")).alias("pct_vagas")
    )


SKILLS_BY_ROLE_SQL = """
WITH p AS (SELECT titulo_normalizado, count(*) AS vagas FROM fact_vagas GROUP BY titulo_normalizado),
s AS (SELECT titulo_normalizado, unnest(skills) AS skill FROM fact_vagas),
c AS (SELECT titulo_normalizado, skill, count(*) AS ocorrencias FROM s WHERE skill IS NOT NULL
      GROUP BY titulo_normalizado, skill),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY titulo_normalizado ORDER BY ocorrencias DESC, skill) AS INTEGER)
             AS posicao FROM c)
SELECT r.titulo_normalizado, posicao, skill, ocorrencias, round(100.0 * ocorrencias / p.vagas, 1) AS pct_vagas
FROM r JOIN p ON r.titulo_normalizado IS NOT DISTINCT FROM p.titulo_normalizado WHERE posicao <= 10
"""


def hiring_companies_by_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Companies posting, postings and postings per company in each calendar month.

    Facts are first reduced to one row per (month, company) with its count (a
    partial aggregate after a broadcast join with the calendar), so counting those
    rows gives the distinct companies without a distinct aggregate.
    """
    months = calendar.select("tempo_sk", "ano", "mes")
    per_company = fact.select("tempo_sk", "empresa_sk").join(months, "tempo_sk").groupBy("ano", "mes", "empresa_sk").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_company.groupBy("ano", "mes")
        .agg(F.count(F.lit(1)).alias("empresas"), F.sum("n").cast("bigint").alias("vagas"))
        .withColumn("vagas_por_empresa", F.round(F.col("vagas") / F.col("empresas"), 2))
    )


HIRING_COMPANIES_BY_MONTH_SQL = """
SELECT t.ano, t.mes, count(DISTINCT f.empresa_sk) AS empresas, count(*) AS vagas,
       round(count(*) / count(DISTINCT f.empresa_sk), 2) AS vagas_por_empresa
FROM fact_vagas f JOIN dim_tempo t ON f.tempo_sk = t.tempo_sk
GROUP BY t.ano, t.mes
"""


# --------------------------------------------------------------------------- load checks


def duplicate_loads(fact: DataFrame) -> DataFrame:
    """Records loaded into the fact table more than once, with the key to keep."""
    return (
        fact.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("vaga_sk")).alias("vaga_sks"),
            F.min("vaga_sk").alias("keep_sk"),
        )
        .filter(F.col("copies") > 1)
    )


DUPLICATE_LOADS_SQL = """
SELECT record_id, count(*) AS copies, list_sort(list(vaga_sk)) AS vaga_sks, min(vaga_sk) AS keep_sk
FROM fact_vagas GROUP BY record_id HAVING count(*) > 1
"""


# --------------------------------------------------------------------------- sketches


def approx_salary_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the maximum salary per role (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col("salario_max").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        fact.filter(F.col("salario_max").isNotNull())
        .groupBy("titulo_normalizado")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
        .select(
            "titulo_normalizado",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
            "n",
        )
    )


def approx_distinct_companies(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct companies per platform, with exact posting counts.

    The two measures are two aggregates joined on the platform rather than one
    aggregate with a distinct count: a distinct count beside other aggregates
    makes Spark copy every row once per measure (an Expand), while here each
    measure reads only its columns and combines map-side.
    """
    rows = bronze.select(F.lower("platform").alias("platform"), norm_name(F.col("company")).alias("c"), "record_id")
    companies = rows.groupBy("platform").agg(F.approx_count_distinct("c", rsd).cast("bigint").alias("companies_approx"))
    postings = rows.select("platform", "record_id").distinct().groupBy("platform").agg(
        F.count(F.lit(1)).alias("postings")
    )
    return companies.join(postings, "platform", "full").select(
        "platform", F.coalesce("companies_approx", F.lit(0)).alias("companies_approx"),
        F.coalesce("postings", F.lit(0)).alias("postings"),
    )


# --------------------------------------------------------------------------- jobs over a lake folder


def postings_by_title_job(spark: SparkSession, root: str) -> DataFrame:
    return postings_by_title(table(spark, root, "fact_vagas"))


def salary_ladder_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_ladder(table(spark, root, "fact_vagas"))


def salary_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_ranking(table(spark, root, "fact_vagas"))


def skill_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return skill_demand(table(spark, root, "fact_vagas"))


def top_skills_job(spark: SparkSession, root: str) -> DataFrame:
    return top_skills(table(spark, root, "fact_vagas"))


def skill_cooccurrence_job(spark: SparkSession, root: str) -> DataFrame:
    return skill_cooccurrence(table(spark, root, "fact_vagas"))


def approx_top_skills_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_skills(table(spark, root, "fact_vagas"))


def skill_trend_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return skill_trend_monthly(table(spark, root, "fact_vagas"), table(spark, root, "dim_tempo"))


def postings_by_company_job(spark: SparkSession, root: str) -> DataFrame:
    return postings_by_company(table(spark, root, "fact_vagas"), table(spark, root, "dim_empresa"))


def weekly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_trend(table(spark, root, "fact_vagas"), table(spark, root, "dim_tempo"))


def postings_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return postings_by_region(table(spark, root, "fact_vagas"), table(spark, root, "dim_localidade"))


def postings_by_platform_job(spark: SparkSession, root: str) -> DataFrame:
    return postings_by_platform(table(spark, root, "fact_vagas"))


def remote_share_by_role_month_job(spark: SparkSession, root: str) -> DataFrame:
    return remote_share_by_role_month(table(spark, root, "fact_vagas"), table(spark, root, "dim_tempo"))


def latest_postings_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_postings(
        table(spark, root, "fact_vagas"), table(spark, root, "dim_empresa"), table(spark, root, "dim_localidade")
    )


def skills_by_role_job(spark: SparkSession, root: str) -> DataFrame:
    return skills_by_role(table(spark, root, "fact_vagas"))


def hiring_companies_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return hiring_companies_by_month(table(spark, root, "fact_vagas"), table(spark, root, "dim_tempo"))


def duplicate_loads_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_loads(table(spark, root, "fact_vagas"))


def approx_salary_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_salary_quantiles(table(spark, root, "fact_vagas"))


def approx_distinct_companies_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_companies(table(spark, root, "bronze_postings"))
