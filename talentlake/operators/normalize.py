"""Normalisers: role, seniority and location labels as Spark column expressions.

Each rule set is an ordered list in ``functions.rules``; the first rule that matches
wins. Every expression is a chain of built-in ``rlike`` / ``regexp_*`` / map
lookups, so classification runs inside whole-stage code generation with no Python
worker.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import rules
from talentlake.functions.text import first_matching, matches_any, nonempty, strip, title_case
from talentlake.operators.postings import once
from talentlake.session import table


def _map(d: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in d.items()))


# Literal maps are built when a plan is built (a Column needs an active session).
def state_name_map() -> Column:
    return _map(rules.STATE_NAMES)


def region_map() -> Column:
    return _map(rules.REGION_BY_STATE)


def city_alias_map() -> Column:
    return _map(rules.CITY_ALIASES)


def region_of(state: Column) -> Column:
    """Region of a Brazilian state code, else null."""
    return F.try_element_at(region_map(), state)


def is_state_code(col: Column) -> Column:
    return F.coalesce(col.isin(rules.STATE_CODES), F.lit(False))


# --------------------------------------------------------------------------- role and seniority


def title_role(title: Column) -> Column:
    """One of nine roles, or ``Outro``; the first matching role in the fixed order wins."""
    return first_matching(F.lower(strip(title)), rules.TITLE_RULES, rules.OTHER_ROLE)


def seniority(text: Column, years: Column | None = None) -> Column:
    """Seniority from keywords in the text, else from years of experience, else unknown."""
    if years is None:
        fallback: Column = F.lit(rules.UNKNOWN_SENIORITY)
    else:
        fallback = (
            F.when(years.isNull(), F.lit(rules.UNKNOWN_SENIORITY))
            .when(years <= rules.YEARS_JUNIOR_MAX, F.lit("Junior"))
            .when(years <= rules.YEARS_PLENO_MAX, F.lit("Pleno"))
            .otherwise(F.lit("Senior"))
        )
    return first_matching(F.lower(strip(text)), rules.SENIORITY_RULES, fallback)


def classify_titles(df: DataFrame, title: str = "title") -> DataFrame:
    """Add ``titulo_normalizado`` from a title column."""
    return df.withColumn("titulo_normalizado", title_role(F.col(title)))


def classify_seniority(df: DataFrame, text: str = "title", years: str | None = None) -> DataFrame:
    """Add ``senioridade`` from a text column and an optional years-of-experience column."""
    return df.withColumn("senioridade", seniority(F.col(text), F.col(years) if years else None))


# --------------------------------------------------------------------------- locations


def _label_parts(s: Column) -> Column:
    """Non-empty parts of a stripped label: ``-`` and ``/`` as commas, a trailing Brasil / Brazil / BR dropped."""
    commas = F.regexp_replace(s, r"(?U)\s*/\s*|\s+-\s*|-\s+|-(?=\p{Lu}{2}\b)", ", ")
    bare = F.regexp_replace(commas, r"(?iU),?\s*(brasil|brazil|br)\s*$", "")
    return F.filter(F.transform(F.split(bare, ","), lambda p: strip(p)), lambda p: p != "")


def _place_from_parts(label: Column, s: Column, remote: Column, parts: Column) -> Column:
    n = F.size(parts)
    p0, p1 = F.get(parts, 0), F.get(parts, 1)
    # Two states share their name with their capital, which a lone name more often means.
    named_state = F.when(~F.lower(p0).isin(list(rules.CITY_ALIASES)), F.try_element_at(state_name_map(), F.lower(p0)))
    one_state = F.when(is_state_code(F.upper(p0)), F.upper(p0)).otherwise(named_state)
    two_state_raw = F.upper(p1)
    two_state = F.when(is_state_code(two_state_raw), two_state_raw).otherwise(
        F.try_element_at(state_name_map(), F.lower(two_state_raw))
    )
    p0_lower = F.lower(p0)
    two_city = F.when(p0_lower.isin(list(rules.CITY_ALIASES)), F.try_element_at(city_alias_map(), p0_lower)).otherwise(
        title_case(p0)
    )
    parsed = label.isNotNull() & (s != "") & ~remote
    cidade = F.when(parsed & (n == 1) & one_state.isNull(), p0).when(parsed & (n >= 2), two_city)
    estado = F.when(parsed & (n == 1), one_state).when(parsed & (n >= 2), two_state)
    return F.struct(
        cidade.alias("cidade"),
        estado.alias("estado"),
        F.lit("Brasil").alias("pais"),
        region_of(estado).alias("regiao"),
        (label.isNotNull() & remote).alias("is_remote"),
    )


def parse_location(label: Column) -> Column:
    """Parse a free-text place label into ``struct(cidade, estado, pais, regiao, is_remote)``.

    A remote marker sets ``is_remote`` and stops. Otherwise ``-`` and ``/`` become
    commas, a trailing Brasil / Brazil / BR is dropped, and the non-empty parts are
    read: one part is a state when it is a state's code or name, else a city as written;
    with more parts the second is a state by code or name and the first a city by
    alias, else title-cased. Over a table prefer ``with_parsed_location``, which
    splits each label once.
    """
    s = strip(label)
    return _place_from_parts(label, s, matches_any(s, rules.LOCATION_REMOTE_MARKERS), _label_parts(s))


def with_parsed_location(df: DataFrame, label: Column, name: str) -> DataFrame:
    """Add column ``name`` with the parsed place of ``label``, splitting each label once.

    The stripped label, its remote test and its parts are columns of their own, so
    the many reads of the parts do not repeat the regular expressions.
    """
    staged = (
        df.withColumn("__loc_label", label)
        .withColumn("__loc_s", strip(F.col("__loc_label")))
        .withColumn("__loc_remote", matches_any(F.col("__loc_s"), rules.LOCATION_REMOTE_MARKERS))
        .withColumn("__loc_parts", _label_parts(F.col("__loc_s")))
    )
    place = _place_from_parts(F.col("__loc_label"), F.col("__loc_s"), F.col("__loc_remote"), F.col("__loc_parts"))
    return staged.withColumn(name, place).drop("__loc_label", "__loc_s", "__loc_remote", "__loc_parts")


def standardize_location(cidade: Column, estado: Column, pais: Column) -> Column:
    """Canonical ``struct(cidade, estado, pais, regiao)`` from stored city, state and country."""
    st_upper, st_lower = F.upper(strip(estado)), F.lower(strip(estado))
    state = F.when(estado.isNull() | (estado == ""), F.lit(None)).when(
        is_state_code(st_upper), st_upper
    ).when(F.try_element_at(state_name_map(), st_lower).isNotNull(), F.try_element_at(state_name_map(), st_lower)).when(
        F.char_length(estado) == 2, st_upper
    ).otherwise(estado)
    c_lower = F.lower(strip(cidade))
    alias = F.try_element_at(city_alias_map(), c_lower)
    city = F.when(cidade.isNull() | (cidade == ""), F.lit(None)).when(alias.isNotNull(), alias).otherwise(
        title_case(cidade)
    )
    country = F.when(pais.isNull() | (pais == ""), F.lit("Brasil")).otherwise(pais)
    return F.struct(
        city.alias("cidade"), state.alias("estado"), country.alias("pais"), region_of(state).alias("regiao")
    )


def _mined_place(words: Column, state: Column, text: Column) -> Column:
    """The place that ``words`` before a state name: a known city at their end, else all of them."""
    known = nonempty(F.regexp_extract(F.lower(words), rules.CITY_AT_END, 1))
    city = F.coalesce(F.try_element_at(city_alias_map(), known), nonempty(words))
    return F.struct(
        city.alias("cidade"), nonempty(state).alias("estado"), F.lit("Brasil").alias("pais"), region_of(state).alias("regiao"),
        matches_any(text, rules.LOCATION_REMOTE_MARKERS).alias("is_remote"))


def mine_location(text: Column) -> Column:
    """Find a city and its state in free text: ``struct(cidade, estado, pais, regiao, is_remote)``.

    The first capitalised words that the code of a state follows count, as in ``Curitiba, PR`` or ``Recife/PE``.
    Remote mentions only set the flag.
    """
    return _mined_place(F.regexp_extract(text, rules.PLACE_IN_TEXT, 1), F.regexp_extract(text, rules.PLACE_IN_TEXT, 2), text)


def with_mined_location(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name`` with the place found in ``text``; what the search finds is read from columns of its own."""
    found = df.withColumn("__mine_city", F.regexp_extract(text, rules.PLACE_IN_TEXT, 1)).withColumn(
        "__mine_state", F.regexp_extract(text, rules.PLACE_IN_TEXT, 2))
    return found.withColumn(name, _mined_place(F.col("__mine_city"), F.col("__mine_state"), text)).drop("__mine_city", "__mine_state")


def resolve_locations(df: DataFrame, label: str = "location") -> DataFrame:
    """Add ``cidade``, ``estado``, ``pais``, ``regiao`` and ``is_remote`` parsed from a label column."""
    return with_parsed_location(df, F.col(label), "__loc").select("*", "__loc.*").drop("__loc")


def standardize_locations(silver: DataFrame) -> DataFrame:
    """Silver records with canonical city, state and country and the region."""
    loc = F.col("vaga.localidade")
    std = standardize_location(loc["cidade"], loc["estado"], loc["pais"])
    return once(silver).select(
        "record_id",
        loc["cidade"].alias("cidade_original"),
        loc["estado"].alias("estado_original"),
        loc["pais"].alias("pais_original"),
        std["cidade"].alias("cidade"),
        std["estado"].alias("estado"),
        std["pais"].alias("pais"),
        std["regiao"].alias("regiao"),
    )


def mine_locations(df: DataFrame, text_cols: list[str]) -> DataFrame:
    """Add the place and remote flag found in the given free-text columns."""
    text = F.concat_ws(" ", *[F.col(c) for c in text_cols])
    return with_mined_location(df.withColumn("__text", text), F.col("__text"), "__loc").select(
        "*", "__loc.*").drop("__loc", "__text")


# --------------------------------------------------------------------------- jobs over a lake folder


def classify_titles_job(spark: SparkSession, root: str) -> DataFrame:
    bronze = once(table(spark, root, "bronze_postings"))
    return classify_titles(bronze.select("record_id", "title"))


def classify_seniority_job(spark: SparkSession, root: str) -> DataFrame:
    bronze = once(table(spark, root, "bronze_postings")).select("record_id", "title")
    years = once(table(spark, root, "silver_postings")).select(
        "record_id", F.col("vaga.anos_experiencia_min").alias("anos_experiencia_min")
    )
    joined = bronze.join(years, "record_id", "left")
    return classify_seniority(joined, "title", "anos_experiencia_min")


def resolve_locations_job(spark: SparkSession, root: str) -> DataFrame:
    bronze = once(table(spark, root, "bronze_postings")).select("record_id", "location")
    return resolve_locations(bronze)


def standardize_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return standardize_locations(table(spark, root, "silver_postings"))


def mine_locations_job(spark: SparkSession, root: str) -> DataFrame:
    bronze = once(table(spark, root, "bronze_postings")).select("record_id", "title", "description")
    return mine_locations(bronze, ["title", "description"]).drop("description")
