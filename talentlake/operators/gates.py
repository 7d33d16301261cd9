"""Quality gates that decide which postings are worth an alert.

Gate v1 (``gate_basic``) requires remote evidence and gives a relevance of 100, 80,
60 or 30 from the title and named technologies. Gate v2 (``gate_scored``) runs
screens in order and stops at the first rejection: required fields, the remote
screen (``screen_remote``), the location screen (``screen_location``), then a
relevance score, title points (``score_titles``) plus stack points
(``score_stack``), against a threshold. Flags are appended in the order the steps
run. Every rule is a column expression (the stack weights are unrolled into one
test per technology), and the screened text is a column of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import rules
from talentlake.functions.text import computed_once, matches_any, strip, with_computed
from talentlake.session import table


@dataclass(frozen=True)
class GateRules:
    """Vocabularies and weights of gate v2; the defaults are the shipped rule set."""

    remote_positive: list[str] = field(default_factory=lambda: list(rules.GATE2_REMOTE_POSITIVE))
    remote_negative: list[str] = field(default_factory=lambda: list(rules.GATE2_REMOTE_NEGATIVE))
    brazil_positive: list[str] = field(default_factory=lambda: list(rules.GATE2_BRAZIL_POSITIVE))
    brazil_negative: list[str] = field(default_factory=lambda: list(rules.GATE2_BRAZIL_NEGATIVE))
    target_roles: list[tuple[str, int]] = field(default_factory=lambda: [(t, rules.GATE2_ROLE_POINTS) for t in rules.GATE2_TARGET_ROLES])
    seniority_bonus: list[tuple[str, int]] = field(default_factory=lambda: list(rules.GATE2_SENIORITY_BONUS))
    junior_penalty: list[tuple[str, int]] = field(default_factory=lambda: list(rules.GATE2_JUNIOR_PENALTY))
    stack_points: list[tuple[str, int]] = field(default_factory=lambda: list(rules.GATE2_STACK_POINTS))
    title_cap: int = rules.GATE2_TITLE_CAP
    stack_cap: int = rules.GATE2_STACK_CAP
    threshold: int = rules.GATE2_THRESHOLD


DEFAULT_RULES = GateRules()


def rules_from_terms(terms: DataFrame) -> GateRules:
    """Gate v2 with the word lists and weights of a table (``rule_set``, ``ordinal``, ``term``, ``points``).

    The lists are kept by hand and become part of the plan, so they are read as a whole.
    """
    sets: dict[str, list[tuple[str, int]]] = {}
    for row in terms.select("rule_set", "ordinal", "term", "points").distinct().orderBy("rule_set", "ordinal", "term").collect():
        sets.setdefault(row["rule_set"], []).append((row["term"].lower(), row["points"]))
    words = lambda name: rules.whole_words(*(term for term, _ in sets.get(name, [])))
    return GateRules(
        remote_positive=words("remote"), remote_negative=words("office"), brazil_positive=words("brazil"), brazil_negative=words("abroad"),
        target_roles=sets.get("gate_role", []), seniority_bonus=sets.get("gate_bonus", []), junior_penalty=sets.get("gate_penalty", []),
        stack_points=sets.get("gate_stack", []))


def gate_text(title: Column, description: Column) -> Column:
    """Lower-cased title, a space and the description (the text every screen reads)."""
    return F.lower(F.concat(F.coalesce(strip(title), F.lit("")), F.lit(" "), F.coalesce(strip(description), F.lit(""))))


# --------------------------------------------------------------------------- screens


def remote_screen(text: Column, r: GateRules = DEFAULT_RULES) -> Column:
    """``struct(ok, flag)``: any on-site or hybrid pattern rejects; silence passes with a flag."""
    neg = matches_any(text, r.remote_negative, ignore_case=False)
    pos = matches_any(text, r.remote_positive, ignore_case=False)
    flag = (
        F.when(neg, F.lit("HYBRID_OR_PRESENTIAL_DETECTED"))
        .when(pos, F.lit("EXPLICIT_REMOTE_MENTION"))
        .otherwise(F.lit("NO_EXPLICIT_REMOTE_MENTION"))
    )
    return F.struct((~neg).alias("ok"), flag.alias("flag"))


def location_screen(text: Column, r: GateRules = DEFAULT_RULES) -> Column:
    """``struct(ok, flag)``: any foreign marker rejects, even beside a Brazilian one."""
    neg = matches_any(text, r.brazil_negative, ignore_case=False)
    pos = matches_any(text, r.brazil_positive, ignore_case=False)
    flag = (
        F.when(neg, F.lit("INTERNATIONAL_LOCATION"))
        .when(pos, F.lit("BRAZIL_LOCATION_CONFIRMED"))
        .otherwise(F.lit("REMOTE_NO_LOCATION_RESTRICTION"))
    )
    return F.struct((~neg).alias("ok"), flag.alias("flag"))


def names_term(text: Column, term: str) -> Column:
    """Whether ``text`` names the term as a word of its own: ``git`` isn't in ``digital``.

    Most texts don't have the term at all, so the expression runs only where a plain search finds it.
    """
    return F.coalesce(text.contains(term), F.lit(False)) & matches_any(text, rules.whole_words(term), ignore_case=False)


def _first_term(text: Column, terms: list[tuple[str, int]]) -> Column:
    """``struct(term, points)`` of the first term contained in ``text``, else null."""
    none = F.lit(None).cast("struct<term:string,points:int>")
    return F.coalesce(*[
        F.when(names_term(text, t), F.struct(F.lit(t).alias("term"), F.lit(p).alias("points"))) for t, p in terms
    ], none)


def title_score(title: Column, r: GateRules = DEFAULT_RULES) -> Column:
    """``struct(score, flags)``: role points plus seniority bonus plus junior penalty, clamped to 0..cap."""

    def scored(found: Column) -> Column:
        role, bonus, penalty = found["role"], found["bonus"], found["penalty"]
        raw = (
            F.coalesce(role["points"], F.lit(0))
            + F.coalesce(bonus["points"], F.lit(0))
            + F.coalesce(penalty["points"], F.lit(0))
        )
        flags = F.array_compact(F.array(
            F.concat(F.lit("ROLE_MATCH:"), role["term"]),
            F.concat(F.lit("SENIORITY:"), bonus["term"]),
            F.concat(F.lit("JUNIOR_PENALTY:"), penalty["term"]),
        ))
        return F.struct(F.greatest(F.lit(0), F.least(raw, F.lit(r.title_cap))).alias("score"), flags.alias("flags"))

    found = computed_once(F.lower(F.coalesce(strip(title), F.lit(""))), lambda t: F.struct(
        _first_term(t, r.target_roles).alias("role"),
        _first_term(t, r.seniority_bonus).alias("bonus"),
        _first_term(t, r.junior_penalty).alias("penalty"),
    ))
    return computed_once(found, scored)


def stack_score(text: Column, r: GateRules = DEFAULT_RULES) -> Column:
    """``struct(score, flags)``: weights of the technologies named, each once, capped; first five named in the flag.

    The text is searched once for each technology; the score and the flag are both read from what was found.
    """
    terms = F.array(*[
        F.when(names_term(text, t), F.struct(F.lit(t).alias("term"), F.lit(p).alias("points"))) for t, p in r.stack_points
    ]).cast("array<struct<term:string,points:int>>")

    def scored(found: Column) -> Column:
        total = F.aggregate(found, F.lit(0), lambda points, f: points + f["points"])
        flags = F.when(F.size(found) > 0, F.array(F.concat(
            F.lit("TECH_STACK:"), F.array_join(F.transform(F.slice(found, 1, 5), lambda f: f["term"]), ",")
        ))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.least(total, F.lit(r.stack_cap)).alias("score"), flags.alias("flags"))

    return computed_once(F.array_compact(terms), scored)


def gate_scored(df: DataFrame, title: str = "title", description: str = "description",
                r: GateRules = DEFAULT_RULES) -> DataFrame:
    """Add the gate v2 verdict: ``is_valid``, ``score``, ``rejection_reason``, ``flags`` and ``details``.

    Only postings that pass the screens are scored.
    """
    c = F.col
    missing = (F.coalesce(strip(c(title)), F.lit("")) == "") | (F.coalesce(strip(c(description)), F.lit("")) == "")
    screened = ~missing & c("__remote.ok") & c("__loc.ok")
    texts = with_computed(df, __text=gate_text(c(title), c(description)))
    screens = with_computed(texts, __remote=remote_screen(c("__text"), r), __loc=location_screen(c("__text"), r))
    staged = with_computed(
        screens, __title_s=F.when(screened, title_score(c(title), r)), __stack_s=F.when(screened, stack_score(c("__text"), r))
    )
    relevance = F.least(c("__title_s.score") + c("__stack_s.score"), F.lit(100))
    remote_ok, loc_ok = c("__remote.ok"), c("__loc.ok")
    score = F.when(missing | ~remote_ok | ~loc_ok, F.lit(0)).otherwise(relevance)
    reason = (
        F.when(missing, F.lit("MISSING_REQUIRED_FIELDS"))
        .when(~remote_ok, F.lit("NOT_TRULY_REMOTE"))
        .when(~loc_ok, F.lit("INVALID_LOCATION"))
        .when(relevance < r.threshold,
              F.format_string("LOW_RELEVANCE (score: %d < %d)", relevance, F.lit(r.threshold)))
    )
    flags = (
        F.when(missing, F.array(F.lit("NO_TITLE_OR_DESCRIPTION")))
        .when(~remote_ok, F.array(c("__remote.flag")))
        .when(~loc_ok, F.array(c("__remote.flag"), c("__loc.flag")))
        .otherwise(F.concat(F.array(c("__remote.flag"), c("__loc.flag")), c("__title_s.flags"), c("__stack_s.flags")))
    )
    details = F.when(~missing, F.struct(
        remote_ok.alias("remote_check"),
        F.when(remote_ok, loc_ok).alias("location_check"),
        F.when(remote_ok & loc_ok, relevance).alias("relevance_score"),
    ))
    return (
        staged.withColumn("score", score)
        .withColumn("rejection_reason", reason)
        .withColumn("is_valid", c("rejection_reason").isNull())
        .withColumn("flags", flags)
        .withColumn("details", details)
        .drop("__text", "__remote", "__loc", "__title_s", "__stack_s")
    )


# --------------------------------------------------------------------------- gate v1


def _any_of(col: Column, terms: list[str]) -> Column:
    return F.coalesce(*[F.when(col.contains(x), F.lit(True)) for x in terms], F.lit(False))


def gate_basic(df: DataFrame, title: str = "title", description: str = "description",
               work_model: str = "work_model", link_alive: str | None = None) -> DataFrame:
    """Add the gate v1 verdict: remote evidence (or a declared ``Remoto``) required, relevance 100/80/60/30."""
    c = F.col
    text = gate_text(c(title), c(description))
    t = F.lower(F.coalesce(c(title), F.lit("")))
    remote_text = matches_any(text, rules.GATE1_REMOTE_POSITIVE, ignore_case=False)
    declared = F.coalesce(c(work_model) == "Remoto", F.lit(False))
    relevance = (
        F.when(_any_of(t, rules.GATE1_TARGET_ROLES), F.lit(100))
        .when(t.contains("dados") | t.contains("data"), F.lit(80))
        .when(_any_of(text, rules.GATE1_TECHNOLOGIES), F.lit(60))
        .otherwise(F.lit(30))
    )
    broken = ~F.coalesce(c(link_alive), F.lit(True)) if link_alive else F.lit(False)
    reason = F.when(broken, F.lit("BROKEN_LINK")).when(~remote_text & ~declared, F.lit("NOT_REMOTE"))
    flags = F.when(broken, F.array().cast("array<string>")).when(
        ~remote_text, F.array(F.lit("NO_EXPLICIT_REMOTE_MENTION"))
    ).otherwise(F.array().cast("array<string>"))
    return (
        df.withColumn("rejection_reason", reason)
        .withColumn("score", F.when(reason.isNotNull(), F.lit(0)).otherwise(relevance))
        .withColumn("is_valid", F.col("rejection_reason").isNull())
        .withColumn("flags", flags)
    )


# --------------------------------------------------------------------------- silver inputs


def silver_gate_input(silver: DataFrame) -> DataFrame:
    """Silver records as gate input: original title, summary as description, declared work model."""
    return silver.select(
        "record_id",
        "seq",
        F.col("vaga.titulo_original").alias("title"),
        F.col("vaga.descricao_resumida").alias("description"),
        F.col("vaga.modelo_trabalho").alias("work_model"),
    ).dropDuplicates(["record_id"])


def gate_basic_job(spark: SparkSession, root: str) -> DataFrame:
    return gate_basic(silver_gate_input(table(spark, root, "silver_postings")))


def gate_scored_job(spark: SparkSession, root: str) -> DataFrame:
    return gate_scored(silver_gate_input(table(spark, root, "silver_postings")))


def _with_text(silver: DataFrame) -> DataFrame:
    """Gate input with the screened text computed once as a column."""
    return silver_gate_input(silver).withColumn("__text", gate_text(F.col("title"), F.col("description")))


def screen_remote_job(spark: SparkSession, root: str) -> DataFrame:
    s = _with_text(table(spark, root, "silver_postings"))
    r = remote_screen(F.col("__text"))
    return s.select("record_id", "title", r["ok"].alias("passes"), r["flag"].alias("flag"))


def screen_location_job(spark: SparkSession, root: str) -> DataFrame:
    s = _with_text(table(spark, root, "silver_postings"))
    r = location_screen(F.col("__text"))
    return s.select("record_id", "title", r["ok"].alias("passes"), r["flag"].alias("flag"))


def score_titles_job(spark: SparkSession, root: str) -> DataFrame:
    s = silver_gate_input(table(spark, root, "silver_postings"))
    r = title_score(F.col("title"))
    return s.select("record_id", "title", r["score"].alias("title_score"), r["flags"].alias("flags"))


def score_stack_job(spark: SparkSession, root: str) -> DataFrame:
    s = _with_text(table(spark, root, "silver_postings"))
    r = stack_score(F.col("__text"))
    return s.select("record_id", "title", r["score"].alias("stack_score"), r["flags"].alias("flags"))
