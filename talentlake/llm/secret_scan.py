"""Secrets in texts, found once for each distinct content and rule version.

Texts are addressed by their content (SHA-256), so copies and earlier versions of a text are one blob.
A ledger remembers which blobs were scanned under which version of the rules; a run scans only the
blobs that the ledger lacks, adds them to it, and joins the findings back to every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.staging import staged
from talentlake.session import table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the given group of a match has to be."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
RULES_VERSION = "1"

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
LEDGER_SCHEMA = f"blob string, rules_version string, found {SPAN}"


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where ``rule`` matches: leftmost, non-overlapping spans in code points, the end exclusive.

    The pieces between the matches come from splitting at the same pattern, so adding up the lengths
    of pieces and matches gives the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = matches if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), matches.alias("hit"), values.alias("value")
    )
    empty = F.expr(f"cast(array() as {SPAN})")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        kept = F.when(F.length(part["value"]) >= rule.least, F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(kept, state["spans"]).alias("spans"))

    walked = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), walked).otherwise(empty)


def scan_blobs(blobs: DataFrame, rules=RULES, version: str = RULES_VERSION) -> DataFrame:
    """Scan each blob (``blob``, ``content``) with every rule; returns ledger rows, spans by position."""
    spans = F.concat(*(find_spans(F.col("content"), rule, rank) for rank, rule in enumerate(rules)))
    return blobs.select("blob", F.lit(version).alias("rules_version"), F.array_sort(spans).alias("found"))


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ledger: DataFrame | None = None,
    rules=RULES,
    version: str = RULES_VERSION,
) -> tuple[DataFrame, DataFrame]:
    """Find secrets in every row of ``docs``, scanning only contents that ``ledger`` doesn't know.

    Returns ``(findings, scanned)``. ``findings`` has a row for each input row: the id, ``blob`` and
    ``found``, the spans of the whole text. ``scanned`` holds the new ledger rows, to be appended to
    the ledger before the next run. A null text counts as empty; a null id is kept as it is; other
    columns are ignored; without rows both results are empty.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("blob"), text.alias("content"))
    known = spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger
    known = known.where(F.col("rules_version") == version).select("blob", "rules_version", "found")
    unseen = rows.select("blob", "content")
    if ledger is not None:
        unseen = unseen.join(known.select("blob"), "blob", "left_anti")
    blobs = unseen.groupBy("blob").agg(F.first("content").alias("content"))
    scanned = staged(scan_blobs(blobs, rules, version), "secret-ledger")
    hits = known.unionByName(scanned).where(F.size("found") > 0).select("blob", "found").dropDuplicates(["blob"])
    found = F.coalesce("found", F.expr(f"cast(array() as {SPAN})")).alias("found")
    findings = rows.select("id", "blob").join(hits, "blob", "left").select(F.col("id").alias(id_col), "blob", found)
    return findings, scanned


def count_kind(kind: str) -> Column:
    """How many of the spans in ``found`` are of one kind."""
    return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")


def secret_findings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by kind, the digest of their spans, and the spans as text."""
    findings, _ = scan_secrets(table(spark, folder, "documents"))
    written = F.concat_ws(
        ",", F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )
    counts = [count_kind(rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    return findings.select("doc_id", *counts, F.sha2(written, 256).alias("base_sha256"), written.alias("spans"))
