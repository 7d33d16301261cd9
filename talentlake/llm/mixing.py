"""Mixing documents so that domains reach target weights.

Domains are soft: a classifier learned from labelled documents gives every document a probability for
each domain. Rates, how often to use each document, start at one and follow the gradient of the squared
error between the expected tokens per domain and their targets; a rate never falls below zero. All
documents take part in every step, as one sum per domain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm.ngrams import class_profiles, gram_counts
from talentlake.llm.sampling import labelled_documents
from talentlake.llm.staging import staged
from talentlake.session import table

BUCKETS = 2048
#: Labelled texts that the classifier learns from, at most.
TRAINING_ROWS = 20_000
SHARPNESS = (10.0, 20.0, 40.0, 80.0, 160.0)
STEPS = 60
TOLERANCE = 1e-3

#: Shares of tokens from documents labelled as good (1) and poor (0) quality.
QUALITY_WEIGHTS = {"1": 0.95, "0": 0.05}


def _posteriors(texts: pa.Array, evidence: np.ndarray, sharpness: float) -> Iterator[np.ndarray]:
    for counts in gram_counts(texts, BUCKETS, letters_only=False):
        score = counts @ evidence / np.maximum(counts.sum(axis=1, keepdims=True), 1) * sharpness
        likely = np.exp(score - score.max(axis=1, keepdims=True))
        yield likely / likely.sum(axis=1, keepdims=True)


def fit_domains(training: DataFrame) -> tuple[list[str], np.ndarray, float]:
    """Learn domains from ``training`` (``label``, ``content``): names, evidence per n-gram, and sharpness.

    Sharpness says how far the evidence of an average n-gram moves the probabilities; of a few values,
    the one that makes the given labels likeliest is taken.
    """
    names, profiles = class_profiles(training, BUCKETS, letters_only=False)
    if not names:
        return [], np.zeros((BUCKETS, 0)), 1.0
    shares = (profiles + 0.05) / (profiles + 0.05).sum(axis=1, keepdims=True)
    evidence = np.log(shares).T - np.log(shares).mean(axis=0)[:, None]

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array([names.index(x) for x in batch.column(0).to_pylist()], dtype=np.int64)
            totals = []
            for sharpness in SHARPNESS:
                likely = np.concatenate([*_posteriors(batch.column(1), evidence, sharpness), np.zeros((0, len(names)))])
                totals.append(float(-np.log(np.maximum(likely[np.arange(len(labels)), labels], 1e-12)).sum()))
            yield pa.RecordBatch.from_arrays([pa.array(SHARPNESS), pa.array(totals)], names=["sharpness", "loss"])

    best = training.mapInArrow(losses, "sharpness double, loss double").groupBy("sharpness").agg(F.sum("loss").alias("loss")).orderBy("loss").first()
    return names, evidence, best["sharpness"]


def rate_of(domains: Column, gradients: list[list[float]]) -> Column:
    """The rate of a document after gradient steps, each moving it along its own domain probabilities."""
    rate = F.lit(1.0)
    for gradient in gradients:
        rate = F.greatest(F.lit(0.0), rate - sum(domains[i] * g for i, g in enumerate(gradient)))
    return rate


def fit_rates(members: DataFrame, targets: list[float]) -> list[list[float]]:
    """Gradient steps that bring the tokens of each domain to ``targets`` (shares of all tokens).

    ``members`` has ``tokens`` and ``domains``, an array of probabilities. Errors are relative to the
    tokens that a domain has, so small domains count as much as large ones. A domain that no document
    belongs to can't be filled and is left out.
    """
    have = now = _totals(members, [], len(targets))
    want = [sum(have) * target / sum(targets) for target in targets]
    gradients: list[list[float]] = []
    while len(gradients) < STEPS:
        errors = [(n - w, w) for n, w, h in zip(now, want, have, strict=True) if h > 0 and w > 0]
        if max((abs(error) / w for error, w in errors), default=0) < TOLERANCE:
            break
        gradients.append([(n - w) / h if h > 0 else 0.0 for n, w, h in zip(now, want, have, strict=True)])
        now = _totals(members, gradients, len(targets))
    return gradients


def _totals(members: DataFrame, gradients: list[list[float]], domains: int) -> list[float]:
    rated = members.select("tokens", "domains", rate_of(F.col("domains"), gradients).alias("rate"))
    row = rated.agg(*(F.sum(F.col("tokens") * F.col("domains")[i] * F.col("rate")) for i in range(domains))).first()
    return [float(x or 0) for x in row]


def mix_domains(
    docs: DataFrame, training: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add to each row of ``docs`` how often to use it so that domains get their share of all tokens.

    ``training`` (``label``, ``content``) shows what the domains look like; ``weights`` gives their target
    shares, zero for a domain that it leaves out. Returns all columns of ``docs`` and ``mix_tokens``
    (words), ``mix_domains`` (probability per domain name), ``mix_rate``, and ``mix_copies``, the rate
    rounded up or down by a hash of the id so that sums stay right. Null and empty texts have no tokens
    and rate one; without labelled texts every rate is one.
    """
    names, evidence, sharpness = fit_domains(training)
    added = [T.StructField("tokens", T.LongType()), T.StructField("domains", T.ArrayType(T.DoubleType()))]
    columns = [T.StructField(f"c{i}", field.dataType) for i, field in enumerate(docs.schema)]
    renamed = docs.toDF(*(column.name for column in columns))
    text_at, id_at = docs.columns.index(text_col), docs.columns.index(id_col)

    def classify(at: int, keep: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(at)
                likely = [row for part in _posteriors(texts, evidence, sharpness) for row in part.tolist()] if names else [[]] * len(batch)
                tokens = [len((text.as_py() or "").split()) for text in texts]
                own = list(zip(batch.schema.names, batch.columns, strict=True)) if keep else []
                yield pa.RecordBatch.from_pydict(dict(own) | {"tokens": pa.array(tokens, pa.int64()), "domains": pa.array(likely, pa.list_(pa.float64()))})

        return run

    members = staged(renamed.select(f"c{text_at}").mapInArrow(classify(0, keep=False), T.StructType(added)), "domain-members")
    targets = [weights.get(name, 0.0) for name in names]
    gradients = fit_rates(members, targets) if any(targets) else []
    rated = renamed.mapInArrow(classify(text_at, keep=True), T.StructType(columns + added))
    rated = rated.withColumn("rate", F.when(F.col("tokens") > 0, rate_of(F.col("domains"), gradients)).otherwise(F.lit(1.0)))
    lot = F.pmod(F.xxhash64(f"c{id_at}"), F.lit(1_000_003)) / 1_000_003
    keys = F.array(*(F.lit(name) for name in names)).cast("array<string>")
    return rated.select(
        *(F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)),
        F.col("tokens").alias("mix_tokens"),
        F.map_from_arrays(keys, "domains").alias("mix_domains"),
        F.col("rate").alias("mix_rate"),
        F.floor(F.col("rate") + lot).cast("int").alias("mix_copies"),
    )


def quality_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that good and poor ones reach their target shares of tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return mix_domains(docs, labelled_documents(docs, table(spark, folder, "labels"), "quality", TRAINING_ROWS), QUALITY_WEIGHTS).drop("text")
