"""Bounded samples of labelled rows, for classifiers to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.staging import staged

#: Tasks that a sample is dealt out to.
PARTS = 24


def sampled(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of ``key``: the same ones in every run."""
    count = rows.count()
    share = min(1.0, size / max(count, 1))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_texts(rows: DataFrame, label: str, text: str) -> DataFrame:
    """A written sample with ``label`` (as text) and ``content``; rows that lack either are left out."""
    named = rows.select(F.col(label).cast("string").alias("label"), F.col(text).cast("string").alias("content"))
    return staged(named.dropna().repartition(PARTS), "labelled-sample")


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Texts of ``docs`` (``doc_id``, ``text``) with a label from ``labels``, about ``size`` at most."""
    chosen = sampled(labels.where(F.col(label).isNotNull()).select("doc_id", label), "doc_id", size)
    joined = docs.select("doc_id", F.col("text").alias("content")).join(F.broadcast(chosen), "doc_id")
    return labelled_texts(joined, label, "content")
