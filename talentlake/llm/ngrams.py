"""Hashed n-gram counts of texts, and profiles of labelled classes built from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 256

_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_ALL = np.arange(256, dtype=np.uint32)


def gram_counts(texts: pa.Array, buckets: int, letters_only: bool) -> Iterator[np.ndarray]:
    """Counts of hashed three-byte grams, a row for each text, some hundred texts at a time.

    Texts are lower-cased. With ``letters_only``, other characters count as spaces, and grams with more
    spaces than letters are left out. A long text is hashed a piece at a time.
    """
    table = _LETTERS if letters_only else _ALL
    piece = 1 << 20
    for first in range(0, len(texts), ROWS_AT_ONCE):
        part = texts.slice(first, ROWS_AT_ONCE)
        counts = np.zeros((len(part), buckets), dtype=np.float32)
        for row, text in enumerate(pc.cast(pc.utf8_lower(pc.fill_null(part, "")), pa.large_binary())):
            raw = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            for at in range(0, max(0, len(raw) - 2), piece):
                b = table[raw[at : at + piece + 2]]
                spaces = b == 32
                gram = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
                if letters_only:
                    gram = gram[spaces[:-2].astype(np.int8) + spaces[1:-1] + spaces[2:] < 2]
                hashed = (gram * np.uint32(0x9E3779B1)) >> np.uint32(15)
                counts[row] += np.bincount(hashed % buckets, minlength=buckets)
        yield counts


def class_profiles(sample: DataFrame, buckets: int, letters_only: bool) -> tuple[list[str], np.ndarray]:
    """Gram counts per label of ``sample`` (``label``, ``content``): the labels in order, a row for each.

    Each text weighs the same, whatever its length. What reaches the driver is labels times buckets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels, at = batch.column(0).to_pylist(), 0
            for counts in gram_counts(batch.column(1), buckets, letters_only):
                shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
                for row in shares:
                    totals[labels[at]] = totals.get(labels[at], 0) + row.astype(np.float64)
                    at += 1
        for label, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(used)), pa.array(used.astype(np.int32)), pa.array(total[used])], names=["label", "gram", "weight"])

    rows = sample.mapInArrow(count, "label string, gram int, weight double").groupBy("label", "gram").agg(F.sum("weight").alias("weight")).toPandas()
    labels = sorted(rows["label"].unique())
    profiles = np.zeros((len(labels), buckets))
    profiles[rows["label"].map({x: i for i, x in enumerate(labels)}).to_numpy(dtype=np.int64), rows["gram"].to_numpy(dtype=np.int64)] = rows["weight"]
    return labels, profiles
