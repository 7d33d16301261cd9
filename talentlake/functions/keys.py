"""Surrogate keys that are distinct, dense and above every existing key, without a global sort.

``row_number()`` over an unpartitioned window would pull every new row into one
task. Instead the new rows are spread over hash buckets; a count per bucket (at
most ``buckets`` rows) gives each bucket a starting offset, and rows are numbered
inside their bucket by a partitioned window. Numbering depends only on the data,
so a recomputed task after an executor loss assigns the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Enough buckets that numbering runs on many tasks at once; the offsets table has one row per bucket.
DEFAULT_BUCKETS = 4096


def assign_keys(new_rows: DataFrame, order: Sequence[str], key: str, base: DataFrame,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``key`` = base + 1, base + 2, ... to ``new_rows``, one per row.

    ``order`` must identify a row (it decides the numbering); ``base`` is a one-row
    frame with column ``base`` (the largest existing key, or 0).
    """
    b = int(buckets)
    ids = [F.col(c) for c in order]
    bucketed = new_rows.withColumn("__bucket", F.pmod(F.xxhash64(*ids), F.lit(b)).cast("int"))
    counts = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # At most ``buckets`` rows: a running sum over them is a small, bounded window.
    offsets = counts.select(
        "__bucket",
        (F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).join(F.broadcast(base.select(F.coalesce(F.col("base"), F.lit(0)).cast("bigint").alias("__base"))), how="cross")
    within = Window.partitionBy("__bucket").orderBy(*ids)
    return (
        bucketed.join(F.broadcast(offsets), "__bucket")
        .withColumn(key, (F.col("__base") + F.coalesce(F.col("__off"), F.lit(0)) + F.row_number().over(within)).cast("bigint"))
        .drop("__bucket", "__off", "__base")
    )


def max_key(df: DataFrame, key: str) -> DataFrame:
    """One-row frame with the largest ``key`` as ``base`` (0 when empty)."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("base"))
