"""Benchmark passages in training texts, found with a full-text index of each shard of the corpus.

Test items are cut into phrases of consecutive words. Each shard of training texts becomes an
FM-index over the words that the phrases use; all other words can't be part of a match and separate
what is indexed. Phrases are searched backwards, their occurrences located, and the overlapping ones
merged into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm import words
from talentlake.llm.fm_index import FMIndex
from talentlake.session import table

WINDOW = 13
#: Test texts that tasks hold at a time; a larger benchmark is searched in several rounds.
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 2 << 20


@dataclass
class Phrases:
    """Phrases of a block of test items, as symbols of their own vocabulary."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def cut_phrases(ids: list, texts: pa.Array, window: int) -> Phrases:
    """Every run of ``window`` words of an item; an item of fewer words is one phrase."""
    found: dict[int, dict[tuple, set]] = {}
    vocabulary = np.zeros(0, dtype=np.uint64)
    hashed = []
    for block in words.word_blocks(texts, words.ALPHANUMERIC):
        vocabulary = np.union1d(vocabulary, block.hashes)
        hashed += [(ids[block.first_row + row], block.hashes[block.of(row)]) for row in range(block.rows)]
    for name, part in hashed:
        symbols = np.searchsorted(vocabulary, part) + 1
        length = min(window, len(symbols))
        for start in range(len(symbols) - length + 1 if length else 0):
            found.setdefault(length, {}).setdefault(tuple(symbols[start : start + length].tolist()), set()).add(str(name))
    return Phrases(
        vocabulary,
        {length: np.array(list(phrases), dtype=np.int64) for length, phrases in found.items()},
        {length: [sorted(names) for names in phrases.values()] for length, phrases in found.items()},
    )


def _occurrences(block: words.Words, phrases: Phrases) -> Iterator[tuple[np.ndarray, int, list[list[str]]]]:
    """First words of the occurrences in a shard, their length, and the items they come from."""
    if not len(phrases.vocabulary) or not len(block.hashes):
        return
    at = np.minimum(np.searchsorted(phrases.vocabulary, block.hashes), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[at] == block.hashes, at + 1, 0)
    # Runs of known words that are long enough for a phrase, none reaching over the end of a text.
    known = symbols > 0
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    edges = block.limits[block.limits < len(symbols)]
    begins[edges] = known[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return
    stops = np.minimum(np.append(starts[1:], len(symbols)), len(symbols))
    gaps = np.flatnonzero(~known)
    following = np.searchsorted(gaps, starts)
    stops = np.minimum(stops, np.append(gaps, len(symbols))[following])
    long_enough = stops - starts >= min(phrases.by_length)
    starts, lengths = starts[long_enough], (stops - starts)[long_enough]
    if not len(starts):
        return
    # Each run keeps its words behind one separator; a last separator ends the sequence.
    ends = np.cumsum(lengths + 1)
    sequence = np.zeros(int(ends[-1]) + 1, dtype=np.int64)
    source = np.full(len(sequence), -1, dtype=np.int64)
    inside = np.arange(int(lengths.sum())) + np.repeat(np.arange(len(starts)) + 1, lengths)
    source[inside] = inside - np.repeat(ends - lengths, lengths) + np.repeat(starts, lengths)
    sequence[inside] = symbols[source[inside]]
    index = FMIndex(sequence, len(phrases.vocabulary))
    for length, searched in phrases.by_length.items():
        which, positions = index.search(searched)
        yield source[positions], length, [phrases.items[length][w] for w in which]


def _search(phrases: Phrases, last: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            earlier = batch.column(3).to_pylist()
            named = batch.column(4).to_pylist()
            for block in words.word_blocks(batch.column(1), words.ALPHANUMERIC, SHARD_BYTES):
                edges = np.zeros(len(block.hashes) + 1, dtype=np.int64)
                names: dict[int, set] = {}
                for starts, length, owners in _occurrences(block, phrases):
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + length, -1)
                    for row, owner in zip(np.searchsorted(block.limits, starts, side="right") - 1, owners, strict=True):
                        names.setdefault(int(row), set()).update(owner)
                for row in range(block.rows):
                    for start, end in earlier[block.first_row + row] or ():
                        edges[block.limits[row] + start] += 1
                        edges[block.limits[row] + end] -= 1
                hit = np.cumsum(edges[:-1]) > 0
                before = words.characters(block.text) if last and hit.any() else None
                for row in range(block.rows):
                    part = block.of(row)
                    counts.append((part.stop - part.start, int(hit[part].sum())))
                    change = np.flatnonzero(np.diff(np.concatenate([[False], hit[part], [False]]).astype(np.int8)))
                    limits = change.reshape(-1, 2)
                    if last and len(limits):
                        chars = before[np.stack([block.starts[part][limits[:, 0]], block.ends[part][limits[:, 1] - 1]], axis=1)]
                        limits = chars - before[block.text_at[row]]
                    spans.append(limits.tolist())
                    items.append(sorted(names.get(row, set()) | set(named[block.first_row + row] or ())))
            empty = pa.array([""] * len(counts)) if last else batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), empty, pa.array([{"words": w, "hit": h} for w, h in counts], pa.struct([("words", pa.int64()), ("hit", pa.int64())])),
                 pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))],
                names=["id", "content", "counts", "spans", "items"],
            )

    return search


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Find the words of each text that lie in a passage of ``window`` words from a test item.

    Returns a row for each input row: the id, ``n_words``, ``n_hit``, ``spans`` (what to remove: pairs
    of code points, the end exclusive, merged and in order) and ``items`` (ids of the test items found,
    sorted as strings). A text or item without words, or null, matches nothing; a null item id reads
    ``None``; repeated rows stay; without test items nothing is hit; other columns are ignored.

    Nothing is shuffled: texts are searched where they are read.
    """
    kind = docs.schema[id_col].dataType
    fields = [
        ("id", kind), ("content", T.StringType()),
        ("counts", T.StructType([T.StructField("words", T.LongType()), T.StructField("hit", T.LongType())])),
        ("spans", T.ArrayType(T.ArrayType(T.LongType()))), ("items", T.ArrayType(T.StringType())),
    ]
    schema = T.StructType([T.StructField(*f) for f in fields])
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.coalesce(F.col(item_text_col).cast("string"), F.lit("")).alias("content"))
    total = items.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    rounds = 1 + total // BLOCK_BYTES
    found = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("content"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in fields[2:]),
    )
    for i in range(rounds):
        block = items.where(F.pmod(F.xxhash64("id", "content"), F.lit(rounds)) == i).toArrow().combine_chunks()
        texts = pa.array(block.column("content").to_pylist(), pa.string())
        phrases = cut_phrases(block.column("id").to_pylist(), texts, window)
        found = found.mapInArrow(_search(phrases, last=i == rounds - 1), schema)
    return found.select(
        F.col("id").alias(id_col), F.col("counts.words").alias("n_words"), F.col("counts.hit").alias("n_hit"), "spans", "items"
    )


def contaminated(n_words="n_words", n_hit="n_hit"):
    """A text is contaminated if at least one word in twenty lies in a test passage."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages per document: words hit, items found, and whether the document is contaminated."""
    found = benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans",
    )
