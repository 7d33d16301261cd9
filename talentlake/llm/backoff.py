"""Language-model scores of texts: a Katz backoff model over pairs of words.

Counts are discounted by Good-Turing estimates. What a discount takes from the followers of a word goes to
words that never follow it in the training texts, in proportion to their own probability; the backoff weight
makes each word's followers add up to one.

Texts are encoded in blocks of some million words. A block asks once for every distinct word, pair and
history it holds; the tables of totals are dealt out by hash, and each answers the blocks that asked. So the
shuffle carries each distinct pair of a block once, frequent words weigh no more than rare ones, and no task
holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm import words
from talentlake.llm.staging import staged
from talentlake.session import table

#: Words that are encoded together, unless one text has more.
BLOCK_WORDS = 1 << 21
#: The word that ends each text, and comes before the first one.
END = words.mix(np.array([0x656E64], dtype=np.uint64))[0]
#: What is counted: single words, pairs, and the followers of a word. Blocks of text come before all answers.
TEXTS, WORDS, PAIRS, FOLLOWERS = range(4)
#: Counts up to this one show how fast the number of words falls with their count.
SMALL_COUNTS = 10

_PARTS = "block long, kind int, bucket int, a binary, b binary, c binary"


def pack(values: np.ndarray) -> bytes:
    """Compress numbers, all first bytes before all second ones."""
    values = np.ascontiguousarray(values).reshape(-1)
    raw = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + (pa.compress(raw, codec="zstd", asbytes=True) if raw else b"")


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    raw = pa.decompress(data[8:], n * size, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(size, n).T).view(kind).reshape(n)


@dataclass(frozen=True)
class Spectrum:
    """How many words, or pairs, there are of each count: what Good-Turing estimates are made from."""

    slope: float
    total: int
    distinct: int
    unseen_share: float = 0.0
    unseen: float = 1.0

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """The share of each count that its discount leaves: below one, and close to it for frequent words."""
        return (1 + 1 / np.maximum(counts, 1)) ** (self.slope + 1)


def fitted_slope(numbers: dict[int, int]) -> float:
    """The slope of the line through ``numbers`` of words by count, both as logarithms; below -1 for any text."""
    found = [(np.log(r), np.log(n), n) for r, n in numbers.items() if r <= SMALL_COUNTS and n]
    if len(found) < 2:
        return -2.0
    x, y, weight = map(np.array, zip(*found, strict=True))
    return float(np.clip(np.polyfit(x, y, 1, w=np.sqrt(weight))[0], -4.0, -1.1))


@dataclass
class Block:
    """Some texts: the ``codes`` of their words, which number the ``vocabulary``, and where each text ends."""

    vocabulary: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    learned: np.ndarray

    def __post_init__(self) -> None:
        self.by_hash = np.argsort(self.vocabulary)
        before = np.empty_like(self.codes)
        before[1:] = self.codes[:-1]
        starts = np.cumsum(self.sizes) - self.sizes
        before[starts] = self.codes[starts + self.sizes - 1]
        hashed = words.mix(self.vocabulary[before] * np.uint64(0x9E3779B97F4A7C15) + self.vocabulary[self.codes])
        self.pairs, first, self.pair_of = np.unique(hashed, return_index=True, return_inverse=True)
        self.history, self.word = before[first], self.codes[first]

    def training_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the words, in the order of their hashes, and of the pairs."""
        weight = np.repeat(self.learned, self.sizes)
        singles = np.bincount(self.codes, weight, len(self.vocabulary)).astype(np.uint64)
        return singles[self.by_hash], np.bincount(self.pair_of, weight, len(self.pairs)).astype(np.uint64)

    def in_order(self, answers: np.ndarray) -> np.ndarray:
        """Answers for the words sorted by hash, in the order of the vocabulary."""
        out = np.empty_like(answers)
        out[self.by_hash] = answers
        return out


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: ``id``, ``content`` and ``learned`` come in."""
    number, pending = TaskContext.get().partitionId() << 32, []

    def written() -> pa.RecordBatch:
        nonlocal number
        ids, tokens, sizes, learned = zip(*pending, strict=True)
        pending.clear()
        vocabulary, codes, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        # Frequent words get small codes, which compress well.
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), dtype=np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        ids = pa.concat_arrays(ids)
        number += 1
        columns = [pa.array([number], pa.int64()), pa.array([TEXTS], pa.int32()), pa.array([0], pa.int32())]
        columns += [pa.array([pack(part)], pa.binary()) for part in (vocabulary[order], rank[codes], np.concatenate(sizes) * 2 + np.concatenate(learned))]
        return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)], names=["block", "kind", "bucket", "a", "b", "c", "ids"])

    held = 0
    for batch in batches:
        learned = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
        for part in words.word_blocks(batch.column(1), words.NON_SPACE):
            sizes = np.diff(part.limits) + 1
            rows = slice(part.first_row, part.first_row + part.rows)
            pending.append((batch.column(0).slice(part.first_row, part.rows), np.insert(part.hashes, part.limits[1:], END), sizes, learned[rows]))
            held += int(sizes.sum())
            if held >= BLOCK_WORDS:
                yield written()
                held = 0
    if pending:
        yield written()


def _block(row: dict) -> Block:
    marked = unpack(row["c"], np.int64)
    return Block(unpack(row["a"]), unpack(row["b"], np.uint32), marked >> 1, marked & 1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(j)[i].as_py() if name != "ids" else batch.column(j)[i].values for j, name in enumerate(batch.schema.names)}


def _part(block: int, kind: int, bucket: int, *data: np.ndarray) -> tuple:
    return (block, kind, bucket, *(pack(x) for x in data), *[None] * (3 - len(data)))


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=["block", "kind", "bucket", "a", "b", "c"])


def _asked(block: int, kind: int, buckets: int, keys: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
    """Cut sorted ``keys`` and their values by the bucket that answers them."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    for i in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[i], cuts[i + 1])
        yield _part(block, kind, int(i), np.diff(keys[part], prepend=np.uint64(0)), *(x[part] for x in values))


def _keys(rows: list[dict]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Find equal keys among blocks: how many there are, which one each entry has, where blocks begin, and who names a key first."""
    keys = [np.cumsum(unpack(row["a"]), dtype=np.uint64) for row in rows]
    _, first, total_of = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    naming = np.zeros(len(total_of), dtype=np.uint64)
    naming[first] = 1
    return len(first), total_of, np.cumsum([0, *map(len, keys)]), naming


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer each block with the counts it asked for, times two, plus one where it names the key first.

    Rows for block -1 have the counts that occur, and how often.
    """
    for (kind, bucket), asked in groupby(_rows(batches), key=lambda row: (row["kind"], row["bucket"])):
        asked = list(asked)
        n, total_of, limits, naming = _keys(asked)
        counts = np.bincount(total_of, np.concatenate([unpack(row["b"]) for row in asked]), n).astype(np.uint64)
        answers = counts[total_of] * np.uint64(2) + naming
        found = [_part(row["block"], kind, bucket, answers[i:j]) for row, i, j in zip(asked, limits[:-1], limits[1:], strict=True)]
        yield _table([*found, _part(-1, kind, bucket, *np.unique(counts[counts > 0], return_counts=True))])


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer each block with how often each word is followed by another in training, and its backoff weight."""
    for bucket, asked in groupby(_rows(batches), key=lambda row: row["bucket"]):
        asked = list(asked)
        n, total_of, limits, _ = _keys(asked)
        sums = np.concatenate([unpack(row["b"], np.float64).reshape(-1, 3) for row in asked])
        times, lost, covered = (np.bincount(total_of, sums[:, i], n) for i in range(3))
        with np.errstate(invalid="ignore", divide="ignore"):
            weight = np.where(times > 0, lost / times / np.maximum(1 - covered, 1e-12), 1.0)
        yield _table([_part(row["block"], FOLLOWERS, bucket, times[total_of[i:j]], weight[total_of[i:j]]) for row, i, j in zip(asked, limits[:-1], limits[1:], strict=True)])


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block, dict[int, list[dict]]]]:
    """Each block with its answers by kind, in the order of the buckets."""
    for _, parts in groupby(_rows(batches), key=lambda row: row["block"]):
        texts = next(parts)
        yield texts, _block(texts), {kind: list(answers) for kind, answers in groupby(parts, key=lambda row: row["kind"])}


def _joined(parts: list[dict], column: str = "a", kind: type = np.uint64) -> np.ndarray:
    return np.concatenate([unpack(part[column], kind) for part in parts])


def word_chances(counts: np.ndarray, spectrum: Spectrum) -> np.ndarray:
    """The probability of words by their counts; each unseen word has an equal share of what the discounts leave."""
    seen = spectrum.kept(counts) * counts / max(spectrum.total, 1)
    return np.where(counts > 0, seen, spectrum.unseen_share / spectrum.unseen)


def _spectra(counted: DataFrame) -> dict[int, Spectrum]:
    """Summarise the counts of words and of pairs. Only sums reach the driver."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            counts, numbers = unpack(row["a"]).astype(np.int64), unpack(row["b"], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(counts), row["kind"], np.int32)), pa.array(counts), pa.array(numbers)], names=["kind", "r", "n"])

    numbers = counted.where("block = -1").mapInArrow(spread, "kind int, r long, n long").groupBy("kind", "r").agg(F.sum("n").alias("n"))
    numbers = staged(numbers, "count-numbers")
    small: dict[int, dict[int, int]] = {WORDS: {}, PAIRS: {}}
    for row in numbers.where(F.col("r") <= SMALL_COUNTS).collect():
        small[row["kind"]][row["r"]] = row["n"]
    slopes = {kind: fitted_slope(found) for kind, found in small.items()}
    slope = F.when(F.col("kind") == WORDS, slopes[WORDS]).otherwise(slopes[PAIRS])
    lost = F.col("r") * F.col("n") * (1 - F.pow(1 + 1 / F.col("r"), slope + 1))
    sums = {row["kind"]: row for row in numbers.groupBy("kind").agg(F.sum(F.col("r") * F.col("n")).alias("total"), F.sum("n").alias("distinct"), F.sum(lost).alias("lost")).collect()}
    found = {}
    for kind, slope in slopes.items():
        total, distinct, lost = (sums[kind]["total"], sums[kind]["distinct"], sums[kind]["lost"]) if kind in sums else (0, 0, 1.0)
        once, twice = small[kind].get(1, 0), small[kind].get(2, 0)
        found[kind] = Spectrum(slope, total, distinct, lost / max(total, 1), max(1.0, once * (once - 1) / (2 * (twice + 1))))
    return found


def score_texts(docs: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows whose ``learn`` column is true.

    Words are lower-cased (A-Z) and split at white space; each text ends with one more word. Returns the id,
    ``learned``, ``n_tokens``, ``n_known`` (words that the training texts have), ``train_tokens``,
    ``base_score`` (log10 of the product of smoothed word frequencies) and ``score`` (log10 of the model's
    probability of the text). An unseen word has its share of the probability that all unseen words have
    together; their number is estimated from the words seen once and twice.

    A null or empty text is its end alone; a null in ``learn`` counts as false; rows that repeat an id, or
    have none, stay rows of their own; without training texts every word has probability one; other columns
    are ignored.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("content"), F.coalesce(F.col(learn), F.lit(False)).alias("learned"))
    kind = rows.schema["id"].dataType
    encoded = T._parse_datatype_string(_PARTS).add("ids", T.ArrayType(kind))
    blocks = staged(rows.mapInArrow(_encoded, encoded), "encoded-texts")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _block(row)
            singles, pairs = block.training_counts()
            yield _table([*_asked(row["block"], WORDS, buckets, block.vocabulary[block.by_hash], singles), *_asked(row["block"], PAIRS, buckets, block.pairs, pairs)])

    asked = blocks.drop("ids").mapInArrow(ask, _PARTS).repartition(buckets, "bucket").sortWithinPartitions("kind", "bucket")
    counted = staged(asked.mapInArrow(_counted, _PARTS), "word-counts")
    spectra = _spectra(counted)
    singles, pairs = spectra[WORDS], spectra[PAIRS]

    def ask_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, answers in _answered(batches):
            chances = word_chances(block.in_order(_joined(answers[WORDS]) >> np.uint64(1)).astype(np.float64), singles)
            counts = _joined(answers[PAIRS])
            # Each pair counts once among all blocks.
            mine = np.flatnonzero((counts & np.uint64(1) == 1) & (counts > 1))
            history, times = block.history[mine], (counts[mine] >> np.uint64(1)).astype(np.float64)
            n = len(block.vocabulary)
            sums = np.stack([np.bincount(history, x, n) for x in (times, times * (1 - pairs.kept(times)), chances[block.word[mine]])], axis=1)[block.by_hash]
            keys = block.vocabulary[block.by_hash]
            yield _table(list(_asked(row["block"], FOLLOWERS, buckets, keys, sums)))

    answers = counted.where("block >= 0")
    together = lambda *parts: _by_block(blocks, buckets, *parts)
    asked = together(answers).drop("ids").mapInArrow(ask_followers, _PARTS).repartition(buckets, "bucket").sortWithinPartitions("bucket")
    followed = staged(asked.mapInArrow(_followed, _PARTS), "follower-counts")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, answers in _answered(batches):
            known = block.in_order(_joined(answers[WORDS]) >> np.uint64(1)).astype(np.float64)
            chances = word_chances(known, singles)
            times, weight = (block.in_order(_joined(answers[FOLLOWERS], column, np.float64))[block.history] for column in "ab")
            counts = (_joined(answers[PAIRS]) >> np.uint64(1)).astype(np.float64)
            follows = np.where(counts > 0, pairs.kept(counts) * counts / np.maximum(times, 1), weight * chances[block.word])
            base = np.log10((known + 0.1) / (singles.total + 0.1 * (singles.distinct + 1)))
            starts = np.cumsum(block.sizes) - block.sizes
            sums = [np.add.reduceat(x, starts) for x in ((known > 0).astype(np.int64)[block.codes], base[block.codes], np.log10(follows)[block.pair_of])]
            columns = [row["ids"], pa.array(block.learned == 1), pa.array(block.sizes), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "learned", "n_tokens", "n_known", "base_score", "score"])

    scored = T.StructType().add("id", kind).add("learned", "boolean").add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    return together(answers, followed).mapInArrow(score, scored).select(
        F.col("id").alias(id_col), "learned", "n_tokens", "n_known", F.lit(singles.total).cast("long").alias("train_tokens"), "base_score", "score")


def _by_block(blocks: DataFrame, parts: int, *answers: DataFrame) -> DataFrame:
    """Bring each block of texts together with its answers, texts first."""
    for answer in answers:
        blocks = blocks.unionByName(answer, allowMissingColumns=True)
    return blocks.repartition(parts, "block").sortWithinPartitions("block", "kind", "bucket")


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from nine tenths of them, chosen by their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learned")), "learned")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
