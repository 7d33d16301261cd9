"""Passages that several documents share, found with a sparse suffix array.

Only suffixes that begin at content-selected positions are kept: the smallest hash of eight words within
every stretch of runs. Two texts that share a passage select the same position in it. Suffixes that no
other document has are dropped early.

A suffix that few documents have is sorted by the words that follow, and each match is extended to the
right and to the left. For a suffix that many have, comparing neighbours would miss pairs; there, the
windows of ``LEAST_WORDS`` words around it are grouped by their hashes, which all documents that share
a passage have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm import words
from talentlake.llm.staging import staged
from talentlake.session import table

#: Words that a passage has at least.
LEAST_WORDS = 50
RUN = 8
#: Runs of which the smallest is selected, as a power of two. A passage has LEAST_WORDS - RUN + 1 runs or more.
STRETCH_POWER = 5
#: Neighbours in suffix order that each suffix is compared with, on either side. A suffix with more
#: holders than these and itself is looked up by windows.
NEIGHBOURS = 4
#: Matches that are merged at a time.
MERGED = 1 << 18


def _slide(values: np.ndarray, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each stretch of runs, by its first position."""
    for power in range(STRETCH_POWER):
        values = pick(values[: len(values) - (1 << power)], values[1 << power :])
    return values


def selected(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose run of words hashes lowest in a stretch of one text, and those hashes."""
    stretch = 1 << STRETCH_POWER
    if len(hashes) < RUN + stretch - 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    runs = words.run_hashes(hashes, RUN)
    lowest = _slide(runs, np.minimum)
    padding = np.zeros(stretch - 1, dtype=np.uint64)
    is_lowest = runs == _slide(np.concatenate([padding, lowest, padding]), np.maximum)
    at = np.flatnonzero(is_lowest)
    return at, runs[at]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, places, keys = [], [], []
        for block in words.word_blocks(batch.column(1), words.NON_SPACE):
            for row in range(block.rows):
                at, found = selected(block.hashes[block.of(row)])
                rows.append(np.full(len(at), block.first_row + row))
                places.append(at)
                keys.append(found)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(keys).view(np.int64))],
                names=["id", "place", "key"])


def _windows(hashes: np.ndarray, shared: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows whose smallest run is frequent; all that they select must be shared."""
    count = len(hashes) - LEAST_WORDS + 1
    if count <= 0 or not len(frequent):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    runs = words.run_hashes(hashes, RUN)
    lowest = _slide(runs, np.minimum)
    # A window holds this many stretches and one more.
    more = len(lowest) - count
    alone = np.concatenate([[0], np.cumsum(~np.isin(lowest, shared))])
    chosen = np.isin(np.minimum(lowest[:count], lowest[more:]), frequent) & (alone[more + 1 :] == alone[:count])
    at = np.flatnonzero(chosen)
    found = np.zeros(len(at), dtype=np.uint64)
    for offset in (*range(0, LEAST_WORDS - RUN, RUN), LEAST_WORDS - RUN):
        found = words.mix(found + runs[at + offset])
    return at, found


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to compare around selected positions.

    For a suffix with few holders: short hashes of the words after and before it, nearest first; 0 is the
    end of the text. For the others: the hashes of the windows, as ``key``, without words.
    """
    for batch in batches:
        marks = batch.column(2)
        limits = np.concatenate([[0], np.cumsum(pc.list_value_length(marks).to_numpy(zero_copy_only=False))]).astype(np.int64)
        flat = marks.flatten()
        places, keys = flat.field("place").to_numpy(), flat.field("key").to_numpy()
        few = flat.field("few").to_numpy(zero_copy_only=False)
        rows, at, found, after, before = [], [], [], [], []
        for block in words.word_blocks(batch.column(1), words.NON_SPACE):
            for row in range(block.rows):
                mine = slice(limits[block.first_row + row], limits[block.first_row + row + 1])
                hashes, rare = block.hashes[block.of(row)], few[mine]
                short = (hashes % np.uint64(65535)).astype(np.uint16) + np.uint16(1)
                padded = np.concatenate([np.zeros(LEAST_WORDS, np.uint16), short, np.zeros(LEAST_WORDS, np.uint16)])
                centre = places[mine][rare, None] + LEAST_WORDS
                after.append(padded[centre + np.arange(LEAST_WORDS)])
                before.append(padded[centre - 1 - np.arange(LEAST_WORDS)])
                shared = keys[mine].view(np.uint64)
                starts, windows = _windows(hashes, shared, shared[~rare])
                rows.append((np.full(len(centre), block.first_row + row), np.full(len(starts), block.first_row + row)))
                at.append((places[mine][rare], starts))
                found.append((keys[mine][rare], windows.view(np.int64)))
        if not rows:
            continue
        for kind in (0, 1):
            joined = lambda parts, kind=kind: np.concatenate([part[kind] for part in parts])
            ids = batch.column(0).take(pa.array(joined(rows)))
            around = [pa.nulls(len(ids), pa.binary())] * 2 if kind else [_as_binary(after), _as_binary(before)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(joined(at).astype(np.int32)), pa.array(joined(found)), *around], names=["id", "place", "key", "after", "before"])


def _as_binary(parts: list[np.ndarray]) -> pa.Array:
    """Rows of short hashes as binary values that sort like them."""
    rows = np.ascontiguousarray(np.concatenate(parts).astype(">u2"))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * LEAST_WORDS), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours of sorted suffixes; rows come with their neighbours across batches.

    Returns the first and last window that each document shares with another.
    """
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        held = rows.slice(max(0, len(rows) - NEIGHBOURS))
        rows = rows.combine_chunks()
        n = len(rows)
        if n < 2:
            continue
        matrix = lambda name: np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=">u2").reshape(n, LEAST_WORDS)
        after, before = matrix("after"), matrix("before")
        key, place = rows.column("key").to_numpy(), rows.column("place").to_numpy()
        ids = rows.column("id").combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        owner = ids.dictionary_encode().indices.to_numpy()
        for gap in range(1, min(NEIGHBOURS, n - 1) + 1):
            near = np.flatnonzero((key[gap:] == key[:-gap]) & (owner[gap:] != owner[:-gap]))
            follows = _common(after[near + gap], after[near])
            leads = _common(before[near + gap], before[near])
            enough = follows + leads >= LEAST_WORDS
            near, follows, leads = near[enough], follows[enough], leads[enough]
            for one, other in ((near, near + gap), (near + gap, near)):
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(one)), pa.array(place[one] - leads), pa.array(place[one] + follows - LEAST_WORDS), ids.take(pa.array(other))],
                    names=["id", "from", "to", "other"])


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two contexts share from their start; the end of a text matches nothing."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1]).astype(np.int32)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find passages of ``LEAST_WORDS`` words or more that another document has as well.

    Words are separated by white space, and A-Z count as a-z. Returns a row for each passage: the id,
    ``start_word`` and ``end_word`` (from 0, the end exclusive), ``n_words``, and ``first_id``, the smallest
    id among the documents that have each window of ``LEAST_WORDS`` words in it; dropping the passages whose
    ``first_id`` is another document leaves one copy of each. Passages with different first ids stay apart
    and may overlap. Texts that share nothing have no row, nor do null texts and rows with a null id; rows
    that repeat an id are one document; other columns are ignored.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("content"))
    kind = T.StructField("id", rows.schema["id"].dataType)
    number = lambda name, kind=T.IntegerType(): T.StructField(name, kind)
    suffixes = staged(rows.mapInArrow(_suffixes, T.StructType([kind, number("place"), number("key", T.LongType())])), "suffixes")
    shared = suffixes.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("holders")).where("least <> most")
    # Written first, so that the join can split a suffix that fills much of the table.
    shared = staged(shared.select("key", (F.col("holders") <= NEIGHBOURS + 1).alias("few")), "shared-suffixes")
    marks = suffixes.join(shared, "key").groupBy("id").agg(F.collect_set(F.struct("place", "key", "few")).alias("marks"))
    schema = T.StructType([kind, number("place"), number("key", T.LongType()), T.StructField("after", T.BinaryType()), T.StructField("before", T.BinaryType())])
    contexts = staged(rows.join(marks, "id").select("id", "content", "marks").mapInArrow(_contexts, schema), "suffix-contexts")

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = contexts.where("after is not null").repartitionByRange(partitions, "key").sortWithinPartitions("key", "after", "before")
    pairs = ordered.mapInArrow(_matches, T.StructType([kind, number("from"), number("to"), T.StructField("other", kind.dataType)]))
    pairs = pairs.select("id", "from", "to", F.least("id", "other").alias("first"))

    windows = contexts.where("after is null").select("id", "place", "key")
    common = windows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    common = staged(common.select("key", "first"), "shared-windows")
    held = windows.join(common, "key").select("id", F.col("place").alias("from"), F.col("place").alias("to"), "first")

    spans = pairs.union(held).groupBy("id").agg(F.collect_list(F.struct("from", "to", "first")).alias("spans"))
    schema = T.StructType([kind, number("start_word"), number("end_word"), number("n_words"), T.StructField("first_id", kind.dataType)])
    return spans.mapInArrow(_merged, schema).withColumnRenamed("id", id_col)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join up the shared windows of each document."""
    for batch in batches:
        counts = np.cumsum(pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False))
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(counts, (counts[row - 1] if row else 0) + MERGED, side="right")))
            yield _passages(batch.slice(row, stop - row))
            row = stop


def _passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Runs of consecutive shared windows with the same smallest holder."""
    spans = batch.column(1)
    flat = spans.flatten()
    row = np.repeat(np.arange(len(batch)), pc.list_value_length(spans).to_numpy(zero_copy_only=False))
    start, stop = flat.field("from").to_numpy(), flat.field("to").to_numpy() + 1
    rank = pc.rank(flat.field("first"), tiebreaker="dense").to_numpy().astype(np.int64)
    lengths = stop - start
    each = np.repeat(np.arange(len(row)), lengths)
    at = np.arange(len(each)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + start[each]
    order = np.lexsort((rank[each], at, row[each]))
    each, at = each[order], at[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (row[each[1:]] != row[each[:-1]])
    each, at = each[new], at[new]
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (at[1:] != at[:-1] + 1) | (row[each[1:]] != row[each[:-1]]) | (rank[each[1:]] != rank[each[:-1]])
    begins = np.flatnonzero(begins)
    ends = at[np.append(begins[1:], len(at)) - 1] + LEAST_WORDS
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(row[each[begins]])), pa.array(at[begins].astype(np.int32)), pa.array(ends.astype(np.int32)),
         pa.array((ends - at[begins]).astype(np.int32)), flat.field("first").take(pa.array(each[begins]))],
        names=["id", "start_word", "end_word", "n_words", "first_id"])


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with others."""
    return repeated_passages(table(spark, folder, "documents"))
