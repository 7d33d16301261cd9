"""A prefix trie over conversations: which beginnings they share, and what sharing them saves.

Each distinct sequence of first turns is a node. A conversation is the sequence of its prefix digests.
Sorted by it, conversations with a common beginning are neighbours, and how many turns neighbours share is
an edge between them. A union-find joins neighbours over these edges, longest beginnings first; every join
is a node at which conversations part. This works on a block of neighbours at a time. Nodes that lie in
several blocks are found in parts, which are then added up by their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.staging import staged

DIGEST = 16
#: Neighbours that are joined up at a time, and the turns they have together, unless one has more.
BLOCK, BLOCK_TURNS = 4096, 1 << 16
#: Ids of equal conversations that are listed in one row.
IDS_PER_ROW = 1024

_SEQUENCE = "conv_id long, sequence binary, lengths array<int>"
_NODE = (
    "digest binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, shared boolean"
)
_NOBODY = hashlib.sha256(b"").hexdigest()


@dataclass
class Conversation:
    """All conversations with the same turns: prefix digests, lengths of the turns, and who they are."""

    digests: bytes
    lengths: np.ndarray
    smallest: int
    count: int = 0
    ids: object = field(default_factory=hashlib.sha256)

    def __len__(self) -> int:
        return len(self.digests) // DIGEST

    def prefix(self, depth: int) -> bytes:
        return self.digests[(depth - 1) * DIGEST : depth * DIGEST] if depth else b""


def shared_turns(a: Conversation | None, b: Conversation | None) -> int:
    """How many first turns two conversations have in common; -1 if one is missing, as not even the root is shared."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        # Each digest covers all turns up to its own.
        low, high = (middle, high) if a.prefix(middle) == b.prefix(middle) else (low, middle - 1)
    return low


@dataclass
class Node:
    digest: bytes
    depth: int
    smallest: int
    count: int
    leaves: int
    saved: int
    ends: str | None = None
    children: int = 0
    parent: Node | None = None


def block_nodes(before: Conversation | None, block: list[Conversation], after: Conversation | None) -> Iterator[tuple[Node, bool]]:
    """Nodes of a block of sorted neighbours, and whether each of them goes on in another block.

    Counts of a node that goes on cover its part in this block; what it shares with the block before is
    counted there.
    """
    edges = [shared_turns(a, b) for a, b in zip([before, *block], [*block, after], strict=True)]
    known = edges[0]
    nodes: list[Node] = []
    top: list[Node] = []
    for i, conversation in enumerate(block):
        depth = len(conversation)
        saved = (conversation.count - 1) * int(conversation.lengths[-1]) if depth else 0
        top.append(Node(conversation.prefix(depth), depth, conversation.smallest, conversation.count, int(edges[i + 1] < depth), saved, conversation.ids.hexdigest()))
    nodes.extend(top)
    group = list(range(len(block)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def rise(i: int, depth: int) -> Node:
        """Add the nodes above a group's top, down to ``depth`` turns. A group is named by its first member."""
        node, conversation = top[i], block[i]
        while node.depth > depth:
            at = node.depth - 1
            seen = i == 0 and at <= known
            length = int(conversation.lengths[at - 1]) if at else 0
            upper = Node(conversation.prefix(at), at, node.smallest, node.count, node.leaves, node.saved + (node.count - (not seen)) * length)
            upper.children = int(not (i == 0 and node.depth <= known))
            node.parent = upper
            nodes.append(upper)
            node = upper
        top[i] = node
        return node

    # Longest beginnings first; a stable sort takes edges of the same depth from left to right.
    for right in sorted(range(1, len(block)), key=lambda i: -edges[i]):
        depth = edges[right]
        left = find(right - 1)
        lower = rise(right, depth + 1)
        node = rise(left, depth)
        length = int(block[left].lengths[depth - 1]) if depth else 0
        lower.parent = node
        node.smallest = min(node.smallest, lower.smallest)
        node.count += lower.count
        node.leaves += lower.leaves
        node.saved += lower.saved + lower.count * length
        node.children += 1
        group[right] = left
    rise(0, 0)
    first, last = block[0], block[-1]
    for node in nodes:
        backward = node.depth <= known and node.digest == first.prefix(node.depth)
        forward = node.depth <= edges[-1] and node.digest == last.prefix(node.depth)
        yield node, backward or forward


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the turn digests of each conversation, which arrive in order: ``conv_id``, ``digest``, ``length``."""
    current, sequence, lengths = None, bytearray(), []
    done: list[tuple[int, bytes, list[int]]] = []

    def written() -> pa.RecordBatch:
        ids, sequences, sizes = zip(*done, strict=True)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sequences, pa.binary()), pa.array(sizes, pa.list_(pa.int32()))], names=["conv_id", "sequence", "lengths"])

    for batch in batches:
        for conv_id, digest, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if conv_id != current:
                if current is not None:
                    done.append((current, bytes(sequence), lengths))
                current, sequence, lengths = conv_id, bytearray(), []
            if digest is not None:
                sequence += hashlib.blake2b(bytes(sequence[-DIGEST:]) + digest, digest_size=DIGEST).digest()
                lengths.append(length)
        if done:
            yield written()
    if current is not None:
        done.append((current, bytes(sequence), lengths))
        yield written()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Conversation]]:
    """Join up rows with equal turns: ``part``, ``sequence``, ``ids``, ``lengths``, ``smallest``, ``n``."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for (part, sequence), same in groupby(rows, key=lambda row: row[:2]):
        found = None
        for _, _, ids, lengths, smallest, n in same:
            if found is None:
                found = Conversation(sequence, np.array(lengths, dtype=np.int64), smallest)
            elif n:
                found.ids.update(b",")
            found.ids.update(ids.encode())
            found.count += n
        yield part, found


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, neighbours in groupby(_conversations(batches), key=lambda row: row[0]):
        before, block, turns = None, [], 0
        for _, conversation in neighbours:
            if block and (conversation.count == 0 or len(block) >= BLOCK or turns >= BLOCK_TURNS):
                yield _written(before, block, conversation)
                before, block, turns = block[-1], [], 0
            if conversation.count:
                block.append(conversation)
                turns += len(conversation)
            else:
                before = conversation
        if block:
            yield _written(before, block, None)


def _written(before: Conversation | None, block: list[Conversation], after: Conversation | None) -> pa.RecordBatch:
    found = list(block_nodes(before, block, after))
    shared = {id(node) for node, goes_on in found if goes_on}
    rows = []
    for node, goes_on in found:
        upper = node.parent
        away = upper is not None and id(upper) in shared
        rows.append((
            node.digest if goes_on else None, upper.digest if away else None, node.smallest, node.depth, None if upper is None or away else upper.smallest,
            node.count, node.children, node.leaves, node.saved, node.ends, goes_on))
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.bool_()]
    names = [part.split()[0] for part in _NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """List the nodes of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name more ids (``conv_id``), for conversations that have no turns. Returns for each
    node ``conv_id`` (the smallest of its conversations), ``depth`` in turns, ``parent_conv_id`` (of the node
    above), ``n_convs``, ``n_children``, ``n_leaves`` below it (itself, if it has no children),
    ``saved_tokens`` (the characters that needn't be read again if each node at or below this one is read
    once) and ``ends_sha256`` (of the ids of conversations that end here, ascending, comma-joined).

    Turns are ordered by ``turn``, null first, then by a hash of role and text; equal rows are turns of their
    own; null roles and texts are empty; rows without an id are left out; no conversations give no nodes;
    other columns are ignored. A task holds 20 bytes for each turn of one conversation, and never its texts.
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    hashed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("real"), "turn", digest.alias("digest"), F.length(text).alias("length"))
    if conversations is not None:
        nothing = [F.lit(None).cast(hashed.schema[name].dataType).alias(name) for name in ("turn", "digest", "length")]
        hashed = hashed.union(conversations.select(F.col("conv_id").cast("long"), F.lit(0), *nothing).distinct())
    ordered = hashed.where("conv_id is not null").repartition(parts, "conv_id").sortWithinPartitions("conv_id", "real", "turn", "digest")
    sequences = ordered.select("conv_id", "digest", "length").mapInArrow(_sequences, _SEQUENCE)

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    some = F.floor(F.col("conv_id") / IDS_PER_ROW).alias("some")
    same = sequences.groupBy("sequence", some).agg(ids.alias("ids"), F.first("lengths").alias("lengths"), F.min("conv_id").alias("smallest"), F.count("*").alias("n"))
    dealt = staged(staged(same, "conversation-sequences").repartitionByRange(parts, "sequence").withColumn("part", F.spark_partition_id()), "sorted-sequences")

    # Each part also gets its neighbours' nearest sequences, without members.
    order = Window.orderBy("part")
    limits = dealt.groupBy("part").agg(F.min(F.struct("sequence", "lengths")).alias("low"), F.max(F.struct("sequence", "lengths")).alias("high"))
    around = limits.select("part", F.array(F.lag("high").over(order), F.lead("low").over(order)).alias("next"))
    around = around.select("part", F.explode("next").alias("next")).where("next is not null")
    around = around.select("part", "next.sequence", F.lit("").alias("ids"), "next.lengths", F.lit(0).cast("long").alias("smallest"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("some"))
    rows = dealt.select(around.columns).union(around).repartition(parts, "part").sortWithinPartitions("part", "sequence", "some")
    nodes = staged(rows.select("part", "sequence", "ids", "lengths", "smallest", "n").mapInArrow(_forests, _NODE), "trie-nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("shared").groupBy("digest", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    merged = staged(merged, "shared-nodes")
    columns = ["conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("not shared").select(columns).union(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    upper = merged.select(F.col("digest").alias("parent"), F.col("conv_id").alias("upper_id"))
    return every.join(upper, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "upper_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256"))
