"""Near duplicates: bottom-k sketches from one hash function.

A text is the set of its five-word shingles. Its sketch holds the smallest hash values of the set.
Inverted lists of the retained values show which texts overlap; the sketch of the union of two texts
estimates their similarity and drops most false pairs; the full sets confirm the rest.

Texts with the same set are one class from the start, so copies cost nothing later. A value that many
classes retain (a passage found everywhere, a page copied with small changes) has a long list. Such a
list is not expanded into rows of pairs:

* a text with many rare values still meets its partners there, because partners share most values;
* a text made mostly of frequent values is compared with the most typical text of its shortest lists for
  each neighbouring size, which ties most of a family of copies together with one comparison per member;
* where this leaves texts outside the largest group, the full sets decide: linked texts share one of their
  rarest shingles, and the texts that share one are compared in blocks, each of which writes no more links
  than it has groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm import words
from talentlake.llm.components import connected_components
from talentlake.llm.staging import staged
from talentlake.session import table

SHINGLE = 5
SKETCH = 64
#: Retained values of a text that enter the inverted lists.
LISTED = 24
#: Lists up to this length are expanded into pairs.
LONG_LIST = 64
#: Linked texts share at least one in so many of the values they list; the mean lies more than four
#: standard errors above it.
LEAST_SHARED = 3
#: Long lists, shortest first, in which a text made mostly of frequent values meets typical texts.
FREQUENT_LISTS = 6
#: Members of a long list that are compared with as many others at a time.
BLOCK = 512
#: Size of the table that tells frequent shingles from rare ones.
PLACES = 1 << 20
#: Pairs whose estimated similarity is lower are not checked in full; the required similarity lies
#: more than four standard errors above it.
LEAST_ESTIMATE = 0.5


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for block in words.word_blocks(texts, words.NON_SPACE):
        runs = words.run_hashes(block.hashes, SHINGLE) >> np.uint64(1)
        for row in range(block.rows):
            part = block.of(row)
            count = part.stop - part.start
            if count >= SHINGLE:
                yield np.unique(runs[part.start : part.stop - SHINGLE + 1])
            elif count:
                yield words.run_hashes(block.hashes[part], count) >> np.uint64(1)
            else:
                yield np.zeros(0, dtype=np.uint64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for values in shingle_sets(batch.column(1)):
            sizes.append(len(values))
            other = words.mix(values ^ np.uint64(0x5851F42D4C957F2D))
            digests.append(values.sum(dtype=np.uint64).tobytes() + other.sum(dtype=np.uint64).tobytes())
            sketches.append(values[:SKETCH].astype(np.int64))
        lengths = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
        flat = np.concatenate(sketches) if sketches else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat))],
            names=["id", "size", "digest", "sketch"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared, total = [], []
        for left, right in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)), strict=True):
            shared.append(len(np.intersect1d(left, right, assume_unique=True)))
            total.append(len(left) + len(right) - shared[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(shared, pa.int64()), pa.array(total, pa.int64())],
            names=["a", "b", "shared", "total"],
        )


def _inverted_lists(classes: DataFrame) -> DataFrame:
    """Retained values that at least two classes have in common, with the length of their list."""
    listed = classes.select("id", "size", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    lengths = listed.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    return staged(listed.join(lengths, "value"), "inverted-lists")


def _overlaps(listed: DataFrame) -> DataFrame:
    """Pairs of classes of similar size that meet in a short list: ``a``, ``b``."""
    short = listed.where(F.col("length") <= LONG_LIST).select("value", F.col("id").alias("a"), "size")
    other = short.select("value", F.col("a").alias("b"), F.col("size").alias("other_size"))
    similar = 4 * F.least("size", "other_size") >= 3 * F.greatest("size", "other_size")
    return short.join(other, "value").where((F.col("a") > F.col("b")) & similar).select("a", "b").distinct()


def _members(listed: DataFrame) -> DataFrame:
    """Where classes made mostly of frequent values take part in long lists; ``turn`` counts from the shortest.

    In order of length, the first value that two linked texts share has all their other shared values after
    it. So neither text needs the lists at its end that are too few to hold those.
    ``band`` groups sizes: linked texts differ by a third at most, so they are in the same or the next.
    """
    frequent = listed.where(F.col("length") > LONG_LIST).groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("length", "value"))).alias("values"))
    needed = F.size("values") - F.floor(F.least(F.lit(LISTED), "size") / LEAST_SHARED).cast("int") + 1
    return frequent.where(needed > 0).select(
        "id",
        F.floor(F.log("size") / F.log(F.lit(4 / 3))).cast("int").alias("band"),
        F.size("values").alias("typical"),
        F.posexplode(F.slice("values", F.lit(1), needed)).alias("turn", "at"),
    ).select("id", "band", "typical", "turn", "at.value")


def _star_pairs(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Pair each member of a long list with the centres of its own and the neighbouring bands."""
    near = centres.select("value", "centre", F.explode(F.array(*(F.col("band") + i for i in (-1, 0, 1)))).alias("band"))
    pairs = members.join(near, ["value", "band"]).where("id <> centre")
    return pairs.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()


def _first_centres(members: DataFrame) -> DataFrame:
    """The members with most frequent values, another one for each list."""
    return members.groupBy("value", "band").agg(F.max_by("id", F.struct("typical", F.hash("id", "value"))).alias("centre"))


def _second_centres(members: DataFrame, compared: DataFrame) -> DataFrame:
    """The members most similar to the first centres they met: closest to what a family has in common."""
    closeness = compared.groupBy(F.col("a").alias("id")).agg(F.avg(F.col("shared") / F.col("total")).alias("closeness"))
    return members.join(closeness, "id").groupBy("value", "band").agg(F.max_by("id", F.struct("closeness", F.hash("id"))).alias("centre"))


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, values in enumerate(shingle_sets(batch.column(1))):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, 1), pa.array([values.astype(np.int64)], pa.list_(pa.int64()))], names=["id", "shingles"])


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each text, one more than a linked text can lack: two linked texts share one of them.

    So a passage that many texts quote brings them together only where it is most of the text. Any order that
    all texts agree on would do; this one follows how often a shingle's place in a table of fixed size is used.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(PLACES, dtype=np.int64)
        for batch in batches:
            np.add.at(uses, batch.column(0).flatten().to_numpy() % PLACES, 1)
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["place", "n"])

    counted = sets.select("shingles").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    uses = np.zeros(PLACES, dtype=np.int64)
    uses[counted["place"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, rows = [], []
            for row, values in enumerate(batch.column(1)):
                values = values.values.to_numpy()
                often = uses[values % PLACES]
                rarest = np.lexsort((values, often))[: len(values) - -(-len(values) * percent // 100) + 1]
                chosen.append(values[rarest[often[rarest] > 1]])
                rows.append(np.full(len(chosen[-1]), row))
            if chosen:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(chosen))], names=["id", "value"])

    return sets.select("id", "shingles").mapInArrow(choose, T.StructType([sets.schema["id"], T.StructField("value", T.LongType())]))


def _outside(members: DataFrame, texts: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between components (``a``, ``b``) that no typical text has shown, from full comparisons.

    In each list of texts with a rare shingle in common, those outside the largest component are compared
    with the whole list, a block at a time. A block gives at most one link for each component in it.
    """
    chosen = texts.join(members.select("id").distinct(), "id", "left_semi")
    schema = T.StructType([texts.schema["id"], T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = staged(chosen.select("id", "content").mapInArrow(_set_rows, schema), "full-sets").dropDuplicates(["id"])
    placed = _rare_shingles(sets, percent).join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = staged(placed, "placed-members")
    parts = placed.groupBy("value", "component").agg(F.count("*").alias("n"))
    lists = parts.groupBy("value").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.max("n").alias("inside"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    lists = lists.where("n > inside").select("value", "largest", blocks(F.col("n")).alias("all"), blocks(F.col("n") - F.col("inside")).alias("few"))
    # Written first, so that the join can split a list that holds many of the texts.
    met = placed.join(staged(lists, "open-lists"), "value")
    mine = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    rows = met.select("id", "value", "component", F.lit(False).alias("outside"), mine("all").alias("column"), F.explode(every("few")).alias("row"))
    outside = met.where("component <> largest").select("id", "value", "component", F.lit(True).alias("outside"), F.explode(every("all")).alias("column"), mine("few").alias("row"))
    kind = T.StructType([T.StructField(name, texts.schema["id"].dataType) for name in "ab"])
    found = rows.union(outside.select(rows.columns)).join(sets, "id").groupBy("value", "row", "column").applyInArrow(lambda block: _links(block, percent), kind)
    return staged(found.distinct(), "outside-links")


def _links(block: pa.Table, percent: int) -> pa.Table:
    """Compare texts outside the largest component with all others; one link for each component that they tie to another."""
    block = block.combine_chunks()
    outside = block.column("outside").to_numpy()
    left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
    names, component = np.unique(block.column("component").to_pylist(), return_inverse=True)
    sets = block.column("shingles").combine_chunks()
    sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
    size = sets.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(size)), size)
    values, code = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    # Only shingles that both sides have count.
    both = np.zeros((2, len(values)), dtype=bool)
    both[outside[owner].astype(int), code] = True
    both = both.all(axis=0)
    owner, code = owner[both[code]], (np.cumsum(both) - 1)[code[both[code]]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    width = 8 * BLOCK
    for start in range(0, int(both.sum()), width):
        part = slice(*np.searchsorted(code, [start, start + width]))
        has = np.zeros((len(size), width), dtype=np.float32)
        has[owner[part], code[part] - start] = 1
        shared += has[left] @ has[right].T
    total = size[left][:, None] + size[right][None, :] - shared
    linked = (100 * shared.astype(np.float64) >= percent * total) & (component[left][:, None] != component[right][None, :])
    ties, root = [], list(range(len(names)))
    for a, b in np.unique(np.stack([component[left][np.nonzero(linked)[0]], component[right][np.nonzero(linked)[1]]], axis=1), axis=0):
        while root[a] != a:
            a = root[a]
        while root[b] != b:
            b = root[b]
        if a != b:
            root[max(a, b)] = min(a, b)
            ties.append((max(a, b), min(a, b)))
    kind = block.schema.field("component").type
    return pa.table({name: pa.array([names[tie[i]].item() if hasattr(names[tie[i]], "item") else names[tie[i]] for tie in ties], kind) for i, name in enumerate("ab")})


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Estimate the similarity of each pair from the smallest values of their union; drops unlikely pairs."""
    left = classes.select(F.col("id").alias("a"), F.col("sketch").alias("x"))
    right = classes.select(F.col("id").alias("b"), F.col("sketch").alias("y"))
    shared = F.size(F.array_intersect(F.array_intersect("union", "x"), "y"))
    return (
        pairs.join(left, "a").join(right, "b")
        .withColumn("union", F.slice(F.array_sort(F.array_union("x", "y")), 1, SKETCH))
        .select("a", "b", (shared / F.size("union")).alias("estimate"))
        .where(F.col("estimate") >= LEAST_ESTIMATE)
    )


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """How many shingles the full sets of each pair (``a``, ``b``) share, and how many they have in total."""
    left = texts.select(F.col("id").alias("a"), F.col("content").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("content").alias("right"))
    kind = texts.schema["id"].dataType
    fields = [("a", kind), ("b", kind), ("shared", T.LongType()), ("total", T.LongType())]
    # Many pairs may share a centre (b), but few share their other text, so the last join deals them out evenly.
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
    return staged(both.mapInArrow(_compare, T.StructType([T.StructField(*f) for f in fields])), "compared-pairs")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns a row for each input row: the id, ``n_shingles``, ``component_id`` (the smallest id that
    is reachable over links) and ``kept`` (whether that is its own id). A null text, or one without
    words, has no shingles and no links; a null id has no links and stays; rows that repeat an id
    are one node; an empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("content"))
    kind = rows.schema["id"].dataType
    fields = [("id", kind), ("size", T.LongType()), ("digest", T.BinaryType()), ("sketch", T.ArrayType(T.LongType()))]
    sketched = staged(rows.mapInArrow(_sketches, T.StructType([T.StructField(*f) for f in fields])), "sketches")

    linked = sketched.where("size > 0 and id is not null")
    classes = linked.groupBy("size", "digest").agg(F.min(F.struct("id", "sketch")).alias("first"))
    classes = staged(classes.select("size", "digest", "first.id", "first.sketch"), "classes")

    listed = _inverted_lists(classes)
    members = staged(_members(listed), "frequent-members")
    likely = staged(_estimated(_overlaps(listed), classes).select("a", "b"), "likely-pairs")
    ends = likely.select(F.col("a").alias("id")).union(likely.select("b")).union(members.select("id")).distinct()
    # However few they are here, the ids grow with the documents: never planned as a broadcast.
    texts = staged(rows.join(ends.hint("merge"), "id", "left_semi"), "candidate-texts")
    first = members.where(F.col("turn") < FREQUENT_LISTS)
    met = _compared(_star_pairs(first, _first_centres(first)), texts)
    closer = _star_pairs(first, _second_centres(first, met))
    similar = (F.col("shared") > 0) & (100 * F.col("shared") >= percent * F.col("total"))
    linked = met.union(_compared(likely.union(closer), texts)).where(similar)
    components = staged(connected_components(linked.select("a", "b")).withColumnRenamed("node", "id"), "components")

    links = _outside(members, texts, components, percent)
    joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    # A text that had no links until now is a component of its own.
    alone = joined.withColumnRenamed("component", "id").join(components, "id", "left_anti").select("id", F.col("whole").alias("component"))
    components = components.join(joined, "component", "left").select("id", F.coalesce("whole", "component").alias("component")).union(alone)

    named = classes.join(components, "id", "left")
    named = named.select("size", "digest", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketched.select("id", "size", "digest").join(named, ["size", "digest"], "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the group of near copies it belongs to."""
    return near_duplicates(table(spark, folder, "documents"))
