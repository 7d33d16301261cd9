"""Merkle manifest: one digest for a whole dataset, and a short proof for each of its documents.

Every document is a leaf. The leaves of a source, in the order of their ids, are hashed in runs of 16 until
one node is left; the last nodes of all sources are joined up in the same way to the root. A node is
labelled with the interval of leaf ranks that it covers. Its parent is the node of the next level whose
interval contains its own, and its siblings are what the parent covers besides it. So proofs come from
joins on intervals, a level at a time, and no task follows the tree of a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.staging import staged

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and itself, or ``-`` if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof: the dataset's own, unless the document changed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def dataset_manifest(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", fields: tuple[str, ...] = FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hash every row of ``docs`` and prove that it belongs to the dataset.

    Returns a row for each input row: the id, the columns named in ``keep``, ``leaf`` (over ``fields``),
    ``subroot`` (of its source), ``root`` and ``proof``, an array from the leaf up with the digests
    ``before`` and ``after`` the node in each run. Nulls in any field differ from empty texts; a null source
    is a source of its own, before all others; rows that repeat an id follow each other by digest; an empty
    table gives an empty manifest; columns that aren't in ``fields`` don't count.
    """
    kept = [F.col(name).alias(f"keep_{i}") for i, name in enumerate(keep)]
    # Sorts like the source itself, a null first, and is never null.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    leaves = _ranked(docs.select(tree.alias("tree"), F.col(id_col).alias("key"), leaf_digest(*map(F.col, fields)).alias("digest"), *kept))
    levels = _levels(leaves)

    sources = _ranked(_last_nodes(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("size").alias("leaves")))
    upper = _levels(sources)
    root = _last_nodes(sources, upper).first()
    nothing = F.expr("cast(array() as array<struct<before:string,after:string>>)")
    whole = sources.select("tree", "size", F.lit("").alias("last")).distinct().withColumn("proof", nothing)
    subroots = _proofs(sources, upper, whole)
    above = staged(subroots.select(F.col("key").alias("tree"), F.col("leaves").alias("size"), F.col("digest").alias("last"), "proof"), "manifest-sources")
    return _proofs(leaves, levels, above).select(
        F.col("key").alias(id_col), *(F.col(f"keep_{i}").alias(name) for i, name in enumerate(keep)),
        F.col("digest").alias("leaf"), F.col("last").alias("subroot"), F.lit(root and root["digest"]).cast("string").alias("root"), "proof")


def _ranked(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each ``tree`` from 0 by ``key``, then ``digest``: each covers ``lo`` up to ``hi``, of ``size``.

    A sort deals the leaves out over ranges, so a tree that holds most of them is numbered by many tasks;
    the numbers of a range begin where those of the one before it end.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = leaves.repartitionByRange(parts, "tree", "key", "digest").withColumn("part", F.spark_partition_id())
    dealt = staged(dealt, "manifest-leaves")
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"))
    counts = staged(counts.select("tree", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size")), "manifest-counts")
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "digest"))
    numbered = dealt.withColumn("hi", place).join(counts, ["tree", "part"]).withColumn("hi", (F.col("before") + F.col("hi")).cast("long"))
    return staged(numbered.withColumn("lo", F.col("hi") - 1).drop("part", "before"), "manifest-ranks")


def _parent(level: int) -> Column:
    """Numbers the node above each node of ``level``."""
    return F.floor(F.col("lo") / F.lit(FANOUT ** (level + 1))).cast("long")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels above the leaves, each with the nodes that cover two or more of the level below, or its last one."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, below = [], leaves
    while FANOUT ** len(levels) < largest:
        open_nodes = below.where(F.col("size") > FANOUT ** len(levels))
        runs = open_nodes.groupBy("tree", "size", _parent(len(levels)).alias("at")).agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        digest = F.sha2(F.array_join(F.transform("children", lambda child: child["digest"]), ""), 256)
        below = staged(runs.select("tree", "size", F.element_at("children", 1)["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"), digest.alias("digest"), "children"), "manifest-level")
        levels.append(below)
    return levels


def _last_nodes(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The node of each tree that covers all of it."""
    nodes = leaves.select("tree", "size", "lo", "hi", "digest")
    for level in levels:
        nodes = nodes.union(level.select(nodes.columns))
    return nodes.where("lo = 0 and hi = size").select("tree", "size", "digest")


def _proofs(leaves: DataFrame, levels: list[DataFrame], trees: DataFrame) -> DataFrame:
    """Add to each leaf ``proof`` and the ``last`` node of its tree. ``trees`` has what follows above each tree."""
    parents = None
    for level in range(len(levels), -1, -1):
        nodes = levels[level - 1] if level else leaves
        complete = F.col("size") <= FANOUT**level
        if level:
            complete &= F.col("size") > FANOUT ** (level - 1)
        # A tree that is complete at this level goes on with the proof of its last node.
        ends = trees.where(complete).select(
            "tree", F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("from"), F.col("size").alias("to"),
            F.expr("cast(null as array<struct<lo:bigint,hi:bigint,digest:string>>)").alias("covered"), "last", F.col("proof").alias("higher"))
        if parents is not None:
            ends = ends.union(parents.select("tree", _parent(level).alias("at"), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("children").alias("covered"), "last", F.col("proof").alias("higher")))
        inside = (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to"))
        digests = lambda keep: F.array_join(F.transform(F.filter("covered", keep), lambda child: child["digest"]), "")
        siblings = F.struct(digests(lambda child: child["hi"] <= F.col("lo")).alias("before"), digests(lambda child: child["lo"] >= F.col("hi")).alias("after"))
        proof = F.when(F.col("covered").isNull(), F.col("higher")).otherwise(F.concat(F.array(siblings), F.col("higher")))
        found = nodes.withColumn("at", _parent(level)).join(ends, ["tree", "at"]).where(inside)
        parents = found.withColumn("proof", proof).drop("at", "from", "to", "covered", "higher")
        if level:
            parents = staged(parents, "manifest-proofs")
    return parents
