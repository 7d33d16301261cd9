"""The dataset manifest against a plain tree built run by run."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from talentlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree int, size int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def _fold(nodes):
    """The last node above ``nodes``, and for each of them its siblings on the way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = range(at // 16 * 16, min(at // 16 * 16 + 16, len(nodes)))
            paths[i] += [nodes[j] for j in run if j != at]
        nodes = [_hash(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], paths


def _expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(row)
    trees = []
    for _, members in sorted(by_source.items()):
        members.sort(key=lambda row: (row[0], _leaf(row)))
        trees.append((members, *_fold([_leaf(row) for row in members])))
    root, upper = _fold([subroot for _, subroot, _ in trees])
    return sorted(
        (row[0], _leaf(row), subroot, root, _hash(*path, *above))
        for (members, subroot, paths), above in zip(trees, upper, strict=True) for row, path in zip(members, paths, strict=True))


@pytest.mark.parametrize("sizes", [{"a": 300, None: 17, "": 1, "é": 16, "b": 33}, {f"s{i}": 1 + i % 3 for i in range(20)}, {"only": 1}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            i = len(rows)
            rows.append((i * 7 % 1000, source, None if i % 5 else "pt", i, [None, "", "Ação 😀", "x" * 3000, f"t{i}"][i % 5], "x", 1, 2))
    rows += rows[:1] if len(rows) > 1 else []
    proved = manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA), keep=("digest", "size"))
    found = proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")), manifest.folded_root(F.col("leaf"), F.col("proof")).alias("folded"), "digest", "size").collect()
    assert sorted(tuple(row)[:5] for row in found) == _expected(rows)
    assert all(row.folded == row.root and (row.digest, row.size) == ("x", 2) for row in found)


def test_a_changed_document_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "a", "pt", 1, f"T{i}", "", 0, 0) for i in range(40)], SCHEMA)
    altered = manifest.leaf_digest(*(F.lower("text") if name == "text" else F.col(name) for name in manifest.FIELDS))
    proved = manifest.dataset_manifest(docs.withColumn("digest", altered), keep=("digest",))
    assert proved.where(manifest.folded_root(F.col("digest"), F.col("proof")) == F.col("root")).count() == 0


def test_no_documents_give_no_manifest(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
