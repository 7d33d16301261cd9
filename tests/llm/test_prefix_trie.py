"""The prefix trie against a dictionary of all prefixes. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random

from talentlake.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, digest string"


def _expected(turns, ids=()):
    conversations = {i: [] for i in ids if i is not None}
    for conv_id, turn, role, text, *_ in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((role or "", text or ""))
    members, children = {}, {}
    for conv_id, path in conversations.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv_id)
            if depth:
                children.setdefault(tuple(path[: depth - 1]), set()).add(tuple(path[:depth]))
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children.get(prefix, ())
        leaves[prefix] = sum(leaves[child] for child in below) or 1
        saved[prefix] = sum(saved[child] for child in below) + ((len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0)
    rows = []
    for prefix, inside in members.items():
        ends = ",".join(map(str, sorted(i for i in inside if tuple(conversations[i]) == prefix)))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(inside), len(prefix), parent, len(inside), len(children.get(prefix, ())), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _found(trie):
    return sorted((tuple(row) for row in trie.collect()), key=str)


def _random_turns(seed, n):
    rng = random.Random(seed)
    return [(i, turn, rng.choice(["user", None]), rng.choice(["a", "bb", "ccc", None]), 0, "x") for i in range(n) for turn in range(rng.choice([1, 1, 2, 3, 7]))]


def test_trie_matches_all_prefixes(spark):
    turns = _random_turns(2, 300)
    long = [(5000 + i, turn, "user", "same", 0, "x") for i in range(2) for turn in range(400 - i)]
    copies = [(7000 + i, 0, "user", "copy é😀", 0, "x") for i in range(1500)]
    odd = [(None, 0, "user", "nobody", 0, "x"), (9000, None, "user", "first", 0, "x"), (9000, 0, None, None, 0, "x"), (9000, 1, "", "", 0, "x"), (9000, 1, "", "", 0, "x")]
    rows = turns + long + copies + odd
    more = [9999, 9998, 7000, None]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in more], "conv_id long"))
    assert _found(found) == _expected(rows, more)


def test_blocks_of_any_size_add_up():
    turns = [row[:4] for row in _random_turns(1, 200)]
    paths = {}
    for conv_id, _, role, text in turns:
        paths.setdefault(conv_id, []).append((role or "", text or ""))
    expected = {row[:2]: row[3:7] for row in _expected(turns)}
    groups = {}
    for conv_id, path in paths.items():
        digests = b"".join(hashlib.blake2b(repr(path[:d]).encode(), digest_size=16).digest() for d in range(1, len(path) + 1))
        one = groups.setdefault(digests, prefix_trie.Conversation(digests, [len(text) for _, text in path], conv_id))
        one.count += 1
    ordered = [groups[key] for key in sorted(groups)]
    for size in (1, 2, 7, len(ordered)):
        totals = {}
        for at in range(0, len(ordered), size):
            before = ordered[at - 1] if at else None
            after = ordered[at + size] if at + size < len(ordered) else None
            for node, shared in prefix_trie.block_nodes(before, ordered[at : at + size], after):
                total = totals.setdefault(node.digest, [node.smallest, node.depth, 0, 0, 0, 0, 0])
                total[0] = min(total[0], node.smallest)
                for i, value in enumerate((node.count, node.children, node.leaves, node.saved, 1), 2):
                    total[i] += value
                assert shared or total[6] == 1
        assert {(t[0], t[1]): tuple(t[2:6]) for t in totals.values()} == expected


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
