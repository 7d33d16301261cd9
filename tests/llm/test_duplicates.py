"""Exact copies, near copies and shared passages against plain statements of what they are."""

from __future__ import annotations

import hashlib
import os
import re

from talentlake.llm import exact_duplicates, near_duplicates, repeated_passages
from tests.compare import assert_same
from tests.llm.conftest import SCHEMA, sentence


def test_exact_duplicates_match_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        assert_same(exact_duplicates.exact_duplicates_job(spark, root), root, exact_duplicates.EXACT_DUPLICATES_SQL)


def test_exact_duplicates_of_odd_rows(docs, no_docs, odd_texts):
    found = exact_duplicates.exact_duplicates(docs).collect()
    assert len(found) == len(odd_texts)
    by_id = {r.doc_id: r for r in found}
    # A null id sorts first, so it stands for its copies.
    assert by_id[1].keep_id is None and by_id[1].group_size == 5 and not by_id[1].kept and by_id[None].kept
    assert by_id[5].keep_id == 4 and by_id[6].group_size == 1
    assert by_id[4].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_duplicates.exact_duplicates(no_docs).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    """Compare all pairs; each document gets the smallest id that it is linked to."""
    sets = {i: _shingles(text) for i, text, *_ in rows if i is not None}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if c == old else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark, docs, no_docs, odd_texts):
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(odd_texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == _components(odd_texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_large_family_of_near_copies_is_one_component(spark):
    words = sentence(5, 150).split()
    rows = [(0, " ".join(words), None, None, None)]
    for i in range(1, 400):
        changed = list(words)
        for at in (i % 150, (7 * i) % 150)[: 1 + i % 2]:
            changed[at] = f"other{i}"
        rows.append((i, " ".join(changed), None, None, None))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in found} == {0}


def test_text_similar_to_one_member_of_a_large_family_is_linked(spark):
    words, notice = sentence(6, 300).split(), sentence(7, 300).split()
    texts = [[*words, f"end{i}"] for i in range(200)] + [[*notice, f"end{i}"] for i in range(80)]
    # Each pair takes over parts of the notice: the first text is similar to the family, the second only to the first.
    for at in range(0, 240, 24):
        one = words[:at] + notice[at : at + 36] + words[at + 36 :]
        other = (at + 120) % 240
        texts += [one, one[:other] + notice[other : other + 36] + one[other + 36 :]]
    rows = [(i, " ".join(text), None, None, None) for i, text in enumerate(texts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(rows)


def _repeated_words(rows, least=50):
    """Words of each document inside a run of ``least`` words that another document has too."""
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", text.lower()) for i, text, *_ in rows if i is not None and text}
    owners: dict[tuple, set] = {}
    for i, words in texts.items():
        for at in range(len(words) - least + 1):
            owners.setdefault(tuple(words[at : at + least]), set()).add(i)
    return {i: {at + k for at in range(len(words) - least + 1) if len(owners[tuple(words[at : at + least])]) > 1 for k in range(least)} for i, words in texts.items()}


def test_repeated_passages_match_all_runs(spark, docs, no_docs, odd_texts):
    passage = sentence(9, 70)
    shared = [(100 + i, f"{sentence(50 + i, 90)} {passage} {sentence(80 + i, 10 * i)}", None, None, None) for i in range(4)]
    shared.append((110, f"{sentence(60, 90)} {' '.join(passage.split()[:49])}", None, None, None))
    rows = odd_texts + shared
    got: dict[int, set] = {}
    for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r.n_words == r.end_word - r.start_word and r.first_id <= r.doc_id
        got.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    assert got == {i: words for i, words in _repeated_words(rows).items() if words}
    assert repeated_passages.repeated_passages(no_docs).count() == 0


def test_passage_before_a_common_notice_is_found_in_both_documents(spark):
    notice = sentence(900, 40)
    rows = [(i, f"{sentence(1000 + i, 30)} {notice} {sentence(5000 + i, 30)}", None, None, None) for i in range(1500)]
    for k in range(30):
        own = sentence(9000 + k, 20)
        rows += [(2000 + 2 * k + i, f"{sentence(9100 + 2 * k + i, 30)} {own} {notice} {sentence(9300 + 2 * k + i, 30)}", None, None, None) for i in (0, 1)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word, r.first_id) for r in found) == [(2000 + i, 30, 90, 2000 + i - i % 2) for i in range(60)]


def test_first_id_is_a_document_that_has_the_passage(spark):
    phrase, passage, other = sentence(700, 8), sentence(701, 60), sentence(702, 60)
    texts = {
        1: f"{sentence(710, 40)} {phrase} {sentence(711, 40)}",
        3: f"{sentence(712, 20)} {other}",
        7: f"{passage} {phrase} {passage[::-1]} {other}",
        9: f"{sentence(713, 30)} {passage} {phrase} {passage[::-1]}",
    }
    rows = [(i, text, None, None, None) for i, text in texts.items()]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word, r.first_id) for r in found) == [
        (3, 20, 80, 3), (7, 0, 128, 7), (7, 128, 188, 3), (9, 30, 158, 7)]
