"""The backoff model against its definition, worked out word by word. The texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from talentlake.llm import backoff

SCHEMA = "doc_id long, text string, learn boolean, score double, learned int"


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


class _Model:
    """Plain dictionaries of counts, and the probability of a word after another."""

    def __init__(self, texts):
        self.singles, self.pairs = Counter(), Counter()
        for text in texts:
            tokens = _tokens(text)
            self.singles.update(tokens)
            self.pairs.update(zip([None, *tokens], tokens))
        self.slopes = [backoff.fitted_slope(Counter(counts.values())) for counts in (self.singles, self.pairs)]
        numbers = Counter(self.singles.values())
        self.total = sum(self.singles.values())
        self.unseen = max(1.0, numbers[1] * (numbers[1] - 1) / (2 * (numbers[2] + 1)))
        self.left = 1 - sum(self._kept(c, 0) * c for c in self.singles.values()) / self.total

    def _kept(self, count, order):
        return (1 + 1 / count) ** (self.slopes[order] + 1)

    def word(self, word):
        count = self.singles[word]
        return self._kept(count, 0) * count / self.total if count else self.left / self.unseen

    def after(self, history, word):
        followers = {w: c for (h, w), c in self.pairs.items() if h == history}
        times = sum(followers.values())
        if word in followers:
            return self._kept(followers[word], 1) * followers[word] / times
        if not followers:
            return self.word(word)
        left = 1 - sum(self._kept(c, 1) * c for c in followers.values()) / times
        return left * self.word(word) / (1 - sum(self.word(w) for w in followers))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " \t\n", "W1 w1\x0bÉ é", texts[0], "never seen words"]
    return [(i, text, i % 5 != 0 and i != 65 or None, 0.5, 7) for i, text in enumerate(texts)] + [(None, "w1 w2", False, 0.5, 7)]


def test_scores_match_the_definition(spark, rows):
    model = _Model([text for _, text, learn, *_ in rows if learn])
    found = {row.doc_id: row for row in backoff.score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), "learn").collect()}
    assert len(found) == len(rows)
    for doc_id, text, learn, *_ in rows:
        tokens, row = _tokens(text), found[doc_id]
        assert (row.learned, row.n_tokens, row.train_tokens) == (bool(learn), len(tokens), model.total)
        assert row.n_known == sum(model.singles[x] > 0 for x in tokens)
        base = sum(math.log10((model.singles[x] + 0.1) / (model.total + 0.1 * (len(model.singles) + 1))) for x in tokens)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(sum(math.log10(model.after(h, w)) for h, w in zip([None, *tokens], tokens)))


def test_followers_of_each_word_add_up_to_one(rows):
    model = _Model([text for _, text, learn, *_ in rows if learn])
    for history in [None, "w0", "w7", "unknown"]:
        assert sum(model.after(history, w) for w in model.singles) + model.unseen * model.after(history, "never") == pytest.approx(1)


def test_tables_without_texts_or_without_training(spark):
    assert backoff.score_texts(spark.createDataFrame([], SCHEMA), "learn").count() == 0
    only = backoff.score_texts(spark.createDataFrame([(1, "a b", False, 0.0, 0)], SCHEMA), "learn").first()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.score) == (3, 0, 0, 0.0)


def test_packed_numbers_come_back():
    for values in (np.zeros(0, np.uint64), np.arange(1000, dtype=np.uint64) ** 5, np.array([[0.5, -1.0], [2.0, 3.5]])):
        assert (backoff.unpack(backoff.pack(values), values.dtype) == values.reshape(-1)).all()
