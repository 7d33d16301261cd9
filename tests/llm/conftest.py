"""Small documents, made up for these tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, id string, content string, label int"


def sentence(seed: int, n: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Nulls, empty texts, ties, repeated rows, one long text, and columns whose names clash with inner ones."""
    base = sentence(1, 120)
    words = base.split()
    near = " ".join(words[:60] + ["changed"] + words[61:])
    texts = [base, base, near, base.replace(" ", " \n\t", 3), None, "", " \t ", "one two", "One TWO", sentence(2, 5000), "é😀 ñ " + sentence(3, 30)]
    rows = [(i, text, "x", "y", i) for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, base, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    return spark.createDataFrame(odd_texts, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
