"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier over character n-grams says
which half of the languages a text resembles. The codeword with the smallest loss over all bits, each
weighted by how sure its classifier is, names the language; a close runner-up marks the text ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm.ngrams import class_profiles, gram_counts
from talentlake.llm.sampling import labelled_texts, sampled
from talentlake.session import table

BUCKETS = 4096
#: Labelled texts that the classifiers learn from, at most.
TRAINING_ROWS = 20_000
UNKNOWN = "und"


def codewords(classes: int) -> np.ndarray:
    """A row of -1 and 1 for each class, every column splitting the classes in its own way.

    Up to seven classes get all possible splits; more get random ones, enough to keep any two rows
    apart in about half their bits.
    """
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 7:
        splits = [s for size in range(classes) for s in combinations(range(1, classes), size) if size < classes - 1]
        return np.array([[1 if row == 0 or row in s else -1 for s in splits] for row in range(classes)])
    random = np.random.default_rng(7)
    columns: dict[bytes, np.ndarray] = {}
    while len(columns) < 10 * int(np.ceil(np.log2(classes))):
        column = random.permutation(np.where(np.arange(classes) % 2, 1, -1)) * 1
        columns[(column * column[0]).tobytes()] = column
    return np.stack(list(columns.values()), axis=1)


def bit_weights(profiles: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each bit, how much each n-gram speaks for the languages on its positive side."""
    shares = (profiles + 0.01) / (profiles + 0.01).sum(axis=1, keepdims=True)
    columns = []
    for column in codes.T:
        positive = shares[column > 0].mean(axis=0)
        negative = shares[column < 0].mean(axis=0) if (column < 0).any() else positive
        columns.append(np.log(positive) - np.log(negative))
    return np.stack(columns, axis=1)


def decode(margins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class whose codeword loses least, and how its likelihood compares with all others'."""
    loss = np.log1p(np.exp(-np.clip(margins[:, None, :] * codes[None], -30, 30))).sum(axis=2)
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), 1 / likely.sum(axis=1)


def identify_language(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", ambiguous_below: float = 0.6) -> DataFrame:
    """Predict the language of each text from ``training`` (``label``, ``content``).

    Returns a row for each input row: the id, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``. A null
    text, or one without a letter, is ``und`` with score 0, as is every text when nothing was learned.
    Ids may be null or repeat; other columns are ignored.
    """
    labels, profiles = class_profiles(training, BUCKETS, letters_only=True)
    codes = codewords(len(labels))
    weights = bit_weights(profiles, codes) if labels else np.zeros((BUCKETS, 1))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for counts in gram_counts(batch.column(1), BUCKETS, letters_only=True) if labels else ():
                grams = counts.sum(axis=1, keepdims=True)
                # Neighbouring n-grams repeat each other's evidence, so it grows with the root of the length.
                margins = counts @ weights / np.sqrt(np.maximum(grams, 1)) * 2
                best, score = decode(margins, codes)
                found += [labels[i] for i in best]
                scores += score.tolist()
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False)
            if not labels:
                lettered, found, scores = pa.array([False] * len(batch)), [UNKNOWN] * len(batch), [0.0] * len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.if_else(lettered, pa.array(found, pa.string()), UNKNOWN), pc.if_else(lettered, pa.array(scores, pa.float64()), 0.0)],
                names=["id", "lang_pred", "score"],
            )

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("content")).mapInArrow(predict, schema)
    return rows.select(F.col("id").alias(id_col), "lang_pred", "score", (F.col("score") < ambiguous_below).alias("ambiguous"))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the documents outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    learned = sampled(docs.where(~held_out & F.col("lang").isNotNull()), "doc_id", TRAINING_ROWS)
    training = labelled_texts(learned, "lang", "text")
    found = identify_language(docs, training)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
