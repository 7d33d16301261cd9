"""Toxicity from a weighted lexicon that is learned from labelled texts.

Texts are folded first: lower case, letters that only look Latin, and digits that stand for letters.
The lexicon holds beginnings of words that labelled toxic texts use more than others; an Aho-Corasick
automaton finds them all in one pass. Terms inside an exception phrase don't count. The weights found
are set against the length of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.llm.sampling import labelled_documents
from talentlake.llm.staging import staged
from talentlake.session import table

#: Labelled texts that the lexicon is learned from, at most.
TRAINING_ROWS = 20_000
#: Lengths of the word beginnings that may become terms.
TERM_LENGTHS = range(4, 11)
#: Terms that explain why a text is toxic; the lexicon takes no more for it.
ENOUGH_TERMS = 3
#: Words that are added to the length of each text, so that one term in a short text isn't everything.
LENGTH_OFFSET = 40

#: Letters that look Latin (Cyrillic and Greek), and digits that are written for letters.
LOOKALIKES = dict(zip("аеорсухіјѕкмтнвαεορτυικν", "aeopcyxijskmthbaeoptuikv", strict=True))
DIGITS = dict(zip("0134578", "oieastb", strict=True))
FOLDED = str.maketrans(LOOKALIKES | DIGITS)

#: Phrases in which an otherwise rude word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "pond scum", "soap scum")

WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    return (text or "").lower().translate(FOLDED)


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Terms and weights from ``sample`` (``label`` 0 or 1, ``content``).

    A term's weight is the logarithm of how much more often toxic texts have it. It has to be far from
    chance given how many terms were tried, and to explain texts that few other terms explain.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {"0": Counter(), "1": Counter()}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(WORD.findall(fold(text)))
                seen[label].update({w[:n] for w in words for n in TERM_LENGTHS if len(w) >= n})
                seen[label][""] += 1
        for label, terms in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms.keys(), pa.string()), pa.array([n if label == "1" else 0 for n in terms.values()], pa.int64()),
                 pa.array([n if label == "0" else 0 for n in terms.values()], pa.int64())], names=["term", "toxic", "clean"])

    counts = staged(
        sample.where("label in ('0', '1')").mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 2 or term = ''"), "term-counts")
    totals = counts.where("term = ''").first()
    if not totals or not totals["toxic"] or not totals["clean"]:
        return {}
    all_toxic, all_clean, tried = totals["toxic"], totals["clean"], counts.count()
    share = all_toxic / (all_toxic + all_clean)
    # Log-likelihood ratio between the term's own share of toxic texts and the overall one.
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = 2 * (F.col("toxic") * F.log(own / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - own) / (1 - share))).otherwise(0))
    kept = counts.where(F.col("term") != "").where((own > share) & (surprise > 10 + 2 * math.log(tried)) & (own > 0.9)).collect()
    weights = {
        row["term"]: math.log((row["toxic"] + 0.5) / (all_toxic + 1)) - math.log((row["clean"] + 0.5) / (all_clean + 1)) for row in kept
    }

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [{w[:n] for w in WORD.findall(fold(text)) for n in TERM_LENGTHS} & weights.keys() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([sorted(terms) for terms in texts], pa.list_(pa.string()))], names=["terms"])

    texts = [set(row["terms"]) for row in sample.where("label = '1'").mapInArrow(terms_of, "terms array<string>").collect()]
    return {term: weights[term] for term in covering_terms(texts, weights)}


def covering_terms(texts: list[set[str]], weights: dict[str, float], enough: int = ENOUGH_TERMS) -> list[str]:
    """Choose terms one by one, each for the most weight it adds to texts with fewer than ``enough`` terms.

    A term has to occur in two such texts. Copies of one toxic text share all their words: once its rude
    words are in, the others add nothing. Of terms that are equally good, the shortest wins.
    """
    chosen: list[str] = []
    open_texts = [(terms, 0) for terms in texts]
    while True:
        counts = Counter(term for terms, _ in open_texts for term in terms)
        term = min(counts, key=lambda t: (-counts[t] * weights[t], len(t), t), default=None)
        if term is None or counts[term] < 2:
            return chosen
        chosen.append(term)
        # A longer or shorter form of a chosen term says nothing new.
        same = {t for t in counts if t.startswith(term) or term.startswith(t)}
        open_texts = [(terms - same, n + (term in terms)) for terms, n in open_texts if n + (term in terms) < enough]


def automaton(lexicon: dict[str, float], exceptions=EXCEPTIONS) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        found.add_word(term, (len(term), weight))
    for phrase in exceptions:
        found.add_word(fold(phrase), (len(phrase), None))
    if len(found):
        found.make_automaton()
    return found


def density(text: str | None, terms: ahocorasick.Automaton) -> float:
    """Weight of the terms in a text, each word counted once, for its length in words."""
    folded = fold(text)
    if not len(terms):
        return 0.0
    weights: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in terms.iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalpha():
            continue
        if weight is None:
            excused.append((start, end))
        else:
            weights[start] = max(weight, weights.get(start, 0.0))
    total = sum(w for at, w in weights.items() if not any(a <= at <= b for a, b in excused))
    return total / (LENGTH_OFFSET + folded.count(" ") + folded.count("\n")) if total else 0.0


def _densities(lexicon: dict[str, float], exceptions):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = automaton(lexicon, exceptions)
        for batch in batches:
            values = [density(text.as_py(), terms) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], names=["id", "density"])

    return measure


def learn_threshold(sample: DataFrame, lexicon: dict[str, float], exceptions=EXCEPTIONS) -> float:
    """The density that separates the labelled texts with fewest errors, from their histogram."""
    measured = sample.mapInArrow(_densities(lexicon, exceptions), "id string, density double")
    bins = measured.groupBy(F.round(F.log2(F.greatest("density", F.lit(1e-6))) * 8).alias("bin")).agg(
        F.sum((F.col("id") == "1").cast("long")).alias("toxic"), F.sum((F.col("id") == "0").cast("long")).alias("clean")).orderBy("bin").collect()
    errors, best = sum(r["clean"] for r in bins), []
    for row in bins:
        best.append((errors, row["bin"]))
        errors += row["toxic"] - row["clean"]
    least = min(best, default=(0, -40))[0]
    # Among equally good limits, the middle one leaves most room on both sides.
    equal = [b for e, b in best if e == least]
    lower = [r["bin"] for r in bins if r["bin"] < equal[0]] if equal else []
    low = max(lower[-1] if lower else equal[0] - 16, equal[0] - 16) if equal else -40
    return 2 ** ((low + (equal[0] if equal else -40)) / 16)


def score_toxicity(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", exceptions=EXCEPTIONS, keep_columns: bool = False
) -> DataFrame:
    """Score each text for toxicity, having learned from ``training`` (``label`` 0 or 1, ``content``).

    Returns a row for each input row: the id (or with ``keep_columns`` every column), ``score`` from 0
    to 1, and ``predicted``, 1 from a score of 0.5. Null and empty texts score 0, and so does every text
    when the labels teach nothing. Ids may be null or repeat.
    """
    lexicon = learn_lexicon(training)
    threshold = learn_threshold(training, lexicon, exceptions) if lexicon else 1.0
    score = F.col("density") / (F.col("density") + threshold)
    if keep_columns:
        schema = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(docs.schema)] + [T.StructField("density", T.DoubleType())])
        at = docs.columns.index(text_col)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms = automaton(lexicon, exceptions)
            for batch in batches:
                values = [density(text.as_py(), terms) for text in batch.column(at)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())], names=schema.names)

        measured = docs.toDF(*schema.names[:-1]).mapInArrow(measure, schema)
        columns = [F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)]
    else:
        schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("density", T.DoubleType())])
        measured = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("content")).mapInArrow(_densities(lexicon, exceptions), schema)
        columns = [F.col("id").alias(id_col)]
    return measured.select(*columns, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled texts outside the held-out fifth, at most ``rows``: ``label``, ``content``."""
    return labelled_documents(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0), "toxic", rows)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    scored = score_toxicity(docs, training_sample(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score", "predicted")
