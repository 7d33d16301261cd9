"""From raw documents to a training mix, in stages.

Each stage takes the Spark session, the documents that the stage before it kept, and the folder of the
tables; it returns documents with the same columns. ``run`` writes the result of each stage to the shared
checkpoint folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.decontamination import benchmark_overlap, contaminated
from talentlake.llm.exact_duplicates import exact_duplicates
from talentlake.llm.mixing import QUALITY_WEIGHTS, TRAINING_ROWS, mix_domains
from talentlake.llm.near_duplicates import near_duplicates
from talentlake.llm.sampling import labelled_documents
from talentlake.llm.staging import staged
from talentlake.llm.toxicity import score_toxicity, training_sample
from talentlake.session import table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Leave out the documents whose ids are in ``dropped``. The ids are written first, so the join knows their size."""
    return docs.join(staged(dropped.select("doc_id"), "dropped-documents"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labels finds toxic."""
    # Numbered, so that no column of the documents has the name of a result.
    names = [f"column_{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index("text")]
    scored = score_toxicity(docs.toDF(*names), training_sample(docs, table(spark, folder, "labels")), text_col=text, keep_columns=True)
    return scored.where("predicted = 0").select(*names).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id. Rows without an id stay."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id. Rows without an id stay."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of, or more. Rows without an id stay."""
    return _without(docs, benchmark_overlap(docs, table(spark, folder, "benchmark")).where(contaminated()))


def mix_by_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that good and poor ones reach their target shares of tokens.

    ``copy`` numbers the copies of a document from 1, and ``mix_rate`` is how many were due. They replace
    columns of these names.
    """
    docs = docs.drop("mix_rate", "copy", "mix_tokens", "mix_domains", "mix_copies")
    training = labelled_documents(docs, table(spark, folder, "labels"), "quality", TRAINING_ROWS)
    mixed = mix_domains(docs, training, QUALITY_WEIGHTS)
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("copy")
    return mixed.where("mix_copies > 0").select(*docs.columns, "mix_rate", copies)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix_by_quality),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
