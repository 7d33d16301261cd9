"""Exact duplicates by sorting contents.

Splitters sampled from the data range-partition the normalised texts, an external sort places equal
texts side by side, and each text is compared in full with its neighbour. Of equal texts, the row
with the smallest identifier stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.llm.staging import staged
from talentlake.session import table

#: White space that counts as one space: two or more of these characters, or one that isn't a space.
SPACE_RUNS = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slices: int = 64) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal once runs of white space are one space.

    Returns a row for each input row: the id, ``keep_id`` (the smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). A null text counts as
    empty; rows with a null id sort before all others; rows that repeat an id stay separate rows; an
    empty table gives an empty result; other columns are ignored.

    Sort keys begin with a short prefix and a hash of the text, so the sampled splitters stay small
    whatever the length of the texts. A text that fills much of the table is dealt out over up to
    ``slices`` neighbouring ranges; within each, neighbours are compared in full, and only the first
    row of each run stands for it when the slices meet by the SHA-256 of the text.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), SPACE_RUNS, " ")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("content")).select(
        "id",
        "content",
        F.substring("content", 1, 12).alias("head"),
        F.xxhash64("content").alias("hashed"),
        F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"),
    )
    place = ["head", "hashed", "slice"]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = Window.partitionBy(*place).orderBy("content", "id")
    compared = (
        rows.repartitionByRange(partitions, *place)
        .withColumn("first_of_run", ~F.col("content").eqNullSafe(F.lag("content").over(ordered)))
        .select("id", F.unhex(F.sha2("content", 256)).alias("digest"), "first_of_run")
    )
    compared = staged(compared, "sorted-contents")
    groups = compared.groupBy("digest").agg(
        F.min(F.when(F.col("first_of_run"), F.struct("id"))).alias("keep"), F.count("*").alias("group_size")
    )
    # Written first, so that the join below knows its size, and can split a group that fills the table.
    repeated = staged(groups.where("group_size > 1"), "repeated-contents")
    keep_id = F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id"))
    return compared.join(repeated, "digest", "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the document that stands for its exact copies."""
    return exact_duplicates(table(spark, folder, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""
