"""Incremental jobs over tables read as streams: counts, refinement and alerts.

Every job is a Structured Streaming query with a checkpoint and
``foreachBatch``. Cross-batch state that must never expire (a capture seen once
is counted once, however late its copy arrives) is kept in Parquet tables rather
than in the streaming state store, so it can grow with the data:

* each micro-batch finds its *new* members with an anti-join against the state
  table and appends them under its own ``batch_id`` partition;
* a replayed batch (after a failure) overwrites its own partition and ignores
  it when reading earlier state, so a replay never counts twice;
* results are kept as per-batch deltas and summed when read, so a restart from
  the checkpoint gives the same answer as one batch over the whole table.

State tables are partitioned by a coarse key derived from the data (the month of
a day, or a bucket of ``seq``), and a micro-batch reads only the partitions between
its own lowest and highest. A micro-batch takes files up to a size, however many
they are: each one looks up the state and writes its deltas, so a batch per small
file would cost more than the rows in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from talentlake.functions.text import norm_name
from talentlake.session import run_folder, table

# Buckets of the capture ``seq`` used to partition the seen-capture state.
SEQ_BUCKET = 1_000_000
# Size of the files that one micro-batch takes (a larger file is a batch of its own).
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A table of the lake read as a stream: a ``<name>.parquet`` file or folder in ``root``, else a ``<name>`` folder.

    A micro-batch takes ``max_files_per_trigger`` files if that is given, else files up to ``max_bytes_per_trigger``.
    """
    schema = table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    jvm = spark.sparkContext._jvm
    path = f"{root.rstrip('/')}/{name}.parquet"
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return reader.parquet(f"{root.rstrip('/')}/{name}")
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the ``batch_id`` partitions of ``path``, replacing an earlier attempt of that batch.

    Returns what this batch wrote, read back with the written schema, so an empty
    batch reads as no rows rather than as a folder whose schema cannot be inferred.
    """
    parts = [*(partitions or []), "batch_id"]
    stamped = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    return read_written(df.sparkSession, path, stamped.schema).filter(F.col("batch_id") == int(batch_id))


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Everything written under ``path`` by ``write_batch``, read with a known schema (no rows when nothing was)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


CAPTURE_DELTAS = ("platform string, query string, captures bigint, json_captures bigint, "
                  "last_fetched_at timestamp_ntz, batch_id bigint")
BRONZE_DELTAS = "platform string, day date, postings bigint, companies bigint, batch_id bigint"


def earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote under ``path`` (this batch's own partial writes are ignored)."""
    df = _read_or_none(spark, path)
    return None if df is None else df.filter(F.col("batch_id") < int(batch_id))


def new_members(rows: DataFrame, state: str, keys: list[str], batch_id: int,
                part: Column | None = None) -> DataFrame:
    """Rows whose ``keys`` no earlier batch has seen; they are recorded in ``state`` and returned.

    ``part`` (a coarse function of the keys, such as the month of a day) partitions
    the state table and joins with the keys, so the anti-join needs only the
    partitions that this batch's rows fall in.
    """
    spark = rows.sparkSession
    seen = earlier(spark, state, batch_id)
    fresh = rows.dropDuplicates(keys)
    cols = list(keys)
    if part is not None:
        fresh = fresh.withColumn("part", part)
        cols = ["part", *keys]
    if seen is not None:
        if part is not None:
            low, high = rows.select(part.alias("part")).agg(F.min("part"), F.max("part")).first()
            seen = seen.filter(F.col("part").between(low, high))
        fresh = fresh.join(seen.select(*cols), cols, "left_anti")
    return write_batch(fresh, state, batch_id, ["part"] if part is not None else None).drop("batch_id", "part")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler``, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------- capture counts


def capture_counts_handler(out: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: new captures (by ``seq``) counted per platform and query as a delta."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "seq",
            "platform",
            "query",
            F.coalesce(F.lower("content_type").startswith("application/json"), F.lit(False)).alias("is_json"),
            "fetched_at",
        )
        fresh = new_members(rows, f"{out}/state/captures", ["seq"], batch_id,
                            F.floor(F.col("seq") / SEQ_BUCKET).cast("bigint"))
        delta = fresh.groupBy("platform", "query").agg(
            F.count(F.lit(1)).alias("captures"),
            F.count_if("is_json").alias("json_captures"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        write_batch(delta, f"{out}/deltas", batch_id)

    return handle


def capture_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """Running distinct captures per platform and query: the sum of all batch deltas."""
    deltas = read_written(spark, f"{out}/deltas", CAPTURE_DELTAS)
    return deltas.groupBy("platform", "query").agg(
        F.sum("captures").cast("bigint").alias("captures"),
        F.sum("json_captures").cast("bigint").alias("json_captures"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def stream_capture_counts(spark: SparkSession, captures: DataFrame, out: str) -> DataFrame:
    """Run the capture counts over a capture stream into ``out`` and return the running result."""
    run_available(captures, capture_counts_handler(out), f"{out}/checkpoint")
    return capture_counts_result(spark, out)


# --------------------------------------------------------------------------- bronze per day


def bronze_daily_handler(out: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: new records and new companies per lower-cased platform and fetch day.

    A late row (old ``fetched_at``, large ``seq``) lands in its own day's partition
    of the state, so it is counted there: nothing is dropped as late.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.lower("platform").alias("platform"),
            F.to_date("fetched_at").alias("day"),
            "record_id",
            norm_name(F.col("company")).alias("company"),
        )
        month = F.trunc("day", "month")
        records = new_members(rows.select("day", "platform", "record_id"), f"{out}/state/records",
                              ["day", "platform", "record_id"], batch_id, month)
        companies = new_members(rows.filter(F.col("company").isNotNull()).select("day", "platform", "company"),
                                f"{out}/state/companies", ["day", "platform", "company"], batch_id, month)
        delta = (
            records.groupBy("platform", "day").agg(F.count(F.lit(1)).alias("postings"))
            .join(companies.groupBy("platform", "day").agg(F.count(F.lit(1)).alias("companies")),
                  ["platform", "day"], "full")
            .fillna(0, ["postings", "companies"])
        )
        write_batch(delta, f"{out}/deltas", batch_id)

    return handle


def bronze_daily_result(spark: SparkSession, out: str) -> DataFrame:
    deltas = read_written(spark, f"{out}/deltas", BRONZE_DELTAS)
    return deltas.groupBy("platform", "day").agg(
        F.sum("postings").cast("bigint").alias("postings"), F.sum("companies").cast("bigint").alias("companies")
    )


def stream_bronze_daily(spark: SparkSession, bronze: DataFrame, out: str) -> DataFrame:
    """Run the per-day bronze counts over a bronze stream into ``out`` and return the result."""
    run_available(bronze, bronze_daily_handler(out), f"{out}/checkpoint")
    return bronze_daily_result(spark, out)


# --------------------------------------------------------------------------- jobs over a lake folder


def stream_capture_counts_job(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_capture_counts")
    return stream_capture_counts(spark, stream_table(spark, root, "captures"), out)


def stream_bronze_daily_job(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_bronze_daily")
    return stream_bronze_daily(spark, stream_table(spark, root, "bronze_postings"), out)


STREAM_CAPTURE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM captures)
SELECT platform, query, count(*) AS captures,
       count(*) FILTER (WHERE starts_with(lower(content_type), 'application/json')) AS json_captures,
       max(fetched_at) AS last_fetched_at
FROM c GROUP BY platform, query
"""

STREAM_BRONZE_DAILY_SQL = r"""
WITH b AS (SELECT DISTINCT ON (record_id) lower(platform) AS platform, CAST(fetched_at AS DATE) AS day, record_id,
                  lower(regexp_replace(company, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS company
           FROM bronze_postings)
SELECT platform, day, count(DISTINCT record_id) AS postings, count(DISTINCT company) AS companies
FROM b GROUP BY platform, day
"""
