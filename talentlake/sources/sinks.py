"""Layer writers: bronze landing, silver versions and run snapshots.

Writes are idempotent where a rerun is expected. Bronze lands partitioned by
platform and ingest day and skips record ids already landed; because the join
includes the partition columns, Spark's dynamic partition pruning reads only the
days that the new batch touches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from talentlake.functions.dates import ntz_literal
from talentlake.session import BROADCAST_MAX_ROWS, broadcast_if_small, run_folder, table, table_or_none

BRONZE_PARTITIONS = ["platform", "ingest_date"]
# Rows one writer task lands in a partition before the partition is split over more tasks.
ROWS_PER_WRITER = 1_000_000
# Copies of one record that may meet in a writer task; of more, each reading task passes on one.
COPIES_PER_WRITER = 1_000
# Look-back horizon of a snapshot per run mode, in days.
SNAPSHOT_DAYS = {"test": 7, "prod": 1}


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# --------------------------------------------------------------------------- bronze


def with_partitions(postings: DataFrame) -> DataFrame:
    """Postings with the columns that bronze is partitioned by: lower-cased platform and the ingest day."""
    return postings.withColumn("platform", F.lower("platform")).withColumn("ingest_date", F.to_date("fetched_at"))


def bronze_landing(postings: DataFrame) -> DataFrame:
    """Postings as landed: one row per record id, lower-cased platform and the ingest day."""
    return with_partitions(postings.dropDuplicates(["record_id"]))


def scattered_records(rows: DataFrame) -> DataFrame:
    """Hashed ids (``__id``) of records with rows in several partitions, or with more copies than one task should get."""
    place = F.struct(*BRONZE_PARTITIONS)
    seen = rows.groupBy("__id").agg(
        F.min(place).alias("__first"), F.max(place).alias("__last"), F.count(F.lit(1)).alias("__copies")
    )
    return seen.filter((F.col("__first") != F.col("__last")) | (F.col("__copies") > COPIES_PER_WRITER)).select("__id")


def rows_to_land(postings: DataFrame, existing: DataFrame | None = None, rows_per_writer: int = ROWS_PER_WRITER) -> DataFrame:
    """One row for each record id that ``existing`` lacks, laid out and sorted for one writer task per partition or more.

    Copies of a record nearly always share a partition and so meet in its writer task: whole rows are
    shuffled once. Only records whose copies don't are reduced to one row before that, or all records
    if those are too many to name in every task.
    """
    new = with_partitions(postings).withColumn("__id", F.xxhash64("record_id"))
    scattered = scattered_records(new)
    count = scattered.limit(BROADCAST_MAX_ROWS + 1).count()
    if count > BROADCAST_MAX_ROWS:
        new = new.dropDuplicates(["record_id"])
    elif count:
        reduced = new.join(F.broadcast(scattered), "__id", "left_semi").dropDuplicates(["record_id"])
        new = new.join(F.broadcast(scattered), "__id", "left_anti").unionByName(reduced)
    if existing is not None:
        new = new.join(existing.select("record_id", *BRONZE_PARTITIONS), ["record_id", *BRONZE_PARTITIONS], "left_anti")
    writers = writers_per_partition(postings, rows_per_writer)
    salted = new.join(writers, BRONZE_PARTITIONS, "left").withColumn(
        "__writer", F.pmod("__id", F.coalesce(F.col("__writers"), F.lit(1)))
    )
    # Rows of one (platform, day) go to as many writer tasks as its size needs, and each
    # task appends to its own files, so a platform-day holding a third of the data is
    # written in parallel instead of by one task; small partitions stay one file.
    # An empty platform lands in the same folder as a missing one. Without nulls, one sort serves
    # both the search for copies and the writer, which takes one folder after the other.
    return (
        salted.withColumn("platform", F.coalesce("platform", F.lit("")))
        .repartition(*BRONZE_PARTITIONS, "__writer")
        .dropDuplicates([*BRONZE_PARTITIONS, "__writer", "record_id"])
        .drop("__id", "__writers", "__writer")
    )


def write_bronze(postings: DataFrame, path: str, rows_per_writer: int = ROWS_PER_WRITER) -> DataFrame:
    """Land postings under ``path``, partitioned by platform and ingest day, once per record id.

    Record ids already landed are skipped, so writing the same input twice leaves
    one copy. Returns the landing rows of these postings (one per record id); the
    written folder is not listed again, since at one folder per platform and day
    listing it costs more than the write.
    """
    new = rows_to_land(postings, _existing(postings.sparkSession, path), rows_per_writer)
    new.write.mode("append").partitionBy(*BRONZE_PARTITIONS).parquet(path)
    return bronze_landing(postings).select("record_id", "platform", "ingest_date", "query", "fetched_at", "seq")


WRITE_BRONZE_SQL = """
SELECT DISTINCT ON (record_id) record_id, lower(platform) AS platform, CAST(fetched_at AS DATE) AS ingest_date, query,
       fetched_at, seq
FROM bronze_postings
"""


def writers_per_partition(postings: DataFrame, rows_per_writer: int = ROWS_PER_WRITER) -> DataFrame:
    """Writer tasks for each (platform, day): one per ``rows_per_writer`` rows, at least one.

    Sizes are counted on the input (repeats included, an upper bound), reading
    two columns; the result has one row per partition, and is broadcast when that
    count is within the checked bound.
    """
    sizes = postings.groupBy(
        F.lower("platform").alias("platform"), F.to_date("fetched_at").alias("ingest_date")
    ).agg(F.ceil(F.count(F.lit(1)) / F.lit(int(rows_per_writer))).cast("long").alias("__writers"))
    return broadcast_if_small(sizes)


# --------------------------------------------------------------------------- silver


def latest_per_record(silver: DataFrame) -> DataFrame:
    """One row per record id: exact repeats collapse; of differing rows the highest ``seq`` stays."""
    cols = ["record_id", "seq", "vaga", "confianca", "campos_incertos"]
    return (
        silver.groupBy("record_id")
        .agg(F.max_by(F.struct(*cols[1:]), "seq").alias("__r"))
        .select("record_id", *[F.col(f"__r.{c}").alias(c) for c in cols[1:]])
    )


WRITE_SILVER_SQL = """
SELECT record_id, max(seq) AS seq, arg_max(vaga, seq) AS vaga, arg_max(confianca, seq) AS confianca,
       arg_max(campos_incertos, seq) AS campos_incertos
FROM silver_postings GROUP BY record_id
"""


def write_silver(silver: DataFrame, path: str, version: str | None = None, dry_run: bool = False) -> DataFrame:
    """Persist validated records: appended, or as a new version folder for a backfill; a dry run writes nothing.

    Records that the folder holds already stay as they are, so appending twice changes nothing.
    """
    rows = latest_per_record(silver)
    if dry_run:
        return rows
    target = path if version is None else f"{path.rstrip('/')}/version={version}"
    stored = table_or_none(rows.sparkSession, *target.rstrip("/").rsplit("/", 1))
    new = rows if stored is None else rows.join(stored.select("record_id"), "record_id", "left_anti").select(*rows.columns)
    new.write.mode("append").parquet(target)
    return rows.sparkSession.read.parquet(target).join(rows.select("record_id"), "record_id", "left_semi")


# --------------------------------------------------------------------------- snapshots


def run_time(as_of: dt.datetime | Column) -> Column:
    when = as_of if isinstance(as_of, Column) else ntz_literal(as_of)
    return when.cast("timestamp_ntz")


def snapshot_rows(shortlist: DataFrame, mode: str, as_of: dt.datetime | Column) -> DataFrame:
    """Shortlist rows with the run envelope: time, mode, horizon in days and the job count."""
    if mode not in SNAPSHOT_DAYS:
        raise ValueError(f"mode must be one of {sorted(SNAPSHOT_DAYS)}")
    # Copies are dropped after the rest of the posting, which would be shuffled with them.
    rows = shortlist.select(
        "record_id", F.col("vaga.titulo_original").alias("titulo_original"), F.col("vaga.empresa").alias("empresa")
    ).dropDuplicates(["record_id"])
    total = rows.agg(F.count(F.lit(1)).alias("total_jobs"))
    return rows.join(F.broadcast(total), how="cross").select(
        "record_id",
        "titulo_original",
        "empresa",
        run_time(as_of).alias("collected_at"),
        F.lit(mode).alias("mode"),
        F.lit(SNAPSHOT_DAYS[mode]).alias("days_filter"),
        "total_jobs",
    )


WRITE_SNAPSHOT_SQL = """
WITH s AS (SELECT DISTINCT ON (record_id) record_id, vaga.titulo_original AS titulo_original, vaga.empresa AS empresa
           FROM silver_postings)
SELECT record_id, titulo_original, empresa,
       (SELECT CAST(max(vaga.data_coleta) AS TIMESTAMP) FROM silver_postings) AS collected_at,
       'test' AS mode, 7 AS days_filter, (SELECT count(*) FROM s) AS total_jobs
FROM s
"""


def write_snapshot(shortlist: DataFrame, folder: str, mode: str, as_of: dt.datetime | Column) -> DataFrame:
    """Write a run's shortlist as JSON lines in a new folder under ``folder``; an empty run writes nothing.

    Returns the saved rows, read from that folder.
    """
    rows = snapshot_rows(shortlist, mode, as_of)
    if shortlist.isEmpty():
        return rows
    target = f"{folder.rstrip('/')}/run={uuid.uuid4().hex}"
    rows.write.mode("errorifexists").json(target)
    # The JSON lines give the run's time in milliseconds only.
    return rows.sparkSession.read.schema(rows.schema).json(target).withColumn("collected_at", run_time(as_of))


# --------------------------------------------------------------------------- jobs over a lake folder


def write_bronze_job(spark: SparkSession, root: str) -> DataFrame:
    return write_bronze(table(spark, root, "bronze_postings"), run_folder(spark, "bronze"))


def write_silver_job(spark: SparkSession, root: str) -> DataFrame:
    return write_silver(table(spark, root, "silver_postings"), run_folder(spark, "silver"), version="1")


def write_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the silver records as one test-mode run, stamped with the latest collection date."""
    silver = table(spark, root, "silver_postings")
    latest = silver.agg(F.max("vaga.data_coleta")).first()[0]
    as_of = dt.datetime.combine(latest, dt.time()) if latest else dt.datetime(1970, 1, 1)
    return write_snapshot(silver, run_folder(spark, "snapshots"), "test", as_of)
