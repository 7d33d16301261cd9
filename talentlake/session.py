"""Session helpers: table paths, run folders and tuning defaults.

Library code never names a data folder; callers pass the folder that holds the
tables. Output of jobs that write goes under the shared checkpoint folder that the
cluster names in ``spark.checkpoint.dir``, in a fresh sub-folder per run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "captures",
    "bronze_postings",
    "model_responses",
    "silver_postings",
    "fact_vagas",
    "dim_empresa",
    "dim_localidade",
    "dim_tempo",
    "company_catalog",
    "run_log",
    "sent_ledger",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the lake: ``<root>/<name>.parquet`` (a file or a folder), else a ``<root>/<name>`` folder."""
    from pyspark.errors import AnalysisException

    base = root.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(f"{base}/{name}")


def table_or_none(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Like ``table``, but None if neither path exists; a table that can't be read is still an error."""
    from pyspark.errors import AnalysisException

    try:
        return table(spark, root, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own, so that tests and laptops can run jobs that
    write; on a cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="talentlake-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/talentlake/{job}/{uuid.uuid4().hex}"


def tune(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Session settings the jobs are designed around.

    Adaptive execution coalesces small shuffle partitions and splits skewed join
    partitions at run time, so ``shuffle_partitions`` can be set high for the
    largest stage (for example a few per executor core) without tiny tasks
    elsewhere. Scans read 256 MB splits; shuffles aim at 128 MB partitions.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256m")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(int(shuffle_partitions)))
    return spark


# Largest lookup table (in rows) that a join may copy to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` for a shuffled join.

    The check reads at most ``max_rows + 1`` rows, so a lookup table that has grown
    past the bound costs one short scan and falls back to a sort-merge join.
    """
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that grows with the data: both sides are shuffled, and it is never copied to every task.

    Record ids hardly compress, so Spark takes a long list of them for much smaller than it is
    and would send it whole through the driver.
    """
    return df.hint("merge")
