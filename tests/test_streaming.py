"""Streams equal the batch result, also when stopped and restarted from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from talentlake.streaming import incremental as S
from tests.compare import assert_same


def _split(spark, src: str, dest: str, order: str, parts: int) -> None:
    """Write ``src`` as ``parts`` files under ``dest``, in ``order``, so a stream sees several batches."""
    df = spark.read.parquet(src)
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.mode("overwrite").parquet(f"{dest}/part{i}")


def _stream_dir(spark, path, schema, max_files=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option(
        "recursiveFileLookup", "true").parquet(path)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_capture_counts_equal_batch(spark, request, which):
    root = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="stream-test-")
    df = S.stream_capture_counts(spark, S.stream_table(spark, root, "captures", 1), out)
    assert_same(df, root, S.STREAM_CAPTURE_COUNTS_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_bronze_daily_equal_batch(spark, request, which):
    root = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="stream-test-")
    df = S.stream_bronze_daily(spark, S.stream_table(spark, root, "bronze_postings", 1), out)
    assert_same(df, root, S.STREAM_BRONZE_DAILY_SQL)


def test_bronze_daily_restart_gives_batch_result(spark, odd):
    """Arrival in seq order over several batches, a stop, more files, a restart: same as one batch."""
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(odd, "bronze_postings.parquet")
    staged = os.path.join(work, "staged")
    _split(spark, src, staged, "seq", 4)
    schema = spark.read.parquet(src).schema
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out = os.path.join(work, "out")
    os.rename(os.path.join(staged, "part1"), os.path.join(inbox, "part1"))
    os.rename(os.path.join(staged, "part2"), os.path.join(inbox, "part2"))
    S.run_available(_stream_dir(spark, inbox, schema), S.bronze_daily_handler(out), f"{out}/checkpoint")
    os.rename(os.path.join(staged, "part3"), os.path.join(inbox, "part3"))
    os.rename(os.path.join(staged, "part4"), os.path.join(inbox, "part4"))
    S.run_available(_stream_dir(spark, inbox, schema), S.bronze_daily_handler(out), f"{out}/checkpoint")
    assert spark.read.parquet(f"{out}/deltas").select("batch_id").distinct().count() == 4
    assert_same(S.bronze_daily_result(spark, out), odd, S.STREAM_BRONZE_DAILY_SQL)


def test_replayed_batch_counts_once(spark, odd):
    """A batch handled twice (as after a failure before the checkpoint commit) adds nothing the second time."""
    out = tempfile.mkdtemp(prefix="stream-test-")
    captures = spark.read.parquet(os.path.join(odd, "captures.parquet"))
    handle = S.capture_counts_handler(out)
    handle(captures, 0)
    handle(captures, 0)
    handle(captures, 1)
    assert_same(S.capture_counts_result(spark, out), odd, S.STREAM_CAPTURE_COUNTS_SQL)


def test_refine_stream_loads_each_record_once(spark, odd):
    """Bronze arriving in two parts, with a restart between them, loads the same facts as one pass."""
    from talentlake.streaming import refine

    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(odd, "bronze_postings.parquet")
    schema = spark.read.parquet(src).schema
    staged = os.path.join(work, "staged")
    _split(spark, src, staged, "seq", 2)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out = os.path.join(work, "out")
    os.rename(os.path.join(staged, "part1"), os.path.join(inbox, "part1"))
    refine.stream_refine(spark, odd, _stream_dir(spark, inbox, schema), out)
    os.rename(os.path.join(staged, "part2"), os.path.join(inbox, "part2"))
    refine.stream_refine(spark, odd, _stream_dir(spark, inbox, schema), out)
    facts = refine.stream_refine(spark, odd, _stream_dir(spark, inbox, schema), out)
    split_ids = [r["record_id"] for r in facts.collect()]
    assert len(split_ids) == len(set(split_ids)) > 0
    whole = refine.stream_refine(spark, odd, S.stream_table(spark, odd, "bronze_postings"), os.path.join(work, "whole"))
    assert sorted(split_ids) == sorted(r["record_id"] for r in whole.collect())
    keys = [r["vaga_sk"] for r in facts.collect()]
    assert len(keys) == len(set(keys))


def test_refine_stream_loads_a_record_whose_answer_comes_later(spark, odd):
    """The answer to the first batch's record, made up for the test, arrives before the third batch."""
    from talentlake.streaming import refine

    root, out = tempfile.mkdtemp(prefix="late-answer-"), tempfile.mkdtemp(prefix="late-answer-out-")
    for name in ("fact_vagas", "dim_empresa", "dim_localidade", "dim_tempo", "silver_postings"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(5).write.parquet(f"{root}/{name}.parquet")
    responses = spark.read.parquet(os.path.join(odd, "model_responses.parquet"))
    responses.limit(0).write.parquet(f"{root}/model_responses.parquet")
    bronze = spark.read.parquet(os.path.join(odd, "bronze_postings.parquet"))
    known = spark.read.parquet(f"{root}/silver_postings.parquet", f"{root}/fact_vagas.parquet").select("record_id")
    ids = [row[0] for row in bronze.select("record_id").distinct().join(known, "record_id", "left_anti").orderBy("record_id").limit(4).collect()]
    handle = refine.refine_handler(spark, root, out)
    handle(bronze.where(F.col("record_id") == ids[0]), 0)
    handle(bronze.where(F.col("record_id") == ids[1]), 1)
    answer = {name: None for name in responses.columns} | {
        "record_id": ids[0], "attempt": 1, "platform": "gupy", "model": "m", "response": '{"vaga": {"titulo_original": "Dev", "empresa": "Acme"}, "confianca": 0.9}'}
    spark.createDataFrame([tuple(answer[name] for name in responses.columns)], StructType([StructField(f.name, f.dataType) for f in responses.schema])).write.mode(
        "append").parquet(f"{root}/model_responses.parquet")
    handle(bronze.where(F.col("record_id") == ids[2]), 2)
    handle(bronze.where(F.col("record_id") == ids[3]), 3)
    assert [row["record_id"] for row in spark.read.parquet(f"{out}/fact_vagas").collect()] == [ids[0]]
    left = spark.read.parquet(f"{out}/unanswered").where("batch_id = 3").select("record_id").collect()
    assert {row[0] for row in left} == set(ids[1:])


def _in_small_files(spark, odd: str, name: str, files: int = 5) -> str:
    """A copy of the tables of ``odd`` in which ``name`` is a folder of ``files`` files."""
    root = tempfile.mkdtemp(prefix="small-files-")
    for table in os.listdir(odd):
        if table != f"{name}.parquet":
            os.symlink(os.path.join(odd, table), os.path.join(root, table))
    spark.read.parquet(os.path.join(odd, f"{name}.parquet")).repartition(files).write.parquet(f"{root}/{name}.parquet")
    return root


def _batches_of(monkeypatch, module, job: str, spark, root: str) -> int:
    """How many micro-batches a stream job takes for the tables of ``root``."""
    out = tempfile.mkdtemp(prefix="small-files-out-")
    monkeypatch.setattr(module, "run_folder", lambda spark, name: out)
    getattr(module, job)(spark, root)
    return len([name for name in os.listdir(f"{out}/checkpoint/commits") if name.isdigit()])


def test_refine_takes_small_files_together(spark, odd, monkeypatch):
    from talentlake.streaming import refine

    assert _batches_of(monkeypatch, refine, "stream_refine_job", spark, _in_small_files(spark, odd, "bronze_postings")) == 1


def test_bronze_daily_takes_small_files_together(spark, odd, monkeypatch):
    assert _batches_of(monkeypatch, S, "stream_bronze_daily_job", spark, _in_small_files(spark, odd, "bronze_postings")) == 1


def test_alerts_take_small_files_together(spark, odd, monkeypatch):
    from talentlake.streaming import refine

    assert _batches_of(monkeypatch, refine, "stream_alerts_job", spark, _in_small_files(spark, odd, "silver_postings")) == 1


def test_capture_counts_take_small_files_together(spark, odd, monkeypatch):
    assert _batches_of(monkeypatch, S, "stream_capture_counts_job", spark, _in_small_files(spark, odd, "captures")) == 1
