"""Intermediate tables in the shared folder, so that later steps outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from talentlake.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
