"""What a lake's runs have finished, so that a stopped run goes on where it stopped.

Every stage of a run writes to a folder of its own. Only when all of it is written does the manifest name the
folder; readers of a layer see the named folders and nothing else. So half-written output is never read, a
finished stage never runs twice, and layers grow by what each run adds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentlake.session import table_or_none

MANIFEST = "run_id string, stage string, path string, rows bigint"


class RunLog:
    """The manifest of the lake in ``folder``. It has a row for each stage of each run, and nothing of their data."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def finished(self, stage: str) -> list[Row]:
        """The runs that finished ``stage``, in the order of their ids."""
        manifest = table_or_none(self.spark, self.folder, "manifest")
        return [] if manifest is None else sorted(manifest.where(F.col("stage") == stage).collect(), key=lambda row: row["run_id"])

    def run(self, run_id: str, stage: str, write: Callable[[str], DataFrame]) -> Row:
        """Run a stage unless this run has finished it. ``write`` takes a new folder and returns what it wrote there."""
        for row in self.finished(stage):
            if row["run_id"] == run_id:
                return row
        path = f"{self.folder}/{stage}/load={uuid.uuid4().hex}"
        done = (run_id, stage, path, write(path).count())
        self.spark.createDataFrame([done], MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.folder}/manifest")
        return Row("run_id", "stage", "path", "rows")(*done)

    def layer(self, stage: str, schema: StructType, part: str = "") -> DataFrame:
        """All that finished runs of ``stage`` have written, or written to its folder ``part``."""
        paths = [row["path"] + part for row in self.finished(stage)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if not part:
            reader = reader.option("basePath", f"{self.folder}/{stage}")
        return reader.parquet(*paths).select(*schema.names)
