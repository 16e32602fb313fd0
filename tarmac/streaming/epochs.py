"""Sinks that commit one output per micro-batch id.

``EpochAppendTable`` keeps each batch's rows under ``epoch=<id>``; a replayed
batch overwrites only its own partition, and readers of the state as of a
batch see only earlier epochs. Snapshot tables (``SnapshotTable``) hold
merged state, one snapshot per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import list_dir


class EpochAppendTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def epochs(self) -> list[int]:
        return sorted(int(e[len("epoch="):]) for e in list_dir(self.spark, self.path) if e.startswith("epoch="))

    def before(self, epoch: int) -> DataFrame | None:
        """Rows committed by batches before ``epoch`` (None if there are none yet)."""
        if not any(e < epoch for e in self.epochs()):
            return None
        return self.spark.read.parquet(self.path).where(F.col("epoch") < epoch).drop("epoch")

    def commit(self, rows: DataFrame, epoch: int) -> None:
        (
            rows.withColumn("epoch", F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("epoch")
