"""Tables kept as numbered full snapshots, for merge-style updates.

Without a transactional table format a merge cannot rewrite files that the
same job reads, so each merge writes the merged table as the next snapshot
folder ``v=<number>`` and readers take the highest committed one (the one
holding the writer's ``_SUCCESS`` marker). Writing a given number again
replaces that snapshot, which makes a replayed streaming batch idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.config import list_dir, path_exists, scratch_path


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str | None, name: str = "table"):
        self.spark = spark
        self.path = (path or scratch_path(spark, name)).rstrip("/")

    def _dir(self, version: int) -> str:
        return f"{self.path}/v={version:010d}"

    def versions(self) -> list[int]:
        found = []
        for entry in list_dir(self.spark, self.path):
            if entry.startswith("v=") and path_exists(self.spark, f"{self.path}/{entry}/_SUCCESS"):
                found.append(int(entry[2:]))
        return sorted(found)

    def current(self, before: int | None = None) -> DataFrame | None:
        """The latest committed snapshot (only those numbered below ``before``)."""
        versions = [v for v in self.versions() if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(self._dir(versions[-1]))

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as snapshot ``version`` (default: one past the latest)."""
        if version is None:
            existing = self.versions()
            version = (existing[-1] + 1) if existing else 0
        df.write.mode("overwrite").parquet(self._dir(version))
        return version
