"""A current-state table kept by upserting change rows.

Each merge writes a complete new *version* of the table under
``<root>/version=<name>`` and reads the previous version from storage, so
lineage never grows across merges.  A version counts only once Spark has
committed it (its ``_SUCCESS`` marker exists): a merge that stops half way
leaves the previous version current, so each merge applies fully or not at
all.  Versions are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.times import open_end
from ..sources.files import committed, finished_attempt, list_dirs, next_attempt


class CurrentTable:
    def __init__(self, spark: SparkSession, root: str, keys, columns):
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.columns = list(keys), list(columns)

    def _path(self, version: str) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[str]:
        names = [d.split("=", 1)[1] for d in list_dirs(self.spark, self.root) if d.startswith("version=")]
        return [v for v in sorted(names) if committed(self.spark, self._path(v))]

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self._path(versions[-1]))

    def initialise(self, rows: DataFrame, version: str = "00000000") -> None:
        """Write the starting rows (``columns`` plus ``updated_at``)."""
        self._write(rows.select(*self.columns, "updated_at"), version)

    def has(self, version: str) -> bool:
        return finished_attempt(self.spark, self._path(version)) is not None

    def _write(self, rows: DataFrame, version: str) -> None:
        if self.has(version):
            raise FileExistsError(f"version {version} is already written under {self.root}")
        rows.write.mode("errorifexists").parquet(next_attempt(self.spark, self._path(version)))

    def merge(self, changes: DataFrame, version: str) -> None:
        """Upsert one run's change rows as a new version.

        Open I/U rows replace every row of their key; a key with a D row is
        removed.  ``version`` names must sort in merge order.
        """
        current = self.read()
        is_open = (F.col("valid_to") == open_end()) & F.col("op").isin("I", "U")
        touched = changes.where(is_open | (F.col("op") == "D")).select(*self.keys).distinct()
        upserts = changes.where(is_open).select(*self.columns, F.col("valid_from").alias("updated_at"))
        merged = current.join(touched, self.keys, "left_anti").unionByName(upserts)
        self._write(merged, version)
