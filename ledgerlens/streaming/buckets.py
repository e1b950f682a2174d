"""Stored tables in buckets by key, so that a change opens and rewrites only the buckets it touches.

Every rewritten bucket goes to a new folder.  One appended row then names the current
folder of every bucket of every table, which makes all changes of a step visible at
once; a stop before it leaves the earlier state.  Earlier folders stay until an
operator removes them.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgerlens.session import join_path, new_run_id

STATES = "saved_at long, buckets int, folders string"


class BucketedTables:
    """Tables under ``root``; ``buckets`` counts only when they are first written."""

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark, self.root = spark, root
        saved = self._saved()
        self.buckets: int = saved["buckets"] if saved else buckets
        self.folders: dict[str, dict[str, str | None]] = json.loads(saved["folders"]) if saved else {}

    def _saved(self):
        try:
            states = self.spark.read.schema(STATES).parquet(join_path(self.root, "_states"))
        except AnalysisException:
            return None
        return states.orderBy(F.desc("saved_at")).first()

    def bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame, key: str) -> list[int]:
        """The buckets that hold these keys: at most as many numbers as there are buckets."""
        return sorted(row[0] for row in keys.select(self.bucket(F.col(key))).distinct().collect())

    def read(self, table: str, schema: StructType, buckets: list[int] | None = None) -> DataFrame:
        """Current rows of some buckets, or of all."""
        known = self.folders.get(table, {})
        paths = [known.get(str(b)) for b in (range(self.buckets) if buckets is None else buckets)]
        paths = [path for path in paths if path]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, key: str, buckets: list[int]) -> dict[str, str | None]:
        """Write the whole new content of ``buckets``; returns their folders, None for those without rows."""
        path = join_path(self.root, table, new_run_id())
        rows.withColumn("_bucket", self.bucket(F.col(key))).repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        held = {row[0] for row in self.spark.read.schema("_bucket int").parquet(path).distinct().collect()}
        return {str(b): join_path(path, f"_bucket={b}") if b in held else None for b in buckets}

    def commit(self, changes: dict[str, dict[str, str | None]]) -> None:
        """Make the new folders current, all at once."""
        folders = {table: self.folders.get(table, {}) | changes.get(table, {}) for table in self.folders | changes}
        row = [(time.time_ns(), self.buckets, json.dumps(folders))]
        self.spark.createDataFrame(row, STATES).coalesce(1).write.mode("append").parquet(join_path(self.root, "_states"))
        self.folders = folders
