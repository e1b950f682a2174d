"""Append-only tables made visible batch by batch through a commit log.

Each micro-batch attempt writes its rows under
``<table>/batch_id=<n>/attempt=<id>/`` and, once every table of the batch
is written, one row is appended to the pipeline's ``_batches`` log.  A
reader keeps only the first committed attempt of each batch, so a batch
replayed after a stop (same batch id, new attempt) is never counted twice
and a half-written attempt is never seen.  Keyed tables are changelogs:
the row from the newest batch wins per key, and a tombstone (``deleted``)
removes the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgerlens.operators.dedup import latest_versions
from ledgerlens.session import join_path

COMMIT_SCHEMA = "batch_id long, attempt string, committed_at timestamp"


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = join_path(root, "_batches")

    def commit(self, batch_id: int, attempt: str) -> None:
        row = [(int(batch_id), attempt, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def committed(self) -> DataFrame:
        """(batch_id, attempt) of the first committed attempt of every batch."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], "batch_id long, attempt string")
        first = log.groupBy("batch_id").agg(F.min_by("attempt", "committed_at").alias("attempt"))
        return first


class BatchTable:
    """One append-only table written per batch attempt."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType, keys=()):
        self.spark = spark
        self.path = join_path(root, name)
        self.schema = schema
        self.keys = list(keys)

    def write(self, df: DataFrame, batch_id: int, attempt: str) -> None:
        target = join_path(self.path, f"batch_id={int(batch_id)}", f"attempt={attempt}")
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(target)

    def rows(self, log: CommitLog, before_batch: int | None = None) -> DataFrame:
        """Committed rows (with their batch_id), optionally of earlier batches only."""
        full = StructType(self.schema.fields).add("batch_id", "long").add("attempt", "string")
        try:
            data = self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], full)
        committed = log.committed()
        if before_batch is not None:
            data = data.filter(F.col("batch_id") < before_batch)
            committed = committed.filter(F.col("batch_id") < before_batch)
        return data.join(committed, ["batch_id", "attempt"], "left_semi")

    def current(self, log: CommitLog) -> DataFrame:
        """Changelog view: newest committed row per key, tombstones removed."""
        rows = self.rows(log).withColumn("__key", F.struct(*self.keys))
        newest = latest_versions(rows, "__key", "batch_id")
        out = newest.drop("__key", "attempt", "batch_id")
        if "deleted" in out.columns:
            out = out.filter(~F.col("deleted")).drop("deleted")
        return out
