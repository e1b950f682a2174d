"""Versioned job output: a run's tables become visible all at once.

Every run writes into its own folder ``<root>/runs/<run_id>/`` and, only
after every table is written, appends one row to the commit log
``<root>/_commits`` (a Parquet table; an append is one atomic job commit).
Readers take the newest committed run.  A run stopped part way leaves
the previous complete output visible, never a mix, and a rerun replaces
the output as a whole by committing a newer run.  Nothing is deleted:
old runs stay until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.session import join_path, new_run_id

COMMITS = "_commits"
COMMIT_SCHEMA = "run_id string, committed_at timestamp, tables string"


class VersionedOutput:
    """A folder whose tables are replaced as a whole by committed runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start_run(self) -> "Run":
        return Run(self, new_run_id())

    def run_path(self, run_id: str, table: str | None = None) -> str:
        parts = ["runs", run_id] + ([table] if table else [])
        return join_path(self.root, *parts)

    def latest_run(self) -> str | None:
        """Id of the newest committed run, or None before the first commit."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(join_path(self.root, COMMITS))
        except AnalysisException:
            return None
        row = log.agg(F.max("run_id").alias("run_id")).first()
        return row["run_id"] if row else None

    def path(self, table: str) -> str:
        run_id = self.latest_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed run under {self.root}")
        return self.run_path(run_id, table)

    def read_parquet(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def read_csv(self, table: str, schema: str) -> DataFrame:
        return (
            self.spark.read.option("header", True)
            # Text may hold line breaks, so a part file is read as a whole.
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000")
            .schema(schema)
            .csv(self.path(table))
        )


class Run:
    """One attempt at producing the output; invisible until :meth:`commit`."""

    def __init__(self, output: VersionedOutput, run_id: str):
        self.output = output
        self.run_id = run_id
        self.tables: list[str] = []
        self._lock = threading.Lock()

    def write_parquet(self, df: DataFrame, table: str) -> str:
        path = self.output.run_path(self.run_id, table)
        df.write.mode("errorifexists").parquet(path)
        with self._lock:
            self.tables.append(table)
        return path

    def write_csv(self, df: DataFrame, table: str) -> str:
        """CSV with a header line in every part file; part order follows row order.

        Values are written exactly: Spark's CSV writer trims surrounding
        spaces unless told not to.  Empty text is written as ``""`` and NULL
        as an empty field, so the two stay apart when read back.
        """
        path = self.output.run_path(self.run_id, table)
        (
            df.write.mode("errorifexists")
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", '""')
            .csv(path)
        )
        with self._lock:
            self.tables.append(table)
        return path

    def commit(self) -> str:
        row = [(self.run_id, dt.datetime.now(dt.timezone.utc), ",".join(self.tables))]
        log = self.output.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1)
        log.write.mode("append").parquet(join_path(self.output.root, COMMITS))
        return self.run_id
