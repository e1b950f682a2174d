"""Session helpers: building a session, reusing results and scratch output."""

from __future__ import annotations

import os
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "ledgerlens", **conf: str) -> SparkSession:
    """A session configured for the jobs: AQE on, UTC, no web UI.

    On a cluster leave ``master`` unset so the launcher decides; the session
    reads ``spark.checkpoint.dir`` from the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a result that several later jobs read.

    With a shared checkpoint folder the result is written there once as a
    Parquet table and read back, which cuts the lineage: a lost executor
    never forces a rescan of the raw input, and later reads still prune
    columns.  (An eager ``checkpoint()`` would compute the plan twice, once
    to count and once to write.)  Without a checkpoint folder the result is
    persisted in memory and on disk; a lost block is then recomputed from
    lineage, which is still correct.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        path = join_path(folder, "ledgerlens-tables", new_run_id())
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def output_root(spark: SparkSession) -> str:
    """Shared folder for job output when the caller names none.

    Uses the cluster's checkpoint folder, else the SQL warehouse folder, so
    output never lands on one machine's temporary disk.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return base.rstrip("/") + "/ledgerlens-output"


def new_run_id() -> str:
    """A sortable, unique id for one run: time in ns, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
