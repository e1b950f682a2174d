"""The transaction feed as a stream: ingestion and continuously kept totals.

``FeedPipeline`` reads the feed with Structured Streaming and handles each
micro-batch in ``foreachBatch``:

1. validate every message; rejected ones go to the quarantine table with
   their offset and reason;
2. accepted records are reduced to one per (id, updated_at) - the
   smallest feed offset wins, also over earlier batches, since files may
   arrive out of order - so redeliveries never repeat;
3. only the wallets, event days and liquidated wallets that the batch
   touches are recomputed (from the latest version of every id) and
   appended to changelog tables;
4. one commit row makes all of it visible at once.

A stop at any point is safe: Structured Streaming replays the batch with
the same id, the replay writes a fresh attempt, and readers keep only the
first committed attempt per batch.  Late records count in their own event
day, because days are recomputed, never closed by a watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.times import utc_day
from ledgerlens.operators.dedup import latest_versions
from ledgerlens.operators.sequences import position_within_key
from ledgerlens.session import join_path, new_run_id
from ledgerlens.sources import feed as feedsrc
from ledgerlens.sources.schemas import TXN_FEED
from ledgerlens.streaming.changelog import BatchTable, CommitLog

S, L, I, D, TS, DT, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.DateType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


RECORD = _schema(
    ("id", S), ("updated_at", TS), ("user", S), ("type", S), ("original_action", S), ("timestamp", TS),
    ("amount", D), ("assetPriceUSD", D), ("amountUSD", D), ("version", I), ("feed_offset", L), ("liquidator", S),
)
QUARANTINE = _schema(("feed_offset", L), ("reason", S), ("body", S))
WALLETS = _schema(
    ("user", S), ("transaction_count", L), ("first_ts", TS), ("last_ts", TS), ("total_volume_usd", D), ("deleted", B)
)
DAILY = _schema(("day", DT), ("type", S), ("transactions", L), ("usd_volume", D), ("deleted", B))
ALERTS = _schema(("id", S), ("user", S), ("liquidator", S), ("ts", TS), ("nth", L), ("deleted", B))
EMITTED = _schema(("id", S), ("user", S), ("liquidator", S), ("ts", TS), ("nth", L))

RECORD_COLUMNS = RECORD.fieldNames()

# Input files of one batch: a long backlog comes in many batches of bounded size.
FILES_PER_BATCH = 256


def latest_per_id(records: DataFrame) -> DataFrame:
    """Each id once: the version with the latest updated_at, ties to the smaller offset."""
    order = F.struct(F.col("updated_at"), (-F.col("feed_offset")).alias("neg_offset"))
    return latest_versions(records.withColumn("__order", order), "id", "__order").drop("__order")


def first_copies(records: DataFrame) -> DataFrame:
    """Each (id, updated_at) once: the copy with the smallest feed offset."""
    keyed = records.withColumns({"__k": F.struct("id", "updated_at"), "__o": -F.col("feed_offset")})
    return latest_versions(keyed, "__k", "__o").select(*RECORD_COLUMNS)


def wallet_totals(records: DataFrame) -> DataFrame:
    return records.filter(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.coalesce(F.sum("amountUSD"), F.lit(0.0)).alias("total_volume_usd"),
    )


def daily_volume(records: DataFrame) -> DataFrame:
    return (
        records.filter(F.col("timestamp").isNotNull())
        .groupBy(utc_day("timestamp").alias("day"), "type")
        .agg(F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum("amountUSD"), F.lit(0.0)).alias("usd_volume"))
    )


def _is_alert(df: DataFrame):
    return (F.col("type") == "LiquidationCall") & F.col("user").isNotNull() & F.col("timestamp").isNotNull()


def liquidation_alerts(records: DataFrame) -> DataFrame:
    """One row per liquidation with its ordinal among the wallet's liquidations."""
    liq = records.filter(_is_alert(records)).select("id", "user", "liquidator", F.col("timestamp").alias("ts"))
    return position_within_key(liq, ["user"], "ts", "id", "nth")


def _with_tombstones(fresh: DataFrame, affected: DataFrame, keys, schema: T.StructType) -> DataFrame:
    """Fresh rows of the affected keys, plus a deleted marker for keys now empty."""
    gone = affected.join(fresh.select(*keys), keys, "left_anti")
    fill = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in keys and f.name != "deleted"}
    tomb = gone.withColumns(fill).withColumn("deleted", F.lit(True))
    return fresh.withColumn("deleted", F.lit(False)).select(*schema.fieldNames()).unionByName(tomb.select(*schema.fieldNames()))


class FeedPipeline:
    """Stream the feed into normalised records and keep derived totals current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = CommitLog(spark, root)
        self.records = BatchTable(spark, root, "records", RECORD)
        self.quarantine = BatchTable(spark, root, "quarantine", QUARANTINE)
        self.wallets = BatchTable(spark, root, "wallet_totals", WALLETS, keys=["user"])
        self.daily = BatchTable(spark, root, "daily_volume", DAILY, keys=["day", "type"])
        self.alerts = BatchTable(spark, root, "liquidation_alerts", ALERTS, keys=["id"])
        self.emitted = BatchTable(spark, root, "alerts_emitted", EMITTED)
        self.checkpoint = join_path(root, "_stream_checkpoint")

    # ------------------------------------------------------------ batch step

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        attempt = new_run_id()
        checked = feedsrc.validate_feed(batch).persist()
        try:
            self._process(checked, int(batch_id), attempt)
        finally:
            checked.unpersist()

    def _process(self, checked: DataFrame, batch_id: int, attempt: str) -> None:
        self.quarantine.write(checked.filter(F.col("reason").isNotNull()), batch_id, attempt)
        accepted = checked.filter(F.col("reason").isNull()).select(
            "id",
            feedsrc.iso_instant(F.col("updated_at_text")).alias("updated_at"),
            *[c for c in RECORD_COLUMNS if c not in ("id", "updated_at")],
        )
        prior = self._committed_records(before_batch=batch_id)
        seen = prior.select(F.col("id").alias("p_id"), F.col("updated_at").alias("p_at"), F.col("feed_offset").alias("p_offset"))
        same = (F.col("id") == F.col("p_id")) & F.col("updated_at").eqNullSafe(F.col("p_at")) & (F.col("feed_offset") >= F.col("p_offset"))
        new = first_copies(accepted).join(seen, same, "left_anti")
        new = new.persist()
        try:
            self.records.write(new, batch_id, attempt)
            self._refresh(prior, new, batch_id, attempt)
            self.log.commit(batch_id, attempt)
        finally:
            new.unpersist()

    def _refresh(self, prior: DataFrame, new: DataFrame, batch_id: int, attempt: str) -> None:
        everything = first_copies(prior.unionByName(new))
        touched = everything.join(new.select("id").distinct(), "id", "left_semi").persist()
        try:
            self._refresh_from(everything, touched, new, batch_id, attempt)
        finally:
            touched.unpersist()

    def _refresh_from(self, everything: DataFrame, touched: DataFrame, new: DataFrame, batch_id: int, attempt: str) -> None:
        users = touched.filter(F.col("user").isNotNull()).select("user").distinct()
        days = touched.filter(F.col("timestamp").isNotNull()).select(utc_day("timestamp").alias("day"), "type").distinct()
        liq_users = touched.filter(_is_alert(touched)).select("user").distinct()
        liq_ids = touched.filter(_is_alert(touched)).select("id").distinct()

        # Only records that can change a refreshed row take part: every
        # version of each id that has a version for a touched wallet or on a
        # touched (day, type).  The per-batch shuffle is bounded by those
        # records, not by the whole table.
        dated = everything.withColumn("__day", utc_day("timestamp"))
        ids_of_users = everything.join(users, "user", "left_semi").select("id")
        ids_of_days = dated.join(days.withColumnRenamed("day", "__day"), ["__day", "type"], "left_semi").select("id")
        relevant_ids = ids_of_users.unionByName(ids_of_days).distinct()
        latest = latest_per_id(everything.join(relevant_ids, "id", "left_semi")).persist()
        try:
            self._write_refreshed(latest, new, users, days, liq_users, liq_ids, batch_id, attempt)
        finally:
            latest.unpersist()

    def _write_refreshed(self, latest, new, users, days, liq_users, liq_ids, batch_id: int, attempt: str) -> None:
        fresh = wallet_totals(latest.join(users, "user", "left_semi"))
        self.wallets.write(_with_tombstones(fresh, users, ["user"], WALLETS), batch_id, attempt)

        latest_days = latest.filter(F.col("timestamp").isNotNull()).withColumn("__day", utc_day("timestamp"))
        in_days = latest_days.join(days.withColumnRenamed("day", "__day"), ["__day", "type"], "left_semi").drop("__day")
        self.daily.write(_with_tombstones(daily_volume(in_days), days, ["day", "type"], DAILY), batch_id, attempt)

        numbered = liquidation_alerts(latest.join(liq_users, "user", "left_semi"))
        affected_ids = numbered.select("id").unionByName(liq_ids).distinct()
        self.alerts.write(_with_tombstones(numbered, affected_ids, ["id"], ALERTS), batch_id, attempt)

        already = self.emitted.rows(self.log, before_batch=batch_id).select("id")
        new_alerts = numbered.join(new.filter(_is_alert(new)).select("id"), "id", "left_semi").join(already, "id", "left_anti")
        self.emitted.write(new_alerts, batch_id, attempt)

    # ------------------------------------------------------------ running

    def stream(self, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
        return feed_stream(self.spark, source_dir, file_glob, max_files_per_trigger)

    def run(self, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int = FILES_PER_BATCH, timeout_s: int | None = None):
        """Process everything available now, then stop; resumes from the checkpoint."""
        query = (
            self.stream(source_dir, file_glob, max_files_per_trigger)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination(timeout_s)
        return query

    # ------------------------------------------------------------ readers

    def _committed_records(self, before_batch: int | None = None) -> DataFrame:
        return first_copies(self.records.rows(self.log, before_batch).select(*RECORD_COLUMNS))

    def record_table(self) -> DataFrame:
        return self._committed_records()

    def quarantine_table(self) -> DataFrame:
        return self.quarantine.rows(self.log).select(*QUARANTINE.fieldNames())

    def wallet_totals(self) -> DataFrame:
        return self.wallets.current(self.log)

    def daily_volume(self) -> DataFrame:
        return self.daily.current(self.log)

    def liquidation_alerts(self) -> DataFrame:
        return self.alerts.current(self.log)

    def emitted_alerts(self) -> DataFrame:
        return self.emitted.rows(self.log).select(*EMITTED.fieldNames())


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The feed's messages as a stream of files, so many to a batch.

    A plain path must be a folder.  A URI may also name a single file, so it is turned
    into a pattern that only it matches: patterns take either.
    """
    if "://" in source_dir:
        source_dir = f"{source_dir[:-1]}[{source_dir[-1]}]"
    reader = spark.readStream.schema(TXN_FEED).option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


def feed_source(table_path: str) -> tuple[str, str]:
    """(folder, file pattern) for streaming a table stored as one file or a folder.

    A streaming file source reads folders.  A table on a cluster file
    system (a URI) is taken to be a folder of Parquet files; a local path
    may also be a single Parquet file, streamed from its folder with a
    file-name filter.
    """
    if "://" in table_path or os.path.isdir(table_path):
        return table_path, "*.parquet"
    return os.path.dirname(table_path), os.path.basename(table_path)
