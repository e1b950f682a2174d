"""Per-wallet results that follow the transaction feed, at a cost that depends on what arrives.

Three tables are kept in buckets: the latest version of every record by id; each
wallet's activity, one row for every bucket of records it occurs in; and the result
made of that activity.  A batch rewrites the buckets of its own ids and of the wallets
whose records change.  A wallet with very many records is never added up anew: only
its rows for the touched buckets are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.operators.dedup import latest_versions
from ledgerlens.operators.features import combined_activity, wallet_activity
from ledgerlens.session import join_path, new_run_id, reuse
from ledgerlens.sources import feed as feedsrc
from ledgerlens.streaming.buckets import BucketedTables
from ledgerlens.streaming.pipeline import FILES_PER_BATCH, QUARANTINE, RECORD, feed_stream

BUCKETS = 32
RECORD_FIELDS = ("id", "updated_at", "feed_offset", "user", "type", "timestamp", "amountUSD")
RECORDS = StructType([*[RECORD[name] for name in RECORD_FIELDS], StructField("changed_by", StringType())])


class WalletTables:
    """A result for every wallet over landed and fed records, each id counted once in its latest version.

    ``result`` makes it from activity rows (:func:`wallet_activity`), one a wallet;
    ``wallet`` maps an address as sent to the wallet it stands for.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        result: Callable[[DataFrame], DataFrame],
        wallet: Callable[[Column], Column] = lambda address: address,
        buckets: int = BUCKETS,
    ):
        self.spark, self.root, self.result, self.wallet = spark, root, result, wallet
        self.tables = BucketedTables(spark, root, buckets)
        none = wallet_activity(spark.createDataFrame([], RECORDS).withColumn("part", F.lit(0)), keys=("user", "part"))
        self.activity_schema = none.schema
        self.result_schema = result(combined_activity(none)).schema

    # ------------------------------------------------------------ changes

    def start(self, landed: DataFrame) -> None:
        """Take in the landed records (id, updated_at, user, type, timestamp, amountUSD), unless that was done before."""
        if not self.tables.folders:
            self._take_in(landed.withColumn("feed_offset", F.lit(None).cast("long")), {})

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch of feed messages; rejected ones are kept apart with their reason.

        Taking in a batch again changes nothing, so a stop at any point is safe.
        """
        checked = reuse(feedsrc.validate_feed(batch).select(
            "feed_offset", "reason", "body", "id", feedsrc.iso_instant(F.col("updated_at_text")).alias("updated_at"),
            "user", "type", "timestamp", "amountUSD",
        ))
        path = join_path(self.root, "quarantine", new_run_id())
        checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames()).write.parquet(path)
        self._take_in(checked.filter(F.col("reason").isNull()), {"quarantine": {str(batch_id): path}})

    def _take_in(self, arrived: DataFrame, changes: dict) -> None:
        tables, step = self.tables, new_run_id()
        new = arrived.select(*RECORD_FIELDS).withColumns({"user": self.wallet(F.col("user")), "changed_by": F.lit(step)})
        ids = tables.touched(new, "id")
        old = tables.read("records", RECORDS, ids)

        # A fed record beats a landed one of the same time, then the one delivered first; a copy changes nothing.
        order = F.struct(
            "updated_at", F.col("feed_offset").isNotNull().alias("fed"), (-F.coalesce("feed_offset", F.lit(0))).alias("first"),
            (F.col("changed_by") != step).alias("known"),
        )
        latest = latest_versions(old.unionByName(new).withColumn("_order", order), "id", "_order").drop("_order")
        changes = changes | {"records": tables.write("records", latest, "id", ids)}
        records = self._written(changes, "records", RECORDS)
        changed = records.filter(F.col("changed_by") == step)

        # Wallets that a changed record belongs to, or belonged to before.
        left = old.join(changed.select("id"), "id", "left_semi").select("user")
        wallets = reuse(changed.select("user").unionByName(left).filter(F.col("user").isNotNull()).distinct())
        places = tables.touched(wallets, "user")

        part = tables.bucket(F.col("id"))
        fresh = wallet_activity(records.join(wallets, "user", "left_semi").withColumn("part", part), keys=("user", "part"))
        before = tables.read("activity", self.activity_schema, places).join(wallets.withColumn("_hit", F.lit(True)), "user", "left")
        kept = before.filter(F.col("_hit").isNull() | ~F.col("part").isin(ids)).drop("_hit")
        changes["activity"] = tables.write("activity", kept.unionByName(fresh), "user", places)

        own = self._written(changes, "activity", self.activity_schema).join(wallets, "user", "left_semi")
        others = tables.read("results", self.result_schema, places).join(wallets, "user", "left_anti")
        changes["results"] = tables.write("results", others.unionByName(self.result(combined_activity(own))), "user", places)
        tables.commit(changes)

    def _written(self, changes: dict, table: str, schema: StructType) -> DataFrame:
        """The rows that this step wrote, before they are current."""
        paths = [path for path in changes[table].values() if path]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------ running and reading

    def run(self, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int = FILES_PER_BATCH) -> None:
        """Follow the feed up to what is there now; a later run goes on where this one ended or stopped."""
        query = (
            feed_stream(self.spark, source_dir, file_glob, max_files_per_trigger)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", join_path(self.root, "_stream_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def results(self) -> DataFrame:
        return self.tables.read("results", self.result_schema)

    def quarantine(self) -> DataFrame:
        paths = list(self.tables.folders.get("quarantine", {}).values())
        return self.spark.read.schema(QUARANTINE).parquet(*paths) if paths else self.spark.createDataFrame([], QUARANTINE)
