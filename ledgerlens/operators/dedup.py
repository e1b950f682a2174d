"""Record versions: keep the latest version of each record id.

Records are reduced with ``max_by`` grouped by id, an aggregate Spark
combines map-side, instead of a window that sorts every row of an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import MISSING_TYPE
from ledgerlens.functions.numbers import lenient_number, usd_value
from ledgerlens.functions.times import from_epoch_seconds
from ledgerlens.operators.normalize import quote


def latest_versions(df: DataFrame, key: str, order) -> DataFrame:
    """One row per ``key``: the row whose ``order`` value is largest.

    ``order`` is a column name or Column (a struct orders field by field).
    Rows that tie on both key and order must be identical copies, so which
    one wins does not matter.
    """
    order_col = F.col(quote(order)) if isinstance(order, str) else order
    # One aggregate a column: those that a query doesn't use are neither read nor shuffled.
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(quote(key)).agg(*[F.max_by(quote(c), order_col).alias(c) for c in others])
    return latest.select(*[F.col(quote(c)) for c in df.columns])


def open_payload(raw: DataFrame) -> DataFrame:
    """Landed rows with each payload field as a column of its own, named ``actionData.<field>``."""
    fields = raw.schema["actionData"].dataType.names
    rest = [F.col(quote(c)) for c in raw.columns if c != "actionData"]
    return raw.select(*rest, *[F.col("actionData").getField(f).alias(f"actionData.{f}") for f in fields])


def close_payload(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The payload fields as one struct again; a row without payload has one of nulls."""
    inside = [c for c in rows.columns if c.startswith("actionData.")]
    payload = F.struct(*[F.col(quote(c)).alias(c.split(".", 1)[1]) for c in inside]).alias("actionData")
    return rows.select(*[payload if c == "actionData" else F.col(quote(c)) for c in columns])


def latest_landed_records(raw: DataFrame) -> DataFrame:
    """Landed records reduced to the latest ``updatedAt`` per ``_id`` (raw columns)."""
    return close_payload(latest_versions(open_payload(raw), "_id", "updatedAt"), raw.columns)


def landed_record_view(raw: DataFrame) -> DataFrame:
    """Canonical per-record columns of landed rows (no deduplication)."""
    amount = lenient_number(F.col("actionData.amount"))
    price = lenient_number(F.col("actionData.assetPriceUSD"))
    return raw.select(
        F.col("_id").alias("id"),
        F.col("userWallet").alias("user"),
        F.coalesce(F.col("actionData.type"), F.lit(MISSING_TYPE)).alias("type"),
        F.col("action").alias("original_action"),
        from_epoch_seconds("timestamp").alias("timestamp"),
        usd_value(amount, price).alias("amountUSD"),
        F.col("__v").alias("version"),
        F.col("updatedAt").alias("updated_at"),
    )


def transactions_dedup(raw: DataFrame) -> DataFrame:
    """One row per record id in its latest version, canonical columns."""
    return latest_versions(landed_record_view(raw), "id", "updated_at")


def upsert_records(landed: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge landed and feed records; each id keeps its latest version.

    Both inputs carry id, user, type, timestamp, amountUSD, version,
    updated_at; ``feed`` also carries feed_offset.  The winner per id has
    the latest updated_at; on a tie a feed record beats a landed one, then
    the smaller feed offset wins.  Merging the same feed twice gives the
    same table, because the choice depends only on the records.
    """
    cols = ["id", "user", "type", "timestamp", "amountUSD", "version", "updated_at"]
    a = landed.select(*cols, F.lit("landed").alias("source"), F.lit(None).cast("long").alias("feed_offset"))
    b = feed.select(*cols, F.lit("feed").alias("source"), F.col("feed_offset"))
    both = a.unionByName(b)
    order = F.struct(
        F.col("updated_at"),
        (F.col("source") == "feed").alias("is_feed"),
        (-F.coalesce(F.col("feed_offset"), F.lit(0))).alias("neg_offset"),
    )
    merged = latest_versions(both.withColumn("__order", order), "id", "__order")
    return merged.select(*cols, "source")
