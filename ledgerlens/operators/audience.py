"""How many different wallets were active in any period, from one small stored table.

Every wallet gets a number once.  A day's wallets are then sets of bits, 32,768
numbers to a bitmap, and the wallets of any period are the union of its days' bitmaps:
exact, and without reading a transaction again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOWS = {"wallets_1d": 1, "wallets_7d": 7, "wallets_30d": 30}


def number_wallets(wallets: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(user, number) of every wallet not in ``known``; numbers go on after those of ``known``.

    Numbers are assigned by partition, so the result must be written before it is used:
    computed again, it may differ.
    """
    new = wallets.select("user").filter(F.col("user").isNotNull()).distinct()
    start = 0
    if known is not None:
        new = new.join(known.select("user"), "user", "left_anti")
        start = (known.agg(F.max("number")).first()[0] or -1) + 1
    return new.select("user", (F.monotonically_increasing_id() + F.lit(start)).alias("number"))


def daily_bitmaps(activity: DataFrame, numbers: DataFrame) -> DataFrame:
    """(day, bucket, wallets): the numbers of each day's wallets as bitmaps.

    ``activity`` holds (user, day) rows; repeats change nothing.  The bitmap of a
    day's later rows can be merged into it, see :func:`merge_bitmaps`.
    """
    numbered = activity.select("user", "day").distinct().join(numbers, "user")
    return numbered.groupBy("day", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("wallets")
    )


def merge_bitmaps(*tables: DataFrame) -> DataFrame:
    """Several bitmap tables as one, each day and bucket once."""
    merged = tables[0]
    for table in tables[1:]:
        merged = merged.unionByName(table)
    return merged.groupBy("day", "bucket").agg(F.bitmap_or_agg("wallets").alias("wallets"))


def distinct_wallets(bitmaps: DataFrame, first=None, last=None) -> int:
    """Exact number of different wallets active from day ``first`` to day ``last``, both included; all days without them."""
    if first is not None:
        bitmaps = bitmaps.filter(F.col("day") >= F.lit(first))
    if last is not None:
        bitmaps = bitmaps.filter(F.col("day") <= F.lit(last))
    merged = bitmaps.groupBy("bucket").agg(F.bitmap_or_agg("wallets").alias("wallets"))
    return merged.agg(F.coalesce(F.sum(F.bitmap_count("wallets")), F.lit(0))).first()[0]


def distinct_by_month(bitmaps: DataFrame) -> DataFrame:
    """(month, wallets): exact number of different wallets in every month that has any."""
    merged = bitmaps.groupBy(F.trunc("day", "month").alias("month"), "bucket").agg(F.bitmap_or_agg("wallets").alias("wallets"))
    return merged.groupBy("month").agg(F.sum(F.bitmap_count("wallets")).alias("wallets"))


def rolling_wallets(bitmaps: DataFrame, windows: dict[str, int] | None = None) -> DataFrame:
    """Per day: different wallets in the periods of so many days that end with it, and up to it.

    Every day from the first to the last has a row.  Windows run inside a bucket, which
    holds one bitmap a day, whatever the number of wallets.
    """
    windows = windows or WINDOWS
    buckets = bitmaps.groupBy("bucket").agg(F.lit(1).alias("_one")).select("bucket")
    span = bitmaps.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["first"] is None:
        days = F.array().cast("array<date>")
    else:
        days = F.sequence(F.lit(span["first"]), F.lit(span["last"]))
    grid = buckets.withColumn("day", F.explode(days)).join(bitmaps, ["bucket", "day"], "left")
    in_order = Window.partitionBy("bucket").orderBy(F.unix_date("day"))
    frames = {name: in_order.rangeBetween(1 - length, 0) for name, length in windows.items()}
    frames["wallets_so_far"] = in_order.rangeBetween(Window.unboundedPreceding, 0)
    held = grid.select("day", *[F.bitmap_count(F.bitmap_or_agg("wallets").over(frame)).alias(name) for name, frame in frames.items()])
    return held.groupBy("day").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in frames])
