"""Ordered look-ups within a key that stay safe when one key is huge.

Both operators split each key's timeline into fixed time buckets.  Exact
per-bucket summaries (a minimum, a count) have one row per key and bucket,
so a window over them is bounded by the number of buckets in the time span;
the per-row work runs in windows partitioned by (key, bucket), so even a
wallet holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKET_SECONDS = 3_600
_B = "__bucket"


def _bucket(ts, seconds: int):
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / seconds).cast("long")


def next_at_or_after(
    probes: DataFrame,
    targets: DataFrame,
    keys: list[str],
    probe_ts: str,
    target_ts: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the earliest target time >= the probe's time, same keys.

    An exact as-of look-up; NULL when no target follows.  Inside the
    probe's bucket the answer is a running minimum over the bucket's rows
    sorted by time descending (a RANGE frame, so equal times count);
    otherwise it is the minimum of the nearest later bucket holding a
    target, read from a window over per-bucket minima.  No pairs of rows
    are ever formed.
    """
    probe_cols = probes.columns
    p = probes.withColumns({_B: _bucket(probe_ts, bucket_seconds), "__at": F.col(probe_ts), "__probe": F.lit(True)})
    t = (
        targets.select(*keys, F.col(target_ts).alias("__at"))
        .filter(F.col("__at").isNotNull())
        .withColumns({_B: _bucket("__at", bucket_seconds), "__probe": F.lit(False)})
    )
    fill = {f.name: F.lit(None).cast(f.dataType) for f in probes.schema.fields if f.name not in keys}
    stacked = p.unionByName(t.withColumns(fill))
    w_same = (
        Window.partitionBy(*keys, _B)
        .orderBy(F.col("__at").desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same = stacked.withColumn("__same", F.min(F.when(~F.col("__probe"), F.col("__at"))).over(w_same)).filter(
        F.col("__probe")
    )
    per_bucket = t.groupBy(*keys, _B).agg(F.min("__at").alias("__bmin"))
    grid = p.select(*keys, _B).distinct().join(per_bucket, [*keys, _B], "full")
    w_later = Window.partitionBy(*keys).orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = grid.withColumn("__later", F.min("__bmin").over(w_later)).select(*keys, _B, "__later")
    return (
        same.join(later, [*keys, _B], "left")
        .withColumn(out, F.coalesce(F.col("__same"), F.col("__later")))
        .select(*probe_cols, out)
    )


def position_within_key(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tiebreak: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: 1 + rows of the same key that come earlier by (ts, tiebreak).

    Equal to ``row_number()`` over the key ordered by (ts, tiebreak), but
    computed as the rows in earlier buckets (a running sum over per-bucket
    counts) plus the row number inside the bucket.
    """
    d = df.withColumn(_B, _bucket(ts, bucket_seconds))
    counts = d.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__n"))
    w_before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(w_before), F.lit(0))).select(*keys, _B, "__before")
    w_inside = Window.partitionBy(*keys, _B).orderBy(F.col(ts), F.col(tiebreak))
    ranked = d.withColumn("__r", F.row_number().over(w_inside))
    return (
        ranked.join(offsets, [*keys, _B], "inner")
        .withColumn(out, (F.col("__before") + F.col("__r")).cast("long"))
        .drop(_B, "__before", "__r")
    )
