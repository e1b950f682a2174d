"""Running totals over rows in a repeatable random order.

A running total needs its rows in one order, and one group may hold a third
of all rows.  Each group's rows therefore get hash keys, equal ranges of keys
become slices of bounded size, totals run inside each slice, and a small
table of slice totals says where each slice begins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 20_000


def running_totals(
    rows: DataFrame,
    group: str,
    identity: list[str],
    amount: Column,
    name: str,
    seed: int = 0,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """``rows`` with ``name``: the total ``amount`` of the rows before each in its group.

    ``group`` names a column without nulls.  The order follows a hash of the
    ``identity`` columns and ``seed``, then those columns, so runs agree; rows
    alike in all of them are interchangeable.  ``rows`` is read three times.
    """
    slices = max(1, math.ceil(rows.count() / rows_per_slice))
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), *identity)).withColumn("_amount", amount.cast("long"))
    place = F.floor((F.col("_key").cast("double") / 2.0**64 + 0.5) * slices)
    keyed = keyed.withColumn("_slice", F.least(place, F.lit(slices - 1)).cast("int"))

    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(group, "_slice")
        .agg(F.sum("_amount").alias("_total"))
        .select(group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = (
        Window.partitionBy(group, "_slice")
        .orderBy("_key", *identity)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(starts, [group, "_slice"])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_key", "_amount", "_slice", "_start", "_inside")
    )
