"""The most frequent values of a column that has very many different ones.

Counting every value would shuffle them all.  Instead each task keeps a summary of
bounded size, which can miss a value only if it is rarer than a known limit.  The
summaries name the candidates, and only those are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.activity import top_by
from ledgerlens.operators.normalize import quote
from ledgerlens.session import reuse

VALUES_KEPT = 20_000
SUMMARY = "value string, least long, missed long"


def summaries(values: DataFrame, kept: int = VALUES_KEPT) -> DataFrame:
    """(value, least, missed): each task's frequent values with a lower bound of their count.

    Every task also gives a row without value; its ``missed`` is the most that the task's
    bounds can fall short, for values it names and for those it doesn't.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, missed = pd.Series(dtype=np.int64), 0
        for batch in batches:
            counts = counts.add(batch["value"].value_counts(), fill_value=0).astype(np.int64)
            if len(counts) > kept:
                # Taking the same number from all keeps the order and frees the rarest places.
                taken = int(np.partition(counts.to_numpy(), -kept - 1)[-kept - 1])
                counts, missed = counts[counts > taken] - taken, missed + taken
        yield pd.DataFrame({"value": [None, *counts.index], "least": [0, *counts], "missed": [missed, *[0] * len(counts)]})

    return values.mapInPandas(summarise, SUMMARY)


def most_frequent(df: DataFrame, column: str, k: int, kept: int = VALUES_KEPT) -> DataFrame:
    """(rank, value, rows) of the ``k`` most frequent values, exact; ties go to the smaller value, nulls are left out.

    Where the summaries can't rule out the values they miss, because none is frequent
    enough, every value is counted.
    """
    values = df.filter(F.col(quote(column)).isNotNull()).select(F.col(quote(column)).cast("string").alias("value"))
    merged = reuse(summaries(values, kept).groupBy("value").agg(F.sum("least").alias("least"), F.sum("missed").alias("missed")))
    missed = merged.filter(F.col("value").isNull()).agg(F.coalesce(F.sum("missed"), F.lit(0))).first()[0]
    named = merged.filter(F.col("value").isNotNull())
    leading = [row["least"] for row in named.orderBy(F.desc("least")).limit(k).collect()]
    least = leading[-1] if len(leading) == k else 0
    if missed == 0 or least > missed:
        # A value outside has at most ``missed`` rows, and k values have more than that.
        candidates = named.filter(F.col("least") + F.lit(missed) >= F.lit(least)).select("value")
        values = values.join(candidates, "value", "left_semi")
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    return top_by(counts, k, [F.desc("rows"), F.asc("value")], ["value", "rows"])
