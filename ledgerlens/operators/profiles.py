"""Profiles of a growing table: small sketches per day, merged for any period.

A day is read once.  Its sketches are stored, and the profile of a month or of the
whole table then merges them, without reading the table again.  Counts are exact.
Distinct values have a standard error of about 0.8 %; the share of values below a
quantile is off by at most about 1 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.normalize import quote

DISTINCT_SIZE = 14  # 2^14 registers a sketch
QUANTILE_SIZE = 400  # values kept a level
QUARTILES = (0.25, 0.5, 0.75)


def daily_profiles(df: DataFrame, day: Column) -> DataFrame:
    """(day, column_name, data_type, rows, non_null, values, quantiles): a row for each day and column of ``df``.

    ``values`` sketches the distinct values and ``quantiles`` the distribution of a
    numeric column.  Rows without a day form a group of their own.  One pass makes all of them.
    """
    def sketches(field: T.StructField) -> Column:
        column, number = F.col(quote(field.name)), isinstance(field.dataType, T.NumericType)
        text = column.cast("string") if isinstance(field.dataType, T.AtomicType) else F.to_json(F.struct(column))
        spread = F.kll_sketch_agg_double(column.cast("double"), F.lit(QUANTILE_SIZE)) if number else F.lit(None).cast("binary")
        return F.struct(
            F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(F.lit(1)).alias("rows"), F.count(column).alias("non_null"),
            F.hll_sketch_agg(F.when(column.isNotNull(), text), F.lit(DISTINCT_SIZE)).alias("values"), spread.alias("quantiles"),
        )

    daily = df.groupBy(day.alias("day")).agg(F.array(*map(sketches, df.schema.fields)).alias("_columns"))
    return daily.select("day", F.explode("_columns").alias("_column")).select("day", "_column.*")


def merged_profile(profiles: DataFrame, *period: Column) -> DataFrame:
    """One profile for each ``period`` (an expression over ``day``), or for all days given.

    Columns: the periods, column_name, data_type, rows, non_null, distinct_estimate, p25, p50, p75.
    """
    merged = profiles.groupBy(*period, "column_name", "data_type").agg(
        F.sum("rows").alias("rows"), F.sum("non_null").alias("non_null"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("distinct_estimate"),
        F.kll_merge_agg_double("quantiles").alias("_spread"),
    )
    held = F.col("_spread").isNotNull() & (F.kll_sketch_get_n_double("_spread") > 0)
    quartile = lambda q: F.when(held, F.kll_sketch_get_quantile_double("_spread", F.lit(q)))
    return merged.withColumns({f"p{int(100 * q)}": quartile(q) for q in QUARTILES}).drop("_spread")
