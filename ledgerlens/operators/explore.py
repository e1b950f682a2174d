"""Exploration of a transaction table: types, wallets, actions, profile, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.normalize import quote


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column (NULL kept as a value)."""
    return df.select(quote(column)).distinct()


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Exact number of distinct non-NULL values, as one row."""
    return df.agg(F.count_distinct(quote(column)).alias("wallets"))


def number_rows(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Add consecutive 1-based positions in a global order, without one big partition.

    The rows are range-partitioned by the sort, each partition's row count
    is taken (one small row per partition), a running sum over those counts
    gives every partition its offset, and a row's position is its
    partition's offset plus its place inside the partition.
    """
    ordered = df.orderBy(*order).withColumns(
        {"__part": F.spark_partition_id(), "__seq": F.monotonically_increasing_id()}
    )
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__seq").alias("__first"))
    offsets = sizes.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("__part", "__offset", "__first")
    numbered = ordered.join(F.broadcast(offsets), "__part")
    position = (F.col("__offset") + F.col("__seq") - F.col("__first") + 1).cast("long")
    return numbered.withColumn(name, position).drop("__part", "__seq", "__offset", "__first")


def value_counts(df: DataFrame, column: str, count_name: str = "transactions") -> DataFrame:
    """Frequency table, most frequent first (ties by value); NULLs left out.

    The group-by shrinks the data to one row per distinct value (combined
    map-side); the numbering is distributed (:func:`number_rows`), so a
    column with many distinct values never lands in one partition.
    """
    counts = df.filter(F.col(quote(column)).isNotNull()).groupBy(quote(column)).agg(F.count(F.lit(1)).alias(count_name))
    numbered = number_rows(counts, [F.desc(count_name), F.asc(quote(column))])
    return numbered.select(F.col("position").cast("int").alias("position"), quote(column), count_name).orderBy("position")


def table_profile(df: DataFrame) -> DataFrame:
    """Each column's Spark SQL type and non-NULL count, with the row count.

    One aggregate pass computes every count; the result is one row per
    column in table order.
    """
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(quote(c))).alias(f"__nn{i}") for i, c in enumerate(columns)]
    counts = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = F.stack(
        F.lit(len(columns)),
        *[x for i, c in enumerate(columns) for x in (F.lit(i), F.lit(c), F.lit(types[c]), F.col(f"__nn{i}"))],
    ).alias("position", "column_name", "data_type", "non_null")
    return counts.select(stacked, F.col("__rows").alias("rows")).orderBy("position").drop("position")


def preview(df: DataFrame, order_by, columns, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    return df.select(*[quote(c) for c in columns]).orderBy(*[F.asc(quote(c)) for c in order_by]).limit(n)
