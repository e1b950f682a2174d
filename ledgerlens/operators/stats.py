"""Statistics over scores and features, as tables.

Exact quartiles interpolate linearly at q*(n-1).  They are selected among the
few values near the rank sought, so no task holds a whole group.  The
``approx_*`` variants return ``percentile_approx`` values with a bounded rank
error, in one pass.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import HISTOGRAM_BINS, HISTOGRAM_WIDTH, PROFILE_BANDS, RISK_BANDS_3, RISK_BANDS_4
from ledgerlens.operators.normalize import quote
from ledgerlens.session import reuse

QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_SCHEMA = "feature string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"


def _long(df: DataFrame, columns, ids=()) -> DataFrame:
    """Stack the numeric ``columns`` into (feature, value) rows."""
    return df.select(*ids, *[F.col(quote(c)).cast("double").alias(c) for c in columns]).unpivot(
        list(ids), list(columns), "feature", "value"
    )


def _plain_aggs(value: Column) -> list[Column]:
    return [
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def _interpolate(position: Column, lower_value: Column, upper_value: Column) -> Column:
    """Spark's percentile interpolation between the values at floor/ceil(position)."""
    lo, hi = F.floor(position), F.ceil(position)
    return F.when(lo == hi, lower_value).when(lower_value == upper_value, lower_value).otherwise(
        (hi - position) * lower_value + (position - lo) * upper_value
    )


def describe_long(long: DataFrame, keys, qs=QUARTILES, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, exact quantiles ``_q`` and max of ``value`` per group.

    ``percentile_approx`` brackets each quantile's rank.  Only distinct values inside a
    bracket are told apart; all values between two brackets become one row with their
    number, least and greatest value, before anything is shuffled.  Running totals over
    these few rows give exact ranks.  In small groups the rank sought can be one outside
    its bracket, which is the least or greatest value there.
    """
    v, keys = F.col("value"), list(keys)
    width = 2.0 / accuracy
    edges = [max(0.0, q - width) for q in qs] + [min(1.0, q + width) for q in qs]
    # A row per group; Spark sends it to every task where it is small.
    groups = reuse(long.groupBy(*keys).agg(*_plain_aggs(v), F.percentile_approx(v, edges, accuracy).alias("_edges")))
    values = long.filter(v.isNotNull()).join(groups.select(*keys, F.col("count").alias("_all"), "_edges"), keys)
    low, high = ([F.col("_edges")[k + i] for i in range(len(qs))] for k in (0, len(qs)))
    inside = reduce(or_, [(v >= a) & (v <= b) for a, b in zip(low, high)])
    passed = reduce(add, [(v > b).cast("int") for b in high])
    cells = values.groupBy(*keys, F.when(inside, v).alias("_value"), F.when(~inside, passed).alias("_gap")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(v).alias("_least"), F.max(v).alias("_most"), F.max("_all").alias("_all")
    )
    in_order = Window.partitionBy(*keys).orderBy("_least").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cells.withColumn("_upto", F.sum("_n").over(in_order))

    def at(rank: Column) -> Column:
        first = F.col("_upto") - F.col("_n")
        return F.max(F.when((rank >= first) & (rank < F.col("_upto")), F.when(rank == first, F.col("_least")).otherwise(F.col("_most"))))

    position = [F.lit(float(q)) * (F.col("_all") - 1) for q in qs]
    found = [at(side(p)).alias(f"{name}{i}") for i, p in enumerate(position) for side, name in ((F.floor, "_lower"), (F.ceil, "_upper"))]
    exact = ranked.groupBy(*keys).agg(F.max("_all").alias("_all"), *found).select(
        *keys, F.array(*[_interpolate(p, F.col(f"_lower{i}"), F.col(f"_upper{i}")) for i, p in enumerate(position)]).alias("_q")
    )
    return groups.drop("_edges").join(exact, keys, "left")


def _split_quartiles(df: DataFrame, keys) -> DataFrame:
    return df.select(
        *keys, "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def describe(df: DataFrame, columns) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each column.

    One row per column; the columns are stacked and aggregated grouped by
    feature name (map-side partial aggregation).
    """
    out = describe_long(_long(df, columns), ["feature"])
    return _split_quartiles(out, ["feature"])


def label_bands(score: Column, bands, close_last: bool) -> Column:
    """Band label of a score; bands are (label, lo, hi) with lo <= s < hi.

    With ``close_last`` the last band also takes s == hi (so 1000 belongs
    to the top band).  A score outside every band gets NULL.
    """
    expr = None
    for i, (label, lo, hi) in enumerate(bands):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (score >= lo)
        if hi is not None:
            upper = (score <= hi) if (close_last and i == len(bands) - 1) else (score < hi)
            cond = cond & upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_profiles(scored: DataFrame, columns, dates=(), bands=PROFILE_BANDS) -> tuple[DataFrame, DataFrame]:
    """describe() of each numeric column, and of each timestamp column, within each score band.

    Both tables come from one pass; empty bands give no rows.  Timestamps have no std.
    """
    labelled = scored.withColumn("band", label_bands(F.col("credit_score"), bands, close_last=False)).filter(
        F.col("band").isNotNull()
    )
    as_micros = {c: F.unix_micros(quote(c)) for c in dates}
    described = reuse(describe_long(_long(labelled.withColumns(as_micros), [*columns, *dates], ids=("band",)), ["band", "feature"]))
    numbers = _split_quartiles(described.filter(~F.col("feature").isin(*dates)), ["band", "feature"])
    as_time = lambda c: F.timestamp_micros(F.round(c).cast("long"))
    times = _split_quartiles(described.filter(F.col("feature").isin(*dates)), ["band", "feature"]).select(
        "band", "feature", "count", *[as_time(F.col(c)).alias(c) for c in ("mean", "min", "p25", "p50", "p75", "max")]
    )
    return numbers, times


def band_profile(scored: DataFrame, columns, bands=PROFILE_BANDS) -> DataFrame:
    """describe() of each numeric column within each score band."""
    return band_profiles(scored, columns, bands=bands)[0]


def band_date_profile(scored: DataFrame, columns, bands=PROFILE_BANDS) -> DataFrame:
    """count, mean, min, exact quartiles and max of timestamp columns within each score band."""
    return band_profiles(scored, (), columns, bands)[1]


def approx_band_profile(scored: DataFrame, columns, bands=PROFILE_BANDS, accuracy: int = 10_000) -> DataFrame:
    """Band profile with approximate quartiles (rank error about 1/accuracy)."""
    labelled = scored.withColumn("band", label_bands(F.col("credit_score"), bands, close_last=False)).filter(
        F.col("band").isNotNull()
    )
    long = _long(labelled, columns, ids=("band",))
    v = F.col("value")
    out = long.groupBy("band", "feature").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.percentile_approx(v, list(QUARTILES), accuracy).alias("_q"), F.max(v).alias("max"),
    )
    return _split_quartiles(out, ["band", "feature"])


def approx_quantiles(df: DataFrame, columns, quantiles, accuracy: int = 10_000) -> DataFrame:
    """Per column: exact count and approximate quantiles (values that occur)."""
    long = _long(df, columns)
    v = F.col("value")
    out = long.groupBy("feature").agg(F.count(v).alias("wallets"), F.percentile_approx(v, list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return out.select("feature", "wallets", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def score_overview(scores: DataFrame) -> DataFrame:
    """Wallet count, mean, median, sample std, min and max of the scores."""
    s = F.col("credit_score")
    return scores.agg(
        F.count(s).alias("wallets"),
        F.avg(s).alias("mean_score"),
        F.median(s).cast("double").alias("median_score"),
        F.stddev_samp(s).alias("std_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
    )


def score_histogram(scores: DataFrame, bins: int = HISTOGRAM_BINS, width: int = HISTOGRAM_WIDTH) -> DataFrame:
    """Counts in ``bins`` bins of ``width`` from 0; the last bin also takes the top score.

    Scores are grouped to at most ``bins`` rows before joining onto the
    fixed bin list, so every bin appears and empty ones count 0.
    """
    spark = scores.sparkSession
    top = bins * width
    s = F.col("credit_score")
    counts = (
        scores.filter((s >= 0) & (s <= top))
        .groupBy(F.least(F.floor(s / width), F.lit(bins - 1)).cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("wallets"))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.col("bin") * width).cast("int").alias("lo"),
            (F.col("bin") * width + width).cast("int").alias("hi"),
            F.coalesce(F.col("wallets"), F.lit(0).cast("long")).alias("wallets"),
        )
        .orderBy("bin")
    )


def band_counts(scores: DataFrame, bands, close_last: bool, with_bounds: bool = False) -> DataFrame:
    """Wallets per band and their share of ALL scored wallets, every band listed.

    Scores are first reduced to one row per band (plus one row for scores in
    no band); the zero-filling, the total and the final join then work on
    that handful of rows, so the tiny window and broadcast are bounded by
    the number of bands, not by the data.
    """
    spark = scores.sparkSession
    label = label_bands(F.col("credit_score"), bands, close_last)
    per_band = scores.groupBy(label.alias("band")).agg(F.count(F.lit(1)).alias("wallets"))
    grid = spark.createDataFrame(
        [(i, name, lo, hi) for i, (name, lo, hi) in enumerate(bands)],
        "position int, band string, lo int, hi int",
    )
    zeros = grid.select("band", F.lit(0).cast("long").alias("wallets"))
    filled = per_band.unionByName(zeros).groupBy("band").agg(F.sum("wallets").alias("wallets"))
    with_total = filled.withColumn("total", F.sum("wallets").over(Window.partitionBy()))
    joined = grid.join(F.broadcast(with_total), "band", "inner")
    pct = F.when(F.col("total") > 0, F.lit(100.0) * F.col("wallets") / F.col("total")).otherwise(F.lit(0.0))
    cols = ["band"] + (["lo", "hi"] if with_bounds else []) + [F.col("wallets").cast("long").alias("wallets"), pct.alias("pct")]
    return joined.orderBy("position").select(*cols)


def risk_bands_3(scores: DataFrame) -> DataFrame:
    return band_counts(scores, RISK_BANDS_3, close_last=True)


def risk_bands_4(scores: DataFrame) -> DataFrame:
    return band_counts(scores, RISK_BANDS_4, close_last=False, with_bounds=True)


def percentile_rank(scores: DataFrame) -> DataFrame:
    """pct_rank = wallets with a strictly lower score / (wallets - 1).

    Scores are integers in 0..1000, so the cumulative counts are computed
    over at most 1,001 distinct scores (a bounded single-partition window)
    and broadcast back to the wallets; no window ever holds all wallets.
    """
    per_score = scores.groupBy("credit_score").agg(F.count(F.lit(1)).alias("n"))
    below = Window.orderBy("credit_score").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select(
        "credit_score",
        F.coalesce(F.sum("n").over(below), F.lit(0)).alias("below"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    pct = F.when(F.col("total") > 1, F.col("below") / (F.col("total") - 1)).otherwise(F.lit(0.0))
    lookup = ranks.select("credit_score", pct.cast("double").alias("pct_rank"))
    return scores.join(F.broadcast(lookup), "credit_score").select("user", "credit_score", "pct_rank")
