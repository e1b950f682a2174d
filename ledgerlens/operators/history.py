"""Earlier credit scores: latest prior score, changes, transitions and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import RISK_BANDS_3
from ledgerlens.operators.dedup import latest_versions
from ledgerlens.operators.stats import label_bands
from ledgerlens.functions.times import utc_day


def latest_prior_scores(history: DataFrame) -> DataFrame:
    """Each wallet's most recent non-NULL score (rows tied on time are copies)."""
    scored = history.filter(F.col("credit_score").isNotNull()).select("wallet", "credit_score", "scored_at", "model_version")
    return latest_versions(scored, "wallet", "scored_at")


def score_change(new_scores: DataFrame, prior: DataFrame) -> DataFrame:
    """New score against the latest earlier score, for wallets having both."""
    joined = new_scores.join(prior, new_scores["user"] == prior["wallet"], "inner")
    return joined.select(
        F.col("wallet"),
        prior["credit_score"].alias("prior_score"),
        new_scores["credit_score"].alias("new_score"),
        (new_scores["credit_score"] - prior["credit_score"]).cast("int").alias("change"),
    )


def band_transitions(changes: DataFrame, bands=RISK_BANDS_3) -> DataFrame:
    """Wallet counts for every (prior band, new band) pair, zeros included."""
    spark = changes.sparkSession
    prior = label_bands(F.col("prior_score"), bands, close_last=True)
    new = label_bands(F.col("new_score"), bands, close_last=True)
    counts = changes.groupBy(prior.alias("prior_band"), new.alias("new_band")).agg(F.count(F.lit(1)).alias("wallets"))
    names = [b[0] for b in bands]
    grid = spark.createDataFrame(
        [(i * len(names) + j, a, b) for i, a in enumerate(names) for j, b in enumerate(names)],
        "position int, prior_band string, new_band string",
    )
    return (
        grid.join(F.broadcast(counts), ["prior_band", "new_band"], "left")
        .orderBy("position")
        .select("prior_band", "new_band", F.coalesce(F.col("wallets"), F.lit(0).cast("long")).alias("wallets"))
    )


def score_history_by_run(history: DataFrame) -> DataFrame:
    """Per run date and model version: wallets, failures, mean and median score."""
    rows = history.select("wallet", "credit_score", "scored_at", "model_version").distinct()
    s = F.col("credit_score")
    return rows.groupBy(utc_day("scored_at").alias("run_date"), "model_version").agg(
        F.count_distinct("wallet").alias("wallets"),
        F.count_distinct(F.when(s.isNull(), F.col("wallet"))).alias("failed"),
        F.avg(s).alias("mean_score"),
        F.median(s).cast("double").alias("median_score"),
    )


def merge_current_scores(new_scores: DataFrame, prior: DataFrame, run_at) -> DataFrame:
    """Current score per wallet: this run's score, else the latest earlier one.

    A full outer join on the wallet; each side has one row per wallet.
    """
    new = new_scores.select(F.col("user").alias("wallet"), F.col("credit_score").alias("new_score"))
    old = prior.select("wallet", F.col("credit_score").alias("old_score"), F.col("scored_at").alias("old_at"))
    merged = new.join(old, "wallet", "full")
    has_new = F.col("new_score").isNotNull()
    return merged.select(
        "wallet",
        F.when(has_new, F.col("new_score")).otherwise(F.col("old_score")).cast("int").alias("credit_score"),
        F.when(has_new, F.lit(run_at).cast("timestamp")).otherwise(F.col("old_at")).alias("scored_at"),
        F.when(has_new, F.lit("current")).otherwise(F.lit("history")).alias("source"),
    )


def run_score_counts(history: DataFrame) -> DataFrame:
    """Wallets per run (UTC date and model version) and score; a wallet's latest score in a run counts."""
    scored = history.filter(F.col("credit_score").isNotNull())
    once = scored.groupBy(utc_day("scored_at").alias("run_date"), "model_version", "wallet").agg(
        F.max_by("credit_score", "scored_at").alias("credit_score")
    )
    return once.groupBy("run_date", "model_version", "credit_score").agg(F.count(F.lit(1)).alias("wallets"))


def score_drift(counts: DataFrame) -> DataFrame:
    """Each run's mean and median score, and how far its distribution moved since the run before.

    ``shift`` is the largest gap between the two runs' cumulative shares.  The
    input has one row a run and score, so windows hold runs or scores, never wallets.
    """
    run, score = ["run_date", "model_version"], F.col("credit_score")
    in_order = Window.orderBy(*run)
    runs = counts.groupBy(*run).agg(
        F.sum("wallets").alias("n"),
        (F.sum(score * F.col("wallets")) / F.sum("wallets")).alias("mean_score"),
        F.percentile(score, F.lit(0.5), F.col("wallets")).alias("median_score"),
    ).withColumns({"_run": F.row_number().over(in_order), "_n_before": F.lag("n").over(in_order),
                   "_mean_before": F.lag("mean_score").over(in_order)})
    placed = counts.join(runs.select(*run, "_run"), run)
    # Every run's counts stand beside those of the run before, under the later run's number.
    pairs = placed.select("_run", score, F.col("wallets").alias("now"), F.lit(0).alias("before")).unionByName(
        placed.select((F.col("_run") + 1).alias("_run"), score, F.lit(0).alias("now"), F.col("wallets").alias("before"))
    ).groupBy("_run", "credit_score").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    upto = Window.partitionBy("_run").orderBy("credit_score")
    gaps = pairs.select("_run", F.sum("now").over(upto).alias("now"), F.sum("before").over(upto).alias("before"))
    shift = gaps.join(runs.select("_run", "n", "_n_before"), "_run").groupBy("_run").agg(
        F.max(F.abs(F.col("now") / F.col("n") - F.col("before") / F.col("_n_before"))).alias("shift")
    )
    return runs.join(shift, "_run", "left").select(
        *run, F.col("n").alias("wallets"), "mean_score", "median_score",
        (F.col("mean_score") - F.col("_mean_before")).alias("mean_change"), "shift",
    )
