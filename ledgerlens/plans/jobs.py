"""Whole jobs: the scoring run, its report, and the score-table merge.

Jobs write through :class:`~ledgerlens.plans.outputs.VersionedOutput`, so a
stopped run never leaves a mix of old and new tables.  The scores are
written before the report tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import TRANSACTION_TYPES
from ledgerlens.operators import audience, dedup, history, stats
from ledgerlens.operators import features as feat
from ledgerlens.operators import scorecard as sc
from ledgerlens.operators.normalize import scoring_input
from ledgerlens.plans.outputs import VersionedOutput
from ledgerlens.session import reuse
from ledgerlens.sources import feed as feedsrc

SCORES_TABLE = "scores"
SCORES_SCHEMA = "user string, credit_score int"
REPORT_TABLES = ("overview", "histogram", "risk_bands_3", "risk_bands_4", "band_profile", "band_date_profile")
DATE_COLUMNS = ("first_transaction_date", "last_transaction_date")


def _no_step(step: str) -> None:
    return None


@dataclass
class ScoringResult:
    run_id: str
    scores: DataFrame
    scored_features: DataFrame
    present_types: set


def report_tables(scored_features: DataFrame) -> dict[str, DataFrame]:
    """The analysis report as tables, all from the scored feature table."""
    scores = scored_features.select("user", "credit_score")
    numeric = [c for c in scored_features.columns if c not in ("user", *DATE_COLUMNS)]
    profile, date_profile = stats.band_profiles(scored_features, numeric, DATE_COLUMNS)
    return {
        "overview": stats.score_overview(scores),
        "histogram": stats.score_histogram(scores),
        "risk_bands_3": stats.risk_bands_3(scores),
        "risk_bands_4": stats.risk_bands_4(scores),
        "band_profile": profile,
        "band_date_profile": date_profile,
    }


def score_and_report(
    spark: SparkSession,
    txns: DataFrame,
    output_root: str,
    types=TRANSACTION_TYPES,
    on_step: Callable[[str], None] = _no_step,
) -> ScoringResult:
    """Score normalised transactions and write scores CSV then report tables.

    ``on_step`` is called with each step name as it completes (progress
    reporting); an exception raised there stops the run before commit.
    """
    wf = feat.build_wallet_features(txns, types, fit_scorecard=True)
    on_step("features")
    scored = sc.score_features(wf.table, wf.present_types, wf.input_stats)
    # a narrow projection of the materialised per-wallet table: cheap to recompute
    scores = scored.scores
    on_step("scores")
    out = VersionedOutput(spark, output_root)
    run = out.start_run()
    run.write_csv(scores.orderBy("user"), SCORES_TABLE)
    on_step("scores_written")
    scored_features = reuse(scored.scored_features)
    # The report tables are independent small jobs: submit them together so
    # the scheduler can overlap them, then commit once all are written.
    tables = report_tables(scored_features)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        pending = {name: pool.submit(run.write_parquet, table, name) for name, table in tables.items()}
        for name, future in pending.items():
            future.result()
            on_step(f"report:{name}")
    run.commit()
    on_step("committed")
    return ScoringResult(run.run_id, scores, scored_features, wf.present_types)


def wallet_credit_scoring(
    spark: SparkSession, raw: DataFrame, output_root: str, on_step: Callable[[str], None] = _no_step
) -> DataFrame:
    """The whole scoring run over landed records; returns the written scores.

    Normalisation checks the required columns first and raises naming every
    missing one before any data is read.
    """
    txns = scoring_input(raw)
    score_and_report(spark, txns, output_root, on_step=on_step)
    return read_scores(spark, output_root)


def read_scores(spark: SparkSession, output_root: str) -> DataFrame:
    """The scores CSV of the newest committed run."""
    return VersionedOutput(spark, output_root).read_csv(SCORES_TABLE, SCORES_SCHEMA)


def read_report_table(spark: SparkSession, output_root: str, table: str) -> DataFrame:
    return VersionedOutput(spark, output_root).read_parquet(table)


@dataclass
class JsonScoringResult:
    scores: DataFrame
    skipped_messages: int
    run_id: str


def json_credit_scoring(spark: SparkSession, feed: DataFrame, output_root: str) -> JsonScoringResult:
    """Score wallets from raw JSON messages; non-JSON messages are counted and skipped."""
    # Parse every body once into a narrow table; the skip count and the
    # features both read it, so JSON is never parsed twice.
    parsed = feedsrc.message_columns(feedsrc.parse_messages(feed))
    narrow = reuse(parsed.select("is_object", "user", "type", "timestamp", "amountUSD"))
    skipped = narrow.filter(~F.col("is_object")).count()
    txns = narrow.filter(F.col("is_object")).select("user", "type", "timestamp", "amountUSD")
    wf = feat.build_wallet_features(txns, fit_scorecard=True)
    scores = sc.score_features(wf.table, wf.present_types, wf.input_stats).scores
    out = VersionedOutput(spark, output_root)
    run = out.start_run()
    run.write_csv(scores.orderBy("user"), SCORES_TABLE)
    run.commit()
    return JsonScoringResult(read_scores(spark, output_root), skipped, run.run_id)


def write_deduplicated(spark: SparkSession, raw: DataFrame, output_root: str) -> DataFrame:
    """Write the latest version of every landed record; returns the written table."""
    out = VersionedOutput(spark, output_root)
    run = out.start_run()
    run.write_parquet(dedup.transactions_dedup(raw), "transactions")
    run.commit()
    return out.read_parquet("transactions")


def merge_scores(
    spark: SparkSession,
    new_scores: DataFrame,
    history_df: DataFrame,
    run_at: dt.datetime,
    output_root: str,
    history_path: str,
    model_version: str,
) -> DataFrame:
    """Upsert this run's scores into the current-score table and log them.

    Writes the current-score table (one row per wallet), appends this run's
    scores to the score-history table at ``history_path`` with
    ``scored_at = run_at``, then commits the new current scores; so after a
    stop the history never lacks scores that are current.  Appending the same run
    twice only adds identical copies, which the history already allows.
    """
    prior = history.latest_prior_scores(history_df)
    merged = history.merge_current_scores(new_scores, prior, run_at)
    out = VersionedOutput(spark, output_root)
    run = out.start_run()
    run.write_parquet(merged.repartition("wallet"), "current_scores")
    appended = new_scores.select(
        F.col("user").alias("wallet"),
        F.col("credit_score").cast("int"),
        F.lit(run_at).cast("timestamp").alias("scored_at"),
        F.lit(model_version).alias("model_version"),
    )
    appended.write.mode("append").parquet(history_path)
    run.commit()
    return out.read_parquet("current_scores")


def route_feed(spark: SparkSession, feed: DataFrame, output_root: str) -> DataFrame:
    """Validate feed messages; write rejected ones to quarantine and pass the rest on.

    Both tables are written in one committed run: ``quarantine`` (offset,
    reason, body) and ``accepted`` (the parsed canonical columns of every
    message without a reason).  Returns the written quarantine table.
    """
    checked = reuse(
        feedsrc.validate_feed(feed).select(
            "feed_offset", "reason", "body", "id", "created_at_text", "updated_at_text", "user", "type",
            "original_action", "timestamp", "amount", "assetPriceUSD", "amountUSD", "version", "liquidator",
        )
    )
    out = VersionedOutput(spark, output_root)
    run = out.start_run()
    run.write_parquet(checked.filter(F.col("reason").isNotNull()).select("feed_offset", "reason", "body"), "quarantine")
    run.write_parquet(checked.filter(F.col("reason").isNull()).drop("reason", "body"), "accepted")
    run.commit()
    return out.read_parquet("quarantine")


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], output_root: str) -> VersionedOutput:
    """Write named tables as one committed run (concurrently) and return the output."""
    out = VersionedOutput(spark, output_root)
    run = out.start_run()
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        for future in [pool.submit(run.write_parquet, df, name) for name, df in tables.items()]:
            future.result()
    run.commit()
    return out


def write_daily_wallets(spark: SparkSession, activity: DataFrame, output_root: str) -> DataFrame:
    """Write each wallet's number and every day's wallets as bitmaps; returns the bitmaps.

    ``activity`` holds (user, day) rows.  Counts of different wallets in any period come
    from the bitmaps alone.
    """
    out = VersionedOutput(spark, output_root)
    run = out.start_run()
    numbers = spark.read.parquet(run.write_parquet(audience.number_wallets(activity), "wallet_numbers"))
    run.write_parquet(audience.daily_bitmaps(activity, numbers), "daily_wallets")
    run.commit()
    return out.read_parquet("daily_wallets")
