"""Scoring runs beside the plain one: past runs, recurring runs, documents and flat exports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import RISK_BANDS_3
from ledgerlens.operators import dedup, explore, open_types
from ledgerlens.operators import features as feat
from ledgerlens.operators import normalize as norm
from ledgerlens.operators import scorecard as sc
from ledgerlens.operators.quality import canonical_wallet
from ledgerlens.operators.stats import label_bands
from ledgerlens.plans import jobs
from ledgerlens.plans.outputs import VersionedOutput
from ledgerlens.session import join_path, reuse
from ledgerlens.sources.json_files import read_transactions_json
from ledgerlens.streaming.wallets import WalletTables

HISTORY_TABLE = "score_history"


def _at(moment: dt.datetime):
    return F.lit(moment).cast("timestamp")


def scores_as_of(raw: DataFrame, run_ats: list[dt.datetime]) -> DataFrame:
    """(run_at, user, credit_score) of runs that each see only the rows stored before them.

    The rows are read once: each counts for the first run that sees it, and a
    run's activity is the sum of its own and all earlier parts.
    """
    run_ats = sorted(run_ats)
    first_run = F.coalesce(*[F.when(F.col("updatedAt") < _at(at), F.lit(i)) for i, at in enumerate(run_ats)])
    txns = norm.normalize_transactions(raw, keep_other=True).withColumn("_run", first_run).filter("_run is not null")
    parts = reuse(feat.wallet_activity(txns, keys=("user", "_run")))
    scored = []
    for i, at in enumerate(run_ats):
        activity = reuse(feat.combined_activity(parts.filter(F.col("_run") <= i)))
        wf = feat.features_of_activity(activity, fit_scorecard=True)
        scores = sc.score_features(wf.table, wf.present_types, wf.input_stats).scores
        scored.append(scores.select(_at(at).alias("run_at"), "user", "credit_score"))
    return reduce(DataFrame.unionByName, scored)


def backfill_scores(spark: SparkSession, raw: DataFrame, run_ats: list[dt.datetime], output_root: str) -> DataFrame:
    """Add past runs to a score history; runs that it already holds are replaced.  Returns these runs."""
    out = VersionedOutput(spark, output_root)
    these = F.col("run_at").isin([_at(at) for at in run_ats])
    rows = scores_as_of(raw, run_ats)
    if out.latest_run():
        rows = rows.unionByName(out.read_parquet(HISTORY_TABLE).filter(~these))
    run = out.start_run()
    run.write_parquet(rows, HISTORY_TABLE)
    run.commit()
    return out.read_parquet(HISTORY_TABLE).filter(these)


def liquidations_after_scoring(scores: DataFrame, raw: DataFrame, run_ats: list[dt.datetime], days: int = 30) -> DataFrame:
    """Per run and risk band: scored wallets, and those liquidated within ``days`` after the run."""
    spark = scores.sparkSession
    when = norm.event_time(raw)
    span = dt.timedelta(days=days)
    hit = F.array_compact(F.array(*[F.when((when >= _at(at)) & (when < _at(at + span)), _at(at)) for at in run_ats]))
    liquidated = (
        raw.filter((F.col("actionData.type") == "LiquidationCall") & F.col("userWallet").isNotNull())
        .select(F.col("userWallet").alias("user"), F.explode(hit).alias("run_at"))
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    band = label_bands(F.col("credit_score"), RISK_BANDS_3, close_last=True)
    counts = scores.join(liquidated, ["run_at", "user"], "left").groupBy("run_at", band.alias("band")).agg(
        F.count(F.lit(1)).alias("wallets"), F.count("_hit").alias("liquidated")
    )
    grid = spark.createDataFrame([(at, name) for at in run_ats for name, _, _ in RISK_BANDS_3], "run_at timestamp, band string")
    wallets, hits = (F.coalesce(F.col(c), F.lit(0)) for c in ("wallets", "liquidated"))
    return grid.join(counts, ["run_at", "band"], "left").select(
        "run_at", "band", wallets.alias("wallets"), hits.alias("liquidated"),
        F.when(wallets > 0, F.lit(100.0) * hits / wallets).alias("liquidated_pct"),
    )


def rescore_addresses(spark: SparkSession, records: DataFrame, output_root: str) -> DataFrame:
    """Replace the current scores: one per wallet address, however its letters and spaces were written.

    ``records`` holds each transaction once (user, type, timestamp, amountUSD).
    """
    txns = records.select(canonical_wallet("user").alias("user"), "type", "timestamp", "amountUSD")
    wf = feat.build_wallet_features(txns, fit_scorecard=True)
    scored = sc.score_features(wf.table, wf.present_types, wf.input_stats).scored_features
    current = scored.select(F.col("user").alias("wallet"), "transaction_count", "credit_score")
    return jobs.write_tables(spark, {"current_scores": current}, output_root).read_parquet("current_scores")


def score_documents(spark: SparkSession, path: str, output_root: str) -> DataFrame:
    """The whole scoring run over JSON documents; returns the written scores.

    A missing or malformed document, or a required field that no record has,
    stops the run before any score is written.  Preview, column profile and
    action frequencies of the raw records are written beside the scores.
    """
    raw = read_transactions_json(spark, path)
    norm.normalize_transactions(raw)  # names every missing field before the records are read
    raw = reuse(raw)
    order = [c for c in ("_id", "timestamp", "userWallet") if c in raw.columns]
    tables = {"preview": explore.preview(raw, order, order), "profile": explore.table_profile(raw)}
    if "action" in raw.columns:
        tables["actions"] = explore.value_counts(raw, "action")
    jobs.write_tables(spark, tables, join_path(output_root, "exploration"))
    return jobs.wallet_credit_scoring(spark, raw, output_root)


def score_export(spark: SparkSession, export: DataFrame, output_root: str) -> DataFrame:
    """Score a flat export without types and ids: actions stand for types, every row gets its own id.

    The numbered transactions are written, so that a row keeps its id from then on.
    """
    out = jobs.write_tables(spark, {"transactions": norm.normalize_transactions(export)}, output_root)
    txns = norm.typed_by_action(out.read_parquet("transactions"))
    wf = feat.build_wallet_features(txns, fit_scorecard=True)
    return sc.score_features(wf.table, wf.present_types, wf.input_stats).scores


def score_text_export(spark: SparkSession, export: DataFrame, payload: str, output_root: str) -> DataFrame:
    """Score an export whose payload is JSON text, whatever its keys and transaction types are called.

    Written as one run: the flat transactions with a column for every payload key,
    the wallet features with columns for every type, and the scores as CSV, which are returned.
    """
    out = VersionedOutput(spark, output_root)
    run = out.start_run()
    flat = spark.read.parquet(run.write_parquet(norm.flatten_payload(export, payload), "transactions"))
    table, columns = open_types.open_features(norm.scoring_input(flat))
    features = spark.read.parquet(run.write_parquet(table, "wallet_features"))
    scores = sc.score_features(features, terms=open_types.scoring_terms(columns)).scores
    run.write_csv(scores.orderBy("user"), jobs.SCORES_TABLE)
    run.commit()
    return jobs.read_scores(spark, output_root)


def stored_scale(spark: SparkSession, raw: DataFrame, output_root: str) -> sc.Scale:
    """The scale of scores over these records: fitted and written by the first run, read back by every run."""
    out = VersionedOutput(spark, output_root)
    if out.latest_run() is None:
        wf = feat.build_wallet_features(norm.scoring_input(raw), fit_scorecard=True)
        scored = sc.score_features(wf.table, wf.present_types, wf.input_stats)
        scale = sc.Scale(wf.present, scored.input_stats, scored.raw_stats)
        jobs.write_tables(spark, {"scale": spark.createDataFrame(scale.to_rows(), sc.SCALE_SCHEMA)}, output_root)
    return sc.Scale.from_rows(out.read_parquet("scale").collect())


def live_scores(spark: SparkSession, raw: DataFrame, output_root: str) -> WalletTables:
    """Scores of all wallet addresses, ready to follow the feed on a scale that never changes."""
    scale = stored_scale(spark, raw, join_path(output_root, "scale"))

    def score(activity: DataFrame) -> DataFrame:
        features = feat.finish_features(activity, scale.present)
        return features.select("user", scale.score(features).alias("credit_score"))

    tables = WalletTables(spark, join_path(output_root, "wallets"), score, canonical_wallet)
    tables.start(dedup.landed_record_view(raw))
    return tables
